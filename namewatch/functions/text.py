"""Text helpers shared by all operators: trimming, lowercasing, tokenization, length and sort order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, \s matches only space and U+0009-U+000D, so a no-break space does not split tokens.
_SEPARATOR = r"\s"
# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE = r"\s\s+|[\t-\r]"
# Blanks are all characters up to U+0020.
_BLANKS = "".join(map(chr, range(0x21)))
_NOT_BLANK = r"[^\x00-\x20]"
# Leading and trailing punctuation to strip. Excludes symbols that can end a name, as in C++ or F#.
_PUNCTUATION = ".,;:!?'\"`()[]{}"
_ONLY_LETTERS = r"\A\p{L}+\z"


def trim_blanks(text: Column | str) -> Column:
    """Strip every character up to U+0020 from both ends; Spark's `trim` strips only spaces."""
    return F.btrim(text, F.lit(_BLANKS))


def has_content(text: Column) -> Column:
    """Return whether the text has a character above U+0020. Usually short-circuits on the first character."""
    return (text >= "!") | text.rlike(_NOT_BLANK)


def has_separator(text: Column) -> Column:
    """Return whether the text contains a token separator."""
    return text.rlike(_SEPARATOR)


def is_letters(text: Column) -> Column:
    """Return whether the text consists only of Unicode letters."""
    return text.rlike(_ONLY_LETTERS)


def lowercase(text: Column | str) -> Column:
    """Lowercase using Unicode's default rules. Plain `lower` depends on each executor's JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string collate UTF8_BINARY")


def strip_punctuation(token: Column | str) -> Column:
    """Strip quotes, brackets and sentence punctuation from both ends of the token."""
    return F.btrim(token, F.lit(_PUNCTUATION))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of token separators with a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def written_tokens(text: Column | str) -> Column:
    """Tokenize the text on whitespace, preserving order, case and punctuation."""
    return F.array_remove(F.split(text, _SEPARATOR), "")


def tokens(text: Column | str) -> Column:
    """Return the lowercased tokens of the text, in order."""
    return written_tokens(lowercase(text))


def items_before(items: Column | str, position: Column, count: int) -> Column:
    """Return up to `count` array elements immediately before the zero-based `position`."""
    return F.slice(
        items,
        F.greatest(position - count, F.lit(0)) + 1,
        F.least(position, F.lit(count)),
    )


def items_after(items: Column | str, position: Column, count: int) -> Column:
    """Return up to `count` array elements immediately after the zero-based `position`."""
    return F.slice(items, position + 2, count)


def encode_utf16(text: Column | str) -> Column:
    """Encode the text as big-endian UTF-16, which sorts by code unit; Spark strings sort by code point."""
    return F.encode(text, "UTF-16BE")


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    ascii_length = F.when(F.octet_length(text) == F.length(text), F.octet_length(text))
    return F.coalesce(
        ascii_length, F.shiftright(F.octet_length(encode_utf16(text)), 1)
    ).cast("long")
