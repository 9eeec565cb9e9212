"""Strictly typed accessors for JSON values stored as VARIANT.

A plain cast to string would also accept booleans, arrays and objects, and could not distinguish a missing field
(SQL null) from an explicit JSON null (VARIANT null).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type name prefixes returned by `schema_of_variant` for JSON strings, numbers and null.
_TEXT_LIKE = ("STRING", "BIGINT", "DECIMAL", "DOUBLE", "VOID")


class JsonValue:
    """A VARIANT column, `value`, paired with its cast to string, `text`.

    Inspecting a value's type in Spark is more expensive than parsing it, so the type is checked only when the
    string representation is ambiguous.
    """

    def __init__(self, value: Column, text: Column):
        self.value = value
        self.text = text

    def is_text_like(self) -> Column:
        """Return whether the value is a JSON string, number or null."""
        return ~self._may_be_boolean_or_nested() | self._kind().isin(*_TEXT_LIKE)

    def as_text(self) -> Column:
        """Return a decoded JSON string or a number's text, or null for any other type."""
        return F.when(self.is_text_like(), self.text)

    def as_string(self) -> Column:
        """Return a decoded JSON string, or null for any other type, including numbers."""
        is_unambiguous_string = (self.text >= "a") & ~self._may_be_boolean_or_nested()
        return F.when(is_unambiguous_string | (self._kind() == "STRING"), self.text)

    def _may_be_boolean_or_nested(self) -> Column:
        return (
            self.text.isin("true", "false")
            | self.text.startswith("[")
            | self.text.startswith("{")
        )

    def _kind(self) -> Column:
        return F.substring_index(F.schema_of_variant(self.value), "(", 1)
