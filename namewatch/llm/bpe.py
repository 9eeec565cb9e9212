"""Byte-level BPE encoding and decoding of documents, matching the output of the `tokenizers` library.

Each task streams its rows through the transducers in fixed-size windows. No shuffle is required, and
working memory is independent of text and word length.
"""

import json
import os
import sys
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from namewatch.llm import transducer
from namewatch.llm.batches import (
    limit_arrow_batch_size,
    concat_bytes,
    lengths_to_offsets,
    apply_batch_udf,
)
from namewatch.llm.documents import valid_utf8_text
from namewatch.llm.transducer import END_ID, END_OF_TEXT, Decoder, Encoder, Vocabulary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Number of bytes or token ids passed to a transducer per call.
WINDOW = 2**20

# Tokenizer files map these bytes to the same code point, and the remaining bytes to U+0100 onwards, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_KIND_PATTERNS = {
    transducer.LETTER: r"\p{L}+",
    transducer.NUMBER: r"\p{N}+",
    transducer.SPACE: r"\s+",
}
_SURROGATES = range(0xD800, 0xE000)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE file in the `tokenizers` format. The file is only needed on the driver.

    `path` defaults to `DEFAULT_TOKENIZER` in the directory given by the TOKENIZER_DIR environment variable.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    config = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    code_point_to_byte = dict(enumerate(non_printable_bytes, 0x100))

    def token_to_bytes(token: str) -> bytes:
        return token.translate(code_point_to_byte).encode("latin-1")

    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    model = config["model"]
    token_ids = {
        token_to_bytes(token): token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        token_ids,
        [(token_to_bytes(left), token_to_bytes(right)) for left, right in merge_pairs],
        special_tokens,
        _build_character_classes(),
    )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` into an `ids` column, replacing any existing column of that name.

    Null or empty text produces an empty array. Special tokens in the text are recognised, but none are added.
    Text is never truncated. Other columns and duplicate rows are preserved, and empty input gives empty output.
    """

    def encode(texts: pa.Array) -> pa.Array:
        stream = encode_token_stream(texts, vocabulary)
        end_positions = np.flatnonzero(stream == END_ID)
        return pa.ListArray.from_arrays(
            np.append(0, end_positions - np.arange(len(end_positions))),
            stream[stream != END_ID],
        )

    return limit_arrow_batch_size(docs).withColumn(
        "ids", apply_batch_udf(encode, valid_utf8_text(), "array<int>")
    )


def decode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a `text` column, replacing any existing column of that name.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode(id_lists: pa.Array) -> Iterator[str]:
        decoder = Decoder(vocabulary)
        ids = id_lists.flatten().fill_null(END_ID).to_numpy()
        for start, end in pairwise(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0)).tolist()
        ):
            windows = (
                ids[offset : min(offset + WINDOW, end)]
                for offset in range(start, end, WINDOW)
            )
            yield "".join(map(decoder.feed, windows)) + decoder.finish()

    decoded = apply_batch_udf(
        lambda id_lists: pa.array(decode(id_lists), pa.string()), F.col("ids"), "string"
    )
    return limit_arrow_batch_size(docs).withColumn("text", decoded)


def encode_token_stream(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Encode a batch of texts as a flat array of token ids, with `END_ID` after each text."""
    delimited_bytes = concat_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", END_OF_TEXT)
    )
    encoder = Encoder(vocabulary)
    return np.concatenate(
        [
            encoder.feed(delimited_bytes[offset : offset + WINDOW])
            for offset in range(0, len(delimited_bytes) + 1, WINDOW)
        ]
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    special_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
        # Special tokens that can overlap would require unbounded lookbehind.
        and not any(
            other.startswith(token[offset:])
            for token in special_tokens
            for offset in range(1, len(token))
            for other in special_tokens
        )
    )


@cache
def _build_character_classes() -> np.ndarray:
    """Classify each code point using the `tokenizers` library, since Python may use a different Unicode version."""
    char_classes = np.full(sys.maxunicode + 1, transducer.OTHER, np.uint8)
    matchers = {
        char_class: pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for char_class, pattern in _KIND_PATTERNS.items()
    }
    for block_start in range(0, len(char_classes), len(_SURROGATES)):
        if block_start not in _SURROGATES:
            characters = "".join(
                map(chr, range(block_start, block_start + len(_SURROGATES)))
            )
            for char_class, matcher in matchers.items():
                for _, (start, end) in matcher.pre_tokenize_str(characters):
                    char_classes[block_start + start : block_start + end] = char_class
    return char_classes
