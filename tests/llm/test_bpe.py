import sys
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from namewatch.llm import queries
from namewatch.llm.bpe import (
    decode_documents,
    encode_documents,
    load_vocabulary,
    encode_token_stream,
)
from namewatch.llm.merges import MergeList
from namewatch.llm.transducer import (
    END_ID,
    END_OF_TEXT,
    LETTER,
    Decoder,
    Encoder,
    Vocabulary,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    load_sample_texts,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support.builders import executed_plan, rows

# Fragments whose combinations exercise every rule of the pre-tokenizer split pattern.
FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "l",
    "'ll",
    "S",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "\x00",
    "the",
    "é",
    "日",
    "😀",
    "1",
    "²",
    ".",
    "<|endoftext|>",
    "<|",
    "|>",
]
BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def encode_in_chunks(
    vocabulary: Vocabulary, text: str, chunk_size: int
) -> tuple[list[int], int]:
    """Encode the text in chunks and return the token ids and the encoder's peak buffer size in bytes."""
    encoder = Encoder(vocabulary)
    data = text.encode() + END_OF_TEXT
    ids = []
    max_buffered = 0
    for offset in range(0, len(data), chunk_size):
        ids += encoder.feed(data[offset : offset + chunk_size]).tolist()
        max_buffered = max(max_buffered, len(encoder.pending))
    assert ids.pop() == END_ID
    return ids, max_buffered


def test_sample_matches_library_and_is_encoded_once_without_shuffle(
    spark, sample_dir, library_tokenizer
):
    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in sorted(load_sample_texts(sample_dir).items()):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        )
    result = queries.token_round_trip(spark, sample_dir)
    assert rows(result) == expected
    plan = executed_plan(result)
    assert (
        plan.count("ArrowEvalPython") == plan.count("apply(") == 2
        and "Exchange" not in plan
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_encoding_matches_library_for_any_fragment_combination(
    vocabulary, library_tokenizer, text
):
    assert (
        encode_in_chunks(vocabulary, text, 1000)[0]
        == library_tokenizer.encode(text).ids
    )


def test_splitting_matches_library_across_unicode_scripts(
    vocabulary, library_tokenizer
):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x33500, 11),
        sys.maxunicode,
    ]
    texts = [f"a{chr(code_point)}1 {chr(code_point)}'s" for code_point in code_points]
    expected = [
        token
        for encoding in library_tokenizer.encode_batch(texts)
        for token in [*encoding.ids, END_ID]
    ]
    assert encode_token_stream(pa.array(texts), vocabulary).tolist() == expected


@pytest.mark.parametrize("size", [7, 101, 1500])
def test_ids_are_independent_of_chunk_size_and_buffer_is_bounded(
    vocabulary, library_tokenizer, size
):
    rng = Random(size)
    long_words = [
        "=" * 1001,
        " " * 900,
        "日本" * 300,
        generate_text(size, 200).replace(" ", ""),
        "0" * 999,
    ]
    text = "".join(word + "".join(rng.choices(FRAGMENTS, k=150)) for word in long_words)
    ids, max_buffered = encode_in_chunks(vocabulary, text, size)
    assert ids == library_tokenizer.encode(text).ids
    assert (
        max_buffered
        < vocabulary.merges.lookahead + vocabulary.context + vocabulary.lengths.max()
    )


def test_lookahead_covers_merges_cascading_through_entire_word():
    """Pairs further right have higher merge priority here, so appending one byte shifts every token of the word."""
    word = bytes(range(40, 127))
    merges = [
        (word[i : i + 1], word[i + 1 : i + 2]) for i in reversed(range(len(word) - 1))
    ]
    ids = BYTE_VOCABULARY | {
        left + right: 256 + rank for rank, (left, right) in enumerate(merges)
    }
    cascading_vocabulary = Vocabulary(
        ids, merges, {}, np.full(sys.maxunicode + 1, LETTER, np.uint8)
    )
    assert cascading_vocabulary.merges.lookahead == len(word) - 1
    for text in (word, word[:-1]):
        expected = [
            *text[: len(text) % 2],
            *(ids[text[i : i + 2]] for i in range(len(text) % 2, len(text), 2)),
        ]
        assert encode_in_chunks(cascading_vocabulary, text.decode(), 1)[0] == expected


@settings(deadline=None)
@given(st.lists(st.integers(94, 255) | st.integers(0, 50_300), max_size=12))
def test_incremental_decoding_matches_library(vocabulary, library_tokenizer, ids):
    decoder = Decoder(vocabulary)
    text = "".join(decoder.feed(np.array([token])) for token in ids) + decoder.finish()
    assert text == library_tokenizer.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark, vocabulary):
    edge_cases = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text("long", 300_000) + "😀"),
    ]
    docs = with_clashing_columns(documents(spark, edge_cases)).withColumn(
        "ids", F.lit("mine")
    )
    decoded = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    assert rows(decoded, "doc_id", "text", "key") == [
        (doc_id, text or "", "mine") for doc_id, text in edge_cases
    ]
    assert encode_documents(documents(spark, []), vocabulary).count() == 0


def test_handles_null_ids_unknown_ids_and_invalid_utf8(spark, vocabulary):
    id_lists = spark.sql(
        "SELECT * FROM VALUES (array(64, NULL, -5, 99999, 65)), (NULL), (array()) AS lists(ids)"
    )
    assert rows(decode_documents(id_lists, vocabulary), "text") == [
        ("",),
        ("",),
        ("ab",),
    ]
    # The text is intentionally invalid UTF-8.
    malformed = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert rows(
        decode_documents(encode_documents(malformed, vocabulary), vocabulary), "text"
    ) == [("a\ufffdb",)]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="lookahead"):
        MergeList(
            BYTE_VOCABULARY | {b"ab": 256, b"abc": 257}, [(b"ab", b"c"), (b"a", b"b")]
        )
