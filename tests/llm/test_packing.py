from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from namewatch.llm import packing, queries
from namewatch.llm.packing import (
    assemble_sequences,
    attention_cost,
    balance_sequences,
    pack_documents,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support.builders import rows


def sum_contiguous_lengths(pieces: list[tuple]) -> Counter:
    """Return the total length per key, asserting that the (key, start, length) pieces are contiguous."""
    lengths = Counter()
    for key, start, length in sorted(pieces):
        assert start == lengths[key] and length > 0
        lengths[key] += length
    return lengths


def test_packs_every_sample_token_once_with_little_padding(
    spark, sample_dir, library_tokenizer
):
    tokens = {
        doc_id: np.array(
            [*library_tokenizer.encode(text).ids, queries.SEPARATOR_ID], "<u4"
        )
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    pieces = rows(queries.packed_pieces(spark, sample_dir))
    assert sum_contiguous_lengths([piece[:3] for piece in pieces]) == {
        doc_id: len(ids) for doc_id, ids in tokens.items()
    }
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (checksum, doc_tokens) == (
            crc32(tokens[doc_id][start : start + length]),
            len(tokens[doc_id]),
        )
    sequence_lengths = sum_contiguous_lengths(
        [(*piece[5:], piece[2]) for piece in pieces]
    )
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() >= 0.99 * 2048 * len(sequence_lengths)


@given(st.lists(st.integers(1, 20), min_size=1, max_size=40), st.integers(1, 20))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, min_cut):
    sequences = range(-(-sum(lengths) // 20))
    used, costs, expected = Counter(), Counter(), []
    for piece, length in sorted(enumerate(lengths), key=lambda pair: -pair[1]):
        if candidates := [
            sequence for sequence in sequences if used[sequence] + length <= 20
        ]:
            best = min(candidates, key=costs.__getitem__)
            expected.append((piece, 0, length, best, used[best]))
            used[best] += length
            costs[best] += attention_cost(length, 2)
    placements = balance_sequences(lengths, 20, 2, min_cut)
    assert placements[: len(expected)] == expected
    assert sum_contiguous_lengths([placement[:3] for placement in placements]) == dict(
        enumerate(lengths)
    )
    assert (
        max(
            sum_contiguous_lengths(
                [(*placement[3:], placement[2]) for placement in placements]
            ).values()
        )
        <= 20
    )
    assert len(balance_sequences(lengths, 20, 2, 20)) == len(lengths)


def test_multipart_pools_are_independent_of_input_partitioning(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_DOCUMENTS", 100)
    monkeypatch.setattr(packing, "PART_TOKENS", 3000)
    docs = documents(
        spark, [(n, generate_text(n, Random(n).randrange(60))) for n in range(300)]
    )
    first, second = (
        pack_documents(df, vocabulary, 1, capacity=128)
        for df in (docs, docs.repartition(5))
    )
    assert rows(first) == rows(second)
    assert (
        max(
            sum_contiguous_lengths(
                rows(first, "sequence_id", "offset", "length")
            ).values()
        )
        <= 128
    )


def test_distributes_many_identical_rows_across_pools(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "POOL_DOCUMENTS", 50)
    pieces = pack_documents(
        documents(spark, [(1, "same")] * 800).repartition(8), vocabulary, 1
    )
    pool_sizes = Counter(
        sequence_id >> 32 for (sequence_id,) in rows(pieces, "sequence_id")
    )
    assert pool_sizes.total() == 800 and max(pool_sizes.values()) <= 400


def test_packs_all_edge_case_rows(spark, vocabulary, library_tokenizer):
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text("long", 50_000)),
    ]
    actual = defaultdict(list)
    expected = defaultdict(list)
    pieces = pack_documents(
        with_clashing_columns(documents(spark, edge_cases)),
        vocabulary,
        separator=70_000,
    )
    for doc_id, _, ids in rows(pieces, "doc_id", "start", "ids"):
        actual[doc_id] += np.frombuffer(ids, "<u4").tolist()
    for doc_id, text in edge_cases:
        expected[doc_id] += [*library_tokenizer.encode(text or "").ids, 70_000]
    assert actual == expected
    assert pack_documents(documents(spark, []), vocabulary, 1).count() == 0


def test_pads_sequences_unless_length_is_power_of_two(spark, vocabulary):
    pieces = pack_documents(
        documents(spark, [(1, "a a a a a"), (2, "a"), (3, "a")]),
        vocabulary,
        1,
        capacity=8,
    )
    sequences = rows(
        assemble_sequences(pieces, padding=9, capacity=8), "lengths", "ids"
    )
    assert [
        (lengths, np.frombuffer(ids, "<u4").tolist()) for lengths, ids in sequences
    ] == [
        ([2, 2], [64, 1, 64, 1]),
        ([6], [64, 257, 257, 257, 257, 1, 9, 9]),
    ]
