from itertools import product
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from namewatch.llm import line_dedup, queries
from namewatch.llm.line_dedup import remove_repeated_blocks
from namewatch.llm.patience import patience_alignment
from tests.llm.corpus import (
    documents,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support.builders import rows

A, B, C = (generate_text(name, 15) for name in "ABC")


def lines(*parts: str) -> str:
    return "\n".join(parts)


def interleave_unique_lines(shared: list[str], label: object) -> list[str]:
    return [
        line
        for i, shared_line in enumerate(shared)
        for line in (shared_line, f"own {label} {i}")
    ]


def brute_force_duplicate_lines(
    later: list[str], earlier: list[str], min_bytes: int, max_gap: int
) -> set[int]:
    """Return the indices of lines in `later` that belong to a duplicate block under any alignment with `earlier`."""
    matches = [
        (i, j)
        for i, later_line in enumerate(later)
        for j, earlier_line in enumerate(earlier)
        if later_line == earlier_line
    ]
    steps = list(product(range(1, max_gap + 2), repeat=2))
    bytes_ending_at = {}
    bytes_starting_at = {}
    for max_bytes, pairs, sign in (
        (bytes_ending_at, matches, -1),
        (bytes_starting_at, matches[::-1], 1),
    ):
        for i, j in pairs:
            max_bytes[i, j] = len(later[i]) + max(
                max_bytes.get((i + sign * di, j + sign * dj), 0) for di, dj in steps
            )
    return {
        i
        for i, j in matches
        if bytes_ending_at[i, j] + bytes_starting_at[i, j] - len(later[i]) >= min_bytes
    }


@given(
    st.lists(st.integers(0, 12), max_size=20), st.lists(st.integers(0, 12), max_size=20)
)
def test_alignment_pairs_equal_items_in_order(first, second):
    pairs = patience_alignment(first, second)
    assert all(first[i] == second[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    assert len(patience_alignment(first, first)) == len(first)


@given(st.permutations(range(12)))
def test_unique_items_align_as_longest_common_subsequence(shuffled):
    lcs_lengths = {}
    for item in shuffled:
        lcs_lengths[item] = 1 + max(
            (length for other, length in lcs_lengths.items() if other < item), default=0
        )
    assert len(patience_alignment(shuffled, range(12))) == max(lcs_lengths.values())


def test_removes_long_duplicate_lines_from_sample_and_keeps_first_occurrences(
    spark, sample_dir
):
    texts = load_sample_texts(sample_dir)
    seen = set()
    total_removed = 0
    for doc_id, text, n_lines, n_removed, removed in rows(
        queries.deduplicated_lines(spark, sample_dir)
    ):
        original = texts[doc_id].split("\n")
        source_by_line = {
            block["first_line"] + offset: block["source_id"]
            for block in removed
            for offset in range(block["n_lines"])
        }
        assert text == lines(
            *(line for i, line in enumerate(original) if i not in source_by_line)
        )
        assert (n_lines, n_removed) == (len(original), len(source_by_line))
        assert all(
            source_id < doc_id and original[i].strip() in texts[source_id]
            for i, source_id in source_by_line.items()
        )
        assert not any(len(line) > 80 and line in seen for line in text.split("\n"))
        seen.update(original)
        total_removed += n_removed
    assert total_removed


def test_removes_duplicate_blocks_from_later_document(spark, either_size):
    short_lines = [f"short line number {i}" for i in range(6)]
    cases = [
        (lines("Yes.", A, "old", "Indeed.", "old too", B, C, *short_lines), None),
        (
            lines("mine", f"  {A}\r", "", "new", "Indeed.", "newer", B, "", C, ""),
            lines("mine", "", "new", "newer", ""),
        ),
        (lines(C, "moved", B, "and repeated", C), lines("moved", "and repeated")),
        (lines("Yes.", "Indeed.", short_lines[0], "by chance"), None),
        (lines("a poem", *short_lines), "a poem"),
        (lines(generate_text("own", 20), generate_text("own", 20)), None),
    ]
    deduplicated = remove_repeated_blocks(
        documents(spark, enumerate(text for text, _ in cases))
    )
    assert rows(deduplicated, "doc_id", "text") == [
        (n, expected or text) for n, (text, expected) in enumerate(cases)
    ]


def test_removes_gapped_block_whose_lines_first_appear_in_other_documents(
    spark, as_if_large
):
    shared = [generate_text(seed, 2) for seed in range(6)]
    texts = [
        *shared,
        lines(*interleave_unique_lines(shared, "a")),
        lines(*interleave_unique_lines(shared[:5], "too short")),
    ]
    deduplicated = remove_repeated_blocks(
        documents(
            spark, enumerate([*texts, lines(*interleave_unique_lines(shared, "b"))])
        )
    )
    *unchanged, (_, text, removed) = rows(deduplicated, "doc_id", "text", "removed")
    assert [row[1] for row in unchanged] == texts
    assert text == lines(*(f"own b {i}" for i in range(6)))
    assert [(block["first_line"], block["source_id"]) for block in removed] == [
        (2 * n, 6) for n in range(6)
    ]


@pytest.mark.parametrize(("min_bytes", "max_gap"), [(80, 2), (30, 1)])
def test_removed_lines_match_brute_force_pairwise_alignment(spark, min_bytes, max_gap):
    rng = Random(max_gap)
    line_pool = [
        chr(65 + n) * size
        for n, size in enumerate(
            [1, 2, 3, 4, 6, 8, 9, 11, 13, 15, 17, 20, 26, 40, 53, 79, 80]
        )
    ]
    texts = [
        [
            rng.choice(line_pool) if rng.random() < 0.7 else f"own {n} {i}"
            for i in range(rng.randint(1, 24))
        ]
        for n in range(120)
    ]
    expected = []
    for n, text in enumerate(texts):
        duplicate_indices = set().union(
            *(
                brute_force_duplicate_lines(text, earlier, min_bytes, max_gap)
                for earlier in texts[:n]
            )
        )
        expected.append(
            (
                n,
                lines(
                    *(line for i, line in enumerate(text) if i not in duplicate_indices)
                ),
            )
        )
    docs = documents(spark, enumerate(lines(*text) for text in texts))
    assert (
        rows(remove_repeated_blocks(docs, min_bytes, max_gap), "doc_id", "text")
        == expected
    )


def test_padding_earlier_document_does_not_change_removed_lines(spark):
    texts, paddings = [], [3, 120, 186, 1000]
    for padding in paddings:
        anchor = generate_text(padding, 15)
        shared = [generate_text((padding, i), 2) for i in range(6)]
        filler = [f"filler {padding} {i}" for i in range(padding)]
        texts += [
            lines(anchor, *filler, *interleave_unique_lines(shared, "a")),
            lines(anchor, *interleave_unique_lines(shared, padding)),
        ]
    deduplicated = rows(
        remove_repeated_blocks(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert [text for _, text in deduplicated[1::2]] == [
        lines(*(f"own {n} {i}" for i in range(6))) for n in paddings
    ]


def test_removes_frequent_line_in_duplicate_block_far_from_any_anchor(spark):
    shared = [generate_text("opening", 5), "end;", generate_text("closing", 5)]
    filler = interleave_unique_lines(["end;"] * 200, "filler")
    filler = ["x", "y", "z", *filler, "x", "y", "z"]
    texts = [
        lines(A, "1", "2", "3", *interleave_unique_lines(shared, "a")),
        lines(A, *filler, *interleave_unique_lines(shared, "b")),
    ]
    deduplicated = remove_repeated_blocks(documents(spark, enumerate(texts)))
    assert rows(deduplicated, "doc_id", "text") == [
        (0, texts[0]),
        (1, lines(*filler, "own b 0", "own b 1", "own b 2")),
    ]


def test_block_shared_by_all_documents_is_kept_only_in_first(spark, as_if_large):
    deduplicated = remove_repeated_blocks(
        documents(spark, [(n, lines(f"own {n}", A, B)) for n in range(500)])
    )
    assert rows(deduplicated, "doc_id", "text") == [
        (0, lines("own 0", A, B)),
        *((n, f"own {n}") for n in range(1, 500)),
    ]


def test_removes_entire_long_block_when_every_other_line_is_identical(spark):
    source = lines(*(f"{i:090d}\n}}" for i in range(3000)))
    deduplicated = remove_repeated_blocks(
        documents(spark, [(1, source), (2, lines("own", source, "end"))])
    )
    assert rows(deduplicated, "doc_id", "text") == [
        (1, source),
        (2, lines("own", "end")),
    ]


def test_chunk_is_aligned_with_bounded_window_of_long_document():
    brace, size = -1, 100_000
    later = line_dedup._LineIndex(
        [brace if i % 2 else i for i in range(size)], [1] * size
    )
    positions = {i: [i] for i in range(0, size, 2)} | {brace: list(range(1, size, 2))}
    earlier = line_dedup._LineIndex([0, 5000, brace, 5002], [1] * 4)
    shared = line_dedup._find_shared_positions(later, positions, earlier, {5000, 5002})
    assert {0, 5000, 5001, 5002} <= set(shared)
    assert len(set(shared)) == len(shared) < 2 * line_dedup.CHUNK_LINES


def test_deduplicates_lines_in_edge_case_rows(spark):
    long_text = lines(
        *(f"line {i} of a long text" for i in range(30_000)), *["again"] * 30_000
    )
    edge_cases = [
        (None, A),
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, A),
        (4, A),
        (5, A),
        (5, A),
        (6, long_text),
        (7, lines("x", long_text)),
    ]
    deduplicated = remove_repeated_blocks(
        with_clashing_columns(documents(spark, edge_cases))
    )
    assert rows(deduplicated, "doc_id", "text", "n_removed") == [
        (None, "", 1),
        (1, "", 0),
        (2, "", 0),
        (3, "\n\n", 0),
        (4, A, 0),
        (4, A, 0),
        (5, "", 1),
        (5, "", 1),
        (6, long_text, 0),
        (7, "x", 60_000),
    ]
    assert remove_repeated_blocks(documents(spark, [])).count() == 0
