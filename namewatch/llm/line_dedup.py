"""Deduplicate blocks of lines across documents by pairwise alignment, keeping the earliest document's copy.

Documents are joined on *anchors*: hashes of a line too long to recur by chance, or of enough consecutive short lines
to reach that length. For each anchor, a document is paired only with the earliest document containing it, so a
passage in a million documents produces a million pairs. Sources are aligned by patience diff, rarest shared anchor
first; a source matched by a frequent anchor is skipped if that anchor has already been removed. A block of short
lines may have so many gaps that it contains no anchor, so `interrupted_blocks` then searches around each remaining
duplicate line. Only line hashes and sizes are shuffled until the blocks are removed from the text.
"""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from namewatch.llm.batches import limit_arrow_batch_size, map_batches, apply_batch_udf
from namewatch.llm.documents import row_key, materialize_lookup, text_or_empty
from namewatch.llm.interrupted_blocks import find_interrupted_blocks, with_shared_lines
from namewatch.llm.patience import patience_alignment
from namewatch.plans.joins import salted_join
from namewatch.plans.lineage import materialize

# Sources are shuffled in chunks of this many lines plus a margin, to avoid copying a long document for every match.
CHUNK_LINES = 128
_MARGIN_LINES = 32
_PADDED_CHUNK_LINES = CHUNK_LINES + 2 * _MARGIN_LINES

_BLOCKS_SCHEMA = "array<struct<first_line int, n_lines int, source_id bigint>>"
_REMOVAL_SCHEMA = f"key struct<id bigint, content bigint>, removed {_BLOCKS_SCHEMA}"
_BLOCK_ARROW_TYPE = pa.struct(
    {"first_line": pa.int32(), "n_lines": pa.int32(), "source_id": pa.int64()}
)
_REMOVAL_ARROW_TYPE = pa.struct(
    {
        "key": pa.struct({"id": pa.int64(), "content": pa.int64()}),
        "removed": pa.list_(_BLOCK_ARROW_TYPE),
    }
)
_ANCHOR_ARROW_TYPE = pa.struct({"anchor": pa.int64(), "part": pa.int32()})
_LINE_INDEX_ARROW_TYPE = pa.struct(
    {
        "lines": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int32()),
        "anchors": pa.list_(_ANCHOR_ARROW_TYPE),
    }
)


def remove_repeated_blocks(
    docs: DataFrame, min_bytes: int = 80, max_gap: int = 2
) -> DataFrame:
    """Remove blocks found in earlier documents, returning (doc_id, text, n_lines, n_removed, removed) per row.

    Lines are split on line feeds and compared after trimming ASCII whitespace. A duplicate block is a run of aligned
    lines totalling at least `min_bytes`. It may contain gaps of up to `max_gap` consecutive differing lines, which
    are kept. Blank lines are not compared and are removed only inside a block. `removed` lists (first_line, n_lines,
    source_id) with zero-based line numbers. Duplicates within a single document are kept.

    Documents are ordered by id, nulls last, with ties broken by a hash of the text. Duplicate rows are treated as
    one document and get the same result. Null text is treated as empty, and text is never truncated. Other columns
    are ignored, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if max_gap < 0:
        raise ValueError("max_gap must not be negative")
    texts = limit_arrow_batch_size(docs).select(
        "doc_id", row_key().alias("key"), text_or_empty().alias("text")
    )
    line_index = apply_batch_udf(
        partial(_build_line_indexes, min_bytes),
        F.col("text").cast("binary"),
        "lines array<bigint>, sizes array<int>, anchors array<struct<anchor bigint, part int>>",
    )
    indexed_docs = materialize(
        texts.select("doc_id", "key", line_index.alias("outline")).select(
            "doc_id", "key", "outline.*"
        )
    )
    candidate_pairs = materialize(_find_candidate_pairs(indexed_docs))

    distinct_docs = indexed_docs.drop("anchors").dropDuplicates(["key"])
    target_docs = distinct_docs.join(candidate_pairs, "key", "left_semi").withColumn(
        "rarity", F.lit(0)
    )
    source_chunks = salted_join(
        candidate_pairs, _split_into_chunks(distinct_docs), "source"
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    alignment_input = (
        target_docs.unionByName(source_chunks, allowMissingColumns=True)
        .repartition(n_partitions, "key")
        .sortWithinPartitions("key", "rarity", "source")
    )
    aligned_blocks = map_batches(
        alignment_input,
        partial(_build_removal_batches, min_bytes, max_gap),
        _REMOVAL_SCHEMA,
    )

    overlapping_docs = materialize(
        with_shared_lines(indexed_docs.drop("anchors")).join(
            aligned_blocks, "key", "left"
        )
    )
    changed_docs = (
        overlapping_docs.select("key", "sizes", "removed")
        .join(
            find_interrupted_blocks(overlapping_docs, min_bytes, max_gap), "key", "left"
        )
        .filter(F.col("removed").isNotNull() | F.col("found").isNotNull())
    )
    annotated_docs = materialize_lookup(
        map_batches(changed_docs, _merge_removal_batches, _REMOVAL_SCHEMA), "key"
    ).annotate(texts)
    removed = F.coalesce("removed", F.array().cast(_BLOCKS_SCHEMA))
    return annotated_docs.withColumn("lines", F.split("text", "\n")).select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(_join_remaining_lines(F.col("lines"), removed))
        .alias("text"),
        F.array_size("lines").alias("n_lines"),
        F.aggregate(
            removed, F.lit(0), lambda total, block: total + block.n_lines
        ).alias("n_removed"),
        removed.alias("removed"),
    )


def _find_candidate_pairs(indexed_docs: DataFrame) -> DataFrame:
    """Return (key, source, rarity, anchors) for each pair of a document and an earlier source chunk.

    `anchors` holds the shared anchors that first occur in that chunk, and `rarity` is the count of the rarest one.
    """
    postings = indexed_docs.select("key", "doc_id", F.inline("anchors"))
    anchor_stats = postings.groupBy("anchor").agg(
        F.min(_source_key()).alias("source"), F.count("*").alias("count")
    )
    shared_anchors = materialize(anchor_stats.filter(F.col("count") > 1))
    return (
        salted_join(postings, shared_anchors, "anchor", counts=shared_anchors)
        .filter(F.col("key") != F.col("source.key"))
        .groupBy("key", "source")
        .agg(F.min("count").alias("rarity"), F.collect_set("anchor").alias("anchors"))
    )


def _split_into_chunks(documents: DataFrame) -> DataFrame:
    chunk_ids = F.sequence(F.lit(0), (F.array_size("lines") / CHUNK_LINES).cast("int"))
    start = F.greatest(F.col("part") * CHUNK_LINES - _MARGIN_LINES, F.lit(0)) + 1
    sliced_columns = (
        F.slice(column, start, _PADDED_CHUNK_LINES).alias(column)
        for column in ("lines", "sizes")
    )
    return documents.withColumn("part", F.explode(chunk_ids)).select(
        "doc_id", _source_key(), *sliced_columns
    )


def _source_key() -> Column:
    return F.struct("key", "part").alias("source")


def _join_remaining_lines(lines: Column, blocks: Column) -> Column:
    def slice_before_block(block_idx: Column) -> Column:
        prev_block = F.get(blocks, block_idx - 1)
        start = F.coalesce(prev_block.first_line + prev_block.n_lines, F.lit(0))
        return F.slice(
            lines,
            start + 1,
            F.coalesce(F.get(blocks, block_idx).first_line, F.array_size(lines))
            - start,
        )

    return F.array_join(
        F.flatten(
            F.transform(F.sequence(F.lit(0), F.array_size(blocks)), slice_before_block)
        ),
        "\n",
    )


def _hash(data: bytes | array) -> int:
    return xxh3_64_intdigest(data) >> 1


class _LineIndex:
    """Hashes and sizes of a document's non-blank lines, with their original line numbers in `numbers`."""

    def __init__(self, lines: list[int], sizes: list[int]):
        self.numbers = [line_no for line_no, size in enumerate(sizes) if size]
        self.lines = array("q", (lines[line_no] for line_no in self.numbers))
        self.sizes = [sizes[line_no] for line_no in self.numbers]

    def anchors(self, min_bytes: int) -> Iterator[tuple[int, range]]:
        offsets = [0, *accumulate(self.sizes)]
        for start in range(len(self.lines)):
            end = bisect_left(offsets, offsets[start] + min_bytes, start)
            if end < len(offsets):
                yield _hash(self.lines[start:end]), range(start, end)


def _build_line_indexes(min_bytes: int, texts: pa.Array) -> pa.Array:
    index_rows = []
    for text in texts.to_pylist():
        stripped = [line.strip() for line in text.split(b"\n")]
        lines = list(map(_hash, stripped))
        sizes = list(map(len, stripped))
        line_index = _LineIndex(lines, sizes)
        chunk_by_anchor = {}
        for anchor, span in line_index.anchors(min_bytes):
            chunk_by_anchor.setdefault(
                anchor, line_index.numbers[span.start] // CHUNK_LINES
            )
        index_rows.append((lines, sizes, list(chunk_by_anchor.items())))
    return pa.array(index_rows, _LINE_INDEX_ARROW_TYPE)


def _build_removal_batches(
    min_bytes: int, max_gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in batch.drop_columns(["source", "rarity"]).to_pylist()
    )
    results = (
        (key, _find_blocks_to_remove(group, min_bytes, max_gap))
        for key, group in groupby(rows, itemgetter("key"))
    )
    for result_batch in batched(results, 1000):
        yield pa.RecordBatch.from_struct_array(
            pa.array(result_batch, _REMOVAL_ARROW_TYPE)
        )


def _find_blocks_to_remove(
    rows: Iterator[dict], min_bytes: int, max_gap: int
) -> list[tuple[int, int, int | None]]:
    """Find duplicate blocks in the target document (the first row), streaming over the source chunks that follow."""
    target_row = next(rows)
    target = _LineIndex(target_row["lines"], target_row["sizes"])
    positions_by_line = defaultdict(list)
    positions_by_anchor = defaultdict(set)
    for pos, line in enumerate(target.lines):
        positions_by_line[line].append(pos)
    for anchor, span in target.anchors(min_bytes):
        positions_by_anchor[anchor].update(span)

    source_ids: dict[int, int | None] = {}
    for source_row in rows:
        matched_positions = {
            pos
            for anchor in source_row["anchors"]
            for pos in positions_by_anchor[anchor]
            if pos not in source_ids
        }
        if matched_positions:
            source = _LineIndex(source_row["lines"], source_row["sizes"])
            for block in _find_aligned_blocks(
                target,
                _find_shared_positions(
                    target, positions_by_line, source, matched_positions
                ),
                source,
                max_gap,
            ):
                if sum(target.sizes[pos] for pos in block) >= min_bytes:
                    matched_positions.update(block)
            # An anchor missed by the alignment is a moved block or an additional occurrence, so remove it too.
            for pos in matched_positions:
                source_ids.setdefault(pos, source_row["doc_id"])
    return _group_into_blocks(source_ids, target.numbers)


def _merge_removal_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [(row["key"], _merge_removals(row)) for row in batch.to_pylist()]
        yield pa.RecordBatch.from_struct_array(pa.array(results, _REMOVAL_ARROW_TYPE))


def _merge_removals(row: dict) -> list[tuple[int, int, int | None]]:
    """Merge the `removed` blocks and the `found` lines into a single list of blocks."""
    line_numbers = [line_no for line_no, size in enumerate(row["sizes"]) if size]
    source_ids = {line["place"]: line["source_id"] for line in row["found"] or ()}
    for block in row["removed"] or ():
        start, end = (
            bisect_left(line_numbers, block["first_line"] + offset)
            for offset in (0, block["n_lines"])
        )
        source_ids |= dict.fromkeys(range(start, end), block["source_id"])
    return _group_into_blocks(source_ids, line_numbers)


def _group_into_blocks(
    source_ids: dict[int, int | None], line_numbers: list[int]
) -> list[tuple[int, int, int | None]]:
    """Group consecutive positions with the same source into blocks, including any blank lines between them."""
    blocks = []
    for (_, source_id), run in groupby(
        enumerate(sorted(source_ids)),
        lambda pair: (pair[1] - pair[0], source_ids[pair[1]]),
    ):
        block_lines = [line_numbers[pos] for _, pos in run]
        blocks.append((block_lines[0], block_lines[-1] - block_lines[0] + 1, source_id))
    return blocks


def _find_shared_positions(
    target: _LineIndex,
    positions_by_line: dict[int, list[int]],
    source: _LineIndex,
    anchor_positions: set[int],
) -> list[int]:
    """Return the sorted positions of `target` lines that also occur in the `source` chunk.

    Lines that occur more than `CHUNK_LINES` times in the target, such as closing braces, are included only within
    one padded chunk of `anchor_positions`. Otherwise each chunk of a long source would be aligned with the whole target.
    """
    shared_lines = positions_by_line.keys() & source.lines
    frequent_lines = {
        line for line in shared_lines if len(positions_by_line[line]) > CHUNK_LINES
    }
    positions, end = [
        pos for line in shared_lines - frequent_lines for pos in positions_by_line[line]
    ], 0
    for anchor_pos in sorted(anchor_positions) if frequent_lines else ():
        start, end = max(anchor_pos - _PADDED_CHUNK_LINES, end), min(
            anchor_pos + _PADDED_CHUNK_LINES, len(target.lines)
        )
        positions += (
            pos for pos in range(start, end) if target.lines[pos] in frequent_lines
        )
    return sorted(positions)


def _find_aligned_blocks(
    target: _LineIndex, target_positions: list[int], source: _LineIndex, max_gap: int
) -> list[list[int]]:
    """Group the `target_positions` that align with `source` into blocks. Lines unique to one side are not diffed."""
    shared_lines = {target.lines[pos] for pos in target_positions}
    source_positions = [
        pos for pos, line in enumerate(source.lines) if line in shared_lines
    ]
    blocks, prev_match = [], None
    for i, j in patience_alignment(
        [target.lines[pos] for pos in target_positions],
        [source.lines[pos] for pos in source_positions],
    ):
        if (
            prev_match is None
            or max(
                target_positions[i] - prev_match[0], source_positions[j] - prev_match[1]
            )
            > max_gap + 1
        ):
            blocks.append([])
        blocks[-1].append(target_positions[i])
        prev_match = target_positions[i], source_positions[j]
    return blocks
