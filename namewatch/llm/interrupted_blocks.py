"""Find all lines of duplicate blocks that contain gaps, no matter how short or frequent the lines are.

Line hashes are counted first, since only lines that occur in multiple documents can belong to a block. A *seed* is a
chain of such lines, with the same gap limit as a block. If the shortest block containing a short line has at most
`SEED_LINES` lines, it is itself a seed, and its source is the earliest document containing it. Otherwise the line
belongs to a seed below the byte threshold, which is extended by comparing its context with that in earlier documents.
Identical contexts are compared once, but the cost per seed is quadratic in the number of distinct contexts.
"""

from array import array
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import batched
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from namewatch.llm.batches import map_batches, apply_batch_udf
from namewatch.plans.joins import Lookup, salted_join
from namewatch.plans.lineage import materialize

# Larger values produce more seeds, but fewer need a context comparison. Does not affect the result.
SEED_LINES = 3

_SEED_SCHEMA = (
    "key struct<id bigint, content bigint>, doc_id bigint, seed bigint, lacking int, before binary, after binary, "
    "places array<int>"
)
_SEED_ARROW_TYPE = pa.struct(
    {
        "key": pa.struct({"id": pa.int64(), "content": pa.int64()}),
        "doc_id": pa.int64(),
        "seed": pa.int64(),
        "lacking": pa.int32(),
        "before": pa.binary(),
        "after": pa.binary(),
        "places": pa.list_(pa.int32()),
    }
)


def with_shared_lines(documents: DataFrame) -> DataFrame:
    """Return documents that share lines, adding `shared` (hashes in any other document) and `old` (an earlier one)."""
    non_blank_lines = F.filter("lines", lambda _, i: F.col("sizes")[i] > 0)
    postings = documents.select(
        "key", F.explode(F.array_distinct(non_blank_lines)).alias("line")
    )
    line_stats = postings.groupBy("line").agg(
        F.min("key").alias("first"), F.count("*").alias("count")
    )
    shared_lines = materialize(line_stats.filter(F.col("count") > 1))
    previously_seen_line = F.when(F.col("first") != F.col("key"), F.col("line"))
    shared_lines_by_doc = (
        salted_join(postings, shared_lines, "line", counts=shared_lines)
        .groupBy("key")
        .agg(
            F.collect_set("line").alias("shared"),
            F.collect_set(previously_seen_line).alias("old"),
        )
    )
    return documents.join(shared_lines_by_doc, "key").dropDuplicates(["key"])


def find_interrupted_blocks(
    documents: DataFrame, min_bytes: int, max_gap: int
) -> DataFrame:
    """Return (key, found) for lines in a block shared with an earlier document that are not yet in `removed`.

    `documents` must be a materialized result of `with_shared_lines`. `found` is an array of (place, source_id),
    where `place` is the position among non-blank lines.
    """

    def generate_seeds(df: DataFrame, choose: Callable) -> DataFrame:
        return map_batches(
            df,
            partial(_build_seed_batches, partial(choose, min_bytes, max_gap)),
            _SEED_SCHEMA,
        )

    query_seeds = generate_seeds(
        documents.filter(F.array_size("old") > 0).drop("shared"), _generate_query_seeds
    )
    query_seeds = materialize(
        query_seeds.withColumn("question", F.xxhash64("seed", "before", "after"))
    )
    distinct_queries = materialize(
        query_seeds.groupBy("question", "seed", "lacking", "before", "after").agg(
            F.max("key").alias("last"), F.count("*").alias("count")
        )
    )
    # Salt each seed by its expected number of comparisons rather than its row count.
    comparison_counts = materialize(
        distinct_queries.groupBy("seed").agg(
            (F.count("*") * F.count("*")).alias("count")
        )
    )
    source_seeds = (
        Lookup(comparison_counts, "seed")
        .screen(
            generate_seeds(documents.drop("old", "removed"), _generate_source_seeds)
        )
        .groupBy(
            "seed",
            F.col("before").alias("their_before"),
            F.col("after").alias("their_after"),
        )
        .agg(F.min(F.struct("key", "doc_id")).alias("source"))
    )
    contexts = F.struct("lacking", "before", "after", "their_before", "their_after")
    matches = (
        salted_join(distinct_queries, source_seeds, "seed", counts=comparison_counts)
        .filter(F.col("source.key") < F.col("last"))
        .filter(
            apply_batch_udf(partial(_verify_seed_matches, max_gap), contexts, "boolean")
        )
        .groupBy("question")
        .agg(F.min("source").alias("source"))
    )
    return (
        salted_join(
            query_seeds.select("key", "question", "places"),
            matches,
            "question",
            counts=distinct_queries,
        )
        .filter(F.col("source.key") < F.col("key"))
        .select("key", "source", F.explode("places").alias("place"))
        .groupBy("key", "place")
        .agg(F.min("source").doc_id.alias("source_id"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("place", "source_id")).alias("found"))
    )


class _LineChains:
    """Builds seeds from a document's non-blank lines. Lines not in `eligible_hashes` get size 0 and act as gaps."""

    def __init__(
        self, row: dict, eligible_hashes: set[int], min_bytes: int, max_gap: int
    ):
        self.numbers = [line_no for line_no, size in enumerate(row["sizes"]) if size]
        self.lines = [row["lines"][line_no] for line_no in self.numbers]
        self.sizes = [
            row["sizes"][line_no] * (line in eligible_hashes)
            for line_no, line in zip(self.numbers, self.lines)
        ]
        self.short = {
            pos for pos, size in enumerate(self.sizes) if 0 < size < min_bytes
        }
        self._min_bytes = min_bytes
        self._step = max_gap + 1

    def seeds(self, target_positions: set[int]) -> Iterator[tuple]:
        """Yield (seed, lacking, before, after, places) for seeds that cover a target position and may be in a block."""
        get_context = lru_cache(256)(self._beside)
        for chain_batch in batched(self._chains() if target_positions else (), 10_000):
            positions_by_seed = defaultdict(set)
            for chain, missing_bytes in chain_batch:
                if target_positions.isdisjoint(chain):
                    continue
                (before, left_bytes), (after, right_bytes) = get_context(
                    chain[0], -1, missing_bytes
                ), get_context(chain[-1], 1, missing_bytes)
                if left_bytes + right_bytes >= missing_bytes:
                    seed = (
                        xxh3_64_intdigest(
                            array("q", [self.lines[pos] for pos in chain])
                        )
                        >> 1
                    )
                    positions_by_seed[seed, missing_bytes, before, after].update(
                        target_positions.intersection(chain)
                    )
            yield from (
                (*seed, sorted(positions))
                for seed, positions in positions_by_seed.items()
            )

    def _chains(self) -> Iterator[tuple[tuple[int, ...], int]]:
        """Yield (positions, missing bytes) per seed. Skip chains that reach `min_bytes` whichever end is dropped."""
        sizes = self.sizes
        stack = [
            ((pos,), self._min_bytes - size) for pos, size in enumerate(sizes) if size
        ]
        while stack:
            chain, missing_bytes = stack.pop()
            first, last = chain[0], chain[-1]
            if 0 <= -missing_bytes < max(sizes[first], sizes[last]) or (
                missing_bytes > 0 and len(chain) == SEED_LINES
            ):
                yield chain, max(missing_bytes, 0)
            if len(chain) < SEED_LINES and missing_bytes + sizes[first] > 0:
                next_positions = range(last + 1, min(last + 1 + self._step, len(sizes)))
                stack += (
                    ((*chain, pos), missing_bytes - sizes[pos])
                    for pos in next_positions
                    if sizes[pos]
                )

    def _beside(
        self, pos: int, direction: int, missing_bytes: int
    ) -> tuple[bytes, int]:
        """Return the context on one side as packed (hash, size) pairs, and the maximum bytes it can add.

        The context extends for as long as a chain could still be below the byte threshold.
        """
        pairs = array("q")
        min_totals = deque([0], self._step)
        end = 0
        while (
            0 <= (pos := pos + direction) < len(self.sizes)
            and (min_total := min(min_totals)) < missing_bytes
        ):
            size = self.sizes[pos]
            pairs.extend((self.lines[pos], size) if size else (0, 0))
            min_totals.append(min_total + size if size else inf)
            end = len(pairs) if size else end
        return pairs[:end].tobytes(), sum(pairs[1::2])


def _generate_query_seeds(min_bytes: int, max_gap: int, row: dict) -> Iterator[tuple]:
    chains = _LineChains(row, set(row["old"]), min_bytes, max_gap)
    removed_lines = {
        block["first_line"] + offset
        for block in row["removed"] or ()
        for offset in range(block["n_lines"])
    }
    return chains.seeds(
        {pos for pos in chains.short if chains.numbers[pos] not in removed_lines}
    )


def _generate_source_seeds(min_bytes: int, max_gap: int, row: dict) -> Iterator[tuple]:
    chains = _LineChains(row, set(row["shared"]), min_bytes, max_gap)
    return chains.seeds(chains.short)


def _build_seed_batches(
    choose: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for seed_rows in batched(
        ((row["key"], row["doc_id"], *seed) for row in rows for seed in choose(row)),
        1000,
    ):
        yield pa.RecordBatch.from_struct_array(pa.array(seed_rows, _SEED_ARROW_TYPE))


def _verify_seed_matches(max_gap: int, meetings: pa.Array) -> pa.Array:
    def reaches_min_bytes(row: dict) -> bool:
        extension_bytes = sum(
            _max_extension_bytes(row[side], row[f"their_{side}"], max_gap)
            for side in ("before", "after")
        )
        return extension_bytes >= row["lacking"]

    return pa.array(map(reaches_min_bytes, meetings.to_pylist()), pa.bool_())


def _max_extension_bytes(
    query_context: bytes, source_context: bytes, max_gap: int
) -> int:
    """Return the maximum bytes gained by extending a seed on one side through lines that match in both contexts."""
    source_lines = array("q", source_context)[::2]
    max_bytes = 0
    # For each recent query line, map source position to the byte total of the best chain ending at that match.
    recent_totals = deque([{-1: 0}], max_gap + 1)
    for line, size in batched(array("q", query_context), 2):
        totals = {}
        for prev_totals in recent_totals if size else ():
            for prev_pos, total in prev_totals.items():
                for pos, source_line in enumerate(
                    source_lines[prev_pos + 1 : prev_pos + max_gap + 2], prev_pos + 1
                ):
                    if source_line == line:
                        totals[pos] = max(totals.get(pos, 0), total + size)
        recent_totals.append(totals)
        if not any(recent_totals):
            break
        max_bytes = max([max_bytes, *totals.values()])
    return max_bytes
