"""Hilbert curve clustering, so that a filter on any clustering column can skip most shards.

Each column is bucketed into quantile cells of roughly equal row count. Rows are sorted by the Hilbert index of their
cells and split into contiguous shards. Rows that are close on the curve are close in every column, so each shard
covers a narrow range of each, which Parquet records in its footer statistics.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namewatch.functions.numbers import safe_int_divide
from namewatch.llm.documents import wrap_rows, row_key
from namewatch.plans.lineage import materialize, temporary_results
from namewatch.plans.ordering import sum_before, with_running_aggregates

# The Hilbert state transition table has n * 4^n entries for n dimensions.
MAX_DIMENSIONS = 5
# monotonically_increasing_id() stores the partition id above this many low bits.
_ROW_BITS = 33


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    num_shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add each row's Hilbert index (`curve`), zero-based `shard`, and consecutive zero-based `slot` in that shard.

    Shard row counts differ by at most one. With a `weight`, such as text size in bytes, each shard's total is
    instead within one row's weight of the mean; nulls and weights below 1 count as 1. Dimensions may have any
    orderable primitive type, and nulls sort first. Within a cell, identical texts are adjacent and ordered by id.
    Groups of any size can be split across shards, and duplicate rows get distinct slots. Existing columns with one
    of the three output names are replaced. If there are too few rows, or none, some shards stay empty.
    """
    if (
        num_shards < 1
        or not 1 <= len(dimensions) <= MAX_DIMENSIONS
        or not 1 <= bits <= 12
    ):
        raise ValueError(
            f"sharding takes at least 1 shard, 1 to {MAX_DIMENSIONS} dimensions and 1 to 12 bits"
        )
    axes = {
        f"axis{index}": F.col(axis) if isinstance(axis, str) else axis
        for index, axis in enumerate(dimensions)
    }
    weight = F.lit(1) if weight is None else F.greatest(weight, F.lit(1))
    wrapped_docs = wrap_rows(docs, key=row_key(), weight=weight.cast("long"), **axes)
    curve_index = hilbert_index(_quantile_cells(wrapped_docs.select(*axes), bits), bits)

    # Sorting on the input partition id lets large groups of duplicate rows be split. Range boundaries are sampled,
    # so materialize the result to keep them stable.
    sort_keys = ["curve", "key.content", "key.id", "origin"]
    sorted_docs = materialize(
        wrapped_docs.select(
            "row",
            "key",
            "weight",
            curve_index.alias("curve"),
            F.spark_partition_id().alias("origin"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            "row", "weight", "curve", F.monotonically_increasing_id().alias("number")
        )
    ).withColumn("block", F.shiftright("number", _ROW_BITS))
    position, shard_starts = _compute_global_positions(sorted_docs, num_shards)

    boundary_index = _binary_search_floor(list(shard_starts.values()), position)
    shard_cols = {
        "curve": F.col("curve"),
        "shard": F.get(_longs(shard_starts), boundary_index).cast("int"),
        "slot": position - F.get(_longs(shard_starts.values()), boundary_index),
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in shard_cols
    ]
    return sorted_docs.select(
        *passthrough_cols, *(column.alias(name) for name, column in shard_cols.items())
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write `assign_shards` output to `shard=N` partitions under `path`. It is already sorted, so needs no shuffle."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def compute_shard_ranges(sharded_docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for data skipping: `n_rows`, `<column>_min` and `<column>_max`."""
    min_max_aggs = [
        agg_fn(name).alias(f"{name}_{agg_fn.__name__}")
        for name in columns
        for agg_fn in (F.min, F.max)
    ]
    return sharded_docs.groupBy("shard").agg(
        F.count("*").alias("n_rows"), *min_max_aggs
    )


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of the given cell coordinates, each of which must be below `2 ** bits`."""
    num_corners = 2 ** len(cells)
    digits, states = map(_longs, zip(*_build_hilbert_transitions(len(cells))))

    def apply_transition(acc: Column, level: Column) -> Column:
        corner = sum(
            F.getbit(acc.cells[axis], level).cast("int") * 2**axis
            for axis in range(len(cells))
        )
        transition = (acc.state * num_corners + corner).cast("int")
        return make_accumulator(
            acc.cells, acc.curve * num_corners + digits[transition], states[transition]
        )

    def make_accumulator(
        coordinates: Column, curve_index: Column, state: Column
    ) -> Column:
        return F.struct(
            coordinates.alias("cells"), curve_index.alias("curve"), state.alias("state")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.lit(list(reversed(range(bits)))),
        make_accumulator(F.array(*cells), zero, zero),
        apply_transition,
    ).curve


def _build_hilbert_transitions(num_dims: int) -> list[tuple[int, int]]:
    """Build the table that maps each (state, hypercube corner) to its traversal order and the next state.

    A state encodes the curve's entry corner and exit axis (Hamilton, "Compact Hilbert Indices", 2006).
    """
    num_corners = 2**num_dims

    def to_gray_code(value: int) -> int:
        return value ^ value >> 1

    def rotate_left(corner: int, axis: int) -> int:
        return (corner << axis + 1 | corner >> num_dims - axis - 1) % num_corners

    transitions = {}
    for state in range(num_dims * num_corners):
        axis, entry = divmod(state, num_corners)
        for digit in range(num_corners):
            subcube_entry = to_gray_code((digit - 1) // 2 * 2) if digit else 0
            odd_digit = (digit - 1) | 1
            subcube_axis = (odd_digit ^ odd_digit + 1).bit_length() - 1 if digit else 0
            next_state = (axis + subcube_axis + 1) % num_dims * num_corners + (
                entry ^ rotate_left(subcube_entry, axis)
            )
            transitions[state, entry ^ rotate_left(to_gray_code(digit), axis)] = (
                digit,
                next_state,
            )
    return [transitions[key] for key in sorted(transitions)]


def _quantile_cells(points: DataFrame, bits: int) -> list[Column]:
    """Return one expression per column that maps a value to one of `2 ** bits` quantile cells by its midrank."""
    axes, count = points.columns, F.col("count")
    with temporary_results(points.sparkSession):
        value_counts = points.groupingSets([[axis] for axis in axes], *axes).agg(
            F.grouping_id().alias("which"), F.count("*").alias("count")
        )
        ranked = with_running_aggregates(
            value_counts, [], ["which", *axes], before=sum_before(count)
        )
        # Each column's values are contiguous in this order and its counts sum to the row count, so the running
        # total modulo the row count is the rank within the column.
        num_rows = points.count() or 1
        cell = F.floor((F.col("before") % num_rows + count / 2) / num_rows * 2**bits)
        cell_minimums = (
            ranked.groupBy(cell.alias("cell"))
            .agg(*(F.min(axis).alias(axis) for axis in axes))
            .collect()
        )

    def bucketize(axis: str) -> Column:
        lower_bounds = sorted(
            (row.cell, row[axis]) for row in cell_minimums if row[axis] is not None
        )
        matched_cell = F.get(
            _longs(cell for cell, _ in lower_bounds),
            _binary_search_floor([value for _, value in lower_bounds], F.col(axis)),
        )
        return F.when(F.col(axis).isNotNull(), matched_cell).otherwise(0)

    return list(map(bucketize, axes))


def _compute_global_positions(
    sorted_docs: DataFrame, num_shards: int
) -> tuple[Column, dict[int, int]]:
    """Return an expression for each row's global position, and the start position of each non-empty shard.

    Collects one subtotal per sorted partition (`block`) and one position per shard, without reading the texts.
    """
    subtotals = sorted(
        sorted_docs.groupBy("block").agg(F.count("*"), F.sum("weight")).collect()
    )
    partition_ids, counts, weights = zip(*subtotals) if subtotals else ([0], [0], [0])
    partition_index = _binary_search_floor(partition_ids, F.col("block"))
    position = (
        _longs(accumulate(counts, initial=0))[partition_index]
        + F.col("number") % 2**_ROW_BITS
    )
    running_weight = F.sum("weight").over(Window.partitionBy("block").orderBy("number"))
    preceding_weight = (
        _longs(accumulate(weights, initial=0))[partition_index]
        + running_weight
        - F.col("weight")
    )
    shard = safe_int_divide(
        preceding_weight.cast("decimal(20)") * num_shards, F.lit(sum(weights))
    )
    shard_starts = (
        sorted_docs.select(shard.alias("shard"), position.alias("position"))
        .groupBy("shard")
        .min("position")
    )
    return position, dict(sorted(shard_starts.collect()))


def _longs(numbers: Iterable[int]) -> Column:
    """Build a constant `array<bigint>` column, passing all values to Spark in a single call."""
    return F.from_json(F.lit(str(list(numbers))), "array<bigint>")


def _binary_search_floor(sorted_values: Sequence, value: Column) -> Column:
    """Binary search for the index of the last item that is at most `value`, returning 0 if there is none."""
    if not sorted_values:
        return F.lit(0)
    items = (
        _longs(sorted_values)
        if type(sorted_values[0]) is int
        else F.lit(list(sorted_values))
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(items, index + step) <= value, index + step).otherwise(
            index
        )

    return F.aggregate(
        F.lit([2**power for power in reversed(range(len(sorted_values).bit_length()))]),
        F.lit(0),
        advance,
    )
