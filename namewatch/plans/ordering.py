"""Ranking and running aggregates per group that avoid sending a skewed group to a single task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from namewatch.functions.numbers import null_to_zero
from namewatch.plans.joins import Lookup
from namewatch.plans.lineage import materialize

SortOrder = Sequence[Column | str]

# Groups with at most this many rows are sorted by one task. Larger groups are range-partitioned into blocks.
SMALL_GROUP_ROWS = 100_000


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based `rank` column.

    Spark applies the limit in every input partition before the shuffle (for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a skewed group sends few rows to its task.
    """
    if not group_cols:
        df = df.orderBy(*order).limit(n)
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= n)


def latest_per_group(
    df: DataFrame, group_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per group, keeping the row with the greatest values in the `by` columns."""
    window = Window.partitionBy(*group_cols).orderBy(*map(F.desc, by))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the preceding rows of a group, with a function to merge partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec, initial_value: Column) -> Column:
        """Aggregate over `window` and merge with `initial_value`, the result for the rows before the window."""
        return self.combine(initial_value, self.aggregate(self.value).over(window))


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over all preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: null_to_zero(left) + null_to_zero(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over all preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def min_before(value: Column) -> RunningAggregate:
    """Build a running minimum over all preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the rows that precede each row in its group.

    Group sizes are counted first. Small groups use a plain window, so only large groups incur the cost of
    range partitioning. `order` must be a total order within each group, and group columns must not be null.
    """
    if not group_cols:
        return _scan_in_blocks(df, group_cols, order, columns)
    keyed = materialize(df).withColumn("_group", F.xxhash64(*group_cols))
    skewed_keys = Lookup(
        keyed.groupBy("_group").count().filter(F.col("count") > SMALL_GROUP_ROWS),
        "_group",
    )
    if skewed_keys.size.rows == 0:
        return _scan_with_window(keyed.drop("_group"), group_cols, order, columns)
    small_groups = skewed_keys.exclude(keyed).drop("_group")
    large_groups = skewed_keys.restrict(keyed).drop("_group")
    return _scan_with_window(small_groups, group_cols, order, columns).unionByName(
        _scan_in_blocks(large_groups, group_cols, order, columns)
    )


def _preceding_window(group_cols: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _scan_with_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = _preceding_window(group_cols, order)
    initial_value = F.lit(None)
    return df.withColumns(
        {name: agg.over(window, initial_value) for name, agg in columns.items()}
    )


def _scan_in_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Range-partition into evenly sized blocks, prefix-scan each, and merge in the preceding blocks' subtotals.

    The blocks are materialized because their range boundaries are sampled and must not change between uses.
    """
    block_keys = [*group_cols, "_block"]
    blocks = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    subtotals = blocks.groupBy(*block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    block_window = _preceding_window(group_cols, ["_block"])
    row_window = _preceding_window(block_keys, order)
    prefix_aggregates = subtotals.withColumns(
        {
            name: agg.aggregate(F.col(name)).over(block_window)
            for name, agg in columns.items()
        }
    )
    result_cols = {
        name: agg.over(row_window, F.col(name)) for name, agg in columns.items()
    }
    return (
        blocks.join(prefix_aggregates, block_keys)
        .withColumns(result_cols)
        .drop("_block")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    name: str,
    *,
    at_most: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group. `at_most` is a guaranteed upper bound on group size, if known."""
    if at_most is not None and at_most <= SMALL_GROUP_ROWS:
        window = Window.partitionBy(*group_cols).orderBy(*order)
        return df.withColumn(name, F.row_number().over(window).cast("long"))
    indexed = with_running_aggregates(
        df, group_cols, order, **{name: sum_before(F.lit(1))}
    )
    return indexed.withColumn(name, F.col(name) + 1)
