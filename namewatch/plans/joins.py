"""Lookup joins that broadcast tables within a size threshold and fall back to salted joins above it."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from namewatch.functions.numbers import null_to_zero, total
from namewatch.plans.lineage import materialize

# Session config key for the broadcast threshold, compared with a table's measured size in bytes.
BROADCAST_LIMIT_SETTING = "spark.namewatch.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64
# Maximum size ratio of a derived table to its source, assuming a few short rows per source row.
_DERIVED_GROWTH = 4

# A key gets one salt bucket (lane) per ROWS_PER_LANE rows. Only the HOT_KEYS most frequent keys are salted,
# which bounds the broadcast key list; any other key holds less than 1/HOT_KEYS of the rows.
ROWS_PER_LANE = 10_000
MAX_LANES = 4096
HOT_KEYS = 10_000
# A stream cannot be counted in advance, so every streaming key gets this many salt buckets.
STREAM_LANES = 32

# The Bloom filter has one 64-bit word per row that fits the broadcast threshold, and at least this many.
MIN_FILTER_WORDS = 2**20
# With up to this many keys per word, the false positive rate is about 0.5%.
_KEYS_PER_FILTER_WORD = 2

# Arrays with up to this many items are scanned linearly instead of being deduplicated up front.
_SHORT_ARRAY_ITEMS = 512


@dataclass(frozen=True)
class TableSize:
    """Table size statistics, measured by `measure_table_size` or inferred from a source table."""

    rows: int
    most_bytes: int
    fits_broadcast: bool


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's maximum broadcast table size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def measure_table_size(table: DataFrame) -> TableSize:
    """Count a table's rows, estimate its uncompressed bytes and check them against the broadcast threshold."""
    row_count, size = table.agg(F.count("*"), _estimate_bytes(table)).first()
    return TableSize(
        row_count, size, size <= get_broadcast_threshold(table.sparkSession)
    )


def _estimate_bytes(table: DataFrame) -> Column:
    value_bytes = [
        null_to_zero(F.octet_length(F.col(name).cast("string")))
        for name in table.columns
    ]
    return total(sum(value_bytes, F.lit(_ROW_OVERHEAD_BYTES)))


def split_hot_keys(
    table: DataFrame, frequency_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split a materialized table into the hottest keys that fit a broadcast and the remaining rows, if any.

    When lookups are skewed, as word frequencies are, only a small fraction of them then needs a shuffle.
    """
    frequency_bucket = null_to_zero(F.floor(F.log2(frequency_col)))
    bucket_sizes = sorted(
        table.groupBy(frequency_bucket).agg(_estimate_bytes(table)).collect(),
        reverse=True,
    )
    for (bucket, _), cumulative_bytes in zip(
        bucket_sizes, accumulate(size for _, size in bucket_sizes)
    ):
        if cumulative_bytes > get_broadcast_threshold(table.sparkSession):
            return table.filter(frequency_bucket > bucket), table.filter(
                frequency_bucket <= bucket
            )
    return table, None


class Lookup:
    """A lookup table joined to a much larger DataFrame on `key`. Its size is measured lazily and cached."""

    def __init__(self, table: DataFrame, key: str, size: TableSize | None = None):
        self.table = table
        self.key = key
        self._size = size

    @property
    def size(self) -> TableSize:
        if self._size is None:
            self._size = measure_table_size(self.table)
        return self._size

    def measured(self) -> Self:
        """Measure the table size eagerly and return this lookup."""
        self._size = self.size
        return self

    def derive(
        self, table: DataFrame, key: str | None = None, *, growth: int = _DERIVED_GROWTH
    ) -> "Lookup":
        """Create a lookup for a derived table with at most `growth` times the bytes of this one.

        If that upper bound fits a broadcast, no job is run. Otherwise the table is materialized and measured separately.
        """
        max_bytes = self.size.most_bytes * growth
        if max_bytes <= get_broadcast_threshold(table.sparkSession):
            return Lookup(
                table, key or self.key, TableSize(self.size.rows, max_bytes, True)
            )
        return Lookup(materialize(table), key or self.key)

    def screen(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` by key without materializing it, allowing a few false positives per thousand unmatched rows.

        A lookup with too many keys for the Bloom filter is first reduced to the keys present in `df`, which
        costs an extra pass. The rows are shuffled only if the reduced lookup is still too large.
        """
        if self.size.fits_broadcast:
            return self._probe(df, "left_semi")
        if df.isStreaming or self._fits_filter():
            return bloom_prefilter(df, self.table, self.key)
        counts = materialize(
            df.groupBy(self.key).count().join(self.table, self.key, "left_semi")
        )
        matched_keys = Lookup(counts.select(self.key), self.key)
        if matched_keys.size.fits_broadcast or matched_keys._fits_filter():
            return matched_keys.screen(df)
        return salted_join(
            df, matched_keys.table, self.key, "left_semi", counts=counts
        ).select(*df.columns)

    def screen_items(
        self, df: DataFrame, items: Column, *keep: Column | str
    ) -> DataFrame:
        """Explode and prefilter the distinct `items` of each row, as in `screen`. Returns the `keep` columns and the key.

        Few items match, so deduplicating them first is mostly wasted work. For short arrays, only matching
        items are checked for duplicates.
        """
        if not self.size.fits_broadcast:
            return self.screen(
                df.select(*keep, F.explode(F.array_distinct(items)).alias(self.key))
            )
        short_array = F.when(
            F.array_size("_items") <= _SHORT_ARRAY_ITEMS, F.col("_items")
        )
        exploded = (
            df.select(*keep, items.alias("_items"))
            .withColumn("_short", short_array)
            .select(
                "*",
                F.posexplode(F.coalesce("_short", F.array_distinct("_items"))).alias(
                    "_place", self.key
                ),
            )
        )
        is_first = F.col("_short").isNull() | (
            F.array_position("_short", F.col("_key")) == F.col("_place") + 1
        )
        # Probe distinct keys: a duplicate item fails the condition and would be compared with every copy of its key.
        return (
            self._keys()
            ._probe(exploded, "left_semi", is_first)
            .drop("_items", "_short", "_place")
        )

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Remove the false positives left by `screen` or `screen_items`."""
        return (
            candidates
            if self.size.fits_broadcast
            else self._keys().join(candidates, "left_semi")
        )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the lookup (an exact semi join)."""
        return self.confirm(self.screen(df))

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup (an exact anti join). Only Bloom filter matches are shuffled."""
        if self.size.fits_broadcast:
            return self._probe(df, "left_anti")
        return self._keys()._join_possible_matches(df, "left_anti")

    def join(
        self, df: DataFrame, how: str = "inner", *, stored: bool = False
    ) -> DataFrame:
        """Join `df` (left side) with the lookup. Set `stored` if its rows are distinct and already materialized."""
        if self.size.fits_broadcast:
            return df.join(F.broadcast(self.table), self.key, how)
        if not (stored or df.isStreaming):
            df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        return salted_join(df, self.table, self.key, how).drop("_row")

    def annotate(self, df: DataFrame) -> DataFrame:
        """Left join `df` with a lookup that few rows match. Only Bloom filter matches are shuffled."""
        return (
            self.join(df, "left")
            if self.size.fits_broadcast
            else self._join_possible_matches(df, "left")
        )

    def _join_possible_matches(self, df: DataFrame, how: str) -> DataFrame:
        joined = salted_join(
            bloom_prefilter(df, self.table, self.key), self.table, self.key, how
        )
        unmatched = _join_bloom_filter(df, self.table, [self.key], "left_anti")
        return unmatched.unionByName(joined, allowMissingColumns=True)

    def _fits_filter(self) -> bool:
        return self.size.rows <= _KEYS_PER_FILTER_WORD * _bloom_word_count(
            self.table.sparkSession
        )

    def _keys(self) -> "Lookup":
        return self.derive(self.table.select(self.key).distinct(), growth=1)

    def _probe(
        self, df: DataFrame, how: str, condition: Column | bool = True
    ) -> DataFrame:
        """Probe the broadcast keys with each row. This runs for every token, and most tokens do not match.

        Spark looks up a long several times faster than a string, so the join key is a hash. The original keys
        are compared with `between`, since an equality predicate would become part of the join key.
        """
        keys = F.broadcast(self.table.select(F.col(self.key).alias("_key")))
        keys_match = (F.xxhash64(self.key) == F.xxhash64("_key")) & F.col(
            self.key
        ).between(F.col("_key"), F.col("_key"))
        return df.join(keys, keys_match & condition, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    counts: DataFrame | None = None,
    always_shuffle: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of `df` to spread them across tasks.

    Rows with a hot key are assigned to salt buckets by a hash of their content and partition ID, and that key's
    lookup rows are replicated to every bucket. `counts` holds (key, count) for at least the hot keys; without
    it, `df` is computed twice. `how` is one of inner, left, left_semi or left_anti. Spark may still broadcast a
    lookup whose files are small unless `always_shuffle` is set.
    """
    row_hash = F.xxhash64(
        key,
        *(field.name for field in df.schema if isinstance(field.dataType, AtomicType)),
    )
    if df.isStreaming:
        salt_count = F.lit(STREAM_LANES)
    else:
        row_hash = F.xxhash64(row_hash, F.spark_partition_id())
        hot_keys = F.broadcast(
            _hot_key_salt_counts(
                df.groupBy(key).count() if counts is None else counts, key
            )
        )
        df, lookup = df.join(hot_keys, key, "left"), lookup.join(hot_keys, key, "left")
        salt_count = F.when(F.col(key).isNull(), MAX_LANES).otherwise(
            F.coalesce("_lanes", F.lit(1))
        )
    salted = df.withColumn("_lane", F.pmod(row_hash, salt_count).cast("int"))
    replicated_lookup = lookup.filter(F.col(key).isNotNull()).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    if always_shuffle:
        replicated_lookup = replicated_lookup.hint("merge")
    return (
        salted.drop("_lanes")
        .join(replicated_lookup.drop("_lanes"), [key, "_lane"], how)
        .drop("_lane")
    )


def _hot_key_salt_counts(counts: DataFrame, key: str) -> DataFrame:
    salt_count = F.least(F.ceil(F.col("count") / ROWS_PER_LANE), F.lit(MAX_LANES)).cast(
        "int"
    )
    return (
        counts.filter(F.col("count") > ROWS_PER_LANE)
        .orderBy(F.desc("count"), key)
        .limit(HOT_KEYS)
        .select(key, salt_count.alias("_lanes"))
    )


def bloom_prefilter(df: DataFrame, lookup: DataFrame, *key: str) -> DataFrame:
    """Drop most rows whose key is not in `lookup` without shuffling `df`. There are no false negatives."""
    return _join_bloom_filter(df, lookup, key, "left_semi")


def _join_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join with a fixed-size Bloom filter in which each key of `lookup` sets two bits of one word."""
    word_index, bitmask = _bloom_position(key, _bloom_word_count(df.sparkSession))
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def _bloom_word_count(spark: SparkSession) -> int:
    return max(get_broadcast_threshold(spark) // _ROW_OVERHEAD_BYTES, MIN_FILTER_WORDS)


def _bloom_position(key: Sequence[str], length: int) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*key)
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.pmod(F.shiftright(key_hash, shift), 64).cast("int"),
        )
        for shift in (40, 48)
    )
    return F.pmod(key_hash, length), first_bit.bitwiseOR(second_bit)
