"""Exact co-occurrence counts for pairs and triples of names mentioned in the same post."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.operators.dictionary import Dictionary
from namewatch.operators.matching import POST_MARKER, find_mentions_with_markers
from namewatch.operators.posts import filter_valid_posts
from namewatch.plans.concurrency import repartition_for_parallelism
from namewatch.plans.joins import Lookup, salted_join
from namewatch.plans.lineage import materialize

# Posts with more names than this are "wide": their pair generation is split across tasks to avoid skew.
NARROW_POST_NAMES = 128

# Minimum support, in posts, for a pair to be reported. Wide-post handling requires a value greater than one.
MIN_SHARED_POSTS = 2


class Baskets:
    """The distinct names each post mentions across its valid captures, materialized once for reuse."""

    def __init__(self, posts: DataFrame, dictionary: Dictionary):
        mentions = materialize(
            find_mentions_with_markers(
                filter_valid_posts(posts), dictionary, "post_id"
            ).distinct()
        )
        is_marker = F.col("name") == POST_MARKER
        self._dictionary = dictionary
        self._posts = mentions.filter(is_marker)
        self._members = mentions.filter(~is_marker)
        self._supports = materialize(self._members.groupBy("name").count())

    def count_posts(self) -> int:
        """Count posts that have a valid capture, including those with no mentions."""
        return self._posts.count()

    def support(self, name: str = "name", count_col: str = "n_posts") -> Lookup:
        """Return a lookup of post counts per mentioned name, using the given column names."""
        return self._dictionary.derive(self._supports.toDF(name, count_col), name)

    def members(self, min_posts: int = 1) -> DataFrame:
        """Return (name, post_id) for names mentioned in at least `min_posts` posts."""
        if min_posts <= 1:
            return self._members.select("name", "post_id")
        frequent_names = self.support().table.filter(F.col("n_posts") >= min_posts)
        return self._dictionary.derive(frequent_names.select("name")).join(
            self._members, "left_semi", stored=True
        )

    def pairs(self, min_posts: int = MIN_SHARED_POSTS) -> DataFrame:
        """Return (name_a, name_b, n_both), with name_a < name_b, for pairs found in at least `min_posts` posts."""
        return count_pairs(self.members(min_posts), min_posts)

    def with_supports(self, pairs: DataFrame) -> DataFrame:
        """Add each name's individual post count to `pairs` as n_a and n_b."""
        return self.support("name_b", "n_b").join(
            self.support("name_a", "n_a").join(pairs)
        )


def count_pairs(mentions: DataFrame, min_posts: int = MIN_SHARED_POSTS) -> DataFrame:
    """Count the posts in which each pair of names co-occurs, given distinct (post_id, name) rows.

    Narrow posts produce a bounded number of pairs per mention, which are pre-aggregated before the shuffle.
    For wide posts, a pair found in two or more posts must occur outside its first name's widest post. That
    post is therefore not expanded for that name, only joined afterwards to the pairs found elsewhere. A post
    that mentions the entire dictionary then costs no more than its own rows.
    """
    if min_posts < MIN_SHARED_POSTS:
        raise ValueError(f"min_posts must be at least {MIN_SHARED_POSTS}")
    post_widths = mentions.groupBy("post_id").agg(F.count("*").alias("width"))
    wide_posts = Lookup(
        materialize(post_widths.filter(F.col("width") > NARROW_POST_NAMES)), "post_id"
    )
    if wide_posts.size.rows == 0:
        return _aggregate_pair_counts(_narrow_pairs(mentions)).filter(
            F.col("n_both") >= min_posts
        )

    wide_mentions = materialize(wide_posts.join(mentions))
    widest_per_name = materialize(
        wide_mentions.groupBy("name").agg(
            F.max(F.struct("width", "post_id"))["post_id"].alias("post_id")
        )
    )
    candidate_pairs = _narrow_pairs(wide_posts.join(mentions, "left_anti")).unionByName(
        _tiled_pairs(
            wide_mentions.join(widest_per_name, ["name", "post_id"], "left_anti"),
            wide_mentions,
        )
    )
    membership_flags = wide_mentions.select(
        "post_id", F.col("name").alias("name_b"), F.lit(1).alias("in_widest")
    )
    return (
        salted_join(
            materialize(_aggregate_pair_counts(candidate_pairs)),
            widest_per_name.toDF("name_a", "post_id"),
            "name_a",
            "left",
        )
        .join(membership_flags, ["post_id", "name_b"], "left")
        .select(
            "name_a",
            "name_b",
            (F.col("n_both") + F.coalesce("in_widest", F.lit(0))).alias("n_both"),
        )
        .filter(F.col("n_both") >= min_posts)
    )


def _aggregate_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("name_a", "name_b").agg(F.count("*").alias("n_both"))


def _collect_sorted_names(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("post_id").agg(
        F.sort_array(F.collect_list("name")).alias("rest")
    )


def _explode_next_name(df: DataFrame, output_col: str) -> DataFrame:
    """Explode the sorted array `rest` into `output_col`, keeping only the subsequent names in `rest`."""
    exploded = df.select("*", F.posexplode("rest").alias("_taken", output_col))
    return exploded.withColumn(
        "rest", F.slice("rest", F.col("_taken") + 2, F.array_size("rest"))
    ).drop("_taken")


def _narrow_pairs(mentions: DataFrame) -> DataFrame:
    return _explode_next_name(
        _explode_next_name(_collect_sorted_names(mentions), "name_a"), "name_b"
    ).select("name_a", "name_b")


def _tiled_pairs(firsts: DataFrame, seconds: DataFrame) -> DataFrame:
    """Generate name pairs for wide posts in bounded-size tiles distributed across the cluster."""
    n_chunks = F.ceil(F.col("width") / NARROW_POST_NAMES)

    def group_into_chunks(mentions: DataFrame, names: str) -> DataFrame:
        chunk = F.pmod(F.xxhash64("name"), n_chunks).alias("chunk")
        return mentions.groupBy("post_id", "width", chunk).agg(
            F.collect_list("name").alias(names)
        )

    join_keys = ["post_id", "width", "chunk"]
    replicated = group_into_chunks(firsts, "firsts").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    )
    return (
        repartition_for_parallelism(replicated, *join_keys)
        .join(group_into_chunks(seconds, "seconds"), join_keys)
        .select(F.explode("firsts").alias("name_a"), "seconds")
        .select("name_a", F.explode("seconds").alias("name_b"))
        .filter(F.col("name_a") < F.col("name_b"))
    )


def compute_pair_lift(baskets: Baskets) -> DataFrame:
    """Compute `lift` for each name pair: observed co-occurrences divided by those expected under independence."""
    lift = (
        F.col("n_both").cast("double")
        * baskets.count_posts()
        / F.col("n_a")
        / F.col("n_b")
    )
    pairs = baskets.with_supports(baskets.pairs())
    return pairs.select("name_a", "name_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def mine_association_rules(
    baskets: Baskets,
    min_posts: int = 3,
    posts_per_case: int = 5000,
    premises_per_case: int = 5,
) -> DataFrame:
    """Mine association rules level by level (Apriori), with one or two antecedent names and one consequent.

    A rule must hold in at least `min_posts` posts, with relative support of at least 1 / `posts_per_case` and
    confidence of at least 1 / `premises_per_case`. Because the support threshold scales with the post count,
    the number of frequent names, and therefore the basket size, does not grow with the data.
    """
    n_posts = baskets.count_posts()
    min_support = max(min_posts, ceil(n_posts / posts_per_case))
    pairs = materialize(baskets.pairs(min_support))
    pair_antecedents = pairs.select(
        _antecedent("name_a", "name_b"), F.col("n_both").alias("n_premise")
    )
    frequent_pairs = Lookup(pair_antecedents, "premise")
    triples = _count_triples(baskets.members(min_support), frequent_pairs).filter(
        F.col("n_all") >= min_support
    )

    pair_rules = _generate_rules(
        pairs.withColumnRenamed("n_both", "n_all"), ["name_a", "name_b"]
    )
    triple_rules = _generate_rules(triples, ["name_a", "name_b", "name_c"])
    rules = (
        baskets.support("premise", "n_premise")
        .join(pair_rules)
        .unionByName(frequent_pairs.join(triple_rules))
    )
    confident_rules = rules.filter(
        F.col("n_all") * premises_per_case >= F.col("n_premise")
    )
    confidence = F.col("n_all") / F.col("n_premise")
    return (
        baskets.support("conclusion", "n_conclusion")
        .join(confident_rules)
        .select(
            "premise",
            "conclusion",
            "n_premise",
            "n_all",
            confidence.alias("confidence"),
            (confidence * n_posts / F.col("n_conclusion")).alias("lift"),
        )
    )


def _antecedent(*names: str) -> Column:
    return F.concat_ws(" ", *names).alias("premise")


def _count_triples(mentions: DataFrame, frequent_pairs: Lookup) -> DataFrame:
    """Count triples whose pairs are all frequent. By the Apriori property, no other triple can be frequent."""

    def filter_by_frequent_pair(
        df: DataFrame, first_col: str, second_col: str
    ) -> DataFrame:
        return frequent_pairs.screen(
            df.select("*", _antecedent(first_col, second_col))
        ).drop("premise")

    # To avoid skew, shuffle wide baskets by first name before generating pairs, then by pair before generating triples.
    exploded = _explode_next_name(_collect_sorted_names(mentions), "name_a")
    is_wide = F.array_size("rest") > NARROW_POST_NAMES
    pairs = _explode_next_name(
        exploded.filter(~is_wide).union(
            repartition_for_parallelism(exploded.filter(is_wide), "post_id", "name_a")
        ),
        "name_b",
    )
    pair_suffixes = (
        filter_by_frequent_pair(pairs, "name_a", "name_b")
        .filter(F.array_size("rest") > 0)
        .groupBy("name_a", "name_b", "rest")
        .count()
    )
    triples = filter_by_frequent_pair(
        filter_by_frequent_pair(
            _explode_next_name(pair_suffixes, "name_c"), "name_a", "name_c"
        ),
        "name_b",
        "name_c",
    )
    return triples.groupBy("name_a", "name_b", "name_c").agg(
        F.sum("count").alias("n_all")
    )


def _generate_rules(itemsets: DataFrame, names: list[str]) -> DataFrame:
    """Generate one rule per name in each itemset, with that name as consequent and the rest as antecedent."""
    rule_structs = [
        F.struct(
            _antecedent(*(other for other in names if other != name)),
            F.col(name).alias("conclusion"),
        )
        for name in names
    ]
    return itemsets.select(F.inline(F.array(*rule_structs)), "n_all")
