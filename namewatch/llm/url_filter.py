"""Block and allow rules for urls, matched by an equi-join with built-in functions only.

Each url is expanded into the expressions `host suffix + path prefix` that some rule could equal. These are
joined with the rules on four bytes of their SHA-256 digest, and a hit is confirmed on the whole digest. So the
work per url does not grow with the number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.llm.documents import wrap_rows, lower_ascii, materialize_lookup
from namewatch.plans.joins import Lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_PREFIX_HEX_DIGITS = 8


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Every row of `pages` with the `host` and `path` of its `url`, the deciding `rule` and the `verdict`.

    The host follows the first `://` and has A-Z lower-cased. The path ends before `?` or `#`. Both are empty
    for a null url and one without `://`. Columns that already have one of the four names are replaced, and
    repeated rows stay repeated. A url may have any length, and no rows give no rows.

    `rules` has (host, path, verdict). A rule fits its host and all subdomains, if the url's path starts with the
    rule's; a null path fits all. The longest rule wins, then the one with the longer host, then block over
    allow. Where none fits, `rule` is null and the verdict is `default`. Rules without a host, or with another
    verdict than allow or block, are ignored.
    """
    urls = wrap_rows(
        pages, host=lower_ascii(_extract_url_part(1)), path=_extract_url_part(2)
    )
    # A path is empty or starts with a slash, which no host holds, so this names the pair.
    urls = urls.withColumn("address", F.concat("host", "path"))
    decisions = _find_best_matching_rules(urls.drop("row"), _build_rule_lookup(rules))
    judged = materialize_lookup(decisions, "address").annotate(urls)
    results = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule"),
        "verdict": F.coalesce("verdict", F.lit(default)),
    }
    others = [
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in results
    ]
    return judged.select(
        *others, *(column.alias(name) for name, column in results.items())
    )


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))


def _hash_host_path(host: Column, path: Column) -> Column:
    """The question mark, which neither part of a url can hold, keeps the two apart."""
    return F.sha2(F.concat(host, F.lit("?"), path), 256)


def _short(digest: Column | str) -> Column:
    return F.conv(F.substring(digest, 1, _PREFIX_HEX_DIGITS), 16, 10).cast("long")


def _count_host_labels(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _build_rule_lookup(rules: DataFrame) -> Lookup:
    host = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    usable = rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    described = usable.select(
        _short(_hash_host_path(host, path)).alias("prefix"),
        _hash_host_path(host, path).alias("rule_digest"),
        F.concat(host, path).alias("rule"),
        _count_host_labels(host).alias("labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )
    return materialize_lookup(described.distinct(), "prefix")


def _find_best_matching_rules(urls: DataFrame, rules: Lookup) -> DataFrame:
    """(address, rule, verdict) for the addresses that some rule fits."""
    # Neither list is longer than the longest rule.
    labels, lengths = rules.table.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()

    def up_to(most: Column, sizes: list[int]) -> Column:
        return F.explode(
            F.filter(F.lit(sizes).cast("array<int>"), lambda size: size <= most)
        )

    expressions = (
        urls.withColumn("n_labels", up_to(_count_host_labels(F.col("host")), labels))
        .withColumn("n_chars", up_to(F.length("path"), lengths))
        .withColumn(
            "suffix",
            F.call_function(
                "substring_index", F.col("host"), F.lit("."), -F.col("n_labels")
            ),
        )
        .select(
            "address",
            _hash_host_path(F.col("suffix"), F.left("path", "n_chars")).alias("digest"),
        )
    )
    hits = rules.join(expressions.withColumn("prefix", _short("digest")))
    # An equality would be made part of the join key, and the hash table would then hold whole digests as keys.
    confirmed = hits.filter(
        F.col("digest").between(F.col("rule_digest"), F.col("rule_digest"))
    )
    precedence = F.struct(
        F.length("rule"), "labels", F.col("verdict") == BLOCK, "rule", "verdict"
    )
    return (
        confirmed.groupBy("address")
        .agg(F.max(precedence).alias("best"))
        .select("address", "best.rule", "best.verdict")
    )
