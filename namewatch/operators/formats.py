"""Profile the JSON paths and types in feed responses to detect schema drift before it breaks parsing."""

import json
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROOT, _INVALID = "$", "invalid"
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_json_schema(fetches: DataFrame) -> DataFrame:
    """Count values, distinct fetches and distinct feeds per path and json_type, with first and last seen times.

    Paths start at '$'; object members append '.key' and array elements append '[]'. Malformed JSON counts as one
    'invalid' value. Each body is reduced to counts map-side, so no body text is shuffled.
    """
    time_range = (
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return (
        fetches.where(F.col("body").isNotNull())
        .select(
            "fetch_id",
            "url",
            "fetched_at",
            _count_json_values(F.make_valid_utf8("body")).alias("counts"),
        )
        .dropDuplicates(["fetch_id"])
        .select(
            "url",
            F.inline("counts"),
            *(F.col("fetched_at").alias(name) for name in ("first_seen", "last_seen")),
        )
        .groupBy("path", "json_type", "url")
        .agg(F.sum("n").alias("n"), F.count("*").alias("fetches"), *time_range)
        .groupBy("path", "json_type")
        .agg(
            F.sum("n").alias("n_values"),
            F.sum("fetches").alias("n_fetches"),
            F.count("*").alias("n_feeds"),
            *time_range,
        )
    )


def _count_json_values(body: Column) -> Column:
    """Count the values in a JSON body by path and type.

    Uses a pandas UDF because built-in functions would need one pass per nesting level. The UDF is a closure,
    so it is serialised to the executors by value.
    """

    def count_values(text: str) -> list[dict]:
        counts = Counter()
        try:
            # parse_constant=int rejects NaN and Infinity, which Python would otherwise accept.
            stack = [(_ROOT, json.loads(text, parse_int=float, parse_constant=int))]
        except (ValueError, RecursionError):
            stack, counts[_ROOT, _INVALID] = [], 1
        while stack:
            path, value = stack.pop()
            counts[path, _JSON_TYPES[type(value)]] += 1
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", member) for key, member in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", element) for element in value]
        # A JSON escape can produce an unpaired surrogate, which cannot be encoded as UTF-8.
        return [
            {
                "path": path.encode(errors="replace").decode(),
                "json_type": json_type,
                "n": n,
            }
            for (path, json_type), n in counts.items()
        ]

    @F.pandas_udf("array<struct<path string, json_type string, n bigint>>")
    def count_values_udf(texts: pd.Series) -> pd.Series:
        return texts.map(count_values)

    return count_values_udf(body)
