"""Document fingerprints by consistent weighted sampling, with built-in functions only.

A text is a bag of lower-cased words, weighted by their counts. Each sample of a fingerprint picks one word and
one step of its weight, such that two texts agree on it with probability sum(min weight) / sum(max weight): their
generalised Jaccard similarity (Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.llm.documents import text_or_empty

# Hexadecimal digits per sample. Different samples look alike once in 65,536 times.
_HEX_DIGITS_PER_SAMPLE = 4
# Samples that are aggregated in one row.
_BAND = 8
# A text's least draw is exponential with its total weight as the rate. Draws above this many times its mean are
# not worked out, which changes one sample in nine million.
_DRAW_LIMIT = 16.0


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """The `keys` columns and the `fingerprint` of each text, a string of four hexadecimal digits per sample.

    The fingerprint depends on the text alone. Null, empty and blank texts all have the same one. Rows that are
    equal in keys and text give one row, null keys are values like any other, and other columns are ignored.
    All words of a text of any length are sampled where they are read, so only the samples are shuffled. No rows
    give no rows.
    """
    if samples < 1 or samples % _BAND:
        raise ValueError(f"samples must be a positive multiple of {_BAND}")
    carried = [f"key_{number}" for number in range(len(keys))]
    texts = (
        docs.select(*keys, text_or_empty())
        .toDF(*carried, "text")
        .withColumn("content", F.xxhash64("text"))
    )
    draws = _with_sample_draws(_weighted_terms(texts), samples)
    # A draw is a function of its word and step alone, so equal least draws mean equal samples.
    least = (
        F.min(F.when(F.col("sample") % _BAND == place, F.col("draw")))
        for place in range(_BAND)
    )
    digits = F.concat(
        *(
            F.lpad(
                F.hex(F.pmod(F.xxhash64(draw), 16**_HEX_DIGITS_PER_SAMPLE)),
                _HEX_DIGITS_PER_SAMPLE,
                "0",
            )
            for draw in least
        )
    )
    return (
        draws.groupBy(
            *carried,
            "content",
            (F.col("sample") - F.col("sample") % _BAND).alias("band"),
        )
        .agg(digits.alias("digits"))
        .groupBy(*carried, "content")
        .agg(F.sort_array(F.collect_list(F.struct("band", "digits"))).alias("bands"))
        .select(*carried, F.lower(F.array_join("bands.digits", "")))
        .toDF(*keys, "fingerprint")
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """The share of samples on which two fingerprints agree, which estimates the similarity of their texts."""
    ours, theirs = (
        F.regexp_extract_all(side, F.lit("." * _HEX_DIGITS_PER_SAMPLE), 0)
        for side in (first, second)
    )
    agreeing = F.filter(
        F.zip_with(ours, theirs, lambda left, right: left == right), lambda same: same
    )
    return F.array_size(agreeing) / (F.length(first) / _HEX_DIGITS_PER_SAMPLE)


def _weighted_terms(texts: DataFrame) -> DataFrame:
    """Replace `text` by one row (term, weight, total) per distinct word, counted by sorting within the row."""
    words = F.array_remove(F.split(F.lower("text"), r"\s+"), "")
    terms = F.col("terms")

    def ends_run(place: Column) -> Column:
        return ~F.get(terms, place).eqNullSafe(F.get(terms, place - 1))

    return (
        texts.withColumn(
            "terms", F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
        )
        .drop("text")
        .withColumn(
            "terms",
            F.when(F.array_size(terms) > 0, terms).otherwise(
                F.array(F.xxhash64(F.lit("")))
            ),
        )
        .withColumn(
            "ends", F.filter(F.sequence(F.lit(1), F.array_size(terms)), ends_run)
        )
        # Unlike the plain form, the outer one makes the optimizer add no filter that would build the array again.
        .select("*", F.posexplode_outer("ends").alias("run", "end"))
        .withColumns(
            {
                "term": F.get(terms, F.col("end") - 1),
                "weight": F.col("end")
                - F.coalesce(F.get("ends", F.col("run") - 1), F.lit(0)),
                "total": F.array_size(terms),
            }
        )
        .drop("terms", "ends", "run", "end")
    )


def _hash_to_uniforms(bits: Column) -> tuple[Column, Column]:
    """Two independent numbers between 0 and 1, from the halves of a 64-bit hash."""
    return tuple(
        (half + 0.5) * 2.0**-32
        for half in (F.shiftrightunsigned(bits, 32), bits.bitwiseAND(2**32 - 1))
    )


def _with_sample_draws(terms: DataFrame, samples: int) -> DataFrame:
    """Add (sample, draw) for the terms whose draw has a chance to be the least of its sample.

    c is the sum of two exponentials, so it is Gamma(2, 1) and the first one's share u2 is uniform. With another
    uniform u1, r = -ln(u1 u2) is Gamma(2, 1) and beta = -ln(u1) / r is uniform, and all three are independent. The
    weight lies on step t = floor(ln(weight) / r + beta) and draws c / exp(r (t - beta + 1)) = c u2 exp(-r t).

    So a weight of 1 just draws the first exponential. Logarithms are slow, and a bound without them is tested first.
    """
    weight = F.col("weight")
    first = F.col("first")
    r = F.col("r")
    (u0, u1), (u3, _) = _hash_to_uniforms(F.col("bits")), _hash_to_uniforms(
        F.xxhash64("bits")
    )
    at_least = F.when(weight == 1, u0).otherwise(u0 * u1 / weight)
    c = first - F.log(u3)
    step = F.floor(F.log(weight / u1) / r)
    return (
        terms.withColumn(
            "sample", F.explode_outer(F.sequence(F.lit(0), F.lit(samples - 1)))
        )
        .withColumn("bits", F.xxhash64(F.col("term").bitwiseXOR(F.col("sample"))))
        .filter(at_least * F.col("total") < _DRAW_LIMIT)
        .withColumn("first", -F.log1p(-u0))
        .withColumn("r", F.when(weight > 1, -F.log(u1 * first / c)))
        .withColumn(
            "draw", F.when(weight == 1, first).otherwise(first * F.exp(-r * step))
        )
    )
