"""Entity rankings, sorted by count descending, then by type and name in UTF-16 order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.functions import wording
from namewatch.functions.text import encode_utf16
from namewatch.operators.dictionary import Dictionary
from namewatch.plans.ordering import top_n_per_group, with_row_number

DEFAULT_TOP_K = 10


def ranking_order() -> list[Column]:
    """Return the sort keys shared by all rankings. Each entity has one count, so ties cannot occur."""
    return [F.desc("n"), encode_utf16("entity_type"), encode_utf16("entity_name")]


def validate_top_k(k: int) -> None:
    """Raise ValueError if `k` is less than 1."""
    if k < 1:
        raise ValueError(wording.TOP_K_NOT_POSITIVE)


def rank_entities(
    counts: DataFrame, dictionary: Dictionary, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `rank` to the entity counts, partitioned by the `within` columns.

    The dictionary size bounds the rows in a ranking, so it determines whether to use a distributed sort.
    """
    ranked = with_row_number(
        counts, within, ranking_order(), "rank", at_most=dictionary.size.rows
    )
    return _reorder_rank_columns(ranked, within)


def get_top_entities(
    counts: DataFrame, k: int = DEFAULT_TOP_K, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows per group in `rank_entities` order, without a full sort."""
    validate_top_k(k)
    return _reorder_rank_columns(
        top_n_per_group(counts, within, ranking_order(), k), within
    )


def _reorder_rank_columns(ranked: DataFrame, within: Sequence[str]) -> DataFrame:
    return ranked.select(*within, "rank", *ranked.drop(*within, "rank").columns)
