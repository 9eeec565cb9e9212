"""Small test corpora and helpers. All texts are synthetic."""

import os
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.llm.bpe import DEFAULT_TOKENIZER
from namewatch.llm.documents import SCHEMAS
from namewatch.sources.tables import table_path
from tests.support.builders import make_df

# Names that the operators use for intermediate and output columns, plus one that needs quoting.
CLASHING_NAMES = (
    "row key hash count rank kept score node block weight pool _lane _key a.b".split()
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def words(seed: object, count: int) -> list[str]:
    """Generate deterministic random words that are effectively unique to the seed."""
    rng = Random(str(seed))
    return ["".join(rng.choices("abcdefghilmnoprstu", k=7)) for _ in range(count)]


def generate_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def load_sample_texts(data_dir: str) -> dict[int, str]:
    return dict(
        zip(
            *run_corpus_sql(
                "SELECT doc_id, coalesce(text, '') FROM documents", data_dir
            )
            .to_pydict()
            .values()
        )
    )
