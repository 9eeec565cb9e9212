"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, then sequence packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory. The three filter stages return a subset
of the rows of `docs` and preserve all columns, regardless of their names. Null text is treated as empty, other
columns are nullable too, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from namewatch.llm.bpe import load_vocabulary
from namewatch.llm.documents import read_corpus_table
from namewatch.llm.exact_dedup import drop_exact_duplicates
from namewatch.llm.near_dedup import drop_near_duplicates
from namewatch.llm.packing import pack_documents
from namewatch.llm.queries import SEPARATOR_ID
from namewatch.llm.shingles import MinHash
from namewatch.llm.toxicity import drop_toxic, fit_toxicity
from namewatch.plans.lineage import materialize_with_cleanup


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Duplicate rows get the same prediction."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, MinHash(threshold=0.8, words=5))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and return its token ids as segments of packed 2048-token sequences."""
    return pack_documents(docs, load_vocabulary(), SEPARATOR_ID)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Once a stage has written its output, its intermediate tables and the previous output are deleted. The shared
    directory therefore holds at most two copies of the corpus at a time, and only the packed one at the end.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
