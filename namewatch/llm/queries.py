"""Queries that run the corpus operators on a data directory. Long outputs are hashed so runs can be compared."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.llm.bpe import decode_documents, encode_documents, load_vocabulary
from namewatch.llm.documents import read_corpus_table, text_or_empty
from namewatch.llm.exact_dedup import find_exact_duplicates
from namewatch.llm.html_text import extract_main_text
from namewatch.llm.line_dedup import remove_repeated_blocks
from namewatch.llm.near_dedup import find_near_duplicates
from namewatch.llm.packing import pack_documents
from namewatch.llm.sharding import assign_shards
from namewatch.llm.shingles import MinHash
from namewatch.llm.toxicity import fit_toxicity, score_documents
from namewatch.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from namewatch.sources.literals import create_literal_df

# Token id that terminates each document in a packed sequence.
SEPARATOR_ID = 1
# URL filter rules as (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
_ID_BYTES = 8


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHash(threshold)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding a third of the labels out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "passages"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    duplicate_groups = find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep="largest"
    )
    return duplicate_groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2("text", 256).alias("text_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and of the decoded text."""
    vocabulary = load_vocabulary(tokenizer)
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return decode_documents(encoded.select("doc_id", "ids"), vocabulary).select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page's URL and return the verdict and the deciding rule."""
    rules = create_literal_df(
        spark, URL_RULES, verdict="string", host="string", path="string"
    )
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token training sequences and return the placement of each piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, load_vocabulary(tokenizer), SEPARATOR_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and report the source of each removed block."""
    return remove_repeated_blocks(read_corpus_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by language, source and size.

    `law` names the balancing metric. `grown_shard` is null because changing the shard count moves every boundary.
    """
    size = F.octet_length(text_or_empty()).cast("long") + _ID_BYTES
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"),
        ["lang", "source", size],
        shards,
    ).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
