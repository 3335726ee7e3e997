"""Corpus table readers, and the keys for joining results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain-text documents with their declared language and source."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages."""
    return spark.read.schema(PAGES_SCHEMA).parquet(f"{data_dir}/pages.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read evaluation items, which must not leak into the training data."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(f"{data_dir}/benchmark.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key_columns() -> list[Column]:
    """Return ``doc_id`` and a ``text_hash`` that disambiguates rows with a null or duplicate id."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def document_join_condition(docs: DataFrame, results_df: DataFrame) -> Column:
    """Build the condition joining documents to stored results keyed by ``document_key_columns``."""
    same_text = F.xxhash64(docs["text"]) == results_df["text_hash"]
    return docs["doc_id"].eqNullSafe(results_df["doc_id"]) & same_text


def sample_per_label(df: DataFrame, label_column: str, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` rows per label, using the hash in the ``draw`` column.

    Each label's rows are hashed into ``sample_size`` buckets, and the row with the lowest ``draw``
    in each bucket is kept. Unlike a top-k per label, this avoids task skew on frequent labels.
    """
    buckets = df.groupBy(label_column, F.pmod("draw", F.lit(sample_size)))
    sampled_row = F.min(F.struct("draw", F.struct("*").alias("row")))["row"]
    return buckets.agg(sampled_row.alias("row")).select("row.*")
