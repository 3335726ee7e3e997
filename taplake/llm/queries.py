"""Queries that run each operator with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables defined in ``taplake.llm.corpus``. Large outputs are
returned as digests so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.llm import (
    corpus,
    decontamination,
    language,
    pieces,
    pii,
    quality,
    repeats,
    sharding,
    simhash,
)
from taplake.workspace import new_scratch_path


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the matching spans."""
    docs = corpus.documents(spark, data_dir)
    items = corpus.benchmark(spark, data_dir)
    spans = F.transform(
        "leaks", lambda leak: F.concat_ws(":", leak.item_id, leak.start, leak.end)
    )
    return decontamination.flag_leaks(docs, items).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_join(spans, ",").alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    groups_df = simhash.group_near_duplicates(
        corpus.documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and decode it again."""
    docs = corpus.documents(spark, data_dir)
    return pieces.encode(docs, pieces.load_model(spark), with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in an earlier document."""
    return repeats.remove_duplicate_spans(
        corpus.documents(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's plain PII matches by type and list all spans, obfuscated or not."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_matches(pii_type: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == pii_type)).cast(
            "bigint"
        )

    docs = corpus.documents(spark, data_dir)
    plain_spans = F.filter("found", lambda span: ~span.disguised)
    return docs.select("doc_id", pii.detect_pii("text").alias("found")).select(
        "doc_id",
        *(count_matches(pii_type).alias(f"n_{pii_type}") for pii_type in pii.PII_TYPES),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign documents to 40 shards whose row counts differ by at most one.

    The shards are written to shared scratch storage, then read back to summarize each document.
    """
    sharded_df = sharding.shuffle_into_shards(
        corpus.documents(spark, data_dir), shards=40
    )
    output_path = new_scratch_path(spark, "shards")
    sharding.write_shards(sharded_df, output_path)
    stored_df = spark.read.schema(sharded_df.schema).parquet(output_path)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return stored_df.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and run it on all of them."""
    docs = corpus.documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language.identify_languages(
        docs, language.train(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").cast("bigint").alias("n_spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repetition and its distance from the corpus's language profiles."""
    return quality.assess_corpus(corpus.documents(spark, data_dir))
