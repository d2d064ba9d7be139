"""Queries that apply each corpus operator to a full table, as functions of `(spark, data_dir)`.

`data_dir` holds `documents.parquet` (doc_id, text, lang, source, n_chars) and `embeddings.parquet`
(vec_id, embedding). Each query returns a report with one row per input row, using digests in place
of texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgesight.llm.byte_bpe import encode_texts, load_ranks
from forgesight.llm.columns import utf8_bytes
from forgesight.llm.embedding_dedup import group_similar_vectors
from forgesight.llm.licenses import scan_licenses
from forgesight.llm.merging import resolve_vocabulary_path
from forgesight.llm.mixing import plan_mixture
from forgesight.llm.quality import apply_quality_rules, fit_references
from forgesight.llm.sharding import assign_shards
from forgesight.llm.simhash_dedup import group_similar_texts
from forgesight.llm.substring_dedup import remove_repeated_words
from forgesight.llm.suffix_dedup import remove_repeated_bytes
from forgesight.llm.token_counts import count_tokens, load_model
from forgesight.sources.files import escape_glob
from forgesight.sources.scratch import Scratch

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 24


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read an input table with all its columns."""
    return spark.read.parquet(f"{escape_glob(str(data_dir))}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document names or quotes, and where it names a licence family."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return scan_licenses(docs).drop("text", "matches")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.95, its group and its keep flag."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return group_similar_vectors(vectors, Scratch(spark), min_cosine=0.95).drop(
        "embedding"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 35-word sequences that occur more than once."""
    deduplicated = remove_repeated_words(
        read_table(spark, data_dir), Scratch(spark), window=35
    )
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text, "kept")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word-trigram SimHash and its group at Hamming distance <= 3."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return group_similar_texts(
        docs, Scratch(spark), shingle_words=3, max_distance=3
    ).drop("text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, distances from its language reference and filter result."""
    docs = read_table(spark, data_dir).select("doc_id", "text", "lang")
    return apply_quality_rules(docs, fit_references(docs)).drop("text", "lang")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir), Scratch(spark), min_length=400
    )
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _sha256("kept_bytes", "kept")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    vocabulary = load_ranks(resolve_vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir))
    encoded = encode_texts(read_table(spark, data_dir), vocabulary, round_trip=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id", "n_tokens", _sha256(ids, "ids"), _sha256("decoded", "decoded")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, with source weights cycling through 1, 2, 3."""
    plan = plan_mixture(
        read_table(spark, data_dir), SOURCE_WEIGHTS, Scratch(spark), max_copies=3
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a 4096-token context."""
    counter = load_model(resolve_vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return count_tokens(docs, counter, limit=4096).drop("text")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 shards of nearly equal byte size, with a checksum of each text.

    `law` names the metric that the shards are balanced on. `grown_shard` is null because adding a
    shard rebuilds the partition tree.
    """
    docs = read_table(spark, data_dir).withColumn(
        "text_crc32", F.crc32(utf8_bytes("text"))
    )
    return assign_shards(docs, Scratch(spark), shards=SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _sha256(value: Column | str, prefix: str) -> Column:
    return F.sha2(value, 256).alias(f"{prefix}_sha256")


QUERIES = {
    query.__name__: query
    for query in (
        license_scan,
        embedding_near_dedup,
        substring_dedup,
        simhash_near_dedup,
        quality_rules,
        suffix_array_dedup,
        byte_bpe_round_trip,
        source_mixture,
        token_counts,
        balanced_shards,
    )
}
