"""Five-stage pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgesight.llm.byte_bpe import encode_texts, load_ranks
from forgesight.llm.columns import utf8_bytes, restore_columns, stash_columns
from forgesight.llm.merging import resolve_vocabulary_path
from forgesight.llm.mixing import plan_mixture, explode_copies
from forgesight.llm.quality import apply_quality_rules, fit_references
from forgesight.llm.queries import BYTE_RANKS_FILE, SOURCE_WEIGHTS, read_table
from forgesight.llm.runtime import releasing_shuffles
from forgesight.llm.simhash_dedup import drop_similar_texts
from forgesight.llm.substring_dedup import remove_repeated_words
from forgesight.llm.suffix_dedup import remove_repeated_bytes
from forgesight.session import get_session
from forgesight.sources.scratch import Scratch

# Columns read by the operators. All others are stashed so operator output cannot overwrite them.
_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or unlike any language."""
    flagged_df = apply_quality_rules(
        stash_columns(docs, _DOCUMENT_COLUMNS), fit_references(docs)
    )
    return _restore_document_columns(flagged_df.filter("kept"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 3) and keep one lowest-id row per cluster."""
    return drop_similar_texts(docs, Scratch(spark), shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes, then duplicate spans of over 50 words.

    The suffix array pass misses passages of short words that total under 400 bytes, and passages
    with different line wrapping, so a word-level pass runs on its output. `n_chars` is recomputed.
    No rows are dropped, even if their text ends up empty. Null text stays null.
    """
    scratch = Scratch(spark)
    input_df = stash_columns(docs, _DOCUMENT_COLUMNS).withColumn(
        "has_text", F.col("text").isNotNull()
    )
    deduped_df = remove_repeated_bytes(input_df, scratch, min_length=400)
    with releasing_shuffles(spark):
        staged_df = scratch.save(
            deduped_df.withColumn("text", F.col("kept_text")).select(input_df.columns)
        )
    deduped_df = remove_repeated_words(staged_df, scratch, window=51)
    text = F.when(F.col("has_text"), F.col("kept_text"))
    return _restore_document_columns(
        deduped_df, docs, text=text, n_chars=F.length(text).cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, to match the source weights (1, 2, 3, 1, ...).

    Copies keep their id. Documents with no words are dropped, and null counts as a separate source.
    """
    plan = plan_mixture(
        stash_columns(docs, _DOCUMENT_COLUMNS),
        SOURCE_WEIGHTS,
        Scratch(spark),
        max_copies=3,
    )
    return _restore_document_columns(explode_copies(plan), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null text produces no tokens.

    `is_lossless` records whether decoding the ids reproduces the original text.
    """
    encoded_df = encode_texts(
        docs, load_ranks(resolve_vocabulary_path(BYTE_RANKS_FILE)), round_trip=True
    )
    checked_df = encoded_df.withColumn(
        "is_lossless", F.col("decoded") == utf8_bytes("text")
    )
    return checked_df.drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each result is written as Parquet under `spark.checkpoint.dir` and read back for the next stage.
    """
    docs = read_table(spark, sf_dir)
    scratch = Scratch(spark)
    for _, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = scratch.save(stage_df)
    return docs


def _restore_document_columns(
    result_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    return restore_columns(
        result_df, docs, **{name: F.col(name) for name in _DOCUMENT_COLUMNS} | overrides
    )


if __name__ == "__main__":
    parser = ArgumentParser(description="Prepare a tokenised training corpus.")
    parser.add_argument("data", help="folder with documents.parquet")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(get_session(), args.data).write.parquet(args.output)
