"""Flag texts whose character or common-word distributions are outliers for their language.

Each language's reference distribution is fitted on the corpus itself. A text's two histograms are
compared with a single reference by Jensen-Shannon distance, so low-quality text in one language
cannot pass by matching parts of another's. The thresholds widen for short texts, which have more
sampling noise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgesight.llm import text_statistics as statistics
from forgesight.llm.columns import (
    WORD_PATTERN,
    utf8_bytes,
    add_working_columns,
    prevent_recompute,
    project,
    restore_columns,
    text_or_empty,
)
from forgesight.llm.runtime import prepare_executors
from forgesight.operators.joins import salted_join
from forgesight.session import repartition_small_input
from forgesight.sources.scratch import Scratch

# Shares are aggregated as integers so that results do not depend on summation order.
_CLASS_SHARE_BINS = 1_000
_WORD_SHARE_SCALE = 2**24
# The share of a text's words that are separators is aggregated as an extra character class.
_SEPARATORS = len(statistics.CHARACTER_CLASSES)
# Texts with a higher separator share are lists, which are not representative of their language.
_LIST_SHARE_THRESHOLD = 0.25
# A text is relabelled only if its overlap with another language's common words reaches this
# fraction of its own label's common-word share. Lacking its own does not imply a wrong label.
_RELABEL_OVERLAP = 0.25
_UNLABELLED = ""
_COUNTS_SCHEMA = "language string, word string, character_class long, step long, texts long, weight long"
_REFERENCE_SCHEMA = (
    "language string, documents long, is_coherent boolean,"
    " class_shares array<double>, common_words array<string>, word_shares array<double>"
)
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, reason string,"
    " character_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a text must meet.

    A squared distance may exceed its squared threshold by `chance_allowance` times the expected
    sampling divergence at the text's length.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.26
    max_word_distance: float = 0.22
    chance_allowance: float = 2.0


def fit_references(
    docs: DataFrame,
    min_words: int = 50,
    min_documents: int = 10,
    num_common_words: int = 16,
    common_word_length: int = 5,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Fit one reference per language label from texts of at least `min_words`, excluding lists.

    A label needs at least `min_documents` such texts. Null and empty labels are treated as one.

    - `class_shares` holds the median share of each character class, which is robust to outliers.
    - `common_words` are the short words with the highest document frequency, so repetition in a
      few texts cannot make a word common. The list is padded with empty strings if needed.
    - `word_shares` holds their mean shares, that of all other words, and the separators' median.
    - `is_coherent` is true if some common word occurs in more than half of the label's `documents`.
    """
    spark = docs.sparkSession
    prepare_executors(spark)
    texts = project(
        repartition_small_input(docs),
        text=utf8_bytes(text_column),
        language=text_or_empty(language_column),
    )
    counts = texts.mapInArrow(
        partial(_count_batches, min_words, common_word_length), _COUNTS_SCHEMA
    )
    with Scratch(spark) as scratch:
        sums = [F.sum(name).alias(name) for name in counts.columns[-2:]]
        counts = scratch.save(counts.groupBy(counts.columns[:-2]).agg(*sums))
        doc_counts = (
            counts.filter(F.col("character_class") == statistics.BLANK)
            .groupBy("language")
            .agg(F.sum("texts").alias("documents"))
            .filter(F.col("documents") >= min_documents)
        )
        rank_window = Window.partitionBy("language").orderBy(
            F.desc("texts"), F.desc("weight"), "word"
        )
        words = counts.filter(F.col("word").isNotNull())
        words = words.withColumn("rank", F.row_number().over(rank_window))
        words = words.filter(F.col("rank") <= num_common_words).drop("rank")
        counts = words.unionByName(counts.filter(F.col("word").isNull())).join(
            doc_counts, "language"
        )
        references = counts.groupBy("language").applyInArrow(
            lambda group: _build_reference(group, num_common_words), _REFERENCE_SCHEMA
        )
        return Scratch(spark).save(references)


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Evaluate each row independently against the reference for its language label. Adds:

    - `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`), `n_dup_lines`
      (non-blank lines that duplicate an earlier one) and `n_repeat_words` (in repeated trigrams);
    - `base_failed`, for too few words (including null or empty text) or too many repeated words;
    - `character_distance` and `word_distance` from the reference, null if the text is too short
      or there are no references;
    - `kept` and, for rejected rows, the `reason`: "short", "repetitive", "characters" or "words".

    A text with no label, or whose label has no reference, uses the closest reference. The latter
    may be in a language whose common words are unknown, so its word distance only distinguishes
    separators from other words. A text that fails its label's word check but clearly matches
    another named language is evaluated as that language. Distance thresholds are inclusive.

    Finding those texts triggers an eager scan of `docs`.
    """
    prepare_executors(docs.sparkSession)

    @F.arrow_udf(_RESULT_SCHEMA)
    def evaluate_quality(
        texts: pa.Array, languages: pa.Array, text_references: pa.Array
    ) -> pa.Array:
        return _evaluate_texts(
            statistics.TextBatch(texts), languages, text_references, rules
        )

    texts = add_working_columns(
        repartition_small_input(docs),
        text=text_or_empty(text_column),
        language=text_or_empty(language_column),
    )
    texts = texts.withColumn(
        "key", F.struct("language", F.sha2("text", 256).alias("digest"))
    )
    references = references.select("language", F.struct("*").alias("reference"))
    label = F.nullif("language", F.lit(_UNLABELLED))
    result = evaluate_quality(utf8_bytes("text"), "language", "reference")

    has_own_reference = (
        label.eqNullSafe(F.col("reference.language")) & label.isNotNull()
    )
    relabel_candidates = _join_reference(texts, references, label).withColumn(
        "has_own", has_own_reference
    )
    relabel_candidates = relabel_candidates.filter(
        ~F.col("has_own") | (result["reason"] == "words")
    )
    with Scratch(docs.sparkSession) as scratch:
        relabel_candidates = scratch.save(
            relabel_candidates.select("key", "text", "has_own", "reference")
        )
        texts = texts.join(
            _find_closest_reference(relabel_candidates, references), "key", "left"
        )
    corrected_label = F.when(F.col("has_own"), F.col("closest"))
    texts = texts.withColumn("language", F.coalesce(corrected_label, "language"))
    texts = _join_reference(texts, references, F.coalesce("closest", label))
    return restore_columns(
        texts.withColumn("results", prevent_recompute(result)), docs, "results.*"
    )


def _join_reference(
    texts: DataFrame, references: DataFrame, language: Column
) -> DataFrame:
    """Join the `reference` for a language, falling back to the highest-priority reference."""
    lookup = references.withColumnRenamed("language", "wanted")
    texts = texts.withColumn("wanted", language)
    texts = salted_join(texts, lookup, "wanted", "left", salt=["text"])
    default_reference = references.agg(
        F.min_by("reference", _reference_priority())
    ).scalar()
    return texts.withColumn("reference", F.coalesce("reference", default_reference))


def _find_closest_reference(texts: DataFrame, references: DataFrame) -> DataFrame:
    """For each `key`, find the coherent reference with the largest common-word overlap.

    Unlike minimum distance, overlap does not match low-quality text to whichever reference expects
    the fewest common words. Texts with no common words, or with too little overlap to be
    relabelled, are omitted. The unlabelled reference is only matched to unlabelled texts.
    """
    common_word_share = 1 - sum(
        F.element_at("reference.word_shares", index) for index in (-1, -2)
    )
    min_overlap = F.when(
        F.col("has_own"), _RELABEL_OVERLAP * common_word_share * _WORD_SHARE_SCALE
    ).otherwise(0)
    group_keys = ["key", "has_own", "needed"]
    words = (
        texts.withColumn("needed", min_overlap).select(*group_keys, "text").distinct()
    )
    lowercase_text = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = words.withColumn(
        "words",
        prevent_recompute(F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)),
    )
    words = words.select(*group_keys, F.size("words").alias("n_words"), "words")
    words = words.select(*group_keys, "n_words", F.explode("words").alias("word"))

    common_words = references.filter("reference.is_coherent").select(
        "*", F.posexplode("reference.common_words").alias("place", "word")
    )
    share = F.get("reference.word_shares", "place")
    common_words = project(
        common_words, word=F.col("word"), share=share, standing=_reference_priority()
    )
    matches = salted_join(words, common_words, "word").filter(
        (F.col("standing.language") != _UNLABELLED)
        | (F.col("key.language") == _UNLABELLED)
    )
    overlap = F.round(
        F.least(F.col("count") / F.col("n_words"), "share") * _WORD_SHARE_SCALE
    )
    sort_key = F.struct(-F.col("overlap"), "standing")
    closest = (
        matches.groupBy(*group_keys, "n_words", "standing", "word", "share")
        .count()
        .groupBy(*group_keys, "standing")
        .agg(F.sum(overlap).alias("overlap"))
        .filter(F.col("overlap") >= F.col("needed"))
        .groupBy("key", "has_own")
        .agg(F.min_by("standing.language", sort_key).alias("closest"))
        .filter(~F.col("has_own") | (F.col("closest") != F.col("key.language")))
    )
    return Scratch(texts.sparkSession).save(closest)


def _reference_priority() -> Column:
    """Return the tie-breaking sort key for references: named languages first, then largest."""
    return F.struct(
        (F.col("language") == _UNLABELLED).alias("is_unlabelled"),
        (-F.col("reference.documents")).alias("rarity"),
        "language",
    )


def _count_batches(
    min_words: int, word_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per batch and language.

    These are each word's document frequency and summed shares, and document counts by character
    class and share bin.
    """
    for batch in batches:
        texts = statistics.TextBatch(batch["text"])
        languages = batch["language"]
        separator_shares = texts.n_separators / np.maximum(texts.n_words, 1)
        is_eligible = (texts.n_words >= max(min_words, 1)) & (
            separator_shares <= _LIST_SHARE_THRESHOLD
        )

        text_indices, words, counts = texts.short_words(word_length)
        eligible_indices = np.flatnonzero(is_eligible[text_indices])
        weights = np.rint(
            counts / texts.n_words[text_indices] * _WORD_SHARE_SCALE
        ).astype(np.int64)
        yield from _aggregate_counts(
            languages.take(text_indices[eligible_indices]),
            weights[eligible_indices],
            word=words.take(eligible_indices),
        )

        class_counts = texts.class_counts()[is_eligible]
        shares = np.column_stack(
            [
                class_counts / class_counts.sum(axis=1, keepdims=True),
                separator_shares[is_eligible],
            ]
        )
        share_bins = np.rint(shares * _CLASS_SHARE_BINS).astype(np.int64).ravel()
        text_indices, character_class = np.indices(shares.shape).reshape(2, -1)
        labels = languages.filter(is_eligible).take(text_indices)
        yield from _aggregate_counts(
            labels,
            np.zeros_like(share_bins),
            character_class=character_class,
            step=share_bins,
        )


def _aggregate_counts(
    languages: pa.Array, weight: np.ndarray, **keys: pa.Array
) -> list[pa.RecordBatch]:
    sums = pa.table({"language": languages, **keys, "weight": weight})
    sums = sums.group_by(["language", *keys], use_threads=False)
    sums = sums.aggregate([("weight", "count"), ("weight", "sum")])
    key_types = {"word": pa.string(), "character_class": pa.int64(), "step": pa.int64()}
    columns = {
        name: pa.nulls(len(sums), data_type) for name, data_type in key_types.items()
    }
    columns |= {name: sums[name] for name in keys}
    totals = {"texts": sums["weight_count"], "weight": sums["weight_sum"]}
    return pa.table({"language": sums["language"], **columns, **totals}).to_batches()


def _build_reference(group: pa.Table, num_common_words: int) -> pa.Table:
    rows = group.to_pylist()
    doc_count = rows[0]["documents"]
    histograms = np.zeros((_SEPARATORS + 1, _CLASS_SHARE_BINS + 1))
    share_by_word = {}
    for row in rows:
        if row["word"] is None:
            histograms[row["character_class"], row["step"]] = row["texts"]
        else:
            share_by_word[row["word"]] = row["weight"] / _WORD_SHARE_SCALE / doc_count
    medians = np.argmax(2 * histograms.cumsum(axis=1) >= doc_count, axis=1)
    # Clamp to at least half a bin so the shares are defined even if every median is zero.
    class_medians = np.maximum(medians[:_SEPARATORS], 0.5)
    separator_share = medians[_SEPARATORS] / _CLASS_SHARE_BINS
    common_words = sorted(share_by_word) + [""] * (
        num_common_words - len(share_by_word)
    )
    shares = [share_by_word.get(word, 0.0) for word in common_words]
    columns = {
        "language": [rows[0]["language"]],
        "documents": [doc_count],
        "is_coherent": [
            any(2 * row["texts"] > doc_count for row in rows if row["word"])
        ],
        "class_shares": [class_medians / class_medians.sum()],
        "common_words": pa.array([common_words], pa.list_(pa.string())),
        "word_shares": [
            [*shares, max(1 - sum(shares) - separator_share, 0.0), separator_share]
        ],
    }
    return pa.table(columns)


def _evaluate_texts(
    texts: statistics.TextBatch,
    languages: pa.Array,
    references: pa.Array,
    rules: QualityRules,
) -> pa.Array:
    """Apply the quality rules to a batch. `references` must be all non-null or all null."""

    def compute_distances(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Return the distances and their squares minus the sampling noise allowance."""
        distance = statistics.jensen_shannon_distance(counts, shares)
        noise_allowance = (
            rules.chance_allowance * statistics.expected_sampling_divergence(counts)
        )
        return np.array([distance, distance**2 - noise_allowance])

    def get_reference_shares(name: str) -> np.ndarray:
        return references.field(name).flatten().to_numpy().reshape(len(references), -1)

    def merge_word_bins(histograms: np.ndarray) -> np.ndarray:
        return np.column_stack([histograms[:, :-1].sum(axis=1), histograms[:, -1]])

    class_counts = texts.class_counts()
    repeat_counts = texts.repeated_words()
    char_distances, word_distances = np.full((2, 2, len(class_counts)), np.nan)
    has_references = references.null_count < len(references)
    if has_references:
        char_distances = compute_distances(
            class_counts, get_reference_shares("class_shares")
        )
        counts = texts.word_counts(references.field("common_words").flatten())
        shares = get_reference_shares("word_shares")
        is_language_mismatch = pc.and_(
            pc.not_equal(languages, _UNLABELLED),
            pc.not_equal(languages, references.field("language")),
        ).to_numpy(zero_copy_only=False)
        coarse_distances = compute_distances(
            merge_word_bins(counts), merge_word_bins(shares)
        )
        word_distances = np.where(
            is_language_mismatch, coarse_distances, compute_distances(counts, shares)
        )

    failures = {
        "short": texts.n_words < max(rules.min_words, 1),
        "repetitive": 100 * repeat_counts > rules.max_repeated_percent * texts.n_words,
        "characters": char_distances[1] > rules.max_character_distance**2,
        "words": word_distances[1] > rules.max_word_distance**2,
    }
    reason = np.select(list(failures.values()), list(failures), "")
    is_unscored = failures["short"] | (not has_references)
    columns = {
        "n_words": texts.n_words,
        "word_chars": class_counts.sum(axis=1) - class_counts[:, statistics.BLANK],
        "n_symbols": class_counts[:, statistics.SYMBOL],
        "n_dup_lines": texts.duplicate_lines(),
        "n_repeat_words": repeat_counts,
        "base_failed": failures["short"] | failures["repetitive"],
        "kept": reason == "",
        "reason": pa.array(reason, pa.string(), mask=reason == ""),
        "character_distance": pa.array(char_distances[0], mask=is_unscored),
        "word_distance": pa.array(word_distances[0], mask=is_unscored),
    }
    return pa.record_batch(columns).to_struct_array()
