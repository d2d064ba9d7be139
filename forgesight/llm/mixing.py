"""Mix sources to target weights with pivotal sampling, using only built-in Spark functions.

A source's target divided by its size is the expected number of copies of each of its documents.
Every document gets the integer part. The fractional part is rounded pairwise: probability mass
moves at random between two documents until one has an extra-copy probability of 0 or 1, and the
other continues to the next pair. Each step preserves both the expected copies and the total word
count, so a source misses its target by at most half a document, whereas independent sampling would
miss it by many (Deville and Tillé, "Unequal probability sampling without replacement through a
splitting method", 1998). The steps run as a tree reduction in which each node processes a bounded
group and passes one residual to its parent.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgesight.llm.columns import (
    ROW_KEY_COLUMNS,
    WORD_PATTERN,
    add_working_columns,
    nested_literal,
    prevent_recompute,
    project,
    restore_columns,
    row_key,
    text_or_empty,
)
from forgesight.operators.joins import salted_join, union_all
from forgesight.operators.running import with_running_aggregate
from forgesight.session import repartition_small_input
from forgesight.sources.scratch import Scratch

Weights = Mapping[str | None, float] | Sequence[float]

FAN_IN = 128
_UNIT_KEY_COLUMNS = [*ROW_KEY_COLUMNS, "source"]
# A sentinel makes the null source joinable. Named sources get a prefix that sorts before it.
_NULL_SOURCE, _NAMED_SOURCE = "null", "named "


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    scratch: Scratch,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute each document's copy count so that word totals per source follow the weights.

    `weights` is either a mapping from source to weight (unlisted sources get zero) or a sequence
    assigned round-robin to the sources in code point order. Null counts as a source and sorts last.
    The total budget is `share` of all words. Each target is capped at `max_copies` times its
    source's size, and the excess is redistributed to the other sources by weight. Texts with no
    words are never sampled. Duplicate rows are rounded together as one larger document. The plan
    is deterministic for a given `seed`.

    Adds `size` (words), `source_size`, `target` (per source), `copies` and `taken` (words).
    """
    if share < 0 or max_copies < 1:
        raise ValueError("the share must not be negative, and one copy must be allowed")
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not len(weight_values) or not all(
        0 <= weight < math.inf for weight in weight_values
    ):
        raise ValueError(
            "give at least one weight, and only finite ones that are not negative"
        )
    prefixed_source = F.concat(
        F.lit(_NAMED_SOURCE), F.col(source_column).cast("string")
    )
    join_key = {
        **row_key(id_column, text_column),
        "source": F.coalesce(prefixed_source, F.lit(_NULL_SOURCE)),
    }
    word_count = F.regexp_count(text_or_empty(text_column), F.lit(WORD_PATTERN)).cast(
        "long"
    )

    with Scratch(docs.sparkSession) as temp_scratch:
        units = temp_scratch.save(
            project(repartition_small_input(docs), **join_key, size=word_count)
            .groupBy(*_UNIT_KEY_COLUMNS, "size")
            .agg(F.sum("size").alias("words"))
        )
        sources = _allocate_targets(
            temp_scratch.save(_aggregate_sources(units, weights, temp_scratch)),
            share,
            max_copies,
        )
        sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        unit_rates = salted_join(units, sources, "source").withColumn(
            "rate", sampling_rate
        )
        max_units = sources.agg(F.max("units")).first()[0] or 0
        extra_copies = _sample_extra_copies(
            unit_rates, max_units, seed, temp_scratch
        ).withColumn("extra", F.lit(1))
        copies = F.when(
            F.col("size") > 0, F.floor("rate") + F.coalesce("extra", F.lit(0))
        )
        plan = scratch.save(
            unit_rates.join(extra_copies, _UNIT_KEY_COLUMNS, "left").select(
                *_UNIT_KEY_COLUMNS,
                "size",
                "source_size",
                "target",
                copies.otherwise(0).alias("copies"),
            )
        )

    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    planned_docs = add_working_columns(docs, **join_key).join(plan, _UNIT_KEY_COLUMNS)
    return restore_columns(
        planned_docs, docs, "size", "source_size", "target", "copies", sampled_words
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of a mixture plan `copies` times, adding a zero-based `copy` index."""
    sampled_docs = plan.filter(F.col("copies") > 0)
    return sampled_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _aggregate_sources(
    units: DataFrame, weights: Weights, scratch: Scratch
) -> DataFrame:
    """Return each source's size, unit count and weight. There may be one source per document."""
    sources = units.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("units")
    )
    if isinstance(weights, Mapping):
        keys = [
            _NULL_SOURCE if name is None else f"{_NAMED_SOURCE}{name}"
            for name in weights
        ]
        weight_map = nested_literal(
            dict(zip(keys, map(float, weights.values()))), "map<string, double>"
        )
        weight = F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(0.0))
        return sources.withColumn("weight", weight)

    # Spark samples to find range boundaries, so materialize the result to keep them stable.
    partition_columns = {"corpus": F.lit(0), "range": F.spark_partition_id()}
    partitioned = scratch.save(
        sources.repartitionByRange("source").withColumns(partition_columns)
    )
    ranked = with_running_aggregate(
        partitioned,
        "rank",
        F.sum,
        F.lit(1),
        group="corpus",
        block=F.col("range"),
        order=["source"],
    )
    weight_array = nested_literal(list(map(float, weights)), "array<double>")
    weight = F.get(weight_array, ((F.col("rank") - 1) % len(weights)).cast("int"))
    return ranked.select(*sources.columns, weight.alias("weight"))


def _allocate_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Replace each source's weight with its `target` word count.

    Redistributes the excess from capped sources, raising the words per unit of weight until no
    further source reaches its cap. Each iteration collects one row per distinct weight.
    """
    cap = F.col("source_size") * max_copies
    words_per_weight = 0.0
    prev_capped_words = None
    while True:
        is_capped = cap <= words_per_weight * F.col("weight")
        totals = sources.groupBy("weight").agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_capped, cap).otherwise(0)).alias("capped_words"),
            F.count_if(~is_capped).alias("open_sources"),
        )
        totals = totals.collect()
        capped_words = sum(row.capped_words for row in totals)
        uncapped_weight = math.fsum(row.weight * row.open_sources for row in totals)
        if capped_words == prev_capped_words or not uncapped_weight:
            break
        remaining_words = share * sum(row.words for row in totals) - capped_words
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_capped_words = capped_words
    target = F.least(cap.cast("double"), words_per_weight * F.col("weight"))
    return sources.withColumn("target", target).drop("weight")


def _sample_extra_copies(
    unit_rates: DataFrame, max_units: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Sample the units that get an extra copy. `mass` is inclusion probability times word count."""
    residuals = unit_rates.select(
        *_UNIT_KEY_COLUMNS,
        "words",
        (F.col("words") * (F.col("rate") % 1)).alias("mass"),
        F.xxhash64(F.lit(seed), *ROW_KEY_COLUMNS).alias("node"),
        F.col("units").alias("nodes"),
    ).filter(F.col("mass") > 0)
    samples = []
    while FAN_IN ** len(samples) < max_units:
        round_result = scratch.save(
            _run_pivotal_round(residuals, F.xxhash64(F.lit(seed), F.lit(len(samples))))
        )
        samples.append(round_result.select("source", F.inline("winners")))
        residuals = round_result.select("source", "node", "nodes", "residual.*")
    # Each source's final residual is unpaired, so round it whichever way is closer to the target.
    samples.append(residuals.filter(2 * F.col("mass") >= F.col("words")))
    return union_all(units.select(_UNIT_KEY_COLUMNS) for units in samples)


def _run_pivotal_round(residuals: DataFrame, salt: Column) -> DataFrame:
    """Reduce one tree level, pairing large documents first so the residual tends to be small."""
    num_nodes = F.ceil(F.col("nodes") / FAN_IN)
    candidates = F.sort_array(
        F.collect_list(F.struct("words", *ROW_KEY_COLUMNS, "mass")), asc=False
    )
    groups = residuals.groupBy(
        "source", F.pmod("node", num_nodes).alias("node"), num_nodes.alias("nodes")
    ).agg(candidates.alias("entrants"))

    def apply_pivotal_step(state: Column, candidate: Column) -> Column:
        residual = state.residual
        total_mass = residual.mass + candidate.mass
        max_mass = F.least(total_mass, residual.words)
        min_mass = total_mass - F.least(total_mass, candidate.words)
        random_hash = F.xxhash64(salt, candidate.key_id, candidate.key_text)
        residual_gains_mass = (random_hash / 2.0**64 + 0.5) * (
            max_mass - min_mass
        ) < residual.mass - min_mass
        recipient = F.when(residual_gains_mass, residual).otherwise(candidate)
        donor = F.when(residual_gains_mass, candidate).otherwise(residual)
        return F.when(
            total_mass >= recipient.words,
            _sampling_state(
                donor,
                total_mass - recipient.words,
                F.concat(state.winners, F.array(recipient)),
            ),
        ).otherwise(_sampling_state(recipient, total_mass, state.winners))

    first = F.col("entrants")[0]
    rest = F.slice("entrants", 2, F.size("entrants"))
    candidate_type = groups.schema["entrants"].dataType.elementType.simpleString()
    initial_state = _sampling_state(first, first.mass, F.array()).cast(
        f"struct<residual: {candidate_type}, winners: array<{candidate_type}>>"
    )
    reduced = groups.withColumn(
        "outcome",
        prevent_recompute(F.aggregate(rest, initial_state, apply_pivotal_step)),
    )
    return reduced.select("source", "node", "nodes", "outcome.*")


def _sampling_state(residual: Column, mass: Column, selected: Column) -> Column:
    return F.struct(
        residual.withField("mass", mass).alias("residual"), selected.alias("winners")
    )
