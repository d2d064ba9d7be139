"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgesight.session import fits_broadcast

# Only the most frequent keys are salted. Any other key holds under 0.1% of the rows, and the
# list of hot keys is small enough to broadcast regardless of input size.
MAX_HOT_KEYS = 1_000
ROWS_PER_SLICE = 2_000
MAX_SALT_BUCKETS = 4_096
SALT_BUCKETS_COLUMN = "_slices"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys` on all its columns, using null-safe equality."""
    return _filter_by_keys(df, keys, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in `keys`, the complement of `semi_join`."""
    return _filter_by_keys(df, keys, "left_anti")


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    aliased_keys = keys.toDF(*[f"_wanted_{name}" for name in keys.columns])
    conditions = [
        F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys.columns
    ]
    return df.join(aliased_keys, conditions, how)


def filter_new_keys(
    batch: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of a batch whose key is not in a much larger table.

    An anti join cannot broadcast its left side, so alone it would shuffle every key of the table.
    The table is first filtered to the batch's keys, which needs no shuffle when the batch is small.
    """
    key = list(key)
    existing_keys = table.select(key).join(batch.select(key), key, "left_semi")
    return batch.join(existing_keys, key, "left_anti")


def deduplicate_batch(
    batch: DataFrame, existing: DataFrame | None, seq_col: str
) -> DataFrame:
    """Deduplicate a batch on `seq_col` and drop rows whose value is already in `existing`.

    Only the batch's range of sequence numbers is looked up. When they increase over time, the scan
    therefore skips all but the latest files.
    """
    deduplicated = batch.dropDuplicates([seq_col])
    if existing is None:
        return deduplicated
    low, high = (batch.agg(agg_func(seq_col)).scalar() for agg_func in (F.min, F.max))
    return filter_new_keys(
        deduplicated, existing.filter(F.col(seq_col).between(low, high)), [seq_col]
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
    salt: Sequence[str] | None = None,
) -> DataFrame:
    """Compute `df.join(lookup, on, how)`, salting hot keys to spread their rows across tasks.

    A lookup within the session's broadcast threshold is broadcast. Otherwise, a hot key's rows are
    hashed into salt buckets, and its lookup rows are replicated to every bucket. Other keys have
    a single bucket, so the lookup barely grows. `how` is "inner", "left", "left_semi" or
    "left_anti". Identical rows share a bucket, so deduplicate or aggregate them first. Pass the
    `find_hot_keys` result for `df` as `hot` if known, and set `salt` to hash only those columns.
    """
    on = [on] if isinstance(on, str) else list(on)
    if any(dict(df.dtypes)[name] != dict(lookup.dtypes)[name] for name in on):
        raise TypeError(f"the key {on} must have the same types on both sides")
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    hot = find_hot_keys(df, on) if hot is None else hot
    num_buckets = F.col(SALT_BUCKETS_COLUMN)
    salted = with_salt_buckets(df, on, hot).select(
        *df.columns,
        F.pmod(F.xxhash64(*(salt or df.columns)), num_buckets).alias("_slice"),
    )
    replicated_lookup = with_salt_buckets(lookup, on, hot).select(
        *lookup.columns,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_slice"),
    )
    return salted.join(replicated_lookup, [*on, "_slice"], how).drop("_slice")


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the hashes of up to `MAX_HOT_KEYS` hot keys, each with its salt bucket count."""
    key_counts = df.groupBy(F.xxhash64(*key).alias("_key_hash")).count()
    hot_keys = (
        key_counts.filter(F.col("count") > ROWS_PER_SLICE)
        .orderBy(F.desc("count"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )
    num_buckets = F.least(
        F.ceil(F.col("count") / ROWS_PER_SLICE), F.lit(MAX_SALT_BUCKETS)
    )
    return hot_keys.select("_key_hash", num_buckets.alias(SALT_BUCKETS_COLUMN))


def with_salt_buckets(df: DataFrame, key: Sequence[str], hot: DataFrame) -> DataFrame:
    """Add `SALT_BUCKETS_COLUMN` from the `find_hot_keys` result, defaulting to 1 for other keys."""
    joined = df.join(F.broadcast(hot), F.xxhash64(*key) == F.col("_key_hash"), "left")
    return joined.drop("_key_hash").fillna(1, [SALT_BUCKETS_COLUMN])
