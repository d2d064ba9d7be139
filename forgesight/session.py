"""Session defaults, DataFrame size estimates and concurrent execution of Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# These settings only affect performance and output readability; no result depends on them.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Settings that only apply at session startup. Scheduled jobs disable the Spark UI and Python
# call-site capture, and size the codegen cache so a whole load's code can be reused by the next.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Spark's default minimum file split size.
MIN_BYTES_PER_CORE = 4 * 2**20


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, applying `SQL_DEFAULTS` for keys the cluster has not configured.

    `settings` override both `SQL_DEFAULTS` and `STARTUP_DEFAULTS`.
    """
    spark = SparkSession.builder.config(
        map=STARTUP_DEFAULTS | dict(settings or {})
    ).getOrCreate()
    current_conf = spark.conf.getAll
    for key, value in SQL_DEFAULTS.items():
        if key not in current_conf:
            spark.conf.set(key, value)
    return spark


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize an expression builder, keyed by its arguments and the active SparkContext."""

    @lru_cache(maxsize=32)
    def cached_build(context: SparkContext, *args: object) -> Result:
        return build(*args)

    @wraps(build)
    def wrapper(*args: object) -> Result:
        return cached_build(SparkSession.active().sparkContext, *args)

    return wrapper


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as in `explain("cost")`, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `estimated_bytes` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input evenly across all cores before expensive per-row work.

    Larger inputs already have enough partitions and are returned unchanged, as are streams.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimated_bytes(df) >= num_cores * MIN_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run all actions concurrently, so that one action's straggler tasks overlap with the others.

    Waits for all actions to finish before raising the first failure. The actions inherit the
    caller's job group and scheduler pool, and are cancelled with that group.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]
