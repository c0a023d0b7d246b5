"""Spark session setup and tuning for these jobs. The settings do not affect results."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default batch of 4096 rows would hold about a gigabyte of filing documents in every task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build compiles several hundred stages, and recording call sites slows down plan construction.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Bars and facts expand to about 30x their on-disk size in a sort, so Spark's default of 128 MB per task
# would grow to gigabytes.
TASK_BYTES = 16 << 20
FILE_BYTES_PER_PARTITION = 4 << 20
PYTHON_BATCH_BYTES = 4 << 20

_conf_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("factorloom").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_partitions(spark: SparkSession, file_bytes: int) -> None:
    """Scale the partition count with the table size to keep tasks small. No-op for small tables.

    Spark reads these settings when an action runs, so they stay set on the session. Finer partitioning is preserved.
    """
    if file_bytes > TASK_BYTES:
        _clamp_conf(spark, "spark.sql.files.maxPartitionBytes", min, TASK_BYTES)
        _clamp_conf(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", min, TASK_BYTES
        )
        _clamp_conf(
            spark,
            "spark.sql.shuffle.partitions",
            max,
            math.ceil(file_bytes / FILE_BYTES_PER_PARTITION),
        )


def limit_batch_sizes(spark: SparkSession) -> None:
    """Cap the Parquet reader and Arrow batch sizes for processing whole documents. Lower settings are preserved."""
    batch_size_key = "spark.sql.parquet.columnarReaderBatchSize"
    _clamp_conf(spark, batch_size_key, min, int(SPARK_CONF[batch_size_key]))
    _clamp_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", min, PYTHON_BATCH_BYTES
    )


def _clamp_conf(
    spark: SparkSession, key: str, clamp_fn: Callable[[int, int], int], bound: int
) -> None:
    """Clamp a config value (a count, or a size such as '64m') to `bound` using `clamp_fn` (`min` or `max`)."""
    with _conf_lock:
        digits, unit = re.match(
            r"(-?\d+)([kmgtp]?)", spark.conf.get(key).strip().lower()
        ).groups()
        current = int(digits) * 1024 ** "bkmgtp".index(unit or "b")
        if clamp_fn(current, bound) != current:
            spark.conf.set(key, bound)
            log.info("%s is now %d instead of %d", key, bound, current)
