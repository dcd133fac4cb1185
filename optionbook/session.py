"""The Spark session configuration that the jobs are tuned for, and helpers for running in any other session."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

FILE_BATCH_BYTES = 1 << 20

_shared_settings_lock = Lock()
_shared_settings: dict[tuple[SparkSession, str], tuple[int, ExitStack]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("optionbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override one SQL setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def shared_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Thread-safe, reference-counted ``session_setting``. Restores the previous value when the last block exits."""
    with _shared_settings_lock:
        ref_count, exit_stack = _shared_settings.get((spark, key), (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(session_setting(spark, key, value))
        _shared_settings[spark, key] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _shared_settings_lock:
            ref_count, exit_stack = _shared_settings.pop((spark, key))
            if ref_count > 1:
                _shared_settings[spark, key] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python tasks to about ``FILE_BATCH_BYTES`` within a ``with`` block.

    Spark's default batch holds up to 10,000 rows, which is far too large when each row is a file.
    """
    return shared_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", FILE_BATCH_BYTES
    )


def register_pickle_by_value(*module_names: str) -> None:
    """Serialize these modules with the tasks that use them, so they need not be installed on executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
