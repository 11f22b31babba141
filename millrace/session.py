"""Spark session configuration and concurrent execution of independent job steps."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# The JVM does not JIT-compile methods above this size. Scanning 40 columns generates a method that large.
CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Even below that limit, whole-stage codegen over that many columns is slower than small per-operator methods.
DISABLE_WHOLE_STAGE_CODEGEN_CONF = {"spark.sql.codegen.wholeStage": "false"}

SETTINGS = {
    **CODEGEN_METHOD_LIMIT_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Random forest training shuffles histograms as serialized objects.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # A job or batch runs many small query plans; these two settings let it reuse their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows with the number of readings, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maps a session and its config keys to a reference count and the ExitStack that restores them when the last scope exits.
_active_codegen_scopes: dict[tuple, tuple[int, ExitStack]] = {}
_codegen_scopes_lock = threading.Lock()


def build_session(
    name: str = "millrace", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def using_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def compilable_code(
    spark: SparkSession, settings: Mapping[str, str] = CODEGEN_METHOD_LIMIT_CONF
) -> Iterator[None]:
    """Keep generated code for wide rows JIT-compilable in any session. Scopes from concurrent steps may overlap."""
    scope_key = (spark, *settings)
    with _codegen_scopes_lock:
        ref_count, exit_stack = _active_codegen_scopes.get(scope_key, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(using_settings(spark, settings))
        _active_codegen_scopes[scope_key] = (ref_count + 1, exit_stack)
    try:
        yield
    finally:
        with _codegen_scopes_lock:
            ref_count, exit_stack = _active_codegen_scopes.pop(scope_key)
            if ref_count > 1:
                _active_codegen_scopes[scope_key] = (ref_count - 1, exit_stack)
            else:
                exit_stack.close()


def run_together(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Overlapping the steps keeps the cluster from idling while one step's last tasks finish.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
