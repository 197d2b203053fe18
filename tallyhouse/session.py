"""Helpers for creating a Spark session, reading its configuration and running steps concurrently."""

import gc
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and graph iterations rerun the same plans; the codegen cache defaults to 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. If omitted, ``master`` comes from ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, without affecting jobs in the original session."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    return spark._jconf.numShufflePartitions()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    return spark._jconf.autoBroadcastJoinThreshold()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in submission order.

    Waits for every step to finish before returning or raising, so none is left running.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def releasing_shuffles(spark: SparkSession, seconds: float = 5) -> Iterator[None]:
    """Trigger periodic garbage collection within the context so Spark deletes unused shuffle files.

    Spark only deletes them after a GC, which it requests every 30 minutes. That interval,
    ``spark.cleaner.periodicGC.interval``, cannot be changed in a running session. This waits
    ``seconds`` between collections, or longer if GC would take over 10% of the elapsed time.
    """
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        gc_duration = 0.0
        while not stop_event.wait(max(seconds, 10 * gc_duration)):
            start_time = time.monotonic()
            gc.collect()
            spark._jvm.System.gc()
            gc_duration = time.monotonic() - start_time

    with ThreadPoolExecutor(1) as pool:
        pool.submit(run_periodic_gc)
        try:
            yield
        finally:
            stop_event.set()
