"""SparkSession setup and helpers for task parallelism and concurrent job submission."""

import functools
import math
import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance and cleanup settings only. Results don't depend on them, so any session works.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Size metrics arrive as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
}

# A session started without spark-submit would otherwise run entirely in a 1 GiB heap.
LOCAL_MEMORY = {"spark.driver.memory": "8g"}

MAX_CONCURRENT_JOBS = 6
# Each running job uses driver memory for its query plans, threads and broadcast tables.
HEAP_BYTES_PER_JOB = 320 << 20

# Concurrency limit for nested jobs started from within a concurrent job.
_job_slots: ContextVar[int] = ContextVar("job_slots")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("ratefold")
    if master:
        builder = builder.master(master)
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    defaults = (
        RECOMMENDED_SETTINGS if is_spark_submit else RECOMMENDED_SETTINGS | LOCAL_MEMORY
    )
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def clamp_task_count(spark: SparkSession, wanted: float = math.inf) -> int:
    """Clamp the `wanted` task count between 1 and max(shuffle partitions, default parallelism)."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        math.ceil(
            min(wanted, max(n_partitions, spark.sparkContext.defaultParallelism))
        ),
    )


@functools.lru_cache(maxsize=1)
def heap_bytes(spark: SparkSession) -> int:
    """Return the driver's maximum JVM heap size in bytes."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently so that small jobs don't leave the cluster idle.

    Concurrency, including that of nested jobs, is limited by the driver's heap size.
    """
    jobs = list(jobs)
    slots = max(1, _job_slots.get(heap_bytes(spark) // HEAP_BYTES_PER_JOB))
    n_threads = max(1, min(len(jobs), slots, MAX_CONCURRENT_JOBS))
    set_thread_slots = functools.partial(_job_slots.set, slots // n_threads)
    with ThreadPoolExecutor(n_threads, initializer=set_thread_slots) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
