"""Spark session configuration, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8
JVM_COMMANDS = "com.sun.management:type=DiagnosticCommand"

# These settings only affect performance. Job results do not depend on the session config.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# A sales line takes about 10 bytes on disk, 25 in a shuffle and several hundred in a task that
# sorts, joins and groups it. Spark's default partition sizes would give one task millions of rows.
TASK_FILE_BYTES = 8 << 20
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": TASK_FILE_BYTES,
    "spark.sql.files.openCostInBytes": TASK_FILE_BYTES // 16,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * TASK_FILE_BYTES,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4 * TASK_FILE_BYTES,
}
SMALL_INPUT_BYTES = 4 * TASK_FILE_BYTES


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def configure_task_sizes(spark: SparkSession, input_bytes: int) -> None:
    """Tune partitioning so that large inputs produce more tasks rather than larger ones.

    The settings persist after the call because DataFrames are evaluated lazily. Explicitly
    configured sizes are preserved, and the initial shuffle partition count is never reduced.
    """
    if input_bytes <= SMALL_INPUT_BYTES:
        return
    for name, size in TASK_SIZES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, size)
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = spark.conf.get(config_key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if input_bytes // TASK_FILE_BYTES > int(num_partitions):
        spark.conf.set(config_key, input_bytes // TASK_FILE_BYTES)


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def return_freed_memory(spark: SparkSession) -> bool:
    """Trim the driver JVM's native heap to release memory to the OS. Return False if unavailable.

    Compiling code for many different plans briefly uses hundreds of megabytes of off-heap memory.
    The C allocator retains that memory afterwards, so it counts against a container's limit.
    """
    with suppress(Py4JError):
        java_lang = spark._jvm.java.lang
        # Py4J can't call a class that its module doesn't export, so use the interface's method.
        methods = java_lang.Class.forName("javax.management.MBeanServer").getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        arguments = spark.sparkContext._gateway.new_array(java_lang.Object, 4)
        arguments[0] = spark._jvm.javax.management.ObjectName(JVM_COMMANDS)
        arguments[1] = "systemTrimNativeHeap"
        mbean_server = java_lang.management.ManagementFactory.getPlatformMBeanServer()
        return "RSS" in invoke_method.invoke(mbean_server, arguments)
    return False


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so small tables don't leave the cluster idle.

    The first exception in input order is raised once all running calls have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
