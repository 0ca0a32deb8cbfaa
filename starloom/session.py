"""Spark session defaults and the shared scratch location.

Jobs that persist intermediate tables (publishing runs, streaming checkpoints,
round-trip exports) write under the folder the cluster names in
``spark.checkpoint.dir``, which is shared storage on a real cluster. Nothing
here falls back to a machine-local folder: callers that run without that
setting (tests, a laptop) must set it themselves.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Result = TypeVar("Result")

# Settings every job relies on: ANSI casts so overflow fails loudly, UTC so
# zone-free timestamps never shift, AQE so joins and shuffle partitions adapt
# to the sizes seen at run time (broadcast conversion, skew splitting).
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "starloom",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    In local mode the driver JVM runs every task, so ``driver_memory`` is the
    one memory setting that matters there.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if driver_memory is not None:
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone"):
        spark.conf.set(key, conf[key])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: on a cluster a machine-local default would lose
    data with the executor that wrote it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return str(root)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when unset.

    Only for local runs and tests, where no cluster-wide setting exists.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getCheckpointDir()
    if root:
        return str(root)
    os.makedirs(fallback, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def run_together(tasks: Mapping[str, Callable[[], Result]], at_once: int = 8) -> dict[str, Result]:
    """Run independent Spark actions at the same time, so that small ones don't wait for each other.

    Returns the results by name. A failure is raised after all tasks have ended.
    """
    within_session = inheritable_thread_target(SparkSession.getActiveSession())
    with ThreadPoolExecutor(at_once) as pool:
        started = {name: pool.submit(within_session(task)) for name, task in tasks.items()}
    return {name: future.result() for name, future in started.items()}


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/starloom/{purpose}/{uuid.uuid4().hex}"
