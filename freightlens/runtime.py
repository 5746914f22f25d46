"""Spark runtime helpers for shared storage, code distribution and concurrent actions."""

from __future__ import annotations

import atexit
import posixpath
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 10

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a new temporary folder, which
    lasts as long as the program.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder shared by the whole cluster"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="freightlens-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    # SparkContext only picks up this config automatically if it was set before startup.
    if posixpath.normpath(urlparse(checkpoint_dir).path) not in (
        sc.getCheckpointDir() or ""
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for a job with no output directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/freightlens/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss.

    Use this for results that a plan reads several times. Spark prunes columns separately for each
    use and would otherwise recompute the upstream joins.
    """
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    conf_to_restore = {
        key: value for key, value in original_conf.items() if value != settings[key]
    }
    for key in conf_to_restore:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in conf_to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so its functions are serialized with tasks.

    Executors then need NumPy, pandas and PyArrow, but not an installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_model(spark: SparkSession, model: Item) -> Callable[[], Item]:
    """Broadcast a model of bounded size with its code, and return a loader for tasks to call."""
    model_broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(model_broadcast.value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on each item in a thread pool, so large Spark jobs do not block small ones.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
