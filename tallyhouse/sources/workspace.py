"""Persist intermediate results to the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()
_scratch_roots: dict[str, Location] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory.

    Only a local-mode session may leave both unset. It uses a temporary folder that is deleted
    on process exit.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _shared_folder_lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(
                configured_dir or _get_local_temp_folder(context.master)
            )
    return configured_dir or context.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, without registering it for cleanup."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, preserving its partitions."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet in the shared folder until the process exits.

    Unlike a checkpoint, the result supports column pruning and gives Spark accurate size
    statistics for join planning.
    """
    return _stored(rows, new_scratch_location(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up when the block exits so that streams do not leak files."""
    folder = new_scratch_location(rows.sparkSession)
    try:
        # Drop the reference to the original DataFrame so Spark can free its cache and shuffle data.
        rows = _stored(rows, folder)
        yield rows
    finally:
        folder.remove()


def _stored(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a unique location in the shared folder that is deleted on process exit."""
    shared_dir = get_shared_folder(spark)
    scratch_path = new_shared_path(spark, "scratch")
    with _shared_folder_lock:
        if shared_dir not in _scratch_roots:
            _scratch_roots[shared_dir] = Location(spark, scratch_path)
            atexit.register(_remove_scratch_root, _scratch_roots[shared_dir])
    return _scratch_roots[shared_dir] / uuid.uuid4().hex


def _remove_scratch_root(root: Location) -> None:
    with suppress(Py4JError, ConnectionError):
        root.remove()


def _get_local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
