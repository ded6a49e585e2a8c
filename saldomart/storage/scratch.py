"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from saldomart.storage import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_folder_lock = threading.Lock()
_transient_folder: ContextVar[str | None] = ContextVar("transient_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Where the setting is absent, a session on one machine gets a temporary folder. On a cluster
    that would be a different folder on every machine, so there it is an error.
    """
    sc = spark.sparkContext
    with _checkpoint_folder_lock:
        folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
                )
            folder = files.create_temporary_folder(
                spark, f"file:{tempfile.gettempdir()}"
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that is deleted when the Spark application exits."""
    return files.create_temporary_folder(spark, get_checkpoint_folder(spark))


@contextmanager
def transient(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything the current thread materialized inside the block."""
    folder = create_scratch_folder(spark)
    token = _transient_folder.set(folder)
    try:
        yield
    finally:
        _transient_folder.reset(token)
        files.remove_own_folder(spark, folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that it can be reused without recomputation."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    A checkpoint inherits its plan's size estimate, whereas files give Spark the actual size. This
    lets Spark broadcast small results and keeps size estimates from exploding in loops.
    """
    folder = _transient_folder.get() or create_scratch_folder(df.sparkSession)
    path = f"{folder}/rows-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
