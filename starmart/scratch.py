"""Scratch storage for intermediate results, in a directory shared by all cluster nodes."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.files import NewFolder

_folders: dict[tuple[str, str], NewFolder] = {}
_folders_lock = threading.Lock()
_pin_scope: ContextVar[ExitStack | None] = ContextVar("pin_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets the temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession) -> NewFolder:
    """Return this application's scratch directory on shared storage, which is deleted on exit."""
    parent_dir = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent_dir)
    with _folders_lock:
        if cache_key not in _folders:
            _folders[cache_key] = NewFolder(spark, parent_dir, "starmart")
            _folders[cache_key].remove_on_exit()
        return _folders[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{scratch_folder(spark).uri}/{label}-{uuid.uuid4().hex}"


def pin(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``df`` as Parquet in the scratch directory and read it back.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, Parquet allows
    downstream column pruning and gives the optimizer accurate size statistics. The files are kept
    until the application or the enclosing ``releasing_pins`` block exits.
    """
    if scope := _pin_scope.get():
        return scope.enter_context(pinned(df, label))
    return _stored(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def pinned(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``pin``, but clean up on block exit so long-running jobs do not accumulate files."""
    spark = df.sparkSession
    folder = NewFolder(spark, scratch_folder(spark).uri, label)
    try:
        yield _stored(df, f"{folder.uri}/rows")
    finally:
        folder.remove()


@contextmanager
def releasing_pins() -> Iterator[None]:
    """Delete this block's ``pin`` checkpoints on exit. Use for jobs that write their own output."""
    with ExitStack() as scope:
        scope.callback(_pin_scope.reset, _pin_scope.set(scope))
        yield


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
