"""The shared working directory, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gaugelake.sources.files import HadoopFileSystem, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_owned_temp_dirs: ContextVar[list[str]] = ContextVar("own_folders")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="gaugelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path under the shared directory."""
    temp_dir = (
        f"{get_shared_root(spark).rstrip('/')}/gaugelake/{prefix}-{uuid.uuid4().hex}"
    )
    _owned_temp_dirs.get([]).append(temp_dir)
    return temp_dir


@contextmanager
def tidied(spark: SparkSession) -> Iterator[None]:
    """Delete the block's temporary directories on exit, so its results must be consumed inside it.

    If the block raises, the directories are kept for debugging.
    """
    temp_dirs: list[str] = []
    token = _owned_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _owned_temp_dirs.reset(token)
    for temp_dir in temp_dirs:
        HadoopFileSystem(spark, temp_dir).remove(temp_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregated result to the shared directory, truncating its lineage."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but backed by Parquet, for results with a row per reading or message.

    Parquet has slightly more setup overhead than a checkpoint, but is several times faster to
    read back and supports column pruning.
    """
    spark = rows.sparkSession
    temp_dir = new_temp_path(spark, "rows")
    rows.write.parquet(temp_dir)
    return spark.read.schema(rows.schema).parquet(escape_glob(temp_dir))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a batch. Lost blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
