"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar
from itertools import count, cycle

from pyspark.sql import DataFrame, SparkSession

from foreblock.session import unsorted_writes
from foreblock.sources.filesystem import Location
from foreblock.sources.tables import read_parquet, overwrite_writer

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SCRATCH_ROOT = f"foreblock-{uuid.uuid4().hex}"
_SCRATCH_ROOT_LOCK = threading.Lock()
_RECYCLED_PATHS: ContextVar[Iterator[str] | None] = ContextVar(
    "recycled_paths", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="foreblock-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared directory. Data written there is retained until the application ends."""
    if recycled_paths := _RECYCLED_PATHS.get():
        return next(recycled_paths)
    root = Location(spark, f"{get_shared_dir(spark)}/{_SCRATCH_ROOT}")
    with _SCRATCH_ROOT_LOCK:
        if not root.exists():
            root.create_temporary_folder()
    return f"{root}/{label}-{uuid.uuid4().hex}"


@contextmanager
def recycling(scratch_dir: str) -> Iterator[None]:
    """Write a block's intermediate results to numbered slots in ``scratch_dir``, from :func:`make_scratch_path`.

    The next block that uses the same directory overwrites them, so a step that repeats indefinitely needs no more
    storage than its largest run.
    """
    token = _RECYCLED_PATHS.set(map(lambda slot: f"{scratch_dir}/slot-{slot}", count()))
    try:
        yield
    finally:
        _RECYCLED_PATHS.reset(token)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Compute ``rows`` once by writing it to a temporary Parquet table and reading it back.

    Downstream steps benefit from column pruning and are planned with accurate size statistics.
    """
    return _stored(rows, make_scratch_path(rows.sparkSession, "table"), *partition_by)


def make_loop_materializer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a variant of :func:`materialize` for loop state that retains only the last two iterations."""
    paths = cycle(
        [make_scratch_path(spark, "state"), make_scratch_path(spark, "state")]
    )
    return lambda rows: _stored(rows, next(paths))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once as a reliable checkpoint. This is cheaper than Parquet for few or very wide rows."""
    if _RECYCLED_PATHS.get():
        return materialize(rows)
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _stored(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    # By default, Parquet buffers 100 rows before its first page size check, and a packed row can be several megabytes.
    writer = overwrite_writer(rows, *partition_by).option(
        "parquet.page.size.row.check.min", 1
    )
    with unsorted_writes(rows.sparkSession) if partition_by else nullcontext():
        writer.parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)
