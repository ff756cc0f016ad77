"""Helpers for comparing results, reading output folders and simulating job failures."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foreblock.session import ROWS_PER_SHARD_KEY, VECTORS_PER_BLOCK_KEY
from foreblock.sources.tables import SCHEMAS

TINY_SHARDS = {ROWS_PER_SHARD_KEY: 15, VECTORS_PER_BLOCK_KEY: 12}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], tolerance, tolerance / 1000, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_idx = next(
                i
                for i, (left, right) in enumerate(zip(actual[name], expected[name]))
                if left != right
            )
            raise AssertionError(
                f"{actual.slice(row_idx, 1).to_pylist()} != {expected.slice(row_idx, 1).to_pylist()}"
            )


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def task_totals(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict that is populated on exit with task metrics for the jobs run in the block.

    ``bytes`` and ``rows`` are shuffle write totals; ``memory`` is peak execution memory summed across stages.
    """
    context, totals = spark.sparkContext._jsc.sc(), {}
    first_job_id = context.dagScheduler().numTotalJobs()
    yield totals
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    # In a long-running session, Spark evicts skipped stages from the status store immediately.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = list(map(context.statusStore().lastStageAttempt, retained_stage_ids))
    totals["bytes"] = sum(stage.shuffleWriteBytes() for stage in stages)
    totals["rows"] = sum(stage.shuffleWriteRecords() for stage in stages)
    totals["memory"] = sum(stage.peakExecutionMemory() for stage in stages)


def read_lines(folder: Path) -> list[str]:
    """Read all lines from a folder's part files in filename order."""
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]


def write_lines(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")


def assert_ranked(blacklists: pd.DataFrame, keys: list[str]) -> None:
    """Assert that each blacklist is ranked from 1 by descending score, then subnet, with no duplicate subnets."""
    ordered = blacklists.sort_values(
        [*keys, "score", "subnet"], ascending=[*(True for _ in keys), False, True]
    )
    assert (ordered["rank"] == ordered.groupby(keys).cumcount() + 1).all()
    assert not blacklists.duplicated([*keys, "subnet"]).any()


class SimulatedFailure(Exception):
    """Raised to simulate a job being killed."""


def fail_on_nth_call(func: Callable, n: int) -> Callable:
    """Wrap a function so that its ``n``-th call raises :class:`SimulatedFailure` instead of running."""
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == n:
            raise SimulatedFailure
        return func(*args, **kwargs)

    return wrapper
