"""Helpers for applying Arrow kernels to cogrouped DataFrames."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each cogroup whose key exists in both DataFrames. The caller must bound the group sizes."""
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    cogroups = left.groupBy(*keys).cogroup(right.groupBy(*keys))

    def apply_if_matched(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return (
            kernel(left_table, right_table)
            if len(left_table) and len(right_table)
            else empty_result
        )

    return cogroups.applyInArrow(apply_if_matched, schema)


def build_schema_ddl(df: DataFrame, columns: Sequence[str], *extra_fields: str) -> str:
    """Build a DDL schema string from the given columns of ``df``, followed by ``extra_fields``."""
    column_types = dict(df.dtypes)
    return ", ".join(
        [*(f"{name} {column_types[name]}" for name in columns), *extra_fields]
    )
