"""Apply kernels to a DataFrame in Arrow batches of a few megabytes, without a shuffle."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foreblock.llm.kernels.texts import SLICE_BYTES, slice_batches
from foreblock.sources.workspace import make_loop_materializer

Batches = Iterator[pa.RecordBatch]
ColumnKernel = Callable[..., Sequence]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_columns(
    df: DataFrame,
    kernel: ColumnKernel,
    input_cols: Sequence[str],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``kernel`` to ``input_cols`` and return the ``keep`` columns plus the outputs defined by ``schema``.

    Batches are sized by the first input column. An output column replaces any ``keep`` column with the same name.
    """
    kernel_schema = StructType.fromDDL(schema)
    keep = [name for name in keep if name.lower() not in kernel_schema.names]
    arrow_types = to_arrow_schema(kernel_schema).types
    output_names = [*keep, *kernel_schema.names]

    def apply_kernel(batches: Batches) -> Batches:
        for batch in slice_batches(batches, input_cols[0]):
            results = kernel(*(batch[name] for name in input_cols))
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*(batch[name] for name in keep), *columns], output_names
            )

    input_df = df.select(*dict.fromkeys([*keep, *input_cols]))
    if dict(input_df.dtypes)[input_cols[0]] == "void":
        input_df = input_df.withColumn(input_cols[0], lit(None).cast("string"))
    return map_partitions(
        input_df,
        apply_kernel,
        StructType([*(input_df.schema[name] for name in keep), *kernel_schema]),
    )


def map_in_passes(
    df: DataFrame,
    kernels: Iterable[ColumnKernel],
    input_cols: Sequence[str],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Run :func:`map_columns` with one or more kernels in sequence, each updating the previous kernel's output.

    Use this for models that do not fit in task memory. The DataFrame is materialized between passes.
    """
    kernels, materialize = iter(kernels), None
    kernel = next(kernels)
    for next_kernel in kernels:
        materialize = materialize or make_loop_materializer(df.sparkSession)
        df = materialize(
            map_columns(
                df,
                kernel,
                input_cols,
                schema,
                list(dict.fromkeys([*keep, *input_cols])),
            )
        )
        kernel = next_kernel
    return map_columns(df, kernel, input_cols, schema, keep)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.Table],
    sizing_col: str,
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each batch slice and return its output rows. Slices are sized by ``sizing_col``."""

    def apply_kernel(batches: Batches) -> Batches:
        for batch in slice_batches(batches, sizing_col):
            yield from kernel(batch).to_batches()

    return map_partitions(df, apply_kernel, schema)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Call ``mapInArrow``. If the batch byte limit is unset, set it to ``SLICE_BYTES`` for the rest of the session."""
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES)
    return df.mapInArrow(func, schema)
