"""Helpers for reading document tables, deduplicating by id, and preserving metadata columns across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    when,
)

from foreblock.sources.tables import read_parquet, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
INTERVALS_TYPE = "array<struct<start: int, end: int>>"
MAX_LANGUAGES = 2000


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the tables defined in :data:`SCHEMAS`."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def nest_metadata(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting all columns except ``text`` in a ``box`` struct to avoid name clashes."""
    metadata_cols = [_column(name) for name in docs.drop("text").columns]
    return docs.select(
        col("doc_id").cast("bigint"),
        col("text").cast("string"),
        struct(*metadata_cols).alias("box"),
    )


def unnest_metadata(
    nested_df: DataFrame, original_df: DataFrame, text_changed: Column | None = None
) -> DataFrame:
    """Invert :func:`nest_metadata`, recomputing ``n_chars``, if present, where ``text_changed`` is true."""

    def restore_column(name: str) -> Column:
        if name.lower() == "text":
            return col("text")
        if name == "n_chars" and text_changed is not None:
            return when(
                text_changed, length("text").cast(original_df.schema[name].dataType)
            ).otherwise(col("box")[name])
        return col("box")[name]

    return nested_df.select(
        *(restore_column(name).alias(name) for name in original_df.columns)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text per ``doc_id``, in :func:`nest_metadata` format.

    All rows with a null id are kept. Ids are checked first, so text is shuffled only if there are duplicates.
    """
    nested_df = nest_metadata(docs)
    grouped = drop_null_ids(nested_df).groupBy("doc_id")
    if grouped.count().filter(col("count") > 1).isEmpty():
        return nested_df
    deduplicated_df = grouped.agg(
        max_by(struct("text", "box"), struct("text", to_json("box"))).alias("row")
    )
    return deduplicated_df.select("doc_id", "row.*").unionByName(
        nested_df.filter(col("doc_id").isNull())
    )


def drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(col("doc_id").isNotNull())


def collect_languages(df: DataFrame) -> list[str]:
    """Collect the sorted distinct ``lang`` values.

    Raises ``ValueError`` above :data:`MAX_LANGUAGES`, because models hold per-language state in every task.
    """
    languages = sorted(
        lang for (lang,) in df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, which are too many to be languages"
        )
    return languages


def estimate_column_bytes(
    df: DataFrame, column: str = "text", row_overhead: int = 16
) -> int:
    """Estimate a column's size in bytes, adding a per-row overhead so that empty values count too."""
    return (
        df.agg(
            F.sum(coalesce(octet_length(column), lit(0)).cast("bigint") + row_overhead)
        ).first()[0]
        or 0
    )


def _column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
