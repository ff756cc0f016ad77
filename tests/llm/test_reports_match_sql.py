import duckdb
import pytest

from foreblock.llm import queries, queries_sql
from tests.support import assert_same_table

STATEMENTS = {
    "benchmark_contamination": queries_sql.BENCHMARK_HITS,
    "jaccard_components": queries_sql.JACCARD_COMPONENTS,
    "quality_verdicts": queries_sql.BASE_QUALITY_COUNTS,
    "substring_dedup": queries_sql.SUBSTRING_DEDUP,
}


@pytest.mark.parametrize("tables", ["data_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("report", STATEMENTS)
def test_report_matches_reference_sql(spark, request, report, tables):
    folder = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(STATEMENTS[report]).to_arrow_table()
    actual = getattr(queries, report)(spark, folder)
    assert_same_table(actual.select(actual.columns[: expected.num_columns]), expected)
