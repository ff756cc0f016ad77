"""Test that every operator handles empty input, nulls, duplicate rows and column name collisions."""

import pytest
from pyspark.sql.functions import col, lit

from foreblock.llm.decontamination import decontaminate, find_contamination
from foreblock.llm.documents import SCHEMAS
from foreblock.llm.html_extraction import extract_main_text
from foreblock.llm.jaccard_join import JaccardJoin, without_near_duplicates
from foreblock.llm.language_id import fit_language_models, identify_languages
from foreblock.llm.piece_encoding import encode_and_verify
from foreblock.llm.quality import assess_quality, without_junk
from foreblock.llm.substring_dedup import (
    remove_repeated_windows,
    without_repeated_windows,
)
from foreblock.llm.suffix_dedup import remove_repeated_bytes
from foreblock.llm.token_counts import count_tokens
from foreblock.llm.token_files import read_token_files, write_token_files
from foreblock.llm.vocabularies import BYTE_BPE_FILE, resolve_tokenizer_path
from foreblock.sources.workspace import make_scratch_path

CONFLICTING_COLUMNS = """box row block bucket digest intervals hits item_ids n_words N_REMOVED removed kept contaminated count tie
    lengths least piece_ids n_tokens component_id other a.b""".split()
LONG_TEXT = " ".join(f"word{i}" for i in range(60))
EDGE_CASE_ROWS = [(1, LONG_TEXT, None, None, None)] * 2 + [
    (2, None, "en", "web", 0),
    (3, "", "en", "web", 0),
    (None,) * 5,
]


def benchmark(df):
    return df.sparkSession.createDataFrame(
        [(1, "absent", 0)], "item_id int, text string, size int"
    )


def stored(df):
    output_dir = make_scratch_path(df.sparkSession, "tokens")
    write_token_files(df, output_dir, resolve_tokenizer_path(BYTE_BPE_FILE), end_id=2)
    return read_token_files(df.sparkSession, output_dir)


OPERATORS = {
    "contamination": (lambda df, _: find_contamination(df, benchmark(df)), 5),
    "main text": (
        lambda df, _: extract_main_text(
            df.withColumn("html", col("text")), keep=["doc_id"]
        ),
        5,
    ),
    "token files": (lambda df, _: stored(df), 5),
    "token counts": (count_tokens, 5),
    "components": (lambda df, _: JaccardJoin(df).components(), 3),
    "languages": (lambda df, _: identify_languages(df, fit_language_models(df)), 5),
    "quality": (lambda df, _: assess_quality(df), 5),
    "repeated bytes": (lambda df, _: remove_repeated_bytes(df), 4),
    "repeated windows": (lambda df, _: remove_repeated_windows(df), 4),
    "pieces": (encode_and_verify, 5),
}
FILTERS = {
    "junk": (without_junk, [0, 1]),
    "near duplicates": (without_near_duplicates, [0, 2, 3, 4]),
    "repeated windows": (without_repeated_windows, [0, 2, 3, 4]),
    "benchmark text": (
        lambda df: decontaminate(df, benchmark(df), drop=True),
        [0, 1, 2, 3, 4],
    ),
}


def with_conflicting_columns(spark, data):
    df = spark.createDataFrame(data, SCHEMAS["documents"]).coalesce(2)
    return df.select(*(lit(name).alias(name) for name in CONFLICTING_COLUMNS), "*")


def listed(df) -> list[str]:
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_same_schema_for_empty_and_edge_case_input(
    spark, piece_model, name
):
    operator, expected_count = OPERATORS[name]
    empty_df = operator(
        spark.createDataFrame([], SCHEMAS["documents"]).limit(0), piece_model
    )
    edge_case_df = operator(
        with_conflicting_columns(spark, EDGE_CASE_ROWS), piece_model
    )
    assert edge_case_df.dtypes == empty_df.dtypes
    assert (len(empty_df.collect()), len(edge_case_df.collect())) == (0, expected_count)


@pytest.mark.parametrize("name", FILTERS)
def test_filter_returns_retained_rows_unchanged(spark, name):
    filter_fn, retained_indices = FILTERS[name]
    expected_df = with_conflicting_columns(
        spark, [EDGE_CASE_ROWS[i] for i in retained_indices]
    )
    result_df = filter_fn(with_conflicting_columns(spark, EDGE_CASE_ROWS))
    assert result_df.dtypes == expected_df.dtypes
    assert listed(result_df) == listed(expected_df)
