"""Test line parsing and address helpers. All lines are synthetic, and many are deliberately malformed."""

import re
from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col

from foreblock.functions import addresses
from foreblock.operators.records import (
    parse_log_lines,
    parse_rating_lines,
    get_rejected_log_lines,
    get_rejected_rating_lines,
)
from foreblock.sources.tables import SCHEMAS
from tests.made_up import format_log_line
from tests.support import rows

VALID_LINE = format_log_line("2024-03-01", 4417, "089.098.123.009")
# Each edit is (start offset, number of characters to delete, replacement text).
EDITS = st.tuples(
    st.integers(0, len(VALID_LINE)),
    st.integers(0, 3),
    st.text(',."+- 09é\x85\U0001f600', max_size=3),
)


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def get_rejection_reasons(spark, lines) -> dict[str, str | None]:
    raw_df = spark.createDataFrame([(1, line) for line in lines], SCHEMAS["log_lines"])
    return dict.fromkeys(lines) | dict(
        get_rejected_log_lines(raw_df).select("line", "reason").collect()
    )


def expected_rejection_reason(line: str) -> str | None:
    tokens = line.rstrip(",").split(",")
    values = [token[1:-1] for token in tokens]
    if len(tokens) != 12:
        return "token_count"
    if min(map(len, tokens)) < 2:
        return "short_token"
    try:
        date.fromisoformat(re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", values[0])[0])
    except (TypeError, ValueError):
        return "bad_date"
    if (
        not re.fullmatch("[+-]?[0-9]+", values[2])
        or not -(2**63) <= int(values[2]) < 2**63
    ):
        return "bad_victim"
    return None if "." in values[4] else "bad_address"


def test_rejection_reason_is_first_failed_validation(spark):
    expected = {
        VALID_LINE: None,
        VALID_LINE + ",,": None,
        VALID_LINE.replace('"', "'"): None,
        "": "token_count",
        VALID_LINE[:-2]: "token_count",
        format_log_line("2024-03-01", 1, "1.2", note="a, b"): "token_count",
        format_log_line("nonsense", 1, "1.2").replace(
            '"S"', "\U0001f600"
        ): "short_token",
        format_log_line("2023-02-29", "x", "1.2"): "bad_date",
        format_log_line("0000-01-01", 1, "1.2"): "bad_date",
        format_log_line("2024-02-29", 2**63, "none"): "bad_victim",
        format_log_line("2024-02-29", "٧", "1.2"): "bad_victim",
        format_log_line("0001-01-01", -(2**63), "2001:db8::1"): "bad_address",
    }
    assert get_rejection_reasons(spark, expected) == expected


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(EDITS, min_size=150))
def test_fuzzed_line_validation_matches_reference_parser(spark, edits):
    fuzzed_lines = {
        VALID_LINE[:start] + text + VALID_LINE[start + length :]
        for start, length, text in edits
    }
    assert get_rejection_reasons(spark, fuzzed_lines) == {
        line: expected_rejection_reason(line) for line in fuzzed_lines
    }


def test_parser_always_strips_first_and_last_character_of_fields(spark):
    lines = [
        VALID_LINE.replace('"4417"', "4417"),
        format_log_line("2024-03-01", "+007", " A.b "),
        "broken",
    ]
    raw_df = spark.createDataFrame([(3, line) for line in lines], SCHEMAS["log_lines"])
    assert rows(parse_log_lines(raw_df)) == [
        (3, date(2024, 3, 1), 7, " A.b ", " A"),
        (3, date(2024, 3, 1), 41, "089.098.123.009", "089.098.123"),
    ]
    assert rows(get_rejected_log_lines(raw_df)) == [(3, "broken", "token_count")]


def test_strict_mode_fails_only_on_invalid_lines_with_twelve_tokens(spark):
    def count_parsed(*lines: str) -> int:
        return parse_log_lines(
            spark.createDataFrame([(1, line) for line in lines], SCHEMAS["log_lines"]),
            True,
        ).count()

    assert count_parsed(VALID_LINE, "", VALID_LINE + VALID_LINE) == 1
    with pytest.raises(SparkRuntimeException, match="bad_victim"):
        count_parsed(VALID_LINE, format_log_line("2024-03-01", "guest", "1.2"))


def test_parses_valid_rating_lines_and_rejects_invalid(spark):
    valid = {
        "007,1.2.3 ,+2.5E-1": (7, "1.2.3 ", 0.25),
        "-1,,-3": (-1, "", -3.0),
        "1,a,1e-999": (1, "a", 0.0),
    }
    invalid = ["", "1,a", "1,a,2,", " 1,a,2", f"{2**63},a,1"]
    invalid += [f"1,a,{score}" for score in ("NaN", "Infinity", "1e999", ".5", "2d")]
    raw_df = spark.createDataFrame(
        [(6, line) for line in [*valid, *invalid]], SCHEMAS["rating_lines"]
    )
    assert rows(parse_rating_lines(raw_df).drop("target_day")) == sorted(valid.values())
    assert [line for _, line in rows(get_rejected_rating_lines(raw_df))] == sorted(
        invalid
    )
    with pytest.raises(SparkRuntimeException, match="invalid rating line"):
        parse_rating_lines(raw_df, strict=True).count()


def test_network_prefixes_drop_trailing_octets_but_keep_first(spark):
    def extract_prefixes(address):
        return array(
            addresses.extract_subnet(address),
            *(addresses.extract_network_prefix(address, bits) for bits in (24, 16, 8)),
        )

    expected = {
        "1.2.3.4": ["1.2.3", "1.2.3", "1.2", "1"],
        "a..": ["a.", "a.", "a", "a"],
        "é.\U0001f600": ["é"] * 4,
        ".": [""] * 4,
    }
    assert evaluate(spark, extract_prefixes, expected) == expected


def test_subnet_key_handles_unpadded_octets(spark):
    expected = {
        "089.098.123": 1089098123,
        "1.23.4": 1001023004,
        "12.3.4": 1012003004,
        "255.255.255": 1255255255,
    }
    expected |= dict.fromkeys(["256.0.0", "1.2", "1.2.3 ", "1.2.3.4", "0001.2.3", ""])
    assert evaluate(spark, addresses.subnet_key, expected) == expected
