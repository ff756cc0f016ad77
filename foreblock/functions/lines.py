"""Column expressions for two text formats: firewall log lines and ``victim,subnet,score`` rating lines.

A log line has 12 quoted tokens, of which the 1st is the date, the 3rd the victim and the 5th the attacker::

    "2024-03-01","05:54:21","551603","1","010.007.031.030","56976","192.168.000.001","23","6","S","drop",""

The format is not standard CSV: every comma is a delimiter, even inside quotes; trailing empty tokens are ignored;
and the first and last characters of a token are stripped whether or not they are quotes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    substring_index,
    when,
)

# 1-based field positions in a log line.
LOG_FIELDS = {"log_date": 1, "victim_id": 3, "attacker_ip": 5}
SERVICE_FIELDS = {"protocol": 9, "target_port": 8}
LOG_TOKEN_COUNT = 12
WRONG_TOKEN_COUNT = "token_count"

# Unrolled per token, which Java's regex engine matches about twice as fast as a repeated group.
_LOG_LINE_PATTERN = r"\A" + "[^,]*," * (LOG_TOKEN_COUNT - 1) + r"[^,]+,*\z"
_QUOTABLE_LOG_LINE_PATTERN = (
    r"\A" + "[^,]{2,}," * (LOG_TOKEN_COUNT - 1) + r"[^,]{2,},*\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_RATING_LINE_PATTERN = (
    r"\A[+-]?[0-9]+,[^,]*,[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
)
_FINITE_RATING_LINE_PATTERN = (
    r"\A[+-]?[0-9]++,[^,]*+,[+-]?[0-9]{1,300}+(?:\.[0-9]++)?(?:[eE]-[0-9]++)?\z"
)


def token(line: Column, position: int) -> Column:
    """Extract one comma-separated token without splitting the entire line."""
    return substring_index(substring_index(line, ",", position), ",", -1)


def strip_quotes(text: Column) -> Column:
    return text.substr(lit(2), length(text) - 2)


def parse_strict_date(text: Column) -> Column:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format, or return null."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_strict_integer(text: Column) -> Column:
    """Parse a 64-bit integer (optional sign and digits, no whitespace), or return null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def rejection_reason(
    line: Column, log_date: Column, victim_id: Column, attacker_ip: Column
) -> Column:
    """Return the first failed validation check for a log line and its parsed fields, or null if it is valid."""
    format_error = when(line.rlike(_LOG_LINE_PATTERN), "short_token").otherwise(
        WRONG_TOKEN_COUNT
    )
    return (
        when(line.isNull() | ~line.rlike(_QUOTABLE_LOG_LINE_PATTERN), format_error)
        .when(log_date.isNull(), "bad_date")
        .when(victim_id.isNull(), "bad_victim")
        .when(~attacker_ip.contains("."), "bad_address")
    )


def is_valid_rating(line: Column, victim_id: Column, score: Column) -> Column:
    """Check that a rating line has a 64-bit integer victim id, any subnet string and a finite decimal score.

    ``score`` is evaluated only for numbers that could overflow.
    """
    is_finite = line.rlike(_FINITE_RATING_LINE_PATTERN) | (
        line.rlike(_RATING_LINE_PATTERN) & (F.abs(score) < float("inf"))
    )
    return coalesce(is_finite & victim_id.isNotNull(), lit(False))


def format_rating_line(victim_id: Column, subnet: Column, score: Column) -> Column:
    """Format a rating line. Doubles are written with enough precision to round-trip exactly."""
    return concat_ws(
        ",", victim_id.cast("string"), subnet, coalesce(score.cast("string"), lit(""))
    )
