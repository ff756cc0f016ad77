"""From raw lines and dirty feeds to clean records, ratings and list entries."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    format_string,
    lit,
    raise_error,
    when,
    xxhash64,
)

from foreblock.functions import lines as formats
from foreblock.functions.addresses import extract_subnet
from foreblock.functions.sequences import explode_if
from foreblock.operators.keys import ATTACK_KEYS, ENTRY_KEYS, PAIR_KEYS, SIGHTING_KEYS


def validate_log_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields to rows of ``(day_idx, line)``, and the ``reason`` for rejecting the line, if any."""
    line, fields = col("line"), formats.LOG_FIELDS
    log_date, victim, attacker = map(col, fields)
    return (
        lines.withColumns(
            {name: formats.token(line, position) for name, position in fields.items()}
        )
        .withColumns({name: formats.strip_quotes(col(name)) for name in fields})
        .withColumns(
            {
                "log_date": formats.parse_strict_date(log_date),
                "victim_id": formats.parse_strict_integer(victim),
            }
        )
        .withColumn(
            "reason", formats.rejection_reason(line, log_date, victim, attacker)
        )
    )


def parse_log_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """One record per valid line of ``(day_idx, line)``. See :func:`accepted` for ``strict``."""
    return filter_valid_records(validate_log_lines(lines), strict)


def parse_service_records(lines: DataFrame) -> DataFrame:
    """:func:`parse_log_lines` with the ``protocol`` and ``target_port`` that each record was aimed at."""
    fields = {
        name: formats.strip_quotes(formats.token(col("line"), at))
        for name, at in formats.SERVICE_FIELDS.items()
    }
    return filter_valid_records(
        validate_log_lines(lines).withColumns(fields), keep=fields
    )


def get_rejected_log_lines(lines: DataFrame) -> DataFrame:
    """The lines that :func:`parse_log_lines` skips, unchanged, each with its ``reason``."""
    return filter_invalid_lines(validate_log_lines(lines))


def filter_valid_records(
    checked: DataFrame, strict: bool = False, keep: Iterable[str] = ()
) -> DataFrame:
    """The records among checked log lines, with the further columns ``keep``.

    Lines without 12 tokens are always skipped. Other invalid lines point to a broken sender, and fail the job
    if ``strict`` is set.
    """
    reason = col("reason")
    valid = reason.isNull()
    if strict:
        failure = _raise_error(
            "invalid log line (%s) on day %d: %s", "reason", "day_idx", "line"
        )
        valid = (
            when(valid, True)
            .when(reason == formats.WRONG_TOKEN_COUNT, False)
            .otherwise(failure)
        )
    return with_subnet(
        checked.select("day_idx", explode_if(valid, *formats.LOG_FIELDS, *keep))
    )


def filter_invalid_lines(checked: DataFrame) -> DataFrame:
    """The invalid ones among checked log lines."""
    return checked.select(
        "day_idx", "line", explode_if(col("reason").isNotNull(), "reason")
    )


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields to rows of ``(target_day, line)``, and whether the line is ``valid``."""
    victim, subnet = (formats.token(col("line"), position) for position in (1, 2))
    fields = {
        "victim_id": victim.try_cast("bigint"),
        "subnet": subnet,
        "score": _parse_score(),
    }
    valid = formats.is_valid_rating(col("line"), col("victim_id"), _parse_score())
    return lines.withColumns(fields).withColumn("valid", valid)


def parse_rating_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """One rating per valid line of ``(target_day, line)``. If ``strict`` is set, an invalid line fails the job."""
    keep = col("valid")
    if strict:
        keep = when(keep, True).otherwise(
            _raise_error("invalid rating line on day %d: %s", "target_day", "line")
        )
    kept = validate_rating_lines(lines).select(
        "target_day", explode_if(keep, *PAIR_KEYS, "line")
    )
    # Parsed last, so that a job which never looks at the scores doesn't pay for them.
    return kept.select(*ENTRY_KEYS, _parse_score().alias("score"))


def get_rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """The lines that :func:`parse_rating_lines` skips."""
    return validate_rating_lines(lines).filter(~col("valid")).select(*lines.columns)


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Each distinct row once, with the number of its ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def compute_content_digest(distinct_rows: DataFrame) -> tuple[int, int | None]:
    """The number of rows and a hash of them that ignores their order."""
    return tuple(
        distinct_rows.agg(count("*"), bit_xor(xxhash64(*distinct_rows.columns))).first()
    )


def is_valid_record() -> Column:
    """Whether a row of the typed feed has a date, a victim and an address with a dot."""
    address = col("attacker_ip")
    return (
        col("log_date").isNotNull()
        & col("victim_id").isNotNull()
        & address.isNotNull()
        & address.contains(".")
    )


def clean_feed_records(feed: DataFrame) -> DataFrame:
    """The usable rows of the typed feed, batch or streaming, with their subnet."""
    return with_subnet(feed.filter(is_valid_record()))


def with_subnet(attacks: DataFrame) -> DataFrame:
    return attacks.withColumn("subnet", extract_subnet(col("attacker_ip")))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """All rows of the tables, repeats included, with columns matched by name."""
    return reduce(DataFrame.unionByName, tables)


def union_with_labels(column: str, tables: Mapping[object, DataFrame]) -> DataFrame:
    """:func:`union_all` with one more column, which holds each row's key in ``tables``."""
    return union_all(
        table.withColumn(column, lit(label)) for label, table in tables.items()
    )


def deduplicate_attacks(records: DataFrame) -> DataFrame:
    """An attack is a distinct (victim, address, date) within a daily file."""
    return with_subnet(records.select(*ATTACK_KEYS).distinct())


def sightings(records: DataFrame) -> DataFrame:
    """On which dates each file shows each subnet attacking each victim: all that scoring needs."""
    return records.select(*SIGHTING_KEYS).distinct()


def aggregate_sightings(attacks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sightings of distinct attacks, with the number of ``hosts`` behind each: all that backtests need."""
    return attacks.groupBy(*by, *SIGHTING_KEYS).agg(count("*").alias("hosts"))


def deduplicate_ratings(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per day and pair, with the highest of its scores."""
    return ratings.groupBy(*by, *ENTRY_KEYS).agg(F.max("score").alias("score"))


def clean_entries(delivered: DataFrame) -> DataFrame:
    """Delivered list entries that name a victim and a subnet, once per experiment and day."""
    return deduplicate_ratings(delivered.dropna(subset=PAIR_KEYS), by=["experiment"])


def _parse_score() -> Column:
    return formats.token(col("line"), 3).try_cast("double")


def _raise_error(message: str, *values: Column | str) -> Column:
    """Used in the condition for keeping a row, where column pruning can't remove it."""
    return raise_error(format_string(message, *values))
