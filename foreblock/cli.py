"""Predictive IP blacklisting on Apache Spark: one command per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foreblock.operators.als import AlsParams, Init, Objective
from foreblock.operators.records import deduplicate_ratings, clean_feed_records
from foreblock.plans import (
    backtests,
    chain,
    experiments,
    factor_models,
    ingestion,
    nightly,
    recency_lists,
    repairs,
)
from foreblock.plans.histories import ListingHistory, PairHistory
from foreblock.queries.catalog import get_reports
from foreblock.schedule import DEFAULT_SCHEDULE, Schedule
from foreblock.session import build_session
from foreblock.sources.day_files import stream_day_files
from foreblock.sources.tables import SCHEMAS, read_parquet
from foreblock.streaming.counters import DailyCardinalities, HitCounts, ScanAlerts
from foreblock.streaming.factors import FactorUpdates
from foreblock.streaming.feeds import read_parquet_stream
from foreblock.streaming.ingest import DailyPresence, LogIngestion
from foreblock.streaming.job import StreamJob
from foreblock.streaming.scores import EwmaScores, LinearBlacklists
from foreblock.streaming.sessions import AttackSessions

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

_DAILY_JOBS = {
    "presence": DailyPresence,
    "cardinalities": DailyCardinalities,
    "linear-lists": LinearBlacklists,
    "ewma-scores": EwmaScores,
    "scan-alerts": ScanAlerts,
    "sessions": AttackSessions,
}

_OPTIONS = {
    "logs": dict(
        required=True, help="folder with one text file or folder per day number"
    ),
    "ratings": dict(
        required=True, help="folder with victim,subnet,score files per target day"
    ),
    "lists": dict(
        required=True, help="folder with one experiment's list files per target day"
    ),
    "store": dict(
        required=True,
        help="folder with a subfolder of list files, or a list job's output, per experiment",
    ),
    "records": dict(required=True, help="Parquet table of typed attack records"),
    "entries": dict(required=True, help="Parquet table of list entries"),
    "matrix": dict(required=True, help="Parquet table of ratings"),
    "victims": dict(required=True, help="Parquet table of saved victim vectors"),
    "subnets": dict(required=True, help="Parquet table of saved subnet vectors"),
    "start": dict(help="Parquet table of victim vectors to start from"),
    "data": dict(required=True, help="folder of Parquet tables"),
    "output": dict(required=True, help="folder for the job's output"),
    "prefix": dict(
        default="ratings_", help="text that may precede the day number in a file's name"
    ),
    "experiment": dict(default="stored", help="name under which the hits are reported"),
    "day": dict(type=int, required=True, help="number of the file to take in"),
    "first-day": dict(
        type=int,
        default=DEFAULT_SCHEDULE.first_day,
        help="number of the first daily file",
    ),
    "last-day": dict(
        type=int,
        default=DEFAULT_SCHEDULE.last_day,
        help="number of the last daily file",
    ),
    "window": dict(
        type=int, default=DEFAULT_SCHEDULE.window, help="files in a training window"
    ),
    "day-zero": dict(
        type=date.fromisoformat,
        default=DEFAULT_SCHEDULE.day_zero,
        help="the date of file 0",
    ),
    "alphas": dict(
        type=float, nargs="+", default=experiments.ALPHAS, help="smoothing factors"
    ),
    "alpha": dict(
        type=float, default=experiments.DEFAULT_ALPHA, help="smoothing factor"
    ),
    "length": dict(type=int, default=experiments.LIST_LENGTH, help="entries per list"),
    "objective": dict(
        choices=("ridge", "weighted"),
        default="weighted",
        help="what the factor model minimises",
    ),
    "rank": dict(type=int, default=AlsParams.rank, help="length of the factor vectors"),
    "penalty": dict(
        type=float,
        default=AlsParams.penalty,
        help="weight of the vectors' squared lengths",
    ),
    "iterations": dict(
        type=int, default=AlsParams.iterations, help="alternating refits of both sides"
    ),
    "seed": dict(type=int, default=AlsParams.seed, help="seed of the starting vectors"),
    "init": dict(
        choices=[init.value for init in Init],
        default=Init.SEEDED.value,
        help="the starting vectors",
    ),
    "mllib": dict(action="store_true", help="fit with MLlib"),
    "gzip": dict(action="store_true", help="compress the list files"),
    "strict": dict(
        action="store_true", help="fail on an invalid line instead of leaving it out"
    ),
    "feed": dict(
        choices=ingestion.FEEDS,
        required=True,
        help="the feed that the records came from",
    ),
    "job": dict(choices=_DAILY_JOBS, required=True, help="what to keep up to date"),
    "interval": dict(
        help='time between batches, such as "1 minute"; without it, stop when caught up'
    ),
    "files-per-batch": dict(type=int, help="most files to take in one batch"),
    "name": dict(
        choices=get_reports(), required=True, metavar="NAME", help="one of: %(choices)s"
    ),
}
_DAY_RANGE_OPTIONS = ("first-day", "last-day")
_SCHEDULE_OPTIONS = (*_DAY_RANGE_OPTIONS, "window")
_MODEL_OPTIONS = ("rank", "penalty", "iterations", "seed", "init")
_STREAM_OPTIONS = ("output", "interval", "files-per-batch")

_PARSER = argparse.ArgumentParser(prog="foreblock", description=__doc__)
_SUBPARSERS = _PARSER.add_subparsers(required=True, metavar="COMMAND")


def main(argv: Sequence[str] | None = None) -> None:
    options = _PARSER.parse_args(argv)
    options.run(build_session(), options)


def _register_command(
    *option_names: str, **defaults: object
) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand named after it, with the given options."""

    def register(handler: Command) -> Command:
        summary = inspect.getdoc(handler)
        parser = _SUBPARSERS.add_parser(
            handler.__name__.replace("_", "-"),
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for name in option_names:
            parser.add_argument(f"--{name}", **_OPTIONS[name])
        parser.set_defaults(run=handler, **defaults)
        return handler

    return register


@_register_command("logs", "output", *_DAY_RANGE_OPTIONS, "strict")
def ingest(spark: SparkSession, options: Options) -> None:
    """Load raw daily logs into a typed table, quarantining invalid lines."""
    ingestion.ingest_logs(
        spark,
        options.logs,
        options.output,
        _build_schedule(options).days,
        options.strict,
    )


@_register_command(
    "ratings",
    "output",
    *_DAY_RANGE_OPTIONS,
    "prefix",
    "strict",
    first_day=DEFAULT_SCHEDULE.first_target,
)
def load_ratings(spark: SparkSession, options: Options) -> None:
    """Load rating files into a typed table, quarantining invalid lines."""
    days = _build_schedule(options).days
    ingestion.load_ratings(
        spark, options.ratings, options.output, days, options.strict, options.prefix
    )


@_register_command("records", "feed", "output")
def merge_feed(spark: SparkSession, options: Options) -> None:
    """Merge one feed's records into the attacks table."""
    ingestion.merge_log_feeds({options.feed: _records(spark, options)}, options.output)


@_register_command("logs", *_DAY_RANGE_OPTIONS, "strict")
def corpus_totals(spark: SparkSession, options: Options) -> None:
    """Print the sums of the daily distinct counts of attackers, victims and subnets."""
    ingestion.corpus_totals(
        spark, options.logs, _build_schedule(options).days, options.strict
    ).show()


@_register_command("logs", "output", *_SCHEDULE_OPTIONS, "alphas", "length", "strict")
def ewma_lists(spark: SparkSession, options: Options) -> None:
    """Write blacklists with exponential recency weights."""
    settings = (
        _build_schedule(options),
        options.alphas,
        options.length,
        options.strict,
    )
    recency_lists.publish_ewma_lists(spark, options.logs, options.output, *settings)


@_register_command(
    "logs", "output", *_SCHEDULE_OPTIONS, "length", "strict", length=None
)
def linear_lists(spark: SparkSession, options: Options) -> None:
    """Write blacklists with linear recency weights, unlimited unless a length is given."""
    settings = (_build_schedule(options), options.length, options.strict)
    recency_lists.publish_linear_lists(spark, options.logs, options.output, *settings)


@_register_command(
    "ratings",
    "output",
    *_SCHEDULE_OPTIONS,
    "prefix",
    *_MODEL_OPTIONS,
    "length",
    "gzip",
    length=experiments.RIDGE_LIST_LENGTH,
)
def ridge_als_lists(spark: SparkSession, options: Options) -> None:
    """Write blacklists from a ridge ALS model trained on rating files."""
    _publish_factor_lists(spark, options, Objective.RIDGE)


@_register_command(
    "ratings",
    "output",
    *_SCHEDULE_OPTIONS,
    "prefix",
    *_MODEL_OPTIONS,
    "length",
    "mllib",
    "gzip",
)
def weighted_als_lists(spark: SparkSession, options: Options) -> None:
    """Write blacklists from an ALS model with regularization weighted by each entity's rating count."""
    _publish_factor_lists(spark, options, Objective.WEIGHTED, options.mllib)


@_register_command("matrix", "output", "start", "objective", *_MODEL_OPTIONS)
def train_model(spark: SparkSession, options: Options) -> None:
    """Fit and save each day's factor model, resuming any interrupted run."""
    ratings = deduplicate_ratings(
        read_parquet(spark, options.matrix, SCHEMAS["ratings"])
    )
    initial_factors = (
        read_parquet(spark, options.start, SCHEMAS["victim_factors"])
        if options.start
        else None
    )
    factor_models.train_model(
        ratings,
        options.output,
        _params(options, Objective(options.objective)),
        initial_factors,
    )


@_register_command("logs", "output", *_SCHEDULE_OPTIONS, "alphas", "length", "strict")
def ewma_backtest(spark: SparkSession, options: Options) -> None:
    """Count the next-day hits of the EWMA blacklists."""
    settings = (
        _build_schedule(options),
        options.alphas,
        options.length,
        options.strict,
    )
    _print_report(
        backtests.backtest_ewma(spark, options.logs, options.output, *settings)
    )


@_register_command("logs", "output", *_SCHEDULE_OPTIONS, "length", "strict")
def linear_backtest(spark: SparkSession, options: Options) -> None:
    """Count the next-day hits of the linear blacklists."""
    settings = (_build_schedule(options), options.length, options.strict)
    _print_report(
        backtests.backtest_linear(spark, options.logs, options.output, *settings)
    )


@_register_command(
    "logs", "lists", "output", *_SCHEDULE_OPTIONS, "experiment", "prefix", "strict"
)
def stored_backtest(spark: SparkSession, options: Options) -> None:
    """Count the hits of existing blacklist files from any model."""
    settings = (
        _build_schedule(options),
        options.experiment,
        options.prefix,
        options.strict,
    )
    _print_report(
        backtests.backtest_stored_lists(
            spark, options.logs, options.lists, options.output, *settings
        )
    )


@_register_command("logs", "store", "output", *_SCHEDULE_OPTIONS, "prefix", "strict")
def backtest_all(spark: SparkSession, options: Options) -> None:
    """Count the hits of every experiment in a directory of blacklist files, reading the logs once."""
    settings = (_build_schedule(options), options.prefix, options.strict)
    _print_report(
        backtests.backtest_list_store(
            spark, options.logs, options.store, options.output, *settings
        )
    )


@_register_command("records", "entries", "output", *_SCHEDULE_OPTIONS)
def export_hits(spark: SparkSession, options: Options) -> None:
    """Export daily hit counts for every experiment in a table of blacklist entries."""
    backtests.export_hit_series(
        _records(spark, options),
        _entries(spark, options),
        options.output,
        _build_schedule(options),
    )


@_register_command(
    "logs",
    "output",
    *_SCHEDULE_OPTIONS,
    "objective",
    *_MODEL_OPTIONS,
    "length",
    "strict",
)
def whole_chain(spark: SparkSession, options: Options) -> None:
    """Run the full pipeline from raw logs to backtested ALS blacklists, resuming any interrupted run."""
    settings = (
        _build_schedule(options),
        _params(options, Objective(options.objective)),
        options.length,
        options.strict,
    )
    _print_report(
        chain.logs_to_factor_backtest(spark, options.logs, options.output, *settings)
    )


@_register_command("records", "output", "day", "window", "alpha", "length")
def nightly_refresh(spark: SparkSession, options: Options) -> None:
    """Ingest one daily file and publish the next day's blacklists."""
    settings = (options.day, options.window, options.alpha, options.length)
    nightly.refresh_lists(_records(spark, options), options.output, *settings)


@_register_command("records", "output", *_SCHEDULE_OPTIONS, "day-zero")
def backfill(spark: SparkSession, options: Options) -> None:
    """Backfill stored linear scores with late-arriving records."""
    repairs.backfill_late_records(
        _records(spark, options), options.output, _build_schedule(options)
    )


@_register_command("records", "output", *_DAY_RANGE_OPTIONS)
def pair_history(spark: SparkSession, options: Options) -> None:
    """Apply unprocessed daily files to the pair history table."""
    PairHistory(spark, options.output).apply_files(
        _records(spark, options), _build_schedule(options).days
    )


@_register_command(
    "entries", "output", *_DAY_RANGE_OPTIONS, first_day=DEFAULT_SCHEDULE.first_target
)
def listing_history(spark: SparkSession, options: Options) -> None:
    """Merge unprocessed days into the history of listing intervals."""
    ListingHistory(spark, options.output).merge_days(
        _entries(spark, options), _build_schedule(options).days
    )


@_register_command("logs", *_STREAM_OPTIONS)
def stream_ingest(spark: SparkSession, options: Options) -> None:
    """Ingest raw log files as they arrive."""
    lines = stream_day_files(spark, options.logs, options.files_per_batch)
    LogIngestion(spark, options.output).run(lines, options.interval)


@_register_command("job", "records", *_STREAM_OPTIONS)
def stream_feed(spark: SparkSession, options: Options) -> None:
    """Run a streaming job over a directory of attack records in Parquet format."""
    _follow(
        _DAILY_JOBS[options.job](spark, options.output),
        options.records,
        "attack_logs",
        options,
    )


@_register_command("records", "entries", *_STREAM_OPTIONS)
def stream_hits(spark: SparkSession, options: Options) -> None:
    """Count incoming attacks blocked by the deployed blacklists."""
    _follow(
        HitCounts(spark, options.output, _entries(spark, options)),
        options.records,
        "attack_logs",
        options,
    )


@_register_command(
    "matrix",
    "victims",
    "subnets",
    "rank",
    "penalty",
    "length",
    *_STREAM_OPTIONS,
    length=experiments.SHORT_LIST_LENGTH,
)
def stream_factors(spark: SparkSession, options: Options) -> None:
    """Update a saved factor model and its blacklists as Parquet rating files arrive."""
    victim_factors = read_parquet(spark, options.victims, SCHEMAS["victim_factors"])
    subnet_factors = read_parquet(spark, options.subnets, SCHEMAS["subnet_factors"])
    job = FactorUpdates(
        spark,
        options.output,
        victim_factors,
        subnet_factors,
        options.rank,
        options.penalty,
        options.length,
    )
    _follow(job, options.matrix, "ratings", options)


@_register_command("name", "data", "output")
def report(spark: SparkSession, options: Options) -> None:
    """Run a predefined report over a directory of Parquet tables and write it to a new Parquet table."""
    get_reports()[options.name](spark, options.data).write.parquet(options.output)


def _build_schedule(options: Options) -> Schedule:
    return Schedule(
        **{
            field.name: getattr(options, field.name, field.default)
            for field in fields(Schedule)
        }
    )


def _params(options: Options, objective: Objective) -> AlsParams:
    return AlsParams(
        objective,
        options.rank,
        options.penalty,
        options.iterations,
        options.seed,
        options.init,
    )


def _records(spark: SparkSession, options: Options) -> DataFrame:
    return clean_feed_records(
        read_parquet(spark, options.records, SCHEMAS["attack_logs"])
    )


def _entries(spark: SparkSession, options: Options) -> DataFrame:
    return read_parquet(spark, options.entries, SCHEMAS["list_entries"])


def _publish_factor_lists(
    spark: SparkSession, options: Options, objective: Objective, use_mllib: bool = False
) -> None:
    settings = (
        _params(options, objective),
        options.length,
        _build_schedule(options),
        options.prefix,
        use_mllib,
        options.gzip,
    )
    factor_models.publish_factor_lists(
        spark, options.ratings, options.output, *settings
    )


def _follow(job: StreamJob, input_dir: str, table_name: str, options: Options) -> None:
    job.run(
        read_parquet_stream(
            job.spark, input_dir, SCHEMAS[table_name], options.files_per_batch
        ),
        options.interval,
    )


def _print_report(hits: DataFrame) -> None:
    """Print a report that has one row per experiment and target day."""
    hits.orderBy(*hits.columns).show(hits.count(), truncate=False)
