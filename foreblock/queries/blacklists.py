"""Reports that build, store and publish blacklists."""

from pyspark.sql import DataFrame, SparkSession

from foreblock.operators import lists, offenders, statistics
from foreblock.operators.keys import SIGHTING_KEYS
from foreblock.operators.ranking import build_blacklists
from foreblock.operators.records import sightings
from foreblock.plans import nightly, recency_lists, repairs
from foreblock.plans.experiments import LIST_LENGTH, SHORT_LIST_LENGTH
from foreblock.plans.histories import ListingHistory
from foreblock.queries import inputs
from foreblock.schedule import DEFAULT_SCHEDULE
from foreblock.sources.list_files import store_list_sets
from foreblock.sources.tables import read_table


def ewma_blacklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build top-2000 EWMA blacklists per victim and target day from raw logs, for eight alpha values."""
    return recency_lists.publish_ewma_lists(
        spark, inputs.unpack_log_files(spark, data_dir), inputs.output_folder(spark)
    )


def linear_blacklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full linearly weighted subnet ranking per victim and target day from raw logs."""
    return recency_lists.publish_linear_lists(
        spark, inputs.unpack_log_files(spark, data_dir), inputs.output_folder(spark)
    )


def daily_blacklist_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly refresh for each day in order and return the final published blacklists."""
    daily_records = inputs.partition_by_day(
        inputs.records(spark, data_dir).select(*SIGHTING_KEYS), "day_idx"
    )
    output_dir = inputs.output_folder(spark)
    for day in DEFAULT_SCHEDULE.days:
        nightly.refresh_lists(daily_records, output_dir, day)
    return nightly.read_published_lists(spark, output_dir)


def late_record_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving records and return the stored linear scores that changed."""
    return repairs.backfill_late_records(
        inputs.records(spark, data_dir), inputs.output_folder(spark)
    )


def global_worst_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily global blacklist of the 2000 subnets with the most victims in the lookback window."""
    return offenders.rank_global_worst_offenders(
        sightings(inputs.records(spark, data_dir)), DEFAULT_SCHEDULE, LIST_LENGTH
    )


def padded_blacklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build top-10 blacklists from each victim's own attackers, padding short lists with global worst offenders."""
    return offenders.build_padded_blacklists(
        inputs.materialize_sightings(spark, data_dir),
        DEFAULT_SCHEDULE,
        SHORT_LIST_LENGTH,
    )


def top_k_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit each delivered blacklist to its ten highest-scoring subnets, for firewalls with low rule limits."""
    return build_blacklists(
        inputs.entries(spark, data_dir), SHORT_LIST_LENGTH, by=["experiment"]
    )


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and density of the victim-subnet matrix for each experiment and day."""
    experiments = (
        read_table(spark, data_dir, "list_entries").select("experiment").distinct()
    )
    return statistics.matrix_stats(
        inputs.entries(spark, data_dir), experiments, DEFAULT_SCHEDULE
    )


def republish_list_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each experiment's latest day with top-10 blacklists and return the full store."""
    store_dir = inputs.output_folder(spark)
    store_list_sets(inputs.entries(spark, data_dir), store_dir)
    return repairs.republish_latest_day(spark, store_dir, SHORT_LIST_LENGTH)


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries one day at a time and return the intervals during which each victim blocked each subnet."""
    history = ListingHistory(spark, inputs.output_folder(spark))
    deliveries = inputs.partition_by_day(
        read_table(spark, data_dir, "list_entries"), "target_day"
    )
    history.merge_days(deliveries, DEFAULT_SCHEDULE.target_days)
    return history.read()


def fused_blacklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a top-10 blacklist per victim and day using rank fusion across all experiments."""
    return lists.fuse_rankings(inputs.entries(spark, data_dir), SHORT_LIST_LENGTH)


def firewall_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the firewall rules to add and remove for each victim and delivery."""
    return lists.compute_firewall_deltas(inputs.entries(spark, data_dir))


def list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily Jaccard similarity between each pair of experiments to identify redundant sources."""
    return lists.compute_overlap(inputs.entries(spark, data_dir))


def list_address_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each blacklist's adjacent subnets into ranges to reduce the number of firewall rules."""
    return lists.build_address_ranges(read_table(spark, data_dir, "list_entries"))


def list_cidr_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each blacklist into a minimal set of CIDR blocks, for routers and firewalls without range support."""
    return lists.build_cidr_blocks(read_table(spark, data_dir, "list_entries"))
