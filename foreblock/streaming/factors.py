"""Online factor model updates between full training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, struct

from foreblock.operators.factor_search import (
    LIST_ENTRIES,
    top_k_entries,
    list_entries,
    top_subnet_lists,
)
from foreblock.operators.factors import constant_vector, refit, with_vectors
from foreblock.operators.keys import OTHER_SIDE, PAIR_KEYS, SUBNET, VICTIM
from foreblock.operators.records import union_all
from foreblock.operators.skew import broadcast_if_small, salted_join
from foreblock.sources.stores import UpsertTable, merge_by_latest_version
from foreblock.sources.workspace import materialize
from foreblock.streaming.job import StreamJob

_INITIAL_MODEL_BATCH_ID = -1
_RATINGS_SCHEMA = "victim_id bigint, subnet string, target_day int, score double"
_VECTOR_SCHEMAS = {
    VICTIM: "victim_id bigint, batch bigint, features array<double>",
    SUBNET: "subnet string, batch bigint, features array<double>",
}
_LISTS = f"victim_id bigint, batch bigint, {LIST_ENTRIES}"


class FactorUpdates(StreamJob):
    """Incrementally updates a saved model as ratings arrive, and publishes each victim's exact top ``k`` subnets.

    A pair's current rating is its highest score on its latest target day. Each batch refits the affected subnets and
    then the affected victims, each by ridge regression on all of its current ratings. Other vectors are unchanged.

    A victim is rescored against all subnets only if its own vector or that of a listed subnet has changed. Other
    victims are scored against the updated subnets only, and only lists that change are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        victims: DataFrame,
        subnets: DataFrame,
        rank: int = 5,
        penalty: float = 1.0,
        k: int = 10,
    ):
        super().__init__(spark, output_dir)
        self._rank = rank
        self._penalty = penalty
        self._k = k
        self._ratings = UpsertTable(
            spark, f"{output_dir}/ratings", _RATINGS_SCHEMA, _get_latest_ratings
        )
        self._lists = UpsertTable(
            spark,
            f"{output_dir}/lists",
            _LISTS,
            merge_by_latest_version([VICTIM], "batch", "entries"),
        )
        self._vectors = {}
        for side, initial_df in ((VICTIM, victims), (SUBNET, subnets)):
            merge_fn = merge_by_latest_version([side], "batch", "features")
            self._vectors[side] = UpsertTable(
                spark,
                f"{output_dir}/vectors-by-{side}",
                _VECTOR_SCHEMAS[side],
                merge_fn,
            )
            self._store_vectors(side, initial_df, _INITIAL_MODEL_BATCH_ID)

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return feed_df

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ratings.upsert(_get_latest_ratings(batch_df), batch_id)
        self._refit_touched(SUBNET, batch_id)
        self._refit_touched(VICTIM, batch_id)
        if not self._lists.has_applied(batch_id):
            self._lists.upsert(
                _select_with_batch_id(
                    self._changed_lists(), VICTIM, batch_id, "entries"
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        return list_entries(self._lists.read()).select(*PAIR_KEYS, "score", "rank")

    def read_vectors(self, side: str) -> DataFrame:
        """Return the current vectors for ``side``, either ``victim_id`` or ``subnet``."""
        return self._vectors[side].read().drop("batch")

    def _refit_touched(self, side: str, batch_id: int) -> None:
        other_side = OTHER_SIDE[side]
        keys_df = self._ratings.last_change().select(side).distinct()
        ratings_df = self._ratings.read(
            lambda df: salted_join(
                df, keys_df, [side], across=[other_side], how="left_semi"
            )
        )
        training_df = with_vectors(
            ratings_df,
            self.read_vectors(other_side),
            default=constant_vector(self._rank),
        )
        self._store_vectors(
            side, refit(training_df, [side], self._rank, self._penalty), batch_id
        )

    def _store_vectors(self, side: str, vectors_df: DataFrame, batch_id: int) -> None:
        self._vectors[side].upsert(
            _select_with_batch_id(vectors_df, side, batch_id, "features"), batch_id
        )

    def _changed_lists(self) -> DataFrame:
        updates = {
            side: table.last_change().drop("batch")
            for side, table in self._vectors.items()
        }
        victims_df = self.read_vectors(VICTIM)
        lists_df = self._lists.read().select(VICTIM, col("entries").alias("listed"))
        listed_df = lists_df.select(VICTIM, explode("listed.subnet").alias(SUBNET))
        outdated_df = listed_df.join(
            broadcast_if_small(updates[SUBNET].select(SUBNET)), SUBNET, "left_semi"
        )
        no_list_df = victims_df.join(lists_df, VICTIM, "left_anti")
        stale_ids_df = materialize(
            union_all(
                df.select(VICTIM) for df in (updates[VICTIM], outdated_df, no_list_df)
            ).distinct()
        )

        stale_victims_df = materialize(
            victims_df.join(stale_ids_df, VICTIM, "left_semi")
        )
        recomputed_df = top_subnet_lists(
            stale_victims_df, self.read_vectors(SUBNET), self._k
        )
        candidates_df = top_subnet_lists(
            victims_df.join(stale_ids_df, VICTIM, "left_anti"), updates[SUBNET], self._k
        )
        top_entries = top_k_entries(concat("listed", "entries"), self._k)
        changed_df = (
            candidates_df.join(lists_df, VICTIM)
            .withColumn("entries", top_entries)
            .filter(col("entries") != col("listed"))
        )
        return recomputed_df.unionByName(changed_df.drop("listed"))


def _select_with_batch_id(
    df: DataFrame, key_col: str, batch_id: int, value_col: str
) -> DataFrame:
    return df.select(key_col, lit(batch_id).cast("bigint").alias("batch"), value_col)


def _get_latest_ratings(ratings: DataFrame) -> DataFrame:
    latest_df = ratings.groupBy(*PAIR_KEYS).agg(
        F.max(struct("target_day", "score")).alias("latest")
    )
    return latest_df.select(*PAIR_KEYS, "latest.*")
