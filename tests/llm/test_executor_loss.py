"""Test that corpus operators tolerate executor loss and do not depend on executor-local state."""

import pyarrow as pa
import pytest

from foreblock.llm import queries
from foreblock.llm.kernels.token_shards import shard_file_name, read_shard, write_shard
from foreblock.llm.vocabularies import BYTE_BPE_FILE, resolve_tokenizer_path
from foreblock.sources import workspace
from tests.support import SimulatedFailure, assert_same_table
from tests.test_executor_loss import simulate_executor_loss

REPORTS = [
    queries.jaccard_components,
    queries.suffix_array_dedup,
    queries.substring_dedup,
    queries.quality_verdicts,
]


@pytest.mark.parametrize("report", REPORTS)
def test_results_unchanged_by_executor_loss_after_each_checkpoint(
    spark, odd_corpus_dir, monkeypatch, report
):
    expected = report(spark, odd_corpus_dir).toArrow()
    original_read_parquet = workspace.read_parquet

    def read_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_read_parquet(*args)

    monkeypatch.setattr(workspace, "read_parquet", read_after_executor_loss)
    result_df = report(spark, odd_corpus_dir)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_table(result_df, expected)


def test_token_shard_write_is_atomic_and_idempotent(tmp_path):
    tokenizer_json = resolve_tokenizer_path(BYTE_BPE_FILE).read_text("utf-8")
    shard_path = tmp_path / shard_file_name(0)

    def attempt_write(should_succeed: bool) -> bytes:
        def generate_batches():
            yield pa.record_batch({"doc_id": [1], "text": ["first"]})
            if not should_succeed:
                raise SimulatedFailure
            yield pa.record_batch({"doc_id": [2], "text": ["second"]})

        list(
            write_shard(
                tmp_path.as_uri(),
                0,
                generate_batches(),
                tokenizer_json,
                end_id=2,
                width=2,
                level=3,
            )
        )
        return shard_path.read_bytes()

    with pytest.raises(SimulatedFailure):
        attempt_write(should_succeed=False)
    assert not shard_path.exists()
    assert attempt_write(should_succeed=True) == attempt_write(should_succeed=True)
    assert [
        batch["doc_id"].to_pylist()
        for batch in read_shard(tmp_path.as_uri(), 0, start=0)
    ] == [[1, 2]]
