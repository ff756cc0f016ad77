"""Test that large ALS blacklists are written gzip-compressed with row order preserved."""

import gzip
from pathlib import Path

from foreblock.plans.ingestion import read_rating_files
from foreblock.queries import inputs, models
from tests.support import assert_same_table, rows


def assert_stored_compressed(spark, report, folder: Path, monkeypatch) -> None:
    lines = spark.range(600).selectExpr(
        "6 AS target_day", "concat_ws(',', id % 40, '010.000.' || id % 199, 1) AS line"
    )
    lines.write.parquet(str(folder / "rating_lines.parquet"))
    monkeypatch.setattr(inputs, "output_folder", lambda _: str(folder / "out"))
    blacklists = report(spark, str(folder))
    parts = [
        part.read_bytes()
        for part in sorted(folder.glob("out/lists/target_day=6/part-*"))
    ]
    text = b"".join(map(gzip.decompress, parts)).decode()
    fields = (line.split(",") for line in text.splitlines())
    written_rows = [
        (int(victim), subnet, float(score)) for victim, subnet, score in fields
    ]
    assert written_rows == [
        (victim, subnet, score) for _, victim, _, subnet, score in rows(blacklists)
    ]
    assert len(written_rows) == 40 * 199 and sum(map(len, parts)) < len(text) / 2
    assert_same_table(
        read_rating_files(spark, str(folder / "out/lists"), [6]),
        blacklists.drop("rank"),
    )


def test_mllib_als_blacklists_are_compressed(spark, tmp_path, monkeypatch):
    assert_stored_compressed(spark, models.mllib_als_blacklists, tmp_path, monkeypatch)


def test_weighted_als_blacklists_are_compressed(spark, tmp_path, monkeypatch):
    assert_stored_compressed(
        spark, models.weighted_als_blacklists, tmp_path, monkeypatch
    )
