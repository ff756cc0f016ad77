"""Size limits for the data processed by each kernel call."""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

from foreblock.session import parallelism

_MIN_GROUP_FILL_RATIO = 1 / 32


@dataclass(frozen=True)
class SizingConfig:
    """Limits that bound task memory without affecting results. The defaults need about 300 MB per core.

    Attributes:
        block_bytes: Bytes of text per document block.
        bucket_records: Number of hashes counted per bucket.
        fan_out: Number of buckets that one task packs records for.
        shard_bytes: Bytes of text per suffix array.
        cell_sets: Maximum number of sets joined in one cell before it is split.
        tile_sets: Number of sets on each side of a tile in a split cell.
        tile_shingles: Total number of shingles in the sets joined at once.
    """

    block_bytes: int = 6 << 20
    bucket_records: int = 1_000_000
    fan_out: int = 8192
    shard_bytes: int = 1 << 20
    cell_sets: int = 128
    tile_sets: int = 2048
    tile_shingles: int = 1_000_000


def estimate_num_groups(
    spark: SparkSession, total_size: float, group_size: int, n_tasks: int | None = None
) -> int:
    """Return the group count needed for ``group_size``, raised toward ``n_tasks`` unless groups become too small.

    ``n_tasks`` defaults to the number of shuffle partitions.
    """
    min_groups = total_size / group_size
    n_tasks = n_tasks or parallelism(spark)
    return max(
        1,
        math.ceil(min_groups),
        min(n_tasks, math.ceil(min_groups / _MIN_GROUP_FILL_RATIO)),
    )
