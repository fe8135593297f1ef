"""Session settings sized for the data a job reads.

Input splits grow with the input, so that a run has a few waves of tasks
whether it reads megabytes or a hundred terabytes. Shuffles are sized by the
bytes that are shuffled, which for loads and audits are far fewer than those
read; adaptive execution coalesces small partitions and splits skewed ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

MIB = 1 << 20


def recommended_settings(input_bytes: int, total_cores: int, shuffled_bytes: int | None = None) -> dict[str, str]:
    """Spark SQL settings for a job reading about ``input_bytes`` on ``total_cores`` cores.

    ``shuffled_bytes`` is what its largest shuffle moves, by default a tenth of the input.
    """
    shuffled = input_bytes // 10 if shuffled_bytes is None else shuffled_bytes
    # A multiple of the cores, so that the last wave of tasks is full.
    partitions = max(1, math.ceil(shuffled / (512 * MIB) / total_cores)) * total_cores
    split = min(1024 * MIB, max(128 * MIB, input_bytes // (16 * total_cores)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MIB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split),
        # Moving files has side effects; two attempts of one task must never run at once.
        "spark.speculation": "false",
    }


def apply_settings(spark, settings: dict[str, str]) -> None:
    """Set the SQL settings on a running session (``spark.speculation`` belongs at submit time)."""
    for key, value in settings.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


#: For scans of many small files: several hundred go to one task, and few tasks list them. Each task
#: costs the driver some kB and a start, which would otherwise outweigh the files.
SMALL_FILES = {
    "spark.sql.files.openCostInBytes": str(MIB // 4),
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


@contextmanager
def session_settings(spark, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the jobs and streams started in a ``with`` block, then restore the former ones."""
    former = {key: spark.conf.get(key, None) for key in settings}
    apply_settings(spark, settings)
    try:
        yield
    finally:
        for key, value in former.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
