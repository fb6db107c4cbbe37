"""Sampling and approximate counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_runs(captures: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of captures: each run is kept with probability
    ``fraction``, decided by a seeded hash of its run id, so the same seed and input give
    the same rows whatever the file split or partitioning."""
    u = F.xxhash64(F.col("run_id"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(
        float(2**63)
    )
    return captures.filter(u < F.lit(fraction))


def approx_distinct_region_ids(flat_parking: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-null region ids per site.

    The HyperLogLog sketch keeps the ids' hashes themselves while there are few, so small
    counts are exact; ``lg_k`` sets the error of large ones (below 1 % at 14).
    """
    d = flat_parking.filter(F.col("region_id").isNotNull())
    return d.groupBy("site").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("region_id", lg_k)).cast("bigint").alias("approx_ids")
    )
