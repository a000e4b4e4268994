"""Deterministic uniform sampling with an exact sample size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.frames import scalar_aggregate


def parquet_row_id() -> Column:
    """Return an ID for each row read from Parquet that is independent of how files are split across tasks."""
    return F.struct("_metadata.file_name", "_metadata.row_index")


def sample_rows(df: DataFrame, size: int, row_id: Column, seed: int = 42) -> DataFrame:
    """Sample ``size`` rows without replacement, or return all rows if there are fewer.

    Each row gets a pseudorandom key from a hash of its values and ``row_id``, which must distinguish
    duplicate rows. The rows with the smallest keys are selected. Keys above a threshold are filtered
    out during the scan (Meng, 2013), so the tasks emit only about ``size`` rows in total. The
    probability that too few rows remain is below 1e-20.
    """
    row_hash = F.xxhash64(F.lit(seed), row_id, *df.columns)
    random_key = F.shiftrightunsigned(row_hash, 11) / 2.0**53
    expected_candidates = size + 10 * math.sqrt(size) + 100
    keyed_df = df.withColumn("draw", random_key)
    candidates_df = keyed_df.filter(
        F.col("draw") * scalar_aggregate(df, F.count("*")) < expected_candidates
    )
    return candidates_df.orderBy("draw").limit(size).drop("draw")
