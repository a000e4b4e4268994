"""Bucket a numeric column into right-closed bands."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.frames import fill_missing_categories


class Band(NamedTuple):
    label: str
    above: float
    up_to: float


def aggregate_by_band(
    df: DataFrame, column: str, bands: Sequence[Band], *measures: Column
) -> DataFrame:
    """Aggregate to one row per band, with a 1-based ``band_order``. Measures are null for empty bands."""
    value = F.col(column)
    indexed_bands = list(enumerate(bands, start=1))
    band_order = F.coalesce(
        *(
            F.when((value > band.above) & (value <= band.up_to), n)
            for n, band in indexed_bands
        )
    )
    aggregated = df.groupBy(band_order.alias("band_order")).agg(*measures)
    return fill_missing_categories(
        aggregated,
        [(n, band.label) for n, band in indexed_bands],
        "band_order int, band string",
    )
