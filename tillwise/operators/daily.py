"""Gap-filled daily time series, overall or per key, and views derived from them.

A series has one row per day, so window partition size is bounded by the date range regardless of
how many lines a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillwise.functions.numeric import coalesce_zero, pearson, safe_divide, stable_sum
from tillwise.functions.text import normalize_id
from tillwise.operators.frames import projection_barrier, scalar_aggregate

# Days of actuals shown before a forecast.
RECENT_DAYS = 60

COUNTRY_KEYS = ("country",)
PRODUCT_KEYS = ("stock_code",)

# The two forecast targets, and all seven daily metrics that are computed and modelled.
TARGET_COLUMNS = ("daily_revenue", "daily_order_volume")
SERIES_COLUMNS = (
    *TARGET_COLUMNS,
    "line_count",
    "daily_quantity",
    "unique_customers",
    "unique_stockcodes",
    "avg_unit_price",
)


def date_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("date")


def last_sale_date(lines: DataFrame) -> Column:
    return scalar_aggregate(lines, F.to_date(F.max("invoice_ts")))


def filter_recent_lines(lines: DataFrame, days: int) -> DataFrame:
    """Keep lines from the last ``days`` days of data. The cutoff date is collected to allow predicate pushdown."""
    cutoff_date = lines.agg(
        F.date_sub(F.to_date(F.max("invoice_ts")), days - 1)
    ).first()[0]
    return lines.filter(F.col("invoice_ts") >= F.lit(cutoff_date).cast("timestamp_ntz"))


def prepare_daily_lines(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``date``, normalize the stock code and drop lines with a null timestamp or a null in ``keys``."""
    normalized_code = normalize_id("stock_code")
    with_code = lines.select(
        "*",
        (
            projection_barrier(code=normalized_code)
            if "stock_code" in keys
            else normalized_code.alias("code")
        ),
    )
    with_date = with_code.withColumns(
        {"date": F.to_date("invoice_ts"), "stock_code": F.col("code")}
    ).drop("code")
    return with_date.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in ("invoice_ts", *keys))
    )


def aggregate_daily_totals(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the seven daily metrics as doubles. Dates without lines are omitted."""
    measures = {
        "daily_revenue": coalesce_zero(stable_sum("revenue")),
        "daily_order_volume": F.count_distinct("invoice"),
        "line_count": F.count("*"),
        "daily_quantity": coalesce_zero(F.sum("quantity")),
        "unique_customers": F.count_distinct("customer_id"),
        "unique_stockcodes": (
            F.lit(1) if "stock_code" in keys else F.count_distinct("stock_code")
        ),
        "avg_unit_price": safe_divide(stable_sum("price"), F.count("price")),
    }
    grouped = prepare_daily_lines(lines, keys).groupBy(*keys, "date")
    return grouped.agg(
        *(value.cast("double").alias(name) for name, value in measures.items())
    )


def fill_missing_dates(
    days: DataFrame, keys: Sequence[str] = (), end_date: Column | None = None
) -> DataFrame:
    """Zero-fill the missing dates of each series, through ``end_date`` or the series' last date.

    Each row is exploded to cover the gap after it, so only observed days are shuffled and the result
    stays partitioned by ``keys``.
    """
    series_end = F.col("date") if end_date is None else end_date
    gap_end = F.coalesce(
        F.date_sub(F.lead("date").over(date_window(keys)), 1), series_end
    )
    exploded = days.withColumn("gap_end", gap_end).withColumn(
        "day", F.explode(F.sequence("date", "gap_end"))
    )
    measures = [name for name in days.columns if name not in (*keys, "date")]
    return exploded.selectExpr(
        *keys,
        "day AS date",
        *(f"if(day = date, coalesce({name}, 0), 0) AS {name}" for name in measures),
    )


def daily_series(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the seven gap-filled daily metrics per key, from its first sale to the dataset's last date."""
    return fill_missing_dates(
        aggregate_daily_totals(lines, keys),
        keys,
        last_sale_date(lines) if keys else None,
    )


def daily_totals_with_end_marker(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``aggregate_daily_totals`` plus a sentinel row for the last date, with null keys and measures."""
    end_marker = lines.agg(F.to_date(F.max("invoice_ts")).alias("date"))
    return aggregate_daily_totals(lines, keys).unionByName(
        end_marker, allowMissingColumns=True
    )


def series_date_ranges(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``first_date``, ``last_date`` and length (``history_days``) of each key's series."""
    first_sales = lines.groupBy(*dict.fromkeys([*keys, "stock_code"])).agg(
        F.min("invoice_ts").alias("invoice_ts")
    )
    date_ranges = (
        prepare_daily_lines(first_sales, keys)
        .groupBy(*keys)
        .agg(F.min("date").alias("first_date"))
    )
    date_ranges = date_ranges.withColumn("last_date", last_sale_date(lines))
    return date_ranges.withColumn(
        "history_days", F.datediff("last_date", "first_date").cast("long") + 1
    )


def recent_daily_series(lines: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Return the last ``days`` days of ``daily_series``, with the full series length as ``history_days``.

    Older lines are only used to find each series' start date; no daily rows are built for them.
    """
    date_spine = series_date_ranges(lines, keys).selectExpr(
        *keys,
        f"explode(sequence(greatest(first_date, date_sub(last_date, {days - 1})), last_date)) AS date",
        "history_days",
    )
    recent_totals = aggregate_daily_totals(filter_recent_lines(lines, days), keys)
    return date_spine.join(recent_totals, [*keys, "date"], "left").fillna(
        0.0, list(SERIES_COLUMNS)
    )


def with_avg_order_value(daily: DataFrame, min_orders: float = 0.0) -> DataFrame:
    """Add revenue per order, or 0 if there are no orders. The denominator is clamped to at least ``min_orders``."""
    order_count = F.col("daily_order_volume")
    revenue_per_order = F.col("daily_revenue") / F.greatest(
        order_count, F.lit(min_orders)
    )
    return daily.withColumn(
        "avg_order_value", F.when(order_count > 0, revenue_per_order).otherwise(0.0)
    )


def unpivot_targets(
    daily: DataFrame, keys: Sequence[str] = (), value_column: str = "value"
) -> DataFrame:
    """Unpivot the two forecast targets to long format: one row per key, ``target`` and date."""
    unpivoted = daily.unpivot(
        [*keys, "date"], list(TARGET_COLUMNS), "target", value_column
    )
    return unpivoted.select(*keys, "target", "date", value_column)


def with_days_to_end(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``days_to_end``: 0 on the last day of each series, 1 on the day before, and so on."""
    return daily.withColumn(
        "days_to_end", F.datediff(F.max("date").over(Window.partitionBy(*keys)), "date")
    )


def with_history_days(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``history_days``, the length of each series."""
    return daily.withColumn(
        "history_days", F.count("*").over(Window.partitionBy(*keys))
    )


def recent_history(
    daily: DataFrame, keys: Sequence[str] = (), days: int = RECENT_DAYS
) -> DataFrame:
    """Return the last ``days`` days of each series."""
    return (
        with_days_to_end(daily, keys)
        .filter(F.col("days_to_end") < days)
        .drop("days_to_end")
    )


def zero_activity_days(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the dates on which a target is 0."""
    return unpivot_targets(daily, keys).filter("value = 0").drop("value")


def weekday_profile(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the mean of each target per weekday (Monday = 0), including days without sales."""
    return (
        unpivot_targets(daily, keys)
        .groupBy(*keys, "target", F.weekday("date").alias("day_of_week"))
        .agg(F.count("*").alias("days"), F.avg("value").alias("mean_value"))
    )


def moving_average(
    daily: DataFrame, keys: Sequence[str] = (), window_size: int = 7
) -> DataFrame:
    """Return each target with its trailing ``window_size``-day mean, using partial windows at the start."""
    trailing_window = date_window([*keys, "target"]).rowsBetween(1 - window_size, 0)
    return unpivot_targets(daily, keys).withColumns(
        {
            "moving_avg": F.avg("value").over(trailing_window),
            "is_zero_day": F.col("value") == 0,
        }
    )


def smoothed_correlation(
    daily: DataFrame, keys: Sequence[str] = (), window_size: int = 7
) -> DataFrame:
    """Compute the Pearson correlation of the two targets' moving averages; null if either is constant."""
    trailing_window = date_window(keys).rowsBetween(1 - window_size, 0)
    smoothed = daily.withColumns(
        {f"smooth_{name}": F.avg(name).over(trailing_window) for name in TARGET_COLUMNS}
    )
    # Floating-point error can make means of equal values differ, so check for constant series before smoothing.
    both_non_constant = F.expr(
        " AND ".join(f"max({name}) - min({name}) > 1e-9" for name in TARGET_COLUMNS)
    )
    correlation = F.when(
        both_non_constant, pearson(*(f"smooth_{name}" for name in TARGET_COLUMNS))
    )
    return smoothed.groupBy(*keys).agg(
        F.count("*").alias("days"), correlation.alias("r")
    )
