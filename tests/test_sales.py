from datetime import date, timedelta

from tests.builders import (
    DST_GAP_TIME,
    ledger,
    line,
    collect_sorted_rows,
    generate_sales_lines,
)
from tillwise.operators import daily, markets, periods, products
from tillwise.operators.rfm import customer_rfm, product_rfm


def test_recency_counts_whole_wall_clock_days_across_dst(spark):
    hours_before_last = {1: 0, 2: 23.99, 3: 24, 4: 47, 5: 48}
    last_ts = DST_GAP_TIME + timedelta(days=1)
    rows = [
        line(customer_id=customer_id, invoice_ts=last_ts - timedelta(hours=h))
        for customer_id, h in hours_before_last.items()
    ]
    assert [
        row[1] for row in collect_sorted_rows(customer_rfm(ledger(spark, rows)))
    ] == [1, 1, 2, 2, 3]


def test_product_recency_reference_date_includes_lines_with_null_description(spark):
    lines = ledger(
        spark, [line(0, invoice=None), line(5, description=None), line(9, quantity=-1)]
    )
    assert collect_sorted_rows(product_rfm(lines)) == [("RED BAG", 5, 0, 1.0)]


def test_monthly_rolling_average_uses_row_window_and_skips_missing_months(spark):
    lines = ledger(
        spark,
        [
            line(day, price=price)
            for day, price in [(0, 3.0), (35, 6.0), (130, 9.0), (160, 12.0)]
        ],
    )
    trend = collect_sorted_rows(
        periods.monthly_trend(lines),
        "month_start",
        "rolling_avg",
        "rolling_avg_partial",
    )
    assert [row[1:] for row in trend] == [(None, 3), (None, 4.5), (6, 6), (9, 9)]


def test_rankings_round_sums_to_four_decimals_and_break_ties_by_smallest_key(spark):
    lines = ledger(
        spark,
        [line(1, description="b", price=5.00001), line(0, description="a", price=5.0)],
    )
    assert collect_sorted_rows(
        products.top_products(lines), "position", "description"
    ) == [(1, "a"), (2, "b")]
    peaks = dict(
        collect_sorted_rows(
            periods.peak_periods(periods.period_totals(lines)), "finding", "label"
        )
    )
    assert peaks["best_weekday"] == peaks["worst_weekday"] == "Monday"


def test_market_share_with_only_home_market(spark):
    countries = markets.country_revenue(ledger(spark, [line(), line(country=None)]))
    assert collect_sorted_rows(markets.market_share(countries)) == [
        (1, "United Kingdom", 1, 100),
        (2, "All Others", 0, 0),
    ]
    assert collect_sorted_rows(markets.home_market_share(countries)) == [
        (1, 100, None, None)
    ]


def test_avg_basket_value_rounds_half_to_even(spark):
    totals = {"down": 2.01, "up": 5.35}
    rows = [
        line(country=name, invoice=invoice, price=total / 2)
        for name, total in totals.items()
        for invoice in "1C"
    ]
    features = markets.country_features(
        ledger(spark, [*rows, line(country="none", invoice=None)])
    )
    assert collect_sorted_rows(
        features, "country", "avg_basket_value", "cancellation_rate"
    ) == [
        ("down", 1.0, 0.5),
        ("none", 0.0, 0.0),
        ("up", 2.68, 0.5),
    ]


def test_daily_series_zero_fills_gaps_through_global_max_date(spark):
    lines = ledger(
        spark,
        [
            line(0, price=2.0),
            line(2, stock_code="A1\t", price=4.0),
            line(3, stock_code="NONE"),
        ],
    )
    series = daily.daily_series(lines, daily.PRODUCT_KEYS)
    assert collect_sorted_rows(series, "stock_code", "date", "avg_unit_price") == [
        ("A1", date(2024, 1, day), price)
        for day, price in enumerate([2, 0, 4, 0], start=1)
    ]


def test_recent_series_matches_tail_of_full_series(spark):
    lines = ledger(
        spark,
        [
            *generate_sales_lines(30),
            line(1, stock_code="GONE"),
            line(27, stock_code="NEW"),
        ],
    )
    for keys in ((), daily.PRODUCT_KEYS):
        full_df = daily.with_history_days(daily.daily_series(lines, keys), keys)
        tail_df = daily.recent_history(full_df, keys, days=7)
        assert collect_sorted_rows(
            daily.recent_daily_series(lines, keys, 7), *tail_df.columns
        ) == collect_sorted_rows(tail_df)
