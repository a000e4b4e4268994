"""Check that every query with a reference SQL statement matches DuckDB's result for that statement."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from tests.builders import DST_GAP_TIME, write_tables, line, generate_sales_lines
from tests.comparison import assert_same_table, run_sql
from tillwise.cli import discover_queries

SQL_CONSTANT_OVERRIDES = {
    "run_exploration": "HEADLINE_FIGURES_SQL",
    "select_forecast": "SELECTED_FORECAST_SQL",
}


def get_reference_sql(query) -> str | None:
    constant_name = SQL_CONSTANT_OVERRIDES.get(
        query.__name__, f"{query.__name__.upper()}_SQL"
    )
    return getattr(inspect.getmodule(query), constant_name, None)


QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def awkward_tables(tmp_path_factory) -> str:
    """Write 91 days of edge-case data with nulls, ties, duplicates, near-identical strings and no home market."""
    regular_rows = [
        row for row in generate_sales_lines(91) if row["country"] != "United Kingdom"
    ]
    defaults = {"country": "P"}
    ledger_rows = [
        *regular_rows,
        *regular_rows[:5],
        *[line(3, **defaults, invoice="hot", customer_id=7)] * 150,
        line(
            5,
            **defaults,
            invoice=None,
            customer_id=500,
            stock_code=None,
            description=None,
        ),
        line(
            12,
            invoice="",
            stock_code="",
            description="",
            country=None,
            quantity=90,
            customer_id=501,
        ),
        line(
            12,
            invoice="x",
            stock_code=" NaN\t",
            description=None,
            country="",
            quantity=90,
            customer_id=502,
        ),
        line(
            13,
            invoice="x",
            stock_code="\N{NO-BREAK SPACE}P1 ",
            description="N/A",
            country="p",
            price=50.0,
        ),
        line(
            40,
            **defaults,
            invoice="c9",
            stock_code="p1",
            description='a "b",\\\r\nc ',
            price=0.004,
        ),
        line(70, invoice=" C9", stock_code="NEW", country="Zürich", price=50.01),
        line(
            **defaults,
            invoice_ts=DST_GAP_TIME,
            stock_code="LAST",
            description="\N{GRINNING FACE}",
        ),
    ]
    dirty_overrides = [
        {"invoice": "C1", "quantity": -2},
        {"quantity": 0},
        {"price": -1.0},
        {"price": 0.0},
        {"price": 900.0},
        *({name: None} for name in ("quantity", "price", "customer_id", "invoice_ts")),
        {"invoice_ts": None, "customer_id": 900},
    ]
    plan_rows = [
        {
            "stock_code": code,
            "plan_date": date(2024, 3, 20) + timedelta(day),
            "target_name": target,
        }
        | {"model_name": model, "forecast": None if day == 4 else (day % 3) * scale}
        for code, first_day in [
            ("P1", 0),
            ("P2", 8),
            ("UNSOLD", 0),
            ("NaN", 0),
            ("ONLY FUTURE", 13),
        ]
        for target in ("daily_revenue", "daily_order_volume")
        for model, scale in [
            ("analyst", 0.125),
            ("baseline", 0.125),
            ("supplier", 0.0 if code == "P2" else 2.5),
        ]
        for day in range(first_day, 25)
        if day != 14
    ]
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        ledger_lines=ledger_rows,
        invoice_lines=ledger_rows
        + [line(2, **defaults, **overrides) for overrides in dirty_overrides] * 2,
        demand_plans=plan_rows + plan_rows[:30],
        account_tiers=[
            {
                "customer_id": n,
                "sales_tier": ["A", "a", "B", None][n % 4],
                "mailing_group": ["x", "y", None][n % 3],
            }
            for n in range(10, 60)
        ],
        product_ranges=[
            {"description": description, "range_name": name}
            for description in [
                "set of tin tin",
                "Tin\tstraße",
                "TIN\N{NO-BREAK SPACE}box, - &",
                " ",
                "",
                None,
            ]
            * 2
            for name in ["Home", "home", None]
        ],
    )


@pytest.fixture(scope="module", params=["tables", "awkward_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(spark, request, data_dir) -> dict[str, Future]:
    """Return each selected query's rows and executed plan. Queries run concurrently, as each leaves most cores idle."""

    def run_query(name: str) -> tuple:
        result_df = QUERIES_WITH_SQL[name](spark, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in selected_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_without_cross_joins_or_python_udfs(
    outcomes, data_dir, name
):
    rows, plan = outcomes[name].result()
    assert_same_table(
        rows, run_sql(get_reference_sql(QUERIES_WITH_SQL[name]), data_dir)
    )
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
    )
