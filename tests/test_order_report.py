from datetime import date, datetime

import pytest

from orderloom.jobs import order_report as report
from orderloom.jobs import report_requests
from orderloom.jobs.order_report import (
    REPORT_TABLES,
    OrderFilter,
    ReportRequest,
    query_prepared_report,
    list_orders,
)
from orderloom.jobs.report_requests import compute_request_pages, compute_request_totals
from orderloom.sources.store import TableStore
from orderloom.sources.tables import load_tables
from tests.support import (
    collect_multiset,
    multiset_of,
    column,
    get_executed_plan,
    settings,
    table,
    write_tables,
)

# Just before midnight on 10 March in local time.
NOW = datetime(2024, 3, 11, 4, 59)
MARCH = dict(date_from=date(2024, 3, 1), date_to=date(2024, 3, 10))

# order_id -> (order timestamp, delivery states, overrides of the default column values)
ORDERS = {
    1: (datetime(2024, 3, 1), [1, 2, 3], {}),
    2: (datetime(2024, 3, 1, 9), [2], {}),
    9: (datetime(2024, 3, 10, 23, 59, 59), [2, 2], {}),
    10: (datetime(2024, 2, 28), [8], {"warehouse_id": None, "order_number": None}),
    11: (datetime(2024, 3, 5), [3], {}),
    12: (datetime(2024, 3, 5), [None], {}),
    13: (datetime(2024, 3, 5), [], {}),
    14: (None, [4], {"company_id": 2, "order_number": "x" * 101}),
    15: (datetime(2024, 3, 5), [1], {"client_id": 99}),
    16: (datetime(2024, 3, 5), [1], {"address_id": None}),
    17: (datetime(2024, 3, 5), [1], {"user_id": 99, "client_id": 2}),
    18: (datetime(2024, 3, 5), [1], {"client_id": 2}),
}

REPORT_CASES = [
    ({}, [14, 10, 9, 1]),
    (
        {"date_from": date(2024, 3, 9), "company_id": None, "direction": "ASC"},
        [14, 10, 9, 1],
    ),
    (MARCH, [9, 2, 1]),
    ({"date_from": date(2024, 3, 10), "date_to": date(2024, 3, 1)}, []),
    ({**MARCH, "order_by": "Fecha"}, [2, 1, 9]),
    ({"order_by": "fecha", "direction": "asc"}, [14, 10, 1, 9]),
    ({"order_by": "ORDER_DATE", "direction": "desc"}, [9, 1, 10, 14]),
    ({"order_by": "N° Pedido"}, [1, 9, 10, 14]),
    ({"order_by": "order_number", "direction": "DESC"}, [14, 9, 1, 10]),
    ({"order_by": "N° Entregas", "direction": "DESC"}, [9, 1, 14, 10]),
    ({"company_id": 2}, [14]),
    ({"company_id": 3}, []),
    ({"page_size": 3, "page": 2}, [1]),
    ({"page_size": 2, "page": 3}, []),
    ({"page_size": 5000, "order_by": "id"}, [1, 9, 10, 14]),
    ({"page_size": 2, "page": 3, "skip_pagination": True}, [14, 10, 9, 1]),
    ({"search": "w_ "}, [14, 9, 1]),
    ({"search": "[0-1]1/03"}, [1]),
    ({"search": "# 9 # 9 aa - W1 10/03/2024 PO  Sam"}, [9]),
    ({"search": "Main"}, []),
    ({"search": "PO 2"}, []),
    ({"search": "\\"}, []),
    ({"search": "   "}, [14, 10, 9, 1]),
]
INVALID_PARAMS = [
    {"direction": "UP"},
    {"direction": None},
    {"page": 0},
    {"page_size": 0},
    {"order_by": "search_text"},
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    defaults = dict(
        order_number="PO",
        company_id=1,
        client_id=1,
        address_id=1,
        user_id=1,
        warehouse_id=1,
    )
    states = [
        (order_id, state)
        for order_id, (_, order_states, _) in ORDERS.items()
        for state in order_states
    ]
    states.append((None, 1))
    data_dir = write_tables(
        tmp_path_factory.mktemp("report"),
        companies=[dict(company_id=1, prefix="AA")],
        warehouses=[dict(warehouse_id=1, warehouse_code="W1", company_id=1)],
        client_accounts=[
            dict(client_id=1, company_id=1, card_code="C1"),
            dict(client_id=2, company_id=7),
        ],
        client_addresses=[dict(address_id=1, address="Main")],
        portal_users=[dict(user_id=1, name="Sam")],
        sales_orders=[
            dict(defaults, order_id=order_id, order_ts=ts, **overrides)
            for order_id, (ts, _, overrides) in ORDERS.items()
        ],
        deliveries=[
            dict(delivery_id=n, order_id=order_id, state=state)
            for n, (order_id, state) in enumerate(states)
        ],
    )
    return load_tables(spark, data_dir, REPORT_TABLES)


@pytest.fixture(scope="module")
def prepared(spark, tables, tmp_path_factory):
    return report.prepare_report(
        tables, TableStore(spark, str(tmp_path_factory.mktemp("prepared")))
    )


@pytest.fixture(scope="module")
def saved_calls():
    requests = [
        {**vars(ReportRequest()), **params}
        for params in [*(params for params, _ in REPORT_CASES), *INVALID_PARAMS]
    ]
    request_rows = [
        dict(
            params,
            request_id=request_id,
            target="orders",
            items_per_page=params["page_size"],
        )
        for request_id, params in enumerate(requests)
    ]
    return table(
        "portal_requests",
        [*request_rows, dict(request_id=-1, target="card_name", search="hotel")],
    )


def test_page_contains_formatted_rows_and_totals(tables):
    assert list_orders(
        tables, NOW, ReportRequest(company_id=1, page_size=2)
    ).collect() == [
        (
            1,
            "10?type=order",
            "# 10",
            "AA - ",
            "28/02/2024",
            None,
            "C1 - Main (Default)",
            1,
            "Sam",
            2,
            1,
            2,
            3,
        ),
        (
            2,
            "9?type=order",
            "# 9",
            "AA - W1",
            "10/03/2024",
            "PO",
            "C1 - Main (Default)",
            2,
            "Sam",
            2,
            1,
            2,
            3,
        ),
    ]


@pytest.mark.parametrize("call, expected", REPORT_CASES, ids=str)
def test_request_returns_expected_orders(tables, prepared, call, expected):
    request = ReportRequest(**call)
    columns = ["order_id", *report.REPORT_COLUMNS]
    rows = query_prepared_report(prepared, NOW, request, columns).collect()
    assert [row.order_id for row in rows] == expected
    for broadcast_threshold in ("10m", "-1"):
        with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
            assert list_orders(tables, NOW, request, columns).collect() == rows


def test_shipped_order_closes_at_local_midnight(tables):
    assert column(
        list_orders(tables, datetime(2024, 3, 11, 5), columns=["order_id"]), "order_id"
    ) == [14, 10, 1]


@pytest.mark.parametrize("call", INVALID_PARAMS, ids=str)
def test_request_rejects_invalid_parameters(call):
    with pytest.raises(ValueError):
        ReportRequest(**call)


@pytest.mark.parametrize("top_k_rows", [2, report_requests.TOP_K_ROWS])
def test_batched_requests_return_same_pages_as_individual_requests(
    tables, saved_calls, top_k_rows, monkeypatch
):
    monkeypatch.setattr(report_requests, "TOP_K_ROWS", top_k_rows)
    monkeypatch.setattr(report_requests, "FILTERS_PER_SCAN", 7)
    rows = (
        compute_request_pages(tables, saved_calls, NOW)
        .orderBy("request_id", "row_no")
        .collect()
    )
    expected = []
    for request_id, (_, order_ids) in enumerate(REPORT_CASES):
        expected += [
            (request_id, "listed", f"# {order_id}") for order_id in order_ids
        ] or [(request_id, "empty", None)]
    expected += [
        (len(REPORT_CASES) + offset, "refused", None)
        for offset in range(len(INVALID_PARAMS))
    ]
    assert [(row.request_id, row.status, row.order_label) for row in rows] == expected


def test_invalid_request_does_not_block_totals_for_other_requests(tables, saved_calls):
    totals = {
        row.request_id: tuple(row)[1:]
        for row in compute_request_totals(tables, saved_calls, NOW).collect()
    }
    assert [totals[request_id] for request_id in (0, 2, 3, 12)] == [
        (False, 4, 1),
        (False, 3, 1),
        (False, 0, 0),
        (False, 4, 2),
    ]
    assert [
        totals[len(REPORT_CASES) + offset] for offset in range(len(INVALID_PARAMS))
    ] == [(True, None, None)] * 4 + [(False, 4, 1)]


def test_export_uses_portal_headers_and_includes_all_pages(tables, store):
    version = report.export_orders(tables, NOW, ReportRequest(page_size=2), store)
    headers = [
        "id",
        "N° Pedido",
        "Almacén",
        "Fecha",
        "Número de orden",
        "Cliente",
        "N° Entregas",
        "Creado por",
    ]
    assert version.read(report.EXPORT).columns[:12] == [
        *headers,
        "totalPages",
        "page",
        "itemsPerPage",
        "totalItems",
    ]
    unpaginated_df = list_orders(
        tables, NOW, ReportRequest(page_size=2, skip_pagination=True)
    )
    assert collect_multiset(report.read_export(version)) == collect_multiset(
        unpaginated_df
    )


def test_rows_exceeding_staging_column_length_are_quarantined_untruncated(
    tables, store
):
    version = report.stage_orders(tables, NOW, OrderFilter(), store)
    assert collect_multiset(
        version.read(report.STAGING), "order_label", "search_index"
    ) == multiset_of(("# 1", None), ("# 9", None), ("# 10", None))
    [row] = version.read(report.QUARANTINE).collect()
    assert (row.order_number, row.violations) == (
        "x" * 101,
        [("order_number", 100, 101)],
    )


def test_explain_exclusions_returns_first_matching_reason_per_order(tables):
    assert dict(
        report.explain_exclusions(tables, NOW).select("order_id", "reason").collect()
    ) == {
        **dict.fromkeys([1, 9, 10, 14], "listed"),
        2: "shipped",
        11: "no_live_delivery",
        12: "no_live_delivery",
        13: "no_delivery",
        15: "no_account",
        16: "no_address",
        17: "no_user",
        18: "no_company",
    }


def test_filters_are_pushed_down_to_scans(tables):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            report.get_filtered_orders(tables, NOW, OrderFilter(company_id=1, **MARCH))
        )
    assert (
        "EqualTo(company_id,1)" in plan
        and "GreaterThanOrEqual(order_ts,2024-03-01T00:00)" in plan
    )
    assert "Not(EqualTo(state,3))" in plan and "password" not in plan


@pytest.mark.parametrize(
    "call", [{}, {"page": 3, "order_by": "Cliente"}, {"order_by": "Fecha"}], ids=str
)
def test_shallow_page_ranking_uses_top_k_and_prunes_non_sort_text_columns(
    tables, call, monkeypatch
):
    plans = []
    dataframe_cls = type(tables["sales_orders"])
    original_collect = dataframe_cls.collect

    def collect_and_record_plan(df):
        rows = original_collect(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", collect_and_record_plan)
    with settings(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        list_orders(tables, NOW, ReportRequest(**call))
    ranking_plan, formatting_plan = plans
    assert all(
        fragment in ranking_plan
        for fragment in ("TakeOrderedAndProject", "Join", "sales_orders", "deliveries")
    )
    assert not any(
        node in ranking_plan
        for node in ("Window", "NestedLoop", "Cartesian", "Python", "rangepartitioning")
    )
    assert "prefix" not in ranking_plan and ("project" in ranking_plan) == (
        call.get("order_by") == "Cliente"
    )
    assert "Join" not in formatting_plan and "sales_orders" not in formatting_plan
