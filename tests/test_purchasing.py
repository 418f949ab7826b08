"""Tests for invoices, freight and vendors, using hand-calculated expected values."""

from datetime import timedelta

from tests.compare import assert_rows_equal
from tests.rows import make_df, invoice, listing, trading_date, purchase, sale, table
from tillbook.functions.calendar import Calendar
from tillbook.purchasing import costs, invoices, vendors


def test_freight_is_allocated_by_quantity_including_unknown_items():
    purchases = [
        purchase(quantity=6),
        purchase(quantity=4, inventory_id=None),
        purchase(quantity=2, price=None, order=2),
    ]
    invoices_df = table(
        "invoices",
        [invoice(freight=15.0), invoice(freight=5.0), invoice(3, freight=99.0)],
    )
    assert_rows_equal(
        costs.landed_cost(table("purchases", purchases), invoices_df),
        [("1_TOWN_100", 8, 36.0, 12.0, 6.0)],
    )


def test_price_variance_requires_catalog_cost():
    purchases_df = table(
        "purchases",
        [purchase(quantity=2, price=8.0), purchase(price=7.0), purchase(brand=200)],
    )
    assert_rows_equal(
        costs.price_variance(purchases_df, table("price_catalog", [listing()])),
        [(10, trading_date(1, 1), 2, 1, 23.0, 21.0)],
    )


def test_invoice_matching_assigns_first_applicable_status():
    purchases_df = table(
        "purchases",
        [purchase(quantity=2, order=order) for order in (1, 3, 4, 5, 6, None)],
    )
    duplicate_invoices = [invoice(3, day=None)] * 2
    partial_invoices = [invoice(6), invoice(6, day=trading_date(2, 1))]
    invoice_rows = [
        invoice(2),
        *duplicate_invoices,
        invoice(4),
        invoice(5, 2, 12.01),
        *partial_invoices,
    ]
    expected_statuses = [
        "no_invoice",
        "no_receipt",
        "billed_twice",
        "quantity_differs",
        "dollars_differ",
        "matched",
    ]
    matched_df = invoices.match_invoices(purchases_df, table("invoices", invoice_rows))
    assert_rows_equal(
        matched_df.select("po_number", "status"), enumerate(expected_statuses, 1)
    )


def test_receipts_join_to_exactly_the_invoices_in_the_next_30_days():
    days = [trading_date(1, 1) + timedelta(n) for n in range(70)]
    pairs_df = invoices.invoice_pairs(
        table("purchases", [purchase(day=day) for day in [*days, None]]),
        table("invoices", [invoice(day=day) for day in [*days, None]]),
    )
    expected = [
        (receiving_date, invoice_date)
        for receiving_date in days
        for invoice_date in days
        if 0 <= (invoice_date - receiving_date).days <= 30
    ]
    assert_rows_equal(pairs_df.select("receiving_date", "invoice_date"), expected)


def test_payables_aging_includes_invoices_until_payment_date():
    invoices_df = table(
        "invoices",
        [
            invoice(day=trading_date(1, 1)),
            invoice(dollars=1.0, day=trading_date(1, 31), pay_date=trading_date(2, 29)),
        ],
    )
    expected = [
        (10, trading_date(1, 31), 2, 7, 0, 0),
        (10, trading_date(2, 29), 1, 0, 6, 0),
        (10, trading_date(3, 31), 1, 0, 0, 6),
    ]
    assert_rows_equal(
        invoices.payables_aging(
            invoices_df, Calendar(trading_date(1, 1), trading_date(3, 31))
        ),
        expected,
    )


def test_scorecard_deducts_trading_year_freight_from_profit():
    sales_df = make_df(
        "vendor_no long, revenue_net double, profit_net double",
        [(10, 100.0, 8.0), (None, 5.0, 1.0)],
    )
    invoices_df = table(
        "invoices",
        [
            invoice(freight=9.0),
            invoice(freight=50.0, day=None),
            invoice(freight=2.0, vendor=20),
        ],
    )
    scorecard_df = vendors.build_scorecard(
        sales_df,
        table("purchases", [purchase(po_date=trading_date(1, 7))]),
        invoices_df,
    )
    assert_rows_equal(
        scorecard_df, [(10, 100, 8, 6, 9, -1, 3), (20, 0, 0, 0, 2, -2, None)]
    )


def test_lead_time_percentiles_are_not_interpolated():
    purchases = [
        purchase(po_date=trading_date(1, 10) - timedelta(days))
        for days in (-1, 1, 1, 2, 2, 2, 5, 5, 5, 7, 30)
    ]
    lead_times_df = vendors.lead_times(
        table("purchases", [*purchases, purchase(vendor=20, po_date=None)])
    )
    assert_rows_equal(
        lead_times_df, [(10, 10, 1, 6.0, 2, 7, 30), (20, 0, 1, None, None, None, None)]
    )


def test_vendor_resolution_links_shared_names_across_tables_and_ignores_missing_names():
    sales_vendors = [
        (3, "Acme  Ltd"),
        (3, "Brio"),
        (7, " none"),
        (8, "NONE"),
        (9, None),
        (None, "Brio"),
    ]
    invoice_vendors = [(2, " ACME LTD"), (4, "brio"), (4, "Cove"), (1, "cove")]
    vendor_groups_df = vendors.resolve_vendor_identities(
        table(
            "retail_sales",
            [sale(vendor=number, vendor_name=name) for number, name in sales_vendors],
        ),
        table(
            "invoices",
            [
                invoice(vendor=number, vendor_name=name)
                for number, name in invoice_vendors
            ],
        ),
    )
    assert_rows_equal(
        vendor_groups_df,
        [*((number, 1, 4) for number in (1, 2, 3, 4)), (7, 7, 1), (8, 8, 1), (9, 9, 1)],
    )
