"""Vendor invoices: reconciliation against goods received, and accounts payable aging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    lit,
    sequence,
    unix_date,
)

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.functions.measures import HALF_CENT, all_not_null, sum_or_zero
from tillbook.operators.joins import lookup_join, union_by_name

# Maximum number of days from a goods receipt to a matching invoice.
BILLING_DAYS = 30

_AGING_BUCKETS = {
    "dollars_0_30": "age <= 30",
    "dollars_31_60": "age BETWEEN 31 AND 60",
    "dollars_over_60": "age > 60",
}


def match_invoices(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile received and billed totals per purchase order, reporting the first failed check as ``status``.

    An order is ``billed_twice`` if two of its invoices have the same date, quantity and dollars. An order
    split across distinct partial invoices can still be ``matched``.
    """
    received = purchases.selectExpr(
        "po_number",
        "1 AS n_lines",
        "quantity AS received_quantity",
        "dollars AS received_dollars",
    )
    invoice_counts = invoices.groupBy(
        "po_number", "invoice_date", "quantity", "dollars"
    ).count()
    billed = invoice_counts.selectExpr(
        "po_number",
        "count AS n_invoices",
        "count * quantity AS billed_quantity",
        "count * dollars AS billed_dollars",
    )
    measures = (
        "n_lines",
        "n_invoices",
        "received_quantity",
        "received_dollars",
        "billed_quantity",
        "billed_dollars",
    )
    return (
        union_by_name(received, billed)
        .filter(all_not_null("po_number"))
        .groupBy("po_number")
        .agg(
            *(sum_or_zero(name).alias(name) for name in measures),
            F.max("n_invoices").alias("most_copies"),
        )
        .selectExpr(
            "po_number",
            *measures,
            f"""CASE WHEN n_invoices = 0 THEN 'no_invoice'
                     WHEN n_lines = 0 THEN 'no_receipt'
                     WHEN most_copies > 1 THEN 'billed_twice'
                     WHEN received_quantity != billed_quantity THEN 'quantity_differs'
                     WHEN abs(received_dollars - billed_dollars) > {HALF_CENT} THEN 'dollars_differ'
                     ELSE 'matched' END AS status""",
        )
    )


def invoice_pairs(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Range-join each purchase line to its order's invoices dated up to ``BILLING_DAYS`` after receipt.

    The join key includes a date bucket to limit fan-out: the lines of a standing order that is billed
    all year are compared only with invoices near their receiving date.
    """

    def date_bucket(date_col: Column) -> Column:
        return floor(unix_date(date_col) / (BILLING_DAYS + 1))

    receiving_date = col("receiving_date")
    invoice_date = col("invoice_date")
    bucketed_purchases = purchases.filter(
        all_not_null("po_number", "receiving_date")
    ).select(
        "po_number",
        "store",
        "brand",
        receiving_date,
        "quantity",
        date_bucket(receiving_date).alias("period"),
    )
    bucketed_invoices = invoices.filter(
        all_not_null("po_number", "invoice_date")
    ).select(
        "po_number",
        invoice_date,
        col("dollars").alias("invoice_dollars"),
        explode(
            sequence(
                date_bucket(invoice_date - BILLING_DAYS), date_bucket(invoice_date)
            )
        ).alias("period"),
    )
    candidate_pairs = lookup_join(
        bucketed_purchases, bucketed_invoices, ["po_number", "period"], "inner"
    ).drop("period")
    return candidate_pairs.filter(
        f"datediff(invoice_date, receiving_date) BETWEEN 0 AND {BILLING_DAYS}"
    )


def payables_aging(invoices: DataFrame, calendar: Calendar = TRADING_YEAR) -> DataFrame:
    """Compute the outstanding balance per vendor and month end by aging bucket, excluding freight."""
    return (
        invoices.filter(all_not_null("invoice_date", "dollars"))
        .withColumn(
            "month_end", explode(lit(calendar.month_ends()).cast("array<date>"))
        )
        .filter(
            "invoice_date <= month_end AND (pay_date IS NULL OR pay_date > month_end)"
        )
        .withColumn("age", datediff("month_end", "invoice_date"))
        .groupBy("vendor_number", "month_end")
        .agg(
            count("*").alias("n_open"),
            *(
                expr(f"sum(IF({condition}, dollars, 0)) AS {bucket}")
                for bucket, condition in _AGING_BUCKETS.items()
            ),
        )
    )
