"""Live supply tables: purchase costs, book stock, and goods receipts matched to invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.functions.measures import all_not_null, sum_columns
from tillbook.inventory.movements import ITEM_KEY, select_stock_units, build_movements
from tillbook.operators.joins import union_by_name
from tillbook.operators.upserts import MergeOnReadTable
from tillbook.plans.costing import receipt_aggregates, filter_receipts
from tillbook.purchasing.invoices import BILLING_DAYS, invoice_pairs
from tillbook.sinks.scratch import stage
from tillbook.sinks.stored import StoredTable, month_partition
from tillbook.streaming.live import LiveTable, append_batch_once


def live_purchase_cost(purchases: DataFrame, output_dir: str) -> LiveTable:
    """Build a live table of each item's weighted average cost, latest receiving date and highest price on that date."""
    table = MergeOnReadTable(
        purchases.sparkSession, f"{output_dir}/live/purchase_cost", ["inventory_id"]
    )
    costs = (
        filter_receipts(purchases)
        .groupBy("inventory_id")
        .agg(
            *receipt_aggregates(),
            F.max(struct("receiving_date", "purchase_price")).alias("latest"),
        )
        .selectExpr(
            "inventory_id",
            "total_quantity",
            "goods_cost / total_quantity AS cost_purch",
            "latest.receiving_date AS last_received",
            "IF(latest.receiving_date IS NULL, NULL, latest.purchase_price) AS last_price",
        )
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        table.upsert(updates)

    return LiveTable(table, costs, process_batch, "update")


def live_stock_position(
    opening_stock: DataFrame,
    purchases: DataFrame,
    sales: DataFrame,
    output_dir: str,
    calendar: Calendar = TRADING_YEAR,
) -> LiveTable:
    """Build a live table of book stock per item: static ``opening_stock`` plus movements from the calendar's start."""
    table = MergeOnReadTable(
        sales.sparkSession, f"{output_dir}/live/stock_position", ITEM_KEY
    )
    opening_totals = stage(
        select_stock_units(opening_stock, "opening")
        .groupBy(*ITEM_KEY)
        .agg(*sum_columns("opening"))
    )
    net_movements = (
        build_movements(purchases, sales)
        .filter(col("day") >= calendar.first_day)
        .groupBy(*ITEM_KEY)
        .agg(expr("sum(received - sold) AS moved"), F.max("day").alias("last_movement"))
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # The first batch uses a full outer join to include items with opening stock but no movements.
        items = updates.join(
            opening_totals, ITEM_KEY, "left" if table.exists else "full"
        )
        stock = items.selectExpr(
            *ITEM_KEY,
            "coalesce(opening, 0) + coalesce(moved, 0) AS book_stock",
            "last_movement",
        )
        table.upsert(stock.selectExpr("*", "book_stock <= 0 AS is_out"))

    return LiveTable(table, net_movements, process_batch, "update")


def live_invoice_pairs(
    purchases: DataFrame, invoices: DataFrame, output_dir: str
) -> LiveTable:
    """Build a live table of purchase lines matched to invoices, regardless of arrival order or lateness.

    Without a watermark, a stream-stream join would keep both inputs in its state store indefinitely and
    send all rows of a skewed order to one task. Instead, input rows are stored in a table partitioned by
    month, and each batch is joined only with the partitions near its own dates.
    """
    spark = purchases.sparkSession
    pairs_table = StoredTable(spark, f"{output_dir}/live/invoice_pairs")
    history_table = StoredTable(
        spark, f"{pairs_table.path}/arrivals", month_partition("day")
    )
    events = union_by_name(
        purchases.select("po_number", "store", "brand", "receiving_date", "quantity"),
        invoices.select("po_number", "invoice_date", "dollars"),
    ).withColumn("day", coalesce("receiving_date", "invoice_date"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each row has either a receiving date or an invoice date, which ``invoice_pairs`` uses to identify its side.
        new_events = stage(batch_df)
        matches = invoice_pairs(new_events, new_events)
        if history_table.exists:
            date_range_expr = (
                f"explode(sequence(day - {BILLING_DAYS}, day + {BILLING_DAYS})) AS day"
            )
            history = history_table.read(
                history_table.parts_of(
                    new_events.select("day").distinct().selectExpr(date_range_expr)
                )
            )
            matches = union_by_name(
                matches,
                invoice_pairs(new_events, history),
                invoice_pairs(history, new_events),
            )
        # Write the pairs first: ``history_table`` must not contain this batch until they are committed.
        append_batch_once(pairs_table, matches, batch_id)
        append_batch_once(history_table, new_events, batch_id)

    return LiveTable(
        pairs_table, events.filter(all_not_null("po_number", "day")), process_batch
    )
