"""Live sales tables: bronze rows, the fact table, daily metrics, monthly rankings and alerts.

Each micro-batch reuses the batch costing code, so its joins get the same skew handling.
Columns are selected on the stream, because Spark cannot prune them through ``foreachBatch``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    floor,
    lit,
    sequence,
    unix_date,
)

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.functions.measures import (
    is_zero_price,
    all_not_null,
    profit_totals,
    sum_columns,
)
from tillbook.operators.joins import lookup_join, union_by_name
from tillbook.operators.upserts import MergeOnReadTable
from tillbook.plans.bronze import log_refusals, rows_of, screen_files
from tillbook.plans.costing import UnitCosts
from tillbook.plans.silver import COSTING_COLUMNS, reportable_totals, enrich_sales
from tillbook.plans.star import fact_sales
from tillbook.reports.headline import headline_metrics
from tillbook.reports.rankings import top_products_within
from tillbook.sinks.scratch import stage
from tillbook.sinks.stored import StoredTable, month_partition
from tillbook.sources.deliveries import (
    Deliveries,
    with_line_numbers,
    with_file_metadata,
)
from tillbook.sources.folder import BYTES_PER_BATCH
from tillbook.sources.schemas import SOURCE_SCHEMAS
from tillbook.streaming.live import LiveTable, merge_totals_once, append_batch_once

# Alert when a store's zero-price sales reach both the count and percentage thresholds within this many days.
ALERT_WINDOW_DAYS = 7
ALERT_MIN_LINES = 3
ALERT_MIN_PERCENT = 1


def live_bronze(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    source: str = "retail_sales",
    chunked: bool = False,
) -> LiveTable:
    """Build a live table of typed rows from valid CSV files under ``landing_dir``. Files must land complete.

    A file with an invalid line is rejected entirely, counted in the log and recorded in the ``<source>_files`` table.
    If ``chunked``, each file lands as a directory of numbered chunks, so the producer can write them in parallel.
    Batch size is then unlimited, since a limit could split a file's chunks across batches.
    """
    table = StoredTable(spark, f"{output_dir}/live/{source}")
    audit_table = StoredTable(spark, f"{output_dir}/live/{source}_files")
    reader = (
        spark.readStream
        if chunked
        else spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = with_line_numbers(batch_df).withColumn("source_name", lit(source))
        accepted, validation_results = screen_files(
            Deliveries.of(lines), {source: SOURCE_SCHEMAS[source]}
        )
        append_batch_once(audit_table, validation_results, batch_id)
        log_refusals(validation_results, audit_table)
        append_batch_once(
            table, rows_of(accepted, source, SOURCE_SCHEMAS[source]), batch_id
        )

    return LiveTable(
        table,
        with_file_metadata(reader.text(landing_dir, recursiveFileLookup=True), chunked),
        process_batch,
    )


def live_fact(
    sales: DataFrame,
    costs: UnitCosts,
    output_dir: str,
    calendar: Calendar = TRADING_YEAR,
) -> LiveTable:
    """Build the live sales fact table, enriching each incoming line with flags and costs."""
    table = StoredTable(sales.sparkSession, f"{output_dir}/live/fact_sales")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_once(
            table, fact_sales(enrich_sales(batch_df, costs), calendar), batch_id
        )

    return LiveTable(table, sales.select(*COSTING_COLUMNS), process_batch)


def live_daily_figures(
    sales: DataFrame,
    costs: UnitCosts,
    output_dir: str,
    calendar: Calendar = TRADING_YEAR,
) -> LiveTable:
    """Build a live table of the five headline metrics per store and day. Each batch rewrites only affected months."""
    table = StoredTable(
        sales.sparkSession,
        f"{output_dir}/live/daily_figures",
        month_partition("sales_date"),
    )
    keys = ["store", "sales_date"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_totals_once(
            table,
            headline_metrics(enrich_sales(batch_df, costs), *keys),
            keys,
            batch_id,
        )

    return LiveTable(
        table,
        sales.filter(calendar.covers("sales_date")).select(*COSTING_COLUMNS),
        process_batch,
    )


def live_top_products(
    sales: DataFrame,
    costs: UnitCosts,
    catalog: DataFrame,
    output_dir: str,
    calendar: Calendar = TRADING_YEAR,
) -> LiveTable:
    """Build a live table of each month's top ten catalog products by profit.

    Sales returns can lower a top product's rank, so totals are stored for all products and used to
    re-rank the months affected by each batch.
    """
    spark = sales.sparkSession
    totals_table = StoredTable(spark, f"{output_dir}/live/product_months", col("month"))
    ranking_table = StoredTable(spark, f"{output_dir}/live/top_products")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        item_totals = reportable_totals(
            batch_df, costs, period="month", calendar=calendar
        )
        batch_totals = item_totals.groupBy(
            F.month("sales_date").alias("month"), "brand"
        ).agg(*profit_totals())
        months = merge_totals_once(
            totals_table, batch_totals, ["month", "brand"], batch_id
        )
        ranked = top_products_within(totals_table.read(months), catalog, "month")
        ranked = ranked.select("month", "position", "brand", "profit_net", "units_sold")
        if ranking_table.exists:
            ranked = ranked.union(
                ranking_table.read().filter(
                    ~col("month").isin([int(month) for month in months])
                )
            )
        ranking_table.replace(ranked)

    return LiveTable(
        ranking_table,
        sales.filter(calendar.covers("sales_date")).select(*COSTING_COLUMNS),
        process_batch,
    )


def live_zero_price_alerts(sales: DataFrame, output_dir: str) -> LiveTable:
    """Build a live table of stores and ``ALERT_WINDOW_DAYS``-day sliding windows with unusually many zero-price sales.

    Spark's state store holds counts per store and day, and each batch recomputes only the windows containing
    updated days. An alert is retracted when late-arriving regular sales bring the percentage below the threshold.
    Windows are date-based, so they are unaffected by time zones and daylight saving time.
    """
    spark = sales.sparkSession
    day_keys = ["store", "sales_date"]
    window_keys = ["store", "window_start"]
    alerts_table = MergeOnReadTable(
        spark, f"{output_dir}/live/zero_price_alerts", window_keys
    )
    counts_table = MergeOnReadTable(spark, f"{alerts_table.path}/days", day_keys)
    daily_counts = (
        sales.filter(all_not_null(*day_keys))
        .groupBy(*day_keys)
        .agg(
            count("*").alias("n_lines"), count_if(is_zero_price()).alias("n_anomalies")
        )
    )
    is_alert = expr(
        f"n_anomalies >= {ALERT_MIN_LINES} AND 100 * n_anomalies >= {ALERT_MIN_PERCENT} * n_lines"
    )
    week = floor(unix_date("sales_date") / ALERT_WINDOW_DAYS)
    window_starts = explode(
        sequence(date_sub("sales_date", ALERT_WINDOW_DAYS - 1), "sales_date")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = stage(batch_df)
        counts_table.upsert(updates)
        # Windows containing a day fall within its week and the two adjacent weeks. Stage these weeks, because
        # Spark's size estimate ignores the rows added by explode, so it could broadcast an arbitrarily large result.
        weeks = stage(
            updates.select(
                "store", explode(sequence(week - 1, week + 1)).alias("week")
            ).distinct()
        )
        nearby_counts = lookup_join(
            counts_table.read().withColumn("week", week),
            weeks,
            ["store", "week"],
            "left_semi",
        )
        window_rows = union_by_name(
            nearby_counts, updates.selectExpr(*day_keys, "true AS is_new")
        ).withColumn("window_start", window_starts)
        totals = window_rows.groupBy(*window_keys).agg(
            *sum_columns("n_lines", "n_anomalies"),
            bool_or("is_new").alias("is_touched"),
        )
        updated_windows = stage(totals.filter("is_touched").drop("is_touched"))
        retracted = (
            alerts_table.read().join(
                updated_windows.filter(~is_alert), window_keys, "semi"
            )
            if alerts_table.exists
            else None
        )
        alerts_table.upsert(updated_windows.filter(is_alert), deleting=retracted)

    return LiveTable(alerts_table, daily_counts, process_batch, "update")
