"""Weekly demand and delivery lead time forecasts. Both train only on data available before a cutoff date."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from tillbook.functions.measures import lead_days, all_not_null
from tillbook.models.effects import AdditiveModel, Factor
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordering import deduplicate_by_key
from tillbook.sinks.scratch import stage

FORECAST_FROM = date(2016, 10, 31)
FORECAST_WEEKS = 4
ORDERS_FROM = date(2016, 10, 1)

# Candidate decay rates, each the weight of a week relative to the next; 1 gives the unweighted mean.
_DECAY_RATES = (0.3, 0.5, 0.7, 0.85, 0.95, 1.0)


def forecast_demand(
    sales: DataFrame, first_week: date = FORECAST_FROM, n_weeks: int = FORECAST_WEEKS
) -> DataFrame:
    """Return each product's forecast and actual units for ``n_weeks`` weeks starting at ``first_week``.

    Sales frequency is an exponentially weighted mean of past weekly line counts, with 0 for weeks without sales.
    Units per line is an unweighted mean, so a single bulk sale is not mistaken for a trend.
    Fast-moving products show a trend within a few weeks while slow-moving ones need a long history, so the decay is
    selected per volume band, by its absolute error in a backtest on the ``n_weeks`` weeks before ``first_week``.

    The forecast is the weekly median rather than the mean, so it is 0 for a product with no sales in most weeks.
    """
    weekly_sales = stage(
        sales.filter(all_not_null("brand", "sales_date", "sales_quantity"))
        .filter(col("sales_date") < first_week + timedelta(weeks=n_weeks))
        .groupBy(
            "brand",
            floor(datediff("sales_date", lit(first_week)) / 7)
            .cast("int")
            .alias("week"),
        )
        .agg(count("*").alias("lines"), F.sum("sales_quantity").alias("units"))
    )
    backtest_forecast = _median_units(-n_weeks)
    error = sum(
        F.abs(backtest_forecast - expr(f"sum(IF(week = {week}, units, 0))"))
        for week in range(-n_weeks, 0)
    )
    forecasts = stage(
        weekly_sales.filter("week < 0")
        .withColumn("decay", explode(lit(list(_DECAY_RATES))))
        .groupBy("brand", "decay")
        .agg(
            _median_units(0).alias("forecast_units"),
            error.alias("error"),
            expr("floor(log(3, 1 + sum(lines) / -min(week))) AS band"),
        )
    )
    backtest_errors = forecasts.groupBy("band", "decay").agg(
        F.round(F.sum("error"), 3).alias("error")
    )
    best_decays = deduplicate_by_key(
        backtest_errors, ["band"], ["error", desc("decay")]
    ).select("band", "decay")
    return (
        lookup_join(forecasts, best_decays, ["band", "decay"], "left_semi")
        .selectExpr(
            "brand", "forecast_units", f"explode(sequence(0, {n_weeks - 1})) AS week"
        )
        .join(weekly_sales.filter("week >= 0"), ["brand", "week"], "left")
        .selectExpr(
            "brand",
            f"date_add(DATE '{first_week}', 7 * week) AS week_start",
            "forecast_units",
            "coalesce(units, 0) AS actual_units",
        )
    )


def _median_units(cutoff_week: int) -> Column:
    """Build an aggregate that forecasts median weekly units from a product's first sale up to ``cutoff_week``."""
    history_filter = f"FILTER (WHERE week < {cutoff_week})"
    weighted_lines = expr(
        f"sum(lines * pow(decay, {cutoff_week - 1} - week)) {history_filter}"
    )
    units_per_line = expr(f"sum(units) {history_filter} / sum(lines) {history_filter}")
    decay = col("decay")
    n_weeks = cutoff_week - F.min("week")
    total_weight = when(decay == 1, n_weeks).otherwise(
        (1 - decay**n_weeks) / (1 - decay)
    )
    rate = try_divide(weighted_lines, total_weight)
    # The Poisson median is 0 for rates up to ln 2, and is approximated as rate - 1/3 above that.
    return when(
        rate > math.log(2), (rate - 1 / 3) * greatest(units_per_line, lit(0))
    ).otherwise(0.0)


def predict_lead_times(
    purchases: DataFrame, cutoff_date: date = ORDERS_FROM
) -> DataFrame:
    """Return predicted and actual lead times in days for each purchase line ordered on or after ``cutoff_date``.

    Vendor and store effects are learned from deliveries received before the cutoff. They are
    fitted to the square root of the lead time to reduce the influence of very late outliers.
    """
    lines = purchases.withColumn("actual_days", lead_days()).filter(
        all_not_null("vendor_number", "store", "actual_days")
    )
    train_df = stage(
        lines.filter(col("receiving_date") < cutoff_date)
        .groupBy("vendor_number", "store")
        .agg(avg(sqrt("actual_days")).alias("target"), count("*").alias("weight"))
    )
    (global_mean,) = train_df.selectExpr(
        "coalesce(sum(weight * target) / sum(weight), 0)"
    ).first()
    model = AdditiveModel(
        train_df,
        [Factor(("vendor_number",), 1), Factor(("store",), 5)],
        base=global_mean,
    )
    return model.predict(lines.filter(col("po_date") >= cutoff_date)).selectExpr(
        "po_number",
        "vendor_number",
        "store",
        "brand",
        "po_date",
        "actual_days",
        "pow(greatest(prediction, 0), 2) AS predicted_days",
    )
