"""Item-level demand forecasting from sales history and chain-wide seasonality."""

from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    expr,
    get,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from tillbook.functions.calendar import Calendar
from tillbook.functions.measures import sum_columns
from tillbook.inventory.balancing import filter_sales_in_period
from tillbook.inventory.movements import ITEM_KEY
from tillbook.operators.joins import lookup_join
from tillbook.sinks.scratch import stage

_YEAR = timedelta(weeks=52)


def forecast_demand(
    sales: DataFrame, history: Calendar, horizon_days: int
) -> DataFrame:
    """Forecast ``mean_daily`` and ``sd_daily`` units over the next ``horizon_days`` for each item sold in ``history``.

    Units sold are divided by the seasonal weight of the days the item was available, including days without sales,
    and multiplied by the horizon's prior-year weight. Also returns the mean ``net_price`` excluding tax,
    ``missed_days`` (expected days with a sale since the item's last sale) and ``last_trade`` (the store's last sale date).
    """
    is_paid = col("sales_price") > 0
    net_dollars = expr("sales_price * sales_quantity - abs(coalesce(excise_tax, 0))")
    daily_sales = stage(
        filter_sales_in_period(sales, history)
        .groupBy(*ITEM_KEY, history.id_of("sales_date").alias("day"))
        .agg(
            F.sum("sales_quantity").alias("units"),
            F.sum(when(is_paid, col("sales_quantity"))).alias("paid_units"),
            F.sum(when(is_paid, net_dollars)).alias("net_dollars"),
        )
    )
    daily_store_sales = stage(
        daily_sales.groupBy("store", "day").agg(*sum_columns("units"))
    )
    stores = daily_store_sales.groupBy("store").agg(
        F.min("day").alias("opened"), F.max("day").alias("last_open")
    )
    seasonal_indices = _compute_seasonal_indices(daily_store_sales, history)
    horizon_weight = sum(
        _get_prior_year_index(
            history.last_day + timedelta(n + 1), seasonal_indices, history
        )
        for n in range(horizon_days)
    )

    def sum_weights_from(start_day: Column) -> Column:
        suffix_sums = [*accumulate(reversed(seasonal_indices), initial=0.0)][::-1]
        return get(
            expr(f"array({', '.join(f'{weight}d' for weight in suffix_sums)})"),
            start_day.cast("int"),
        )

    item_stats = daily_sales.groupBy(*ITEM_KEY).agg(
        *sum_columns("units"),
        expr("sum(pow(units, 2)) AS squares"),
        expr("count(*) AS n_days"),
        expr("min(day) AS first_sold"),
        expr("max(day) AS last_sold"),
        expr("sum(net_dollars) / sum(paid_units) AS net_price"),
    )
    # Assume availability began one mean sales interval before the first sale, or at store opening if sold only once.
    mean_interval = try_divide(history.n_days - col("first_sold"), col("n_days") - 1)
    exposure = sum_weights_from(
        greatest(ceil(col("first_sold") - mean_interval + 1), col("opened"))
    )
    scale = horizon_weight / horizon_days / exposure
    return lookup_join(item_stats, stores, "store", keys_from=daily_sales).select(
        *ITEM_KEY,
        (col("units") * scale).alias("mean_daily"),
        sqrt(
            scale * greatest(col("squares") - col("units") ** 2 / exposure, lit(0))
        ).alias("sd_daily"),
        "net_price",
        (col("n_days") / exposure * sum_weights_from(col("last_sold") + 1)).alias(
            "missed_days"
        ),
        history.day_of("last_open").alias("last_trade"),
    )


def _compute_seasonal_indices(
    daily_store_sales: DataFrame, history: Calendar
) -> list[float]:
    """Return each day's seasonal index: its week's daily units per active store, relative to the overall mean.

    Each store is compared with its own mean, so a large store opening or closing is not mistaken for seasonality.
    """
    store_means = daily_store_sales.groupBy("store").agg(avg("units").alias("usual"))
    by_week = lookup_join(daily_store_sales, store_means, "store").groupBy(
        expr(f"({history.n_days - 1} - day) DIV 7")
    )
    weekly_indices = dict(by_week.agg(F.sum("units") / F.sum("usual")).collect())
    return [
        weekly_indices.get((history.n_days - 1 - day) // 7, 1.0)
        for day in range(history.n_days)
    ]


def _get_prior_year_index(
    day: date, seasonal_indices: list[float], history: Calendar
) -> float:
    offset = (day - _YEAR - history.first_day).days
    return seasonal_indices[offset] if 0 <= offset < history.n_days else 1.0
