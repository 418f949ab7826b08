"""Build one trial per planned promotion and store, as input to the promotion effect and pricing models.

A *trial* compares a product's sales during a promotion with a baseline of nearby regular days. The store's other
sales in the same class control for seasonality, day-of-week effects, store closures and missing data.
Periods come from the promotion calendar, so days without sales count as zeros.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
    substring_index,
    when,
    xxhash64,
)

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.functions.measures import all_not_null, sum_columns, sum_or_zero
from tillbook.functions.text import normalize_text
from tillbook.inventory.movements import ITEM_KEY
from tillbook.operators.joins import LookupTable, lookup_join
from tillbook.plans.catalog_feed import initial_prices
from tillbook.plans.silver import load_unit_costs, enrich_sales
from tillbook.plans.star import dim_product
from tillbook.reports.prices import list_price_periods, filter_paid_sales
from tillbook.session import CODEGEN_SETTINGS, using
from tillbook.sinks.scratch import stage
from tillbook.sources.folder import DataFolder

# The baseline covers the regular days within this many days before and after a promotion.
_BASELINE_WINDOW_DAYS = 56

# Prior standard deviation of the diversion ratio, the share of incremental units cannibalised from substitutes.
_DIVERSION_SPREAD = 0.5

# The grouping column and measures for each level at which a trial's store sales are aggregated.
_AGGREGATION_LEVELS = {
    "item": (
        "brand",
        (
            "n_lines",
            "units",
            "dollars",
            "listed_dollars",
            "list_value",
            "profit_net",
            "profit_squares",
        ),
    ),
    "shelf": ("shelf", ("n_lines", "units", "profit_net")),
    "class": ("class", ("n_lines", "listed_dollars", "list_value")),
}

_PERIODS = ("offered", "regular")

# Sets of days are encoded as arrays of long bitmasks, with one bit per day.
_DAYS_PER_BITMASK = 64


def assign_shelves(catalog: DataFrame) -> DataFrame:
    """Assign each product its ``class`` and a ``shelf``, which identifies a group of substitute products.

    Products on a shelf have the same class, bottle size, last description word (e.g. vodka) and price band.
    Each band spans a factor of two.
    """
    product_type = substring_index(normalize_text("description"), " ", -1)
    shelf = xxhash64(
        product_type, normalize_text("size"), "classification", floor(log2("price"))
    )
    products = dim_product(catalog).join(initial_prices(catalog), "brand")
    return products.select(
        "brand",
        col("classification").alias("class"),
        when(product_type != "", shelf).alias("shelf"),
    )


def item_days(data: DataFolder, calendar: Calendar = TRADING_YEAR) -> DataFrame:
    """Aggregate paid, costed sales by store, product and day in one shuffle, and stage the result."""
    paid_sales = filter_paid_sales(
        data.sales.filter(calendar.covers("sales_date")), *ITEM_KEY
    )
    daily_sales = (
        enrich_sales(paid_sales, load_unit_costs(data))
        .filter(all_not_null("profit_net"))
        .groupBy(*ITEM_KEY, "sales_date")
        .agg(
            count("*").alias("n_lines"),
            *sum_columns("profit_net"),
            F.sum("sales_quantity").alias("units"),
            expr("sum(sales_quantity * sales_price) AS dollars"),
            expr("sum(total_cost + excise_tax) AS outlay"),
            F.max("sales_price").alias("price"),
        )
    )
    enriched_df = _with_price_and_shelf(
        daily_sales, data, keys_from=paid_sales
    ).withColumns(
        {
            "day": calendar.id_of("sales_date"),
            "listed_dollars": expr("IF(list_price > 0, dollars, 0)"),
            "list_value": expr("IF(list_price > 0, units * list_price, 0)"),
        }
    )
    return stage(enriched_df.drop("sales_date", "list_price"))


def build_promotion_trials(
    data: DataFolder, daily_sales: DataFrame, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Build one row per store for each promotion that has a product and overlaps the calendar, even if cancelled.

    ``own`` and ``usual`` hold the product's totals for the promotion and baseline periods. ``busyness`` is the
    promotion-to-baseline ratio of the store's other sales. ``shortfall`` is expected minus actual units for the
    product's substitutes, and ``regular_price`` is its estimated price without the promotion.
    """
    store_promotions = _store_promotions(data, calendar)
    with using(data.spark, CODEGEN_SETTINGS):
        periods = stage(_with_periods(store_promotions, calendar))
    daily_by_level = {
        "item": daily_sales.withColumn(
            "profit_squares", expr("profit_net * profit_net")
        ),
        # Substitutes rarely sell on the same day, so skip pre-aggregation and reuse the shuffle that the join needs.
        "shelf": _aggregate_daily(daily_sales.repartition("shelf", "store"), "shelf"),
        "class": _aggregate_daily(daily_sales, "class"),
    }
    trials = periods
    for level, (_, measures) in _AGGREGATION_LEVELS.items():
        zero_totals = struct(*(lit(0.0).alias(name) for name in measures))
        totals = {
            f"{level}_{period}": coalesce(f"{level}_{period}", zero_totals)
            for period in _PERIODS
        }
        trials = trials.join(
            _aggregate_periods(periods, daily_by_level[level], level).hint("merge"),
            "trial",
            "left",
        )
        trials = trials.withColumns(totals)

    def control_volume_sql(period: str) -> str:
        # Add a small pseudo-count per day so that stores with no other sales fall back to the ratio of period lengths.
        return f"(class_{period}.n_lines - shelf_{period}.n_lines + 0.001 * n_{period})"

    def substitutes_sql(period: str, measure: str) -> str:
        return f"(shelf_{period}.{measure} - item_{period}.{measure})"

    price_ratios = (
        f"try_divide({level}_regular.listed_dollars, {level}_regular.list_value)"
        for level in ("item", "class")
    )
    trial_metrics = trials.selectExpr(
        *(
            "promotion_id",
            *ITEM_KEY,
            "first_date",
            "last_date",
            "is_cancelled",
            "promo_price",
        ),
        "item_offered AS own",
        "item_regular AS usual",
        f"{control_volume_sql('offered')} / {control_volume_sql('regular')} AS busyness",
        f"busyness * {substitutes_sql('regular', 'units')} - {substitutes_sql('offered', 'units')} AS shortfall",
        f"try_divide(pow({substitutes_sql('regular', 'units')}, 2), {substitutes_sql('regular', 'n_lines')})"
        " * busyness * (1 + busyness) AS shortfall_variance",
        f"try_divide({substitutes_sql('regular', 'profit_net')}, {substitutes_sql('regular', 'units')}) AS mate_margin",
        "try_divide(item_regular.dollars, item_regular.units) AS usual_price",
        f"coalesce(nullif(list_price, 0) * coalesce({', '.join(price_ratios)}), usual_price) AS regular_price",
    )
    with using(data.spark, CODEGEN_SETTINGS):
        return stage(trial_metrics)


def estimate_diversion_ratio(trials: DataFrame) -> float:
    """Estimate the share of incremental units cannibalised from substitutes, for products that have any.

    Per-shelf estimates are mostly noise, so the ratio is pooled across promotions and shrunk towards 0 by its variance.
    """
    uplift, shortfall, variance = (
        trials.filter("NOT is_cancelled AND mate_margin IS NOT NULL")
        .agg(
            sum_or_zero(expr("own.units - busyness * usual.units")),
            sum_or_zero("shortfall"),
            sum_or_zero("shortfall_variance"),
        )
        .first()
    )
    return (
        min(
            max(
                shortfall * uplift / (uplift**2 + variance / _DIVERSION_SPREAD**2), 0.0
            ),
            1.0,
        )
        if uplift
        else 0.0
    )


def _with_price_and_shelf(
    df: DataFrame, data: DataFolder, keys_from: DataFrame
) -> DataFrame:
    """Add the class, shelf and list price as of ``sales_date``. Each unlisted product gets its own shelf.

    All three come from one lookup table that scales with the catalog and its price changes, not with sales days.
    """
    prices = list_price_periods(data.catalog, data.table("catalog_changes"))
    return (
        lookup_join(
            df,
            prices.join(assign_shelves(data.catalog), "brand", "left"),
            "brand",
            keys_from=keys_from,
        )
        .filter("(sales_date < listed_from OR sales_date >= listed_until) IS NOT TRUE")
        .drop("listed_from", "listed_until")
        .withColumns(
            {
                "class": expr("coalesce(class, 0)"),
                "shelf": expr("coalesce(shelf, xxhash64(brand))"),
            }
        )
    )


def _store_promotions(data: DataFolder, calendar: Calendar) -> DataFrame:
    """Return one row per store for each valid promotion that overlaps the calendar."""
    promotions = data.table("promotions").filter(
        all_not_null("brand", "first_date", "last_date")
    )
    start = col("first_date")
    end = col("last_date")
    stores = (
        data.table("promotion_stores")
        .filter(all_not_null("store"))
        .groupBy("promotion_id", "store")
    )
    in_calendar = promotions.filter(
        (start <= end) & (end >= calendar.first_day) & (start <= calendar.last_day)
    )
    joined_df = lookup_join(
        stores.agg(F.max("promo_price").alias("promo_price")),
        in_calendar,
        "promotion_id",
        "inner",
    )
    return stage(
        _with_price_and_shelf(
            joined_df.withColumn("sales_date", start), data, keys_from=joined_df
        ).drop("sales_date")
    )


def _with_periods(store_promotions: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the promotion period, baseline period and a ``trial`` id, dropping rows without baseline days.

    The promotion runs from ``first_day`` to ``last_day``. ``regular`` marks baseline days with one bit per calendar day.
    """
    offsets = range(0, calendar.n_days, _DAYS_PER_BITMASK)

    def build_bitmasks(padding_days: int) -> list[str]:
        low = f"first_day - {padding_days}"
        high = f"least(last_day + {padding_days}, {calendar.n_days - 1})"
        return [
            _bitmask_sql(f"({low} - {offset})", f"({high} - {offset})")
            for offset in offsets
        ]

    day_columns = {
        f"{bound}_day": datediff(f"{bound}_date", lit(calendar.first_day))
        for bound in ("first", "last")
    }
    indexed_df = store_promotions.withColumns(day_columns)
    promo_masks = build_bitmasks(0)
    active_by_item = indexed_df.filter("NOT is_cancelled").groupBy(*ITEM_KEY)
    promoted_days = active_by_item.agg(
        array(*(expr(f"bit_or({mask})") for mask in promo_masks)).alias("taken")
    )
    baseline_masks = (
        expr(f"{window_mask} & ~({promo_masks[i]} | coalesce(taken[{i}], 0))")
        for i, window_mask in enumerate(build_bitmasks(_BASELINE_WINDOW_DAYS))
    )
    return (
        indexed_df.join(promoted_days.hint("merge"), list(ITEM_KEY), "left")
        .select(*indexed_df.columns, array(*baseline_masks).alias("regular"))
        .withColumn(
            "n_offered",
            expr(f"least(last_day + 1, {calendar.n_days}) - greatest(first_day, 0)"),
        )
        .withColumn(
            "n_regular",
            expr(" + ".join(f"bit_count(regular[{i}])" for i in range(len(offsets)))),
        )
        .withColumn("trial", monotonically_increasing_id())
        .filter("n_regular > 0")
    )


def _bitmask_sql(low: str, high: str) -> str:
    """Return SQL for a 64-bit mask with bits ``low`` through ``high`` set. Either bound may be out of range."""
    mask = f"shiftleft(-1L, greatest({low}, 0)) & shiftrightunsigned(-1L, greatest({_DAYS_PER_BITMASK - 1} - {high}, 0))"
    return f"IF({low} < {_DAYS_PER_BITMASK} AND {high} >= 0, {mask}, 0L)"


def _aggregate_daily(daily_sales: DataFrame, level: str) -> DataFrame:
    key, measures = _AGGREGATION_LEVELS[level]
    return daily_sales.groupBy(key, "store", "day").agg(*sum_columns(*measures))


def _aggregate_periods(
    periods: DataFrame, daily_sales: DataFrame, level: str
) -> DataFrame:
    """Sum ``daily_sales`` (one row per store, key and day) over both periods of each trial with sales in its window.

    Each trial is shuffled as a single row and matches at most one row per calendar day, regardless of the trial count.
    """
    key, measures = _AGGREGATION_LEVELS[level]

    def period_totals_sql(period: str) -> str:
        totals = ", ".join(
            f"sum(IF(is_{period}, double({name}), 0d)) AS {name}" for name in measures
        )
        return f"struct({totals}) AS {level}_{period}"

    # A sort-merge join keeps each trial's days contiguous. Broadcasting trials would leave partial sums in every task.
    trials = periods.select(
        "trial", key, "store", "first_day", "last_day", "regular"
    ).hint("merge")
    sales_lookup = LookupTable(
        daily_sales.select(key, "store", "day", *measures), is_small=False
    )
    return (
        lookup_join(trials, sales_lookup, [key, "store"], "inner")
        .filter(
            f"day BETWEEN first_day - {_BASELINE_WINDOW_DAYS} AND last_day + {_BASELINE_WINDOW_DAYS}"
        )
        .selectExpr(
            "trial",
            *measures,
            "day BETWEEN first_day AND last_day AS is_offered",
            f"getbit(regular[int(day DIV {_DAYS_PER_BITMASK})], int(day % {_DAYS_PER_BITMASK})) = 1 AS is_regular",
        )
        .groupBy("trial")
        .agg(*(expr(period_totals_sql(period)) for period in _PERIODS))
    )
