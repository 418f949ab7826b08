"""Price elasticity estimation and shelf price optimisation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    rint,
    try_divide,
    when,
)

from tillbook.functions.calendar import week_start
from tillbook.functions.measures import HALF_CENT, clamp, sum_columns, sum_or_zero
from tillbook.inventory.movements import ITEM_KEY
from tillbook.models.trials import estimate_diversion_ratio
from tillbook.operators.joins import lookup_join
from tillbook.reports.prices import filter_paid_sales
from tillbook.sinks.scratch import stage

# Minimum number of weeks and log price range required to report a product's elasticity.
MIN_WEEKS = 8
MIN_PRICE_SPREAD = 0.05

# Cap on the relative price change, since demand was only observed near current prices.
MAX_PRICE_CHANGE = 0.10

# Lower bound on the standard deviation of true elasticities across products.
_MIN_ELASTICITY_SPREAD = 0.2

# Prior mean elasticity (with standard deviation 1), assumed before any price change is observed.
_DEFAULT_ELASTICITY = -1.5

# The log-likelihood is nearly quadratic, so elasticities converge to within about 0.01 in this many steps.
_NEWTON_STEPS = 3

# A slope with less precision than this comes from rounding noise in a constant price.
_MIN_PRECISION = 1e-9

# An item's regular price is its highest within this many days of its last sale; promotions are shorter than this.
_REGULAR_PRICE_DAYS = 28


def estimate_price_elasticity(sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log weekly units on log weekly price for each product."""
    return (
        filter_paid_sales(sales, "brand")
        .groupBy("brand", week_start("sales_date"))
        .agg(
            expr("ln(sum(sales_quantity)) AS log_units"),
            expr(
                "ln(sum(sales_quantity * sales_price) / sum(sales_quantity)) AS log_price"
            ),
        )
        .groupBy("brand")
        .agg(
            expr("int(count(*)) AS n_weeks"),
            expr("round(regr_slope(log_units, log_price), 9) AS elasticity"),
            expr("round(regr_intercept(log_units, log_price), 9) AS intercept"),
            expr("max(log_price) - min(log_price) AS spread"),
        )
        .filter(f"n_weeks >= {MIN_WEEKS} AND spread > {MIN_PRICE_SPREAD}")
        .drop("spread")
    )


@dataclass(frozen=True)
class DemandCurves:
    """Constant-elasticity demand: a pooled ``common`` elasticity, plus individual ones for promoted ``products``.

    Each product's estimate is shrunk towards the pooled one, more strongly when it has little data. Its
    ``own_weight``, from 0 to 1, is the weight given to its own sales.
    """

    common: float
    products: DataFrame

    @classmethod
    def fit(cls, trials: DataFrame) -> "DemandCurves":
        """Fit elasticities to the split of units between promotional and regular days in each uncancelled promotion.

        The split is binomial with odds of ``busyness`` times the price ratio to the power of the elasticity,
        regardless of baseline sales, so slow-moving products and zero-sales weeks introduce no bias.
        """
        discounts = stage(_discount_observations(trials))
        curves = cls._refined(
            discounts.withColumn("elasticity", lit(_DEFAULT_ELASTICITY))
        )
        for _ in range(_NEWTON_STEPS - 1):
            curves = cls._refined(curves.attach(discounts))
        return curves

    @classmethod
    def _refined(cls, discounts: DataFrame) -> "DemandCurves":
        """Take one Newton step from each product's ``elasticity``, counting sales lines, not units, as observations."""
        share = _expected_promo_share(col("elasticity"))
        lines_per_unit = F.sum("n_lines") / F.sum("all_units")
        precision = lines_per_unit * F.sum(
            col("log_ratio") ** 2 * col("all_units") * share * (1 - share)
        )
        score = lines_per_unit * F.sum(
            col("log_ratio") * (col("units") - col("all_units") * share)
        )
        weighted_slope = (F.max("elasticity") * precision + score).alias(
            "weighted_slope"
        )
        estimates = stage(
            discounts.groupBy("brand").agg(precision.alias("precision"), weighted_slope)
        )

        mean, variance = _estimate_prior(
            estimates.filter(col("precision") > _MIN_PRECISION)
        )
        prior_precision = 1 / max(variance, _MIN_ELASTICITY_SPREAD**2)
        total_precision = col("precision") + prior_precision
        elasticity = least(
            (col("weighted_slope") + prior_precision * mean) / total_precision, lit(0)
        ).alias("elasticity")
        own_weight = (col("precision") / total_precision).alias("own_weight")
        return cls(min(mean, 0.0), estimates.select("brand", elasticity, own_weight))

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``elasticity`` and ``own_weight`` columns by joining on ``brand``."""
        return lookup_join(df, self.products, "brand").fillna(
            {"elasticity": self.common, "own_weight": 0.0}
        )

    def log_losses(self, holdout: DataFrame) -> tuple[float, float]:
        """Return the per-unit log loss on holdout trials for this model and for a zero-elasticity baseline."""

        def loss(elasticity: Column) -> Column:
            share = _expected_promo_share(elasticity)
            regular_units = col("all_units") - col("units")
            return -F.sum(
                col("units") * log(share) + regular_units * log(1 - share)
            ) / F.sum("all_units")

        return tuple(
            self.attach(_discount_observations(holdout))
            .agg(loss(col("elasticity")), loss(lit(0)))
            .first()
        )


def _discount_observations(trials: DataFrame) -> DataFrame:
    valid = trials.filter(
        "NOT is_cancelled AND promo_price > 0 AND regular_price > 0 AND own.units + usual.units > 0"
    )
    return valid.selectExpr(
        "brand",
        "busyness",
        "ln(promo_price / regular_price) AS log_ratio",
        "own.units",
        "own.units + usual.units AS all_units",
        "own.n_lines + usual.n_lines AS n_lines",
    )


def _expected_promo_share(elasticity: Column) -> Column:
    return 1 - 1 / (1 + col("busyness") * exp(elasticity * col("log_ratio")))


def _estimate_prior(estimates: DataFrame) -> tuple[float, float]:
    """Estimate the mean and variance of the true slopes from noisy estimates (DerSimonian and Laird, 1986)."""
    n_estimates, weight_sum, weight_sq_sum, slope_sum, slope_sq_sum = estimates.agg(
        count("*"),
        sum_or_zero("precision"),
        sum_or_zero(col("precision") ** 2),
        sum_or_zero("weighted_slope"),
        sum_or_zero(col("weighted_slope") ** 2 / col("precision")),
    ).first()
    mean = (slope_sum + _DEFAULT_ELASTICITY) / (weight_sum + 1)
    if n_estimates < 2 or weight_sum**2 <= weight_sq_sum:
        return mean, 1.0
    excess_dispersion = slope_sq_sum - slope_sum**2 / weight_sum - (n_estimates - 1)
    return mean, excess_dispersion * weight_sum / (weight_sum**2 - weight_sq_sum)


def propose_prices(
    item_days: DataFrame, trials: DataFrame, max_change: float = MAX_PRICE_CHANGE
) -> DataFrame:
    """Propose a new price for each store and product in ``item_days`` where it raises the shelf's expected profit.

    With constant elasticity e, the optimal price is the marginal cost times e / (1 + e), or unbounded if demand is
    inelastic. That cost covers goods, tax and the margin cannibalised from other products on the shelf, so pricing runs
    in two passes: first at current margins, then at the updated ones. The proposal is the price ending in
    9 cents nearest to the optimum within ``max_change`` of the regular price; ``is_at_limit`` flags an optimum outside
    that range, where demand was not observed. All profits are for a period comparable to the calendar.
    """
    items = stage(
        DemandCurves.fit(trials)
        .attach(_current_prices(item_days))
        .withColumn("price", col("current_price"))
    )
    diversion_ratio = estimate_diversion_ratio(trials)
    for _ in range(2):
        items = stage(
            _with_forgone_margin(items, diversion_ratio).withColumn(
                "price", _constrained_optimal_price(max_change)
            )
        )
    return (
        items.withColumn(
            "is_at_limit",
            F.abs(_unconstrained_optimal_price() / col("current_price") - 1)
            > max_change,
        )
        .selectExpr(
            "*", "units * pow(price / current_price, elasticity) AS expected_units"
        )
        .selectExpr(
            *ITEM_KEY,
            "current_price",
            "price AS proposed_price",
            "is_at_limit",
            "unit_outlay",
            "elasticity",
            "own_weight",
            "units",
            "expected_units",
            "units * (current_price - unit_outlay) AS current_profit",
            "expected_units * (price - unit_outlay) AS expected_profit",
            "(units - expected_units) * forgone_margin AS shelf_mate_profit",
        )
        .filter(f"expected_profit + shelf_mate_profit > current_profit + {HALF_CENT}")
    )


def _current_prices(item_days: DataFrame) -> DataFrame:
    """Return each item's regular ``current_price``, total ``units``, and per-unit cost plus tax as ``unit_outlay``."""
    # Only the last day at each price matters, so aggregate first and sort an item's few prices instead of all its days.
    prices = item_days.repartition(*ITEM_KEY).groupBy(*ITEM_KEY, "shelf", "price")
    last_day = F.max("day").over(Window.partitionBy(*ITEM_KEY))
    return (
        prices.agg(F.max("day").alias("day"), *sum_columns("units", "outlay"))
        .withColumn("is_recent", last_day - col("day") <= _REGULAR_PRICE_DAYS)
        .groupBy(*ITEM_KEY, "shelf")
        .agg(
            expr("max(price) FILTER (WHERE is_recent) AS current_price"),
            *sum_columns("units"),
            expr("sum(outlay) / sum(units) AS unit_outlay"),
        )
    )


def _with_forgone_margin(items: DataFrame, diversion_ratio: float) -> DataFrame:
    """Add ``forgone_margin``: the margin that other products on the shelf lose, at their ``price``, per unit sold."""
    profit = expr("units * (coalesce(price, current_price) - unit_outlay)")
    shelves = items.groupBy("store", "shelf").agg(
        F.sum(profit).alias("all_profit"), F.sum("units").alias("all_units")
    )
    substitute_margin = try_divide(
        col("all_profit") - profit, col("all_units") - col("units")
    )
    forgone = diversion_ratio * greatest(substitute_margin, lit(0))
    return (
        lookup_join(items, shelves, ["store", "shelf"])
        .withColumn("forgone_margin", forgone)
        .drop(*shelves.columns[2:])
    )


def _unconstrained_optimal_price() -> Column:
    optimal_price = "(unit_outlay + forgone_margin) * elasticity / (1 + elasticity)"
    return expr(f"IF(elasticity < -1, {optimal_price}, double('Infinity'))")


def _constrained_optimal_price(max_change: float) -> Column:
    """Return the allowed price nearest to the optimum, or null if no price within ``max_change`` ends in 9 cents."""

    def to_dimes(price: Column) -> Column:
        return 10 * (price + 0.01)

    min_dimes = ceil(to_dimes(col("current_price") * (1 - max_change)))
    max_dimes = floor(to_dimes(col("current_price") * (1 + max_change)))
    optimal_dimes = clamp(
        rint(to_dimes(_unconstrained_optimal_price())), min_dimes, max_dimes
    )
    return when(min_dimes <= max_dimes, (10 * optimal_dimes - 1) / 100)
