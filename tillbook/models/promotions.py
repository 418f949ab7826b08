"""Estimate the incremental profit of price promotions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.models.trials import estimate_diversion_ratio


def estimate_promotion_effects(trials: DataFrame) -> DataFrame:
    """Aggregate ``build_promotion_trials`` output to one row per promotion, with its ``extra_profit`` across stores.

    ``extra_profit`` is actual profit minus ``baseline_profit`` (seasonally adjusted profit at the regular
    price) and ``diverted_profit`` (profit cannibalised from substitute products on the same shelf).
    ``standard_error`` measures the sampling noise in the estimate.

    Cancelled promotions are estimated the same way and serve as a placebo test. They never ran, so
    their effects should average zero and show how large a real effect must be to be detectable.
    """
    baseline_units = "busyness * usual.units"
    # Adjust for any list price change between the baseline and promotion periods.
    baseline_profit = f"busyness * usual.profit_net + coalesce({baseline_units} * (regular_price - usual_price), 0)"
    # A period without sales has zero observed variance, so use the larger of the two periods' estimates.
    variance = "greatest(own.profit_squares, busyness * usual.profit_squares) + pow(busyness, 2) * usual.profit_squares"
    diverted_profit = f"{estimate_diversion_ratio(trials)}d * (own.units - {baseline_units}) * coalesce(mate_margin, 0)"
    return (
        trials.groupBy(
            "promotion_id", "brand", "first_date", "last_date", "is_cancelled"
        )
        .agg(
            expr("count(*) AS n_stores"),
            expr(
                "100 * avg(1 - try_divide(promo_price, regular_price)) AS discount_pct"
            ),
            expr("bigint(sum(own.units)) AS units"),
            expr(f"sum({baseline_units}) AS baseline_units"),
            expr("sum(own.profit_net) AS profit_net"),
            expr(f"sum({baseline_profit}) AS baseline_profit"),
            expr(f"sum({diverted_profit}) AS diverted_profit"),
            expr(f"sqrt(sum({variance})) AS standard_error"),
        )
        .selectExpr(
            "*", "profit_net - baseline_profit - diverted_profit AS extra_profit"
        )
    )
