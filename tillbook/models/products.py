"""Impute missing unit costs and tax classes in the product catalog.

A product's own label is always excluded from its prediction. Predictions for labelled products therefore
measure model accuracy, and a mismatch flags a catalog entry for review.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    ln,
    regexp_extract_all,
    when,
)

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.functions.measures import all_not_null, sum_columns
from tillbook.functions.text import normalize_or_null
from tillbook.models.effects import AdditiveModel, Factor
from tillbook.operators.joins import lookup_join
from tillbook.plans.costing import UnitCosts
from tillbook.plans.silver import costed_totals
from tillbook.sinks.scratch import stage

SPIRITS, WINE = 1, 2

_FOLDS = 5

# Fallback ratio of cost to selling price when there is no training data.
_DEFAULT_COST_RATIO = 0.67

# Additive smoothing: the pseudo-count added to each term, split between the classes by their priors.
_SMOOTHING = 0.5


def predict_costs(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Predict a unit cost for every sold product, for estimating the profit on uncosted sales.

    Models the log cost-to-price ratio on the product's most frequent combination of tax class and
    vendor. Predictions are out-of-fold: each fold is predicted from the other folds only.
    """
    variants = (
        sales.filter("brand IS NOT NULL AND sales_price > 0")
        .groupBy("brand", "classification", "vendor_no")
        .agg(count("*").alias("lines"), F.sum("sales_price").alias("prices"))
    )
    known_costs = (
        catalog.filter("purchase_price > 0")
        .groupBy("brand")
        .agg(avg("purchase_price").alias("known_cost"))
    )
    products = stage(
        variants.groupBy("brand")
        .agg(
            expr("sum(prices) / sum(lines) AS mean_price"),
            expr("max(struct(lines, classification, vendor_no)) AS usual"),
        )
        .join(known_costs, "brand", "left")
        .selectExpr(
            "brand",
            "mean_price",
            "known_cost",
            "usual.*",
            f"pmod(hash(brand), {_FOLDS}) AS fold",
        )
    )
    # Clip the target so that a single mistyped cost cannot distort the vendor effect.
    training_df = products.filter("known_cost IS NOT NULL").selectExpr(
        "classification",
        "vendor_no",
        f"greatest(least(ln(known_cost / mean_price / {_DEFAULT_COST_RATIO}), 2), -2) AS target",
        "1 AS weight",
        f"explode(array_remove(sequence(0, {_FOLDS - 1}), fold)) AS fold",
    )
    factors = [
        Factor(("fold",)),
        Factor(("fold", "classification"), 1),
        Factor(("fold", "vendor_no"), 0.5),
    ]
    cost_sql = f"mean_price * {_DEFAULT_COST_RATIO} * exp(prediction) AS predicted_cost"
    return (
        AdditiveModel(training_df, factors)
        .predict(products)
        .selectExpr("brand", "mean_price", "known_cost", cost_sql)
    )


def estimate_uncosted_profit(
    sales: DataFrame,
    costs: UnitCosts,
    predicted_costs: DataFrame,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Estimate per-product profit on sales excluded from reports only for a missing cost, using ``predict_costs`` output.

    Lines must have a quantity and a net revenue. The estimate is null for products without a prediction.
    """
    return (
        costed_totals(sales.filter(calendar.covers("sales_date")), costs)
        .filter(all_not_null("sales_quantity", "revenue_net"))
        .filter("is_cost_missing AND NOT is_anomalous_zero_price")
        .groupBy("brand")
        .agg(
            *sum_columns("n_lines"),
            F.sum("sales_quantity").alias("units_sold"),
            *sum_columns("revenue_net"),
        )
        .join(predicted_costs.select("brand", "predicted_cost"), "brand", "left")
        .selectExpr(
            "*", "revenue_net - units_sold * predicted_cost AS estimated_profit"
        )
    )


def predict_classes(catalog: DataFrame) -> DataFrame:
    """Classify each catalog product as spirits or wine using naive Bayes on its description tokens and size.

    ``known_class`` is null unless the product's listings agree on one of the two classes. Predictions are
    leave-one-out: each product's own contribution is subtracted from the model's counts.
    """
    has_consistent_class = f"min(classification) = max(classification) AND min(classification) IN ({SPIRITS}, {WINE})"
    products = stage(
        catalog.filter("brand IS NOT NULL")
        .groupBy("brand")
        .agg(
            expr(
                f"IF({has_consistent_class}, min(classification), NULL) AS known_class"
            )
        )
        .selectExpr(
            "*",
            f"int(known_class <=> {SPIRITS}) AS is_spirit",
            f"int(known_class <=> {WINE}) AS is_wine",
        )
    )
    product_terms = stage(
        lookup_join(
            _extract_terms(catalog), products, "brand", "inner", keys_from=catalog
        )
    )
    term_counts = product_terms.groupBy("term").agg(
        F.sum("is_spirit").alias("spirits"), F.sum("is_wine").alias("wines")
    )

    n_labelled, n_wines = products.selectExpr(
        "count(known_class)", "count_if(is_wine = 1)"
    ).first()
    wine_prior = (n_wines - col("is_wine") + 1) / (
        n_labelled - col("is_wine") - col("is_spirit") + 2
    )
    prior_log_odds = ln(wine_prior / (1 - wine_prior))
    smoothed_wine_count = col("wines") - col("is_wine") + _SMOOTHING * wine_prior
    smoothed_spirit_count = (
        col("spirits") - col("is_spirit") + _SMOOTHING * (1 - wine_prior)
    )
    log_likelihood_ratios = (
        lookup_join(product_terms, term_counts, "term")
        .groupBy("brand")
        .agg(
            F.sum(
                ln(smoothed_wine_count / smoothed_spirit_count) - prior_log_odds
            ).alias("evidence")
        )
    )
    log_odds = F.round(prior_log_odds + coalesce("evidence", lit(0)), 9)
    prediction = when(log_odds > 0, WINE).otherwise(SPIRITS).cast("tinyint")
    return products.join(log_likelihood_ratios, "brand", "left").select(
        "brand", "known_class", prediction.alias("predicted_class")
    )


def _extract_terms(catalog: DataFrame) -> DataFrame:
    """Return distinct ``brand`` and ``term`` pairs, where a term is a description token or a size."""
    tokens = regexp_extract_all(
        normalize_or_null("description"), lit(r"[\p{L}\p{N}]+"), 0
    )
    terms = array_append(
        coalesce(tokens, array()), concat(lit("size "), normalize_or_null("size"))
    )
    return (
        catalog.select("brand", explode(terms).alias("term"))
        .filter("term IS NOT NULL")
        .distinct()
    )
