"""Models fitted with Spark: forecasting, imputation, store comparisons and pricing."""
