"""Profitability warehouse, reports and audits for a retail chain, on Apache Spark."""

__version__ = "0.1.0"
