"""Inventory movements, valuation, transfers and replenishment."""
