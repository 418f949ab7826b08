"""Shared column expressions for text cleaning, CSV parsing, the calendar and measures."""
