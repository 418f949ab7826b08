"""Purchasing analytics: invoices, freight, payables and vendors."""
