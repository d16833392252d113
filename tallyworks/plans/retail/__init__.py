"""Retail analytics: the sales report, the month-end product report, transaction summaries and basket analysis."""
