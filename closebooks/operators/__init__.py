"""Reusable relational steps: scope, accounts, calendars, rates, data quality."""
