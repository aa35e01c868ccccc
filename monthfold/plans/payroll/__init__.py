"""Payroll: monthly gross pay under two rule versions, pay ratings and reports."""
