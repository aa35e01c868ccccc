"""Job calculations exposed as named functions for use in SQL queries."""
