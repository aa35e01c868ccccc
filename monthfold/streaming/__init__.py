"""Structured Streaming jobs for the business rules triggered by new rows.

Each job takes a streaming DataFrame and a store, and returns the running query. It applies the
same calculations as its batch counterpart. No job uses a watermark, because late data still
affects the amounts owed. Restart a job to pick up changes to static tables, such as rates.
"""
