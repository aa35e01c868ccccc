"""Marina pipelines: monthly member summaries, table loads, and meter reading reports."""
