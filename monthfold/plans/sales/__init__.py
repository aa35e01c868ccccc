"""Sales: per-order seller commissions and order reports."""
