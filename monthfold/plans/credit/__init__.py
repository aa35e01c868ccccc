"""Customer credit limits, with updates capped at a multiple of the smallest positive limit."""
