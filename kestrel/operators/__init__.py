"""Reusable table operators: ordering, percentiles, profiling, cleaning, pivots, sketches."""
