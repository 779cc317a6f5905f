"""Analytics jobs: each reads the raw tables and returns a DataFrame."""
