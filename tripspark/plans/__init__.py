"""Runnable jobs: each function takes a session and the folder holding the
travel tables (``<folder>/<table>.parquet``) and returns a DataFrame."""
