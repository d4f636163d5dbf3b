"""tidemark: change-data-capture analytics on Spark DataFrames.

Generic operators (current state, validity-interval history, field-level
change logs, as-of lookups, data-quality checks, incremental maintenance)
live in ``tidemark.operators``; the expense-claims model built from them
lives in ``tidemark.plans``.
"""
