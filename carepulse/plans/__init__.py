"""The queries: KPI views, summaries, trends, alerts, dashboard datasets, derivations and report jobs.

Each public query is a function ``(spark, source, **parameters) -> DataFrame``. Module-level ``*_SQL``
constants state the same results as DuckDB SQL over the raw feeds; the tests compare both.
"""
