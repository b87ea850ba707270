"""Database reads: each table gets its own split, checked on the calls that reach Spark's reader."""

from __future__ import annotations

from types import SimpleNamespace

from carepulse.sources import tables


def test_each_table_has_its_own_split(monkeypatch):
    calls = {}
    reader = SimpleNamespace(jdbc=lambda url, name, **options: calls.setdefault(name, options))
    monkeypatch.setattr(tables, "ensure_utc", lambda spark: None)
    tables.jdbc_tables(
        SimpleNamespace(read=reader), "jdbc:postgresql://db/hospital", {"user": "reader"}, ["admissions", "billing", "outcomes"],
        {"admissions": ("admission_id", 1, 9_000_000, 64), "billing": ("billing_id", 1, 5_000, 8)},
    )
    assert (calls["admissions"]["column"], calls["admissions"]["numPartitions"]) == ("admission_id", 64)
    assert (calls["billing"]["column"], calls["billing"]["upperBound"]) == ("billing_id", 5_000)
    assert "column" not in calls["outcomes"]
    assert calls["outcomes"]["properties"]["customSchema"].startswith("outcome_id ")
