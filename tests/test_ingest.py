"""Ingest of the raw feeds: counts, quarantine, written tables, rerun and schema check."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from carepulse.sources.ingest import FeedSchemaError, ingest_raw_feeds
from carepulse.sources.schemas import FEEDS, REQUIRED


def expected_counts(duck, name):
    invalid = " OR ".join(f"{c} IS NULL" for c in REQUIRED[name])
    if name == "resource_allocation":
        invalid += " OR record_hour NOT BETWEEN 0 AND 23"
    read, bad = duck.sql(f"SELECT count(*), count(*) FILTER (WHERE {invalid}) FROM {name}").fetchall()[0]
    distinct = duck.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE NOT ({invalid}))").fetchall()[0][0]
    return read, bad, read - bad - distinct, distinct


def test_ingest_counts_and_tables(spark, odd_dir, duck_odd):
    out = tempfile.mkdtemp(prefix="ingest-")
    rows = {r.table_name: r for r in ingest_raw_feeds(spark, odd_dir, out_dir=out).collect()}
    assert set(rows) == set(FEEDS)
    for name in FEEDS:
        r = rows[name]
        assert (r.rows_read, r.rows_quarantined, r.rows_repeated, r.rows_written) == expected_counts(duck_odd, name), name
        written = spark.read.parquet(f"{out}/tables/{name}")
        assert written.count() == written.distinct().count() == r.rows_written
    assert rows["procedures"].rows_repeated > 0
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == sum(r.rows_quarantined for r in rows.values())
    again = {r.table_name: r.rows_written for r in ingest_raw_feeds(spark, odd_dir, out_dir=out).collect()}
    assert again == {n: rows[n].rows_written for n in FEEDS}
    assert spark.read.parquet(f"{out}/tables/admissions").count() == rows["admissions"].rows_written


def test_schema_mismatch_fails_the_run(spark, odd_dir):
    feeds = tempfile.mkdtemp(prefix="feeds-")
    for name in FEEDS:
        df = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        if name == "billing":  # made up for the test: money sent as text
            df = df.withColumn("total_amount", F.col("total_amount").cast("string"))
        df.write.parquet(f"{feeds}/{name}.parquet")
    out = tempfile.mkdtemp(prefix="ingest-bad-")
    with pytest.raises(FeedSchemaError):
        ingest_raw_feeds(spark, feeds, out_dir=out)


def test_defaults_and_load_guard(spark, odd_dir):
    import datetime as dt

    from carepulse.sources.loads import load_if_empty, with_defaults
    from carepulse.sources.tables import Tables

    bills = Tables(spark, odd_dir).billing
    load_time = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    filled = with_defaults("billing", bills.withColumn("created_at", F.lit(None).cast("timestamp")), load_time)
    assert filled.filter(F.col("currency").isNull() | F.col("insurance_amount").isNull() | F.col("created_at").isNull()).count() == 0
    assert filled.filter(F.col("currency") == "inr").count() == bills.filter(F.col("currency") == "inr").count()
    target = tempfile.mkdtemp(prefix="guard-") + "/billing"
    assert load_if_empty(spark, target, bills) is True
    assert load_if_empty(spark, target, bills) is False
    assert spark.read.parquet(target).count() == bills.count()
