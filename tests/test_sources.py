"""The feed loader: declared schemas, replaced feeds and derived tables."""

from __future__ import annotations

import pytest

from carepulse.sources.schemas import FEEDS, KEYS, REQUIRED, SCHEMAS
from carepulse.sources.tables import Tables, tables_of


def test_every_feed_reads_with_its_declared_schema(spark, sf_dir):
    t = Tables(spark, sf_dir)
    for name in FEEDS:
        df = t.table(name)
        assert [f.name for f in df.schema.fields] == SCHEMAS[name].fieldNames()
        assert KEYS[name] == SCHEMAS[name].fieldNames()[0]
        assert set(REQUIRED[name]) <= set(SCHEMAS[name].fieldNames())
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_frames_replace_feeds_and_carry_derived_tables(spark, sf_dir):
    t = Tables(spark, sf_dir)
    small = t.admissions.limit(3)
    replaced = t.with_frames(admissions=small, readmissions=small)
    assert replaced.admissions.count() == 3 and replaced.has("readmissions") and not t.has("readmissions")
    assert tables_of(spark, replaced) is replaced
    with pytest.raises(KeyError):
        Tables(spark).table("admissions")
    with pytest.raises(KeyError):
        t.table("no_such_feed")
