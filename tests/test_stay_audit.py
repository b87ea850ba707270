"""Audit rows of the stay load: right after a stop at any write, and for feeds without folders by day."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from carepulse.sources.schemas import SCHEMAS
from carepulse.streaming import tables
from carepulse.streaming.stays import run_stay_load
from tests.test_streaming_units import T0, adm, dis, land

DAY = T0.date()


def audit(spark, root):
    rows = spark.read.parquet(f"{root}/stays/audit").collect()
    return sorted((r.micro_batch, r.batch_date, r.rows_read, r.rows_applied) for r in rows)


@pytest.mark.parametrize("step", [1, 2, 3, 5])
def test_rows_applied_survive_a_stop(spark, monkeypatch, step):
    root = tempfile.mkdtemp(prefix="audit-stop-")
    a_land, d_land = f"{root}/admissions", f"{root}/discharges"
    land(spark, a_land, "admissions", [adm(1, 7, T0), adm(2, 8, T0), adm(2, 8, T0)], DAY)
    land(spark, d_land, "discharges", [dis(1, 1, T0, T0), dis(2, 1, T0, T0)], DAY)
    run = lambda: run_stay_load(spark, a_land, d_land, f"{root}/stays", f"{root}/ckpt")
    written, steps = tables._overwrite, iter(range(1, 100))

    def stopping(*args):
        if next(steps) == step:
            raise OSError("stopped for the test")
        written(*args)

    monkeypatch.setattr(tables, "_overwrite", stopping)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(tables, "_overwrite", written)
    assert run().count() == 2
    assert audit(spark, root) == [(0, DAY, 5, 3)]


def test_feeds_without_day_folders_keep_all_audit_rows(spark):
    root = tempfile.mkdtemp(prefix="audit-flat-")
    later = T0 + dt.timedelta(days=1)
    for rows, discharges in (([adm(1, 7, T0)], []), ([adm(1, 7, T0), adm(2, 8, later)], [dis(1, 1, later, later)])):
        for name, given in (("admissions", rows), ("discharges", discharges)):
            fields = SCHEMAS[name].fieldNames()
            spark.createDataFrame([tuple(r.get(f) for f in fields) for r in given], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        run_stay_load(spark, f"{root}/admissions", f"{root}/discharges", f"{root}/stays", f"{root}/ckpt")
    assert audit(spark, root) == [(0, DAY, 1, 1), (1, DAY, 1, 0), (1, later.date(), 2, 2)]
