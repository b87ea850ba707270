"""Readmission risk: ranking quality on later stays, and no use of what came after."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carepulse.plans.readmissions import readmission_pairs
from carepulse.plans.risk import readmission_risk
from carepulse.sources.tables import Tables
from tests.conftest import data_root


def test_readmitted_stays_rank_higher(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.1")
    scored = readmission_risk(spark, folder, out_dir=str(tmp_path)).filter("discharge_at < '2026-05-31'")
    pairs = readmission_pairs(Tables(spark, folder)).select(F.col("previous_admission_id").alias("admission_id"), F.lit(1).alias("hit"))
    rows = scored.join(pairs, "admission_id", "left").toPandas()
    ranks, hit = rows.risk.rank(), rows.hit.notna()
    wins = ranks[hit].sum() - hit.sum() * (hit.sum() + 1) / 2
    assert len(rows) >= 5000 and rows.risk.between(0, 1).all()
    assert wins / (hit.sum() * (~hit).sum()) >= 0.55
    assert (tmp_path / "model.csv").is_dir()


def test_later_events_change_no_score(spark, sf_dir):
    t = Tables(spark, sf_dir)
    until = "2026-04-30"
    cut = t.with_frames(admissions=t.admissions.filter(f"admission_at < '{until}'"))
    early = f"discharge_at < '{until}'"
    full = {r.admission_id: r.risk for r in readmission_risk(spark, t).filter(early).collect()}
    known = {r.admission_id: r.risk for r in readmission_risk(spark, cut).filter(early).collect()}
    assert known and all(full[k] == v for k, v in known.items())


def test_without_earlier_stays_the_risk_is_zero(spark, sf_dir):
    t = Tables(spark, sf_dir)
    late = t.with_frames(admissions=t.admissions.filter("admission_at >= '2026-04-01'"))
    assert {r.risk for r in readmission_risk(spark, late).select("risk").distinct().collect()} == {0.0}
