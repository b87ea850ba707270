"""Physical-plan properties that keep the queries efficient on large inputs."""

from __future__ import annotations

from carepulse.operators.stays import stays
from carepulse.plans import summary, trends


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_window_filters_reach_the_parquet_scan(spark, sf_dir, capsys):
    text = plan_text(trends.peak_hours(spark, sf_dir), capsys)
    assert "PushedFilters: [IsNotNull(admission_at), GreaterThanOrEqual(admission_at," in text
    assert "LessThan(admission_at," in text
    assert "ReadSchema: struct<admission_at:timestamp>" in text


def test_kpi_summary_has_no_cartesian_join(spark, sf_dir, capsys):
    text = plan_text(summary.kpi_summary(spark, sf_dir), capsys)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PushedFilters: [IsNotNull(slot_date), GreaterThanOrEqual(slot_date,2026-04-01)" in text
