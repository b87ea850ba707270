"""Moving averages, next-day estimates and demand forecasts of admissions and bed use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import AS_OF, as_date, pct, require_within, round2, ts_lit, utc_date, where_in
from carepulse.operators.trend import days_since, horizon_dates, linear_fit
from carepulse.plans.trends import census_with_branch_pct
from carepulse.sources.tables import Tables, tables_of

#: Day zero of the trend's time axis (the first day of the feeds).
TREND_ORIGIN = dt.date(2025, 1, 1)


def admission_moving_average(
    spark: SparkSession, source, branch_ids=None, days: int = 90, window_days: int = 7, as_of=AS_OF
) -> DataFrame:
    """Daily admissions since ``as_of - days`` with a trailing ``window_days``-row moving average.

    The window runs over the daily aggregate (one row per calendar day), so its single ordered partition
    is bounded by the number of days, not by the number of admissions. ``days`` lies in 7..365.
    """
    require_within(7, 365, days=days)
    t = tables_of(spark, source)
    admissions = where_in(t.admissions, "branch_id", branch_ids).filter(
        F.col("admission_at") >= ts_lit(as_date(as_of) - dt.timedelta(days=days))
    )
    daily = admissions.groupBy(utc_date("admission_at").alias("dt")).agg(F.count("*").alias("admissions"))
    trailing = Window.orderBy("dt").rowsBetween(-(window_days - 1), 0)
    return daily.select("dt", "admissions", round2(F.avg("admissions").over(trailing)).alias("moving_avg_7d"))


ADMISSION_MOVING_AVERAGE_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', admission_at) AS DATE) AS dt, count(*) AS admissions FROM admissions
           WHERE admission_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' GROUP BY 1)
SELECT dt, admissions, round(avg(admissions) OVER (ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2) AS moving_avg_7d
FROM d"""


def daily_branch_occupancy(t: Tables, since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """Per (branch, record_date): mean of 100 * beds_occupied / branch bed_count (nulls skipped)."""
    census = census_with_branch_pct(t)
    if since is not None:
        census = census.filter(F.col("record_date") >= F.lit(since))
    if until is not None:
        census = census.filter(F.col("record_date") <= F.lit(until))
    return census.groupBy("branch_id", "branch_name", "record_date").agg(F.avg("bed_pct").alias("daily"))


def with_moving_average(daily: DataFrame, threshold: float, *extra: str) -> DataFrame:
    """Daily branch occupancy, rounded, with its 7-row average and threshold flag; ``extra`` columns are kept."""
    trailing = Window.partitionBy("branch_id").orderBy("record_date").rowsBetween(-6, 0)
    return daily.select(
        "branch_id", "branch_name", "record_date",
        F.coalesce(round2("daily"), F.lit(0.0)).alias("occupancy_pct"),
        F.coalesce(round2(F.avg("daily").over(trailing)), F.lit(0.0)).alias("moving_avg_7d"),
        F.coalesce(F.col("daily") >= threshold, F.lit(False)).alias("above_threshold"),
        *extra,
    )


def occupancy_moving_rows(t: Tables, branch_id=None, days_lookback: int = 14, threshold: float = 85, as_of=AS_OF):
    daily = daily_branch_occupancy(t, since=as_date(as_of) - dt.timedelta(days=days_lookback))
    if branch_id is not None:
        daily = daily.filter(F.col("branch_id") == int(branch_id))
    return with_moving_average(daily, threshold)


def occupancy_moving_average(
    spark: SparkSession, source, branch_id=None, days_lookback: int = 14, threshold: float = 85, as_of=AS_OF
) -> DataFrame:
    """Daily mean bed occupancy per branch with a 7-row moving average and a threshold flag, over the last 7..90 days."""
    require_within(7, 90, days_lookback=days_lookback)
    return occupancy_moving_rows(tables_of(spark, source), branch_id, days_lookback, threshold, as_of)


OCCUPANCY_MOVING_AVERAGE_SQL = """
WITH d AS (SELECT r.branch_id, b.name AS branch_name, r.record_date,
                  avg(CAST(r.beds_occupied AS DOUBLE) * 100 / NULLIF(b.bed_count, 0)) AS daily
           FROM resource_allocation r JOIN hospital_branches b USING (branch_id)
           WHERE r.record_date >= DATE '2026-06-16' GROUP BY 1, 2, 3)
SELECT branch_id, branch_name, record_date, COALESCE(round(daily, 2), 0) AS occupancy_pct,
       COALESCE(round(avg(daily) OVER (PARTITION BY branch_id ORDER BY record_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2), 0)
         AS moving_avg_7d,
       COALESCE(daily >= 85, false) AS above_threshold
FROM d"""


def next_day_occupancy_estimate(spark: SparkSession, source, days_lookback: int = 14, as_of=AS_OF) -> DataFrame:
    """Per branch: the latest 7-day moving average of occupancy as the estimate for the following day."""
    rows = occupancy_moving_rows(tables_of(spark, source), None, days_lookback, 85, as_of)
    latest = rows.groupBy("branch_id", "branch_name").agg(
        F.max("record_date").alias("last_record_date"),
        F.max_by("moving_avg_7d", "record_date").alias("next_day_occupancy_pct"),
    )
    return latest.select(
        "branch_id", "branch_name", "last_record_date", F.date_add("last_record_date", 1).alias("estimate_date"),
        "next_day_occupancy_pct",
    )


NEXT_DAY_OCCUPANCY_ESTIMATE_SQL = f"""
WITH m AS ({OCCUPANCY_MOVING_AVERAGE_SQL})
SELECT branch_id, branch_name, max(record_date) AS last_record_date, max(record_date) + 1 AS estimate_date,
       arg_max(moving_avg_7d, record_date) AS next_day_occupancy_pct
FROM m GROUP BY 1, 2"""


def bed_demand_forecast(
    spark: SparkSession, source, horizon: int = 7, min_days: int = 14, as_of=AS_OF
) -> DataFrame:
    """Per branch: a least-squares linear trend of daily occupancy, projected ``horizon`` days ahead."""
    t = tables_of(spark, source)
    day = as_date(as_of)
    daily = daily_branch_occupancy(t, until=day).filter(F.col("daily").isNotNull())
    fits = linear_fit(daily.withColumn("t", days_since("record_date", TREND_ORIGIN)), ["branch_id"], "t", "daily", min_days)
    forecast = fits.select("branch_id", "intercept", "slope", "points", horizon_dates(day, horizon).alias("forecast_date"))
    return forecast.select(
        "branch_id", "forecast_date",
        (F.col("intercept") + F.col("slope") * days_since("forecast_date", TREND_ORIGIN)).alias("predicted_occupancy_pct"),
        F.col("points").alias("training_days"),
    )


BED_DEMAND_FORECAST_SQL = """
WITH d AS (SELECT r.branch_id, r.record_date, avg(CAST(r.beds_occupied AS DOUBLE) * 100 / NULLIF(b.bed_count, 0)) AS y
           FROM resource_allocation r JOIN hospital_branches b USING (branch_id)
           WHERE r.record_date <= DATE '2026-06-30' GROUP BY 1, 2),
f AS (SELECT branch_id, regr_intercept(y, CAST(record_date - DATE '2025-01-01' AS DOUBLE)) AS a,
             regr_slope(y, CAST(record_date - DATE '2025-01-01' AS DOUBLE)) AS b, count(*) AS n
      FROM d WHERE y IS NOT NULL GROUP BY 1 HAVING count(*) >= 14),
h AS (SELECT CAST(unnest(generate_series(DATE '2026-07-01', DATE '2026-07-07', INTERVAL 1 DAY)) AS DATE) AS forecast_date)
SELECT f.branch_id, h.forecast_date, a + b * CAST(h.forecast_date - DATE '2025-01-01' AS DOUBLE) AS predicted_occupancy_pct,
       n AS training_days
FROM f, h"""


def icu_demand_forecast(
    spark: SparkSession, source, horizon: int = 14, training_days: int | None = None, min_days: int = 7, as_of=AS_OF
) -> DataFrame:
    """ICU bed and ventilator demand per branch for the next ``horizon`` days.

    Demand is the daily mean of the whole-branch hourly readings (department_id null) of ICU beds and
    ventilators in use. Over the days up to ``as_of`` (the last ``training_days`` when given; all history
    by default, since reporting is sparse early on), each branch with ``min_days`` reported days gets a
    least-squares trend plus a day-of-week offset (the mean residual of that weekday); forecasts are
    floored at zero and compared with the branch's ICU beds and ventilators.
    """
    t = tables_of(spark, source)
    day = as_date(as_of)
    census = t.resource_allocation.filter(F.col("department_id").isNull() & (F.col("record_date") <= F.lit(day)))
    if training_days is not None:
        census = census.filter(F.col("record_date") > F.lit(day - dt.timedelta(days=training_days)))
    daily = census.groupBy("branch_id", "record_date").agg(
        F.avg("icu_occupied").alias("icu"), F.avg("ventilators_used").alias("vent")
    ).withColumn("t", days_since("record_date", TREND_ORIGIN)).withColumn("dow", F.dayofweek("record_date"))
    icu_fit = linear_fit(daily, ["branch_id"], "t", "icu", min_days).select(
        "branch_id", F.col("intercept").alias("icu_a"), F.col("slope").alias("icu_b"), F.col("points").alias("training_days")
    )
    vent_fit = linear_fit(daily, ["branch_id"], "t", "vent", min_days).select(
        "branch_id", F.col("intercept").alias("vent_a"), F.col("slope").alias("vent_b")
    )
    fits = icu_fit.join(vent_fit, "branch_id")
    seasonal = (
        daily.join(fits, "branch_id")
        .groupBy("branch_id", "dow")
        .agg(
            F.avg(F.col("icu") - (F.col("icu_a") + F.col("icu_b") * F.col("t"))).alias("icu_dow"),
            F.avg(F.col("vent") - (F.col("vent_a") + F.col("vent_b") * F.col("t"))).alias("vent_dow"),
        )
    )
    branches = t.hospital_branches.select("branch_id", "icu_beds", "ventilator_count")
    grid = (
        fits.select("*", horizon_dates(day, horizon).alias("forecast_date"))
        .withColumn("t", days_since("forecast_date", TREND_ORIGIN))
        .withColumn("dow", F.dayofweek("forecast_date"))
        .join(seasonal, ["branch_id", "dow"], "left")
        .join(branches, "branch_id")
    )
    icu = F.greatest(F.lit(0.0), F.col("icu_a") + F.col("icu_b") * F.col("t") + F.coalesce("icu_dow", F.lit(0.0)))
    vent = F.greatest(F.lit(0.0), F.col("vent_a") + F.col("vent_b") * F.col("t") + F.coalesce("vent_dow", F.lit(0.0)))
    return grid.select(
        "branch_id", "forecast_date", icu.alias("predicted_icu_occupied"), "icu_beds",
        pct(icu, "icu_beds").alias("predicted_icu_pct"), vent.alias("predicted_ventilators_used"), "ventilator_count",
        pct(vent, "ventilator_count").alias("predicted_ventilator_pct"),
        (
            ((F.col("icu_beds") > 0) & (icu >= F.col("icu_beds")))
            | ((F.col("ventilator_count") > 0) & (vent >= F.col("ventilator_count")))
        ).alias("shortage_risk"), "training_days",
    )
