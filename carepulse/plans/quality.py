"""Data-quality report of the constraints the source schema declares.

Per table there are two plans. Duplicates: rows are counted by key, and only rows whose key occurs more
than once are compared in full (both counts are map-side combined, so a hot key is spread over many tasks). References
and ranges: one scan of the table left-joins the distinct key set of every parent it references (the
planner broadcasts small parents and shuffles large ones) and counts misses and out-of-range values in
one aggregate. Each table therefore scans once per plan, however many rules it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.sources.schemas import FEEDS, KEYS
from carepulse.sources.tables import Tables, tables_of

#: (child table, child column, parent table, parent column) of every declared reference.
REFERENCES = (
    ("admissions", "patient_id", "patients", "patient_id"),
    ("admissions", "branch_id", "hospital_branches", "branch_id"),
    ("admissions", "department_id", "departments", "department_id"),
    ("departments", "branch_id", "hospital_branches", "branch_id"),
    ("doctors", "department_id", "departments", "department_id"),
    ("discharges", "admission_id", "admissions", "admission_id"),
    ("procedures", "admission_id", "admissions", "admission_id"),
    ("procedures", "doctor_id", "doctors", "doctor_id"),
    ("procedures", "procedure_code", "procedure_codes", "procedure_code"),
    ("billing", "admission_id", "admissions", "admission_id"),
    ("doctor_schedules", "doctor_id", "doctors", "doctor_id"),
    ("resource_allocation", "branch_id", "hospital_branches", "branch_id"),
    ("resource_allocation", "department_id", "departments", "department_id"),
)


def _rows(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    """One (table_name, rule, violations) row per rule from a one-row frame of counts named by rule."""
    entries = [F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("violations")) for r in rules]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table).alias("table_name"), "e.rule", "e.violations"
    )


def duplicate_rules(name: str, table: DataFrame) -> DataFrame:
    """duplicate_key = rows - distinct key values; duplicate_row = rows - distinct whole rows."""
    key = KEYS[name]
    per_key = table.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("rows"))
    keys = per_key.agg((F.sum("rows") - F.count("_key")).alias("duplicate_key"))
    repeated = table.join(per_key.filter("rows > 1"), F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    copies = repeated.groupBy(*table.columns).agg(F.count("*").alias("copies"))
    rows = copies.agg((F.sum("copies") - F.count("*")).alias("duplicate_row"))
    return _rows(name, keys, ["duplicate_key"]).unionByName(_rows(name, rows, ["duplicate_row"]))


def reference_rules(name: str, t: Tables) -> DataFrame | None:
    """Orphan references, hour range and repeated admissions of one table, from one scan."""
    refs = [(c, p, pk) for child, c, p, pk in REFERENCES if child == name]
    if not refs and name not in ("discharges", "resource_allocation"):
        return None
    table = t.table(name)
    counts = {}
    for column, parent, parent_key in refs:
        found = f"_found_{column}"
        keys = t.table(parent).select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull()).distinct()
        table = table.join(keys.withColumn(found, F.lit(True)), column, "left")
        counts[f"orphan_{column}"] = F.count_if(F.col(column).isNotNull() & F.col(found).isNull())
    if name == "resource_allocation":
        counts["hour_range"] = F.count_if(~F.col("record_hour").between(0, 23))
    if name == "discharges":
        counts["duplicate_admission"] = F.count("*") - F.count_distinct("admission_id")
    summary = table.agg(*[c.alias(r) for r, c in counts.items()])
    return _rows(name, summary, list(counts))


def integrity_rules(t: Tables) -> list[DataFrame]:
    rules = []
    for name in FEEDS:
        rules.append(duplicate_rules(name, t.table(name)))
        refs = reference_rules(name, t)
        if refs is not None:
            rules.append(refs)
    return rules


def integrity_report(spark: SparkSession, source) -> DataFrame:
    """One row per (table, rule) with its violation count, zero included."""
    return reduce(DataFrame.unionByName, integrity_rules(tables_of(spark, source)))


def integrity_report_sql() -> str:
    """DuckDB statement of the same report."""
    parts = []
    for name in FEEDS:
        key = KEYS[name]
        parts.append(f"SELECT '{name}' AS table_name, 'duplicate_key' AS rule, count(*) - count(DISTINCT {key}) AS violations FROM {name}")
        parts.append(f"SELECT '{name}', 'duplicate_row', (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))")
    parts.append("SELECT 'discharges', 'duplicate_admission', count(*) - count(DISTINCT admission_id) FROM discharges")
    for child, column, parent, parent_key in REFERENCES:
        parts.append(
            f"SELECT '{child}', 'orphan_{column}', count(*) FROM {child} c WHERE c.{column} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{column})"
        )
    parts.append("SELECT 'resource_allocation', 'hour_range', count(*) FILTER (WHERE record_hour NOT BETWEEN 0 AND 23) FROM resource_allocation")
    return "\nUNION ALL\n".join(parts)


INTEGRITY_REPORT_SQL = integrity_report_sql()
