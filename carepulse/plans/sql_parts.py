"""SQL fragments (DuckDB dialect) shared by the statements that state each query's result for the tests."""

#: Current discharge per admission and the stays built on it, with length of stay in days.
STAYS_CTE = """
cur_dis AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC, discharge_id DESC) AS rn
    FROM discharges WHERE admission_id IS NOT NULL) WHERE rn = 1),
stays AS (
  SELECT a.admission_id, a.patient_id, a.branch_id, a.department_id, a.admission_type, a.admission_at,
         c.discharge_id, c.discharge_at, c.outcome_code,
         (epoch_us(c.discharge_at) - epoch_us(a.admission_at)) / 86400000000.0 AS los
  FROM admissions a JOIN cur_dis c ON c.admission_id = a.admission_id)
"""

#: Thirty-day readmission pairs: each stay with the same patient's next admission after discharge.
READMISSIONS_CTE = STAYS_CTE + """,
nxt AS (
  SELECT s.admission_id AS previous_admission_id, s.patient_id, s.discharge_at,
         arg_min(a.admission_id, (epoch_us(a.admission_at), a.admission_id)) AS new_admission_id,
         min(a.admission_at) AS next_at
  FROM stays s JOIN admissions a
    ON a.patient_id = s.patient_id AND a.admission_at > s.discharge_at AND a.admission_id <> s.admission_id
  GROUP BY 1, 2, 3),
readm AS (
  SELECT previous_admission_id, new_admission_id, patient_id,
         CAST(floor((epoch_us(next_at) - epoch_us(discharge_at)) / 86400000000.0) AS INTEGER) AS days_since_discharge
  FROM nxt
  WHERE floor((epoch_us(next_at) - epoch_us(discharge_at)) / 86400000000.0) BETWEEN 1 AND 30)
"""


def utc_date(column: str) -> str:
    return f"CAST(timezone('UTC', {column}) AS DATE)"


def month_of(column: str) -> str:
    return f"CAST(date_trunc('month', timezone('UTC', {column})) AS DATE)"
