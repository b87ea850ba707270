"""Declared schemas of the twelve raw hospital feeds.

Times are UTC instants, money is ``decimal(12,2)`` rupees, ids are integers. Schedule slot times are
``'HH:MM:SS'`` strings. The schemas are fixed, never inferred from the files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "outcomes": _schema(
        ("outcome_id", IntegerType()), ("code", StringType()), ("name", StringType()), ("description", StringType())
    ),
    "procedure_codes": _schema(
        ("procedure_code", StringType()),
        ("description", StringType()),
        ("category", StringType()),
        ("avg_duration_mins", IntegerType()),
    ),
    "hospital_branches": _schema(
        ("branch_id", LongType()),
        ("name", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("bed_count", IntegerType()),
        ("icu_beds", IntegerType()),
        ("ventilator_count", IntegerType()),
        ("created_at", TimestampType()),
    ),
    "departments": _schema(
        ("department_id", LongType()),
        ("code", StringType()),
        ("name", StringType()),
        ("branch_id", LongType()),
        ("bed_count", IntegerType()),
        ("is_critical_care", BooleanType()),
        ("created_at", TimestampType()),
    ),
    "doctors": _schema(
        ("doctor_id", LongType()),
        ("employee_id", StringType()),
        ("full_name", StringType()),
        ("department_id", LongType()),
        ("specialization", StringType()),
        ("created_at", TimestampType()),
    ),
    "patients": _schema(
        ("patient_id", LongType()),
        ("external_id", StringType()),
        ("gender", StringType()),
        ("date_of_birth", DateType()),
        ("insurance_type", StringType()),
        ("created_at", TimestampType()),
    ),
    "admissions": _schema(
        ("admission_id", LongType()),
        ("patient_id", LongType()),
        ("branch_id", LongType()),
        ("department_id", LongType()),
        ("admission_type", StringType()),
        ("admission_at", TimestampType()),
        ("diagnosis_category_id", IntegerType()),
        ("admission_source", StringType()),
        ("created_at", TimestampType()),
    ),
    "discharges": _schema(
        ("discharge_id", LongType()),
        ("admission_id", LongType()),
        ("discharge_at", TimestampType()),
        ("outcome_id", IntegerType()),
        ("outcome_code", StringType()),
        ("created_at", TimestampType()),
    ),
    "procedures": _schema(
        ("procedure_record_id", LongType()),
        ("admission_id", LongType()),
        ("procedure_code", StringType()),
        ("doctor_id", LongType()),
        ("performed_at", TimestampType()),
        ("duration_mins", IntegerType()),
        ("created_at", TimestampType()),
    ),
    "billing": _schema(
        ("billing_id", LongType()),
        ("admission_id", LongType()),
        ("total_amount", MONEY),
        ("insurance_amount", MONEY),
        ("patient_amount", MONEY),
        ("currency", StringType()),
        ("billed_at", TimestampType()),
        ("created_at", TimestampType()),
    ),
    "doctor_schedules": _schema(
        ("schedule_id", LongType()),
        ("doctor_id", LongType()),
        ("slot_date", DateType()),
        ("slot_start", StringType()),
        ("slot_end", StringType()),
        ("slot_type", StringType()),
        ("is_booked", BooleanType()),
        ("created_at", TimestampType()),
    ),
    "resource_allocation": _schema(
        ("allocation_id", LongType()),
        ("branch_id", LongType()),
        ("department_id", LongType()),
        ("record_date", DateType()),
        ("record_hour", IntegerType()),
        ("beds_occupied", IntegerType()),
        ("icu_occupied", IntegerType()),
        ("ventilators_used", IntegerType()),
        ("created_at", TimestampType()),
    ),
}

#: Feeds in load order: reference dimensions first, then facts.
FEEDS: tuple[str, ...] = tuple(SCHEMAS)

#: Columns each feed promises to fill; a null in one of them makes the row invalid.
REQUIRED: dict[str, tuple[str, ...]] = {
    "outcomes": ("code", "name", "outcome_id"),
    "procedure_codes": ("description", "procedure_code"),
    "hospital_branches": ("bed_count", "branch_id", "city", "icu_beds", "name", "state", "ventilator_count"),
    "departments": ("bed_count", "branch_id", "code", "department_id", "name"),
    "doctors": ("department_id", "doctor_id", "employee_id", "full_name"),
    "patients": ("date_of_birth", "gender", "insurance_type", "patient_id"),
    "admissions": (
        "admission_at", "admission_id", "admission_type", "branch_id", "created_at", "department_id", "patient_id",
    ),
    "discharges": ("admission_id", "created_at", "discharge_at", "discharge_id", "outcome_code"),
    "procedures": ("admission_id", "created_at", "performed_at", "procedure_code", "procedure_record_id"),
    "billing": ("admission_id", "billing_id", "created_at", "total_amount"),
    "doctor_schedules": ("created_at", "doctor_id", "schedule_id", "slot_date", "slot_end", "slot_start"),
    "resource_allocation": (
        "allocation_id", "beds_occupied", "branch_id", "created_at", "icu_occupied", "record_date", "record_hour",
        "ventilators_used",
    ),
}

#: Key column of each feed (its first column).
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}
