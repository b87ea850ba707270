"""carepulse: hospital-operations analytics on Apache Spark.

The library turns raw hospital feeds (branches, departments, doctors, patients, admissions, discharges,
procedures, billing, doctor schedules and the hourly bed census) into length-of-stay, occupancy,
readmission, cost, utilisation and outcome KPIs, trends, alerts, dashboard datasets and report files.
Every query is a function of ``(spark, source, **parameters)`` that returns a lazy Spark DataFrame;
``source`` is a folder of parquet feeds or a :class:`carepulse.sources.tables.Tables` object.
"""

from carepulse.sources.tables import Tables, tables_of

__all__ = ["Tables", "tables_of"]
