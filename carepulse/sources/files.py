"""Writing result sets as files: CSV exports with a header and parquet datasets, replaced on rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Texts come back as they were: outer spaces, quotes and line breaks kept, quotes doubled inside a value.
CSV_WRITE = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: A bare empty field is null and a quoted one an empty text, so null needs a stand-in that no field holds.
CSV_READ = {**CSV_WRITE, "multiLine": True, "nullValue": "\u0000"}


def write_csv(df: DataFrame, path: str, order=None) -> DataFrame:
    """Write ``df`` as one CSV file with a header under folder ``path`` and return the file read back.

    Exports are report-sized (one row per period, department or branch), so they are coalesced into a
    single part file; the upstream aggregation stays distributed. Rows follow ``order`` (columns or
    sort expressions) when given. A rerun replaces the file.
    """
    rows = df.orderBy(*order) if order else df
    rows.coalesce(1).write.mode("overwrite").options(**CSV_WRITE).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**CSV_READ).csv(path)


def write_dataset(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet under ``path`` (replacing it) and return the written rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
