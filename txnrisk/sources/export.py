"""File sinks: the CSV fraud report and held-out prediction tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

REPORT_PREFIX = "fraud_report_"


# Null is written as \N, so that it differs from empty text; quotes are doubled, as spreadsheets expect.
_FORMAT = {
    "header": True, "nullValue": "\\N", "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def report_name(now: datetime | None = None) -> str:
    """``fraud_report_`` followed by the export time as ``yyyyMMdd_HHmmss`` (UTC)."""
    now = now or datetime.now(timezone.utc)
    return REPORT_PREFIX + now.strftime("%Y%m%d_%H%M%S")


def export_csv(df: DataFrame, folder: str, name: str | None = None) -> str:
    """Write ``df`` as CSV with a header row under ``folder/<name>``; returns the path.

    Rows are written by the executors in parallel (one file per partition);
    nothing passes through the driver.
    """
    path = f"{folder.rstrip('/')}/{name or report_name()}"
    df.write.mode("overwrite").options(**_FORMAT).csv(path)
    return path


def read_csv_export(spark, path: str, schema) -> DataFrame:
    """Read an exported report back with its schema: blanks, line breaks and empty text as they were."""
    return spark.read.schema(schema).options(**_FORMAT, multiLine=True).csv(path)


def write_holdout(scored: DataFrame, path: str) -> None:
    """Held-out label, prediction and probability of one model, replacing earlier output."""
    (
        scored.select(
            "is_fraud",
            "prediction",
            vector_to_array("probability").alias("probability"),
            *[c for c in ("row_index", "trans_num") if c in scored.columns],
        )
        .write.mode("overwrite")
        .parquet(path)
    )
