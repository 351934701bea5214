"""Loading the history from CSV files without losing damaged records.

Every record is read as text first. One with the wrong number of values, or with a
value that doesn't fit its column, goes to a quarantine table with its raw text and the
reason; all others get their types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import trim_blanks
from txnrisk.functions.schema import HISTORY_SCHEMA

INDEX = "row_index"
TOO_FEW, TOO_MANY, BAD_VALUE = "too_few_values", "too_many_values", "bad_value"
_RAW = "_record"
#: Values may hold commas, quotes (doubled) and line breaks.
CSV_OPTIONS = {"multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per CSV record: row_index, ``reason`` (null if readable), the 22 typed columns and ``raw`` if damaged.

    The files have a header and the index in front. Text loses outer spaces and tabs
    and is null if nothing is left. A damaged record keeps only its index.
    """
    names = [INDEX, *HISTORY_SCHEMA.names]
    schema = ", ".join(f"`{name}` string" for name in [*names, _RAW])
    rows = spark.read.options(header=True, columnNameOfCorruptRecord=_RAW, **CSV_OPTIONS).schema(schema).csv(path)
    # Commas outside quotes separate the values of a record whose number of values is wrong.
    values = F.regexp_count(F.regexp_replace(_RAW, '"(?:[^"]|"")*"', ""), F.lit(",")) + 1
    typed, misfits = {}, F.lit(False)
    for field in HISTORY_SCHEMA.fields:
        text = trim_blanks(field.name)
        value = text.try_cast(field.dataType)
        typed[field.name] = value
        misfits = misfits | (text.isNotNull() & value.isNull())
    reason = F.when(F.col(_RAW).isNotNull(), F.when(values < len(names), TOO_FEW).otherwise(TOO_MANY)).when(misfits, BAD_VALUE)
    written = F.coalesce(_RAW, F.to_csv(F.struct(*names), {"escape": '"'}))
    return rows.select(
        F.col(INDEX).try_cast("bigint").alias(INDEX), reason.alias("reason"),
        *[F.when(reason.isNull(), value).alias(name) for name, value in typed.items()],
        F.when(reason.isNotNull(), written).alias("raw"))


def ingest_history(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Load the CSV files at ``path`` into ``folder``/history and ``folder``/quarantine, and return all records.

    The files are parsed once; both tables and the result come from one stored copy.
    """
    read_records(spark, path).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    records.where("reason is null").drop("reason", "raw").write.parquet(f"{folder}/history")
    records.where("reason is not null").select(INDEX, "reason", "raw").write.parquet(f"{folder}/quarantine")
    return records.drop("raw")
