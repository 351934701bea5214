"""Reading the transaction tables.

Every reader takes the folder that holds the tables as an argument; tables are
Parquet files named ``<table>.parquet`` inside it. Column selection and filters
applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import parse_dob, parse_txn_time, trim_blanks
from txnrisk.functions.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, TEXT_COLUMNS

TRAIN_TABLE = "txn_train"
TEST_TABLE = "txn_test"
MESSAGES_TABLE = "txn_messages"
PREDICTION_LOG_TABLE = "prediction_log"
ALERT_LOG_TABLE = "alert_log"
HOLDOUT_TABLE = "holdout_predictions"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when the table's path exists, checked through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def read_history_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Read a history CSV file with its header.

    Whitespace around values is trimmed by the reader, an empty value reads as
    null and the unnamed leading index column (``_c0``) is dropped. With
    ``infer_schema`` the reader infers types (an extra pass over the file);
    otherwise the declared history schema is used, which is what a large job
    should do.
    """
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("mode", "PERMISSIVE")
    )
    if infer_schema:
        df = reader.option("inferSchema", True).csv(path)
    else:
        from pyspark.sql import types as T

        schema = T.StructType([T.StructField("_c0", T.LongType(), True), *HISTORY_SCHEMA.fields])
        df = reader.schema(schema).csv(path)
    if "_c0" in df.columns:
        df = df.drop("_c0")
    return df


def trim_history_text(df: DataFrame) -> DataFrame:
    """Trim spaces and tabs around every text value; blank text becomes null."""
    return df.withColumns({c: trim_blanks(c) for c in TEXT_COLUMNS if c in df.columns})


def history_columns(df: DataFrame) -> DataFrame:
    """The 22 history columns in file order (drops ``row_index``)."""
    return df.select(*HISTORY_COLUMNS)


def history_with_order(spark: SparkSession, root: str) -> DataFrame:
    """Both history files, repeats kept, with ``source`` (0 train, 1 test) and ``row_index``.

    The union is a plain concatenation: no shuffle, no deduplication.
    """
    train = read_table(spark, root, TRAIN_TABLE).withColumn("source", F.lit(0))
    test = read_table(spark, root, TEST_TABLE).withColumn("source", F.lit(1))
    return train.unionByName(test)


def union_history(train: DataFrame, test: DataFrame) -> DataFrame:
    """Concatenate two history tables by column name, keeping every row."""
    return history_columns(train).unionByName(history_columns(test))


def parse_history_dates(df: DataFrame) -> DataFrame:
    """Parse the transaction time to a timestamp and ``dob`` to a date, in place."""
    return df.withColumns(
        {
            "trans_date_trans_time": parse_txn_time("trans_date_trans_time"),
            "dob": parse_dob("dob"),
        }
    )


def parsed_history(spark: SparkSession, root: str) -> DataFrame:
    """Train and test history, unioned, ``row_index`` dropped, dates parsed."""
    train = read_table(spark, root, TRAIN_TABLE)
    test = read_table(spark, root, TEST_TABLE)
    return parse_history_dates(union_history(train, test))


def labelled_history(spark: SparkSession, root: str) -> DataFrame:
    """History rows with a label, plus the parsed time as ``event_time``."""
    return (
        union_history(read_table(spark, root, TRAIN_TABLE), read_table(spark, root, TEST_TABLE))
        .where(F.col("is_fraud").isNotNull())
        .withColumn("event_time", parse_txn_time("trans_date_trans_time"))
    )
