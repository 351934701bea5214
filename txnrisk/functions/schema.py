"""Column lists and schemas of the card-transaction tables.

History rows carry 22 fields. The prediction store keeps 23 columns per
(transaction, model): the key, 20 of the history fields and the prediction.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 history fields, in file order, with their Spark types.
HISTORY_FIELDS: list[tuple[str, T.DataType]] = [
    ("trans_date_trans_time", T.StringType()),
    ("cc_num", T.LongType()),
    ("merchant", T.StringType()),
    ("category", T.StringType()),
    ("amt", T.DoubleType()),
    ("first", T.StringType()),
    ("last", T.StringType()),
    ("gender", T.StringType()),
    ("street", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip", T.IntegerType()),
    ("lat", T.DoubleType()),
    ("long", T.DoubleType()),
    ("city_pop", T.IntegerType()),
    ("job", T.StringType()),
    ("dob", T.StringType()),
    ("trans_num", T.StringType()),
    ("unix_time", T.LongType()),
    ("merch_lat", T.DoubleType()),
    ("merch_long", T.DoubleType()),
    ("is_fraud", T.IntegerType()),
]
HISTORY_COLUMNS: list[str] = [name for name, _ in HISTORY_FIELDS]

HISTORY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in HISTORY_FIELDS])

# A message on the transaction topic carries the same 22 fields, but the card
# number travels as text (a JSON number is kept as its digits).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType() if n == "cc_num" else t, True)
        for n, t in HISTORY_FIELDS
    ]
)

# Numeric message fields that the scoring path zero-fills.
NUMERIC_MESSAGE_COLUMNS: list[str] = [
    "amt", "zip", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long", "is_fraud",
]

# The 20 history fields that the prediction store keeps besides its key.
STORE_FIELDS: list[str] = [
    c for c in HISTORY_COLUMNS if c not in ("trans_num", "is_fraud")
]

# The 23 prediction store columns, in store order.
STORE_COLUMNS: list[str] = ["transaction_id", "model", *STORE_FIELDS, "prediction"]

TEXT_COLUMNS: list[str] = [n for n, t in HISTORY_FIELDS if isinstance(t, T.StringType)]

# Kafka-shaped columns of a raw message table or topic.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)


def _store_type(name: str) -> T.DataType:
    if name in ("transaction_id", "model", "cc_num"):
        return T.StringType()
    if name == "prediction":
        return T.IntegerType()
    return dict(HISTORY_FIELDS)[name]


STORE_SCHEMA = T.StructType([T.StructField(c, _store_type(c), True) for c in STORE_COLUMNS])

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.StringType(), True),
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("cc_num", T.StringType(), True),
        T.StructField("amt", T.DoubleType(), True),
        T.StructField("merchant", T.StringType(), True),
        T.StructField("alert_type", T.StringType(), True),
        T.StructField("risk_score", T.DoubleType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)
