"""Decoding the transaction topic.

Messages arrive Kafka-shaped (``key, value, topic, partition, offset,
timestamp, timestampType``); ``value`` holds one UTF-8 JSON object with the 22
history fields. Decoding is two JVM-side JSON parses per message: one that tells
whether the text is one JSON object, and one that decodes the typed fields. Both
work unchanged on a streaming frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.schema import HISTORY_COLUMNS, MESSAGE_SCHEMA, NUMERIC_MESSAGE_COLUMNS

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# Reject reasons for messages that cannot become a keyed transaction.
REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed"
REASON_NO_KEY = "no_key"


def message_text(value: str | Column = "value") -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def is_json_object(value: str | Column = "value") -> Column:
    """Whether the message is one complete JSON object; null for a null message."""
    text = message_text(value)
    # A parser ignores what follows a value. With another element behind it, a text is one value only if it makes
    # one element, unless it closes the array itself; such a text can't also be followed by another field.
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",1]")), "array<string>", _JSON_OPTIONS)
    fields = F.from_json(F.concat(F.lit('{"of":'), text, F.lit(',"end":1}')), "of string, end string", _JSON_OPTIONS)
    alone = F.when(F.contains(text, F.lit("]")), F.coalesce(fields["end"] == "1", F.lit(False))).otherwise(True)
    return F.startswith(F.ltrim(text, F.lit(" \t\r\n")), F.lit("{")) & (F.coalesce(F.size(elements), F.lit(0)) == 2) & alone


def message_key(value: str | Column = "value") -> Column:
    """The text ``trans_num`` of a message that is a JSON object, else null."""
    key = F.from_json(message_text(value), "trans_num variant", _JSON_OPTIONS)["trans_num"]
    return F.when(is_json_object(value) & (F.schema_of_variant(key) == "STRING"), F.try_variant_get(key, "$", "string"))


def reject_reason(value: str | Column = "value") -> Column:
    """Null for a valid message, else ``empty``, ``malformed`` or ``no_key``."""
    raw = F.col(value) if isinstance(value, str) else value
    key = F.from_json(message_text(raw), "trans_num variant", _JSON_OPTIONS)["trans_num"]
    blank = F.regexp_like(F.try_variant_get(key, "$", "string"), F.lit(r"^\s*$"))
    return (
        F.when(raw.isNull() | (F.length(raw) == 0), F.lit(REASON_EMPTY))
        .when(~is_json_object(raw), F.lit(REASON_MALFORMED))
        .when(key.isNull() | (F.schema_of_variant(key) != "STRING") | blank, F.lit(REASON_NO_KEY))
    )


def decode_fields(value: str | Column = "value") -> Column:
    """The 22 fields as a struct; a missing key or JSON null is null, NaN stays NaN."""
    return F.from_json(message_text(value), MESSAGE_SCHEMA, _JSON_OPTIONS)


def decode_all(messages: DataFrame) -> DataFrame:
    """Every message with its position and the 22 decoded fields, unfiltered.

    Unreadable values give 22 nulls; nothing is dropped or deduplicated.
    """
    d = F.when(is_json_object("value"), decode_fields("value"))
    return messages.select(
        "partition", "offset", *[d[c].alias(c) for c in HISTORY_COLUMNS]
    )


def classify(messages: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (null when valid) to each message."""
    return messages.withColumn("reject_reason", reject_reason("value"))


def decode_valid(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid messages with ``partition``, ``offset`` and the 22 typed fields."""
    d = decode_fields("value")
    return (
        classify(messages)
        .where(F.col("reject_reason").isNull())
        .select("partition", "offset", *keep, *[d[c].alias(c) for c in HISTORY_COLUMNS])
    )


def rejects(messages: DataFrame) -> DataFrame:
    """Invalid messages with their raw text and the reason, for a quarantine table."""
    return (
        classify(messages)
        .where(F.col("reject_reason").isNotNull())
        .select(
            "partition",
            "offset",
            "timestamp",
            message_text("value").alias("raw"),
            F.col("reject_reason").alias("reason"),
        )
    )


def decode_once(messages: DataFrame) -> DataFrame:
    """Each message's position, ``reason`` (null when valid), ``fields`` if valid and ``raw`` text if not.

    Persist this frame, not the messages, when both halves are needed.
    """
    valid = F.col("reject_reason").isNull()
    return classify(messages).select(
        "partition", "offset", "timestamp", F.col("reject_reason").alias("reason"),
        F.when(valid, decode_fields("value")).alias("fields"), F.when(~valid, message_text("value")).alias("raw"))


def split_valid_and_rejects(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid messages and the rejects of ``decode_once``."""
    valid = decoded.where("reason is null").select("partition", "offset", "timestamp", "fields.*")
    return valid, decoded.where("reason is not null").select("partition", "offset", "timestamp", "raw", "reason")


def fill_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null becomes 0 and NaN becomes 0.0 in the numeric fields; text is untouched."""
    types = dict(df.dtypes)
    out = {}
    for c in (c for c in (columns or NUMERIC_MESSAGE_COLUMNS) if c in types):
        dtype = types[c]
        if dtype in ("double", "float"):
            out[c] = F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0))
        else:
            out[c] = F.coalesce(F.col(c), F.lit(0).cast(dtype))
    return df.withColumns(out)


def encode_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object per row; nulls are written as JSON null, NaN as ``NaN``."""
    cols = columns or HISTORY_COLUMNS
    text = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    # Spark quotes NaN. A quote inside a text value is escaped, so only whole fields match.
    return F.regexp_replace(text, r'"(amt|lat|long|merch_lat|merch_long)":"NaN"', '"$1":NaN')
