"""Wire messages -> comment records, with the scoring job's permissive rules.

A message value is UTF-8 JSON. It is parsed against the fixed wire schema:
invalid JSON, a truncated object, a top-level array or a null value gives a
record of nulls; inside a valid object a field of the wrong JSON type is null
alone, a number for a string field becomes its decimal text, and unknown
fields are ignored. Nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.operators.versions import latest_per_key
from chatterlens.schemas import WIRE_SCHEMA

WIRE_FIELDS = [f.name for f in WIRE_SCHEMA.fields]
MESSAGE_KEY = ["topic", "partition", "offset"]


def value_text(value: str | Column = "value") -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete, valid JSON object and nothing else.

    Parsing against a schema of the error column alone reports any syntax
    error, single quotes included, and anything that is not an object, but
    stops after the first value. Text after that value shows in the length of
    an array built around it; the second array catches text that closes the
    array itself.
    """
    strict = {"columnNameOfCorruptRecord": "_error", "allowSingleQuotes": "false"}
    error = F.from_json(text, "_error string", strict)["_error"]
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(error.isNull() & alone & closed, F.lit(False))


def parse_wire(value: str | Column = "value") -> Column:
    """The wire record of a message value; all fields null unless the value
    is one complete JSON object (Spark would otherwise keep the fields read
    before the point where truncated JSON breaks off)."""
    text = value_text(value)
    return F.when(is_json_object(text), F.from_json(text, WIRE_SCHEMA, {"mode": "PERMISSIVE"}))


def decode_messages(messages: DataFrame, keep_message_time: bool = False) -> DataFrame:
    """One record per message, keyed by (topic, partition, offset).

    ``keep_message_time`` also keeps the broker time as ``message_time``.
    """
    extra = [F.col("timestamp").alias("message_time")] if keep_message_time else []
    return (messages
            .select(*MESSAGE_KEY, *extra, parse_wire("value").alias("_m"))
            .select(*MESSAGE_KEY, *[F.col(f"_m.{f}").alias(f) for f in WIRE_FIELDS],
                    *(["message_time"] if keep_message_time else [])))


def has_valid_text(text: str | Column = "text_content") -> Column:
    """Text the scorer accepts: not null and not exactly ''. ' ' passes."""
    col = F.col(text) if isinstance(text, str) else text
    return col.isNotNull() & (col != F.lit(""))


def is_storable(id_col: str = "id", text: str = "text_content") -> Column:
    return F.col(id_col).isNotNull() & has_valid_text(text)


def valid_records(decoded: DataFrame) -> DataFrame:
    """Records the store accepts: an id and non-empty text."""
    return decoded.where(is_storable())


def latest_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One record per (source, id): that of the message the broker took last.

    ``records`` needs ``message_time``. An edited comment keeps its own
    timestamp, so only the broker's time tells which text is newer; partition,
    offset and topic break ties. ``columns`` limits what the version shuffle
    carries (default: every column).
    """
    return latest_per_key(records, ["source", "id"], ["message_time", "partition", "offset", "topic"], columns)


def reject_reason(value: str | Column = "value", parsed: str = "_m") -> Column:
    """First failing reason of a message, or null when it can be stored.

    'not_json': null value, or not a JSON object; 'no_id': the id is null or
    missing; 'empty_text': the text is null, missing or ''.
    """
    return (F.when(~is_json_object(value_text(value)), F.lit("not_json"))
            .when(F.col(f"{parsed}.id").isNull(), F.lit("no_id"))
            .when(~has_valid_text(F.col(f"{parsed}.text_content")), F.lit("empty_text")))


def reject_bad_messages(messages: DataFrame) -> DataFrame:
    """Quarantine rows: messages the store would not accept, with a reason."""
    parsed = messages.select(*MESSAGE_KEY, "value", parse_wire("value").alias("_m"))
    return (parsed
            .select(*MESSAGE_KEY, reject_reason().alias("reason"), value_text("value").alias("raw"))
            .where(F.col("reason").isNotNull()))


# Largest epoch second a TIMESTAMP holds (9999-12-31 23:59:59 UTC).
_MAX_EPOCH_SECONDS = 253402300799


def epoch_to_timestamp(seconds: str | Column) -> Column:
    """Epoch seconds as a TIMESTAMP; out-of-range values become null."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when(F.abs(col) <= F.lit(_MAX_EPOCH_SECONDS), F.timestamp_seconds(col))


def to_scored_shape(records: DataFrame) -> DataFrame:
    """Epoch seconds -> TIMESTAMP and the score as FLOAT, as the store keeps them."""
    shaped = records.withColumn("timestamp", epoch_to_timestamp("timestamp"))
    if "toxicity_score" in records.columns:
        shaped = shaped.withColumn("toxicity_score", F.col("toxicity_score").cast("float"))
    return shaped
