"""From binary messages to articles: decode, parse, stamp, validate, quarantine, convert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from article_lake.functions.ids import is_uuid
from article_lake.policy import utc
from article_lake.schemas import PAYLOAD, PAYLOAD_FIELDS, REQUIRED_FIELDS

#: Options for reading message values.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "true"}

#: The usual form of a time, read without further checks.
USUAL_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?$"

#: What the text of a JSON number looks like.
NUMBER_TEXT = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"

#: Times as text: a date, or a date and time with optional seconds, fraction and offset.
TIME_TEXT = r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?( ?[+-]\d\d:?\d\d|Z)?)?$"


def decode_kv(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Key and value as UTF-8 text, with the message columns in ``keep``; other columns dropped."""
    return messages.select(
        *keep,
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


#: The payload's column while parsed and not yet expanded.
PAYLOAD_COLUMN = "_payload"


def read_time(value: Column, name: str, text: Column) -> Column:
    """The field ``name`` of the JSON object ``value`` as a time: text in one of the forms of ``TIME_TEXT``, without
    an offset in UTC, or a number of seconds since 1970. Anything else, and a number out of range, gives null.

    ``text`` is the field as text. A number and the same number in quotes look alike there, so for these the
    object is read again.
    """
    found = F.from_json(value, T.StructType([T.StructField(name, T.VariantType())]), JSON_OPTIONS)[name]
    micros = (F.try_variant_get(found, "$", "decimal(20,6)") * 1_000_000).try_cast("bigint")
    number = F.when(F.schema_of_variant(found) != "STRING", F.timestamp_micros(micros))
    trimmed = F.trim(text)
    timed = F.regexp_replace(trimmed, r"^(.{11}\d\d:\d\d)(?!:)", "$1:00")
    full = (
        F.when(F.length(trimmed) == 10, F.concat(trimmed, F.lit("T00:00:00Z")))
        .when(trimmed.rlike(r"(Z|[+-]\d\d:?\d\d)$"), timed)
        .otherwise(F.concat(timed, F.lit("Z")))
    )
    return (
        F.when(text.rlike(USUAL_TIME), F.concat(text, F.lit("Z")).try_cast("timestamp"))
        .when(text.rlike(NUMBER_TEXT), number)
        .when(trimmed.rlike(TIME_TEXT), full.try_cast("timestamp"))
    )


def _read_objects(decoded: DataFrame, schema: T.StructType) -> DataFrame:
    """Add ``_object``: the fields of ``value``, times still as text; null unless it is one JSON object.

    The value is read as the first entry of a list that ends in a null, so text behind the object shows.
    Filters on the fields cannot pass the one-row explode, so each value is parsed once.
    """
    fields = [T.StructField(f.name, T.StringType() if _is_time(f) else f.dataType) for f in schema.fields]
    listed = F.concat(F.lit("["), F.col("value"), F.lit(",null]"))
    parsed = F.from_json(listed, T.ArrayType(T.StructType(fields)), JSON_OPTIONS)
    rows = decoded.select("*", F.explode(F.array(parsed)).alias("_list"))
    return rows.withColumn("_object", F.when(F.size("_list") == 2, F.get("_list", F.lit(0)))).drop("_list")


def _is_time(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.TimestampType)


def _unreadable_time(schema: T.StructType) -> Column:
    """Whether a time field of ``_object`` is present, not null and unreadable."""
    bad = F.lit(False)
    for name in (f.name for f in schema.fields if _is_time(f)):
        text = F.col("_object")[name]
        bad = bad | (text.isNotNull() & read_time(F.col("value"), name, text).isNull())
    return bad


def parse_json(decoded: DataFrame, schema: T.StructType = PAYLOAD, corrupt_column: str | None = None) -> DataFrame:
    """Parse ``value`` against ``schema`` into the struct column ``_payload``; ``value`` is dropped.

    Permissive: a bad time nulls only that field; a value that is not a single JSON object gives
    all fields null. Names match case-sensitively and extra fields are ignored. With
    ``corrupt_column``, the text of a value that did not parse cleanly is kept in that field.
    """
    others = [c for c in decoded.columns if c != "value"]
    item = F.col("_object")
    fields = [(read_time(F.col("value"), f.name, item[f.name]) if _is_time(f) else item[f.name]).alias(f.name) for f in schema.fields]
    if corrupt_column:
        corrupt = item.isNull() | _unreadable_time(schema)
        fields.append(F.when(corrupt, F.col("value")).alias(corrupt_column))
    return _read_objects(decoded, schema).select(*others, F.struct(*fields).alias(PAYLOAD_COLUMN))


def flatten_payload(parsed: DataFrame) -> DataFrame:
    """Expand ``_payload`` next to the other columns."""
    others = [c for c in parsed.columns if c != PAYLOAD_COLUMN]
    return parsed.select(*others, f"{PAYLOAD_COLUMN}.*")


def parse_payload(decoded: DataFrame, schema: T.StructType = PAYLOAD, corrupt_column: str | None = None) -> DataFrame:
    """Parse ``value`` and expand the payload fields next to the other columns."""
    return flatten_payload(parse_json(decoded, schema, corrupt_column))


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Messages as articles: the columns in ``keep``, ``key`` and the ten payload fields."""
    return parse_payload(decode_kv(messages, keep))


def stamp_processing_time(articles: DataFrame, as_of: dt.datetime | Column, overwrite: bool = True) -> DataFrame:
    """Set ``processing_timestamp`` to ``as_of``: on every row, or only where it is null."""
    stamp = as_of if isinstance(as_of, Column) else F.lit(utc(as_of)).cast("timestamp")
    value = stamp if overwrite else F.coalesce(F.col("processing_timestamp"), stamp)
    return articles.withColumn("processing_timestamp", value)


def validation_errors(require_uuid: bool = False) -> Column:
    """The failing checks of a row, in schema order: required fields that are null, then id_format."""
    checks = [F.when(F.col(f).isNull(), F.lit(f)) for f in REQUIRED_FIELDS]
    if require_uuid:
        checks.append(F.when(F.col("id").isNotNull() & ~is_uuid("id"), F.lit("id_format")))
    return F.array_compact(F.array(*checks))


def validate_articles(articles: DataFrame, require_uuid: bool = False) -> DataFrame:
    """Add ``errors`` (failing checks) and ``valid`` (no errors). An empty string is present."""
    return articles.withColumn("errors", validation_errors(require_uuid)).withColumn(
        "valid", F.size("errors") == 0
    )


def split_valid(articles: DataFrame, require_uuid: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: valid rows without the check columns, rejected rows with ``errors``."""
    checked = validate_articles(articles, require_uuid)
    valid = checked.where("valid").drop("errors", "valid")
    rejected = checked.where(~F.col("valid")).drop("valid")
    return valid, rejected


def quarantine_reasons(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be archived cleanly, with ``reason``.

    ``empty``: the value is null or empty. ``malformed``: it is not a single JSON object.
    ``bad_time``: ``published`` or ``processing_timestamp`` is present but unreadable.
    Other messages are dropped.
    """
    reason = (
        F.when(F.col("value").isNull() | (F.col("value") == ""), F.lit("empty"))
        .when(F.col("_object").isNull(), F.lit("malformed"))
        .when(_unreadable_time(PAYLOAD), F.lit("bad_time"))
    )
    others = [c for c in decoded.columns if c != "value"]
    rows = _read_objects(decoded, PAYLOAD).withColumn("reason", reason)
    return rows.where(F.col("reason").isNotNull()).select(*others, "reason", "value")


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """Older-layout rows in the current layout, keeping ``source`` and ``content`` as extras.

    ``description`` is the summary where there is one, else the content; ``published`` is
    ``published_at``; ``key`` and ``processing_timestamp`` are null.
    """
    return legacy.select(
        F.lit(None).cast("string").alias("key"),
        "id",
        "title",
        F.coalesce("summary", "content").alias("description"),
        "author",
        "url",
        F.col("published_at").alias("published"),
        "category",
        "language",
        "tags",
        F.lit(None).cast("timestamp").alias("processing_timestamp"),
        "source",
        "content",
    )


def with_new_ids(articles: DataFrame) -> DataFrame:
    """Replace ``id`` by a new random version-4 UUID per row, so repeats stay separate rows."""
    return articles.withColumn("id", F.expr("uuid()"))


def payload_columns(articles: DataFrame) -> list[str]:
    """The payload fields present in ``articles``, in schema order."""
    return [f for f in PAYLOAD_FIELDS if f in articles.columns]
