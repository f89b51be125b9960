"""Topic payloads: decode, parse into the four chat-record fields, and classify rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.functions.timefmt import event_time

RECORD_FIELDS = ("username", "message", "timestamp", "channel")

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

# Reject reasons, in the order they are tested.
EMPTY = "empty"                      # value is null or has no bytes
NOT_JSON_OBJECT = "not_json_object"  # decoded text is not exactly one JSON object
NO_FIELDS = "no_fields"              # an object, but none of the four keys has a value
REJECT_REASONS = (EMPTY, NOT_JSON_OBJECT, NO_FIELDS)

# The parser stops after the first value, so a text is parsed as the first element of an array
# that ends with a marker: only exactly one object leaves two elements, the second the marker.
_MARKER = "__end"
_PARSE_SCHEMA = T.ArrayType(T.StructType([*RECORD_SCHEMA.fields, T.StructField(_MARKER, T.StringType())]))
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_SPACE = " \t\n\r"


def decoded(value: Column) -> Column:
    """Payload bytes as UTF-8 text, with invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _one_object(text: Column, parsed: Column) -> Column:
    """True when the text is one JSON object and nothing else."""
    core = F.btrim(text, F.lit(_JSON_SPACE))
    return F.coalesce(core.startswith("{") & core.endswith("}") & (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull()
                      & F.get(parsed, F.lit(0)).getField(_MARKER).isNull() & (F.get(parsed, F.lit(1)).getField(_MARKER) == "1"), F.lit(False))


def _field(text: Column, record: Column, name: str) -> Column:
    """A field as text. The parser rounds numbers to doubles; where a value looks like one that may
    have lost digits, it is read again as a decimal."""
    value = record.getField(name)
    exact = F.try_variant_get(F.try_parse_json(text), f"$.{name}", "string")
    return F.when(value.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"), F.coalesce(exact, value)).otherwise(value)


def parse_payload(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the four record fields and `reject_reason` (null for accepted records).

    Key names are case-sensitive and extra keys are ignored. A string field is kept as
    given; a number, object or array becomes its compact JSON text. For a rejected record
    the four fields are null. Rows are neither added nor removed.
    """
    value = F.col(value_col)
    with_parsed = (df.withColumn("__text", decoded(value))
                   .withColumn("__p", F.from_json(
                       F.concat(F.lit("["), "__text", F.lit(f',{{"{_MARKER}":"1"}}]')), _PARSE_SCHEMA, _PARSE_OPTIONS)))
    p = F.get("__p", F.lit(0))
    any_field = F.coalesce(*[p.getField(f) for f in RECORD_FIELDS]).isNotNull()
    reason = (F.when(value.isNull() | (F.octet_length(value) == 0), F.lit(EMPTY))
              .when(~_one_object(F.col("__text"), F.col("__p")),
                    F.lit(NOT_JSON_OBJECT))
              .when(~any_field, F.lit(NO_FIELDS)))
    out = with_parsed.withColumn("reject_reason", reason)
    for f in RECORD_FIELDS:
        out = out.withColumn(f, F.when(F.col("reject_reason").isNull(), _field(F.col("__text"), p, f)))
    return out.drop("__text", "__p")


def with_event_time(df: DataFrame) -> DataFrame:
    """Add event_time parsed from the record's timestamp text (null when unparseable)."""
    return df.withColumn("event_time", event_time("timestamp"))


WRAPPER = "json_payload"


def unwrapped(df: DataFrame, value_col: str = "value") -> DataFrame:
    """The rows whose payload is an object that holds another one under `json_payload`, with that inner
    object as their payload. A relay with a target field wraps records so."""
    text = decoded(F.col(value_col))
    holds_object = F.from_json(text, f"{WRAPPER} struct<any: string>", _PARSE_OPTIONS).getField(WRAPPER).isNotNull()
    # A variant keeps the digits of decimals; the parser serves texts that a variant can't hold.
    inner = F.coalesce(F.try_variant_get(F.try_parse_json(text), f"$.{WRAPPER}", "string"),
                       F.from_json(text, f"{WRAPPER} string", _PARSE_OPTIONS).getField(WRAPPER))
    return df.where(holds_object).withColumn(value_col, inner.cast("binary"))
