"""Decode message payloads into items, and say why the others are rejected.

A payload is valid when its UTF-8 text is one strict JSON object (no single
quotes, NaN, comments or unquoted names); white space and anything after the
object are ignored.  Names match exactly, other fields are ignored, and a
repeated name keeps its last value.

Field coercion:

* ``rank`` (int) and ``first_crawled`` (bigint): absent, null or an empty
  string give 0; an integer, a fraction truncated toward zero, or a string
  holding a decimal integer give that number; anything else, or a value out
  of the type's range, makes the message invalid.
* ``title``, ``hot_count``, ``source``: absent or null give null; a string
  gives itself; a number or a boolean gives its JSON text; an object or an
  array makes the message invalid.

The parse is one ``from_json`` call whose five fields are typed VARIANT.
That keeps Jackson's strict syntax and last-wins duplicate handling, skips
unknown fields without materialising them, and tells each field's JSON token
type, which the coercion rules depend on.  It runs in the JVM and is the
same expression for batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotfeed.functions.text import JSON_BLANK, utf8_text

ITEM_FIELDS = ("rank", "title", "hot_count", "first_crawled", "source")
INTEGRAL_FIELDS = {"rank": "int", "first_crawled": "bigint"}
TEXT_FIELDS = ("title", "hot_count", "source")

REJECT_REASONS = ("null_value", "blank", "not_json", "not_object", "bad_field")

_CORRUPT = "_corrupt"
_PARSE_SCHEMA = ", ".join(f"{f} variant" for f in ITEM_FIELDS) + f", {_CORRUPT} string"
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
}
# Puts quotes around numbers that stand outside strings, so that they read as text.
_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_TEXT_SCHEMA = ", ".join(f"{f} string" for f in TEXT_FIELDS) + f", {_CORRUPT} string"
_DECIMAL_INTEGER = r"^[+-]?[0-9]+$"


def _kind(v: Column) -> Column:
    """JSON token type of a parsed field: absent, null, STRING, BIGINT, DECIMAL(p,s), ..."""
    return (F.when(v.isNull(), F.lit("absent"))
            .when(F.is_variant_null(v), F.lit("null"))
            .otherwise(F.schema_of_variant(v)))


def _is_container(kind: Column) -> Column:
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def _is_number(kind: Column) -> Column:
    return (kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            | kind.startswith("DECIMAL"))


def _integral(v: Column, kind: Column, target: str) -> Column:
    s = F.try_variant_get(v, "$", "string")
    return (F.when(kind.isin("absent", "null"), F.lit(0).cast(target))
            .when(kind == "STRING",
                  F.when(s == "", F.lit(0).cast(target))
                  .when(s.rlike(_DECIMAL_INTEGER), s.try_cast(target)))
            .when(_is_number(kind),
                  F.try_variant_get(v, "$", "decimal(38,18)").try_cast(target)))


def _text(v: Column, kind: Column, written: Column) -> Column:
    return F.when(_is_number(kind), written) \
            .when(~kind.isin("absent", "null") & ~_is_container(kind), v.cast("string"))


def parse_payload(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``value_text`` (UTF-8 text of the payload) and the raw parse ``_parsed``."""
    text = utf8_text(value_col)
    return (df.withColumn("value_text", text)
              .withColumn("_parsed", F.from_json(F.col("value_text"), _PARSE_SCHEMA, _PARSE_OPTIONS)))


def decode(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] | None = None) -> DataFrame:
    """Decode a frame of messages.

    Returns the ``keep`` columns (default: every input column except the
    payload) followed by ``value_text``, the five item fields, ``is_valid``
    and ``reason`` (null for valid rows).  Invalid rows have null fields.
    Row count is unchanged.
    """
    if keep is None:
        keep = tuple(c for c in df.columns if c != value_col)
    parsed = parse_payload(df.select(*keep, value_col), value_col)

    # The parse is materialised behind a generator so that later filters on
    # the validity flag cannot copy the from_json call into themselves.
    parsed = parsed.select(*keep, value_col, "value_text",
                           F.inline(F.array(F.struct(F.col("_parsed").alias("_p")))))
    p = F.col("_p")
    # Each field's token type is projected once; the coercions below read it.
    typed = parsed.select(*keep, value_col, "value_text", "_p",
                          *[_kind(p[f]).alias(f"_k_{f}") for f in ITEM_FIELDS])
    # A number in a text field keeps its spelling (1.50, 1e3): such payloads are read again with quoted numbers.
    numeric = F.lit(False)
    for f in TEXT_FIELDS:
        numeric = numeric | _is_number(F.col(f"_k_{f}"))
    quoted = F.from_json(F.regexp_replace("value_text", _NUMBER, '$1"$2"'), _TEXT_SCHEMA, _PARSE_OPTIONS)
    typed = typed.withColumn("_w", F.when(F.coalesce(numeric, F.lit(False)), quoted))
    fields = {}
    for f in ITEM_FIELDS:
        k = F.col(f"_k_{f}")
        fields[f] = _integral(p[f], k, INTEGRAL_FIELDS[f]) if f in INTEGRAL_FIELDS else _text(p[f], k, F.col("_w")[f])
    coerced = typed.select(*keep, value_col, "value_text", p[_CORRUPT].alias("_corrupt"), p.isNull().alias("_null"),
                           *[fields[f].alias(f) for f in ITEM_FIELDS],
                           *[_is_container(F.col(f"_k_{f}")).alias(f"_c_{f}") for f in TEXT_FIELDS])
    fields_ok = F.lit(True)
    for f in ITEM_FIELDS:
        fields_ok = fields_ok & (F.col(f).isNotNull() if f in INTEGRAL_FIELDS else ~F.col(f"_c_{f}"))

    raw = F.col(value_col)
    text = F.col("value_text")
    plain = F.from_json(text, _TEXT_SCHEMA, _PARSE_OPTIONS)
    reason = (F.when(raw.isNull(), F.lit("null_value"))
              .when(text.rlike(JSON_BLANK), F.lit("blank"))
              .when(F.col("_null") | F.col("_corrupt").isNotNull(),
                    F.when(F.try_parse_json(text).isNotNull(), F.lit("not_object"))
                    # An object that only the typed parse refuses has a field with a repeated name inside.
                    .when(plain.isNotNull() & plain[_CORRUPT].isNull(), F.lit("bad_field"))
                    .otherwise(F.lit("not_json")))
              .when(~fields_ok, F.lit("bad_field")))
    out = coerced.select(*keep, "value_text", reason.alias("reason"), *ITEM_FIELDS) \
        .select(*keep, "value_text", *[F.when(F.col("reason").isNull(), F.col(f)).alias(f) for f in ITEM_FIELDS],
                F.col("reason").isNull().alias("is_valid"), "reason")
    # A second generator keeps filters on is_valid above the coercion, so
    # a filtered job does not evaluate the coercion once in the filter and
    # again in the projection.
    cols = [*keep, "value_text", *ITEM_FIELDS, "is_valid", "reason"]
    return out.select(F.inline(F.array(F.struct(*cols))))


def decode_items(messages: DataFrame) -> DataFrame:
    """Item columns per message: partition, offset, the five fields, is_valid."""
    d = decode(messages.select("partition", "offset", "value"), keep=("partition", "offset"))
    return d.select("partition", "offset", *ITEM_FIELDS, "is_valid")


def valid_items(decoded: DataFrame) -> DataFrame:
    """The project's single filter: keep what decoded, nothing else."""
    return decoded.where(F.col("is_valid")).drop("is_valid", "reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: what did not decode, with its text and reason."""
    return decoded.where(~F.col("is_valid"))
