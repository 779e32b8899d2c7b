"""Strict decoding of JSON message payloads into the canonical fields.

A payload must hold one JSON object written with double quotes and without
NaN or infinities; text after the object is ignored.  Keys are
case-sensitive and only the message keys are allowed.  Integer fields accept
64-bit integers, decimals (truncated toward zero) and text made of an
optional sign and digits; an explicit null or empty text reads as 0.  Text
fields accept strings, numbers and booleans (as their JSON text).  Anything
else rejects the whole record.

The work is JVM-side and needs two parses per record:

* ``from_json`` into a struct whose fields are ``VARIANT`` keeps the JSON type
  of every value (so ``"7"``, ``7`` and ``7.9`` can be told apart), applies
  last-wins to repeated keys and flags broken text in a corrupt-record column;
* ``json_object_keys`` lists the top-level keys for the unknown-key check.

:func:`decode_frame` evaluates the rules in stages (parse, inspect each
field once, convert, classify) so no inspection is repeated per rule;
:func:`decode_payload` gives the same result as a single column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import model


def _parse_schema(keys: tuple[str, ...], kind: str = "variant") -> str:
    return f"struct<{', '.join(f'{k} {kind}' for k in keys)}, _corrupt_record string>"


# Strict JSON: Spark's reader is lenient on a few points by default.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

BYTE_ORDER_MARK = "﻿"

INTEGER_KEYS = ("id", "process_id", "client_id")
TEXT_KEYS = ("type", "message", "rawDatetime")

_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_SCALAR_KINDS = _NUMBER_KINDS + ("BOOLEAN", "STRING")


def parse_payload(value: Column, keys: tuple[str, ...] = model.KNOWN_KEYS) -> Column:
    """Parse JSON text into a struct of VARIANT fields (one per known key)."""
    return F.from_json(value, _parse_schema(keys), PARSE_OPTIONS)


def without_mark(value: Column) -> Column:
    """The text without one leading byte-order mark."""
    return F.regexp_replace(value, f"^{BYTE_ORDER_MARK}", "")


# --- stage 1: inspect each parsed field once ---------------------------------

def _inspections(value: Column, parsed: Column, relaxed: bool = False) -> dict[str, Column]:
    """Columns describing the parse: per key its JSON kind (null when the key
    is missing), its text and, for integer keys, its 64-bit value."""
    out = {}
    read = model.WIRE_KEYS if relaxed else model.KNOWN_KEYS
    for key in read:
        v = parsed.getField(key)
        out[f"_k_{key}"] = F.schema_of_variant(v)
        if key in TEXT_KEYS:
            out[f"_s_{key}"] = F.try_variant_get(v, "$", "string")
        if key in INTEGER_KEYS:
            out[f"_s_{key}"] = F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
            out[f"_n_{key}"] = F.try_variant_get(v, "$", "bigint")
    corrupt = parsed.getField("_corrupt_record").isNotNull()
    out["_corrupt"] = corrupt
    out["_blank"] = parsed.isNull()
    # Only broken text needs the second opinion: is it valid JSON of another kind?
    out["_other_json"] = F.when(corrupt, F.try_parse_json(value).isNotNull()
                                | F.json_array_length(value).isNotNull())
    # VARIANT refuses a field whose object repeats a key, though its text is sound.
    texts = F.from_json(value, _parse_schema(read, "string"), PARSE_OPTIONS)
    out["_repeats"] = F.coalesce(F.when(corrupt, texts.getField("_corrupt_record").isNull()), F.lit(False))
    out["_bom"] = value.startswith(BYTE_ORDER_MARK)
    out["_null"] = value.isNull()
    if relaxed:
        return out | {"_unknown": F.lit(False)}
    keys = F.json_object_keys(value)
    known = F.array(*[F.lit(k) for k in model.KNOWN_KEYS])
    # As many keys as fields found: all are known.
    found = sum((parsed.getField(k).isNotNull().cast("int") for k in read), F.lit(0))
    out["_unknown"] = F.when(F.size(keys) != found, F.size(F.array_except(keys, known)) > 0).otherwise(F.lit(False))
    return out


# --- stage 2: convert fields ----------------------------------------------------

def _integer(kind: Column, text: Column, number: Column) -> tuple[Column, Column]:
    value = (F.when(kind.isNull(), F.lit(None).cast("bigint"))
             .when(kind == "VOID", F.lit(0).cast("bigint"))
             .when(kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL"), number)
             .when(kind == "STRING",
                   F.when(text == "", F.lit(0).cast("bigint"))
                   .when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))))
    return value, kind.isNotNull() & value.isNull()


def _text(kind: Column, text: Column) -> tuple[Column, Column]:
    value = F.when(kind.isin(*_SCALAR_KINDS) | kind.startswith("DECIMAL"), text)
    return value, kind.startswith("OBJECT") | kind.startswith("ARRAY")


def _conversions(c, relaxed: bool = False) -> dict[str, Column]:
    """Field values and a combined bad-value flag from stage-1 columns ``c``."""
    out, bad = {}, F.lit(False)
    for key in model.WIRE_KEYS:
        kind, text = c(f"_k_{key}"), c(f"_s_{key}")
        if key in INTEGER_KEYS:
            value, is_bad = _integer(kind, text, c(f"_n_{key}"))
        else:
            value, is_bad = _text(kind, text)
        out[f"_v_{key}"] = value
        bad = bad | F.coalesce(is_bad, F.lit(False))
    bad = bad | c("_repeats")
    if not relaxed:
        stamp = c(f"_k_{model.PROCESSING_KEY}")
        bad = bad | (stamp.isNotNull() & (stamp != "VOID"))
    out["_bad"] = bad
    return out


# --- stage 3: classify ----------------------------------------------------------

def _verdict(c) -> tuple[Column, Column, Column]:
    """(outcome, reason, values) from stage-1/2 columns ``c``."""
    values = {model.WIRE_TO_COLUMN[k]: c(f"_v_{k}") for k in model.WIRE_KEYS}
    all_null = None
    for v in values.values():
        all_null = v.isNull() if all_null is None else all_null & v.isNull()
    broken = c("_corrupt") & ~c("_repeats")
    syntax = ~c("_null") & (c("_bom") | (broken & ~F.coalesce(c("_other_json"), F.lit(False))))
    not_object = c("_null") | c("_blank") | broken
    reason = (F.when(syntax, F.lit(model.SYNTAX))
              .when(not_object, F.lit(model.NOT_OBJECT))
              .when(c("_unknown"), F.lit(model.UNKNOWN_KEY))
              .when(c("_bad"), F.lit(model.BAD_VALUE))
              .when(all_null, F.lit(None).cast("string"))
              .when(values["id"].isNull(), F.lit(model.NULL_ID)))
    outcome = (F.when(reason.isNotNull(), F.lit(model.REJECTED))
               .when(all_null, F.lit(model.EMPTY))
               .otherwise(F.lit(model.KEPT)))
    return outcome, reason, values


def _classified(c) -> list[Column]:
    """outcome, reason and the canonical fields (null unless kept)."""
    outcome, reason, values = _verdict(c)
    kept = outcome == model.KEPT
    return [outcome.alias("outcome"), reason.alias("reason"),
            *[F.when(kept, v).alias(name) for name, v in values.items()]]


def decode_frame(df: DataFrame, value: str = "value", parsed: str | None = None,
                 extra: dict[str, Column] | None = None, relaxed: bool = False) -> DataFrame:
    """Append ``outcome, reason`` and the six canonical fields to ``df``.

    ``parsed`` may name a column already holding :func:`parse_payload` of
    ``value``.  ``extra`` adds more columns computed from the row (for
    instance from the parsed payload) alongside the decode.  ``relaxed``
    ignores unknown keys and the processing time, whatever they hold.

    Each stage is one struct column, which keeps the plan small for the
    optimizer.  The results leave through a one-row ``inline`` generator:
    a later filter on them (``outcome = 'kept'``) then stays after the
    decode instead of being pushed below it, where it would parse every
    payload a second time.
    """
    keep = [c for c in df.columns if c != "_parsed"]
    if parsed is None:
        parsed = "_parsed"
        df = df.withColumn(parsed, parse_payload(F.col(value), model.WIRE_KEYS if relaxed else model.KNOWN_KEYS))
    inspections = _inspections(F.col(value), F.col(parsed), relaxed)
    stage1 = df.withColumn("_i", F.struct(*[c.alias(n) for n, c in inspections.items()]))
    conversions = _conversions(lambda n: F.col("_i").getField(n), relaxed)
    stage2 = stage1.withColumn("_c", F.struct(*[c.alias(n) for n, c in conversions.items()]))

    def field(n: str) -> Column:
        return F.col("_c").getField(n) if n in conversions else F.col("_i").getField(n)

    outcome, reason, values = _verdict(field)
    stage3 = stage2.withColumn("_o", F.struct(outcome.alias("outcome"), reason.alias("reason")))
    kept = F.col("_o.outcome") == model.KEPT
    outputs = ([F.col("_o.outcome").alias("outcome"), F.col("_o.reason").alias("reason")]
               + [F.when(kept, v).alias(name) for name, v in values.items()]
               + [c.alias(n) for n, c in (extra or {}).items()])
    return stage3.select(*keep, F.inline(F.array(F.struct(*outputs))))


def decode_payload(value: Column, parsed: Column | None = None) -> Column:
    """The decode of one payload column as a single struct expression:
    ``struct<outcome, reason, id, type, message, rawDatetime, processId, clientId>``."""
    p = parse_payload(value) if parsed is None else parsed
    stage1 = _inspections(value, p)
    stage2 = _conversions(lambda n: stage1[n])
    merged = {**stage1, **stage2}
    return F.struct(*_classified(lambda n: merged[n]))
