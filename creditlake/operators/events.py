"""Validation of topic lines against their event schemas.

Each line is parsed once into Spark's semi-structured VARIANT type, which
keeps the JSON type of every field (integer, decimal, string, boolean,
null).  The checks then run as plain column expressions:

* ``malformed_json`` when the trimmed line is not a JSON object;
* ``missing:F`` for a required field that is absent or null;
* ``type:F`` for a present field of the wrong JSON type, or a timestamp that
  does not parse (``event_id``, ``event_type`` and ``timestamp`` included);
* ``domain:F`` for an enum field holding a string outside its domain.

Absent ``event_id``, ``event_type`` and ``timestamp`` take defaults (a new
UUID, the topic's event type, the landing time).  Extra fields are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.sources import schemas as S

INTEGER_TYPES = ["BIGINT"]
NUMBER_PREFIXES = ("BIGINT", "DOUBLE", "FLOAT", "DECIMAL")
TIMESTAMP_FIELDS = {"timestamp", "emi_due_date"}


def trimmed(line: Column) -> Column:
    """The line without leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(line, r"(?U)^\s+|\s+$", "")


def _field(v: Column, name: str) -> Column:
    """The field as a variant: SQL null when absent, variant null when JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def _json_type(field: Column) -> Column:
    return F.schema_of_variant(field)


#: ISO date, optionally with a time and an offset from UTC.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$"
ISO_OFFSET = r":\d{2}.*(Z|[+-]\d{2}:?\d{2})$"


def _try_ts(text: Column) -> Column:
    """UTC wall-clock time of an ISO timestamp; null for any other text."""
    local = text.try_cast(T.TimestampNTZType())
    shifted = F.to_utc_timestamp(text.try_cast(T.TimestampType()), F.current_timezone()).cast(T.TimestampNTZType())
    return F.when(text.rlike(ISO_TIMESTAMP), F.when(text.rlike(ISO_OFFSET), shifted).otherwise(local))


def parse_value(text: Column) -> Column:
    """The text as a variant if it is exactly one JSON value, else null.

    A parser stops after the first value it completes, which would hide a second
    one on the same line. Wrapped as one field among two, anything behind the
    value breaks the syntax or adds a field.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')))
    fields = F.map_keys(F.try_variant_get(wrapped, "$", "map<string,variant>"))
    return F.when(F.size(fields) == 2, F.try_variant_get(wrapped, "$.v", "variant"))


def parse_object(text: Column) -> Column:
    """The text as a variant if it is exactly one JSON object, else null."""
    value = parse_value(text)
    return F.when(_json_type(value).startswith("OBJECT"), value)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def mend_object(payload: Column, topic: str) -> Column:
    """The event with values put right that are only miswritten.

    A text in an enum field becomes the domain value it equals apart from ASCII case and white
    space around it. A text in a numeric or true/false field becomes the value it spells, if
    that has the type the field needs. Everything else stays.
    """
    fields = S.PAYLOAD_FIELDS[topic]
    domains = [F.lit(text) for f in fields for known in S.ENUM_DOMAINS.get(f.name, [])
               for text in (f"{f.name}={known.lower()}", known)]

    def mend(name: Column, value: Column) -> Column:
        text = trimmed(F.try_variant_get(value, "$", "string"))
        spelled = parse_value(text)
        out = F.when(_json_type(value) != "STRING", value)
        if domains:
            known = F.try_element_at(F.create_map(*domains), F.concat(name, F.lit("="), _ascii_lower(text)))
            out = out.when(known.isNotNull(), known.cast("variant"))
        for kind in (T.LongType(), T.DoubleType(), T.BooleanType()):
            out = out.when(name.isin([f.name for f in fields if f.dataType == kind]) & _has_type(_json_type(spelled), kind), spelled)
        return out.otherwise(value)

    return F.to_variant_object(F.transform_values(F.try_variant_get(payload, "$", "map<string,variant>"), mend))


def _field_columns(topic: str) -> list[Column]:
    """Each field of the topic's schema as a variant (``_v_F``) and its JSON type (``_t_F``)."""
    cols = []
    for f in S.EVENT_HEADER + S.PAYLOAD_FIELDS[topic]:
        field = _field(F.col("payload"), f.name)
        cols += [field.alias(f"_v_{f.name}"), _json_type(field).alias(f"_t_{f.name}")]
    return cols


def _type_ok_cols(kind: T.DataType, name: str) -> Column:
    typ = F.col(f"_t_{name}")
    if name in TIMESTAMP_FIELDS:
        text = F.try_variant_get(F.col(f"_v_{name}"), "$", "string")
        return (typ == "STRING") & _try_ts(text).isNotNull()
    return _has_type(typ, kind)


def _has_type(typ: Column, kind: T.DataType) -> Column:
    """Whether a JSON type suits a field of the schema."""
    if isinstance(kind, T.LongType):
        return typ.isin(*INTEGER_TYPES)
    if isinstance(kind, T.DoubleType):
        ok = None
        for prefix in NUMBER_PREFIXES:
            cond = typ.startswith(prefix)
            ok = cond if ok is None else ok | cond
        return ok
    if isinstance(kind, T.BooleanType):
        return typ == "BOOLEAN"
    return typ == "STRING"


def topic_reasons(topic: str) -> Column:
    """Sorted reasons (possibly empty) over the columns of ``_field_columns``."""
    parts = []
    for f in S.EVENT_HEADER + S.PAYLOAD_FIELDS[topic]:
        absent = F.col(f"_t_{f.name}").isNull() | (F.col(f"_t_{f.name}") == "VOID")
        if f not in S.EVENT_HEADER:
            parts.append(F.when(absent, F.lit(f"missing:{f.name}")))
        parts.append(F.when(~absent & ~_type_ok_cols(f.dataType, f.name),
                            F.lit(f"type:{f.name}")))
        if f.name in S.ENUM_DOMAINS:
            text = F.try_variant_get(F.col(f"_v_{f.name}"), "$", "string")
            parts.append(F.when(~absent & (F.col(f"_t_{f.name}") == "STRING")
                                & ~text.isin(*S.ENUM_DOMAINS[f.name]),
                                F.lit(f"domain:{f.name}")))
    return F.array_sort(F.array_compact(F.array(*parts)))


def _judge_topic(lines: DataFrame, topic: str, mend: bool) -> DataFrame:
    parsed = (lines.withColumn("_text", trimmed(F.col("line")))
              .where(F.length("_text") > 0)
              .withColumn("payload", parse_object(F.col("_text"))))
    if mend:
        parsed = parsed.withColumn("payload", mend_object(F.col("payload"), topic))
    is_object = F.coalesce(_json_type(F.col("payload")).startswith("OBJECT"), F.lit(False))
    fields = parsed.select("*", *_field_columns(topic))
    reasons = F.when(~is_object, F.array(F.lit("malformed_json"))).otherwise(topic_reasons(topic))
    helper = [c for c in fields.columns if c.startswith("_v_") or c.startswith("_t_")]
    judged = (fields.withColumn("reasons", reasons)
              .withColumn("valid", F.size("reasons") == 0)
              .drop("_text", *helper))
    # Later filters on ``valid`` would otherwise be pushed below this
    # projection and repeat the JSON parse inside every field check; a filter
    # cannot pass a generator, so each line is parsed exactly once.
    return judged.select(F.inline(F.array(F.struct(*judged.columns))))


def judge_lines(lines: DataFrame, topic: str | None = None, mend: bool = False) -> DataFrame:
    """Add ``payload`` (parsed line), ``valid`` and ``reasons`` to non-blank lines.

    ``lines`` needs a ``line`` column and, unless ``topic`` is given, a
    ``topic`` column naming each line's topic; lines of other topics are
    dropped.  Blank lines are dropped.  With ``mend``, miswritten values are put
    right first (see ``mend_object``).
    """
    if topic:
        return _judge_topic(lines, topic, mend)
    parts = [_judge_topic(lines.where(F.col("topic") == t), t, mend) for t in S.RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landed_rows(judged: DataFrame, topic: str, new_id: Column | None = None,
                landed_at: Column | None = None) -> DataFrame:
    """Raw-table rows of the valid lines, defaults filled, year/month derived.

    Events without an id or time get ``new_id`` and ``landed_at``, by default a new UUID and the present.
    """
    v = F.col("payload")
    header = [
        F.coalesce(F.try_variant_get(v, "$.event_id", "string"), new_id if new_id is not None else F.expr("uuid()"))
        .alias("event_id"),
        F.coalesce(F.try_variant_get(v, "$.event_type", "string"),
                   F.lit(S.EVENT_TYPES[topic])).alias("event_type"),
        F.coalesce(_try_ts(F.try_variant_get(v, "$.timestamp", "string")),
                   landed_at if landed_at is not None else F.localtimestamp()).alias("timestamp"),
    ]
    payload = []
    for f in S.PAYLOAD_FIELDS[topic]:
        if f.name in TIMESTAMP_FIELDS:
            payload.append(_try_ts(F.try_variant_get(v, f"$.{f.name}", "string")).alias(f.name))
        else:
            payload.append(F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString())
                           .alias(f.name))
    return add_partition_columns(judged.where("valid").select(*header, *payload))


def add_partition_columns(events: DataFrame) -> DataFrame:
    """String ``year`` and zero-padded ``month`` of each event's timestamp."""
    return events.select("*", F.date_format("timestamp", "yyyy").alias("year"),
                         F.date_format("timestamp", "MM").alias("month"))
