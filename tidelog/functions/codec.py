"""JSON record codec: decode log values into typed rows and encode rows as JSON.

Decoding is all JVM-side: the value is checked as UTF-8, parsed once into a
VARIANT with `try_parse_json`, and each declared field is read from it.  Short
objects of plain strings are read with patterns instead, which costs a fraction and
gives the same there.  A
record that fails is not dropped silently: it keeps a `reason`, so the caller
can split the log into a decoded and a rejected DataFrame and go on.

Rules:
- a NULL value, or the JSON text ``null`` (white space around it allowed), is a
  tombstone; its fields are NULL;
- otherwise the value must be a UTF-8 JSON object; a field that is absent or
  JSON null gives NULL; a number or boolean gives its JSON text as it stands
  (``12.50``, ``1e5``); text is kept verbatim (no trimming, case change or
  normalisation); unknown fields are ignored; of a repeated field the last counts;
- reasons, first match wins: ``invalid_utf8``, ``blank`` (empty or white
  space only), ``not_json``, ``not_object`` (array, string, number or
  boolean), ``bad_field`` (an object or array in a declared field) and
  ``bad_enum`` (an enum field present and not exactly one of its names).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.schemas import RecordSpec

# Reject reasons, in the order they are tested.
REASONS = ("invalid_utf8", "blank", "not_json", "not_object", "bad_field", "bad_enum")

# The parser accepts text after a complete value, so a value is parsed as the
# first element of an array that must end with this mark right behind it.
_PARSED, _END = "_json", "#end#"

# A JSON number that is a value, behind everything since the number before it.  Parsing
# would turn 12.50 into 12.5, so numbers are quoted first.  What isn't a valid number
# stays as it is, and fails to parse.
_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
           r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+(?:[,\]}]|$))")
_ALLOW_REPEATED = "spark.sql.variant.allowDuplicateKeys"


_QUOTED, _ZERO = '$1"$2"', "$1 0"

# An object whose members are all strings without escapes.  In one, a quoted name before a
# colon is always a member's.  Longer texts would need a deep stack to match.
_PLAIN, _PLAIN_FIELD, _PLAIN_BYTES = "_plain", "_plain_", 2048
_SPACE, _STRING = r"[ \t\n\r]*+", r'"[^"\\\x00-\x1f]*+"'
_MEMBER = f"{_SPACE}{_STRING}{_SPACE}:{_SPACE}{_STRING}{_SPACE}"
_PLAIN_OBJECT = rf"\A\{{{_MEMBER}(?:,{_MEMBER})*+\}}\z"


def _with_numbers(text: Column, form: str) -> Column:
    """JSON text with its numbers in another form; most payloads have none and are left alone."""
    return F.when(text.rlike(r":\s*-?[0-9]"), F.regexp_replace(text, _NUMBER, form)).otherwise(text)


def _field_type(name: str) -> Column:
    return F.schema_of_variant(F.variant_get(F.col(_PARSED), f"$[0].{name}", "variant"))


def _plain_member(text: Column, name: str) -> Column:
    """The last member called `name` of a plain object; NULL where there is none."""
    found = F.regexp_extract_all(text, F.lit(f'"{name}"{_SPACE}:{_SPACE}"([^"]*+)"'), F.lit(1))
    return F.try_element_at(found, F.lit(-1))


def _field_text(name: str) -> Column:
    return F.when(F.col(_PLAIN), F.col(_PLAIN_FIELD + name)).otherwise(
        F.try_variant_get(F.col(_PARSED), f"$[0].{name}", "string"))


def _parsed(raw: DataFrame, fields: Iterable[str] = (), keep: tuple[str, ...] = (), numbers: str = _QUOTED) -> DataFrame:
    """Envelope rows with their value's text and parsed JSON.

    Given the `fields` that will be read, plain objects get those instead of their JSON."""
    raw.sparkSession.conf.set(_ALLOW_REPEATED, "true")
    text = F.col("value").cast("string")
    fields = list(dict.fromkeys(fields))
    plain = F.coalesce((F.octet_length(text) <= _PLAIN_BYTES) & F.is_valid_utf8(text) & text.rlike(_PLAIN_OBJECT),
                       F.lit(False)) if fields else F.lit(False)
    read = [F.when(F.col(_PLAIN), _plain_member(text, name)).alias(_PLAIN_FIELD + name) for name in fields]
    # The parse runs inside a one-row generator: filters on the decoded columns
    # then cannot be pushed below it, which would inline (and repeat) the parse
    # in every condition that reads it.  Each value is parsed exactly once.
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"),
        "value", *keep, plain.alias(_PLAIN),
    ).select("*", F.inline(F.array(F.struct(text.alias("_text"), *read, F.when(~F.col(_PLAIN), F.try_parse_json(
        F.concat(F.lit("["), _with_numbers(text, numbers), F.lit(f',"{_END}"]')))).alias(_PARSED)))))


def _complete() -> Column:
    """Whether the whole value was parsed."""
    return F.coalesce(
        (F.try_variant_get(F.col(_PARSED), "$[1]", "string") == _END)
        & F.variant_get(F.col(_PARSED), "$[2]", "variant").isNull(), F.lit(False))


def _is_object() -> Column:
    # Once the text parses, it is an object exactly when it opens with a brace.
    return F.ltrim(F.col("_text"), F.lit(" \t\n\r")).startswith("{")


def _judged(spec: RecordSpec) -> tuple[Column, Column]:
    """Of a parsed row, whether it is a tombstone, and the reason to reject it as a record of `spec`."""
    is_null_value = F.col("value").isNull()
    complete = _complete()
    is_null_text = complete & F.coalesce(F.is_variant_null(F.variant_get(F.col(_PARSED), "$[0]", "variant")), F.lit(False))
    tombstone = ~F.col(_PLAIN) & (is_null_value | is_null_text)
    bad_field = F.lit(False)
    for f in spec.fields:
        t = _field_type(f)
        # Variant type names: only OBJECT<...> and ARRAY<...> start with O or A.
        bad_field = bad_field | F.coalesce(F.substring(t, 1, 1).isin("O", "A"), F.lit(False))
    bad_enum = F.lit(False)
    for f, names in spec.enums:
        v = _field_text(f)
        bad_enum = bad_enum | F.coalesce(~v.isin(*names), F.lit(False))
    reason = (
        F.when(F.col(_PLAIN), F.when(bad_enum, "bad_enum"))
        .when(tombstone, F.lit(None).cast("string"))
        .when(~F.is_valid_utf8(F.col("_text")), "invalid_utf8")
        .when(F.col("_text").rlike(r"^\s*$"), "blank")
        .when(~complete, "not_json")
        .when(~_is_object(), "not_object")
        .when(bad_field, "bad_field")
        .when(bad_enum, "bad_enum")
    )
    return tombstone, reason


def decode(raw: DataFrame, spec: RecordSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode envelope rows into typed rows with a `reason` column (NULL when valid).

    Output columns: topic, partition, offset, timestamp, key (UTF-8 text), value
    (raw bytes, kept for the rejected set), the columns `keep`, tombstone, the spec's
    fields, reason.
    """
    tombstone, reason = _judged(spec)
    fields = [F.when(~tombstone, _field_text(f)).alias(f) for f in spec.fields]
    return _parsed(raw, spec.fields, keep).select(
        "topic", "partition", "offset", "timestamp", "key", "value", *keep,
        tombstone.alias("tombstone"), *fields, reason.alias("reason"),
    )


def decoded(raw: DataFrame, spec: RecordSpec) -> DataFrame:
    """The records of `raw` that decode, as typed rows (no reason, no raw value)."""
    return decode(raw, spec).filter(F.col("reason").isNull()).drop("reason", "value")


def rejected(raw: DataFrame, spec: RecordSpec) -> DataFrame:
    """The records of `raw` that fail to decode, unchanged, with their reason."""
    return decode(raw, spec).filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "reason")


def split(raw: DataFrame, spec: RecordSpec) -> tuple[DataFrame, DataFrame]:
    """(decoded, rejected): the two halves of one log, which together cover every record."""
    return decoded(raw, spec), rejected(raw, spec)


def encode_json(*fields: str) -> Column:
    """JSON text of the given columns as one object, in this order, NULLs written out.

    Strings are escaped as JSON requires; other characters stay raw UTF-8.
    """
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def inspect(raw: DataFrame, specs: dict[str, RecordSpec]) -> DataFrame:
    """Envelope rows of several topics, unchanged, with the reason to reject each (NULL when
    valid) and whether it is an order raised.  Each value is parsed once, by its topic's spec."""
    reason = F.lit(None).cast("string")
    for topic, spec in specs.items():
        reason = F.when(F.col("topic") == topic, _judged(spec)[1]).otherwise(reason)
    raised = F.coalesce(_field_text("eventType") == "RAISED", F.lit(False))
    fields = [name for spec in specs.values() for name in spec.fields]
    return _parsed(raw, fields).select("topic", "partition", "offset", "timestamp", "key", "value", reason.alias("reason"),
                               raised.alias("raised"))


_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def members(raw: DataFrame) -> DataFrame:
    """The records whose value is a JSON object, with the name and JSON type of each member.

    Columns: topic, partition, offset, timestamp and `members`, an array of (field,
    json_type) sorted by field.  Of a repeated name the last counts."""
    # The size and form of a number don't matter here, so each is read as 0.
    rows = _parsed(raw, numbers=_ZERO).where(F.is_valid_utf8("_text") & _complete() & _is_object())
    names = F.map_entries(F.variant_get(F.col(_PARSED), "$[0]", "map<string,variant>"))
    kind = F.create_map(*[F.lit(x) for pair in _JSON_TYPES.items() for x in pair])

    def member(entry: Column) -> Column:
        variant_type = F.regexp_extract(F.schema_of_variant(entry["value"]), "^[A-Z]+", 0)
        return F.struct(entry["key"].alias("field"), F.coalesce(kind[variant_type], F.lit("number")).alias("json_type"))

    return rows.select("topic", "partition", "offset", "timestamp", F.array_sort(F.transform(names, member)).alias("members"))
