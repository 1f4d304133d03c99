"""Strict decoding of JSON log payloads with explicit schemas.

A payload decodes when it is one JSON object with double-quoted names and
strings and nothing after it. Field names match exactly; unknown fields are
ignored; a missing or null field is null. Number fields are read as text and
converted afterwards, so ``12``, ``"12"`` and ``1.5`` all decode (fractions cut
toward zero) while ``"soon"`` makes the payload malformed.

The payload is parsed once per row: the parsed struct is produced by a
generator (``inline``), so later filters and projections read its fields
instead of re-running ``from_json``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applogkit.functions.text import truncated_long

PARSED = "_parsed"

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
}


@dataclass(frozen=True)
class PayloadField:
    """One payload field: JSON name, output column, and numeric type if any."""

    json_name: str
    column: str
    numeric: str | None = None  # "bigint" or "int"


HEADER = (
    PayloadField("userId", "user_id"),
    PayloadField("appId", "app_id"),
    PayloadField("appPlatform", "app_platform"),
)

STARTUP_FIELDS = HEADER + (
    PayloadField("appVersion", "app_version"),
    PayloadField("startTimeInMs", "start_time_ms", "bigint"),
    PayloadField("activeTimeInMs", "active_time_ms", "bigint"),
    PayloadField("city", "city"),
)

PAGE_FIELDS = HEADER + (
    PayloadField("pageViewCntInSession", "page_view_cnt_in_session", "int"),
    PayloadField("currentPage", "current_page"),
    PayloadField("pageVisitIndex", "page_visit_index", "int"),
    PayloadField("nextPage", "next_page"),
    PayloadField("stayDurationInSecs", "stay_duration_secs", "bigint"),
    PayloadField("createTimeInMs", "create_time_ms", "bigint"),
)

ERROR_FIELDS = HEADER + (
    PayloadField("errorMajor", "error_major"),
    PayloadField("errorInDetail", "error_in_detail"),
    PayloadField("createTimeInMs", "create_time_ms", "bigint"),
)


def materialize(df: DataFrame, *columns: Column) -> DataFrame:
    """Add computed columns through a generator so each is evaluated once per row.

    Filters on generator outputs cannot be pushed below the generator, so the
    optimizer never copies an expensive expression (JSON parsing, regular
    expressions) into a pushed-down predicate.
    """
    carried = [F.col(c) for c in df.columns]
    return df.select(F.inline(F.array(F.struct(*carried, *columns))))


def whole_json(text: Column, kind: str, options: dict[str, str]) -> Column:
    """The value of a JSON text, read as Spark type ``kind``; null when it is not one or anything follows it.

    The reader itself stops after the first value. So the text is read as the only
    element of a list, and a name made from the text's hash comes after it: whatever
    follows the value adds an element or a name, or hides that last name.
    """
    last = F.xxhash64(text).cast("string")
    read = F.from_json(F.concat(F.lit('{"value":['), text, F.lit('],"'), last, F.lit('":[]}')),
                       f"map<string,array<{kind}>>", options)

    def only_value(names: Column) -> Column:
        values = F.try_element_at(names, F.lit("value"))
        return F.when((F.size(names) == 2) & F.map_contains_key(names, last) & (F.size(values) == 1), F.get(values, F.lit(0)))

    # As the element of an array, the parsed text is named and so read once.
    return F.get(F.transform(F.array(read), only_value), F.lit(0))


def parse_payload(df: DataFrame, fields: tuple[PayloadField, ...], message: str = "message") -> DataFrame:
    """Add a struct column ``_parsed`` holding the text-typed payload fields, parsed once per row.

    It is null when the message is not one strict JSON object.
    """
    kind = ",".join(f"`{f.json_name}`:string" for f in fields)
    return materialize(df, whole_json(F.col(message), f"struct<{kind}>", JSON_OPTIONS).alias(PARSED))


def decode_payload(df: DataFrame, fields: tuple[PayloadField, ...], message: str = "message",
                   number_default: int | None = None, extra: tuple[Column, ...] = (),
                   keep_texts: bool = False) -> DataFrame:
    """Parse the payload and add its typed fields plus ``object_ok`` and ``numbers_ok``.

    ``object_ok``: the text is one strict JSON object. ``numbers_ok``: no present
    number field holds text that is not a number. Typed values and flags come out
    of a generator, each computed once; ``extra`` columns may use ``_parsed``.
    With ``keep_texts`` the raw text of each number field stays as ``_txt_<column>``.
    """
    parsed = parse_payload(df, fields, message)
    p = F.col(PARSED)
    carried = [c for c in df.columns]
    texts = [p.getField(f.json_name).alias("_txt_" + f.column) for f in fields if f.numeric]
    typed = materialize(
        parsed.select(*carried, PARSED),
        p.isNotNull().alias("object_ok"),
        *typed_fields(p, fields, None),
        *texts,
        *extra,
    ).drop(PARSED)
    ok = F.lit(True)
    for f in fields:
        if f.numeric:
            ok = ok & (F.col("_txt_" + f.column).isNull() | F.col(f.column).isNotNull())
    out = typed.withColumn("numbers_ok", ok)
    if number_default is not None:
        for f in fields:
            if f.numeric:
                out = out.withColumn(f.column, F.coalesce(F.col(f.column), F.lit(number_default).cast(f.numeric)))
    if keep_texts:
        return out
    return out.drop(*["_txt_" + f.column for f in fields if f.numeric])


def typed_fields(parsed: Column, fields: tuple[PayloadField, ...], number_default: int | None = None) -> list[Column]:
    """Output columns of the payload, numbers converted from their text."""
    out = []
    for f in fields:
        raw = parsed.getField(f.json_name)
        if f.numeric is None:
            out.append(raw.alias(f.column))
            continue
        value = truncated_long(raw)
        if f.numeric == "int":
            value = value.try_cast("int")
        else:
            value = value.cast("bigint")
        if number_default is not None:
            value = F.coalesce(value, F.lit(number_default).cast(f.numeric))
        out.append(value.alias(f.column))
    return out
