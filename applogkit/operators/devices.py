"""Cleaning and JSON reshaping of device status reports and other exported tables.

Device reports arrive as text: ids with spaces, numbers with signs or words,
JSON arrays and objects that may be single-quoted, cut off or not JSON at all.
Every job keeps one output per input value and turns what cannot be read into
null, 0 or no row, as each function states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applogkit.config import ID_WIDTH
from applogkit.functions.payloads import whole_json
from applogkit.functions.text import strict_long, zero_pad

# JSON reading of report fields: single quotes are accepted.
LENIENT_JSON = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# The JSON reader rewrites numbers (1.50 becomes 1.5), so they are read as strings
# that begin with this mark, a character reserved for private use.
_NUMBER_MARK = "\uf8ffnumber "
# What stands before the next number (no number begins in it, or only inside a string), and that number.
_NEXT_NUMBER = (r"""\G((?:[^"'0-9-]++|"(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+')*+)"""
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\r\n]*+[,}\]])")


def normalize_ids(reports: DataFrame, ref_col: str = "device_ref", width: int = ID_WIDTH) -> DataFrame:
    """device_key: the reference without U+0020 spaces, zero-padded to ``width``, never cut."""
    cleaned = F.replace(F.coalesce(F.col(ref_col), F.lit("")), F.lit(" "), F.lit(""))
    return reports.select("report_id", zero_pad(cleaned, width).alias("device_key"))


def coerce_numeric_columns(reports: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Dirty columns to 64-bit integers; anything but a plain signed integer becomes 0.

    ``columns`` maps a source column to its output name. The rule follows the
    column's type: integral columns keep their values (null becomes 0), text must
    be an optional sign and ASCII digits, and any other type is judged by its
    text form (so 2.5 and 2.0 both become 0).
    """
    types = dict(reports.dtypes)

    def as_long(src: str) -> Column:
        if types[src] in ("tinyint", "smallint", "int", "bigint"):
            value = F.col(src).cast("bigint")
        else:
            value = strict_long(F.col(src).cast("string"))
        return F.coalesce(value, F.lit(0).cast("bigint"))

    return reports.select("report_id", *[as_long(src).alias(dst) for src, dst in columns.items()])


def json_string_array(text: Column) -> Column:
    """A JSON array of strings (single quotes accepted), or null when the text is not one."""
    return whole_json(text, "array<string>", LENIENT_JSON)


def explode_json_arrays(reports: DataFrame, col: str = "installed_apps", out: str = "app_id") -> DataFrame:
    """One row per element of a JSON-array column, with its 0-based position."""
    return reports.select("report_id", F.posexplode(json_string_array(F.col(col))).alias("pos", out)) \
        .select("report_id", F.col("pos").cast("int").alias("pos"), out)


def json_object_entries(text: Column) -> Column:
    """A JSON object's top-level (key, value) entries, one per name, the last occurrence winning.

    Single quotes are accepted. String values keep their text; numbers, booleans,
    objects and arrays keep their JSON text without white space, digits as written. A text that is
    not a JSON object gives null. The parsed map keeps repeated names in input
    order, so an entry is kept only when no later entry has its name.
    """
    marked = F.regexp_replace(text, "(?s)" + _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')
    entries = F.map_entries(whole_json(marked, "map<string,string>", LENIENT_JSON))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)),
                                                    lambda later: later.getField("key") == e.getField("key")))
    return F.transform(last, lambda e: F.struct(
        e.getField("key").alias("key"),
        F.regexp_replace(e.getField("value"), f'"?{_NUMBER_MARK}([0-9.eE+-]+)"?', "$1").alias("value")))


def flatten_json_objects(reports: DataFrame, col: str = "settings") -> DataFrame:
    """One row per distinct top-level name of a JSON-object column: name and value text."""
    return reports.select("report_id", F.inline(json_object_entries(F.col(col)))).select(
        "report_id", F.col("key").alias("name"), "value")


def lift_json_fields(reports: DataFrame, names: dict[str, str], col: str = "settings") -> DataFrame:
    """Chosen top-level names of a JSON-object column as columns; missing or bad JSON gives null.

    ``names`` maps a JSON name (taken whole, dots included) to an output column.
    """
    entries = json_object_entries(F.col(col))

    def value_of(name: str) -> Column:
        match = F.filter(entries, lambda e: e.getField("key") == F.lit(name))
        return F.try_element_at(match, F.lit(1)).getField("value")

    return reports.select("report_id", *[value_of(name).alias(out) for name, out in names.items()])


# JSON export options: null fields are written, not omitted.
EXPORT_JSON = {"ignoreNullFields": "false"}


def export_json_lines(rows: DataFrame, columns: list[str], key: str) -> DataFrame:
    """One compact JSON object per row, keys in ``columns`` order, nulls written."""
    return rows.select(key, F.to_json(F.struct(*columns), EXPORT_JSON).alias("json"))


def export_json_envelopes(rows: DataFrame, group_cols: list[Column], order_cols: list[str],
                          item_cols: list[str]) -> DataFrame:
    """Pack each group's rows, in order, into ``{data:[...]}`` (the key unquoted on purpose).

    The envelope is the report's output row, so each group is gathered whole;
    the sort inside it is ``sort_array`` on (order columns, JSON item).
    """
    item = F.to_json(F.struct(*item_cols), EXPORT_JSON)
    packed = rows.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order_cols], item.alias("_j")))).alias("_items"),
        F.count(F.lit(1)).alias("visits"))
    body = F.array_join(F.transform(F.col("_items"), lambda x: x.getField("_j")), ",")
    return packed.withColumn("envelope", F.concat(F.lit("{data:["), body, F.lit("]}"))).drop("_items")
