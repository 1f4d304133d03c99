"""Personal data in texts: fixed patterns, and terms that reveal what the patterns protect.

Besides e-mail addresses, IP addresses, card numbers and phone numbers, a document
can give a person away by words that stand next to them again and again, such as a
name beside its e-mail address. For each protected value and each word near it, the
corpus tells how much of the value's information the word discloses: their pointwise
mutual information over the information content of the value. Words that disclose
more than a threshold are personal data too, wherever they stand in the documents that
hold the value.
"""

from __future__ import annotations

from collections.abc import Callable
import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applogkit.llm.columns import computed
from applogkit.llm.components import keep

# Possessive quantifiers and look-behinds keep the patterns linear on long runs of one class.
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]

#: Characters on either side of a protected value whose words can reveal it.
CONTEXT_CHARS = 60
#: Share of a value's information from which a word counts as revealing it.
DISCLOSURE = 0.8
#: Bits that a word tells at least about a value; one in every fourth document tells fewer, however common the value is.
LEAST_BITS = 2
#: Different surroundings in which word and value must stand together.
MIN_CONTEXTS = 3

#: Results that are gathered before they are added to the others.
BLOCK = 100
#: Characters of the chunks in which places of a text are looked up.
CHUNK_CHARS = 1000

_TERM = r"(?<!\p{L})\p{L}{3,}+"
_MARK, _OTHER = "\u0001", "\u0002"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _gathered(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Arrays of ``kind`` that ``step(at, item)`` gives from left to right, as one array.

    ``step`` also returns the position at which the next item finds itself. Adding to an
    array copies it, so results grow in blocks and the time stays in line with the items.
    """
    def add(a: Column, item: Column) -> Column:
        at, new = step(a.at, item)
        return F.struct(at.alias("at"), F.concat(a.found, new).alias("found"))

    def add_block(blocks: Column, own: Column, k: Column) -> Column:
        at = F.coalesce(F.get(blocks, F.size(blocks) - 1).at, F.lit(0))
        block = F.aggregate(F.slice(own, k, BLOCK), F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("found")), add)
        return F.concat(blocks, F.array(block))

    return _bound(items, lambda own: F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(own), F.lit(1)), F.lit(BLOCK)), F.array().cast(f"array<struct<at:int,found:array<{kind}>>>"),
        lambda blocks, k: add_block(blocks, own, k), lambda blocks: F.flatten(F.transform(blocks, lambda b: b.found))))


def _chunks(text: Column) -> Column:
    """``text`` in chunks of equal length, in which ``_part`` finds a place without counting from the text's begin."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0))


def _part(chunks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text in chunks."""
    first, last = F.floor(start / CHUNK_CHARS).cast("int"), F.floor(end / CHUNK_CHARS).cast("int")
    return F.substring(F.array_join(F.slice(chunks, first + 1, last - first + 1), ""), start - first * CHUNK_CHARS + 1, end - start)


def _matches(text: Column, pattern: str, wanted: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """All wanted matches from left to right, as an array of (start, end, value) in code points."""
    plain = F.when(text.contains(_MARK), F.translate(text, _MARK, _OTHER)).otherwise(text)
    pieces = F.split(F.regexp_replace(plain, f"({pattern})", f"{_MARK}$1{_MARK}"), _MARK, -1)
    match = "struct<start:int,end:int,value:string>"

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        end = at + F.length(x.value)
        found = F.array(F.struct(at.alias("start"), end.alias("end"), x.value.alias("value")))
        return end, F.when(x.hit & wanted(x.value), found).otherwise(F.array().cast(f"array<{match}>"))

    return _gathered(F.transform(pieces, lambda x, k: F.struct(x.alias("value"), (k % 2 == 1).alias("hit"))), match, step)


def _holds(kind: str, value: Column) -> Column:
    """The check that a match of ``kind`` must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), "card": F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(8, 15)}[kind]


def _checked(kind: str) -> Column:
    """The matches in column ``kind`` that pass its check, each with the text around it."""
    def span(m: Column) -> Column:
        begin = F.greatest(m.start - CONTEXT_CHARS, F.lit(0))
        return F.struct(F.lit(kind).alias("kind"), m.start.alias("start"), m.end.alias("end"), m.value.alias("value"),
                        _part(F.col("chunks"), begin, m.end + CONTEXT_CHARS).alias("context"))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,context:string>>")
    return F.coalesce(F.transform(F.filter(kind, lambda m: _holds(kind, m.value)), span), none)


def _may_hold(kind: str, text: Column) -> Column:
    """Whether ``text`` has a match of ``kind``, checked or not."""
    sign = {"email": "@", "phone": "+"}.get(kind)
    found = text.rlike(PATTERNS[kind])
    return text.contains(sign) & found if sign else found


def _may_hold_any(text: Column) -> Column:
    """Whether ``text`` has a match of any kind, checked or not."""
    return F.coalesce(reduce(or_, [_may_hold(kind, text) for kind in PATTERNS]), F.lit(False))


def find_spans(docs: DataFrame) -> DataFrame:
    """Add to (doc_id, text) a ``row_key`` and ``spans``: (kind, start, end, value, context) by kind, then start."""
    text = F.coalesce("text", F.lit(""))
    docs = computed(docs, ["doc_id"], text=text, row_key=F.xxhash64("doc_id", text))
    gates = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    found = computed(docs, ["doc_id", "row_key", "text"], **{
        kind: F.when(gates.get(kind, F.col("text").rlike(pattern)), _matches(F.col("text"), pattern))
        for kind, pattern in PATTERNS.items()})
    any_found = F.coalesce(F.greatest(*[F.size(kind) for kind in PATTERNS]) > 0, F.lit(False))
    found = computed(found, ["doc_id", "row_key", "text", *PATTERNS], chunks=F.when(any_found, _chunks(F.col("text"))))
    return computed(found, ["doc_id", "row_key", "text"], spans=F.concat(*map(_checked, PATTERNS)))


def _revealing_terms(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Hashes of the words that reveal a value which the row holds, as (row_key, terms)."""
    held = spans.select("row_key", F.explode("spans").alias("m")).withColumn("value", F.xxhash64("m.kind", F.lower("m.value")))
    mentions = held.select(
        "value", F.xxhash64("m.context").alias("place"),
        F.greatest(F.col("m.start") - CONTEXT_CHARS, F.lit(0)).alias("origin"), F.col("m.start").alias("from"),
        F.col("m.end").alias("to"), F.explode(_matches(F.col("m.context"), _TERM)).alias("t"), F.length("m.context").alias("size"))
    # A word cut by the edge of the context is not a word; one inside the value is already covered.
    words = mentions.where("(t.start > 0 or origin = 0) and t.end < size").where(
        "origin + t.end <= from or origin + t.start >= to").select(
        "value", "place", F.xxhash64(F.lower("t.value")).alias("term")).distinct()
    words = keep(words)
    places = words.select("value", "place").distinct().groupBy("value").agg(F.count("*").alias("of_value"))
    together = (words.groupBy("value", "term").agg(F.count("*").alias("both"))
                .where(F.col("both") >= MIN_CONTEXTS).join(places, "value"))
    together = keep(together)
    if together.isEmpty():
        return held.select("row_key", F.array("value").alias("terms")).limit(0)
    spread = (docs.select(F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(_TERM), F.lit(0)), lambda w: F.xxhash64(w)))).alias("term"))
        .groupBy("term").agg(F.count("*").alias("of_term")))
    rows = docs.count()
    told = F.log(rows * F.col("both") / (F.col("of_value") * F.greatest("of_term", "both")))
    revealing = together.join(spread, "term").where(
        told >= F.greatest(F.lit(LEAST_BITS * math.log(2)), DISCLOSURE * F.log(rows / F.col("of_value")))).select("value", "term")
    return held.select("row_key", "value").distinct().join(revealing, "value").groupBy("row_key").agg(F.collect_set("term").alias("terms"))


def _places(text: Column, terms: Column) -> Column:
    """Every place in ``text`` of a word whose hash is among ``terms``."""
    return F.when(terms.isNotNull(), _matches(text, _TERM, lambda word: F.array_contains(terms, F.xxhash64(F.lower(word)))))


def _with_terms(spans: Column, places: Column) -> Column:
    """``spans`` as (kind, start, end), then the words at ``places`` that no span covers."""
    def short(s: Column, kind: Column) -> Column:
        return F.struct(kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))

    free = F.filter(places, lambda t: ~F.exists(spans, lambda s: (s.start < t.end) & (s.end > t.start)))
    return F.concat(F.transform(spans, lambda s: short(s, s.kind)), F.coalesce(
        F.transform(free, lambda t: short(t, F.lit("term"))), F.array().cast("array<struct<kind:string,start:int,end:int>>")))


def personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data per document, as (doc_id, spans).

    A span is (kind, start, end) in code points, end exclusive; kinds are email, ip,
    card, phone and term, in this order, then by start. Texts are searched whole; a
    null text counts as empty and has none. Repeated rows get equal results, a null
    doc_id is returned as null, and other columns are not read.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    spans = keep(find_spans(docs).select("doc_id", "row_key", "spans"))
    terms = _revealing_terms(docs, spans.where(F.size("spans") > 0))
    texts = docs.where(_may_hold_any(F.col("text"))).select(F.xxhash64("doc_id", "text").alias("row_key"), "text").join(terms, "row_key")
    places = computed(texts, ["row_key"], places=_places(F.col("text"), F.col("terms"))).dropDuplicates(["row_key"])
    return spans.join(places, "row_key", "left").select("doc_id", _with_terms(F.col("spans"), F.col("places")).alias("spans"))


def redact(documents: DataFrame) -> DataFrame:
    """Documents with each piece of personal data replaced by its kind in brackets.

    Needs the columns doc_id and text. Text outside the spans stays as it is, a null
    text stays null, and all other columns are passed through. Of overlapping spans
    the first one is replaced.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    spans = keep(find_spans(docs).where(F.size("spans") > 0).select("row_key", "spans"))
    known = spans.join(_revealing_terms(docs, spans), "row_key", "left").dropDuplicates(["row_key"])
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    key = F.xxhash64(F.col("row.doc_id").cast("bigint"), F.coalesce("row.text", F.lit("")))
    text = F.col("row.text")
    # Texts without any match stay where they are; only the others meet their spans.
    matched = _may_hold_any(text)
    untouched = rows.where(~matched).select("row.*")
    rows = rows.where(matched).withColumn("row_key", key).join(known, "row_key", "left")
    found = _with_terms(F.col("spans"), _places(text, F.col("terms")))
    edits = F.sort_array(F.transform(found, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), F.concat(F.lit("["), F.upper(s.kind), F.lit("]")).alias("label"))))
    rest = F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit("").alias("label"))

    def cut(chunks: Column) -> Column:
        return _gathered(F.concat(edits, F.array(rest)), "string", lambda at, s: (
            F.when(s.start < at, at).otherwise(s.end),
            F.when(s.start < at, F.array().cast("array<string>")).otherwise(F.array(_part(chunks, at, s.start), s.label))))

    clean = F.array_join(_bound(_chunks(text), cut), "")
    edited = rows.select(F.col("row").withField("text", F.when(F.col("spans").isNull(), text).otherwise(clean)).alias("row"))
    return untouched.union(edited.select("row.*"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def of_kind(kind: str) -> Column:
    """How many of the column ``spans`` are of ``kind``."""
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint")
