"""Find licence statements and texts in documents by patience alignment.

A document's words are aligned with each licence wording around the words that hint at
one. Words that occur once in both anchor the alignment; the longest series of anchors
in the same order is kept, and the gaps between them are aligned in the same way. The
share of the wording's words that found a partner is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applogkit.llm.license_texts import NAMES, OPENINGS, TEXTS

COVERAGE = 0.75
#: Words that every wording contains one of; texts without any are not aligned.
HINTS = ["licensed", "license", "licence", "released", "distributed", "permission", "redistribution", "redistribute",
         "unencumbered", "mozilla"]
_WORD = re.compile(r"[^\W_]+(?:[.'\-][^\W_]+)*")


def words_of(text: str) -> list[str]:
    """Lower-cased words of a text."""
    return _WORD.findall(text.lower())


def wordings() -> list[tuple[str, list[str], set[str]]]:
    """Every wording as (licence, words, words that must be found)."""
    named = [(k, words_of(f"{opening} {name}"), set(needed.split())) for k, (name, needed) in NAMES.items() for opening in OPENINGS]
    return [(k, words_of(text), {w for w in ("2", "3") if w in words_of(text)}) for k, text in TEXTS.items()] + named


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Positions of equal words in both lists, rising in both, by patience alignment."""
    found: list[tuple[int, int]] = []
    open_gaps = [(0, len(a), 0, len(b))]
    while open_gaps:
        i, j, k, m = open_gaps.pop()
        while i < j and k < m and a[i] == b[k]:
            found.append((i, k))
            i, k = i + 1, k + 1
        while i < j and k < m and a[j - 1] == b[m - 1]:
            j, m = j - 1, m - 1
            found.append((j, m))
        often_a, often_b = Counter(a[i:j]), Counter(b[k:m])
        place = {w: n for n, w in enumerate(b[k:m], k) if often_b[w] == 1}
        anchors = [(n, place[w]) for n, w in enumerate(a[i:j], i) if often_a[w] == 1 and w in place]
        series = _rising(anchors)
        found += series
        edges = [(i - 1, k - 1), *series, (j, m)]
        if series:
            open_gaps += [(p + 1, q, s + 1, t) for (p, s), (q, t) in zip(edges, edges[1:]) if p + 1 < q and s + 1 < t]
    return sorted(found)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence whose second numbers rise."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for n, (_, y) in enumerate(pairs):
        pile = bisect_left(tops, y)
        before.append(last[pile - 1] if pile else -1)
        tops[pile:pile + 1], last[pile:pile + 1] = [y], [n]
    at, out = (last[-1] if last else -1), []
    while at >= 0:
        out.append(pairs[at])
        at = before[at]
    return out[::-1]


def licenses_in(text: str, known: list[tuple[str, list[str], set[str]]]) -> list[tuple[str, float, int, int]]:
    """Licences found in a text as (licence, coverage, start, end), best first where they overlap."""
    spots = list(_WORD.finditer(text))
    words = [m[0].lower() for m in spots]
    hints: dict[str, list[int]] = {}
    for n, w in enumerate(words):
        if w in HINTS:
            hints.setdefault(w, []).append(n)
    found = []
    for name, wording, needed in known:
        slack, tried = 2 + len(wording) // 4, set()
        for offset, hint in enumerate(wording):
            for at in hints.get(hint, []):
                begin = max(0, at - offset - slack)
                if begin // (slack + 1) in tried:
                    continue
                tried.add(begin // (slack + 1))
                pairs = align(words[begin:at - offset + len(wording) + slack], wording)
                coverage = len(pairs) / len(wording)
                if coverage >= COVERAGE and needed <= {wording[k] for _, k in pairs}:
                    found.append((coverage * len(wording), name, coverage, begin + pairs[0][0], begin + pairs[-1][0]))
    taken: list[tuple[str, float, int, int]] = []
    for _, name, coverage, first, last in sorted(found, key=lambda x: (-x[0], -x[2], x[3], x[1])):
        start, end = spots[first].start(), spots[last].end()
        if all(end <= s or start >= e for _, _, s, e in taken):
            taken.append((name, coverage, start, end))
    return sorted(taken, key=lambda x: x[2])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence statements and texts in documents (doc_id, text).

    Returns one row per finding: doc_id, license, coverage (share of the known wording
    that was found, 0.75 or more) and its place in the text (start, end, in code
    points). Texts are searched whole. Null texts and those without a licence give no
    row; repeated rows repeat their findings, and other columns are not read.
    """
    known = wordings()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *hit) for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True) for hit in licenses_in(text, known)]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "license", "coverage", "start", "end"])

    hinted = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where(F.col("text").rlike("(?i)" + "|".join(HINTS)))
    return hinted.mapInArrow(scan, "doc_id bigint, license string, coverage double, start int, end int")
