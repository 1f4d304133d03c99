"""Passages that repeat across documents, by paragraphs that have a run of words in common.

A repeated passage can stand anywhere in a line, so paragraphs are not cut at line ends
but where the words themselves say so: of every 30 neighbouring positions, the one whose
three words hash lowest begins a paragraph of 20 words. A passage of 50 words or more
then has a whole paragraph in common with each of its copies.

Paragraphs are similar when the Jaccard similarity of their sets of five-word shingles
is 0.75 or more. A word that differs inside a paragraph changes five of its 16 shingles,
so similar ones differ at their ends only and share 14 shingles in a row. Whatever shares
such a run is similar, hence runs are joined as they are and nothing has to be compared.
Only paragraphs that repeat their own words can be similar in another way; those few are
compared with each other by their rarest shingles. Components of similar paragraphs
decide what goes: the first document of each keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applogkit.llm.components import connected_components, keep
from applogkit.llm.near_dedup import SIMILARITY_PERCENT, similar_sets
from applogkit.llm.shingles import _ODD, SHINGLE_WORDS, flat_bytes, mix, slices, word_hashes

PARAGRAPH_WORDS, REACH = 20, 30
SHINGLES = PARAGRAPH_WORDS - SHINGLE_WORDS + 1
#: So many common shingles make two paragraphs similar, however many different ones each has.
RUN = -(-2 * SHINGLES * SIMILARITY_PERCENT // (100 + SIMILARITY_PERCENT))


def _any_twice(values: np.ndarray) -> np.ndarray:
    """Whether each row holds some value twice."""
    values = np.sort(values, axis=1)
    return (values[:, 1:] == values[:, :-1]).any(axis=1)


def paragraphs(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Per slice of texts: row, start and end (code points), content hash, shingles and whether words repeat of each distinct paragraph."""
    for begin, end in slices(texts):
        data, offsets = flat_bytes(texts.slice(begin, end - begin))
        words, starts, first = word_hashes(data, offsets)
        if len(words) < REACH + 2:
            continue
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        weight = mix(words[:-2] * _ODD[20] + words[1:-1] * _ODD[21] + words[2:] * _ODD[22])
        view = np.lib.stride_tricks.sliding_window_view(weight, REACH)
        inside = np.flatnonzero(row[:len(view)] == row[REACH + 1:])
        chosen = np.unique(np.concatenate([part + view[part].argmin(axis=1) for part in np.array_split(inside, 1 + len(inside) // 50_000)]))
        chosen = chosen[chosen + PARAGRAPH_WORDS <= first[row[chosen] + 1]]
        runs = np.zeros(len(words) - SHINGLE_WORDS + 1, np.uint64)
        for k in range(SHINGLE_WORDS):
            runs = runs + words[k:len(runs) + k] * _ODD[k + 1]
        shingles = mix(runs)[chosen[:, None] + np.arange(SHINGLES)]
        content = mix((shingles * _ODD[:shingles.shape[1]]).sum(axis=1, dtype=np.uint64))
        _, once = np.unique(np.stack([row[chosen].astype(np.uint64), content]), axis=1, return_index=True)
        once.sort()
        chosen, content, shingles = chosen[once], content[once], shingles[once]
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        last = starts[chosen + PARAGRAPH_WORDS - 1]
        blank = np.flatnonzero(np.isin(data, np.array([32, 9, 10, 11, 12, 13], np.uint8)))
        stop = np.minimum(np.append(blank, len(data))[np.searchsorted(blank, last)], offsets[row[chosen] + 1])
        origin = points[offsets[row[chosen]]]
        # Three words in a row that come twice, or two that come again at once or at the other end.
        twice = _any_twice(weight[chosen[:, None] + np.arange(PARAGRAPH_WORDS - 2)])
        last_pair, loss = PARAGRAPH_WORDS - 2, SHINGLES - RUN
        places = {(i, i + gap) for gap in range(1, loss + 1) for i in range(last_pair - gap + 1)}
        for i, j in places | {(i, last_pair - k) for i in range(loss + 1) for k in range(loss + 1)}:
            twice |= (words[chosen + i] == words[chosen + j]) & (words[chosen + i + 1] == words[chosen + j + 1])
        yield begin + row[chosen], points[starts[chosen]] - origin, points[stop] - origin, content.view(np.int64), shingles, twice


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per paragraph and run of shingles in it, and one with its shingle set if it repeats its own words."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for row, start, end, content, shingles, twice in paragraphs(batch.column(1)):

            def rows(chosen: np.ndarray, key: np.ndarray, sets: pa.Array) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(content[chosen]), pa.array(ids[row[chosen]]), pa.array(start[chosen].astype(np.int32)),
                     pa.array(end[chosen].astype(np.int32)), sets], names=["bucket", "content", "doc_id", "start", "end", "shingles"])

            for first in range(SHINGLES - RUN + 1):
                run = shingles[:, first:first + RUN]
                # A run that repeats a shingle has too few different ones to make paragraphs similar.
                own = ~twice
                own[twice] = ~_any_twice(run[twice])
                own = np.flatnonzero(own)
                key = mix((run[own] * _ODD[30:30 + RUN]).sum(axis=1, dtype=np.uint64))
                yield rows(own, key.view(np.int64), pa.nulls(len(own), pa.list_(pa.int64())))
            repetitive = np.flatnonzero(twice)
            for begin in range(0, len(repetitive), 5_000):
                part = repetitive[begin:begin + 5_000]
                yield rows(part, content[part], pa.array([np.unique(x).view(np.int64) for x in shingles[part]], pa.list_(pa.int64())))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of documents (doc_id, text) that occur in other documents too.

    Returns one row per document, passage and the document that keeps it: doc_id,
    start and end (code points of the text), kept_in (the smallest id among the
    documents that share it) and removed (whether it goes from this document).
    Overlapping paragraphs are joined to one passage.

    * A passage of 50 or more words that is equal elsewhere is always found; one with
      small changes is found where 20 words in a row are similar enough. No similar
      pair of paragraphs is left out.
    * What repeats within one document only is left alone, as are shorter texts,
      null texts and rows without an id. Rows that repeat an id are one document.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    entries = docs.mapInArrow(_entries, "bucket bigint, content bigint, doc_id bigint, start int, end int, shingles array<bigint>")
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = keep(entries.join(shared, "bucket", "left").where("n is not null or shingles is not null").drop("n"))
    centres = members.groupBy("bucket").agg(F.min("content").alias("centre"), F.max("content").alias("other")).where("centre < other")
    links = keep(members.select("bucket", "content").join(centres, "bucket").where("content <> centre")
                 .select(F.col("content").alias("a"), F.col("centre").alias("b")).distinct())
    groups = connected_components(links)
    sets = keep(members.where("shingles is not null").select(F.col("content").alias("node"), "shingles").dropDuplicates(["node"])
                .join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "shingles"))
    more = similar_sets(sets)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    placed = keep(members.select("content", "doc_id", "start", "end").distinct().join(
        groups.select(F.col("node").alias("content"), "component"), "content", "left")
        .select(F.coalesce("component", "content").alias("component"), "doc_id", "start", "end"))
    owners = placed.groupBy("component").agg(F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last")).where("kept_in < last")
    spans = (placed.join(owners, "component").groupBy("doc_id", "kept_in")
             .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    joined = F.aggregate(
        "spans", F.struct(none.alias("done"), F.get("spans", F.lit(0)).alias("open")),
        lambda a, s: F.when(s.start <= a.open.end, F.struct(a.done.alias("done"), F.struct(
            a.open.start.alias("start"), F.greatest(a.open.end, s.end).alias("end")).alias("open")))
        .otherwise(F.struct(F.concat(a.done, F.array(a.open)).alias("done"), s.alias("open"))),
        lambda a: F.concat(a.done, F.array(a.open)))
    return spans.select("doc_id", "kept_in", F.inline(joined)).select(
        "doc_id", "start", "end", "kept_in", (F.col("doc_id") != F.col("kept_in")).alias("removed"))
