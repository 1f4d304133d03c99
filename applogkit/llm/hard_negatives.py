"""Hard negatives: for an anchor and a vector of its label, the best vectors of other labels that score almost as high.

Anchors meet all vectors in blocks. A block keeps only what can still matter: first the
best vectors of the anchor's own label, then, for the score of each of these positives,
the best negatives below it. What is left is sorted by (anchor, falling score, id) within
partitions, and one pass over that order opens a window at each positive and hands the
negatives that follow to the open windows, so no anchor's vectors are ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from applogkit.llm.components import keep

POSITIVES, NEGATIVES = 5, 5
#: A negative reaches at least this many hundredths of the positive's score.
LEAST_PERCENT = 80
#: Anchors that one task holds, and parts into which the vectors they meet are dealt. A fixed
#: number of parts keeps the candidates of an anchor bounded, however many vectors there are.
ANCHORS, PARTS = 8_192, 16
_SCORES = 4_000_000
_LOW, _HIGH = -(2**63), 2**63 - 1


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; in floating point where that is exact, as it is much faster."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * anchors.shape[1]
    if largest < 2**53:
        return (anchors.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return anchors @ vectors.T


class _Best:
    """The first few vectors of each window of each anchor in one block: (window, score, id) by falling score, then id."""

    def __init__(self, anchors: pa.Table, same_label: bool, count: int) -> None:
        self.ids, self.labels = (anchors.column(c).to_numpy() for c in ("vec_id", "label"))
        self.vectors = _matrix(anchors)
        tops = anchors.column("tops").to_pylist()
        self.slots = max(map(len, tops), default=0)
        # A missing window is one that nothing fits.
        self.top = np.array([t + [_LOW] * (self.slots - len(t)) for t in tops], np.int64).reshape(len(tops), self.slots)
        self.open = np.array([[k < len(t) for k in range(self.slots)] for t in tops], bool).reshape(self.top.shape)
        self.same_label, self.count = same_label, count
        self.found = np.zeros((3, 0), np.int64)
        self.floor = np.full(self.top.size, _LOW)

    def add(self, rows: pa.Table) -> None:
        ids, labels, vectors = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows)
        step = max(1, _SCORES // max(len(self.ids), 1))
        for begin in range(0, len(ids), step):
            part = slice(begin, begin + step)
            score = _scores(self.vectors, vectors[part])
            fits = ((self.labels[:, None] == labels[part]) == self.same_label) & (self.ids[:, None] != ids[part])
            for slot in range(self.slots):
                self._take(slot, score, fits, ids[part])

    def _take(self, slot: int, score: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        top = self.top[:, slot, None]
        window = np.arange(len(self.ids)) * self.slots + slot
        fits = fits & self.open[:, slot, None] & (score <= top) & (score >= self.floor[window, None])
        if not self.same_label:
            fits &= 100.0 * score >= float(LEAST_PERCENT) * top
        if score.shape[1] > self.count:
            inside = np.where(fits, score, _LOW)
            fits &= score >= np.partition(inside, -self.count, axis=1)[:, -self.count, None]
        anchor, row = np.nonzero(fits)
        found = np.concatenate([self.found, [window[anchor], score[anchor, row], ids[row]]], axis=1)
        found = found[:, np.lexsort((found[2], ~found[1], found[0]))]
        first = np.searchsorted(found[0], found[0])
        rank = np.arange(found.shape[1]) - first
        self.found = found[:, rank < self.count]
        full = found[:, rank == self.count - 1]
        self.floor[full[0]] = full[1]

    def result(self) -> pa.RecordBatch:
        anchor = self.ids[self.found[0] // self.slots] if self.slots else self.found[0]
        different = np.unique(np.stack([anchor, self.found[1], self.found[2]]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in different], names=["anchor_id", "score", "vec_id"])


def _matrix(rows: pa.Table) -> np.ndarray:
    return np.array(rows.column("vector").combine_chunks().flatten(), np.int64).reshape(len(rows), -1)


def _best_of_blocks(anchors: DataFrame, rows: DataFrame, same_label: bool, count: int, blocks: int) -> DataFrame:
    """Per anchor, part of the rows and entry of ``tops``, the ``count`` best rows that score no more than that entry."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    everywhere = rows.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                             F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(PARTS)).cast("int").alias("part"), F.lit(1).alias("side"),
                             "vec_id", "label", "vector", F.array().cast("array<bigint>").alias("tops"))
    held = anchors.select(block.cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"),
                          F.lit(0).alias("side"), "vec_id", "label", "vector", "tops")
    met = held.unionByName(everywhere).withColumn("size", F.size("vector"))
    keys = ["size", "block", "part"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, anchors, best = None, [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            of_row = np.stack([table.column(c).to_numpy() for c in (*keys, "side")])
            cuts = np.flatnonzero((of_row[:, 1:] != of_row[:, :-1]).any(axis=0)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(table)], strict=True):
                if begin == end:
                    continue
                *here, side = of_row[:, begin].tolist()
                if here != cell:
                    if best:
                        yield best.result()
                    cell, anchors, best = here, [], None
                if side == 0:
                    anchors.append(table.slice(begin, end - begin))
                elif anchors:
                    best = best or _Best(pa.concat_tables(anchors), same_label, count)
                    best.add(table.slice(begin, end - begin))
        if best:
            yield best.result()

    return (met.repartition(*keys).sortWithinPartitions(*keys, "side")
            .mapInArrow(compare, "anchor_id bigint, score bigint, vec_id bigint"))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk over keys (anchor, falling score, positives first, id) and give each positive the first negatives after it."""
    anchor, windows = None, []
    for batch in batches:
        out = []
        for key in batch.column(0).to_pylist():
            if key["anchor_id"] != anchor:
                anchor, windows = key["anchor_id"], []
            score = -key["fall"]
            if key["side"] == 0:
                windows.append([key["vec_id"], score, 0])
                continue
            windows = [w for w in windows if w[2] < NEGATIVES and LEAST_PERCENT * w[1] <= 100 * score <= 100 * w[1]]
            for window in windows:
                window[2] += 1
                out.append((anchor, window[0], window[2], key["vec_id"], window[1], score))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of the rows of (vec_id, label, vector) for which ``is_anchor`` is true.

    ``vector`` holds integers; a pair's score is its inner product, which must fit 64 bits.
    An anchor's positives are the POSITIVES best other vectors of its label. Each of them
    gets the first NEGATIVES vectors of other labels that score no more than it does and
    at least LEAST_PERCENT hundredths of that. Higher scores come first, then smaller ids.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows without id, label or vector, or with a null in the vector, take no part. Of rows
    with the same id, the one of smallest label and vector counts. Vectors of different
    lengths don't meet. Fewer positives or negatives give fewer rows; other columns are ignored.
    """
    usable = vectors.where("vec_id is not null and label is not null and vector is not null").where(~F.exists("vector", lambda x: x.isNull()))
    one = usable.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(F.struct("label", F.col("vector").cast("array<bigint>").alias("vector"), is_anchor.alias("anchor"))).alias("row"))
    rows = keep(one.select("vec_id", F.xxhash64("row.label").alias("label"), "row.vector", "row.anchor"))
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")
    blocks = max(1, -(-anchors.count() // ANCHORS))
    nearest = _best_of_blocks(anchors.withColumn("tops", F.array(F.lit(_HIGH))), rows, True, POSITIVES, blocks)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positives = keep(nearest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= POSITIVES).drop("rank"))
    tops = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("tops"))
    negatives = _best_of_blocks(anchors.join(tops, "vec_id"), rows, False, NEGATIVES, blocks)
    pairs = positives.withColumn("side", F.lit(0)).unionByName(negatives.withColumn("side", F.lit(1)))
    key = F.struct("anchor_id", (-F.col("score")).alias("fall"), "side", "vec_id").alias("key")
    return (pairs.select(key).repartition("key.anchor_id").sortWithinPartitions("key").mapInArrow(
        _windows, "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"))
