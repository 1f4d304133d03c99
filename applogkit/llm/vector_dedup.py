"""Near-duplicate vectors through a permutation index over pivots.

Every vector is described by its nearest pivots, a few reference vectors spread over
the data. Near vectors see nearly the same pivots, so candidates are vectors that share
at least three of their eight nearest ones: the inverted lists are kept for each triple
of pivots, which holds just those vectors, and short ones. Within a list, cosines are
taken in double precision, and a pair found by several lists counts in the first only.
A small table needs no index: all its vectors of a label share one list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applogkit.llm.components import connected_components, keep

COSINE = 0.93
NEAREST, SHARED = 8, 3
#: Pivots for 50,000 vectors; their number grows with the cube root, which keeps the lists' mean length.
PIVOTS = 256
#: Sampled vectors for each pivot.
SAMPLE = 4
#: Longest part of a list that one comparison takes; longer lists are compared part by part.
PART = 1_024
_PAIRS = 200_000

_TRIPLES = np.array(list(combinations(range(NEAREST), SHARED)))


def choose_pivots(vectors: DataFrame, rows: int) -> np.ndarray:
    """Unit vectors from a sample bounded by SAMPLE times their number, each the farthest from those before it.

    How close they may be depends on the data alone, as embeddings often fill a narrow
    cone. Up to PART rows get SHARED zero vectors, which are equally near to all.
    """
    if rows <= PART:
        first = vectors.select(F.size("vector").alias("n")).first()
        return np.zeros((SHARED, first.n if first else 1))
    wanted = max(2 * NEAREST, round(PIVOTS * (rows / 50_000) ** (1 / 3)))
    sample = vectors.orderBy(F.xxhash64("node"), "node").select("vector").limit(SAMPLE * wanted).collect()
    x = np.array([r.vector for r in sample], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    chosen, nearest = [0], x @ x[0]
    while len(chosen) < wanted:
        nearest[chosen[-1]] = np.inf
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, x @ x[chosen[-1]])
    return x[chosen]


def _pairs_of(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within consecutive runs of rows, in pieces of about _PAIRS."""
    partners = np.concatenate([np.arange(n - 1, -1, -1) for n in sizes.tolist()]) if len(sizes) else np.zeros(0, int)
    ends = np.cumsum(partners)
    begin = 0
    while begin < len(partners):
        stop = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + _PAIRS, "right")))
        n = partners[begin:stop]
        left = np.repeat(np.arange(begin, stop), n)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
        begin = stop


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within lists: per member and piece of a list, the number of vectors it links to and a member it reaches."""
    def lists() -> Iterator[pa.Table]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            key = rows.column("list").to_numpy()
            edge = int((key != key[-1]).sum()) if len(key) else 0
            if edge:
                yield rows.slice(0, edge)
            rest = rows.slice(edge)
        if rest is not None and len(rest):
            yield rest

    for rows in lists():
        key, node, side, copies, last = (rows.column(c).to_numpy() for c in ("list", "node", "side", "copies", "last"))
        sizes = np.diff(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]])))
        x = np.array(rows.column("vector").combine_chunks().flatten(), np.float64).reshape(len(rows), -1)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = np.array(rows.column("near").combine_chunks().flatten()).reshape(len(rows), -1)
        for a, b in _pairs_of(sizes):
            # Parts of a long list meet as sides 0 and 1; within one part all sides are -1.
            ok = (side[a] < 0) | (side[a] != side[b])
            a, b = a[ok], b[ok]
            ok = np.einsum("ij,ij->i", x[a], x[b]) >= COSINE
            a, b = a[ok], b[ok]
            both = (near[a][:, :, None] == near[b][:, None, :]).any(axis=2) & (near[a] <= last[a][:, None])
            ok = both.sum(axis=1) == SHARED
            a, b = a[ok], b[ok]
            # Every piece names its own roots; the pieces are joined when components are sought.
            met, place = np.unique(np.concatenate([a, b]), return_inverse=True)
            links = np.bincount(place, copies[np.concatenate([b, a])], len(met)).astype(np.int64)
            root, (a, b) = np.arange(len(met)), place.reshape(2, -1)
            while (root[a] != root[b]).any():
                low = np.minimum(root[a], root[b])
                np.minimum.at(root, a, low)
                np.minimum.at(root, b, low)
            if len(met):
                yield pa.RecordBatch.from_arrays([pa.array(node[met]), pa.array(links), pa.array(node[met[root]])], names=["a", "links", "b"])


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of equal label with a cosine of 0.93 or more.

    Returns one row per input row: vec_id, n_links (other vectors linked directly),
    component_id (smallest id reachable over links, itself included) and kept (whether
    it is that one).

    * Null or zero vectors, vectors with a null or non-finite component, and rows
      without a label or id link with nothing. Vectors of different lengths don't link.
    * Equal vectors are linked with each other and enter the index once, with their
      number; rows that repeat an id count as further vectors.
    """
    rows = keep(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
                               F.col("embedding").cast("array<float>").alias("vector")))
    good = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    usable = rows.where("vec_id is not null and label is not null and vector is not null").where(good)
    # Zeros at the end change no cosine, and the length beside the label keeps vectors of other lengths apart.
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    usable = usable.select("vec_id", F.struct("label", F.size("vector").alias("size")).alias("label"),
                           F.concat("vector", F.array_repeat(F.lit(0.0).cast("float"), F.lit(longest) - F.size("vector"))).alias("vector"))
    classes = keep(usable.groupBy("label", "vector")
                   .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    pivots = vectors.sparkSession.sparkContext.broadcast(choose_pivots(classes, classes.count()))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).flatten(), np.float64).reshape(len(batch), -1)
            count = min(NEAREST, len(pivots.value))
            near = np.sort(np.argsort(-(x @ pivots.value.T), axis=1, kind="stable")[:, :count], axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(near), pa.list_(pa.int32()))], names=["node", "near"])

    near = keep(classes.select("node", "vector").mapInArrow(describe, "node bigint, near array<int>"))
    classes = keep(classes.join(near, "node"))
    triples = F.array(*[F.struct(*[F.get("near", F.lit(int(k))).alias(n) for k, n in zip(t, ("p", "q", "last"), strict=True)]) for t in _TRIPLES])
    entries = classes.select("node", "label", F.explode(triples).alias("t")).select(
        "node", F.xxhash64("label", "t").alias("list"), F.col("t.last").alias("last")).where("last is not null")
    lengths = entries.groupBy("list").agg(F.count("*").alias("length")).where("length > 1")
    parts = F.ceil(F.col("length") / PART).cast("int")
    entries = (entries.join(lengths, "list").withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("node", "last", F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")).alias("list"),
                       F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side")))
    met = (entries.join(classes.select("node", "copies", "vector", "near"), "node").repartition("list").sortWithinPartitions("list")
           .select("list", "node", "side", "copies", "last", "vector", "near"))
    found = keep(met.mapInArrow(_linked, "a bigint, links bigint, b bigint"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = (classes.select("label", "vector", "node", "copies").join(links, "node", "left")
             .join(connected_components(found.select("a", "b")), "node", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = usable.join(named, ["label", "vector"], "left").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & good, F.lit(False)))
    return linked.unionByName(alone.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
