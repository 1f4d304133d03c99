"""Near-duplicate documents by one-permutation MinHash.

Each document's set of five-word shingles is hashed once into 128 bins (one
permutation); empty bins borrow from filled ones by a fixed random probe order
(optimal densification), so two sets agree in a bin with the probability of their
Jaccard similarity. Four bins make a band; documents sharing a band value meet in
a bucket. A bucket links its members to one centre instead of to each other, so
candidates grow with memberships and not with their square. The centre is the
member that meets most others over all bands: edited copies resemble their
original more than one another, and the original is what meets them all.

Documents made from one template meet in buckets without resembling its centre.
What is left in such buckets is joined on the rarest shingles (a prefix filter),
which finds every similar pair in them.

Every candidate is then confirmed on the full shingle sets, which are made for just
these documents where their texts lie, so no text is moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from applogkit.llm.components import connected_components, keep
from applogkit.llm.shingles import _ODD, mix, shingle_sets

BAND_ROWS = 4
BANDS = 32
BINS = BANDS * BAND_ROWS
SIMILARITY_PERCENT = 75
#: Centres of a bucket that documents not linked by the first one are compared with.
MORE_CENTRES = 8
#: Places of the filter that finds the texts of candidates again; it takes 16 MB however many there are.
FILTER_BITS = 2**27
#: Counters that shingles share when they are ordered from rare to common; sharing costs comparisons, never a pair.
COUNTERS = 2**20

_PROBES = np.random.default_rng(7).integers(0, BINS, size=(BINS, 4096))
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - 7)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Densified one-permutation signature of a sorted, non-empty set of hashes."""
    first = np.searchsorted(shingles, _EDGES)
    value = shingles[np.minimum(first, len(shingles) - 1)]
    filled = (first < len(shingles)) & (value >> np.uint64(64 - 7) == np.arange(BINS, dtype=np.uint64))
    empty = np.flatnonzero(~filled)
    if len(empty):
        value[empty] = value[_PROBES[empty, filled[_PROBES[empty]].argmax(axis=1)]]
    return value


def band_keys(signature_values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal bins (and the same band)."""
    rows = signature_values.reshape(BANDS, BAND_ROWS)
    return mix((rows * _ODD[:BAND_ROWS]).sum(axis=1) + np.arange(BANDS, dtype=np.uint64) * _ODD[9])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, keys = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            prints.append((mix(shingles).sum(), mix(shingles ^ _ODD[10]).sum()) if len(shingles) else (0, 0))
            keys.append(band_keys(signature(shingles)).view(np.int64) if len(shingles) else None)
        prints = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
             pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "print_a", "print_b", "bands"])


def _full_sets(docs: DataFrame, *nodes: DataFrame) -> DataFrame:
    """Full shingle sets (node, shingles) of the documents in one-column tables, and of a few others that share their places in the filter."""
    def place(node: str) -> Column:
        return F.pmod(F.xxhash64(node), F.lit(FILTER_BITS))

    wanted = reduce(DataFrame.unionAll, [ids.select(place(ids.columns[0]).alias("place")).distinct() for ids in nodes])
    bits = wanted.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    # Parts are numbered from 1, except that place 0 has a part of its own.
    found = {r.part: np.frombuffer(r.bits, np.uint8) for r in bits.collect()}
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [k for k, (part, bit) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True))
                    if part in shared.value and shared.value[part][bit >> 3] >> (bit & 7) & 1]
            batch = batch.take(pa.array(rows, pa.int64()))
            sets = [x.view(np.int64) for x in shingle_sets(batch.column(1))]
            for begin in range(0, len(sets), 256):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, 256), pa.array(sets[begin:begin + 256], pa.list_(pa.int64()))],
                    names=["node", "shingles"])

    placed = docs.where("doc_id is not null").select("doc_id", "text", F.bitmap_bucket_number(place("doc_id")).alias("part"),
                                                      F.bitmap_bit_position(place("doc_id")).alias("bit"))
    return placed.mapInArrow(run, "node bigint, shingles array<bigint>")


def _confirmed(pairs: DataFrame, sets: DataFrame | None = None, docs: DataFrame | None = None) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are similar enough; ``sets`` are made from the texts ``docs`` unless given."""
    pairs = keep(pairs)
    if pairs.isEmpty():
        return pairs
    if sets is None:
        sets = keep(_full_sets(docs, pairs.select("a"), pairs.select("b")))
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", (F.size("of_a") + F.size("of_b")).alias("total"),
                    F.size(F.array_intersect("of_a", "of_b")).alias("common")))
    similar = both.where(F.col("common") * (100 + SIMILARITY_PERCENT) >= F.col("total") * SIMILARITY_PERCENT)
    return keep(similar.select("a", "b").distinct())


def _starred(members: DataFrame, *ranks: tuple[Column, int]) -> DataFrame:
    """Pairs of each bucket's highest-ranked members with its members of other components.

    Each rank comes with how many centres it names. A document's centres are gathered
    over all its buckets before pairs are made, so a pair that many buckets name is
    made once.
    """
    named = [members.withColumn("place", F.row_number().over(Window.partitionBy("bucket").orderBy(rank.desc(), "node")))
             .where(F.col("place") <= count).select("bucket", F.struct("component", "node").alias("centre")) for rank, count in ranks]
    centres = reduce(DataFrame.union, named).groupBy("bucket").agg(F.collect_set("centre").alias("centres"))
    others = members.join(centres, "bucket").select("node", F.filter("centres", lambda c: c.component != F.col("component")).alias("centres"))
    return (others.where(F.size("centres") > 0).groupBy("node").agg(F.array_distinct(F.flatten(F.collect_set("centres"))).alias("centres"))
            .select("node", F.explode("centres.node").alias("centre"))
            .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())


def _mixed(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members, with their component, of the buckets that hold more than one component."""
    placed = members.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return keep(placed.join(mixed.select("bucket"), "bucket"))


def _count_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        counts += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False) & (COUNTERS - 1), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    for begin in range(0, len(used), 10_000):
        part = used[begin:begin + 10_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], names=["place", "n"])


def similar_sets(sets: DataFrame) -> DataFrame:
    """Every similar pair (a, b) of different components among shingle sets (node, component, shingles).

    Sets of a and b members with a similarity of 0.75 have 3(a + b)/7 in common. With
    all shingles in one order, so many members must follow in both sets from the first
    common one on, which is thus among the first quarter of each. Rare shingles come first,
    and those counted once are left out, as no other set has them. On each shingle,
    the members of its commonest component meet the others only, not each other.
    """
    totals = sets.select("shingles").mapInArrow(_count_places, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[totals["place"].to_numpy()] = totals["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, places, sizes = [], [], []
            for shingles in batch.column(2):
                shingles = shingles.values.to_numpy(zero_copy_only=False)
                size, often = len(shingles), shared.value[shingles & (COUNTERS - 1)]
                order = np.lexsort((shingles, often))[:size - (3 * size + 3) // 4 + 1]
                single = np.count_nonzero(often[order] == 1)
                found.append(shingles[order[single:]])
                places.append(np.arange(single, len(order)))
                sizes.append(size)
            if found:
                rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found)), batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                     pa.array(np.array(sizes)[rows]), pa.array(np.concatenate(places))],
                    names=["shingle", "node", "component", "size", "place"])

    firsts = keep(sets.select("node", "component", "shingles").mapInArrow(
        first_shingles, "shingle bigint, node bigint, component bigint, size bigint, place bigint"))
    main = (firsts.groupBy("shingle", "component").agg(F.count("*").alias("n"))
            .groupBy("shingle").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("components"))
            .where("components > 1").select("shingle", "main"))
    one = firsts.join(main, "shingle").where("component <> main").drop("main").alias("one")
    pairs = one.join(firsts.alias("other"), F.expr("""
        one.shingle = other.shingle and one.component <> other.component
        and 7 * least(one.size - one.place, other.size - other.place) >= 3 * (one.size + other.size)"""))
    return _confirmed(pairs.select(F.expr("least(one.node, other.node)").alias("a"), F.expr("greatest(one.node, other.node)").alias("b")).distinct(),
                      sets.select("node", "shingles"))


def _left_over(placed: DataFrame, docs: DataFrame) -> DataFrame:
    """Every similar pair of different components among the members of mixed buckets."""
    nodes = placed.select("node", "component").distinct()
    if nodes.isEmpty():
        return nodes.select(F.col("node").alias("a"), F.col("node").alias("b"))
    return similar_sets(keep(_full_sets(docs, nodes.select("node")).join(nodes, "node")))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of 0.75 or more.

    Returns one row per input row: doc_id, n_shingles (size of its set),
    component_id (smallest id reachable over similar pairs, itself included) and
    kept (whether it is that smallest one). Other input columns are not read.

    * A null, empty or blank text has no shingles and is similar to nothing.
    * A text of fewer than five words has one shingle, the whole sequence.
    * Equal sets form one class before candidates are sought, so any number of
      copies costs one row. Rows that repeat an id count as one document.
    * A row without an id has no component and is kept.
    * After the first stars, buckets that still hold several components compare
      them with more centres, until a pass links nothing more.
    """
    docs = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = keep(docs.mapInArrow(
        _sketch, "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, bands array<bigint>"))
    same = ["n_shingles", "print_a", "print_b"]
    classes = keep(sketches.where("doc_id is not null and n_shingles > 0")
                   .groupBy(*same).agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                   .select(*same, F.col("first.doc_id").alias("node"), "first.bands"))
    rows = classes.select("node", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    rows = keep(rows.join(shared, "bucket"))
    members = keep(rows.join(rows.groupBy("node").agg(F.sum("size").alias("meetings")), "node"))
    links = found = _confirmed(_starred(members.withColumn("component", F.col("node")), (F.col("meetings"), 1)), docs=docs)
    placed, turn = _mixed(members, links), 0
    while not found.isEmpty():
        turn += 1
        loose = F.struct(F.col("component") == F.col("node"), F.xxhash64("node", "bucket", F.lit(turn)))
        # The same central members would only repeat their comparisons after the first of these passes.
        pairs = _starred(placed, (loose, 1), *[(F.col("meetings"), MORE_CENTRES)] * (turn == 1))
        found = _confirmed(pairs, docs=docs)
        if not found.isEmpty():
            links = links.unionByName(found)
            placed = _mixed(members, links)
    links = links.unionByName(_left_over(placed, docs))
    groups = connected_components(links)
    named = classes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    return (sketches.join(named, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates of others: of each group the one with the smallest id stays.

    Rows that repeat an id are one document and leave one row; rows without an id stay.
    """
    kept = near_duplicates(documents).where("kept and doc_id is not null").select("doc_id").distinct()
    named = documents.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(documents.columns).unionByName(documents.where("doc_id is null"))
