"""Mix the sources of a corpus to target weights by proportionate-fair (Pfair) scheduling.

Each source is cut into blocks of about equal length. With weight w, its k-th block is
released at slot (k-1)/w and due at slot k/w; the earliest deadline among the released
blocks goes first. At every point of the result each source is then less than one block
away from its share, however long the mix is, until a source is used up.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applogkit.llm.components import keep

BLOCK_CHARS = 65_536
#: Slots by which a release may be off through rounding.
ROUNDING = 1e-6
#: Rows are summed up in hashed groups of about so many, so that no source meets in one task.
GROUP_ROWS = 500


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> Iterator[tuple[str, int]]:
    """Source and number of the block in every slot, by earliest deadline first.

    When a source has no blocks left, the others go on in the proportion of their
    weights, so that every block is placed.
    """
    left = {s: n for s, n in sorted(blocks.items()) if n}
    given, share, now = dict.fromkeys(left, 0), dict.fromkeys(left, 0.0), 0
    while left:
        begin, whole = now, sum(weights[s] for s in left)
        rate = {s: weights[s] / whole for s in left}
        # What a used-up source got beyond its share, or less, is spread over the others.
        over = sum(share[s] - given[s] for s in left)
        share = {s: share[s] - over * rate[s] for s in left}
        releases = [(begin + (given[s] - share[s]) / rate[s], s) for s in left]
        heapq.heapify(releases)
        due: list[tuple[float, str]] = []
        while len(left) == len(rate):
            while releases and (not due or releases[0][0] < now + 1 - ROUNDING):
                _, s = heapq.heappop(releases)
                heapq.heappush(due, (begin + (given[s] + 1 - share[s]) / rate[s], s))
            release, s = heapq.heappop(due)
            yield s, given[s]
            now, given[s], left[s] = now + 1, given[s] + 1, left[s] - 1
            heapq.heappush(releases, (release, s))
            if not left[s]:
                del left[s]
        share = {s: share[s] + rate[s] * (now - begin) for s in left}


def _slots(spark: SparkSession, blocks: dict[str, int], weights: dict[str, float]) -> DataFrame:
    """The slot of every block, as (of, block, slot); one task writes them as it goes and holds only the sources."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            slots = enumerate(schedule(blocks, weights))
            while part := list(islice(slots, 10_000)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s for _, (s, _) in part], pa.string()), pa.array([k for _, (_, k) in part], pa.int64()),
                     pa.array([slot for slot, _ in part], pa.int64())], names=["of", "block", "slot"])

    return spark.range(0, 1, 1, 1).mapInArrow(run, "of string, block bigint, slot bigint")


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5,
                size: Column | None = None) -> DataFrame:
    """Give every document its place in a mix of all sources.

    Returns the input's columns with block (number within the source, from 0), slot
    (place of the block in the mix) and start (characters of the source before the
    document); ordered by slot and start, the documents form the mix. Input columns
    of these three names are replaced.

    ``weights`` holds a positive target for each source; one without a target counts
    with its length to the power of ``power``, as a share of all sources, which lifts
    small sources. ``size`` is a document's length, by default that of its text.
    Within a source, documents come in the order of a hash of their id and length.

    * Every row is placed once; a used-up source leaves its share to the others.
    * Rows without a source form a source of their own; rows that repeat stay.
    * A null text has no length; a text longer than a block fills the blocks it spans.
    * Only sources, not rows, are handled in the session's process.
    """
    new = ("block", "slot", "start")
    size = F.length("text") if size is None else size
    size = F.coalesce(size, F.lit(0)).cast("bigint")
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in new]).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("of"),
        size.alias("chars"), F.xxhash64("doc_id", size).alias("order"))
    groups = max(1, documents.count() // GROUP_ROWS)
    rows = rows.withColumn("group", F.pmod("order", F.lit(groups)))
    sums = keep(rows.groupBy("of", "group").agg(F.sum("chars").alias("chars")))
    sources = {r.of: r.chars for r in sums.groupBy("of").agg(F.sum("chars").alias("chars")).collect()}
    whole = sum(n**power for n in sources.values()) or 1
    target = {s: (weights or {}).get(s[1:]) or max(n**power / whole, 1e-9) for s, n in sources.items()}
    slots = _slots(documents.sparkSession, {s: n // BLOCK_CHARS + 1 for s, n in sources.items()}, target)
    earlier = (Window.partitionBy("of").orderBy("group").rowsBetween(Window.unboundedPreceding, -1),
               Window.partitionBy("of", "group").orderBy("order").rowsBetween(Window.unboundedPreceding, -1))
    first = F.floor(F.col("before") / BLOCK_CHARS)
    starts = sums.select("of", "group", "chars", F.coalesce(F.sum("chars").over(earlier[0]), F.lit(0)).alias("before"))
    # Slots are looked up for whole groups, so that texts are moved once only, to their group.
    reached = (starts.withColumn("block", F.explode(F.sequence(first, F.floor((F.col("before") + F.col("chars")) / BLOCK_CHARS))))
               .join(slots, ["of", "block"]).groupBy("of", "group", "before")
               .agg(F.sort_array(F.collect_list(F.struct("block", "slot"))).alias("reached")))
    placed = (rows.withColumn("within", F.coalesce(F.sum("chars").over(earlier[1]), F.lit(0))).join(reached, ["of", "group"])
              .withColumn("start", F.col("before") + F.col("within"))
              .withColumn("block", F.floor(F.col("start") / BLOCK_CHARS)))
    return placed.select("row.*", "block", F.get("reached.slot", (F.col("block") - first).cast("int")).alias("slot"), "start")
