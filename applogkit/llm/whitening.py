"""Whitening of vectors: principal components scaled to unit variance.

Equal vectors are grouped first; the covariance is taken over the groups, weighted with
their sizes or with one each, every group is whitened once, and the result is joined back
to the rows. Vectors hold integers (fixed-point numbers), so that sums and distances to
the mean are exact before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applogkit.llm.components import keep

COMPONENTS = 8
#: Components with less than this share of the variance are rounding noise and left out.
LEAST_SHARE = 1e-12


def _matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    return np.array(column.flatten(), kind).reshape(len(column), -1)


def _sum_of(rows: DataFrame, term: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """Sum over all (vector, weight) of a matrix computed from many at once; each task sends one matrix, and the driver gets one."""
    element = "bigint" if kind is np.int64 else "double"
    source = np.int64 if rows.schema["vector"].dataType.elementType.typeName() == "long" else np.float64

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + term(_matrix(batch.column(0), source), batch.column(1).to_numpy())
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["line", "part"])

    def add(lines: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, line = 0, None
        for batch in lines:
            line, total = batch.column(0)[:1], total + _matrix(batch.column(1), kind).sum(axis=0)
        yield pa.RecordBatch.from_arrays([line, pa.array([total])], names=["line", "part"])

    schema = f"line int, part array<{element}>"
    lines = rows.select("vector", "weight").mapInArrow(partial, schema).groupBy("line").applyInArrow(add, schema).collect()
    return np.array([r.part for r in sorted(lines)], kind)


def _to_mean(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n times the distance of each vector to the mean, exactly; Python's integers take over where 64 bits are too few."""
    wide = float(np.abs(x).max(initial=0)) * n + float(np.abs(sums).max(initial=0)) >= 2**63
    return n * x.astype(object) - sums if wide else n * x - sums


def _squares(distance: np.ndarray) -> list[int]:
    wide = distance.dtype == object or float(np.abs(distance).max(initial=0)) ** 2 * distance.shape[1] >= 2**63
    return ((distance.astype(object) if wide else distance) ** 2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, components: int = COMPONENTS, by_count: bool = True) -> DataFrame:
    """Whiten the rows of (vec_id, vector), whose vectors hold integers, on the first ``components`` principal components.

    Returns one row per input row and component: vec_id, component (from 1, by falling
    variance), n (vectors in the fit), deviation (decimal; exact sum over the dimensions of
    the squared distance to the mean, times n squared), whitened, explained (the component's
    share of the variance) and identity_error (largest difference between the covariance
    of all whitened values and the identity). With ``by_count`` equal vectors count as often as they stand in the fit,
    otherwise once. A component's sign is arbitrary but the same for all rows.

    Rows whose vector is null, empty or holds a null are left out, as are those whose
    length is not the commonest. Rows that repeat an id give rows each. Where the vectors
    vary in fewer directions than ``components``, there are fewer; equal vectors give no rows.
    """
    rows = vectors.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")).where(
        "vector is not null and size(vector) > 0").where(~F.exists("vector", lambda x: x.isNull()))
    kind = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}"
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (common.length if common else 0))
    name = [F.xxhash64("vector").alias("name"), F.xxhash64(F.lit(1), "vector").alias("second_name")]
    weight = F.count("*") if by_count else F.lit(1).cast("bigint")
    distinct = keep(rows.groupBy("vector").agg(weight.alias("weight")).select(*name, "vector", "weight"))
    n = distinct.agg(F.sum("weight")).first()[0] or 0
    result = f"{kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if n == 0:
        return vectors.sparkSession.createDataFrame([], result)
    sums = _sum_of(distinct, lambda x, w: (w @ x)[None, :], np.int64)[0]

    def scatter(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = (_to_mean(x, n, sums) / n).astype(np.float64)
        return (centred * w[:, None]).T @ centred

    variance, axes = np.linalg.eigh(_sum_of(distinct, scatter) / n)
    order = [k for k in np.argsort(-variance)[:components] if variance[k] > LEAST_SHARE * variance.sum()]
    if not order:
        return vectors.sparkSession.createDataFrame([], result)
    scaled = axes[:, order] / np.sqrt(variance[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = _to_mean(_matrix(batch.column("vector")), n, sums)
            yield pa.RecordBatch.from_arrays([
                batch.column("name"), batch.column("second_name"), batch.column("weight"), pa.array(_squares(distance), pa.decimal128(38, 0)),
                pa.array(list((distance / n).astype(np.float64) @ scaled))], names=["name", "second_name", "weight", "deviation", "vector"])

    white = keep(distinct.mapInArrow(project, "name bigint, second_name bigint, weight bigint, deviation decimal(38,0), vector array<double>"))
    mean = _sum_of(white, lambda z, w: (w @ z)[None, :])[0] / n
    covariance = _sum_of(white, lambda z, w: ((z - mean) * w[:, None]).T @ (z - mean)) / n
    error = float(np.abs(covariance - np.eye(len(order))).max())
    explained = F.array(*[F.lit(float(variance[k] / variance.sum())) for k in order])
    return (rows.select("vec_id", *name).join(white, ["name", "second_name"])
            .select("vec_id", "deviation", F.posexplode("vector").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
