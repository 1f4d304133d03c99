"""Language of texts by prediction with partial matching (PPM).

Per language, a context tree counts which symbol follows the two, one or no symbols
before it. A text's code length under a language is the sum over its bytes of the
negative log probability of each symbol in its longest known context; a symbol new to
a context is reached by that context's escape probability and the next shorter one
(method C). The statistics stay frozen while texts are scored, so every text gets its
exact code length, and the shortest one names its language.

Symbols are the bytes of the lower-cased text: the commonest 62 have one of their own,
everything that is neither a letter nor part of one counts as a blank.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applogkit.llm.shingles import flat_bytes, slices

UNKNOWN = "und"
SYMBOLS = 64
BLANK, RARE = 0, 1
#: Languages whose counts, 2 MB each, are held at once, by a task or the driver.
LANGUAGES_AT_ONCE = 25

#: Bytes of text that are coded at once; each takes about 50 bytes of memory.
SLICE_BYTES = 1_000_000

_LETTER_BYTES = np.array([b for b in range(256) if chr(b).isascii() and chr(b).islower() or b >= 128])


def _contexts(texts: pa.Array, symbol_of: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of the texts as (first row, offsets, code of each byte with the two before it); a text begins after blanks."""
    for begin, end in slices(texts, SLICE_BYTES):
        data, offsets = flat_bytes(pc.utf8_lower(texts.slice(begin, end - begin).cast(pa.large_string())))
        codes = symbol_of[data].astype(np.int32)
        starts = offsets[:-1][offsets[:-1] < offsets[1:]]
        one, two = np.roll(codes, 1), None
        one[starts] = BLANK
        two = np.roll(one, 1)
        two[starts] = BLANK
        yield begin, offsets, (two * SYMBOLS + one) * SYMBOLS + codes


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(256, np.int64)
    for batch in batches:
        for begin, end in slices(batch.column(1), SLICE_BYTES):
            seen += np.bincount(flat_bytes(pc.utf8_lower(batch.column(1).slice(begin, end - begin).cast(pa.large_string())))[0], minlength=256)
    yield pa.RecordBatch.from_arrays([pa.array(_LETTER_BYTES), pa.array(seen[_LETTER_BYTES])], names=["byte", "n"])


def _found(seen: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for lang, found in seen.items():
        code = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(code), lang)), pa.array(code), pa.array(found[code])], names=["lang", "code", "n"])


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray, str]:
    """Learn from (text, lang): the languages, the symbol of each byte, and a file that Spark gives to every executor.

    The file holds the bits of each (language, context and symbol), 1 MB for a language.
    It is made and read piece by piece, so any number of languages can be learned. All
    rows with a language and a text are counted, in parallel; the driver receives at
    most one number for each language, context and symbol.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    names = sorted(r.lang for r in rows.select("lang").distinct().collect())
    common = (rows.mapInArrow(_count_bytes, "byte bigint, n bigint").groupBy("byte").agg(F.sum("n").alias("n"))
              .where("n > 0").orderBy(F.desc("n"), "byte").collect())
    symbol_of = np.zeros(256, np.uint8)
    symbol_of[128:] = RARE
    for k, r in enumerate(common):
        symbol_of[r.byte] = k + 2 if k + 2 < SYMBOLS else RARE
    place = {name: k for k, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            row_lang = np.array([place[x] for x in batch.column(0).to_pylist()])
            for begin, offsets, codes in _contexts(batch.column(1), symbol_of):
                own = row_lang[begin:begin + len(offsets) - 1]
                for lang in np.unique(own).tolist():
                    found = np.bincount(codes[np.repeat(own == lang, np.diff(offsets))], minlength=SYMBOLS**3)
                    seen[lang] = seen.get(lang, 0) + found
                    if len(seen) == LANGUAGES_AT_ONCE:
                        yield from _found(seen)
                        seen.clear()
        yield from _found(seen)

    path = os.path.join(tempfile.mkdtemp(prefix="applogkit-"), f"languages-{uuid.uuid4().hex}.npy")
    bits = np.lib.format.open_memmap(path, "w+", np.float32, (max(len(names), 1), SYMBOLS**3))
    summed = rows.mapInArrow(count, "lang bigint, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n")).persist()
    for begin in range(0, len(names), LANGUAGES_AT_ONCE):
        end = min(begin + LANGUAGES_AT_ONCE, len(names))
        counts = np.zeros((end - begin, SYMBOLS**3))
        for batch in summed.where((F.col("lang") >= begin) & (F.col("lang") < end)).toArrow().to_batches():
            counts[batch.column(0).to_numpy() - begin, batch.column(1).to_numpy()] = batch.column(2).to_numpy()
        bits[begin:end] = code_lengths(counts.reshape(-1, SYMBOLS, SYMBOLS, SYMBOLS))
    summed.unpersist()
    bits.flush()
    labelled.sparkSession.sparkContext.addFile(path)
    return names, symbol_of, os.path.basename(path)


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each symbol in each context, from counts by (language, second last, last, symbol)."""
    chance = np.full((len(counts), 1, 1, SYMBOLS), 1 / SYMBOLS)
    for seen in (counts.sum(axis=(1, 2), keepdims=True), counts.sum(axis=1, keepdims=True), counts):
        n, kinds = seen.sum(axis=-1, keepdims=True), (seen > 0).sum(axis=-1, keepdims=True)
        whole = np.maximum(n + kinds, 1)
        chance = np.where(seen > 0, seen / whole, np.where(n > 0, kinds / whole, 1) * chance)
    return -np.log2(chance).reshape(len(counts), SYMBOLS**3).astype(np.float32)


def predict(documents: DataFrame, model: tuple[list[str], np.ndarray, str]) -> DataFrame:
    """Add to every row the language of its text (lang_pred) and how sure it is (score).

    Only the column text is looked at, as a whole. score is the language's share of
    the probability that all languages give the text, 0 to 1. A null text, one without
    letters, and every text where nothing was learned get ``und`` with score 0; of
    equal code lengths the first language in the alphabet wins.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        names, symbol_of, file = shared.value
        bits = np.load(SparkFiles.get(file), mmap_mode="r")
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & (len(names) > 0)
        length = np.zeros((len(texts), max(len(names), 1)))
        for begin, offsets, codes in _contexts(texts, symbol_of):
            full = np.flatnonzero(np.diff(offsets) > 0)
            for k in range(len(names)) if len(full) else ():
                length[begin + full, k] = np.add.reduceat(bits[k][codes], offsets[full], dtype=np.float64)
        share = 1 / np.exp2(np.maximum(length.min(axis=1, keepdims=True) - length, -1000)).sum(axis=1)
        found = [names[k] if ok else UNKNOWN for k, ok in zip(length.argmin(axis=1), known, strict=True)]
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(np.where(known, share, 0.0))], names=["lang_pred", "score"])

    # Declared non-deterministic only so that a later filter doesn't score every text twice.
    found = F.arrow_udf(score, "lang_pred string, score double").asNondeterministic()
    return documents.withColumn("lang_pred", found("text")).withColumns(
        {"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})
