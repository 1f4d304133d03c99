"""Log-probabilities of texts under an n-gram model, by a weighted backoff automaton.

Every n-gram that the learned texts hold becomes a state with an arc from the state of
its first words, weighted with the smoothed probability of its last word. A word without
an arc follows the state's failure arc to the next shorter history and pays its weight.

The model is never in one place. Texts are dealt into blocks; a block asks for the counts
of just the n-grams it holds, which are summed over all blocks by ranges of their hashes,
and builds from the answers the part of the automaton that its own texts can reach.

Smoothing is Dirichlet's: a history seen c times and a word seen n times after it give
(n + STRENGTH * p) / (c + STRENGTH), where p is the word's probability after the next
shorter history, and (n + 1) / (tokens + kinds + 1) without any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applogkit.llm.shingles import SLICE_BYTES, flat_bytes, mix, word_hashes

#: Words of the longest n-grams; three move nearly twice the data of two.
ORDER = 2
STRENGTH = 8.0
#: Text of one block, which bounds a worker's memory.
BLOCK_BYTES = 8_000_000
#: Longest run of words that is scored in one go; longer texts are walked from several places at once.
RUN = 1_000
_ROOT = -1
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_ONE = np.uint64(1)
#: The end of a text, which also stands before its first word; every other word is odd, and n-grams of two or more are even.
_END = np.uint64(1)


def _joined(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Name of the n-gram that continues ``history`` with ``word``."""
    return (mix(history * _FIRST + word * _SECOND) >> _ONE) & ~_ONE


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, each text between two ends, and where each text's first end stands (one more at the end)."""
    data, offsets = flat_bytes(texts)
    words, counts, begin = [], np.zeros(len(texts), np.int64), 0
    while begin < len(data):
        stop = min(begin + SLICE_BYTES, len(data))
        while stop < len(data) and data[stop] not in b" \t\n\v\f\r":
            stop += 1
        inner = np.unique(np.concatenate([[begin], offsets[(offsets > begin) & (offsets < stop)], [stop]]))
        found, _, first = word_hashes(data[begin:stop], inner - begin)
        words.append((found >> _ONE) | _ONE)
        np.add.at(counts, np.searchsorted(offsets, inner[:-1], "right") - 1, np.diff(first))
        begin = stop
    starts = np.concatenate([[0], np.cumsum(counts + 2)])
    flat = np.full(starts[-1], _END)
    inside = np.ones(len(flat), bool)
    inside[starts[:-1]] = inside[starts[1:] - 1] = False
    flat[inside] = np.concatenate([*words, np.zeros(0, np.uint64)])
    return flat, starts


def _ngrams(words: np.ndarray, starts: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per length from 1 to ``order``: the n-gram that ends at each token, and whether it lies in one text and counts."""
    place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
    names = words
    for size in range(1, order + 1):
        yield names, place >= max(size - 1, 1)
        names = _joined(np.roll(names, 1), words)


def _distinct(words: np.ndarray, starts: np.ndarray, learn: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams in rising order, and how often the learned texts hold each."""
    learned = np.repeat(learn, np.diff(starts)).astype(np.uint64)
    names = np.concatenate([((n << _ONE) | learned)[ok] for n, ok in _ngrams(words, starts, order)])
    names.sort()
    learned = (names & _ONE).astype(np.int64)
    names >>= _ONE
    edges = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])) if len(names) else np.zeros(0, np.int64)
    return names[edges], np.add.reduceat(learned, edges) if len(edges) else learned


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers with their bytes of equal weight side by side, so that the leading zeros compress."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), np.uint8).reshape(8, -1).T.copy().view(np.int64)[:, 0] for x in column]


def _summed(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of one range from all blocks: different names, their totals, the name of each entry, and where pieces begin."""
    parts = [np.cumsum(steps.view(np.uint64)) for steps in _unpacked(pieces.column("names"))]
    names = np.concatenate(parts)
    kinds, place = np.unique(names, return_inverse=True)
    total = np.zeros(len(kinds), np.int64)
    np.add.at(total, place, np.concatenate(_unpacked(pieces.column("counts"))))
    return kinds, total, place, np.cumsum([len(p) for p in parts])[:-1]


def _automaton(words: np.ndarray, starts: np.ndarray, names: np.ndarray, count: np.ndarray, mass: float, order: int,
               strength: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per n-gram: its arc's weight, the state the arc leads to, and weight and target of the failure arc (log10)."""
    chance, shorter, target = np.zeros(len(names)), np.full(len(names), _ROOT), np.arange(len(names))
    last = None
    for size, (found, ok) in enumerate(_ngrams(words, starts, order), 1):
        at = np.searchsorted(names, found)
        if last is None:
            chance[at] = (count[at] + 1) / mass
        else:
            here, suffix, prefix = at[ok], last[ok], np.roll(last, 1)[ok]
            shorter[here] = suffix
            chance[here] = (count[here] + strength * chance[suffix]) / (count[prefix] + strength)
        if size == order:
            target[at[ok]] = shorter[at[ok]]
        last = at
    target[count == 0] = _ROOT
    return np.log10(chance), target, np.log10(strength / (count + strength)), shorter


def _walk(words: np.ndarray, starts: np.ndarray, names: np.ndarray, count: np.ndarray,
          automaton: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], order: int) -> np.ndarray:
    """Log-probability of each text: runs of words advance side by side, each carrying its state from word to word.

    A run begins ``order - 1`` tokens early, which leads it to the state that the text before it leaves.
    """
    weight, target, failure, shorter = automaton
    runs = -(-(np.diff(starts) - 1) // RUN)
    text = np.repeat(np.arange(len(runs)), runs)
    first = starts[text] + 1 + RUN * (np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs))
    end = np.minimum(first + RUN, starts[text + 1])
    begin = np.maximum(first - max(order - 1, 1), starts[text])
    by_length = np.argsort(begin - end, kind="stable")
    text, first, end, begin = text[by_length], first[by_length], end[by_length], begin[by_length]
    state, score = np.full(len(text), _ROOT), np.zeros(len(text))
    for step in range(int((end - begin).max(initial=0))):
        going = np.searchsorted(begin - end, -step)
        at = begin[:going] + step
        word, counted = words[at], at >= first[:going]
        waiting = np.arange(going)
        while len(waiting):
            now = state[waiting]
            arc = np.searchsorted(names, np.where(now == _ROOT, word[waiting], _joined(names[now], word[waiting])))
            taken = (now == _ROOT) | (count[arc] > 0)
            score[waiting] += np.where(taken, weight[arc], failure[now]) * counted[waiting]
            state[waiting] = np.where(taken, target[arc], shorter[now])
            waiting = waiting[~taken]
    return np.bincount(text, score, len(runs))


def score_texts(documents: DataFrame, learn: Column, order: int = ORDER, strength: float = STRENGTH) -> DataFrame:
    """Learn from the rows of (doc_id, text) for which ``learn`` is true, and score every row.

    Tokens are the words of the lower-cased (A-Z) text and one end. Returns doc_id,
    learned, n_tokens, n_known (tokens that the learned texts hold), train_tokens (tokens
    learned), base_score (log10 probability by single tokens, one added to each count)
    and score (by the automaton).

    A null text counts as empty and has the end only; a null ``learn`` is false. Rows
    that repeat count as often as they stand. Without a learned text every token has
    probability 1. Other columns are ignored.
    """
    rows = documents.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learned"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    # The place of a row's file part in its hash keeps rows without an id, or with the same one, from piling up.
    dealt = rows.select(F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), F.lit(blocks)).alias("block"), "*").repartition("block")
    edges = np.array([(k << 63) // blocks for k in range(1, blocks)], np.uint64)

    def ask(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        words, starts = _tokens(texts.column("text").combine_chunks())
        names, counts = _distinct(words, starts, np.array(texts.column("learned")), order)
        cuts = np.concatenate([[0], np.searchsorted(names, edges), [len(names)]])
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({"range": pa.array(full, pa.int64()), "block": pa.array([key[0].as_py()] * len(full), pa.int64()),
                         "names": pa.array([_packed(np.diff(names[cuts[k]:cuts[k + 1]], prepend=np.uint64(0))) for k in full], pa.binary()),
                         "counts": pa.array([_packed(counts[cuts[k]:cuts[k + 1]]) for k in full], pa.binary())})

    def answer(pieces: pa.Table) -> pa.Table:
        _, total, place, cuts = _summed(pieces)
        return pa.table({"block": pieces.column("block"), "range": pieces.column("range"),
                         "totals": pa.array([_packed(t) for t in np.split(total[place], cuts)], pa.binary())})

    def measure(pieces: pa.Table) -> pa.Table:
        kinds, total, _, _ = _summed(pieces)
        single = (kinds & _ONE == _ONE) & (total > 0)
        return pa.table({"tokens": [int(total[single].sum())], "kinds": [int(single.sum())]})

    asked = dealt.groupBy("block").applyInArrow(ask, "range bigint, block bigint, names binary, counts binary").repartition("range").groupBy("range")
    whole = asked.applyInArrow(measure, "tokens bigint, kinds bigint").agg(F.struct(F.sum("tokens").alias("tokens"), F.sum("kinds").alias("kinds")))
    answers = asked.applyInArrow(answer, "block bigint, range bigint, totals binary").withColumn("whole", whole.scalar())

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words, starts = _tokens(texts.column("text").combine_chunks())
        names, _ = _distinct(words, starts, np.zeros(len(texts), bool), order)
        answers = answers.sort_by("range")
        count = np.concatenate(_unpacked(answers.column("totals")))
        whole = answers.column("whole")[0].as_py()
        mass = whole["tokens"] + whole["kinds"] + 1
        seen = count[np.searchsorted(names, words)]
        seen[starts[:-1]] = 0
        base = np.log10((seen + 1) / mass)
        base[starts[:-1]] = 0
        return pa.table({
            "doc_id": texts.column("doc_id"), "learned": texts.column("learned"), "n_tokens": np.diff(starts) - 1,
            "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts[:-1]), "train_tokens": np.full(len(texts), whole["tokens"]),
            "base_score": np.add.reduceat(base, starts[:-1]),
            "score": _walk(words, starts, names, count, _automaton(words, starts, names, count, mass, order, strength), order)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
