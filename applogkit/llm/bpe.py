"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Words that a task has not met before are encoded together: the symbols of all of them
lie in one flat array, each round finds the rank of every neighbouring pair by binary
search over the sorted merge table, and the lowest-ranked pair of each word is merged.
Results of known words are looked up, so a corpus costs little more than splitting it.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applogkit.llm.shingles import slices

#: Words whose encoding a task remembers; beyond that it starts anew.
KNOWN_WORDS = 300_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class Vocabulary:
    """Tables of a tokenizer file whose words end in a suffix and whose texts are lower-cased first."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        every = ids | self.special
        self.tokens = [b""] * (max(every.values()) + 1)
        for token, k in every.items():
            self.tokens[k] = token.encode()
        self.split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        letters = byte_letters()
        self.first = np.array([ids[c] for c in letters], np.int64)
        self.last = np.array([ids[c + suffix] for c in letters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pairs, self.rank = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in one flat array, and how many belong to each."""
    raw = [w.encode() for w in words]
    sizes = np.array([len(w) for w in raw], np.int64)
    data = np.frombuffer(b"".join(raw), np.uint8)
    symbols = vocabulary.first[data]
    ends = np.cumsum(sizes) - 1
    symbols[ends] = vocabulary.last[data[ends]]
    word = np.repeat(np.arange(len(words)), sizes)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    none = len(vocabulary.rank)
    while len(symbols):
        keys = symbols[:-1] << 32 | symbols[1:]
        spot = np.minimum(np.searchsorted(vocabulary.pairs, keys), none - 1)
        rank = np.where((vocabulary.pairs[spot] == keys) & (word[:-1] == word[1:]), vocabulary.rank[spot], none)
        rank = np.append(rank, none)
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
        ended = lowest == none
        done.append((word[ended], symbols[ended]))
        hit = (rank == lowest) & ~ended
        # In a run of overlapping pairs, such as those of "aaaa", every other one counts, from the left.
        at = np.arange(len(hit))
        run = at - np.maximum.accumulate(np.where(hit, -1, at))
        hit &= run % 2 == 1
        symbols = np.where(hit, vocabulary.merged[np.minimum(rank, none - 1)], symbols)
        stay = ~ended & ~np.append(False, hit[:-1])
        symbols, word = symbols[stay], word[stay]
    word = np.concatenate([w for w, _ in done])
    order = np.argsort(word, kind="stable")
    return np.concatenate([s for _, s in done])[order], np.bincount(word, minlength=len(words))


class Encoder:
    """Encodes texts and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(vocabulary.split)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.forget()

    def forget(self) -> None:
        self.place = {text: k for k, text in enumerate(self.vocabulary.special)}
        self.ids = np.array(list(self.vocabulary.special.values()), np.int64)
        self.sizes = np.ones(len(self.ids), np.int64)

    def split(self, text: str) -> list[str]:
        """Words of a text; the strings of special tokens stay whole."""
        if self.cut and "<" in text and self.cut.search(text):
            return list(chain.from_iterable([part] if part in self.vocabulary.special else self.split(part) for part in self.cut.split(text)))
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.words.findall(text)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; a null one has none."""
        words = [self.split(t) if t else [] for t in texts]
        if len(self.place) > KNOWN_WORDS:
            self.forget()
        new = list(dict.fromkeys(w for w in chain.from_iterable(words) if w not in self.place))
        if new:
            ids, sizes = encode_words(new, self.vocabulary)
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        begins = np.cumsum(self.sizes) - self.sizes
        found = []
        for own in words:
            at = np.fromiter(map(self.place.__getitem__, own), np.int64, len(own))
            sizes = self.sizes[at]
            found.append(self.ids[np.repeat(begins[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())])
        return found


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> bytes:
    """Text of the ids in UTF-8: their tokens, parted by blanks."""
    return b" ".join(map(vocabulary.tokens.__getitem__, ids.tolist()))


def tokenize(documents: DataFrame, tokenizer: str | None = None, decoded: bool = False) -> DataFrame:
    """Encode the column text of every row, as the input's other columns with n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit numbers. ``tokenizer`` is the path of
    the tokenizer file, by default word_bpe_49k.json in the folder TOKENIZER_DIR; only
    the session's own process reads it. With ``decoded`` the ids are turned back into
    text in a further column. A null text counts as empty and has no ids.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shared = documents.sparkSession.sparkContext.broadcast(Vocabulary(path))
    others = [c for c in documents.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for begin, end in slices(batch.column(0)):
                part = batch.slice(begin, end - begin)
                ids = encoder.encode(part.column(0).to_pylist())
                columns = [*part.columns[1:], pa.array([len(x) for x in ids], pa.int64()),
                           pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())]
                if decoded:
                    columns.append(pa.array([decode(x, encoder.vocabulary).decode() for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[1:], "n_tokens", "ids", "decoded"][:len(columns)])

    fields = documents.select(*others).schema.add("n_tokens", "long").add("ids", "binary")
    return documents.select("text", *others).mapInArrow(run, fields.add("decoded", "string") if decoded else fields)
