"""Tokens against the tokenizer library, the source mix, and archive conversion."""

from __future__ import annotations

import gzip
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from applogkit.llm import bpe, mixing, warc

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY, ENCODER = Tokenizer.from_file(PATH), bpe.Encoder(bpe.Vocabulary(PATH))
ODD = ["", "aaaaaaaaaaaa aaaaa", "ΣΑΣ ΟΔΟΣ İx ǅ", "a<|endoftext|>B<|startoftext|>", "<|ENDOFTEXT|>", "가 ﬁ é", "日本🎉\x1cy\x85w q", "½²٣Ⅷ a_b 'S 's", "x" * 3000]


@pytest.mark.parametrize("text", ODD)
def test_tokens_of_odd_texts(text):
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    assert ENCODER.encode([text])[0].tolist() == ids
    assert bpe.decode(np.array(ids, int), ENCODER.vocabulary).decode() == LIBRARY.decode(ids, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="abcehnrst' .,é1\n", max_size=60), max_size=5))
def test_tokens_match_the_library(texts):
    assert [x.tolist() for x in ENCODER.encode(texts)] == [LIBRARY.encode(t, add_special_tokens=False).ids for t in texts]


def test_tokenized_table(spark):
    docs = spark.createDataFrame([(1, "Hello world", "a"), (2, None, "b")], "doc_id long, text string, note string")
    rows = {r.doc_id: r for r in bpe.tokenize(docs, PATH, decoded=True).collect()}
    assert np.frombuffer(rows[1].ids, "<u4").tolist() == LIBRARY.encode("Hello world").ids and rows[1].note == "a"
    assert (rows[2].n_tokens, bytes(rows[2].ids), rows[2].decoded) == (0, b"", "")


def test_mix_places_every_row(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 100)
    rows = [(k, "big" if k % 3 else "small", "x" * 50, 1) for k in range(900)] + [(1000, None, None, 1), (1001, "long", "y" * 950, 1), (1001, "long", "y" * 950, 1)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string, slot int"), weights={"big": 1, "small": 1}).collect()
    assert Counter(r.doc_id for r in mixed) == Counter(r[0] for r in rows)
    owner: dict = {}
    assert all(owner.setdefault(r.slot, r.source) == r.source for r in mixed)
    early = Counter(source for slot, source in owner.items() if slot < 200)
    assert abs(early["big"] - early["small"]) <= 2
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []


def _arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    more, fields = ("", "") if version == 1 else ("200 - - 0 a.arc ", "Result-code Checksum Location Offset Filename ")
    about = f"{version} 0 test\nURL IP-address Archive-date Content-type {fields}Archive-length\n".encode()
    out = b"filedesc://a.arc 0.0.0.0 19990101000000 text/plain %d\n" % len(about) + about + b"\n"
    for url, block in records:
        out += f"{url} 192.0.2.7 19991231235959 text/html {more}{len(block)}\n".encode() + block + b"\n"
    return out


def test_archives_survive_conversion(spark, scratch):
    def page(key: int, body: bytes) -> bytes:
        return b"HTTP/1.0 200 OK\r\nX-Page-Id: %d\r\n\r\n" % key + body

    tricky = b"a\r\n\r\nWARC/1.0\r\n\r\n\xff\x00"
    os.mkdir(f"{scratch}/arc")
    with open(f"{scratch}/arc/one.arc.gz", "wb") as file:
        file.write(gzip.compress(_arc(1, [("http://a.example/x y", page(1, tricky)), ("http://a.example/", page(2, b""))])))
    with open(f"{scratch}/arc/two.arc", "wb") as file:
        file.write(_arc(2, [("http://b.example/", page(5, tricky)), ("dns:b.example", b"192.0.2.8"), ("http://c.example/", page(4, b""))]))
    warc.write_warc(warc.mark_revisits(warc.read_arc(spark, f"{scratch}/arc")), f"{scratch}/warc")
    records = warc.read_warc(spark, f"{scratch}/warc")
    found = {r.url: r for r in warc.resolve_revisits(records).collect()}
    assert {url: (r.record_type, r.payload_bytes, r.refers_to) for url, r in found.items()} == {
        "http://a.example/x y": ("revisit", len(tricky), 5), "http://a.example/": ("revisit", 0, 4),
        "http://b.example/": ("response", len(tricky), None), "http://c.example/": ("response", 0, None), "dns:b.example": ("resource", 9, None)}
    kept = {r.url: r for r in records.collect()}
    assert bytes(kept["http://b.example/"].payload) == tricky and kept["http://b.example/"].date == "1999-12-31T23:59:59Z"
    assert found["http://a.example/x y"].payload_digest == warc.payload_digest(tricky)


def test_cut_archive_is_an_error():
    with pytest.raises(ValueError, match="no whole ARC record"):
        list(warc.arc_records(_arc(1, [("http://a.example/", b"x" * 50)])[:-20]))
