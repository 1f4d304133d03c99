"""Near-duplicate documents, vectors and passages against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from applogkit.llm.components import connected_components
from applogkit.llm.near_dedup import drop_near_duplicates, near_duplicates
from applogkit.llm.passage_dedup import paragraphs, repeated_passages
from applogkit.llm.vector_dedup import near_duplicate_vectors

WORDS = [f"w{k}" for k in range(2000)]


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


def components(nodes, linked) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.fixture(scope="module")
def family_texts() -> dict[int, str | None]:
    """An original with edited copies, a chain of drifting copies, short, blank and null texts."""
    rng = random.Random(5)
    base, texts = prose(rng, 120), []
    for edits in [0, 0, *range(1, 7), *range(1, 7)]:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    drift = prose(rng, 100)
    for _ in range(8):
        drift[rng.randrange(len(drift))] = rng.choice(WORDS)
        texts.append("\n".join(drift))
    texts += [" ".join(prose(rng, n)) for n in (3, 5, 40, 400)] + ["Just Two", "just  two", "just", None, None, "", " \t\n", "word " * 3000]
    rng.shuffle(texts)
    return dict(enumerate(texts, 10))


def test_documents_match_brute_force(spark, family_texts):
    rows = [(k, t, "x") for k, t in family_texts.items()]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    sets = {k: shingles(t) for k, t in family_texts.items()}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = components(sets, linked)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {k: (len(sets[k]), c, c == k) for k, c in want.items()}


def test_pairs_within_one_template(spark):
    """Documents that fill most of their text from one template; each resembles only its own partner enough."""
    rng = random.Random(3)
    template, texts = prose(rng, 330), {}
    for _ in range(150):
        own = prose(rng, 20)
        for _ in range(2):
            texts[len(texts)] = " ".join(template + own + prose(rng, 50))
    sets = {k: shingles(t) for k, t in texts.items()}
    linked = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(linked) >= 150
    assert {r.doc_id: r.component_id for r in found} == components(sets, linked)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, "A b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect()) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert sorted(r.doc_id or 0 for r in drop_near_duplicates(docs).collect()) == [0, 0, 1]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 150)] + [(7, 7), (3, 2), (None, 4)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 150), 100)}
    assert len(found) == 91


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = []
    for k in range(400):
        near = centres[k % 40] + rng.normal(size=16) * rng.choice([0.05, 0.2, 0.4])
        rows.append((k, near.astype(np.float32).tolist(), k % 3))
    rows += [(500, rows[0][1], 0), (501, rows[0][1], None), (502, None, 0), (503, [0.0] * 16, 0), (504, [float("nan")] * 16, 0), (505, [], 0)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = {k: np.array(v, np.float64) / np.linalg.norm(v) for k, v, label in rows if k <= 500}
    label = {k: v for k, _, v in rows}
    linked = [(a, b) for a in good for b in good if a < b and label[a] == label[b] and good[a] @ good[b] >= 0.93]
    degree = {k: sum(k in pair for pair in linked) for k in label}
    assert set(found) == set(label)
    assert linked and {k: (r.n_links, r.component_id) for k, r in found.items()} == {k: (degree[k], c) for k, c in components(label, linked).items()}
    assert all(found[k].n_links == 0 and found[k].kept for k in range(501, 506))


def test_long_lists_and_other_lengths_exactly(spark):
    """One list of many comparisons, with chains that cross its pieces, and vectors of two lengths."""
    rng = np.random.default_rng(6)
    turn = np.cumsum(rng.choice([0.15, 0.3, 0.45], size=1000))
    rows = [(k, [np.cos(t) * (1 + k % 3), np.sin(t) * (1 + k % 3), float(k // 42)], 1) for k, t in enumerate(turn)]
    rng.shuffle(rows)
    rows = [(k, np.float32(v[:2 if k % 50 == 0 else 3]).tolist(), label) for k, (_, v, label) in enumerate(rows)]
    size = {k: len(v) for k, v, _ in rows}
    unit = {k: np.pad(np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64)), (0, 3 - len(v))) for k, v, _ in rows}
    x = np.array([unit[k] for k in range(1000)])
    near = (x @ x.T >= 0.93) & (np.array([size[k] for k in range(1000)])[:, None] == [size[k] for k in range(1000)])
    linked = np.argwhere(np.triu(near, 1)).tolist()
    want = components(range(1000), linked)
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert len(set(want.values())) > 3
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {k: (int(near[k].sum()) - 1, want[k]) for k in range(1000)}


def test_two_similar_vectors(spark):
    docs = spark.createDataFrame([(1, [1.0, 0.1, 0.0], 0), (2, [1.0, 0.0, 0.1], 0)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, near_duplicate_vectors(docs).collect())) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_vectors_in_a_narrow_cone(spark):
    rng = np.random.default_rng(4)
    axis = np.eye(64)[0] * 1.5
    first = axis + rng.normal(size=(700, 64)) / 8
    second = first + rng.normal(size=first.shape) * 0.03
    rows = [(k, v.tolist(), 0) for k, v in enumerate(np.vstack([first, second]).astype(np.float32))]
    unit = np.array([v for _, v, _ in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = ((unit @ unit.T) >= 0.93).sum() - len(rows)
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert linked >= len(rows) and 0.95 * linked <= sum(r.n_links for r in found) <= linked


def test_vectors_of_an_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_passages_inside_longer_lines(spark):
    rng = random.Random(9)
    shared = " ".join(prose(rng, 51))
    rows = [(k, " ".join([*prose(rng, rng.randint(0, 90)), shared, *prose(rng, rng.randint(0, 90))])) for k in range(20)]
    rows += [(50 + k, " ".join(prose(rng, 200))) for k in range(20)] + [(90, None), (91, ""), (92, "again " * 500), (None, shared)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(20))
    text = dict(rows)
    assert all(len(text[r.doc_id][r.start:r.end].split()) >= 20 and r.removed == (r.doc_id != r.kept_in) for r in found)
    assert any(text[r.doc_id][r.start:r.end] in shared for r in found)


def test_no_similar_paragraphs_are_missed(spark):
    """Made-up texts with shifted, cut and turned copies of one another, some of few different words."""
    rng = random.Random(31)
    texts = []
    for k in range(150):
        base = prose(rng, 40) if k % 3 else [rng.choice(WORDS[:3 + k % 7]) for _ in range(40)]
        turn = rng.randrange(1, 20)
        for copy in (base, base[2:] + prose(rng, 2), prose(rng, 3) + base[:rng.randint(20, 38)] + prose(rng, 12), base[turn:] + base[:turn]):
            texts.append(" ".join(copy))
    sets, holders = {}, {}
    for row, _, _, content, found, *_ in paragraphs(pa.array(texts)):
        for doc, name, own in zip(row.tolist(), content.tolist(), found.tolist(), strict=True):
            sets[name] = frozenset(own)
            holders.setdefault(name, set()).add(doc)
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    groups = {}
    for name, root in components(sets, linked).items():
        groups.setdefault(root, set()).update(holders[name])
    expected = {(doc, min(docs)) for docs in groups.values() if len(docs) > 1 for doc in docs}
    result = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(linked) > 25 and {(r.doc_id, r.kept_in) for r in result} == expected
