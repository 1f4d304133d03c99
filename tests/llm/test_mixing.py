"""The source mix against the weights it was asked for."""

from __future__ import annotations

from applogkit.llm.mixing import BLOCK_CHARS, mix_sources, schedule


def test_sources_stay_within_a_block_of_their_exact_share():
    for others in (1, 19, 49, 499):
        weights = {"large": 0.3, **{f"s{k}": 0.7 / others for k in range(others)}}
        blocks, given = {s: round(20_000 * w) + 5 for s, w in weights.items()}, dict.fromkeys(weights, 0)
        for slot, (source, block) in enumerate(schedule(blocks, weights), 1):
            assert block == given[source]
            given[source] += 1
            assert abs(given["large"] - 0.3 * slot) < 1 and abs(given["s0"] - weights["s0"] * slot) < 1
            if given[source] == blocks[source]:
                break


def test_every_block_is_placed_once():
    blocks = {"a": 900, "b": 3, "c": 0, "d": 70}
    assert sorted(schedule(blocks, {"a": 0.1, "b": 0.5, "c": 0.2, "d": 0.2})) == [(s, k) for s, n in blocks.items() for k in range(n)]


def test_documents_follow_the_schedule(spark):
    rows = [(k, "x" * (BLOCK_CHARS // 2), "a" if k % 3 else "b") for k in range(60)] + [(99, None, None)]
    placed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"a": 0.75, "b": 0.25}).collect()
    assert sorted(r.doc_id for r in placed) == sorted(k for k, _, _ in rows)
    assert all(r.block == r.start // BLOCK_CHARS and r.slot is not None for r in placed)
