from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from odd_rows import clashing, documents, prose
from topictrends.llm.mixture import flight, mix_sources


def due(sizes):
    """Share the total by weight; set what is above three times a source's size and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        rate = left / sum(weight[s] for s in free)
        above = {s for s in free if rate * weight[s] > 3 * sizes[s] + 1e-9}
        if not above:
            return target | {s: rate * weight[s] for s in free}
        target |= {s: 3 * sizes[s] for s in above}
        free, left = free - above, left - sum(3 * sizes[s] for s in above)
    return target


def test_targets_repeats_and_reruns(spark):
    sources = {i: ("big" if i % 3 else ["a", "b", None, "ü", "tiny", "empty"][i // 3 % 6]) for i in range(600)}
    texts = {i: "" if sources[i] == "empty" else prose(i, 1 if sources[i] == "tiny" else 5 + i % 90) for i in range(600)}
    texts |= {600: None, (601, 1): "same row", (601, 2): "same row", None: "no id"}
    docs = documents(spark, texts, sources)
    got = mix_sources(clashing(docs)).collect()
    assert len(got) == len(texts)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken == r["size"] * r.copies and 0 <= r.copies <= 3
    assert target == pytest.approx(due(sizes)) and all(r.source_size == sizes[r.source] for r in got)
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 100
    again = mix_sources(docs.repartition(7)).collect()
    key = lambda r: str((r.doc_id, r["size"], r.taken))
    assert sorted(map(key, again)) == sorted(map(key, got))
    assert mix_sources(docs.limit(0)).count() == 0


def test_flight_keeps_both_sums():
    r = np.random.default_rng(3)
    size = r.integers(0, 500, 400).astype(float)
    chance = np.full(400, 0.37)
    out = flight(chance, size, r.random)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(chance.sum()) and out @ size == pytest.approx(chance @ size)
