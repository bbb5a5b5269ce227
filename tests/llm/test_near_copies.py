from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from odd_rows import clashing, documents, prose
from topictrends.llm.near_copies import keep_one_per_group, links, near_copy_groups


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(fps):
    """Smallest id reachable, by comparing all pairs until nothing changes."""
    label = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i in fps:
            for j in fps:
                if (fps[i] ^ fps[j]).bit_count() <= 3 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_and_groups(spark):
    base = prose(3, 800)
    texts = {i: prose(i, 40 + i) for i in range(20, 60)}
    texts |= {100 + i: base.replace("w1", "v1", i) for i in range(25)} | {5: base, 1: None, 2: "", 3: " \n", 4: "One", 6: "one", 7: "two words", 8: "É a b\u00a0c"}
    texts |= {99: texts[30], 98: texts[30]}
    got = {r.doc_id: r for r in near_copy_groups(clashing(documents(spark, texts))).collect()}
    fps = {i: by_hand(t) for i, t in texts.items()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == fps and all(len(r.fingerprint) == 16 for r in got.values())
    want = groups(fps)
    assert {i: r.component_id for i, r in got.items()} == want
    docs = documents(spark, texts | {(5, "again"): base})
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_small_shards_and_blocks_find_every_link(spark):
    r = random.Random(1)
    fps = {r.getrandbits(64) for _ in range(1500)}
    for f in list(fps)[:300]:
        fps.add(f ^ sum(1 << b for b in r.sample(range(64), r.randrange(1, 5))))
    fps = np.array(sorted(fps), np.uint64)
    points = spark.createDataFrame([(int(f),) for f in fps.view(np.int64)], "fp long")
    edges = links(points, 3, shard=64, block=16).collect()
    got = groups_of([(e.a, e.b) for e in edges])
    close = np.argwhere(np.triu(np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 3, 1))
    signed = fps.view(np.int64).tolist()
    assert got == groups_of([(signed[i], signed[j]) for i, j in close]) and len(got) > 150


def groups_of(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        root[find(a)] = find(b)
    out = {}
    for x in list(root):
        out.setdefault(find(x), set()).add(x)
    return sorted(map(sorted, out.values()))
