from __future__ import annotations

import hashlib
import random

import pytest

from odd_rows import clashing
from topictrends.llm.prefix_trie import numbered, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def by_hand(rows, extra=()):
    """The trie as a dictionary of prefixes, summed up by visiting every ancestor."""
    convs = {c: [] for c in extra}
    for conv, turn, role, text in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((role, text) for _, _, role, text in sorted(t, key=lambda x: x[:2])) for c, t in convs.items()}
    members, ends = {}, {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], set()).add(c)
        ends.setdefault(path, []).append(c)
    children = {p: 0 for p in members}
    for p in members:
        if p:
            children[p[:-1]] += 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest())
        for p, m in members.items())


def result(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def conversations(seed, n, longest):
    """Made-up chat turns; many conversations begin alike."""
    r = random.Random(seed)
    rows = []
    for c in range(n):
        rows += [(c, t, r.choice(("user", "assistant")) if t % 3 == 2 else "user", "x" * r.choice((1, 1, 1, 5))) for t in range(r.randrange(longest))]
    r.shuffle(rows)
    return rows


@pytest.mark.parametrize("band", [2, 3, 32])
def test_equals_visiting_every_ancestor(spark, band):
    rows = conversations(band, 60, 12) + [(500, t, "user", "x") for t in range(40)] + [(501, t, "user", "x") for t in range(40)]
    rows += [(None, 0, "user", "x"), (600, None, None, None), (600, 0, "user", None), (601, 0, None, ""), (602, 1, "a", "bc"), (603, 1, "ab", "c"), (604, 3, "a", "é😀")]
    extra = [0, 700, 701]
    turns = clashing(spark.createDataFrame(rows, TURNS))
    got = prefix_trie(turns, spark.createDataFrame([(c,) for c in extra + [None]], "conv_id long"), band=band)
    assert result(got) == by_hand(rows, extra)


def test_repeated_turns_ties_and_empty_tables(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "user", "a"), (2, 6, "user", "a"), (3, 0, "user", "a")]
    assert result(prefix_trie(spark.createDataFrame(rows, TURNS))) == by_hand(rows)
    tied = [(1, 0, "user", "a"), (1, 0, "user", "b")]
    once = result(prefix_trie(spark.createDataFrame(tied, TURNS)))
    assert once == result(prefix_trie(spark.createDataFrame(tied[::-1], TURNS))) and len(once) == 3
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    only = prefix_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([(4,)], "conv_id long"))
    assert result(only) == by_hand([], [4])


def test_a_group_is_numbered_across_partitions(spark):
    rows = [(1, i) for i in range(3000)] + [(2, 7), (2, 7), (3, None), (3, 1)]
    random.Random(1).shuffle(rows)
    got = numbered(spark.createDataFrame(rows, "g long, v long").repartition(5), "g", ["v"], "place").collect()
    assert sorted((r.g, r.place) for r in got) == [(1, i + 1) for i in range(3000)] + [(2, 1), (2, 2), (3, 1), (3, 2)]
    assert all(r.place == r.v + 1 for r in got if r.g == 1)
