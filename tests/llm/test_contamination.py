from __future__ import annotations

import re

from odd_rows import clashing, documents, prose
from topictrends.llm.contamination import find_test_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(text, items):
    """Compare every window of every item with every position."""
    w, hit, found, longest = words(text), set(), set(), 0
    for item_id, item in items:
        v = words(item)
        n = min(10, len(v))
        for j in range(len(v) - n + 1 if v else 0):
            for i in range(len(w) - n + 1):
                if w[i : i + n] == v[j : j + n]:
                    hit |= set(range(i, i + n))
                    found |= {str(item_id)} if item_id is not None else set()
                    more = n
                    while i + more < len(w) and j + more < len(v) and w[i + more] == v[j + more]:
                        more += 1
                    longest = max(longest, more)
    return len(w), len(hit), sorted(found), longest


ITEMS = [
    (1, prose(1, 30)), (2, prose(2, 12)), (10, "Rare short item, é!"), (3, prose(1, 30)), (4, None), (5, " .,"), (None, prose(9, 15)),
    (6, " ".join(["same"] * 14)), (7, prose(1, 22)),
]
TEXTS = {
    1: prose(50, 300) + " " + ITEMS[0][1] + " " + prose(51, 100), 2: ITEMS[1][1].upper(), 3: None, 4: "", 5: prose(52, 200),
    6: "x same " * 20 + " same" * 25, 7: "rare, SHORT item é rare short item", 8: " ".join(prose(1, 30).split()[5:16]),
    9: " ".join(prose(1, 30).split()[5:14]), None: ITEMS[6][1], (1, "again"): ITEMS[0][1], 11: prose(2, 12) + prose(1, 30),
}


def check(spark, **options):
    tests = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = find_test_passages(clashing(documents(spark, TEXTS)), tests, **options).collect()
    want = sorted(str((k[0] if isinstance(k, tuple) else k, *by_hand(t, ITEMS))) for k, t in TEXTS.items())
    assert sorted(str((r.doc_id, r.n_words, r.n_hit, r["items"], r.longest)) for r in got) == want


def test_matches_comparing_every_position(spark):
    check(spark)


def test_several_passes_give_the_same(spark):
    check(spark, pass_bytes=150)


def test_empty_tables(spark):
    tests = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_test_passages(documents(spark, {}), tests).count() == 0
    got = find_test_passages(documents(spark, {1: "a b"}), tests.limit(0)).collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == [(2, 0, [])]
