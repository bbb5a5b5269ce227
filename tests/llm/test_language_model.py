from __future__ import annotations

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from odd_rows import clashing, documents, prose
from topictrends.llm import gru
from topictrends.llm.language_model import score_documents


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")) + ["<end>"]


@pytest.mark.parametrize("common_words", [150_000, 40])
def test_counts_and_base_score(spark, common_words):
    texts = {i: prose(i, i * 3) for i in range(60)} | {61: None, 62: "", 63: "É é X x", (5, "again"): prose(5, 15), (64, 1): prose(5, 15), None: "no id"}
    held = lambda k: k is not None and zlib.crc32(str(k).encode()) % 7 == 2
    plain = {k: k[0] if isinstance(k, tuple) else k for k in texts}
    counts = Counter(w for k, t in texts.items() if not held(plain[k]) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    got = score_documents(clashing(documents(spark, texts)), common_words=common_words, epochs=1).collect()
    want = sorted((str(plain[k]), held(plain[k]), len(tokens(t)), sum(w in counts for w in tokens(t)),
                   sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(t))) for k, t in texts.items())
    rows = sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.base_score) for r in got)
    assert [r[:4] for r in rows] == [w[:4] for w in want] and [r[4] for r in rows] == pytest.approx([w[4] for w in want])
    assert {r.train_tokens for r in got} == {n} and all(r.score < 0 for r in got)


def test_empty_table(spark):
    assert score_documents(documents(spark, {})).count() == 0


@pytest.mark.parametrize("documents_of", [(500, 60), (40, 6000)])
def test_model_beats_word_counts_on_held_out_text(spark, documents_of):
    r = random.Random(0)
    n, length = documents_of

    def story():  # the next word mostly follows from the last
        at, words = r.randrange(50), []
        for _ in range(length):
            words.append(f"w{at}")
            at = (at * 7 + 1) % 50 if r.random() < 0.9 else r.randrange(50)
        return " ".join(words)

    got = score_documents(documents(spark, {i: story() for i in range(n)})).where("held_out").collect()
    assert sum(x.score for x in got) > 0.8 * sum(x.base_score for x in got)


def test_lanes_do_not_change_a_score():
    p = gru.new_model(3, 4, 8)
    r = np.random.default_rng(1)
    texts = [np.append(r.integers(1, 13, n), 0) for n in (0, 3, 200, 70, 1)]
    assert gru.score(p, texts, 2, 16) == pytest.approx([gru.score(p, [t], 1, 7)[0] for t in texts], rel=1e-4)


def test_a_very_long_text_takes_no_more_room_than_its_tokens():
    p, r = gru.new_model(3, 4, 8), np.random.default_rng(2)
    texts = [np.append(r.integers(1, 13, 100_000), 0), *(np.array([3, 0]) for _ in range(255))]
    tracemalloc.start()
    gru.score(p, texts)
    gru.train(p, texts, 1)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100 * sum(map(len, texts))


def test_gradients_are_those_of_the_likelihood():
    r = np.random.default_rng(3)
    p = {k: v.astype(np.float64) for k, v in gru.new_model(3, 4, 8).items()}
    states, y = r.normal(size=(40, 8)), r.integers(0, 13, 40)
    grads = {k: np.zeros_like(v) for k, v in p.items()}
    _, back = gru.log_likelihood(p, states, y, grads)
    for values, slopes in ((p["word_w"], grads["word_w"]), (p["word_b"], grads["word_b"]), (p["class_w"], grads["class_w"]), (states, back)):
        for at in (tuple(r.integers(0, n) for n in values.shape) for _ in range(5)):
            ends = []
            for step in (0.01, -0.02):
                values[at] += step
                ends.append(-gru.log_likelihood(p, states, y)[0].sum())
            values[at] += 0.01
            assert slopes[at] == pytest.approx((ends[0] - ends[1]) / 0.02, abs=0.01)


def test_probabilities_sum_to_one():
    p = gru.new_model(3, 4, 8)
    total = sum(math.exp(gru.score(p, [np.array([5, w])])[0] - gru.score(p, [np.array([5])])[0]) for w in range(13))
    assert total == pytest.approx(1, abs=1e-4)
