from __future__ import annotations

import re
from collections import Counter

from odd_rows import clashing, documents, prose
from topictrends.llm.quality import judge_documents, keep_good


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    n = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if n[w] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_plain_python(spark):
    texts = {i: prose(i, 20 + 7 * i, 30 + 200 * (i % 3)) for i in range(30)}
    texts |= {40: None, 41: "", 42: "a b a b a b a b", 43: "x\n \n\nx\nX\n" * 40, 44: "## é <b>|$\u00a0 \x0b\r" * 30, 45: "ñ " * 20_000, None: "a b c"}
    texts |= {(1, "again"): texts[1]}
    got = judge_documents(clashing(documents(spark, texts))).collect()
    want = sorted(str((k[0] if isinstance(k, tuple) else k, *by_hand(t))) for k, t in texts.items())
    assert sorted(str((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)) for r in got) == want
    assert judge_documents(documents(spark, {})).count() == 0


def test_lines_of_many_documents_go_and_empty_shells_with_them(spark):
    menu = " ".join(f"menu{i}" for i in range(60))
    texts = {i: prose(i, 120).replace("\n", " ") + "\n" + menu.title() for i in range(30)}
    texts |= {30: menu + "\nonly this is new", 31: prose(31, 100), 32: menu + "\nother host, little else"}
    texts |= {40 + i: prose(99, 80) for i in range(30)}  # copies of one text are not a frequent line
    docs = documents(spark, texts, {32: "other"})
    kept = {r.doc_id: r.kept for r in judge_documents(docs).collect()}
    assert [i for i, k in kept.items() if not k] == [30]
    good = keep_good(clashing(docs))
    assert good.columns == clashing(docs).columns
    left = {r.doc_id: r.text for r in good.collect()}
    assert set(left) == set(texts) - {30} and left[32] == texts[32] and left[31] == texts[31]
    assert all(left[i] == texts[i].split("\n")[0] for i in range(30))
