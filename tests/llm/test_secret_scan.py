from __future__ import annotations

import random
import re
import string

from odd_rows import clashing, documents, prose
from topictrends.llm.automaton import Automaton
from topictrends.llm.secret_scan import find_secrets, other_runs, pattern_spans

# All credentials here are made up for the tests.


def made_up(r, alphabet, n):
    return "".join(r.choices(alphabet, k=n))


def by_hand(text):
    text, out = text or "", []
    for m in re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        out += [(m.start(), 0, "assign", m.end())] if len(m[2]) >= 6 else []
    out += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, a, b) for a, _, kind, b in sorted(out)]


def test_patterns_and_learned_formats(spark):
    r = random.Random(7)
    hexes, access = "0123456789abcdef", string.ascii_uppercase + string.digits
    texts = {i: prose(i, 60) + f" averyveryverylongword{made_up(r, string.ascii_lowercase, 9)} " for i in range(200)}
    for i in range(0, 200, 2):
        texts[i] += f'é password = "{made_up(r, hexes, 18)}" and AKIA{made_up(r, access, 16)} é'
    hidden = {i: made_up(r, hexes, 18) for i in range(1, 60, 6)}
    texts |= {i: f"{texts[i]} see {s} there" for i, s in hidden.items()}
    texts |= {300: None, 301: "", 302: "Token: short, token:token=abcdefgh; API_KEY='x/y+z=_-.1' ſecret=abcdefgh", 303: "f" * 100_000, 304: "AKIAAKIA0000",
              (1, "again"): texts[1], None: "secret=" + "a" * 24}
    rows = find_secrets(clashing(documents(spark, texts))).collect()
    plain = sorted(str((k[0] if isinstance(k, tuple) else k, by_hand(t))) for k, t in texts.items())
    assert sorted(str((x.doc_id, [tuple(s) for s in x.secrets if s.kind != "learned"])) for x in rows) == plain
    learned = {x.doc_id: [texts[x.doc_id][s.start : s.end] for s in x.secrets if s.kind == "learned"] for x in rows}
    assert sum(learned[i] == [s] for i, s in hidden.items()) >= 0.8 * len(hidden)
    # Too short for the access pattern, but of its format.
    assert {i: v for i, v in learned.items() if v and i not in hidden} == {304: ["AKIAAKIA0000"]}


def test_short_and_letters_only_keys(spark):
    r = random.Random(11)
    syllables = ["an", "ter", "lo", "mi", "sen", "ta", "ver", "o", "pre", "dis", "con", "ly"]
    text = lambda: " ".join("".join(r.choices(syllables, k=r.randrange(1, 6))) for _ in range(80)) + f" {r.randrange(10**9)} 2024-0{r.randrange(1, 10)}-11"
    texts = {i: text() for i in range(400)}
    keys = {"hex": "0123456789abcdef", "letters": string.ascii_uppercase}
    for i in range(0, 400, 4):
        texts[i] += f" token={made_up(r, keys['hex'], 10)} secret: {made_up(r, keys['letters'], 12)}"
    hidden = {i: made_up(r, keys["hex"], 10) if i % 8 == 1 else made_up(r, keys["letters"], 12) for i in range(1, 200, 4)}
    texts |= {i: f"{texts[i]} {s} {text()}" for i, s in hidden.items()}
    rows = find_secrets(documents(spark, texts)).collect()
    learned = {x.doc_id: [texts[x.doc_id][s.start : s.end] for s in x.secrets if s.kind == "learned"] for x in rows}
    for some in (range(1, 200, 8), range(5, 200, 8)):
        assert sum(learned[i] == [hidden[i]] for i in some) >= 0.8 * len(some)
    assert not any(v for i, v in learned.items() if i not in hidden)


def test_runs_outside_many_known_credentials():
    r = random.Random(5)
    parts = [lambda: "password=" + made_up(r, string.ascii_letters, r.randrange(4, 12)), lambda: made_up(r, "0123456789abcdef", r.randrange(20, 30)),
             lambda: "AKIA" + made_up(r, string.ascii_uppercase, r.randrange(10, 20)), lambda: made_up(r, string.ascii_lowercase, r.randrange(1, 12))]
    text = "".join(r.choice(parts)() + r.choice(" .=_") for _ in range(2000))
    spans = pattern_spans(text)
    runs = [(m.start(), m.end()) for m in re.finditer("[A-Za-z0-9+/_=-]{6,}", text)]
    assert [x[:2] for x in other_runs(text, spans)] == [(a, b) for a, b in runs if not any(s < b and a < e for s, _, e in spans)]


def test_empty_table(spark):
    assert find_secrets(documents(spark, {})).count() == 0


def test_automaton_generalises_a_format():
    r = random.Random(1)
    make = lambda: "K-" + made_up(r, string.digits, 12)
    a = Automaton([make() for _ in range(400)])
    assert len(a.next) < 60
    assert min(a.log_likelihood(make()) for _ in range(50)) > max(a.log_likelihood(s) for s in ("thisisnotakey!", "12-K0000000000", "K-12ab34cd56ef"))
