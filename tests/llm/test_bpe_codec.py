from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from odd_rows import clashing, documents, prose
from topictrends.llm.bpe_codec import NEVER, Codec, Merges, decode_tokens, encode_texts
from topictrends.llm.token_counts import load_definition

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no vocabulary")


def merged(word: str, ranks: dict) -> list[str]:
    """Plain BPE: the earliest merge runs first, the leftmost of equal ones."""
    parts = list(word)
    while found := [(ranks[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks]:
        _, i = min(found)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def test_neighbours_clash_exactly_if_the_merges_would_differ():
    r = random.Random(2)
    for _ in range(40):
        tokens, merges = list("abc"), []
        while len(merges) < 14:
            pair = (r.choice(tokens), r.choice(tokens))
            if len(merged(pair[0] + pair[1], {m: i for i, m in enumerate(merges)})) == 2 and "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        ranks = {m: i for i, m in enumerate(merges)}
        own = Merges({t: i for i, t in enumerate(tokens)}, merges)
        assert own.reachable().tolist() == [merged(t, ranks) == [t] for t in tokens]
        good = [i for i, t in enumerate(tokens) if merged(t, ranks) == [t]]
        left, right = (x.ravel() for x in np.meshgrid(good, good))
        clash = own.clash(left, right, np.full(len(left), NEVER))
        assert clash.tolist() == [merged(tokens[a] + tokens[b], ranks) != [tokens[a], tokens[b]] for a, b in zip(left, right)]


@needs_vocabulary
def test_equals_the_library_and_comes_back(spark):
    r = random.Random(5)
    signs = list("ab Z1é\n\t  '!?ñß中文日한ω٣०𝔘😀  ﻿") + ["<|endoftext|>", "'re", "    ", "\r\n", "endoftext|>", "aaa"]
    texts = {i: "".join(r.choices(signs, k=r.randrange(60))) for i in range(400)}
    texts |= {1000: None, 1001: "", (1, "again"): texts[1], None: "no id", 1002: "x" * 50_000, 1003: prose(1, 3000)}
    library = Tokenizer.from_file(PATH)
    encoded = encode_texts(clashing(documents(spark, texts)), PATH)
    got = decode_tokens(encoded, PATH).collect()
    plain = [(k[0] if isinstance(k, tuple) else k, t or "") for k, t in texts.items()]
    assert sorted((str(r.doc_id), r.tokens, r.decoded) for r in got) == sorted((str(k), library.encode(t).ids, t) for k, t in plain)
    assert encode_texts(documents(spark, {}), PATH).count() == 0


@needs_vocabulary
def test_only_failing_words_are_merged_and_cut_characters_are_marked():
    codec = Codec(load_definition(PATH))
    assert codec.learn({" the", " house"}) == 0
    r = random.Random(1)
    words = {"".join(r.choices("etaoinsh", k=9)) for _ in range(2000)}
    assert 0 < codec.learn(words) < len(words)
    library = Tokenizer.from_file(PATH)
    assert codec.encode(sorted(words)).to_pylist() == [library.encode(w).ids for w in sorted(words)]
    ids = library.encode("né 😀").ids
    cut = [ids[:n] for n in range(len(ids) + 1)]
    want = [library.decode(c, skip_special_tokens=False) for c in cut]
    assert codec.decode(pa.array([*cut, None, [10**6, -1]], pa.list_(pa.int32()))).to_pylist() == [*want, "", ""]
