from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from odd_rows import clashing, documents, prose
from topictrends.llm.token_counts import count_tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no vocabulary")


def test_equals_the_library_encoding(spark):
    r = random.Random(5)
    signs = list("ab Z1é\n\t  '!?ñß中文日한ω٣०𝔘😀\u2028\u00a0\ufeff") + ["<|endoftext|>", "'re", "    ", "\r\n", "endoftext|>"]
    texts = {i: "".join(r.choices(signs, k=r.randrange(60))) for i in range(400)}
    texts |= {1000: None, 1001: "", (1, "again"): texts[1], None: "no id", 1002: "x" * 50_000, 1003: prose(1, 3000)}
    library = Tokenizer.from_file(PATH)
    got = count_tokens(clashing(documents(spark, texts)), PATH).collect()
    want = sorted((str(k[0] if isinstance(k, tuple) else k), len((t or "").encode()), len(library.encode(t or "").ids)) for k, t in texts.items())
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 1024) for r in got)
    assert count_tokens(documents(spark, {}), PATH).count() == 0
