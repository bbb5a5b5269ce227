"""Exact token counts of whole texts for a byte-level BPE vocabulary.

Most pre-tokens (a word with its leading space, a number, a run of signs) are
themselves in the vocabulary. Which vocabulary strings encode alone as one
token is proved once, by encoding each of them; these count one token on sight.
Only the other pre-tokens go through the BPE merges of the tokenizer library.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topictrends.llm import common

# The split pattern of byte-level BPE vocabularies.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters whose Unicode class is old enough to be the same in every library;
# a text with any other character is encoded whole by the tokenizer library.
UNSETTLED = r"[^\x00-ԯḀ-῿‐-⁯₠-₿　-鿿가-힣]"
CONTEXT_TOKENS = 1024
MOST_CACHED = 400_000


def load_definition(path: str) -> str:
    """The tokenizer file's text; refuses a kind of tokenizer that splits in another way."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    split = spec.get("pre_tokenizer") or {}
    if (
        spec["model"]["type"] != "BPE" or spec.get("normalizer") or split.get("type") != "ByteLevel"
        or split.get("add_prefix_space") or not split.get("use_regex", True)
        or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"])
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text


def open_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(definition: str) -> list[str]:
    """Every vocabulary string that is one pre-token and encodes alone as one token."""
    tokenizer = open_tokenizer(definition)
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    strings = [s for s in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False) if "�" not in s]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    one = regex.compile(PRE_TOKEN)
    return [s for s, e in zip(strings, encoded) if len(e.ids) == 1 and one.fullmatch(s)]


class TokenCounter:
    """Counts the tokens of a text; equal to the length of the library's own encoding."""

    def __init__(self, definition: str, whole: list[str]):
        self.tokenizer = open_tokenizer(definition)
        self.whole = dict.fromkeys(whole, 1)
        self.pre_tokens = regex.compile(PRE_TOKEN).findall
        self.unsettled = regex.compile(UNSETTLED).search
        special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.merged = self._cache()

    def _cache(self) -> dict[str, int]:
        encode = self.tokenizer.encode

        class Merged(dict):
            def __missing__(self, pre_token: str) -> int:
                n = self[pre_token] = len(encode(pre_token, add_special_tokens=False).ids)
                return n

        return Merged(self.whole)

    def __call__(self, text: str) -> int:
        if self.unsettled(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self.merged) > len(self.whole) + MOST_CACHED:
            self.merged = self._cache()
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(sum(map(self.merged.__getitem__, self.pre_tokens(p))) for p in parts)
        return sum(map(self.merged.__getitem__, self.pre_tokens(text)))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", context: int = CONTEXT_TOKENS
) -> DataFrame:
    """One row per document: `id_col`, n_bytes (UTF-8), n_tokens, over_limit.

    Tokens are those of the library without added begin or end tokens and
    without truncation; special strings inside a text count as the library
    counts them, one each. A NULL text counts as empty. Repeated rows and NULL
    ids stay as they are, and other columns are ignored.
    """
    definition = load_definition(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in common.pieces(batches, "text", 16_000_000):
            n = [counter(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit")
    )


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document; `tokenizers` is the folder of vocabulary files (TOKENIZER_DIR by default)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(common.read(spark, folder, "documents"), path)
