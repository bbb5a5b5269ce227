"""Encode texts with a byte-level BPE vocabulary, and decode them again.

Each pre-token (a word with its leading space, a number, a run of signs) is
first cut greedily into the longest vocabulary strings. That guess is the BPE
encoding exactly if no merge would have joined the end of a token with the
start of the next one before the tokens themselves were built. This is tested
for all neighbours of all new words at once, as numpy arrays. Only the words
that fail go through the merges one by one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictrends.llm import common
from topictrends.llm.token_counts import MOST_CACHED, PRE_TOKEN, UNSETTLED, load_definition, open_tokenizer

NEVER = np.iinfo(np.int64).max


def symbol_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    bytes are written as themselves, the others in order as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(0x100) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Merges:
    """How each token is built from two others, and in which order the merges run."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.size = max(vocabulary.values()) + 1
        # Single bytes aren't merged: they are there before the first merge.
        self.rank = np.full(self.size, -1)
        self.first, self.second = np.zeros((2, self.size), np.int64)
        left, right, built = (np.array([vocabulary[s] for s in column], np.int64) for column in zip(*((a, b, a + b) for a, b in merges)))
        order = np.arange(len(merges))
        self.rank[built], self.first[built], self.second[built] = order, left, right
        if len(np.unique(built)) < len(built) or (np.maximum(self.rank[left], self.rank[right]) >= order).any():
            raise ValueError("a token has two merges, or a merge comes before those of its parts")
        pairs = left * self.size + right
        self.by_pair = np.argsort(pairs)
        self.pairs = pairs[self.by_pair]

    def clash(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Where a merge across the border of two neighbours runs before `limit` and before they are complete.

        Takes the two tokens apart again, the later merge first, and asks each
        time whether the parts that then meet at the border have an earlier merge.
        """
        found, at = np.zeros(len(left), bool), np.arange(len(left))
        while len(at):
            pair = left * self.size + right
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            across = np.where(self.pairs[place] == pair, self.by_pair[place], NEVER)
            found[at[across < limit]] = True
            a, b = self.rank[left], self.rank[right]
            split_left = a > b
            # Of equal merges the one further left runs first.
            limit = np.where(split_left, a, b + 1)
            left, right = np.where(split_left, self.second[left], left), np.where(split_left, right, self.first[right])
            on = ~found[at] & (np.maximum(a, b) >= 0)
            left, right, limit, at = left[on], right[on], limit[on], at[on]
        return found

    def reachable(self) -> np.ndarray:
        """Which tokens are what their own string encodes to."""
        good = self.rank < 0
        built = np.argsort(self.rank)[np.count_nonzero(good) :]
        clean = ~self.clash(self.first[built], self.second[built], self.rank[built])
        for token, alone in zip(built.tolist(), clean.tolist()):
            good[token] = alone and good[self.first[token]] and good[self.second[token]]
        return good


class Decoder:
    """Turns token ids into text, as the tokenizer library does."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.byte = symbol_bytes()
        strings = {i: bytes(map(self.byte.__getitem__, s)) for s, i in spec["model"]["vocab"].items()}
        strings |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.strings = pa.array([strings.get(i, b"") for i in range(max(strings) + 2)], pa.large_binary())

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The text of each list of ids; unknown ids give nothing, cut characters U+FFFD."""
        ids = tokens.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        ids = np.where((ids < 0) | (ids >= len(self.strings)), len(self.strings) - 1, ids)
        ends = np.cumsum([0, *tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)])
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.strings.take(pa.array(ids))), pa.scalar(b"", pa.large_binary()))
        try:
            return joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.large_string())


class Codec(Decoder):
    """Encodes whole texts too; equal to the tokenizer library's own results."""

    def __init__(self, definition: str):
        super().__init__(definition)
        spec = json.loads(definition)
        model, added = spec["model"], spec["added_tokens"]
        self.tokenizer = open_tokenizer(definition)
        self.symbol = {chr(b): s for s, b in self.byte.items()}
        self.merges = Merges(model["vocab"], [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]])
        good = self.merges.reachable()
        # Bytes are searched as characters U+0000 to U+00FF.
        self.longest = ahocorasick.Automaton()
        for s, i in model["vocab"].items():
            if good[i]:
                self.longest.add_word("".join(chr(self.byte[c]) for c in s), i)
        self.longest.make_automaton()
        if any(chr(b) not in self.longest for b in range(0x100)):
            raise ValueError("the vocabulary lacks a byte")
        self.added = {t["content"]: t["id"] for t in added}
        self.forget()
        self.split = regex.compile(PRE_TOKEN).findall
        self.unsettled = regex.compile(UNSETTLED).search
        special = sorted(self.added, key=len, reverse=True)
        self.cut = regex.compile(f"({'|'.join(map(regex.escape, special))})") if added else None

    def forget(self) -> None:
        """Known words: the place of each one's tokens in `pool`."""
        self.known = {s: i for i, s in enumerate(self.added)}
        self.pool = np.array([*self.added.values()], np.int32)
        self.start, self.size = np.arange(len(self.added)), np.ones(len(self.added), np.int64)

    def pre_tokens(self, text: str) -> list[str]:
        """The words that are encoded apart from each other; special strings stay whole."""
        if self.cut and self.cut.search(text):
            return [w for part in self.cut.split(text) for w in ([part] if part in self.added else self.pre_tokens(part))]
        if self.unsettled(text):
            found = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return [bytes(map(self.byte.__getitem__, symbols)).decode() for symbols, _ in found]
        return self.split(text)

    def merge(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize("".join(map(self.symbol.__getitem__, word)))]

    def learn(self, words: Iterable[str]) -> int:
        """Encode new words; returns how many of them needed exact merging."""
        new = list(words)
        plain = [w.encode().decode("latin-1") for w in new]
        # No token holds the character between the words.
        guess = np.array([*self.longest.iter_long("\u0100".join(plain))], np.int64).reshape(-1, 2)
        begins = np.cumsum([0, *(len(w) + 1 for w in plain)])
        word, tokens = np.searchsorted(begins, guess[:, 0], "right") - 1, guess[:, 1]
        size = np.bincount(word, minlength=len(new))
        start = len(self.pool) + np.cumsum(size) - size
        inner = np.flatnonzero(word[1:] == word[:-1])
        clash = self.merges.clash(tokens[inner], tokens[inner + 1], np.full(len(inner), NEVER))
        failing = np.unique(word[inner[clash]])
        merged = [self.merge(plain[i]) for i in failing.tolist()]
        size[failing] = [len(m) for m in merged]
        start[failing] = len(self.pool) + len(tokens) + np.cumsum(size[failing]) - size[failing]
        self.known.update(zip(new, range(len(self.start), len(self.start) + len(new))))
        self.pool = np.concatenate([self.pool, tokens, np.fromiter(chain.from_iterable(merged), np.int32)], dtype=np.int32, casting="same_kind")
        self.start, self.size = np.concatenate([self.start, start]), np.concatenate([self.size, size])
        return len(failing)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        if len(self.known) > MOST_CACHED:
            self.forget()
        split = [self.pre_tokens(t) for t in texts]
        self.learn(set(chain.from_iterable(split)).difference(self.known))
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        size = self.size[words]
        ends = np.cumsum([0, *size])
        ids = self.pool[np.repeat(self.start[words] - ends[:-1], size) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[np.cumsum([0, *map(len, split)])], pa.int32()), ids)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `id_col`, tokens (array of ids).

    Equal to the tokenizer library's encoding without added begin or end tokens
    and without truncation. NULL and empty texts have no tokens. Repeated rows and
    NULL ids stay as they are, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_definition(tokenizer_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in common.pieces(batches, "text", 4_000_000):
            tokens = codec.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("id"), tokens], ["id", "tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>").withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, tokenizer_path: str, tokens_col: str = "tokens", text_col: str = "decoded") -> DataFrame:
    """The rows of `encoded` with the text of their token ids in `text_col`; NULL ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_definition(tokenizer_path))
    schema = encoded.select("*", F.lit("").alias(text_col)).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Decoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = codec.decode(part.column(tokens_col)).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, text_col])

    return encoded.mapInArrow(run, schema)


def document_codes(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    `tokenizers` is the folder of vocabulary files (TOKENIZER_DIR by default).
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    both = decode_tokens(encode_texts(common.read(spark, folder, "documents"), path), path)
    return both.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
