"""Find credentials in texts by known patterns and by learned formats.

Three patterns name credentials outright. Those found in a sample of the
documents teach one automaton for each kind. Other strings of the same sample
that lack letters or digits, nearly all ordinary, teach one for words and one for
numbers. Every other run of six credential characters or more, in every text, is
then scored: one that a credential format explains far better than ordinary text
does is reported as well.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from topictrends.llm import common
from topictrends.llm.automaton import Automaton

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]+")
LONG_HEX = re.compile("[0-9a-f]{24,}")
RUN = re.compile(r"[A-Za-z0-9+/_=-]{6,}", re.A)
LETTER, DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")
# Bounds of what the automata learn from: documents looked at, and strings of each kind.
SAMPLE_DOCUMENTS, MOST_EXAMPLES = 20_000, 1_000
# How many times likelier a string must be as a credential than as ordinary text: about one in so many strings is one.
LEAST_ODDS = 100_000
# Ordinary strings that a task remembers, so that common words are scored once.
REMEMBERED = 200_000

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of the matches of the three patterns, in code points."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    # Runs are maximal, so asking for the length at once finds the same ones, faster.
    spans += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    return sorted(spans)


def other_runs(text: str, spans: list[Span]) -> Iterator[tuple[int, int, str]]:
    """Runs of credential characters outside the given spans, which are in order."""
    i = reach = 0
    for m in RUN.finditer(text):
        while i < len(spans) and spans[i][0] < m.end():
            reach = max(reach, spans[i][2])
            i += 1
        if reach <= m.start():
            yield m.start(), m.end(), m[0]


def ordinary_kind(s: str) -> int | None:
    """3 for words, 4 for numbers; None for a string with letters and digits, which teaches nothing about ordinary text."""
    letters, digits = LETTER.search(s), DIGIT.search(s)
    return None if letters and digits else 4 if digits else 3


class Formats:
    """Automata for credential formats (examples 0 to 2) and for ordinary strings (3 and 4)."""

    def __init__(self, examples: dict[int, list[str]]):
        self.formats = [Automaton(examples[k]) for k in (0, 1, 2) if examples.get(k)]
        self.ordinary = [Automaton(examples.get(k, [])) for k in (3, 4)]
        self.rejected: set[str] = set()

    def fits(self, s: str) -> bool:
        """Whether a credential format explains the string `LEAST_ODDS` times better than ordinary text does."""
        best = lambda automata: max(a.log_likelihood(s) for a in automata)
        return best(self.formats) - best(self.ordinary) > math.log(LEAST_ODDS)

    def learned_spans(self, text: str, spans: list[Span]) -> list[Span]:
        """Further credentials of a text, outside the given spans."""
        if not self.formats:
            return []
        fitting = set()
        for s in set(RUN.findall(text)) - self.rejected:
            if self.fits(s):
                fitting.add(s)
            elif len(self.rejected) < REMEMBERED and len(s) < 100:
                self.rejected.add(s)
        return [(a, 3, b) for a, b, s in other_runs(text, spans) if s in fitting] if fitting else []


def learn_formats(texts: DataFrame, sample_documents: int, most_examples: int) -> Formats:
    """Fit the automata on strings found in about `sample_documents` documents, the same ones on each run."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.pieces(batches, "text", 16_000_000):
            found = set()
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text or "")
                for start, kind, end in spans:
                    found.add((kind, ASSIGN.match(text, start, end)[2] if kind == 0 else text[start:end]))
                found.update((kind, s) for _, _, s in other_runs(text or "", spans) if (kind := ordinary_kind(s)))
            rows = sorted(found, key=lambda x: (x[0], xxh64_intdigest(x[1].encode())))
            first = {k: next((i for i, r in enumerate(rows) if r[0] == k), 0) for k in range(5)}
            rows = [r for i, r in enumerate(rows) if i - first[r[0]] < most_examples]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()), pa.array([s for _, s in rows], pa.string())], ["kind", "string"])

    portion = min(1.0, sample_documents / max(1, texts.count()))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < portion * 1_000_000)
    examples: dict[int, set[str]] = {}
    for r in sample.select("text").mapInArrow(run, "kind int, string string").distinct().toLocalIterator():
        examples.setdefault(r.kind, set()).add(r.string)
    by_hash = lambda s: xxh64_intdigest(s.encode())
    return Formats({k: sorted(v, key=by_hash)[:most_examples] for k, v in examples.items()})


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS, most_examples: int = MOST_EXAMPLES,
) -> DataFrame:
    """One row per document: `id_col` and secrets, an array of (kind, start, end) by start, then kind.

    Kinds are assign, access and hex for the patterns, and learned. Positions
    count code points, the end is exclusive. NULL texts hold no secrets,
    repeated rows stay repeated, and other columns are ignored. Without any
    known credential in the sample, nothing is learned and the patterns alone decide.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(learn_formats(rows, sample_documents, most_examples))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formats = shared.value
        for batch in common.pieces(batches, "text", 16_000_000):
            secrets = []
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text or "")
                spans = sorted([*spans, *formats.learned_spans(text or "", spans)])
                secrets.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(secrets, pa.list_(span))], ["id", "secrets"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, secrets array<struct<kind:string,start:int,end:int>>").withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of the pattern matches, and all spans."""
    found = find_secrets(common.read(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"), joined("secrets").alias("spans"),
    )
