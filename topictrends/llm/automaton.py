"""Probabilistic automata inferred from example strings.

The examples form a prefix tree with counts. States are merged, nearest to the
root first, when a Hoeffding bound finds no significant difference between the
ways they go on; what remains is a small automaton that generalises the format.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

ALPHABET = 66


class Automaton:
    """`next[state][character]` is (state, count); `ends[state]` counts strings that end there."""

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.next: list[dict[str, list[int]]] = [{}]
        self.ends = [0]
        for s in examples:
            state = 0
            for c in s:
                if c not in self.next[state]:
                    self.next[state][c] = [len(self.next), 0]
                    self.next.append({})
                    self.ends.append(0)
                step = self.next[state][c]
                step[1] += 1
                state = step[0]
            self.ends[state] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_all()
        self.totals = [self.total(q) for q in range(len(self.next))]

    def total(self, state: int) -> int:
        return self.ends[state] + sum(n for _, n in self.next[state].values())

    def _merge_all(self) -> None:
        """Settle the states nearest to the root first: each joins one that is settled, or stays."""
        settled = {0: None}
        while True:
            open_ = [step for q in settled for step in self.next[q].values() if step[0] not in settled]
            if not open_:
                break
            step = max(open_, key=lambda step: step[1])
            target = next((q for q in settled if self._alike(q, step[0])), None)
            if target is None:
                settled[step[0]] = None
            else:
                child, step[0] = step[0], target
                self._fold(target, child)
        # Only what is reachable stays.
        new = {q: i for i, q in enumerate(settled)}
        self.next = [{c: [new[child], n] for c, (child, n) in self.next[q].items()} for q in settled]
        self.ends = [self.ends[q] for q in settled]

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.total(a), self.total(b)
            if not n or not m:
                continue
            limit = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > limit:
                return False
            for c in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(c), self.next[b].get(c)
                if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > limit:
                    return False
                if x and y:
                    pairs.append((x[0], y[0]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a branch of the tree, whose states nothing else leads to."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            for c, (child, n) in self.next[b].items():
                if c in self.next[a]:
                    self.next[a][c][1] += n
                    pairs.append((self.next[a][c][0], child))
                else:
                    self.next[a][c] = [child, n]

    def log_likelihood(self, s: str) -> float:
        """Natural log probability of a string; an unseen step has a small chance and leads back to the start."""
        state, log = 0, 0.0
        for c in s:
            step = self.next[state].get(c)
            n = self.totals[state] + 1
            if step:
                log += math.log((step[1] + 1 / ALPHABET) / n)
                state = step[0]
            else:
                log += math.log(1 / ALPHABET / n)
                state = 0
        return log + math.log((self.ends[state] + 1 / ALPHABET) / (self.totals[state] + 1))
