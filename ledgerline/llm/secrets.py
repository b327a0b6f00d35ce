"""Secrets in documents: known patterns, and formats learned from the secrets they find.

Credentials found by the patterns are labelled with their kind. For each kind their formats are inferred
as a probabilistic automaton: all examples go into a prefix tree, and states whose futures are statistically
compatible are merged. Strings elsewhere that look like tokens, and their parts between ``=`` and ``/``, are then
scored by how likely each automaton finds them, per character. Those as likely as the examples themselves, and likelier
than ordinary words would be to look so, are added to the findings.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import save_table
from ledgerline.llm.common import read_table

#: Kind, pattern, the group that holds the secret, and the fewest characters that group must have.
PATTERNS = (
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
LEARNED = "learned"
#: One ordinary word of each text, from which the model of ordinary words learns.
ORDINARY = "ordinary"
#: As long as the shortest secret that the patterns find.
SHORTEST = min(least for *_, least in PATTERNS)
WORD = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
#: What may be a token: it needs a letter and a digit, and is scored by the automata, as are its parts.
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{{{SHORTEST},}}+")
PART = re.compile(rf"[A-Za-z0-9+_-]{{{SHORTEST},}}")
DIGIT, LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
#: One of these is part of every match of the first pattern; most texts have none and skip it.
NAMES = ("passw", "secret", "token", "api")
FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
FOUND = "doc_id long, found array<struct<kind: string, start: int, end: int, value: string>>"


def scan(text: str | None) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, secret)`` of every match of a pattern and every other candidate, in order of start, then kind.

    A candidate comes before its parts. One ordinary word, the first in the second half of the text, is added.
    """
    text, found = text or "", []
    lower = text.lower()
    for kind, pattern, group, least in PATTERNS if any(n in lower for n in NAMES) else PATTERNS[1:]:
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((kind, m.start(), m.end(), m[group]))
    taken = sorted((start, end) for _, start, end, _ in found)
    starts, reach = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))

    def free(m: re.Match) -> bool:
        before = bisect_left(starts, m.end())
        return not before or reach[before - 1] <= m.start()

    for whole in CANDIDATE.finditer(text) if DIGIT.search(text) else ():
        parts = PART.finditer(text, whole.start(), whole.end()) if "=" in whole[0] or "/" in whole[0] else ()
        found += [(LEARNED, m.start(), m.end(), m[0]) for m in (whole, *parts) if DIGIT.search(m[0]) and LETTER.search(m[0]) and free(m)]
    word = WORD.search(text, len(text) // 2)
    if word and free(word):
        found.append((ORDINARY, word.start(), word.end(), word[0]))
    return sorted(found, key=lambda f: f[1])  # stable: kinds stay in the order of the patterns


def spell(value: str) -> list[str]:
    """The symbols of a string: its first four characters as they are, the others by class."""
    classes = ("0" if c.isdigit() else "a" if c in "abcdef" else "g" if c.islower() else "A" if c.isupper() else c for c in value[4:])
    return [*value[:4], *classes]


class Automaton:
    """A probabilistic automaton inferred from examples by merging compatible states of their prefix tree."""

    def __init__(self, examples: list[list[str]], doubt: float = 0.05):
        self.arrivals, self.ends = [0], [0]
        self.next: list[dict[str, int]] = [{}]
        self.uses: list[dict[str, int]] = [defaultdict(int)]
        for word in examples:
            state = 0
            self.arrivals[0] += 1
            for symbol in word:
                self.uses[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.arrivals.append(0)
                    self.ends.append(0)
                    self.next.append({})
                    self.uses.append(defaultdict(int))
                state = self.next[state][symbol]
                self.arrivals[state] += 1
            self.ends[state] += 1
        self.width = math.sqrt(0.5 * math.log(2 / doubt))
        self._infer()

    def _infer(self) -> None:
        settled, waiting = [0], [(0, s) for s in sorted(self.next[0])]
        while waiting:
            # The most frequented state is judged first, as its frequencies are the surest.
            source, symbol = waiting.pop(max(range(len(waiting)), key=lambda k: self.arrivals[self.next[waiting[k][0]][waiting[k][1]]]))
            state = self.next[source][symbol]
            if state in settled:
                continue
            target = next((s for s in settled if self._compatible(s, state)), None)
            if target is None:
                settled.append(state)
            else:
                self.next[source][symbol] = target
                self._fold(target, state)
            known = set(settled)
            waiting = [(s, x) for s in settled for x in sorted(self.next[s]) if self.next[s][x] not in known]

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > self.width * (n**-0.5 + m**-0.5)

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states end and go on alike, by Hoeffding's bound, and so do the states after them."""
        pairs, looked = [(a, b)], set()
        while pairs:
            a, b = pairs.pop()
            n, m = self.arrivals[a], self.arrivals[b]
            if (a, b) in looked or not n or not m:
                continue
            looked.add((a, b))
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for symbol in self.uses[a].keys() | self.uses[b].keys():
                if self._differ(self.uses[a].get(symbol, 0), n, self.uses[b].get(symbol, 0), m):
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the subtree below ``state`` to the automaton at ``into``."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.arrivals[a] += self.arrivals[b]
            self.ends[a] += self.ends[b]
            for symbol, n in list(self.uses[b].items()):
                self.uses[a][symbol] += n
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def likelihood(self, word: list[str]) -> float:
        """Mean log-likelihood per symbol, the end included; minus infinity where the automaton has no way on."""
        state, total = 0, 0.0
        for symbol in word:
            if symbol not in self.next[state]:
                return -math.inf
            total += math.log(self.uses[state][symbol] / self.arrivals[state])
            state = self.next[state][symbol]
        return (total + math.log(max(self.ends[state], 0.01) / self.arrivals[state])) / (len(word) + 1)


class OrdinaryWords:
    """How likely ordinary words are, from each symbol to the next; every symbol counts as seen once more."""

    def __init__(self, words: Iterable[list[str]], symbols: int = 68):
        self.pairs = Counter(pair for word in words for pair in zip(["", *word], [*word, ""], strict=True))
        self.firsts, self.symbols = Counter(), symbols
        for (first, _), n in self.pairs.items():
            self.firsts[first] += n

    def likelihood(self, word: list[str]) -> float:
        """Mean log-likelihood per symbol, the end included."""
        pairs = zip(["", *word], [*word, ""], strict=True)
        return sum(math.log((self.pairs[p] + 1) / (self.firsts[p[0]] + self.symbols)) for p in pairs) / (len(word) + 1)


class Formats:
    """An automaton for each kind of secret, with the likelihood and the length that its secrets reach.

    The likelihood is the one that all but a share ``missed`` of unseen examples reach, among those for which the
    automaton has a way. The unseen ones are every fifth example. Kinds with fewer than twenty examples have no format.
    """

    def __init__(self, examples: dict[str, list[str]], ordinary: Iterable[str] = (), missed: float = 0.02):
        self.ordinary = OrdinaryWords(map(spell, ordinary))
        self.known: list[tuple[Automaton, float, int]] = []
        for _, values in sorted(examples.items()):
            words = [spell(v) for v in sorted(set(values))]
            if len(words) >= 20:
                automaton = Automaton([w for k, w in enumerate(words) if k % 5])
                reached = sorted(x for x in map(automaton.likelihood, words[::5]) if x > -math.inf)
                if reached:
                    self.known.append((automaton, reached[int(missed * len(reached))], min(map(len, words))))

    def fit(self, value: str) -> bool:
        word = spell(value)
        likely = [x for automaton, least, length in self.known if len(word) >= length and (x := automaton.likelihood(word)) >= least]
        return bool(likely) and max(likely) > self.ordinary.likelihood(word)

    def chosen(self, found: list[dict]) -> list[dict]:
        """The findings of the patterns, and of the candidates those that fit, without the parts of one that does."""
        kept, reached = [], 0
        for f in found:
            if f["kind"] == LEARNED:
                if f["start"] < reached or not self.fit(f["value"]):
                    continue
                reached = f["end"]
            if f["kind"] != ORDINARY:
                kept.append(f)
        return kept


def find_secrets(docs: DataFrame, examples_per_kind: int = 2000, longest_example: int = 256) -> DataFrame:
    """``(doc_id, found)`` of every row: an array of ``(kind, start, end, value)`` in order of start.

    Places are code points, the end exclusive. Findings of the patterns always stay; candidates that fit a
    learned format are added with the kind ``learned``. The formats, and the model of ordinary words that they
    are compared with, are learned from at most ``examples_per_kind`` different strings each, chosen by hash among
    those of up to ``longest_example`` characters; candidates of any length from the shortest example on are scored.
    A null text counts as empty, a text without secrets has an empty array, and repeated rows each give a row.
    """
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scanned = save_table(slim.mapInArrow(_scan_batches, FOUND), "secret-candidates")
    values = scanned.select(F.explode("found").alias("f")).select("f.kind", "f.value")
    examples = {}
    for kind in [*(k for k, *_ in PATTERNS), ORDINARY]:
        chosen = values.where((F.col("kind") == kind) & (F.length("value") <= longest_example)).select("value").distinct().orderBy(F.xxhash64("value"), "value").limit(examples_per_kind)
        examples[kind] = [r["value"] for r in chosen.collect()]
    ordinary = examples.pop(ORDINARY)
    shared = docs.sparkSession.sparkContext.broadcast(Formats(examples, ordinary))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [shared.value.chosen(row) for row in batch["found"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(kept, FINDINGS)], ["doc_id", "found"])

    return scanned.mapInArrow(judge, FOUND)


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end", "value"), x, strict=True)) for x in scan(t.as_py())] for t in batch["text"]]
        yield pa.record_batch([batch["doc_id"], pa.array(found, FINDINGS)], ["doc_id", "found"])


def _places(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each known kind, a checksum of their places, and all places."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("found", lambda f: f["kind"] != LEARNED)
    return found.select(
        "doc_id", *[count(kind) for kind, *_ in PATTERNS], F.sha2(_places(known), 256).alias("base_sha256"), _places(F.col("found")).alias("spans")
    )
