"""URL rules: every glob rule is tried on every URL at once by a bit-parallel automaton.

A rule names a host and the start of a path; ``*`` in either stands for any characters and
``?`` for one. It holds for the host and all its subdomains. Each character of each rule owns
one bit of a row of 64-bit words, and one shift, one mask and one "and" per URL character move
all rules on together (Shift-And). A batch of URLs advances in step, so the loop runs over
character positions and not over URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField

from parkwatch.llm.words import annotate, quoted, without

_SPLIT = "#"  # stands between host and path; neither can hold it
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


#: The rules of the production crawl.
CRAWL_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


class RuleAutomaton:
    """Multiword Shift-And masks of a set of rules, the strongest rule in the lowest bits.

    The longest rule wins; of equally long ones a block, then the first in text order.
    """

    def __init__(self, rules: list[UrlRule]):
        self.rules = sorted(set(rules), key=lambda r: (-len(r.text), r.verdict != "block", r.text, r.verdict))
        bits: list[tuple[str, bool]] = []  # a character and whether "*" follows it
        first, last = [], []
        for rule in self.rules:
            first.append(len(bits))
            for c in f".{rule.host.lower()}{_SPLIT}{rule.path}":
                if c == "*":
                    bits[-1] = (bits[-1][0], True)
                else:
                    bits.append((c, False))
            last.append(len(bits) - 1)
        self.n_words = max(1, -(-len(bits) // 64))
        self.alphabet = np.array(sorted({ord(c) for c, _ in bits if c != "?"} | {ord(_SPLIT)}), np.uint32)
        other = len(self.alphabet)
        self.masks = np.stack([self._pack([c == "?" and s != ord(_SPLIT) or c == chr(s) for c, _ in bits])
                               for s in self.alphabet] + [self._pack([c == "?" for c, _ in bits])])
        stay = self._pack([star for _, star in bits])
        self.stay = np.tile(stay, (other + 1, 1))
        self.stay[np.searchsorted(self.alphabet, ord(_SPLIT))] = 0  # no wildcard leaves the host
        self.begin = self._pack([i in set(first) for i in range(len(bits))])
        self.accept = self._pack([i in set(last) for i in range(len(bits))])
        self.rule_of = np.full(self.n_words * 64, -1, np.int32)
        self.rule_of[last] = np.arange(len(last))

    def _pack(self, flags: list[bool]) -> np.ndarray:
        words = np.zeros(self.n_words, np.uint64)
        for i, on in enumerate(flags):
            if on:
                words[i // 64] |= np.uint64(1) << np.uint64(i % 64)
        return words

    def match(self, subjects: pa.Array) -> np.ndarray:
        """The number of the strongest rule that fits each ``.host#path``; -1 for none."""
        texts = subjects.fill_null("").to_pylist()
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-size, kind="stable")
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        known = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        symbols = np.where(self.alphabet[known] == codes, known, len(self.alphabet))
        start = (np.cumsum(size) - size)[order]
        active = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
        state = np.zeros((len(texts), self.n_words), np.uint64)
        seen = np.zeros_like(state)
        one, top = np.uint64(1), np.uint64(63)
        for at, n in enumerate(active):  # the n longest URLs have a character here
            symbol = symbols[start[:n] + at]
            held = state[:n]
            moved = (held << one) | self.begin
            moved[:, 1:] |= held[:, :-1] >> top
            state[:n] = (moved & self.masks[symbol]) | (held & self.stay[symbol])
            seen[:n] |= state[:n] & self.accept
        found = np.full(len(texts), -1, np.int32)
        for w in reversed(range(self.n_words)):
            low = seen[:, w] & (~seen[:, w] + one)
            hit = np.flatnonzero(low)
            found[order[hit]] = self.rule_of[w * 64 + np.log2(low[hit].astype(np.float64)).astype(np.int64)]
        return found


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def judge_urls(df: DataFrame, rules: list[UrlRule] | tuple[UrlRule, ...] = CRAWL_RULES, url: str = "url",
               default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row, without a shuffle.

    ``rule`` is the text of the longest rule that fits and ``verdict`` its verdict; where none
    fits, they are null and ``default``. URLs that are null or have no ``://`` have an empty
    host and path, which no rule fits. Columns that bear one of the four names are replaced
    (but for ``url`` itself, which is read first). An empty table stays empty.
    """
    made = ["host", "path", "rule", "verdict"]
    automaton = RuleAutomaton(list(rules))
    column = F.col(quoted(url))
    parts = df.select(*[F.col(quoted(c)) for c in without(df, made)],
                      url_host(column).alias("host"), url_path(column).alias("path"))
    parts = parts.withColumn("rule subject", F.concat(F.lit("."), "host", F.lit(_SPLIT), "path"))
    found = annotate(parts, "rule subject", [StructField("rule number", IntegerType())],
                     lambda texts: [pa.array(automaton.match(texts), pa.int32())],
                     keep=parts.columns[:-1])
    text = F.array(*[F.lit(r.text) for r in automaton.rules]) if automaton.rules else F.array(F.lit(None).cast("string"))
    verdict = F.array(*[F.lit(r.verdict) for r in automaton.rules]) if automaton.rules else text
    number = F.col("rule number")
    return found.select(*[F.col(quoted(c)) for c in found.columns[:-1]],
                        F.when(number >= 0, F.get(text, number)).alias("rule"),
                        F.when(number >= 0, F.get(verdict, number)).otherwise(default).alias("verdict"))
