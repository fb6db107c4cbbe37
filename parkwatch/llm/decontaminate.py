"""Benchmark decontamination: find test items' word windows inside training texts.

Wu-Manber search over words. Every window of ``k`` consecutive item words is a pattern; an item
of fewer words is one pattern. A table over word pairs tells how far the search may jump, so
most words are never looked at as pattern ends; where no jump is possible, the pair selects the
few patterns that end in it, and these are compared word by word. Many stretches of a text
advance in step, as numpy lanes.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from parkwatch.llm.storage import stored
from parkwatch.llm.words import NOT_ALPHANUMERIC, Words, annotate, covered, mix, quoted

WINDOW = 10
BLOCK_CHARS = 20_000_000  # benchmark text searched for in one pass over the documents
_TABLE_BITS, _LANE = 18, 256
_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def item_words(texts: pa.Array) -> Words:
    """Words of digits, letters a-z (A-Z lower-cased) and all characters beyond ASCII."""
    return Words(texts, NOT_ALPHANUMERIC, lower=True)


class WuManber:
    """Search tables for patterns of one length, each a row of word hashes."""

    def __init__(self, patterns: np.ndarray):
        self.length = patterns.shape[1]
        self.block = min(2, self.length)
        self.shift = np.full(1 << _TABLE_BITS, self.length - self.block + 1, np.int64)
        for end in range(self.block - 1, self.length):
            slot = self._slot(self._key(patterns, end))
            np.minimum.at(self.shift, slot, self.length - 1 - end)
        key = self._key(patterns, self.length - 1)
        self.order = np.argsort(key, kind="stable")
        self.patterns = patterns[self.order]
        self.key, first = np.unique(key[self.order], return_index=True)
        self.bucket = np.append(first, len(patterns))

    def _key(self, words: np.ndarray, end: int) -> np.ndarray:
        return mix(words[:, end] + np.uint64(3) * words[:, end - 1]) if self.block == 2 else words[:, end]

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return (key >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, pattern) of every occurrence in a sequence of word hashes."""
        at = np.arange(self.length - 1, len(words), _LANE)
        until = np.minimum(at + _LANE, len(words))
        ends, keys = [], []
        while len(at):
            key = mix(words[at] + np.uint64(3) * words[at - 1]) if self.block == 2 else words[at]
            jump = self.shift[self._slot(key)]
            stop = jump == 0
            ends.append(at[stop])
            keys.append(key[stop])
            at = at + np.maximum(jump, 1)
            left = at < until
            at, until = at[left], until[left]
        end = np.concatenate([*ends, np.zeros(0, np.int64)])
        key = np.concatenate([*keys, np.zeros(0, np.uint64)])
        slot = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        known = self.key[slot] == key
        start, candidate, last = end[known] - self.length + 1, self.bucket[slot[known]], self.bucket[slot[known] + 1]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while len(start):  # the next pattern of each bucket
            same = np.arange(len(start))
            for j in range(self.length):
                same = same[words[start[same] + j] == self.patterns[candidate[same], j]]
            found.append((start[same], self.order[candidate[same]]))
            candidate = candidate + 1
            left = candidate < last
            start, candidate, last = start[left], candidate[left], last[left]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


class Benchmark:
    """Patterns of a bounded block of benchmark items, by length, with the items that hold them."""

    def __init__(self, ids: list[str | None], texts: list[str | None], k: int):
        words = item_words(pa.array(texts, pa.string()))
        hashes = words.hashes()
        holders: dict[int, dict[bytes, set[int]]] = defaultdict(lambda: defaultdict(set))
        self.ids = sorted({i for i in ids if i is not None})
        number = {i: n for n, i in enumerate(self.ids)}
        for row, item in enumerate(ids):
            own = hashes[words.first[row]:words.first[row + 1]]
            size = min(k, len(own))
            for at in range(len(own) - size + 1 if size else 0):
                holders[size][own[at:at + size].tobytes()].update([number[item]] if item is not None else [])
        self.engines = []
        for size, patterns in sorted(holders.items()):
            table = np.frombuffer(b"".join(patterns), np.uint64).reshape(-1, size)
            sizes = np.array([len(x) for x in patterns.values()])
            items = np.array([i for x in patterns.values() for i in sorted(x)], np.int64)
            self.engines.append((WuManber(table), np.concatenate([[0], np.cumsum(sizes)]), items))

    def find(self, texts: pa.Array) -> list[pa.Array]:
        """Per text: number of words, hit word ranges, and ids of the items found."""
        words = item_words(texts)
        hashes, n = words.hashes(), len(words.doc)
        hit, pairs = np.zeros(n, bool), [np.zeros(0, np.int64)]
        for engine, first, items in self.engines:
            start, pattern = engine.search(hashes)
            inside = words.doc[start] == words.doc[start + engine.length - 1]
            start, pattern = start[inside], pattern[inside]
            hit |= covered(start, engine.length, n)
            count = first[pattern + 1] - first[pattern]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            pairs.append(np.unique(np.repeat(words.doc[start], count) * len(self.ids)
                                   + items[np.repeat(first[pattern], count) + nth]))
        pair = np.unique(np.concatenate(pairs))
        doc, item = pair // max(1, len(self.ids)), pair % max(1, len(self.ids))
        before = np.concatenate([[False], hit[:-1] & (words.doc[1:] == words.doc[:-1])]) if n else hit
        after = np.concatenate([hit[1:] & (words.doc[1:] == words.doc[:-1]), [False]]) if n else hit
        begin, end = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
        base = words.first[words.doc[begin]]
        spans = pa.StructArray.from_arrays([pa.array(begin - base), pa.array(end + 1 - base)], ["start", "end"])
        rows = np.arange(words.n_texts + 1)
        return [pa.array(words.per_text),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(words.doc[begin], rows), pa.int32()), spans),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, rows), pa.int32()),
                                         pa.array(self.ids, pa.string()).take(pa.array(item)))]


def _merge(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap joined."""
    def add(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(F.size(done).__gt__(0) & (s["start"] <= last["end"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))) \
            .otherwise(F.concat(done, F.array(s)))
    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS), add)


def find_benchmark(documents: DataFrame, benchmark: DataFrame, k: int = WINDOW, text: str = "text",
                   keep: list[str] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Adds ``n_words``, ``hit_spans`` (word ranges ``[start, end)``) and ``hit_items`` to the documents.

    ``benchmark`` has item_id and text. It is searched for in blocks of about ``block_chars``
    characters, one pass each, so its size is not limited; the documents are never shuffled. With
    more than one block they are written once for each further block.
    Null and empty texts have no words and no hits; items without words match nothing. Item ids
    are returned as text, once each, sorted; items whose id is null are searched for but not
    named. Columns with one of the new names are replaced. ``keep`` limits the columns returned.
    """
    made = ["n_words", "hit_spans", "hit_items"]
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").alias("text"))
    n_blocks = 1 + int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    kept = [F.col(quoted(c)) for c in (documents.columns if keep is None else keep) if c.lower() not in made]
    fields = [StructField("n_words", LongType()), StructField("spans", _SPANS), StructField("items", ArrayType(StringType()))]
    # The caller's columns travel packed, so that none can clash with those made here.
    found = documents.select(F.struct(*kept).alias("document"), F.col(quoted(text)).alias("text"))
    for i in range(n_blocks):
        if i:  # written before the next block is read, so that only one block's tables exist at a time
            found = stored(found.drop("n_words"), "benchmark_search")
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == i).collect()
        found = annotate(found, "text", fields, Benchmark([r["id"] for r in rows], [r["text"] for r in rows], k).find,
                         keep=[c for c in found.columns if i < n_blocks - 1 or c != "text"])
        spans, ids = F.col("spans"), F.col("items")
        if i:
            spans, ids = _merge(F.concat("hit_spans", spans)), F.array_sort(F.array_distinct(F.concat("hit_items", ids)))
        found = found.withColumns({"hit_spans": spans, "hit_items": ids}).drop("spans", "items")
    return found.select("document.*", *made)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, k: int = WINDOW, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    whole = documents.select(F.struct("*").alias("document"), F.col(quoted(text)).alias("searched"))
    return find_benchmark(whole, benchmark, k, "searched", keep=["document"]).where(
        F.size("hit_spans") == 0).select("document.*")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, hit words, items found (number and SHA-256 of their ids), verdict."""
    found = find_benchmark(documents, benchmark, keep=["doc_id"])
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hit_spans") > 0).alias("contaminated"))
