"""Phrase mining: word sequences that occur together far more often than their parts suggest.

Every phrase of two to five words is counted over all texts, per language. Each task counts in
sorted quotient filters: the word ids of a phrase are mixed by a permutation that can be undone;
the first bits of the result, the quotient, are kept as the number of entries that share them,
and all other bits, the remainder, in full. Nothing is lost, so the counts are exact, and sorted
filters of one range of quotients merge into one. A phrase reaches a count only if both phrases
within it that are one word shorter do, so each pass skips what the pass before has ruled out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.llm.storage import stored
from parkwatch.llm.words import Words, mix, quoted, slices

LEAST_COUNT, LONGEST, TOP = 100, 5, 2000
_BYTES = np.arange(256)
_BREAKS = np.isin(_BYTES, [ord(c) for c in ".,;:!?\n\v\f\r"])  # no phrase goes across
_SEPARATORS = _BREAKS | np.isin(_BYTES, [0x20, 0x09])
_QUOTIENT = 16  # bits
_PER_SHARD = 4_000_000  # words of the corpus for each range of quotients
_PARTS = 64  # of a language's phrases, ranked by themselves first
_HELD = 1 << 21  # entries that a task collects before it sends them
_MOST_BITS = 1 << 27  # 16 MB
_BITMAP = 1 << 15  # bits of one bitmap of Spark's
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class CountingFilter:
    """Exact counts of rows of 64-bit ids, sorted by quotient and remainder.

    ``lanes`` holds the permuted rows: the first id is mixed with a value made from the others,
    which stay as they are, so ``ids`` can undo it.
    """

    def __init__(self, lanes: np.ndarray, counts: np.ndarray):
        order = np.argsort(lanes[:, 0], kind="stable")
        lanes, counts = lanes[order], counts[order]
        same = lanes[1:, 0] == lanes[:-1, 0]
        if (lanes[1:][same] != lanes[:-1][same]).any():  # first lanes alone seldom meet
            order = np.lexsort(lanes.T[::-1])
            lanes, counts = lanes[order], counts[order]
        first = np.flatnonzero(np.append(True, (lanes[1:] != lanes[:-1]).any(axis=1))) if len(lanes) else np.zeros(0, np.int64)
        self.lanes, self.counts = lanes[first], np.add.reduceat(counts, first) if len(first) else counts

    @classmethod
    def count(cls, ids: np.ndarray) -> CountingFilter:
        lanes = ids.copy()
        lanes[:, 0] = _scramble(ids[:, 0] ^ _others(ids))
        return cls(lanes, np.ones(len(ids), np.int64))

    @classmethod
    def merge(cls, filters: list[CountingFilter]) -> CountingFilter:
        return cls(np.concatenate([f.lanes for f in filters]), np.concatenate([f.counts for f in filters]))

    def ids(self) -> np.ndarray:
        ids = self.lanes.copy()
        ids[:, 0] = _unscramble(self.lanes[:, 0]) ^ _others(self.lanes)
        return ids

    def pack(self, n_shards: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """Shard, entries per quotient, remainders and counts, for each range of quotients in use."""
        quotient = (self.lanes[:, 0] >> np.uint64(64 - _QUOTIENT)).astype(np.int64)
        bounds = _first_quotients(n_shards)
        cut = np.searchsorted(quotient, bounds)
        remainders = self.lanes.astype(">u8").view(np.uint8).reshape(len(self.lanes), -1)[:, _QUOTIENT // 8:]
        for shard in np.flatnonzero(np.diff(cut)).tolist():
            own = slice(cut[shard], cut[shard + 1])
            runs = np.bincount(quotient[own] - bounds[shard], minlength=bounds[shard + 1] - bounds[shard])
            yield (shard, runs.astype("<u4").tobytes(), np.ascontiguousarray(remainders[own]).tobytes(),
                   self.counts[own].astype("<i8").tobytes())

    @classmethod
    def unpack(cls, shard: int, runs: bytes, remainders: bytes, counts: bytes, n_shards: int, size: int) -> CountingFilter:
        counts = np.frombuffer(counts, "<i8").astype(np.int64)
        quotient = np.repeat(np.arange(len(runs) // 4), np.frombuffer(runs, "<u4")) + _first_quotients(n_shards)[shard]
        rows = np.zeros((len(counts), 8 * size), np.uint8)
        rows[:, :_QUOTIENT // 8] = quotient.astype(">u2").view(np.uint8).reshape(-1, 2)
        rows[:, _QUOTIENT // 8:] = np.frombuffer(remainders, np.uint8).reshape(len(counts), -1)
        return cls(rows.view(">u8").astype(np.uint64), counts)


def _first_quotients(n_shards: int) -> np.ndarray:
    return np.arange(n_shards + 1) * (1 << _QUOTIENT) // n_shards


def _scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _M1
    return (h ^ (h >> np.uint64(32))) * _M2


def _unscramble(h: np.ndarray) -> np.ndarray:
    for odd in (_M2, _M1):
        h = h * np.uint64(pow(int(odd), -1, 1 << 64))
        h = h ^ (h >> np.uint64(32))
    return h


def _others(ids: np.ndarray) -> np.ndarray:
    """One value made from all ids of a row but the first."""
    value = np.full(len(ids), ids.shape[1], np.uint64)
    for lane in ids.T[1:]:
        value = mix(value * _M1 + lane)
    return value


def _place(lanes: list[np.ndarray], n_bits: int) -> np.ndarray:
    """Where a phrase stands in a table of ``n_bits``."""
    value = np.full(len(lanes[0]), len(lanes), np.uint64)
    for lane in lanes:
        value = mix(value * _M2 + lane)
    return (value & np.uint64(n_bits - 1)).astype(np.int64)


def _words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of column ``text``, their ids within column ``lang``, and the piece each is in."""
    words = Words(batch.column("text"), _SEPARATORS, lower=True)
    langs = Words(pc.binary_join_element_wise("=", batch.column("lang"), ""), np.zeros(256, bool)).hashes(1)
    pieces = np.append(0, np.cumsum(_BREAKS[words.data[:-8]]))[words.starts] + words.doc
    return words, mix(words.hashes() ^ langs[words.doc]), pieces


def count_words(documents: DataFrame) -> DataFrame:
    """``lang, word, id, n`` of every word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, ids, _ = _words(batch)
            id_, first, n = np.unique(ids, return_index=True, return_counts=True)
            start, size = words.starts[first], (words.ends - words.starts)[first]
            offsets = np.append(0, np.cumsum(size))
            text = words.data[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]
            word = pa.LargeStringArray.from_buffers(len(id_), pa.py_buffer(offsets), pa.py_buffer(text.tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(words.doc[first])), word.cast(pa.string()),
                                              pa.array(id_.view(np.int64)), pa.array(n)], ["lang", "word", "id", "n"])

    return documents.select("lang", "text").mapInArrow(run, "lang string, word string, id long, n long") \
        .groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A table of bits in which all ``phrases`` (ids) stand: at most 16 MB, whatever their number.
    Others may stand there too, which costs time but changes no count."""
    n_bits = min(_MOST_BITS, max(_BITMAP, 1 << (32 * phrases.count()).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column(0).flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([pa.array(_place(list(ids.T), n_bits))], ["at"])

    at = F.col("at")
    parts = phrases.select("ids").mapInArrow(run, "at long").groupBy(F.floor(at / _BITMAP).alias("part")).agg(
        F.bitmap_construct_agg(at % _BITMAP).alias("bits")).collect()
    table = np.zeros(n_bits, bool)
    for row in parts:
        table[row["part"] * _BITMAP:(row["part"] + 1) * _BITMAP] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
    return np.packbits(table, bitorder="little")


def count_phrases(documents: DataFrame, sizes: range, shorter: np.ndarray, least: int, n_words: int) -> DataFrame:
    """``ids, n`` of the phrases of so many words that occur at least ``least`` times.

    ``shorter`` is the ``_bitmap`` of the frequent phrases one word shorter than the first of
    ``sizes``; only phrases made of these are counted.
    """
    n_shards = int(min(1 << _QUOTIENT, 1 + n_words // _PER_SHARD))
    part = sizes[0] - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[CountingFilter]] = {size: [] for size in sizes}
        for batch in slices(batches, "text"):
            _, ids, pieces = _words(batch)
            n = len(ids) - part + 1
            if n < 2:
                continue
            at = _place([ids[j:j + n] for j in range(part)], 8 * len(shorter))
            frequent = (shorter[at >> 3] >> (at & 7)) & 1 == 1
            for size in sizes:
                possible = pieces[:max(0, len(ids) - size + 1)] == pieces[size - 1:]
                for j in range(size - part + 1):
                    possible &= frequent[j:j + len(possible)]
                start = np.flatnonzero(possible)
                if len(start):
                    held[size].append(CountingFilter.count(np.stack([ids[start + j] for j in range(size)], axis=1)))
                if sum(len(f.counts) for f in held[size]) > _HELD:
                    held[size] = [CountingFilter.merge(held[size])]
                    if len(held[size][0].counts) > _HELD // 2:
                        yield from send(size, held[size])
                        held[size] = []
        for size in sizes:
            yield from send(size, held[size])

    def send(size: int, filters: list[CountingFilter]) -> Iterator[pa.RecordBatch]:
        if filters:
            shard, runs, remainders, counts = zip(*CountingFilter.merge(filters).pack(n_shards))
            yield pa.RecordBatch.from_pydict({"size": [size] * len(shard), "shard": shard, "runs": runs,
                                              "remainders": remainders, "counts": counts})

    def merge(table: pa.Table) -> pa.Table:
        size, shard = table["size"][0].as_py(), table["shard"][0].as_py()
        whole = CountingFilter.merge([CountingFilter.unpack(shard, *(x.as_buffer() for x in row), n_shards, size)
                                      for row in zip(table["runs"], table["remainders"], table["counts"])])
        often = whole.counts >= least
        ids = whole.ids()[often].view(np.int64)
        return pa.table({"ids": pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * size, pa.int32()), pa.array(ids.ravel())),
                         "n": whole.counts[often]})

    packed = documents.select("lang", "text").mapInArrow(run, "size long, shard long, runs binary, remainders binary, counts binary")
    return packed.groupBy("size", "shard").applyInArrow(merge, "ids array<long>, n long")


def frequent_phrases(documents: DataFrame, words: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """``ids, n`` of every phrase of one to ``longest`` words that occurs at least ``least`` times."""
    n_words = words.agg(F.sum("n")).first()[0] or 0
    found = words.where(F.col("n") >= least).select(F.array("id").alias("ids"), "n")
    last = found
    # Phrases of four words and more are few once those of three are known: one pass for all.
    for sizes in [range(k, k + 1) for k in range(2, min(longest, 3) + 1)] + [range(4, longest + 1)] * (longest > 3):
        last = stored(count_phrases(documents, sizes, _bitmap(last), least, n_words), "phrases")
        found = found.union(last)
    return found


def _parts(ids: Column) -> Column:
    """All shorter phrases of two words or more within one of at least three."""
    size = F.size(ids)

    def from_(at: Column) -> Column:
        fits = F.filter(F.sequence(F.lit(2), size - 1), lambda n: at + n - 1 <= size)
        return F.transform(fits, lambda n: F.slice(ids, at, n))

    return F.flatten(F.transform(F.sequence(F.lit(1), size - 1), from_))


def mine_phrases(documents: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are lower-cased (A-Z) and parted by spaces and tabs; phrases end at punctuation and
    line ends. ``a`` counts the phrase, ``l`` and ``r`` its two parts and ``n`` all words of the
    language; the score is ``1000 a n / (l r)``, rounded down, at the cut where it is least. A
    phrase that only ever occurs inside a longer one is left out. Null texts have no words, and
    a null language is ``und``.
    """
    source = documents.select(F.coalesce(F.col(quoted(lang)).cast("string"), F.lit("und")).alias("lang"),
                              F.col(quoted(text)).cast("string").alias("text"))
    words = stored(count_words(source), "words")
    known = stored(frequent_phrases(source, words, least, longest), "frequent-phrases")
    phrases = known.where(F.size("ids") > 1)
    inside = phrases.where(F.size("ids") > 2).select(F.explode(_parts(F.col("ids"))).alias("ids"), F.col("n").alias("within")) \
        .groupBy("ids").agg(F.max("within").alias("within"))
    own = phrases.join(inside, "ids", "left").where("within is null or within < n")
    cuts = own.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("cut")) \
        .withColumns({"left": F.slice("ids", 1, F.col("cut")), "right": F.slice("ids", F.col("cut") + 1, F.size("ids") - F.col("cut"))})
    total = words.groupBy("lang").agg(F.sum("n").alias("total"))
    often = words.where(F.col("n") >= least)
    first = often.join(total, "lang").select(F.col("id").alias("first_id"), "lang", F.col("total").alias("of_all"))
    counted = cuts.join(known.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left") \
        .join(known.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right") \
        .withColumn("first_id", F.col("ids")[0]).join(first, "first_id")
    exact = {c: f"cast({c} as decimal(38,0))" for c in ("a", "l", "r", "of_all")}
    score = F.expr(f"(1000 * {exact['a']} * {exact['of_all']}) div ({exact['l']} * {exact['r']})")
    scored = counted.withColumn("score", score).groupBy("lang", "ids", "a", "of_all").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    # Only phrases that can be among the first get their names; ties at the last place all do. The
    # first of a language are among the first of its parts, so no task ranks a whole language.
    best = scored.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(_PARTS)))
    for key in (["lang", "part"], ["lang"]):
        place = F.rank().over(Window.partitionBy(*key).orderBy(F.desc("least.score"), F.desc("a")))
        best = best.withColumn("place", place).where(F.col("place") <= top)
    best = stored(best, "best-phrases")
    spelled = best.select("lang", "ids", F.posexplode("ids").alias("at", "id")).join(often.select("lang", "id", "word"), ["lang", "id"]) \
        .groupBy("lang", "ids").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words")) \
        .select("lang", "ids", F.array_join(F.transform("words", lambda w: w["word"]), " ").alias("phrase"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    return best.join(spelled, ["lang", "ids"]).withColumn("rank", F.row_number().over(ranked).cast("long")) \
        .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "least.l", "least.r", F.col("of_all").alias("n"), "least.score")
