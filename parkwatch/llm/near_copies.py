"""Near-copy groups: an exact Jaccard join of word n-gram sets in prefix trees.

Two documents link when their sets of five-word shingles share at least 75 of 100. All n-grams
have one global order, rare ones first, and linked sets must share an n-gram near their start
(prefix filter). Sets that can still reach the threshold form blocks; each text travels to its
block once, where the ordered sets are stored in a tree. One walk per set compares it with all
others: sets with a common beginning share its partial overlap, and a branch is left as soon as
its remaining length cannot make up for the overlap it lacks. Equal sets are joined as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.storage import has_unique_ids, keyed_rows, stored, unpacked
from parkwatch.llm.words import Words, mix, quoted, slices, window_hashes

SHINGLE = 5
LEAST_SHARED = 0.75  # of a set's own n-grams, for any link
# Linked: 100 * shared >= 75 * (n1 + n2 - shared), which is 7 * shared >= 3 * (n1 + n2).
_MOST_COUNTERS, _PART = 1 << 27, 1 << 20  # the table that tells frequent n-grams apart takes 64 MB at most
_WORD_BYTES = 8  # of text for each counter
_SLICE = 4 << 20  # bytes of text that a task works on at once
_FAMILY = 40  # sets that share one early n-gram: up to here, each pair is looked at by itself
_SHORT_LIST = 2_000_000  # rows of two numbers, about 64 MB
_LARGE_BLOCK = 1000  # texts; larger blocks are split again
_ENTRY = np.dtype([("gram", "<u4"), ("early", "<u4"), ("size", "<i8"), ("set", "<i8")])


def _gram_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in reading order, and their text; a shorter text is one shingle."""
    words = Words(texts, lower=True)
    hashes = words.hashes()
    start = words.starts_window(SHINGLE)
    grams = window_hashes(hashes, SHINGLE)[start] if len(start) else np.zeros(0, np.uint64)
    short = np.flatnonzero((words.per_text > 0) & (words.per_text < SHINGLE))
    whole = [window_hashes(hashes[words.first[i]:words.first[i + 1]], int(words.per_text[i])) for i in short]
    doc = np.concatenate([words.doc[start], short])
    order = np.argsort(doc, kind="stable")
    return np.concatenate([grams, *whole])[order], doc[order]


class GramClasses:
    """How frequent n-grams are, as a power of two over the usual load of a counter (0 to 15).

    There is about a counter for each word of the corpus, up to 2^27. Two counters share a byte.
    """

    def __init__(self, packed: np.ndarray):
        self.packed, self.shift = packed, np.uint64(64 - (2 * len(packed)).bit_length() + 1)

    def of(self, grams: np.ndarray) -> np.ndarray:
        at = (grams >> self.shift).astype(np.int64)
        return (self.packed[at >> 1] >> ((at & 1) << 2).astype(np.uint8)) & 15


def gram_classes(documents: DataFrame) -> GramClasses:
    """Counted over all texts; tasks send the counters that they have raised."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_counters = min(_MOST_COUNTERS, max(_PART, 1 << (size // _WORD_BYTES).bit_length()))
    shift, usual = np.uint64(64 - n_counters.bit_length() + 1), np.log2(max(1.0, size / _WORD_BYTES / n_counters))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=1)
        for batch in slices(batches, "text", _SLICE):
            at, n = np.unique((_gram_hashes(batch.column(0))[0] >> shift).astype(np.int64), return_counts=True)
            cut = np.searchsorted(at, np.arange(0, n_counters + 1, _PART))
            for part in np.flatnonzero(np.diff(cut)).tolist():
                own = slice(cut[part], cut[part + 1])
                # Distances and counts are small numbers, which pack well.
                steps = np.stack([np.diff(at[own], prepend=part * _PART), n[own]]).astype("<u4")
                yield pa.RecordBatch.from_pydict({"part": [part], "n": [steps.nbytes], "steps": [codec.compress(steps.tobytes(), asbytes=True)]})

    def add(table: pa.Table) -> pa.Table:
        codec, total = pa.Codec("zstd"), np.zeros(_PART, np.int64)
        for n, steps in zip(table["n"].to_pylist(), table["steps"]):
            far, counts = np.frombuffer(codec.decompress(steps.as_buffer(), n, asbytes=True), "<u4").reshape(2, -1)
            total[np.cumsum(far, dtype=np.int64)] += counts
        classes = np.ceil(np.log2(np.maximum(total, 1)) - usual - 1e-9).clip(0, 15).astype(np.uint8)
        packed = classes[::2] | classes[1::2] << 4
        return pa.table({"part": [table["part"][0].as_py()], "packed": [codec.compress(packed.tobytes(), asbytes=True)]})

    parts = documents.select("text").mapInArrow(count, "part long, n long, steps binary") \
        .groupBy("part").applyInArrow(add, "part long, packed binary").collect()
    packed, codec = np.zeros(n_counters // 2, np.uint8), pa.Codec("zstd")
    for row in parts:
        at = row["part"] * _PART // 2
        packed[at:at + _PART // 2] = np.frombuffer(codec.decompress(row["packed"], _PART // 2, asbytes=True), np.uint8)
    return GramClasses(packed)


def _early(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many n-grams a set must offer to shorter sets, and how many to longer or equal ones."""
    return size - (3 * size + 3) // 4 + 1, size - (6 * size + 6) // 7 + 1


def _offers(documents: DataFrame, classes: GramClasses, n_buckets: int) -> DataFrame:
    """The early n-grams of every distinct set, packed by bucket, and (row_id, set, size) rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            grams, doc = _gram_hashes(batch.column(1))
            rank = classes.of(grams).astype(np.uint64) << np.uint64(59) | grams >> np.uint64(5)
            first = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            sets = [np.unique(rank[a:b]) for a, b in zip(first[:-1], first[1:])]
            size = np.array([len(s) for s in sets])
            name = np.array([int(mix(s).sum()) if len(s) else 0 for s in sets], np.uint64)
            name = mix(name + size.astype(np.uint64)).view(np.int64)
            told = np.zeros(batch.num_rows, _ENTRY)
            told["size"], told["set"] = size, name
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            yield pa.RecordBatch.from_pydict({"bucket": [int(ids[0]) % n_buckets], "ids": [ids.tobytes()],
                                              "entries": [told.tobytes()]}, schema)
            once = [i for i in np.unique(name, return_index=True)[1] if size[i]]
            wide, narrow = _early(size)
            if not once:
                continue
            entries = np.zeros(int(wide[once].sum()), _ENTRY)
            entries["size"], entries["set"] = np.repeat(size[once], wide[once]), np.repeat(name[once], wide[once])
            entries["early"] = np.concatenate([np.arange(wide[i]) < narrow[i] for i in once])
            key = mix(np.concatenate([sets[i][:wide[i]] for i in once]))
            entries["gram"] = key >> np.uint64(32)
            bucket = ((key & np.uint64(0xFFFFFFFF)) % np.uint64(n_buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cut = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
            full = np.flatnonzero(np.diff(cut))
            yield pa.RecordBatch.from_pydict({
                "bucket": full, "ids": [None] * len(full),
                "entries": [entries[order[cut[b]:cut[b + 1]]].tobytes() for b in full]}, schema)

    schema = pa.schema([("bucket", pa.int64()), ("ids", pa.binary()), ("entries", pa.binary())])
    return documents.select(F.col("row_id").cast("long"), "text").mapInArrow(run, "bucket long, ids binary, entries binary")


def _meet(table: pa.Table) -> pa.Table:
    """Sets of one bucket that share early n-grams, and the bucket's document rows.

    ``shared`` counts the common n-grams of a pair; 0 joins members of a large family to one
    of them; null marks a document (a: row_id, b: set).
    """
    a, b, size_a, size_b, shared = ([np.zeros(0, np.int64)] for _ in range(5))
    documents = [(np.frombuffer(i.as_buffer(), "<i8"), np.frombuffer(e.as_buffer(), _ENTRY))
                 for i, e in zip(table["ids"], table["entries"]) if i.is_valid]
    packed = [np.frombuffer(e.as_buffer(), _ENTRY) for i, e in zip(table["ids"], table["entries"]) if not i.is_valid]
    entries = np.concatenate([np.zeros(0, _ENTRY), *packed])
    entries = entries[np.argsort(entries["gram"], kind="stable")]
    again = entries["gram"][1:] == entries["gram"][:-1]
    entries = entries[np.append(again, False) | np.insert(again, 0, False)] if len(entries) else entries
    entries = entries[np.lexsort((entries["set"], entries["gram"]))]
    new = np.ones(len(entries), bool)
    new[1:] = (entries["gram"][1:] != entries["gram"][:-1]) | (entries["set"][1:] != entries["set"][:-1])
    entries = entries[new]
    start = np.flatnonzero(np.diff(entries["gram"].astype(np.int64), prepend=-1))
    members = np.diff(np.append(start, len(entries)))
    large = np.repeat(members > _FAMILY, members)
    hub = np.repeat(start, members)
    star = np.unique(np.stack([entries["set"][large], entries["set"][hub[large]]], axis=1), axis=0)
    for column, values in ((a, star[:, 0]), (b, star[:, 1]), *((c, np.zeros(len(star), np.int64)) for c in (size_a, size_b, shared))):
        column.append(values)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n in np.unique(members[(members > 1) & (members <= _FAMILY)]):
        i, j = np.triu_indices(n, 1)
        at = start[members == n][:, None]
        left.append((at + i).ravel())
        right.append((at + j).ravel())
    x, y = entries[np.concatenate(left)], entries[np.concatenate(right)]
    swap = (x["size"] < y["size"]) | (x["size"] == y["size"]) & (x["set"] < y["set"])
    x, y = np.where(swap, y, x), np.where(swap, x, y)
    near = (4 * y["size"] >= 3 * x["size"]) & (y["early"] > 0)
    x, y = x[near], y[near]
    order = np.lexsort((y["set"], x["set"]))
    x, y = x[order], y[order]
    first = np.flatnonzero(np.append(True, (x["set"][1:] != x["set"][:-1]) | (y["set"][1:] != y["set"][:-1]))) if len(x) else []
    for column, values in ((a, x["set"][first]), (b, y["set"][first]), (size_a, x["size"][first]), (size_b, y["size"][first]),
                           (shared, np.diff(np.append(first, len(x))))) if len(x) else ():
        column.append(values)
    n_pairs = sum(map(len, shared))
    for ids, told in documents:
        for column, values in ((a, ids), (b, told["set"]), (size_a, told["size"]), (size_b, told["size"]), (shared, told["size"])):
            column.append(values)
    unknown = np.arange(sum(map(len, shared))) >= n_pairs
    return pa.table([*[pa.array(np.concatenate(c).astype(np.int64)) for c in (a, b, size_a, size_b)],
                     pa.array(np.concatenate(shared).astype(np.int64), mask=unknown)],
                    names=["a", "b", "size_a", "size_b", "shared"])


def connected(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each node of ``edges`` (a, b) reaches.

    Alternates between linking a node's larger and its smaller neighbours to the smallest one,
    which ends after a number of rounds logarithmic in the longest path.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stored(smaller.union(least).where("a <> b").distinct(), "edges")


class PrefixTree:
    """Sets of ranked n-grams stored by their common beginnings, in steps of 8, 16, 32, ... n-grams.

    ``size`` has the full sizes; n-grams that only one set has need not be stored.
    """

    def __init__(self, sets: list[np.ndarray], size: np.ndarray, universe: int):
        self.size, stored_grams = size, np.array([len(s) for s in sets])
        self.levels = []
        parent, depth, width = np.zeros(len(sets), np.int64), 0, 8
        inside = np.arange(len(sets))
        while len(inside):
            nodes: dict[tuple[int, bytes], int] = {}
            parts = [sets[i][depth:depth + width] for i in inside]
            node = np.array([nodes.setdefault((int(parent[i]), p.tobytes()), len(nodes)) for i, p in zip(inside, parts)])
            grams = np.full((len(nodes), width), universe, np.int32)
            above = np.zeros(len(nodes), np.int64)
            for i, n, p in zip(inside, node, parts):
                grams[n, :len(p)] = p
                above[n] = parent[i]
            shortest, longest = np.full(len(nodes), 1 << 60), np.zeros(len(nodes), np.int64)
            np.minimum.at(shortest, node, self.size[inside])
            np.maximum.at(longest, node, stored_grams[inside])
            depth += width
            ends = stored_grams[inside] <= depth
            self.levels.append((above, grams, shortest, np.maximum(longest - depth, 0), inside[ends], node[ends]))
            parent[inside] = node
            inside, width = inside[~ends], 2 * width

    def linked(self, own: np.ndarray, own_size: int, universe: int) -> np.ndarray:
        """Which sets share at least 3/7 of their summed sizes with ``own``."""
        held = np.zeros(universe + 1, np.int8)
        held[own] = 1
        found, overlap = [], np.zeros(1, np.int64)
        for above, grams, shortest, rest, ends, at in self.levels:
            total = overlap[above]
            alive = np.flatnonzero(total >= 0)
            total[alive] += held[grams[alive]].sum(axis=1, dtype=np.int64)
            total[7 * (total + rest) < 3 * (own_size + shortest)] = -1
            found.append(ends[7 * total[at] >= 3 * (own_size + self.size[ends])])
            overlap = total
            if (total < 0).all():
                break
        return np.concatenate(found)


def _places(common: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Where ``common`` (sorted) has the n-grams of a set."""
    if not len(common):
        return np.zeros(0, np.int64)
    at = np.searchsorted(common, grams)
    return at[common[np.minimum(at, len(common) - 1)] == grams]


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the number of the first set that it reaches over links."""
    size = np.array([len(s) for s in sets])
    able = np.arange(len(sets))
    while True:
        # N-grams of one set alone cannot be shared, and a set needs three quarters of its own.
        every = np.concatenate([np.zeros(0, np.uint64), *[sets[i] for i in able]])
        every.sort()
        common, count = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
        del every
        places = [_places(common, sets[i]) for i in able]
        enough = np.array([len(at) for at in places], np.int64) >= LEAST_SHARED * size[able]
        if enough.all():
            break
        able = able[enough]
    universe = len(common)
    rank = np.empty(universe, np.int32)
    rank[np.argsort(count, kind="stable")] = np.arange(universe)  # rare ones first
    ranked = {int(i): np.sort(rank[at]) for i, at in zip(able, places)}
    root = np.arange(len(sets))
    root[able] = -1
    stock = able
    tree = PrefixTree([ranked[i] for i in stock], size[stock], universe)
    for first in able.tolist():
        if root[first] >= 0:
            continue
        root[first], waiting = first, [first]
        while waiting:
            open_sets = root[stock] < 0
            if not open_sets.any():
                break
            if 2 * open_sets.sum() < len(stock):
                stock = stock[open_sets]
                tree = PrefixTree([ranked[i] for i in stock], size[stock], universe)
            own = waiting.pop()
            near = stock[tree.linked(ranked[own], size[own], universe)]
            near = near[root[near] < 0]
            root[near] = first
            waiting.extend(near.tolist())
    return root


def _join_block(table: pa.Table) -> pa.Table:
    """``row_id, root``: the links within one block of texts.

    The texts are read twice. The first pass only marks, by hash, the n-grams that more than one
    text has; the second keeps the sets that may share enough of theirs, mostly a few.
    """
    def sets() -> Iterator[np.ndarray]:
        for batch in slices(iter(table.to_batches()), "text", _SLICE):
            grams, doc = _gram_hashes(batch.column("text"))
            first = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            yield from (np.unique(grams[a:b]) for a, b in zip(first[:-1], first[1:]))

    mask = np.uint64((1 << min(26, max(10, (table.nbytes // 3).bit_length()))) - 1)
    once, twice = np.zeros(int(mask) + 1, bool), np.zeros(int(mask) + 1, bool)
    for grams in sets():
        slot = grams & mask
        twice[slot[once[slot]]] = True
        once[slot] = True
    kept = {i: grams for i, grams in enumerate(sets())
            if np.count_nonzero(twice[grams & mask]) >= LEAST_SHARED * len(grams)}
    del once, twice
    able, ids = np.array(list(kept), np.int64), table["row_id"].to_numpy()
    root = np.arange(len(ids))
    if kept:
        root[able] = able[link_sets(list(kept.values()))]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, root, ids)
    return pa.table({"row_id": ids, "root": smallest[root]})


def _split(texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Blocks of texts that may link: ``row_id, set, n_shingles`` of every document, the
    ``first_id`` of every set, and the ``block`` of every first document that has company."""
    n_buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offers = _offers(texts, gram_classes(texts), n_buckets)
    met = stored(offers.groupBy("bucket").applyInArrow(
        _meet, "a long, b long, size_a long, size_b long, shared long"), "shared-grams")
    members = met.where("shared is null").select(F.col("a").alias("row_id"), F.col("b").alias("set"),
                                                 F.col("size_a").alias("n_shingles"))
    # The overlap still possible: what is shared early, and all that comes later in one of the sets.
    later = F.greatest(F.floor((3 * F.col("size_a") + 3) / 4), F.floor((6 * F.col("size_b") + 6) / 7)) - 1
    pairs = met.where("shared > 0").groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared")) \
        .where(7 * (F.col("shared") + later) >= 3 * (F.col("size_a") + F.col("size_b")))
    blocks = connected(pairs.select("a", "b").union(met.where("shared = 0").select("a", "b")))
    blocks = blocks.union(blocks.select("root", "root").distinct()).withColumnRenamed("node", "set")
    first = stored(members.where("n_shingles > 0").groupBy("set").agg(F.min("row_id").alias("first_id")), "sets")
    sent = stored(first.join(blocks, "set").select(F.col("first_id").alias("row_id"), F.col("root").alias("block")), "blocks")
    return members, first, sent


def _split_again(source: DataFrame, sent: DataFrame, n_texts: int) -> DataFrame:
    """``sent`` with its large blocks split further.

    The number of n-gram counters is bounded, so among fewer texts they tell rare n-grams from
    frequent ones more sharply. Ends when a split no longer halves the texts in large blocks.
    """
    done = []
    while True:
        large = sent.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > _LARGE_BLOCK)
        n_large = large.agg(F.sum("n")).first()[0] or 0
        if not n_large or 2 * n_large > n_texts:
            break
        done.append(sent.join(large, "block", "left_anti").select("row_id", "block"))
        texts = stored(source.join(sent.join(large, "block", "left_semi").select("row_id"), "row_id"), "large-blocks")
        sent, n_texts = _split(texts)[2], n_large
    for part in done:
        sent = sent.union(part)
    return sent


def _to_the_texts(rows: DataFrame) -> DataFrame:
    """A short list of rows is sent to where the texts are; beyond that, Spark joins by a shuffle."""
    return F.broadcast(rows) if rows.count() <= _SHORT_LIST else rows


def _row_groups(source: DataFrame) -> DataFrame:
    """``row_id, n_shingles, first_row``: the smallest row that each row of ``source`` (row_id, text)
    reaches over links, itself included."""
    members, first, sent = _split(source)
    sent = _split_again(source, sent, first.count())
    roots = stored(source.join(_to_the_texts(sent), "row_id").groupBy("block").applyInArrow(_join_block, "row_id long, root long"), "roots")
    component = first.join(roots.withColumnRenamed("row_id", "first_id"), "first_id", "left") \
        .select("set", F.coalesce("root", "first_id").alias("first_row"))
    return members.join(component, "set", "left").select(
        "row_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first_row")).otherwise(F.col("row_id")).alias("first_row"))


def near_copy_groups(documents: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    ``component_id`` is the smallest doc_id that a document reaches over links, itself included.
    Words are parted by ASCII white space, A-Z lower-cased; a text of fewer than five words is
    one shingle. Texts that are null or have no word have no shingles and link with nothing.
    ``doc_id`` is an integer. Rows that share one, or have none, are documents of their own, with
    a row each. Only a group in which no document has an id has a null ``component_id``.
    """
    source = documents.select("doc_id", F.col(quoted(text)).alias("text"))
    if has_unique_ids(source):
        return _row_groups(source.withColumnRenamed("doc_id", "row_id")).toDF("doc_id", "n_shingles", "component_id")
    rows = keyed_rows(source)
    groups, ids = _row_groups(rows.select("row_id", "text")), rows.select("row_id", "rest.doc_id")
    return groups.join(ids, "row_id").join(ids.toDF("first_row", "component_id"), "first_row") \
        .select("doc_id", "n_shingles", "component_id")


def keep_one_per_group(documents: DataFrame, text: str = "text") -> DataFrame:
    """The document with the smallest id of each near-copy group, with its own columns.

    A document without an id stays if no other of its group has one; of several, one stays. Of
    rows that share a doc_id and have no words, one stays; those without an id all do.
    """
    rows = keyed_rows(documents, text)
    groups = stored(_row_groups(rows.select("row_id", "text")), "groups")
    wordless = groups.where("n_shingles = 0").join(rows.select("row_id", "rest.doc_id"), "row_id") \
        .groupBy("doc_id", F.when(F.col("doc_id").isNull(), F.col("row_id"))).agg(F.min("row_id").alias("row_id"))
    kept = stored(groups.where("n_shingles > 0 and row_id = first_row").select("row_id").union(wordless.select("row_id")), "kept")
    return unpacked(rows.join(_to_the_texts(kept), "row_id", "left_semi"), documents.columns, text)
