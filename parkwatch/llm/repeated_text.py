"""Substring dedup: remove passages that an earlier document already holds, word for word.

Every window of ``k`` words is compared with all windows of all documents. Windows are not sent
one by one: consecutive windows with the same minimiser (the smallest hash of three words inside
the window) travel as one packed string to the minimiser's bucket. Equal windows have the same
minimiser, so they meet there, where sorting finds the first document of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from parkwatch.llm.storage import keyed_rows, unpacked
from parkwatch.llm.words import WHITE_SPACE, Words, covered, mix, quoted, slices, window_hashes, without

WINDOW = 13
_MINIMISER = 3  # words
_SLICE = 4 << 20  # bytes of text that a task works on at once
_BUCKET = 4 << 20  # bytes of the input's text for each bucket, which one task holds at a time
_MOST_TASKS = 20_000
_REMEMBERED = 1 << 18  # common runs that a task remembers, to send each once
_RUN = np.dtype([("doc", "<i8"), ("word", "<i4"), ("bytes", "<i4")])
_SPAN = "row_id long, start long, end long"


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each ``n`` consecutive values."""
    width = 1
    while 2 * width <= n:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (n - width)], values[n - width:]) if n > width else values


def _gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of many ranges, one after another."""
    size = end - start
    step = np.ones(int(size.sum()), np.int64)
    at = np.cumsum(size) - size
    step[at] = start - np.append(0, end[:-1] - 1)
    return data[np.cumsum(step, out=step)]


def _run_names(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit hashes of the word sequence of each range: sums weighted by powers of an odd number."""
    names = []
    for base in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
        power = np.cumprod(np.full(len(hashes), base, np.uint64))
        total = np.append(np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(base)) * power))
        back = np.cumprod(np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64))
        names.append(mix((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64)))
    return names


def _packed_runs(documents: DataFrame, k: int, n_buckets: int) -> DataFrame:
    """Runs of windows by bucket; spans that a smaller document of the same task decides
    already are passed along, so that a passage in very many documents is sent about once per task."""
    schema = pa.schema([("bucket", pa.int64()), ("runs", pa.binary()), ("size", pa.int64()), ("words", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=1)
        sent_names, sent_docs = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # common runs, sorted, and their smallest document
        for batch in slices(batches, "text", _SLICE):
            words = Words(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            window = words.starts_window(k)
            if not len(window):
                continue
            hashes = words.hashes()
            least = _least(window_hashes(hashes, _MINIMISER), k - _MINIMISER + 1)[window]
            new = np.append(True, (least[1:] != least[:-1]) | (window[1:] != window[:-1] + 1))
            first = window[new]
            last = window[np.append(new[1:], True)] + k - 1
            # One white-space character after each word, so that equal word sequences are equal bytes.
            space = WHITE_SPACE[words.data[:-8]]
            kept = ~space
            kept[words.ends[words.ends < len(kept)]] |= space[words.ends[words.ends < len(kept)]]
            place = np.append(0, np.cumsum(kept))
            text = np.where(space, 0x20, words.data[:-8]).astype(np.uint8)[kept]
            start, end = place[words.starts[first]], place[words.ends[last]]
            doc, least = ids[words.doc[first]], least[new]
            # The same run in several documents: all but the smallest are decided here.
            name = _run_names(hashes, first, last + 1)
            order = np.lexsort((doc, name[1], name[0]))
            other = np.append(True, (name[0][order][1:] != name[0][order][:-1]) | (name[1][order][1:] != name[1][order][:-1]))
            group = np.cumsum(other) - 1
            common = np.bincount(group) > 1
            one = mix(name[0] ^ mix(name[1]))
            names, smallest = one[order][other], doc[order][other].astype(np.int64)
            if len(sent_names):
                at = np.minimum(np.searchsorted(sent_names, names), len(sent_names) - 1)
                known = sent_names[at] == names
                smallest[known] = np.minimum(smallest[known], sent_docs[at[known]])
                common |= known
            decided = np.zeros(len(first), bool)
            decided[order] = doc[order] > smallest[group]
            if len(sent_names) < _REMEMBERED:
                sent_names, at = np.unique(np.concatenate([names[common], sent_names]), return_index=True)
                sent_docs = np.concatenate([smallest[common], sent_docs])[at]
            at = first - words.first[words.doc[first]]
            if decided.any():
                spans = np.stack([doc, at, at + last - first + 1], axis=1)[decided]
                yield pa.RecordBatch.from_pydict({"bucket": [int(ids[0]) % n_buckets], "runs": [spans.astype("<i8").tobytes()],
                                                  "size": [None], "words": [None]}, schema)
            sent = np.flatnonzero(~decided)
            bucket = (mix(least[sent]) % np.uint64(n_buckets)).astype(np.int64)
            sent = sent[np.argsort(bucket, kind="stable")]
            cut = np.searchsorted(np.sort(bucket), np.arange(n_buckets + 1))
            runs = np.zeros(len(sent), _RUN)
            runs["doc"], runs["word"] = doc[sent], at[sent]
            runs["bytes"] = (end - start)[sent]
            for b in np.flatnonzero(np.diff(cut)):
                own = sent[cut[b]:cut[b + 1]]
                packed = _gather(text, start[own], end[own])
                yield pa.RecordBatch.from_pydict({
                    "bucket": [b], "runs": [runs[cut[b]:cut[b + 1]].tobytes()], "size": [len(packed)],
                    "words": [codec.compress(packed, asbytes=True)]}, schema)

    return documents.mapInArrow(run, "bucket long, runs binary, size long, words binary")


def _repeats(k: int):
    """For one bucket: the spans whose windows also start in a smaller document."""

    def find(table: pa.Table) -> pa.Table:
        codec = pa.Codec("zstd")
        rows = list(zip(table["runs"], table["size"].to_pylist(), table["words"]))
        decided = [np.frombuffer(r.as_buffer(), "<i8").reshape(-1, 3) for r, size, _ in rows if size is None]
        runs = np.concatenate([np.zeros(0, _RUN), *[np.frombuffer(r.as_buffer(), _RUN) for r, size, _ in rows if size is not None]])
        text = b"".join(codec.decompress(w.as_buffer(), size, asbytes=True) for _, size, w in rows if size is not None)
        offsets = np.append(0, np.cumsum(runs["bytes"], dtype=np.int64))
        words = Words(pa.LargeStringArray.from_buffers(len(runs), pa.py_buffer(offsets), pa.py_buffer(text)))
        hashes, window = words.hashes(), words.starts_window(k)
        if not len(window):
            return _spans(np.concatenate([np.zeros((0, 3), np.int64), *decided]))
        one, two = window_hashes(hashes, k)[window], window_hashes(hashes, k, 1)[window]
        run = words.doc[window]
        doc = runs["doc"][run]
        order = np.argsort(one)
        same = one[order][1:] == one[order][:-1]
        if (two[order][1:] != two[order][:-1])[same].any():
            order = np.lexsort((two, one))
            same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
        new = np.append(True, ~same)
        smallest = np.minimum.reduceat(doc[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        repeated = np.zeros(len(window), bool)
        repeated[order] = doc[order] > smallest
        at = np.flatnonzero(repeated)
        begins = np.append(True, (at[1:] != at[:-1] + 1) | (run[at[1:]] != run[at[:-1]])) if len(at) else np.zeros(0, bool)
        first, last = at[begins], at[np.append(begins[1:], True)] if len(at) else at
        place = runs["word"][run] + window - words.first[run]
        return _spans(np.concatenate([np.stack([doc[first], place[first], place[last] + k], axis=1), *decided]))

    return find


def _spans(rows: np.ndarray) -> pa.Table:
    return pa.table([pa.array(rows[:, i].astype(np.int64)) for i in range(3)], names=["row_id", "start", "end"])


def repeated_spans(rows: DataFrame, k: int = WINDOW) -> DataFrame:
    """``row_id, start, end``: word ranges ``[start, end)`` covered by windows of ``k`` words whose
    word sequence also starts in a row with a smaller id. Ranges may overlap.

    ``rows`` has row_id, a unique whole number, and text. Words are parted by ASCII white space.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = 8 + size // _BUCKET
    return _packed_runs(rows.select("row_id", "text"), k, n_buckets).repartition(min(n_buckets, _MOST_TASKS), "bucket").groupBy("bucket").applyInArrow(_repeats(k), _SPAN)


def _cut(texts: pa.Array, spans: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts without the words of their spans; their numbers of words and of words removed."""
    words = Words(texts)
    flat = spans.flatten()
    row = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, end = (words.first[row] + flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    gone = covered(start.astype(np.int64), (end - start).astype(np.int64), len(words.doc))
    # A removed word goes with the white space after it.
    until = np.minimum(np.append(words.starts[1:], len(words.data) - 8), words.offsets[words.doc + 1])[gone] if len(gone) else start
    kept = ~covered(words.starts[gone], until - words.starts[gone], len(words.data) - 8)
    offsets = np.append(0, np.cumsum(kept))[words.offsets]
    text = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(words.data[:-8][kept].tobytes()))
    removed = np.bincount(words.doc[gone], minlength=len(texts))
    return text.cast(pa.string()), words.per_text, removed


def remove_repeats(documents: DataFrame, k: int = WINDOW, text: str = "text") -> DataFrame:
    """The documents without the words of ``repeated_spans``, with ``n_words`` (before) and ``n_removed``.

    What is repeated is judged on the input, not on what is left. Kept words stay as they are,
    with the white space after them; texts without repeats do not change. Null texts stay null
    and count 0 words. Columns named like the two new ones are replaced. ``doc_id`` is an integer;
    rows that share one are documents of their own, and one of them counts as the first. Rows
    without one come after all others.
    """
    rows = keyed_rows(documents, text)
    spans = repeated_spans(rows, k).groupBy("row_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    source = rows.join(spans, "row_id", "left").select("text", "rest", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, rest, gone = batch.columns
            cut, n, removed = _cut(texts, gone)
            yield pa.RecordBatch.from_arrays(
                [pc.if_else(texts.is_valid(), cut, pa.scalar(None, pa.string())), rest, pa.array(n), pa.array(removed.astype(np.int64))],
                names=["text", "rest", "n_words", "n_removed"])

    cut = source.mapInArrow(run, StructType([*source.schema.fields[:2], StructField("n_words", LongType()),
                                             StructField("n_removed", LongType())]))
    return unpacked(cut, without(documents, ["n_words", "n_removed"]), text, ("n_words", "n_removed"))


def drop_repeats(documents: DataFrame, k: int = WINDOW) -> DataFrame:
    """The documents without repeated passages, with their own columns; those of which nothing is
    left go, while texts that had no words stay."""
    whole = documents.select("doc_id", "text", F.struct(*[quoted(c) for c in documents.columns if c != "text"]).alias("rest"))
    left = remove_repeats(whole, k).where("n_words = 0 or n_removed < n_words")
    return left.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in documents.columns])


def repeat_report(documents: DataFrame) -> DataFrame:
    """Per document: words, words removed, and the SHA-256 of the kept words joined by one space."""
    left = remove_repeats(documents.select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
