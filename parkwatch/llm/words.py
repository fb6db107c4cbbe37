"""Words of whole texts as flat numpy arrays: the shared base of the text operators.

A batch of texts arrives as one Arrow string column. Its bytes stay in one buffer; words are
byte spans in it, and word windows are identified by 64-bit hashes. Nothing is built per word
in Python, and a task holds one bounded slice of its texts at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 8 << 20  # text held at once by a task; a longer single text is a slice of its own

_BYTES = np.arange(256)
# Characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
# Everything of ASCII but digits and lower-case letters.
NOT_ALPHANUMERIC = (_BYTES < 0x30) | ((_BYTES > 0x39) & (_BYTES < 0x61)) | ((_BYTES > 0x7A) & (_BYTES < 0x80))
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_LONG_WORD = 4096


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (multiply and fold, twice)."""
    h = (h ^ (h >> _SHIFT)) * _M2
    h = (h ^ (h >> _SHIFT)) * _M2
    return h ^ (h >> _SHIFT)


class Words:
    """The words of an Arrow string column; null texts have none.

    ``starts`` and ``ends`` are byte positions in ``data``, ``doc`` is the row of each word and
    ``first`` the index of each row's first word (one entry more than rows).
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        n = len(texts)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
        lo, hi = (int(offsets[0]), int(offsets[-1])) if n else (0, 0)
        self.offsets = offsets - lo
        # Eight spare bytes let the hash read whole 64-bit chunks at the end.
        self.data = np.zeros(hi - lo + 8, np.uint8)
        if hi > lo:
            own = np.frombuffer(data, np.uint8)[lo:hi]
            self.data[:-8] = LOWER[own] if lower else own
        inside = np.zeros(hi - lo + 2, bool)
        inside[1:-1] = ~separators[self.data[:-8]]
        cut = np.zeros(hi - lo + 1, bool)
        cut[self.offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.doc = np.searchsorted(self.offsets, self.starts, "right") - 1
        self.n_texts = n
        self.per_text = np.bincount(self.doc, minlength=n).astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.per_text)])

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        size = self.ends - self.starts
        h = mix(size.astype(np.uint64) + np.uint64(seed) * _M1)
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        left = np.flatnonzero(size <= _LONG_WORD)
        at = 0
        while len(left):
            rest = np.minimum(size[left] - at, 8).astype(np.uint64)
            chunk = chunks[self.starts[left] + at] & (~np.uint64(0) >> (np.uint64(64) - rest * np.uint64(8)))
            h[left] = (h[left] ^ mix(chunk + _M1)) * _M1
            at += 8
            left = left[size[left] > at]
        for i in np.flatnonzero(size > _LONG_WORD):
            word = self.data[self.starts[i]:self.ends[i]].tobytes()
            h[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8, salt=str(seed).encode()[:16]).digest(), "little")
        return mix(h)

    def starts_window(self, k: int) -> np.ndarray:
        """Indexes of the words that start a window of ``k`` words of one text."""
        n = len(self.doc)
        return np.flatnonzero(self.doc[: n - k + 1] == self.doc[k - 1:]) if n >= k else np.zeros(0, np.int64)


def window_hashes(words: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each ``k`` consecutive word hashes (also across texts)."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.full(n, np.uint64(seed + k), np.uint64)
    for j in range(k):
        h = (h ^ words[j:j + n]) * _M1
        h ^= h >> _SHIFT
    return mix(h)


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie inside any span ``[start, start + length)``."""
    edge = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)[: n + 1]
    return np.cumsum(edge)[:n] > 0


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that the texts of one piece stay near ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def same_name(a: str, b: str) -> bool:
    return a.lower() == b.lower()


def without(df: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``df`` but those named, in any case of letters."""
    return [c for c in df.columns if not any(same_name(c, n) for n in names)]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def annotate(df: DataFrame, text: str, fields: list[StructField],
             compute: Callable[[pa.Array], list[pa.Array]], keep: list[str] | None = None) -> DataFrame:
    """``df`` with the ``fields`` that ``compute`` makes from whole texts of column ``text``.

    ``keep`` names the columns to carry along (all by default); columns that bear the name of
    a new field are replaced. Works in the tasks that read the texts, without a shuffle.
    """
    names = [f.name for f in fields]
    keep = without(df, names) if keep is None else [c for c in keep if c not in names]
    columns = [F.col(quoted(c)) for c in keep]
    read = text
    if text not in keep:  # read but not returned
        read = "text to read"
        columns.append(F.col(quoted(text)).cast("string").alias(read))
    source = df.select(*columns)
    n = len(keep)
    schema = StructType([*source.schema.fields[:n], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, read):
            made = compute(batch.column(batch.schema.get_field_index(read)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], *made], names=[*keep, *names])

    return source.mapInArrow(run, schema)
