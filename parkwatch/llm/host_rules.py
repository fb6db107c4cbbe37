"""Host-level quality rules: a host whose documents mostly fail is rejected as a whole.

Each text is measured and judged alone first. Failures are then summed by host, and each host's
failure rate is shrunk towards the rate of all hosts by a beta prior fitted to the hosts, so that
a few bad pages do not condemn a small host.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from parkwatch.llm.storage import stored
from parkwatch.llm.words import _M1, WHITE_SPACE, Words, annotate, covered, mix, window_hashes

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
REPEAT_WINDOW = 5
HOST_LIMIT = 0.5  # a host goes when its shrunk failure rate is higher
_NEW_LINE = np.arange(256) == 0x0A
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def measure(texts: pa.Array) -> list[pa.Array]:
    """The ``MEASURES`` of each text."""
    words = Words(texts)
    own = words.data[:-8]

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[words.offsets[1:]] - total[words.offsets[:-1]]

    # A code point is counted at its first byte.
    chars = ~WHITE_SPACE[own] & ((own & 0xC0) != 0x80)
    repeated = np.zeros(len(words.doc), bool)
    start = words.starts_window(REPEAT_WINDOW)
    if len(start):
        key = mix(window_hashes(words.hashes(), REPEAT_WINDOW)[start] + words.doc[start].astype(np.uint64) * _M1)
        repeated = covered(start[_seen_twice(key)], REPEAT_WINDOW, len(words.doc))
    lines = Words(texts, _NEW_LINE)
    total = np.concatenate([[0], np.cumsum(chars)])
    full = np.flatnonzero(total[lines.ends] > total[lines.starts])
    line = mix(lines.hashes()[full] + lines.doc[full].astype(np.uint64) * _M1)
    first = np.unique(line, return_index=True)[1]
    n = words.n_texts
    again = np.bincount(lines.doc[full], minlength=n) - np.bincount(lines.doc[full][first], minlength=n)
    return [pa.array(x.astype(np.int64)) for x in (
        words.per_text, per_text(chars), per_text(_SYMBOL[own]), again,
        np.bincount(words.doc[repeated], minlength=n))]


def _seen_twice(key: np.ndarray) -> np.ndarray:
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return twice


def failed_alone() -> F.Column:
    """Fewer than 10 words, or over a fifth of them in repeated 5-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def host_verdicts(documents: DataFrame, host: str, failed: str, limit: float = HOST_LIMIT) -> DataFrame:
    """Per host: ``host, n_documents, n_failed, failure_rate`` (shrunk) and ``host_kept``.

    The prior's mean is the failure rate of all documents; its strength follows from how much
    more the hosts' rates differ than chance explains (method of moments), between 1 and 1000
    documents. Rows without a host are left out.
    """
    hosts = stored(documents.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_documents"), F.count_if(F.col(failed)).alias("n_failed")), "hosts")
    rate = F.col("n_failed") / F.col("n_documents")
    fit = hosts.agg(F.sum("n_failed").alias("k"), F.sum("n_documents").alias("n"), F.var_pop(rate).alias("spread"),
                    F.avg(1 / F.col("n_documents")).alias("noise")).first()
    mean = (fit["k"] or 0) / fit["n"] if fit["n"] else 0.0
    chance = mean * (1 - mean)
    between = (fit["spread"] or 0.0) - chance * (fit["noise"] or 0.0)
    strength = min(1000.0, max(1.0, chance / between - 1)) if between > 0 else 1000.0
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_documents") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_kept", F.col("failure_rate") <= limit)


def judge_documents(documents: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``failure_rate`` of the host, and ``kept``.

    A document is kept if it passes alone and its host is kept. Null texts count as empty and
    fail; a document without a host is judged alone. Only the measures are joined, never texts.
    """
    measured = annotate(documents, text, [StructField(m, LongType()) for m in MEASURES], measure,
                        keep=["doc_id", host])
    judged = stored(measured.withColumnRenamed(host, "host").withColumn("base_failed", failed_alone()), "measures")
    hosts = stored(host_verdicts(judged, "host", "base_failed").select("host", "failure_rate", "host_kept"), "verdicts")
    kept = ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))
    return judged.join(hosts, "host", "left").select("doc_id", *MEASURES, "base_failed", kept.alias("kept"),
                                                     "failure_rate")
