"""Toxicity: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The lexicon is learned from labelled texts: words and word beginnings that occur in toxic texts
more often than chance explains. Trees then weigh how dense such words are, how close they stand
to words that address the reader, and how much the text shouts or disguises its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from parkwatch.llm.labelled import MAX_LABELLED, held_out, labelled_documents
from parkwatch.llm.storage import stored
from parkwatch.llm.words import NOT_ALPHANUMERIC, Words, annotate, covered, mix, quoted, slices

THRESHOLD = 0.3
MAX_LEXICON = 5_000
BEGINNINGS = range(3, 9)  # bytes
NEAR = 5  # words between a lexicon word and one that addresses the reader
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes",
                 "vosotros", "vuestro"]
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LETTER = _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_DISGUISE = np.isin(_BYTES, [ord(c) for c in "0123456789@$*!#%&+_.-"])


def _terms(words: Words) -> np.ndarray:
    """A row per word: keys of the whole word and of its beginnings; 0 where it is too short."""
    chunks = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))[words.starts]
    size = words.ends - words.starts
    keys = [words.hashes()]
    for k in BEGINNINGS:
        cut = chunks & np.uint64((1 << 8 * k) - 1)
        keys.append(np.where(size >= k, mix(cut + np.uint64(k)), 0).astype(np.uint64))
    return np.stack(keys, axis=1)


def toxic_lexicon(labelled: DataFrame, max_terms: int = MAX_LEXICON) -> np.ndarray:
    """Keys of the terms that mark label 1 in a bounded table of ``text`` and ``label``.

    A term counts when the odds against so many toxic texts holding it by chance beat the
    number of terms tried; the strongest ``max_terms`` are kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column(0), NOT_ALPHANUMERIC, lower=True)
            toxic = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), np.int64) == 1
            terms = _terms(words)
            doc = np.repeat(words.doc, terms.shape[1]).astype(np.uint64)
            key = terms.ravel()
            _, once = np.unique(mix(key + mix(doc + np.uint64(1))), return_index=True)
            once = once[key[once] != 0]
            term, at = np.unique(key[once], return_inverse=True)
            bad = np.bincount(at, toxic[doc[once].astype(np.int64)], len(term)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(np.bincount(at, minlength=len(term))),
                                              pa.array(bad)], ["term", "n", "n_toxic"])

    all_rows = labelled.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("k")).first()
    if not all_rows["k"] or all_rows["k"] == all_rows["n"]:
        return np.zeros(0, np.uint64)
    base = all_rows["k"] / all_rows["n"]
    counts = stored(labelled.select("text", "label").mapInArrow(run, "term long, n long, n_toxic long")
                    .groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")), "terms")
    share = F.col("n_toxic") / F.col("n")
    clean = F.col("n") - F.col("n_toxic")
    evidence = F.col("n_toxic") * F.log(share / base) + F.when(clean > 0, clean * F.log((1 - share) / (1 - base))).otherwise(0)
    found = counts.where((share >= min(0.9, (1 + base) / 2)) & (F.col("n_toxic") > 1)).withColumn("evidence", evidence) \
        .where(F.col("evidence") > np.log(max(1, counts.where("n >= 5").count())) + 2) \
        .orderBy(F.desc("evidence"), "term").limit(max_terms).collect()
    return np.sort(np.array([r["term"] for r in found], np.int64).view(np.uint64))


def _in_lexicon(terms: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Which words have a term of the lexicon; a small table rules nearly all others out first."""
    low = np.uint64((1 << 18) - 1)
    table = np.zeros(1 << 18, bool)
    table[lexicon & low] = True
    maybe = np.flatnonzero(table[terms & low].any(axis=1))
    found = np.zeros(len(terms), bool)
    found[maybe] = np.isin(terms[maybe], lexicon).any(axis=1)
    return found


def features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """A row per text: lexicon words (log number, density, density near second-person words),
    capitals, exclamation marks, question marks, other punctuation, disguised letters, length."""
    words = Words(texts, NOT_ALPHANUMERIC, lower=True)
    n, docs = words.per_text, words.n_texts
    bad = _in_lexicon(_terms(words), lexicon)
    you = np.isin(words.hashes(), Words(pa.array(SECOND_PERSON), NOT_ALPHANUMERIC).hashes())
    at = np.flatnonzero(you)
    near = covered(np.maximum(at - NEAR, words.first[words.doc[at]]),
                   np.minimum(at + NEAR + 1, words.first[words.doc[at] + 1])
                   - np.maximum(at - NEAR, words.first[words.doc[at]]), len(words.doc))
    raw = Words(texts).data[:-8]
    letter, sign = _LETTER[raw], _DISGUISE[raw]
    inner = np.zeros(len(raw), bool)
    if len(raw) > 2:
        inner[1:-1] = sign[1:-1] & letter[:-2] & letter[2:]

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[words.offsets[1:]] - total[words.offsets[:-1]]

    hits = np.bincount(words.doc[bad], minlength=docs)
    some, letters = np.maximum(n, 1), np.maximum(per_text(letter), 1)
    marks = NOT_ALPHANUMERIC & ~_UPPER & (_BYTES > 0x20)
    return np.stack([np.log1p(hits), hits / some, np.bincount(words.doc[bad & near], minlength=docs) / some,
                     per_text(_UPPER[raw]) / letters, per_text(raw == ord("!")) / some, per_text(raw == ord("?")) / some,
                     per_text(marks[raw]) / some, per_text(inner) / some, np.log1p(n)], axis=1)


def score_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text",
                   keep: list[str] | None = None, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Adds ``score``, the probability that a text's toxicity label is 1.

    Lexicon, trees and calibration are fitted on at most ``max_labelled`` labelled documents
    outside the held-out quarter: four fifths teach the lexicon, the trees learn from all, and
    the fifth that the lexicon has not seen calibrates. Only the text is looked at; null texts
    count as empty. If the labels known all agree, that label is every text's score; without
    any, it is null. A column named ``score`` is replaced.
    """
    known = stored(labelled_documents(documents, labels, label, max_labelled, text)
                   .withColumn("teaches", F.pmod(F.xxhash64("doc_id", F.lit("lexicon")), F.lit(5)) > 0), "labelled")
    lexicon = toxic_lexicon(known.where("teaches"))
    field = StructField("features", ArrayType(DoubleType()))

    def measure(texts: pa.Array) -> list[pa.Array]:
        rows = features(texts, lexicon)
        return [pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))]

    # The caller's columns travel packed, so that none can clash with those made here.
    kept = [F.col(quoted(c)) for c in (documents.columns if keep is None else keep) if c.lower() != "score"]
    packed = documents.select(F.struct(*kept).alias("document"), F.col(quoted(text)).alias("text"))
    measured = annotate(packed, "text", [field], measure, keep=["document"])
    seen = [r["label"] for r in known.select("label").distinct().collect()]
    if len(seen) < 2:
        return measured.select("document.*", F.lit(float(seen[0]) if seen else None).cast("double").alias("score"))
    sample = stored(annotate(known, "text", [field], measure, keep=["label", "teaches"])
                    .withColumn("features", array_to_vector("features")).withColumn("label", F.col("label").cast("double"))
                    .coalesce(4), "features")
    trees = GBTClassifier(maxDepth=3, maxIter=12, stepSize=0.3, seed=7, predictionCol="class") \
        .setRawPredictionCol("margin").setProbabilityCol("odds").fit(sample)
    raw = vector_to_array("odds")[1]
    steps = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
        trees.transform(sample.where("not teaches")).select("label", raw.alias("raw")))
    judged = trees.transform(measured.select("document", array_to_vector("features").alias("features")))
    return steps.transform(judged.select("document", raw.alias("raw"))).select("document.*", "score")


def judge_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted``: 1 where the score reaches 0.3."""
    scored = score_toxicity(documents, labels, keep=["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
