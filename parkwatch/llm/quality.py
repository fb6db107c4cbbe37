"""Text quality: random-indexing word vectors and a calibrated two-layer network."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from parkwatch.llm.labelled import MAX_LABELLED, held_out, labelled_documents
from parkwatch.llm.text_vectors import TextClassifier, word_vectors
from parkwatch.llm.words import annotate

THRESHOLD = 0.7


def score_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
                  keep: list[str] | None = None, max_labelled: int = MAX_LABELLED, name: str = "score") -> DataFrame:
    """Adds column ``name``, the probability that a text's quality label is 1.

    Word vectors are learned from all documents, the network from at most ``max_labelled``
    labelled ones outside the held-out quarter. Only the text is looked at. Null texts count as
    empty and are scored like them. If the labels known all agree, that label is every text's
    score; without any, it is null. A column of that name is replaced.
    """
    model = TextClassifier.fit(labelled_documents(documents, labels, label, max_labelled, text),
                               word_vectors(documents, text))
    good = model.classes.index(1) if 1 in model.classes else None

    def score(texts: pa.Array) -> list[pa.Array]:
        if not model.classes:
            return [pa.nulls(len(texts), pa.float64())]
        if good is None:
            return [pa.array([0.0] * len(texts))]
        return [pa.array(model.probabilities(texts)[:, good].astype(float))]

    return annotate(documents, text, [StructField(name, DoubleType())], score, keep)


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted``: 1 where the score reaches 0.7."""
    scored = score_quality(documents, labels, keep=["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches 0.7, with their own columns."""
    scored = score_quality(documents, labels, name="quality to judge")
    return scored.where(F.coalesce(F.col("quality to judge") >= THRESHOLD, F.lit(True))).drop("quality to judge")
