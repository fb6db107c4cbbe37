"""Mixing documents to target weights by soft domain membership.

A classifier gives every document a probability for each domain. Non-negative rates, the expected
number of passes over each document, are then fitted by least squares so that the expected
tokens of each domain meet their targets. A step needs only one sum per domain from the corpus,
so the projected gradient runs as a few small aggregations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from parkwatch.llm.labelled import MAX_LABELLED, labelled_documents
from parkwatch.llm.storage import stored
from parkwatch.llm.text_vectors import TextClassifier, tokens, word_vectors
from parkwatch.llm.words import annotate, quoted

#: Share of all tokens that each language should have.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
MAX_STEPS, CLOSE_ENOUGH = 50, 1e-6


def domain_rates(members: DataFrame, weights: list[float]) -> list[np.ndarray]:
    """The steps of the projected gradient over ``members``: n_tokens, p0, p1, ... per document.

    Rates start at 1. ``step_rate`` turns the steps into a document's rate. The total is the
    smallest at which no domain has to shrink, so rates below 1 are rare. The gradient is
    scaled by the domains' second moments; without clipping at 0, one step would suffice.
    """
    p = [F.col(f"p{k}") for k in range(len(weights))]
    n = F.col("n_tokens")
    sums = members.agg(*[F.sum(n * x) for x in p], *[F.sum(n * x * y) for x in p for y in p]).first()
    have = np.array([x or 0.0 for x in sums[:len(p)]])
    total = have.sum()
    if not total:
        return []
    moments = np.array([x or 0.0 for x in sums[len(p):]]).reshape(len(p), len(p))
    goal = np.where(have > 1e-9 * total, weights, 0.0)
    goal = goal / goal.sum() if goal.sum() else have / total
    target = goal * max(have[goal > 0] / goal[goal > 0])
    inverse = np.linalg.pinv(moments / total, rcond=1e-9)
    steps, last = [], np.inf
    while len(steps) < MAX_STEPS:
        error = (have - target) / total
        off = np.abs(error).max()
        if off < CLOSE_ENOUGH or off > 2 * last:
            break
        last = off
        steps.append(inverse @ error)
        have = np.array(members.agg(*[F.sum(n * x * step_rate(steps)) for x in p]).first(), float)
    return steps


def step_rate(steps: list[np.ndarray]) -> Column:
    """A document's rate after the steps, from its columns p0, p1, ..."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(F.lit(0.0), rate - sum((F.col(f"p{k}") * float(u) for k, u in enumerate(step)), F.lit(0.0)))
    return rate


def mix_documents(documents: DataFrame, labelled: DataFrame, weights: dict[str, float], text: str = "text",
                  max_labelled: int = MAX_LABELLED, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``n_tokens, domain_p`` (a map of probabilities) and ``rate`` of every document, after the
    columns that ``keep`` names.

    ``labelled`` has doc_id and domain; domains that ``weights`` does not name are left out, and
    at most ``max_labelled`` rows fit the classifier. Its word vectors are learned from all
    documents. Words and runs of symbols count as tokens. Null and empty texts have none; their rate follows their
    probabilities like any other. Domains without any tokens lose their weight to the others.
    Without labelled rows every rate is 1.
    """
    known = stored(labelled_documents(documents, labelled.where(F.col("domain").isin(*weights)), "domain", max_labelled, text),
                   "labelled")
    model = TextClassifier.fit(known, word_vectors(documents, text))
    fields = [StructField("n_tokens", LongType()), *[StructField(f"p{k}", DoubleType()) for k in range(len(model.classes))]]

    def belong(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(tokens(texts)[2]), *[pa.array(p.astype(float)) for p in model.probabilities(texts).T]]

    members = stored(annotate(documents, text, fields, belong, keep=list(keep)), "members")
    steps = domain_rates(members, [weights[c] for c in model.classes]) if model.classes else []
    shares = [x for k, c in enumerate(model.classes) for x in (F.lit(c), F.col(f"p{k}"))]
    return members.select(*keep, "n_tokens",
                          (F.create_map(*shares) if shares else F.create_map().cast("map<string,double>")).alias("domain_p"),
                          step_rate(steps).alias("rate"))


def language_rates(documents: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Rates that bring the languages to ``LANGUAGE_WEIGHTS``; the labelled documents' languages teach."""
    languages = documents.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id"), "doc_id", "left_semi")
    return mix_documents(documents, languages.distinct(), LANGUAGE_WEIGHTS, keep=keep)


def add_rates(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that get a positive rate, with ``rate``; an own column of that name is replaced."""
    own = [c for c in documents.columns if c.lower() != "rate"]
    whole = documents.select("doc_id", "lang", "text", F.struct(*[quoted(c) for c in own if c != "text"]).alias("rest"))
    rated = language_rates(whole, labels, keep=("text", "rest")).where(F.col("rate") > 0)
    return rated.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in own], "rate")
