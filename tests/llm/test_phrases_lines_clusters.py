"""Phrase mining, line dedup and centroid clustering against brute force, with odd rows.

All texts and vectors are made up for these tests.
"""

import collections
import hashlib
import math
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from parkwatch.llm import centroids, line_dedup, phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_phrases(rows, least, longest, top):
    """Every phrase counted in a dictionary, by the rules as stated."""
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    counts[lang][tuple(words[at:at + size])] += 1
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        scored = []
        for p, a in often.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    known = [["new", "york", "city"], ["Ünder", "way"], ["a", "b", "c", "d", "e"], ["x", "x", "x"], ["of", "the"]]
    rows = [(None, "en"), ("", "en"), (" \t ", None), ("..,", "de"), ("one", ""), ("x " * 4000, "en")]
    for i in range(300):
        words = []
        while len(words) < 40:
            words += rng.choice(known) if rng.random() < .5 else [f"w{int(rng.expovariate(.1))}"]
            words[-1] += rng.choice(["", "", "", " ", ".", "\n", " ", "\t"])
        rows.append((" ".join(words).title() if i % 7 == 0 else " ".join(words), ["en", "de", None, "en=", "und"][i % 5]))
    return rows


@pytest.mark.parametrize("longest, top", [(5, 2000), (2, 3)])
def test_phrases(spark, prose, longest, top, monkeypatch):
    monkeypatch.setattr(phrases, "_PER_SHARD", 3000)
    df = spark.createDataFrame([(t, la, 1) for t, la in prose], "text string, lang string, n int").repartition(6)
    got = phrases.mine_phrases(df, least=12, longest=longest, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_phrases(prose, 12, longest, top)


def test_phrases_of_an_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).isEmpty()


def test_counting_filters_lose_nothing():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 3, (5000, 3)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    whole = phrases.CountingFilter.merge([phrases.CountingFilter.count(part) for part in np.array_split(ids, 7)])
    expected = collections.Counter(map(tuple, ids.tolist()))
    assert dict(zip(map(tuple, whole.ids().tolist()), whole.counts.tolist())) == expected
    back = [phrases.CountingFilter.unpack(*row, n_shards=5, size=3) for row in whole.pack(5)]
    again = phrases.CountingFilter.merge(back)
    assert (again.lanes == whole.lanes).all() and (again.counts == whole.counts).all()


def test_phrases_whose_first_lanes_meet_are_told_apart():
    lanes = np.array([[7, 1], [7, 2], [7, 1], [5, 1]], np.uint64)
    both = phrases.CountingFilter(lanes, np.ones(4, np.int64))
    assert both.lanes.tolist() == [[5, 1], [7, 1], [7, 2]] and both.counts.tolist() == [1, 2, 1]


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(2)
    menu = ["  Home | About\t", "HOME | ABOUT", "home | about\x0b", "École", "école", "", " "]
    texts = [None, "", "\n", "\n\n\n", "one", "\r\nhome | about"]
    for i in range(60):
        lines = [f"line {rng.randrange(10 ** 6)}" for _ in range(rng.randrange(6))] + [rng.choice(menu) for _ in range(rng.randrange(6))]
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    return texts + ["Home | About\n" * 5000 + "end"]


def test_common_lines(spark, pages):
    df = spark.createDataFrame([(i * 5 - 7, t, "own", "own") for i, t in enumerate(pages)],
                               "doc_id long, text string, kept string, row_id string").repartition(4)
    con = duckdb.connect()
    con.register("documents", df.select("doc_id", "text").toArrow())
    expected = sorted(con.execute(line_dedup.REPORT_SQL).fetchall())
    report = sorted(map(tuple, line_dedup.line_report(df).collect()))
    assert report == expected and sum(r[2] for r in report) > 5000
    left = line_dedup.drop_common_lines(df)
    assert left.columns == df.columns
    kept = {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in left.where("kept = 'own' and row_id = 'own'").collect()}
    assert kept == {r[0]: r[3] for r in expected}
    assert left.where("text is null").count() == 1


def test_first_occurrences_may_stay(spark):
    rows = [(3, "a\nb\nA"), (1, "x\n A\na"), (2, "a\nx"), (None, "b\nx"), (2, "a\nx")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    left = line_dedup.drop_common_lines(df, least_documents=2, keep_first=True)
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == [(1, "x\n A"), (2, ""), (2, ""), (3, "b"), (None, "")]
    assert line_dedup.line_report(df.limit(0)).isEmpty()


def brute_clusters(rows, clusters, rounds):
    own = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
           if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    own.sort(key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    middles = [list(v) for _, v in own[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(middles)) for _, v in own]

    for _ in range(rounds):
        at = assign()
        for k in range(len(middles)):
            held = [v for (_, v), (_, c) in zip(own, at) if c == k]
            if held:
                middles[k] = [sum(x) // len(held) for x in zip(*held)]
    return sorted((i, k, d, hashlib.sha256(",".join(map(str, middles[k])).encode()).hexdigest()) for (i, _), (d, k) in zip(own, assign()))


def test_clusters(spark):
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 1, (12, 64))
    vectors = [list(map(float, middles[i % 12] + rng.normal(0, .2, 64))) for i in range(300)] + [[0.5] * 64] * 60 + [[-0.001] * 64]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    rows = [(i * 3, v) for i, v in enumerate(vectors + odd)] + [(0, vectors[0]), (3, vectors[5])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    got = centroids.cluster_report(df).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in got) == brute_clusters(rows, 40, 5)
    per_cluster = collections.Counter()
    for r in got:
        per_cluster[r.cluster] += r.distance
    assert {r.inertia for r in got} == {sum(per_cluster.values())}
    assert all(r.cluster_inertia == per_cluster[r.cluster] for r in got)


def test_few_or_no_vectors(spark):
    rows = [(i, [float(i)] * 64) for i in range(3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert {r.distance for r in centroids.cluster_report(df).collect()} == {0}
    assert centroids.cluster_report(df.limit(0)).isEmpty()


def test_bounds_rule_out_centroids_but_never_the_nearest():
    rng = np.random.default_rng(4)
    middles = rng.integers(-500, 500, (30, 64))
    vectors = middles[rng.integers(0, 30, 2000)] + rng.integers(-40, 40, (2000, 64))
    simplex = centroids.Simplex(middles)
    cluster, distance, compared = centroids.nearest(vectors, simplex.apexes(vectors), middles, simplex.apexes(middles))
    exact = ((vectors[:, None] - middles) ** 2).sum(axis=2)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert compared < exact.size / 10
