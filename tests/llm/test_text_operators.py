"""The text operators against brute force, on small rows with odd cases.

All texts, labels and URLs are made up for these tests.
"""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from parkwatch.llm import (chat_format, decontaminate, host_rules, mixing, near_copies, quality, repeated_text,
                           text_vectors, token_counts, toxicity, url_rules)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_words string, score string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}é" if rng.random() < .1 else f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Near and exact copies, shared passages, and nulls, empty, blank, short and very long texts."""
    rng = random.Random(3)
    passage = sentence(rng, 30)
    out = [None, "", " \n\t ", "one two", "ONE  two", "one two three four five", "x" * 20000 + " y", "a " * 3000]
    for i in range(20):
        base = sentence(rng, rng.randrange(15, 120)).split(" ")
        out.append(" ".join(base))
        copy = list(base)
        copy[rng.randrange(len(copy))] = "changed"
        out += [" ".join(copy), " ".join(base) if i % 3 else "\n".join(base), f"{sentence(rng, 9)} {passage}\u00a0. {sentence(rng, 5)}"]
    order = list(range(len(out)))
    rng.shuffle(order)
    return {i * 3: out[j] for i, j in enumerate(order)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None, f"host{i % 3}" if i % 5 else None, "own", "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5).persist()


def test_url_rules(spark):
    urls = ["https://a.Example.ORG/es/x?q", "http://example.org/en/12", "http://example.org/en", "ftp://notexample.org/es/",
            "http://x.com/de/#f", "http://com/fr/", "http://org", "http://org?/", "no scheme", None, "", "a://b://org/", "http://é.org/é",
            "http://x.net/.org/", "http://" + "long." * 3000 + "org/" + "p" * 5000]
    rows = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls * 2)], "page_id long, url string, verdict string")
    for row in url_rules.judge_urls(rows).collect():
        rest = row.url.split("://", 1)[1] if row.url and "://" in row.url else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = host.translate(LOWER)
        fit = [r for r in url_rules.CRAWL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fit, key=lambda r: len(r.text), default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (
            host, path, best and best.text, best.verdict if best else "allow")
    assert url_rules.judge_urls(rows.limit(0)).collect() == []


def test_url_wildcards_over_many_rules(spark):
    rules = [url_rules.UrlRule(f"h{i}*.net", f"/a?{i}/*z", "block" if i % 2 else "allow") for i in range(40)]
    urls = ["http://h7.net/ab7/z", "http://h7xx.net/ac7/123z4", "http://h7.org/x.net/ab7/z", "http://h39.net/a-39/yz", "http://h39.net/a39/z"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r.rule for r in url_rules.judge_urls(rows, rules).collect()] == [
        "h7*.net/a?7/*z", "h7*.net/a?7/*z", None, "h39*.net/a?39/*z", None]


def test_repeated_passages(documents, texts):
    first = {}
    for i in sorted(texts):
        w = words(texts[i])
        for a in range(len(w) - 12):
            first.setdefault(tuple(w[a:a + 13]), i)
    rows = {r.doc_id: r for r in repeated_text.repeat_report(documents).collect()}
    assert set(rows) == set(texts)
    for i, t in texts.items():
        w = words(t)
        gone = {x for a in range(len(w) - 12) if first[tuple(w[a:a + 13])] < i for x in range(a, a + 13)}
        kept = " ".join(x for a, x in enumerate(w) if a not in gone)
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_sha256) == (
            len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    left = repeated_text.drop_repeats(documents)
    assert left.columns == documents.columns and 0 < left.count() < documents.count()
    assert repeated_text.repeat_report(documents.limit(0)).collect() == []


def shingles(text):
    w = words((text or "").translate(LOWER))
    return {tuple(w[a:a + 5]) for a in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


@pytest.mark.parametrize("large_block", [1000, 2])
def test_near_copy_groups(documents, texts, monkeypatch, large_block):
    monkeypatch.setattr(near_copies, "_LARGE_BLOCK", large_block)
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * max(1, len(sets[a] | sets[b])) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(documents).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    kept = near_copies.keep_one_per_group(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(root.values())
    assert near_copies.near_copy_groups(documents.limit(0)).collect() == []


def test_large_families_are_linked_without_all_pairs(spark):
    """More near copies than are compared pair by pair, beside one text that only shares their start."""
    rng = random.Random(5)
    base = sentence(rng, 200).split(" ")
    rows = []
    for i in range(150):
        own = list(base)
        own[rng.randrange(200)] = f"own{i}"
        rows.append((i, " ".join(own)))
    rows.append((999, " ".join(base[:100]) + " " + sentence(rng, 100)))
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 0 for i in range(150)} | {999: 999}


def test_repeated_rows_are_documents_of_their_own(spark):
    """Rows stored twice beside a near copy, a wordless pair, and another text under a known id."""
    rng = random.Random(6)
    base, other = sentence(rng, 60), sentence(rng, 40)
    rows = [(3, base, "en"), (3, base, "en"), (4, base + " more", "en"), (5, None, "en"), (5, None, "en"), (3, other, "de")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(documents).collect())
    assert got == [(3, 36, 3), (3, 56, 3), (3, 56, 3), (4, 57, 3), (5, 0, 5), (5, 0, 5)]
    kept = near_copies.keep_one_per_group(documents).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, base, "en"), (3, other, "de"), (5, None, "en")], key=str)
    cut = repeated_text.remove_repeats(documents).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in cut) == [
        (3, 40, 0), (3, 60, 0), (3, 60, 60), (4, 61, 60), (5, 0, 0), (5, 0, 0)]
    rated = mixing.add_rates(documents, spark.createDataFrame([(4,), (4,)], "doc_id long"))
    assert rated.columns == ["doc_id", "text", "lang", "rate"] and rated.count() == len(rows)


def test_documents_without_an_id_are_kept(spark):
    """Null ids beside ids that a float cannot hold."""
    rng = random.Random(7)
    big = 2 ** 60 + 1
    one, two, three = (sentence(rng, 50) for _ in range(3))
    rows = [(None, one), (big, one), (None, two), (None, two), (big + 1, three), (0, "zero"), (None, None), (None, None)]
    documents = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string").coalesce(1)
    got = collections.Counter((r.doc_id, r.component_id) for r in near_copies.near_copy_groups(documents).collect())
    assert got == {(None, big): 1, (big, big): 1, (None, None): 4, (big + 1, big + 1): 1, (0, 0): 1}
    kept = collections.Counter((r.doc_id, r.text) for r in near_copies.keep_one_per_group(documents).collect())
    assert kept == {(big, one): 1, (None, two): 1, (big + 1, three): 1, (0, "zero"): 1, (None, None): 2}
    left = collections.Counter((r.doc_id, r.text) for r in repeated_text.drop_repeats(documents).collect())
    assert left == kept
    rated = mixing.add_rates(documents, spark.createDataFrame([(0,)], "doc_id long"))
    assert rated.where("doc_id is null").count() == 5


@pytest.mark.parametrize("block_chars", [10 ** 7, 400])
def test_benchmark_windows(spark, documents, texts, block_chars):
    some = [t for t in texts.values() if len(words(t)) > 20 and len(t) < 2000]
    items = [(i, " ".join(words(t)[3:18])) for i, t in enumerate(some[::6])] + [
        (50, "ONE, two!"), (51, None), (52, "..."), (None, "w1"), (53, "one-two"), (53, "one-two")]
    find = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    patterns = collections.defaultdict(set)
    for i, t in items:
        w = find.findall((t or "").translate(LOWER))
        for a in range(max(1, len(w) - 9) if w else 0):
            patterns[tuple(w[a:a + 10])].add(i)
    found = decontaminate.find_benchmark(documents, spark.createDataFrame(items, "item_id long, text string"),
                                         keep=["doc_id"], block_chars=block_chars)
    for row in found.collect():
        w = find.findall((texts[row.doc_id] or "").translate(LOWER))
        hit, ids = set(), set()
        for n in {len(p) for p in patterns}:
            for a in range(len(w) - n + 1):
                if tuple(w[a:a + n]) in patterns:
                    hit |= set(range(a, a + n))
                    ids |= patterns[tuple(w[a:a + n])]
        assert row.n_words == len(w) and {x for s in row.hit_spans for x in range(s.start, s.end)} == hit
        assert row.hit_items == sorted(str(i) for i in ids if i is not None)


def test_benchmark_search_keeps_columns_of_any_name(spark):
    names = ["document", "spans", "items", "searched text", "a.b"]
    docs = spark.createDataFrame([("one two three", 1, 2, 3, 4, 5), (None, 6, 7, 8, 9, 10)], ["text", *names])
    items = spark.createDataFrame([("x", "two three"), ("y", "one two"), ("z", "four")], ["item_id", "text"])
    for block_chars in (100, 5):
        found = decontaminate.find_benchmark(docs, items, k=2, block_chars=block_chars)
        assert found.columns == ["text", *names, "n_words", "hit_spans", "hit_items"]
        assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [
            ("one two three", 1, 2, 3, 4, 5, 3, [(0, 3)], ["x", "y"]), (None, 6, 7, 8, 9, 10, 0, [], [])]


def test_token_counts_match_the_best_segmentation(spark):
    pieces = {"▁a": -2.0, "b": -1.5, "ab": -2.5, "▁": -1.0, "a": -2.0, "bab": -2.2, "é": -3.0}
    counter = token_counts.UnigramCounter(pieces)

    def best(word):
        table = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(table[end - 1][0] - 30 * size, -(table[end - 1][1] + size))]
            options += [(table[b][0] + pieces[word[b:end]], -(table[b][1] + 1)) for b in range(end) if word[b:end] in pieces]
            score, n = max(options)
            table.append((score, -n))
        return table[-1][1]

    import pyarrow as pa
    rows = ["abab bab", None, "", "xé ab", "b" * 50, "abab abab x"]
    assert counter.count(pa.array(rows))[1].to_pylist() == [sum(best("▁" + w) for w in words(t)) for t in rows]


def test_host_rules(documents, texts):
    for row in host_rules.judge_documents(documents).collect():
        t = texts[row.doc_id] or ""
        w, seen = words(t), collections.defaultdict(list)
        for a in range(len(w) - 4):
            seen[tuple(w[a:a + 5])].append(a)
        repeated = {x for at in seen.values() if len(at) > 1 for a in at for x in range(a, a + 5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert row.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (row.base_failed and row.kept)


def test_a_host_of_bad_documents_goes(spark):
    good, bad = " ".join(f"word{i}" for i in range(20)), "too short"
    rows = [(i, bad if i % 10 else good, "spam") for i in range(200)] + [(1000 + i, good, f"h{i % 9}") for i in range(300)] + [(5000, good, None)]
    kept = {r.doc_id for r in host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {i for i, _, _ in rows if i >= 1000}


def test_best_branch_of_a_reply_tree(spark):
    rows = [("t", 1, None, "user", "q", None), ("t", 2, 1, "assistant", "bad", -1.0), ("t", 3, 1, "assistant", "good <|end|> \\", 2.0),
            ("t", 4, 3, "user", None, 0.0), ("t", 5, 2, "user", "more", 0.0), ("orphan", 1, 77, None, "alone", 1.0),
            ("loop", 1, 2, "user", "x", 1.0), ("loop", 2, 1, "user", "y", 1.0)]
    rows += [("deep", i, i - 1 if i else None, "assistant", str(i), 0.0) for i in range(40)]
    df = spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, role string, text string, score double")
    got = chat_format.format_branches(df).select("tree_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                                 chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.tree_id: ([(t.role, t.text) for t in r.turns], r.loss) for r in got.collect()}
    assert got == {"t": ([("user", "q"), ("assistant", "good <|end|> \\"), ("user", "")], "good <|end|> \\"),
                   "orphan": ([("", "alone")], ""),
                   "deep": ([("assistant", str(i)) for i in range(40)], "".join(map(str, range(40))))}


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts of two languages; some hold an insult, some are lists of symbols."""
    rng = random.Random(8)
    rows, labels = [(-1, None, "en", "own"), (-2, "", "de", "own")], [(-1, 0, 0), (-2, None, None)]
    for i in range(1500):
        toxic, junk, lang = rng.random() < .3, rng.random() < .4, "en" if rng.random() < .7 else "de"
        w = [f"{lang}{rng.randrange(60)}" for _ in range(rng.randrange(20, 60))]
        if toxic:
            w[rng.randrange(len(w))] = rng.choice(["dolt", "doltish", "clod"])
        rows.append((i, (" | " if junk else " ").join(w), lang, "own"))
        labels.append((i, int(not junk), int(toxic)))
    return (spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(4).persist(),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int").persist())


@pytest.mark.parametrize("judge, label", [(quality.judge_quality, "quality"), (toxicity.judge_toxicity, "toxic")])
def test_held_out_accuracy(labelled, judge, label):
    documents, labels = labelled
    scored = judge(documents, labels)
    assert scored.count() == documents.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    tested = scored.join(labels, "doc_id").where("held_out and doc_id >= 0").select(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert tested > 0.97
    nothing = judge(documents, labels.limit(0))
    assert nothing.where("score is not null").count() == 0 and nothing.count() == documents.count()


def test_toxicity_keeps_columns_of_any_name(labelled):
    docs, labels = labelled[0].drop("score"), labelled[1]
    names = ["class", "raw", "odds", "margin", "features", "document", "label"]
    named = docs.select("*", *[(F.col("doc_id") + i).alias(name) for i, name in enumerate(names)])
    scored = toxicity.score_toxicity(named, labels)
    assert scored.columns == [*named.columns, "score"]
    assert scored.drop("score").exceptAll(named).isEmpty() and scored.where("score is not null").count() == docs.count()


def test_rates_meet_the_targets(labelled):
    documents, labels = labelled
    rates = mixing.language_rates(documents, labels)
    share = [F.sum(F.col("n_tokens") * F.col("rate") * F.col("domain_p")[k]) for k in ("en", "de")]
    en, de = rates.agg(*share).first()
    assert en / (en + de) == pytest.approx(0.55 / 0.70, abs=1e-4) and rates.where("rate < 0").count() == 0
    assert mixing.language_rates(documents, labels.limit(0)).where("rate = 1").count() == documents.count()


def test_language_vectors_are_learned_from_all_documents(labelled, monkeypatch):
    documents, labels = labelled
    learned = []
    monkeypatch.setattr(mixing, "word_vectors", lambda *a: learned.append(text_vectors.word_vectors(*a)) or learned[0])
    mixing.language_rates(documents, labels.where("doc_id between 0 and 9"))
    assert abs(learned[0] - text_vectors.word_vectors(documents)).max() < 1e-5


def test_word_vectors_do_not_depend_on_partitions(labelled):
    documents, _ = labelled
    one, many = (text_vectors.word_vectors(documents.repartition(n)) for n in (1, 7))
    assert abs(one - many).max() < 1e-5
