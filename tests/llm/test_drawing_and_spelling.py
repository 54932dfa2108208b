"""Importance draws and spelling variants, against plain Python versions. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from roadlens.llm import resampling, spelling


def table(spark, texts, parts=4):
    """Texts with extra columns whose names clash with results."""
    rows = [(i, t, "x", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, word string, rank int").repartition(parts)


def buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return words, [crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_draw_matches_its_formula(spark, monkeypatch):
    monkeypatch.setattr(resampling, "RUN_SAMPLES", 4)
    draw = random.Random(1)
    pool = [*"abcdefghij", "Élan", "é9", "x-y", "ÀB", "10", "_"]
    texts = [None, "", " ", "a", "x" * 5000]
    texts += [" ".join(draw.choice(pool) for _ in range(draw.randrange(10, 40))) for _ in range(300)]
    target = ["a b c a b c", None, "Élan x-y 10 a b"]
    docs = table(spark, texts)
    found = {r.doc_id: r for r in resampling.importance_draw(docs, table(spark, target)).collect()}
    s, t = (Counter(b for text in part for b in buckets(text)[1]) for part in (texts, target))
    big_s, big_t = sum(s.values()), sum(t.values())
    expected = []
    for i, text in enumerate(texts):
        words, own = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000)))) for b in own]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        assert (found[i].n_features, found[i].weight, found[i].score) == (len(own), weight, score)
        if len(words) >= 20:
            expected.append((-score, i))
    drawn = sorted(expected)[: len(expected) // 4]
    assert {i: r.rank for i, r in found.items() if r.rank} == {i: n for n, (_, i) in enumerate(drawn, 1)}


def test_ranks_are_exact_with_ties_repeated_and_null_ids(spark, monkeypatch):
    monkeypatch.setattr(resampling, "RUN_SAMPLES", 2)
    rows = [(i % 3, None if i % 7 == 0 else i // 2, i) for i in range(500)]
    scored = spark.createDataFrame(rows, "score bigint, doc_id bigint, place bigint").repartition(5)
    for most in (0, 1, 170, 500, 900):
        found = resampling.ranked(scored, 500, most).collect()
        in_order = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or 0, r[2]))
        assert {r.place: r["rank"] for r in found if r["rank"]} == {r[2]: n for n, r in enumerate(in_order[:most], 1)}
        assert len(found) == 500


def test_draw_from_an_empty_table(spark):
    docs = table(spark, ["a b"])
    assert resampling.importance_draw(docs.limit(0), docs).count() == 0
    (only,) = resampling.importance_draw(docs, docs.limit(0)).collect()
    assert only["rank"] is None and only.n_features == 3


def plain_variants(texts, every):
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m.group().lower(), run)
            h = crc32(f"{i}:{word}".encode())
            if every and h % every == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    found, forms = {}, {}
    for a, n in words.items():
        others = sorted((-m, b) for b, m in words.items() if near(a, b))
        if others and -others[0][0] >= 10 * n:
            forms[a] = others[0][1]
        found[a] = (n, len(others), forms.get(a), words.get(forms.get(a)))
    for a in words:
        root = a
        while root in forms:
            root = forms[root]
        found[a] += (root,)
    return found


def test_variants_match_all_pairs(spark):
    draw = random.Random(2)
    stems = ["réseaux", "streets", "Anthology", "aaaaaaa", "ÀÿØøabcd", "mississippi", "abababab"]
    texts = [None, "", "x" * 20_000 + " " + "x" * 20_001, "x" * 20_000 + " " + "x" * 20_001 + " short words"]
    for _ in range(300):
        words = []
        for _ in range(30):
            word = draw.choice(stems)
            for _ in range(draw.choice((0, 0, 0, 0, 0, 0, 1, 1, 2))):
                at = draw.randrange(len(word))
                word = word[:at] + draw.choice(("", "e", "é", word[at] * 2)) + word[at + 1 :]
            words.append(word)
        texts.append(draw.choice((" ", "-", "9")).join(words))
    texts += ["chained " * 3000, "chainer " * 300, "phainer " * 30, "phaine " * 3 + "phainez " * 3]
    for every in (0, 5):
        found = spelling.spelling_variants(table(spark, texts), slip_every=every).collect()
        expected = plain_variants(texts, every)
        assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected
    assert spelling.spelling_variants(table(spark, texts).limit(0)).count() == 0
    twice = table(spark, texts).withColumn("doc_id", F.lit(None).cast("bigint"))
    assert spelling.spelling_variants(twice.unionByName(twice)).count() >= len(expected)
