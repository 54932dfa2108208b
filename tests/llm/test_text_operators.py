"""Operators on single texts, against plain Python versions. All texts are made up for the tests."""

import base64
import gzip
import json
import os
import pickle
import random
import re
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import filters, pages, ranking, rules, secrets, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "a", "a a a a a a", "é x\x85y", "x" * 30_000, "Aa bB\r\n\naa\n aa\naa", "b\nb\n\nb"]


def table(spark, texts):
    """Texts with extra columns whose names clash with results."""
    rows = [(i, t, "x", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, found string, n_tokens int").repartition(3)


def test_rule_counts_match_a_plain_count(spark):
    draw = random.Random(3)
    texts = ODD_TEXTS + ["".join(draw.choice("ab# \n|é") for _ in range(draw.randrange(400))) for _ in range(60)]
    docs = table(spark, texts)
    judged = {r.doc_id: r for r in rules.judge_texts(docs, docs.limit(0)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again))
        assert tuple(judged[i][c] for c in rules.COUNTS) == expected, text
        assert judged[i].base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    assert rules.judge_texts(docs.limit(0), docs).count() == 0


def test_unlike_texts_fail_the_ratio(spark):
    draw = random.Random(5)
    plain = [" ".join(draw.choice(("river", "stone", "cloud", "green", "under")) + str(i) for i in range(60)) for _ in range(40)]
    noise = [" ".join("".join(draw.choice("%$#@!^") for _ in range(6)) for _ in range(60)) for _ in range(5)]
    docs = table(spark, plain + noise)
    kept = {r.doc_id for r in rules.judge_texts(docs, docs.where("doc_id < 20")).where("kept").collect()}
    assert kept == set(range(40))


def test_only_documents_of_trusted_keys_count(spark, monkeypatch):
    # With so few bits the filter lets most documents through, trusted or not.
    texts = [" ".join(f"{word}{i}" for i in range(60)) for word in ("river", "stone", "cloud")] * 30
    docs = table(spark, [*texts, None])
    trusted = docs.where("doc_id % 3 = 0").select("doc_id")
    exact = rules.gram_ratios(docs, trusted)
    monkeypatch.setattr(rules, "HashFilter", lambda hashes: filters.HashFilter(hashes, 64))
    assert (rules.gram_ratios(docs, trusted) == exact).all() and exact.any()
    total, chosen = (rules.gram_counts(d.select("text")) for d in (docs, docs.where("doc_id % 3 = 0")))
    assert (exact[chosen > 0] > exact[(total > 0) & (chosen == 0)].max()).all()


def test_a_style_rare_among_many_good_documents_is_trusted(spark, tmp_path):
    ids = spark.range(20_100).withColumnRenamed("id", "doc_id")
    rare = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(20).collect()]
    text = F.when(F.col("doc_id").isin(rare), " ".join(f"žluť{i}" for i in range(60))).otherwise("the river runs under green stones")
    ids.withColumn("text", text).write.parquet(str(tmp_path / "documents.parquet"))
    ids.withColumn("quality", F.lit(1)).write.parquet(str(tmp_path / "labels.parquet"))
    assert {r.doc_id for r in rules.document_rules(spark, str(tmp_path)).where("kept").collect()} == set(rare)


def test_ranking_separates_held_out_texts(spark):
    draw = random.Random(7)
    good = [" ".join(draw.choice(("river", "stone", "a", "cloudy")) for _ in range(80)) + "." for _ in range(60)]
    bad = [" ".join(draw.choice(("BUY", "NOW", "$$$", "!!!")) for _ in range(80)) for _ in range(60)]
    docs = table(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, i < 60) for i in range(120) if i % 2] + [(0, None)], "doc_id bigint, good boolean")
    learnt = ranking.learn_ranking(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", ranking.quality_score(F.col("text"), learnt).alias("s")).collect()}
    assert all((scores[i] >= ranking.LEAST_SCORE) == (i < 60) for i in range(120))
    assert all(0 <= s <= 1 for s in scores.values())
    same = ranking.fit_ranking(np.ones((4, 3)), np.ones(4, bool))
    assert not same.weights.any()


def test_ranking_learns_from_every_labelled_text(spark, monkeypatch):
    draw = random.Random(5)
    texts = [" ".join(draw.choice(("river", "stone", "$$$") if i % 3 else ("BUY", "NOW", "river")) for _ in range(30)) for i in range(300)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, i % 3 > 0) for i in range(300)], "doc_id bigint, good boolean")
    whole = ranking.learn_ranking(docs, labels)
    monkeypatch.setattr(ranking, "BLOCK_DOCUMENTS", 60)
    parted = ranking.learn_ranking(docs, labels)
    # Means and spreads tell which texts were used: all of them, however small the blocks.
    assert np.allclose(parted.mean, whole.mean) and np.allclose(parted.scale, whole.scale)
    kept = docs.where(ranking.quality_score(F.col("text"), parted) >= ranking.LEAST_SCORE)
    assert {r.doc_id for r in kept.collect()} == {i for i in range(300) if i % 3}


def test_ranking_takes_columns_of_any_name_and_repeated_rows(spark):
    texts = ["river stone under a cloud", "BUY NOW $$$", "green river and stone", "NOW!!! $$$ BUY"] * 5
    docs = table(spark, [*texts, None, ""]).withColumnRenamed("found", "labelled_key").withColumnRenamed("n_tokens", "good")
    docs = docs.unionByName(docs)
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(20)], "doc_id bigint, quality int, toxic int")
    kept = ranking.good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.where("doc_id < 20").collect()} == set(range(0, 20, 2))
    assert ranking.good_documents(docs.limit(0), labels).count() == 0
    assert ranking.good_documents(docs, labels.limit(0)).count() == 44


# Invented credentials.
SECRET = "password=hunter2secret"


@pytest.mark.parametrize(
    ("text", "depth"),
    [
        ("x " + SECRET, 0),
        ("é " + base64.b64encode(SECRET.encode()).decode() + " end", 1),
        (quote(quote("a " + SECRET, safe=""), safe=""), 2),
        ("\\u0070assword=hunter2secret", 1),
        (base64.b64encode(gzip.compress((SECRET + " b" * 99).encode())).decode(), 1),
        (base64.b64encode(base64.b64encode(SECRET.encode())).decode(), 2),
    ],
)
def test_wrapped_secrets_are_found(text, depth):
    found = secrets.find_secrets(text)
    assert [(kind, d) for _, kind, _, d in found] == [(0, depth)]
    start, _, end, _ = found[0]
    assert 0 <= start < end <= len(text)
    if depth == 0:
        assert text[start:end] == SECRET


@pytest.mark.parametrize("packed", [True, False])
@pytest.mark.parametrize(
    "data",
    [
        b"notes.txt" + b"\0" * 503 + SECRET.encode() + b"\0" * 400,
        b"\x1b[31merror\x1b[0m " + SECRET.encode() + b" \x1b[0m",
        "Schlüssel für später: ".encode("latin-1") + SECRET.encode() + b" \xfc",
    ],
)
def test_secrets_between_other_bytes_are_found(data, packed):
    # The secret and the bytes around it are made up for the test.
    wrapped = base64.b64encode(gzip.compress(data) if packed else data).decode()
    for text in (wrapped, "see\n" + "\n".join(wrapped[i : i + 76] for i in range(0, len(wrapped), 76))):
        ((start, kind, end, depth),) = secrets.find_secrets(text)
        assert (secrets.KINDS[kind][0], depth) == ("assign", 1)
        if not packed:
            signs = text[start:end].replace("\n", "")
            assert len(SECRET) * 4 / 3 <= len(signs) <= len(SECRET) * 4 / 3 + 4


@pytest.mark.parametrize("line", [76, 10_000])
@pytest.mark.parametrize("before", range(4))
def test_base64_runs_are_read_on_in_the_next_window(monkeypatch, before, line):
    monkeypatch.setattr(secrets, "WINDOW_BYTES", 1000)
    monkeypatch.setattr(secrets, "OVERLAP_BYTES", 100)
    # The secret is made up for the test.
    inner = base64.b64encode(("some words " * 250 + SECRET + " more words" * 20).encode()).decode()
    lines = "\n".join(inner[i : i + line] for i in range(0, len(inner), line))
    packed = gzip.compress(("." * before + " " + lines).encode())
    found = secrets.find_secrets(base64.b64encode(packed).decode())
    assert [(secrets.KINDS[kind][0], depth) for _, kind, _, depth in found] == [("assign", 2)]


def test_plain_secrets_follow_the_leftmost_match(spark):
    texts = [*ODD_TEXTS, 'secret=token"="abcdefgh', "AKIA" + "Z" * 16 + " AKIAZ", "0123456789abcdef" * 2, "%25%32%35 \\\\x41 &#x110000;"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in secrets.scan_secrets(table(spark, texts)).collect()}
    base = len(ODD_TEXTS)
    assert all(not found[i] for i in range(base + 1))
    assert found[base + 1] == [("access", 0, 20)]
    assert found[base + 2] == [("hex", 0, 32)]
    assert found[base + 3] == []


def test_token_counts_match_the_tokenizer_library(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    library = pytest.importorskip("tokenizers")
    path = os.path.join(folder, tokens.VOCABULARY)
    draw = random.Random(11)
    signs = [*"aaabcdeht  \n\t'sSé世😀01.,!<|>\x1c\x85 　", "<|endoftext|>", "'re", "the ", " the"]
    texts = ODD_TEXTS + ["".join(draw.choice(signs) for _ in range(draw.randrange(60))) for _ in range(2000)]
    counted = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.count_tokens(table(spark, texts), path).collect()}
    encoded = library.Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert counted == {i: (len((t or "").encode()), len(e.ids)) for i, (t, e) in enumerate(zip(texts, encoded))}
    with open(path, encoding="utf-8") as file:
        merges = tokens.MergeTable(json.load(file))
    # Workers may lack this package, so what is sent to them must not need it.
    assert b"roadlens" not in pickle.dumps(vars(merges))
    few = tokens.TokenCounter(merges, remembered=10)
    assert few.counts([t or "" for t in texts]) == [len(e.ids) for e in encoded]


def test_main_text_of_marked_up_pages(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav>Home<li>News</nav><header>Site</header>"
        "<article><header><h1>Head&amp;line</h1></header><p>One <b>two</b>\n three<br>four<p>Five<aside>Ad</aside>"
        "<div class='comments'><p>First!</div><script>var a='</p>'</script></article><footer>&copy;</footer>"
    )
    rows = [(1, "http://a.x/1", page, "t"), (2, "http://a.x/2", page, "t"), (3, None, None, None), (3, "http://b.x", "", "t"), (4, "b", "1 < 2<!-- cut", "t")]
    found = pages.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string, text string"))
    texts = sorted((r.row.page_id, r.text) for r in found.collect())
    article = "Head&line\nOne two three four\nFive"
    assert texts == [(1, article), (2, article), (3, ""), (3, ""), (4, "1 < 2")]


def test_text_shared_by_pages_of_a_host_is_boilerplate(spark):
    shared = "home news sport weather video radio more search login now"
    rows = [(i, f"http://a.x/{i}", f"<div>{shared}</div><div>own{i} story{i} told{i}</div>") for i in range(4)]
    rows.append((9, "http://b.x/", f"<div>{shared}</div>"))
    found = pages.main_texts(spark.createDataFrame([*rows, rows[0]], "page_id int, url string, html string"))
    texts = sorted((r.row.page_id, r.text) for r in found.collect())
    own = [(i, f"own{i} story{i} told{i}") for i in range(4)]
    assert texts == sorted([*own, own[0], (9, shared)])


def test_notice_around_different_articles_is_boilerplate(spark):
    notice = "this site keeps small files on your device to remember you"
    page = "<nav>Home</nav><div>{}</div><article>own{} story</article><footer>End</footer>"
    rows = [(i, f"http://a.x/{i}", page.format(notice, i)) for i in range(3)]
    found = pages.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert sorted((r.row.page_id, r.text) for r in found.collect()) == [(i, f"own{i} story") for i in range(3)]


def test_notice_inside_articles_is_boilerplate_and_copied_articles_stay(spark):
    notice = "this site keeps small files on your device to remember you"
    stories = [" ".join(f"word{i}x{j}" for j in range(40)) for i in range(3)]
    changed = stories[0].replace("word0x20", "other")
    texts = [*stories, changed, stories[1]]
    page = "<nav>Page {}</nav><main><div>{}</div><p>{}</p></main>"
    rows = [(i, f"http://a.x/{i}", page.format(i, notice, text)) for i, text in enumerate(texts)]
    rows += [(i + 5, f"http://b.x/{i}", page.format(i, "", text)) for i, text in enumerate((stories[0], changed))]
    found = pages.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert [t for _, t in sorted((r.row.page_id, r.text) for r in found.collect())] == [*texts, stories[0], changed]


def test_sentences_that_some_articles_share_stay(spark, monkeypatch):
    monkeypatch.setattr(pages, "WORDS_AT_ONCE", 150)
    draw = random.Random(8)
    notice = "this site keeps small files on your device to remember you"
    sentences = [" ".join(f"s{i}x{j}" for j in range(12)) for i in range(4)]
    page, rows, expected = "<article><p>{}</p><p>{}</p><p>{}</p></article>", [], []
    for host, n in (("a.x", 41), ("b.x", 9), ("c.x", 3), ("d.x", 30)):
        for i in range(n):
            story, shared = " ".join(f"{host}{i}w{j}" for j in range(40)), draw.choice(sentences)
            # One host shows its notice on every page, one on just over half of them, one too seldom.
            own = notice if host in "a.x c.x" or (host == "b.x" and i < 5) or (host == "d.x" and i < 15) else "one more"
            rows.append((len(rows), f"http://{host}/{i}", page.format(story, own, shared)))
            gone = own == notice and host in "a.x b.x"
            expected.append((len(expected), "\n".join([story, *([] if gone else [own]), shared])))
    table_ = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(5)
    assert sorted((r.row.page_id, r.text) for r in pages.main_texts(table_).collect()) == expected
    assert pages.main_texts(table_.limit(0)).count() == 0
