"""Operators on whole document tables, against plain Python versions. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from roadlens.llm import decontamination, language_model, mixing, near_duplicates, sharding

SCHEMA = "doc_id bigint, text string, source string, size int, shard string"


def documents(spark, texts, sources=("a",)):
    rows = [(i, t, sources[i % len(sources)], -5, "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def copies(seed, groups=12, words=60):
    """Random texts with exact copies and copies with a few words changed, and odd rows."""
    draw, texts = random.Random(seed), [None, "", "a", "A", "a b", "a  B", " "]
    for _ in range(groups):
        base = [f"w{draw.randrange(500)}" for _ in range(words)]
        for edits in (0, 0, 1, 2, 4, 7, 20):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(words)] = f"w{draw.randrange(500)}"
            texts.append(" ".join(copy))
    return texts


def linked_components(texts, size):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    parent = list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                high, low = max(top(i), top(j)), min(top(i), top(j))
                parent[high] = low
    return {i: (len(s), top(i)) for i, s in enumerate(sets)}


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    texts = copies(1)
    monkeypatch.setattr(near_duplicates, "FEW", 1)
    found = near_duplicates.near_duplicates(documents(spark, texts), size=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked_components(texts, 2)


def test_one_document_of_each_group_stays(spark):
    texts = copies(2, groups=4)
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 8"))
    kept = sorted(r.doc_id for r in near_duplicates.without_near_duplicates(docs).collect())
    assert kept == sorted({c for _, c in linked_components(texts, 5).values()})


def test_benchmark_items_are_found_with_other_values(spark):
    item = "Tom had 12 apples and gave Anna 5 km of rope, so how many apples does Tom have left after 12 days?"
    items = spark.createDataFrame([(1, item), (2, "the red fox"), (3, None), (4, "")], "item_id int, text string")
    asked = "Well: Tom had {} apples and gave Berta 7 miles of rope, so how many apples does {} have left after {} days? Ok"
    texts = ["Hello. " + item + " Bye", asked.format(31, "Tom", 31), "The red fox.", "the red fox runs away", item[:50], None, ""]
    found = decontamination.contaminated(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in found) == [(0, 1, True), (1, 1, False), (2, 2, True)]
    kept = decontamination.without_leaks(documents(spark, texts), items).collect()
    assert sorted(r.doc_id for r in kept) == [3, 4, 5, 6]


def test_changed_lower_case_and_partial_benchmark_items_are_found(spark):
    short = "A baker in Lyon sells 14 loaves each morning, so how many loaves does he sell in May?"
    long = (
        "On the old farm near Turin the widow Carla keeps 9 brown hens, and each of them lays 2 eggs on a dry day but "
        "none when it rains. If it rained on 3 days of the week and a fox stole 4 eggs on Sunday, how many eggs could "
        "Carla bring to the market in the end?"
    )
    items = spark.createDataFrame([(1, short), (2, long)], "item_id int, text string")
    words = long.split()
    leaks = [short.replace("each", "every"), short.lower(), long.lower(), "He read: " + " ".join(words[12:42]) + " and left."]
    clean = [
        "A baker in Lyon sells bread each morning, and many people like his loaves.",
        "On the old farm near Turin there are no hens, and it rained on 3 days of the week.",
        "how many eggs could he bring to the market, and how many loaves does he sell?",
    ]
    found = decontamination.contaminated(documents(spark, leaks + clean), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (2, 2), (3, 2)]


def test_mix_meets_its_targets(spark):
    draw = random.Random(4)
    texts = [None, "", *(" ".join("x" * draw.randrange(1, 80)) for _ in range(400))]
    docs = documents(spark, texts, ("b", None, "a", "é", "a"))
    plan = mixing.curriculum(docs, size=mixing.word_count(F.col("text"))).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in plan:
        sizes[r.row.source] += r.size
        taken[r.row.source] += r.taken
        targets[r.row.source] = r.target
        assert r.taken <= 3 * r.size and all(0 <= x.time < 1 for x in r.readings)
    weights = dict(zip(("a", "b", "é", None), (5, 2, 1, 5)))
    expected, total = {}, sum(sizes.values())
    while len(expected) < 4:
        rest = (total - sum(expected.values())) / sum(w for s, w in weights.items() if s not in expected)
        full = {s: 3 * sizes[s] for s, w in weights.items() if s not in expected and rest * w > 3 * sizes[s]}
        expected.update(full or {s: rest * w for s, w in weights.items() if s not in expected})
    assert all(math.isclose(targets[s], expected[s]) and abs(taken[s] - expected[s]) <= 1 for s in weights)
    again = mixing.curriculum(docs.repartition(7), size=mixing.word_count(F.col("text"))).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))


def test_shards_are_stable_and_slots_gapless(spark):
    docs = documents(spark, [None, "", *map(str, range(3000))])
    docs = docs.unionByName(docs.where("doc_id < 5")).unionByName(docs.where("doc_id between 7 and 9").withColumn("doc_id", F.lit(None).cast("bigint")))
    placed = sharding.shard_documents(docs, 7).collect()
    larger = {(r.row.doc_id, r.shard) for r in sharding.shard_documents(docs, 8).collect()}
    assert {(r.row.doc_id, r.grown_shard) for r in placed} == larger
    assert all(r.grown_shard in (r.shard, 7) for r in placed)
    for shard in range(7):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots))) and 330 < len(slots) < 540
    laid_out = sharding.shard_layout(docs)
    assert laid_out.columns == ["doc_id", "text", "source", "size", "shard", "slot"] and laid_out.count() == len(placed)


def test_backoff_model_matches_its_formula(spark, tmp_path):
    draw = random.Random(9)
    texts = [None, "", "A a", *(" ".join(draw.choice("abcdefgh") * draw.randrange(1, 4) for _ in range(30)) for _ in range(80)), "new b words"]
    documents(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 3).write.parquet(str(tmp_path / "docs"))
    found = language_model.backoff_scores(spark.read.parquet(str(tmp_path / "docs"))).collect()
    lists = [["<s>", *(t or "").lower().split(), "</s>"] for t in texts]
    pairs = Counter(p for i, t in enumerate(lists) if i % 5 != 3 for p in zip(t, t[1:]))
    words, heads = Counter(), Counter()
    for (a, b), n in pairs.items():
        heads[a] += n
        words[b] += n
    times = Counter(pairs.values())
    kept = language_model.good_turing(np.array([times[r] for r in range(1, 7)], float))
    total = sum(words.values()) + len(words) + 1

    def probability(a, b):
        if n := pairs[a, b]:
            return (kept[n - 1] * n if n <= 5 else n - language_model.LARGE_COUNT_LOSS) / heads[a]
        share = (words[b] + 1) / total
        if not heads[a]:
            return share
        seen = [w for w in words if pairs[a, w]]
        return share * (1 - sum(probability(a, w) for w in seen)) / (1 - sum((words[w] + 1) / total for w in seen))

    for head in ("<s>", "a", "unknown"):
        assert math.isclose(sum(probability(head, w) for w in [*words, "unknown"]), 1)
    for r in found:
        text = lists[r.doc_id]
        assert math.isclose(r.score, sum(math.log10(probability(a, b)) for a, b in zip(text, text[1:])), abs_tol=1e-9)
        assert math.isclose(r.base_score, sum(math.log10((words[w] + 1) / total) for w in text[1:]), abs_tol=1e-9)
        assert (r.n_tokens, r.n_known) == (len(text) - 1, sum(w in words for w in text[1:]))


def test_texts_whose_pairs_all_stand_elsewhere(spark, tmp_path):
    # One file holds only texts that another one holds too, so its batch has no pair of its own.
    for part in ("a", "b"):
        spark.createDataFrame([(i, "a b c") for i in range(3)], "doc_id bigint, text string").coalesce(1).write.parquet(
            str(tmp_path / "docs" / f"part={part}")
        )
    docs = spark.read.parquet(str(tmp_path / "docs")).withColumn("held_out", F.lit(False))
    scores = [r.score for r in language_model.backoff_scores(docs).collect()]
    assert len(scores) == 6 and len({round(s, 9) for s in scores}) == 1


def test_pipeline_runs_on_empty_and_given_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() and set(docs.columns) < set(result.columns)
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, folder)
        assert empty.count() == 0
