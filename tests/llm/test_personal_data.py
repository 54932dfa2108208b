"""Personal data in texts. All addresses, numbers and texts are made up for the tests."""

import itertools
import random
import re

import numpy as np

from roadlens.llm import personal_data, tagger

EMAIL, IP, CARD, PHONE = range(4)
PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def test_plain_spans_match_the_patterns():
    draw = random.Random(1)
    signs = [*"aZ019.@-+() %é\n", "4111111111111111", "10.20.30.40", "+1 (132) 555-7713", "@b.c", "256.1.1.1"]
    found = 0
    for _ in range(4000):
        text = "".join(draw.choice(signs) for _ in range(draw.randrange(25)))
        expected = []
        for kind, pattern in enumerate(PATTERNS):
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match.group())
                doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
                holds = (
                    True,
                    all(int(part) <= 255 for part in match.group().split(".")) if kind == IP else True,
                    16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0,
                    8 <= len(digits) <= 15,
                )[kind]
                if holds:
                    expected.append((kind, *match.span()))
        assert personal_data.plain_spans(text) == expected, text
        found += len(expected)
    assert found > 1000


def test_long_runs_take_linear_time():
    for run in ("a", "1", "1.", "+1", "1 ", "@", "a@"):
        assert len(personal_data.plain_spans(run * 200_000)) < 200_000


def test_gradients_match_small_changes(monkeypatch):
    monkeypatch.setattr(tagger, "HIDDEN", 3)
    draw = np.random.default_rng(0)
    weights = {name: w + 0.1 * draw.standard_normal(w.shape) for name, w in tagger.new_weights(1, draw).items()}
    weights["memory"] *= tagger.own_direction()
    codes = draw.integers(0, 50, (5, 2))
    tags = np.array([[0, 1], [1, 2], [2, 2], [0, 0], [1, 0]])

    def loss():
        scores = tagger._forward(weights, codes)[0]
        steps, total = weights["steps"] + tagger.possible_steps(3), 0
        for row in range(2):
            def score(path):
                return sum(scores[i, row, tag] for i, tag in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:]))
            total += np.log(sum(np.exp(score(p)) for p in itertools.product(range(3), repeat=5))) - score(tags[:, row])
        return total / 2

    for name, gradient in tagger._gradients(weights, codes, tags).items():
        for at in np.argsort(-np.abs(gradient).ravel())[:4]:
            values, losses = weights[name].ravel(), []
            kept = values[at]
            for change in (1e-4, -1e-4):
                values[at] = kept + change
                losses.append(loss())
            values[at] = kept
            assert abs((losses[0] - losses[1]) / 2e-4 - gradient.ravel()[at]) < 1e-4, name


def test_best_tags_beat_all_others():
    draw = np.random.default_rng(3)
    weights = tagger.new_weights(1, draw)
    codes = draw.integers(0, 50, (4, 5))
    scores, steps = tagger._forward(weights, codes.T)[0], tagger.possible_steps(3)
    for row, found in enumerate(tagger.best_tags(weights, codes)):
        paths = [p for p in itertools.product(range(3), repeat=5) if p[0] != 2]
        best = max(paths, key=lambda p: sum(scores[i, row, t] for i, t in enumerate(p)) + sum(steps[a, b] for a, b in zip(p, p[1:])))
        assert tuple(found) == best
    spans = [(1, 0, 3), (1, 3, 4), (0, 6, 7)]
    assert tagger.tag_spans(tagger.span_tags(spans, 7)) == spans


def number(draw, shape):
    return "".join(str(draw.randrange(10)) if c == "9" else c for c in shape)


def card(draw, between=""):
    digits = number(draw, "999999999999999")
    digits += next(str(d) for d in range(10) if personal_data.passes_luhn(digits + str(d)))
    return between.join(digits[i : i + 4] for i in range(0, 16, 4))


def test_tagger_finds_other_spellings_and_leaves_numbers_alone(spark):
    draw = random.Random(4)
    words = "the of river stone at dot green under cloud door runs wall".split()

    def around(data):
        before, after = (" ".join(draw.choice(words) for _ in range(draw.randrange(3, 40))) for _ in range(2))
        return f"{before} {data} {after}"

    def mailbox():
        return draw.choice(words) + "." + number(draw, "99")

    plain = [lambda: f"{mailbox()}@mail{number(draw, '9')}.example.com", lambda: number(draw, "19.29.39.99"), lambda: card(draw), lambda: number(draw, "+1 (999) 555-9999")]
    docs = [around(make()) for make in plain * 60] + [around("version 3.4") for _ in range(40)]
    other = [
        *((EMAIL, f"{mailbox()} [at] mail.example.com") for _ in range(10)),
        *((IP, number(draw, "19[.]29[.]39[.]99")) for _ in range(10)),
        *((CARD, card(draw, "/")) for _ in range(10)),
        *((PHONE, number(draw, "(999) 555-9999")) for _ in range(10)),
    ]
    harmless = ["2024-05-06", "12:30", "1,200.50", "3.4.1", "cafe0123", "17", number(draw, "99999")] * 6
    texts = [around(data) for _, data in other] + [around(data) for data in harmless] + [None, "", " ", "7" * 50_000, docs[0]]
    schema = "doc_id bigint, text string, found int, kind string"
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(docs)], schema)
    weights = personal_data.learn_personal_data(table)
    held_out = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], schema).repartition(3)
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end], s.plain) for s in r.found] for r in personal_data.find_personal_data(held_out, weights).collect()}
    right = sum((personal_data.KINDS[kind], data, False) in found[i] for i, (kind, data) in enumerate(other))
    wrong = sum(bool(found[i]) for i in range(len(other), len(other) + len(harmless)))
    assert right >= 32 and wrong <= 2, (right, wrong)
    last = len(texts) - 1
    assert [s[2] for s in found[last]] == [True] and not any(found[i] for i in range(last - 4, last - 1))
    assert personal_data.find_personal_data(held_out.limit(0), weights).count() == 0


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    weights = personal_data.learn_personal_data(empty)
    (row,) = personal_data.find_personal_data(spark.createDataFrame([(1, "a@b.de")], "doc_id bigint, text string"), weights).collect()
    assert ("email", 0, 6, True) in [tuple(s) for s in row.found]
