"""Toxicity scores on held-out texts made up here."""

from __future__ import annotations

import random

from shelfwise.llm import toxicity

ROWS = "doc_id long, text string, toxic int, score string"
RUDE = ["blockhead", "nitwit", "dunce"]


def _texts(seed, n):
    """Made-up texts of a few to a thousand words, some with rude words in one or two sentences."""
    rng, rows = random.Random(seed), []
    for k in range(n):
        words = [f"w{int(rng.paretovariate(0.5)) % 500}" + ("." if rng.random() < 0.1 else "") for _ in range(rng.choice([5, 50, 1000]))]
        toxic = int(rng.random() < 0.2)
        for _ in range(rng.randrange(1, 3) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE).title())
        rows.append((k, " ".join(words), toxic, "x"))
    return rows


def test_held_out_texts_and_offending_sentences(spark):
    labelled = spark.createDataFrame(_texts(1, 1500) + [(-1, None, 1, "x"), (-2, "some text", None, "x"), (None, "Nitwit", 0, "x")], ROWS)
    model = toxicity.learn_toxicity(labelled, labelled)
    rows = _texts(2, 400)
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(spark.createDataFrame(rows, ROWS), model).collect()}
    found = [got[k]["score"] >= 0.7 for k, _, toxic, _ in rows if toxic]
    wrong = [got[k]["score"] >= 0.7 for k, _, toxic, _ in rows if not toxic]
    assert sum(found) >= 0.95 * len(found) and sum(wrong) <= 0.02 * len(wrong)
    for k, text, toxic, _ in rows:
        for start, end, _ in got[k]["offending"] if toxic else []:
            assert any(word in text[start:end].lower() for word in RUDE)


def test_odd_texts(spark):
    model = toxicity.ToxicityModel({"dunce": 5.0}, -1.0, 0.1)
    texts = [None, "", " \n", "é İ DUNCE! fine. dunce", "dunce " * 200_000, "fine"]
    rows = [(k, t, None, "x") for k, t in enumerate(texts)] + [(3, texts[3], None, "x")]
    got = sorted(toxicity.score_toxicity(spark.createDataFrame(rows, ROWS), model).collect(), key=lambda r: r["doc_id"])
    assert [round(r["score"], 3) for r in got] == [0.1, 0.1, 0.1, 1.0, 1.0, 0.984, 0.1]
    assert [[(s["start"], s["end"]) for s in r["offending"]] for r in got] == [[], [], [], [(0, 9), (16, 22)], [(0, 9), (16, 22)], [(0, 1_200_000)], []]


def test_without_two_labels(spark):
    docs = spark.createDataFrame(_texts(3, 20), ROWS)
    for labelled, score in ((docs.where("false"), 0.0), (docs.where("toxic = 0"), 0.0), (docs.where("toxic = 1"), 1.0)):
        assert {r["score"] for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(labelled, labelled)).collect()} == {score}
    assert toxicity.score_toxicity(docs.where("false"), toxicity.ToxicityModel({}, 0.0, 0.0)).count() == 0
