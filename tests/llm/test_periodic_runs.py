"""Periodic runs against a version that tries every period, over texts made up here."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from shelfwise.llm import periodic_runs


def _runs(words, exponent=4, shortest=6):
    found, n = [], len(words)
    for period in range(1, n // exponent + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, period))
            if end > start and length >= max(shortest, exponent * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive(rng, size):
    words: list[str] = []
    while len(words) < size:
        words += [f"w{rng.randrange(3)}" for _ in range(rng.randrange(1, 9))] * rng.randrange(1, 7)
        del words[len(words) - rng.randrange(3) :]
    return words


@pytest.mark.parametrize("exponent,shortest", [(4, 6), (5, 1), (6, 20)])
def test_runs_of_random_words(exponent, shortest):
    rng = random.Random(exponent)
    for _ in range(100):
        texts = [_repetitive(rng, rng.randrange(80)) for _ in range(rng.randrange(1, 4))]
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        word = np.array([int(w[1:]) for t in texts for w in t], int)
        begins = np.cumsum([0, *map(len, texts)])
        want = [(start + b, length, period) for b, t in zip(begins.tolist(), texts) for start, length, period in _runs(t, exponent, shortest)]
        assert [tuple(r) for r in periodic_runs.find_runs(text, word, exponent, shortest).tolist()] == want


def test_summary_and_odd_texts(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a " * 5, "a " * 6, "a b\x1cc " * 7 + "é", "x " * 300_000, "one two\tthree four\n" * 5, "x y z x y z"]
    texts += [" ".join(_repetitive(rng, 60)) for _ in range(40)] + ["a " * 6]
    rows = [(k % 48, t, "kept", k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, place int").repartition(3)
    got = {r["place"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(got) == len(rows)
    want = []
    for doc_id, text, _, place in rows:
        words = (text or "").encode().split()
        runs = [(0, 300_000, 1)] if len(words) == 300_000 else _runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert ([tuple(r) for r in got[place]["runs"]], got[place]["collapsed"].encode()) == (runs, kept)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        digests = (hashlib.sha256(t).hexdigest() for t in (listed.encode(), kept))
        want.append((doc_id, len(runs), *best, best[1] and best[1] * 1000 // best[2], *digests))
    assert sorted(map(tuple, periodic_runs.summarize_runs(docs).collect()), key=str) == sorted(want, key=str)
    assert periodic_runs.summarize_runs(docs.where("false")).count() == 0
