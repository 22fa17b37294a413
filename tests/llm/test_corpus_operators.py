"""Corpus operators against brute-force versions, over small texts made up here."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import uuid
import zlib

import pytest

import corpus_pipeline
from shelfwise.llm import chat_format, decontaminate, fingerprints, language, near_dedup, packing, secrets
from shelfwise.llm import substring_dedup, suffix_dedup, url_filter

DOCS = "doc_id long, text string, lang string, kept boolean, score string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _prose(seed: int, words: int, vocabulary: int = 900) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}{'xyz'[rng.randrange(3)]}" for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: passages shared at odd places, edits, repeats, odd and missing values."""
    shared, base = _prose(1, 45), _prose(2, 200)
    edited = base.split()
    edited[100] = "changed"
    texts = [base, " ".join(edited), _prose(3, 60) + " " + shared + " " + _prose(4, 7), shared, _prose(5, 3) + "\n" + shared]
    texts += [base, None, "", " \t\n", "one two", "one  two", "a" * 1500, "ab " * 400, _prose(6, 30_000, 10**6), "é ñ ß \u00a0 \u0301x 日本語", base]
    out = [(i, t, "en", True, "x") for i, t in enumerate(texts)]
    return [*out, out[3], (None, shared, None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _numbered(rows):
    return sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_repeated_passages(docs, rows):
    seen, want = set(), []
    for doc_id, text in _numbered(rows):
        words = text.encode().split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    got = substring_dedup.remove_repeated_passages(docs, cell_bytes=5000).drop("kept").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_repeated_strings(docs, rows):
    size, counts = 40, {}
    texts = [(i, t.encode()) for i, t in _numbered(rows)]
    for _, t in texts:
        for k in range(len(t) - size + 1):
            counts[t[k : k + size]] = counts.get(t[k : k + size], 0) + 1
    want = []
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - size + 1):
            if counts[t[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want.append((doc_id, len(t), sum(gone), sum(1 for g, _ in itertools.groupby(gone) if g), hashlib.sha256(kept).hexdigest()))
    got = suffix_dedup.remove_repeated_strings(docs, threshold=size, cell_bytes=5000).drop("kept").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_near_duplicates(docs, rows):
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs).collect() if r["doc_id"] is not None}
    assert {i: r["component_id"] for i, r in got.items() if r["component_id"] != i} == {1: 0, 5: 0, 15: 0, 10: 9, 4: 3}
    assert [got[i]["n_shingles"] for i in (6, 7, 8, 9)] == [0, 0, 0, 1]


def test_near_duplicates_beyond_the_star(spark):
    """A chain of edits: neighbours are alike, the ends are not, and every link counts."""
    words = _prose(7, 300).split()
    chain = []
    for k in range(12):
        words[k * 20 : k * 20 + 8] = [f"new{k}{j}" for j in range(8)]
        chain.append((k, " ".join(words)))
    got = near_dedup.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"), percent=90).collect()
    assert {r["component_id"] for r in got} == {0}


def test_packing(docs, rows):
    from tokenizers import Tokenizer

    encoder, want = Tokenizer.from_file(TOKENIZER), []
    for doc_id, text in _numbered(rows):
        ids = [*encoder.encode(text, add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 256):
            part = ids[k : k + 256]
            want.append((doc_id, k // 256, k, len(part), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))))
    got = packing.pack(docs, TOKENIZER, size=256).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    by_sequence = {}
    for r in got:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(by_sequence) <= -(-sum(r["length"] for r in got) // 256) + 1


def test_packing_sends_few_texts_to_a_worker_at_once(spark, monkeypatch):
    usual, pieces, most = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"), packing._pieces, 1_000

    def watched(definition, size):
        cut = pieces(definition, size)

        def checked(batches):
            def few():
                for batch in batches:
                    if batch.num_rows > most:
                        raise ValueError(f"{batch.num_rows} texts at once")
                    yield batch

            return cut(few())

        return checked

    monkeypatch.setattr(packing, "_pieces", watched)
    docs = spark.range(0, 2_500, 1, 1).selectExpr("id AS doc_id", "'a text' AS text")
    assert packing.pack(docs, TOKENIZER).count() == 2_500
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual


def test_language(spark):
    rng = random.Random(3)
    letters = {"aa": "abcdeo", "bb": "nopqrstu"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    profiles = language.learn_profiles(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    odd = [(900, None, None), (901, "12 ,.", None), (902, "", None)]
    found = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(rows[80:] + odd, "doc_id long, text string, lang string"), profiles).collect()}
    assert all(found[i]["lang_pred"] == lang and 0 < found[i]["score"] <= 1 for i, _, lang in rows[80:])
    assert {(found[i]["lang_pred"], found[i]["score"]) for i in (900, 901, 902)} == {("und", 0.0)}


def test_copies_count_once_in_a_language(spark):
    texts = [(f"{word} abc", lang) for lang in ("aa", "bb") for word in _prose(len(lang), 40).split()]
    profiles = [language.learn_profiles(spark.createDataFrame(texts + texts[:1] * n, "text string, lang string")) for n in (0, 500)]
    assert all((abs(profiles[0][lang] - profiles[1][lang]) < 1e-5).all() for lang in ("aa", "bb"))


def test_benchmark_leaks(spark, docs):
    item = _prose(20, 40)
    reworded = item.split()
    del reworded[5], reworded[20]
    reworded[11] = "other"
    leaks = [(50, _prose(21, 90) + " " + item + " " + _prose(22, 50)), (51, _prose(23, 30) + " " + " ".join(reworded)), (52, _prose(24, 400))]
    benchmark = spark.createDataFrame([(1, item), (2, _prose(25, 30)), (3, None), (4, "")], "item_id long, text string")
    both = docs.select("doc_id", "text").unionAll(spark.createDataFrame(leaks, "doc_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(both, benchmark).collect()} == {(50, 1), (51, 1)}
    assert decontaminate.find_leaks(both, benchmark.where("item_id > 2")).count() == 0


@pytest.mark.parametrize("every", [3, 2])
def test_benchmark_item_in_many_documents(spark, every):
    """An item that a third or half of the documents hold is found in each of them."""
    items = [(k, _prose(100 + k, 20, 10**6)) for k in range(12)]
    texts = [(d, _prose(1000 + d, 40, 10**6) + (f" {items[0][1]} " if d % every == 0 else " ") + _prose(5000 + d, 40, 10**6)) for d in range(300)]
    found = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(d, 0) for d in range(0, 300, every)}


def test_parts_of_long_benchmark_items(spark):
    """Any 64 words of a long item are found, also where the benchmark is searched in blocks."""
    long = _prose(30, 140, 10**6).split()
    items = spark.createDataFrame([(1, " ".join(long)), (2, _prose(31, 30, 10**6)), (2, _prose(31, 30, 10**6))], "item_id long, text string")
    texts = [(k, _prose(40 + k, 50, 10**6) + " " + " ".join(long[k : k + 64]) + " " + _prose(200 + k, 50, 10**6)) for k in range(77)]
    docs = spark.createDataFrame([*texts, (100, _prose(31, 30, 10**6)), (101, _prose(300, 500, 10**6))], "doc_id long, text string")
    for block_bytes in (1 << 22, 300):
        found = decontaminate.find_leaks(docs, items, block_bytes=block_bytes)
        assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {*((k, 1) for k in range(77)), (100, 2)}


def test_secrets(spark):
    # credentials made up for this test
    rng = random.Random(9)
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=48))
    text = f"ñ Password: 'abc123' token=abc AKIA{'Q7' * 8} {'0f' * 12} {key} zzzzzzzzzzzzzzzzzzzzzzzz1"
    rows = [(1, text), (2, None), (3, ""), (1, text)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    got = found.select("doc_id", "secrets", secrets.redacted(found["text"], found["secrets"]).alias("masked")).collect()
    spans = [[text[s["start"] : s["end"]] for s in r["secrets"]] for r in got if r["doc_id"] == 1]
    assert spans == [["Password: 'abc123", f"AKIA{'Q7' * 8}", "0f" * 12, key]] * 2
    assert {r["masked"] for r in got} == {None, "", "ñ [secret]' token=abc [secret] [secret] [secret] zzzzzzzzzzzzzzzzzzzzzzzz1"}


def test_counts_and_places_of_secrets(spark, scratch):
    # credentials made up for this test
    rng = random.Random(11)
    parts = ["password: hunter22", "api_key = 'abcdef'", "TOKEN=x1", "AKIA" + "B2" * 9, "AKIAB2", "0a" * 15, "secret=" + "9f" * 14, "ñ", "words"]
    rows = [(k, " ".join(rng.choices(parts, k=rng.randrange(9)))) for k in range(80)] + [(80, None), (81, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    named = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    want = []
    for doc_id, text in rows:
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in named.finditer(text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{secrets.KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
        want.append((doc_id, *([s[1] for s in spans].count(kind) for kind in range(3)), hashlib.sha256(listed.encode()).hexdigest()))
    got = secrets.scan_secrets(spark, scratch).drop("spans").collect()
    assert sorted(map(tuple, got)) == want


def _slugs(n):
    rng = random.Random(12)
    words = "about winter garden house little report market story travel music summer people design history science kitchen".split()
    return ["_".join(rng.choices(words, k=rng.randrange(4, 8))) + str(rng.randrange(1, 100)) for _ in range(n)]


def _share_found(spark, keys):
    """Share of the keys that are found in texts of their own among many slugs."""
    rows = [(k, t) for k, t in enumerate([*keys, *_slugs(3000)])]
    found = {r["doc_id"] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("size(secrets) > 0").collect()}
    return len(found & set(range(len(keys)))) / len(keys), len(found - set(range(len(keys)))) / 3000


@pytest.mark.parametrize("length", [40, 200, 600, 2000])
def test_long_random_keys(spark, length):
    # keys made up for this test
    rng = random.Random(length)
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=length)) for _ in range(60)]
    keys_found, slugs_found = _share_found(spark, keys)
    assert keys_found >= 0.85 and slugs_found < 0.02


def test_keys_with_separators(spark):
    # keys made up for this test
    rng = random.Random(13)
    keys = ["key-" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=32)) for _ in range(60)]
    keys += [str(uuid.UUID(int=rng.getrandbits(128), version=4)) for _ in range(60)]
    keys_found, slugs_found = _share_found(spark, keys)
    assert keys_found >= 0.85 and slugs_found < 0.02


def test_texts_without_known_languages(spark):
    rows = [(1, "some words", None), (2, "12 ,.", None), (3, None, None), (4, "é", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3]]


def test_urls(spark):
    urls = [None, "", "no scheme", "http://A.Example.ORG/es/x?q", "http://a.example.org/en/12", "x://notexample.org/es/", "x://b.com/ads/1", "x://b.com/de/", "x://org"]
    rules = [url_filter.site_rule(*r) for r in url_filter.SITE_RULES] + [url_filter.folder_rule("ads")]
    got = {r["url"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(spark.createDataFrame([(u, "x") for u in urls], "url string, host string"), rules).collect()}
    assert got == dict(zip(urls, [(None, "allow")] * 3 + [("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), (None, "block"), ("com/de/", "block"), (None, "allow")]))


def test_fingerprints(docs, rows):
    got = fingerprints.compare_with_edits(docs).collect()
    order = [t for _, t in sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]
    want = sorted(hashlib.sha256((t[: len(t) - len(t) // 4] + n[: len(t) // 4]).encode()).hexdigest() for t, n in zip(order, order[1:] + order[:1]))
    assert sorted(r["edited_sha256"] for r in got) == want
    marks = {r["doc_id"]: r for r in got}
    assert marks[0]["fingerprint"] == marks[5]["fingerprint"] != marks[1]["fingerprint"]
    assert marks[0]["near_edited"] > 0.4 > marks[2]["near_next"] or marks[2]["near_next"] > 0.3  # 2 and 3 share a passage


def _cheapest(roles):
    """Least cost over all ways through the automaton, by trying them all."""
    ends = {chat_format.START: 0}
    for role in roles:
        after = {}
        for state, cost in ends.items():
            for price, before, to, _, _ in chat_format.MOVES[role]:
                if before == state:
                    after[to] = min(after.get(to, 1 << 40), cost + price)
        ends = after
    return min(c + {1: 4, 2: 2, 3: 0}[s] for s, c in ends.items())


def test_chat_roles(spark):
    # chat turns made up for this test
    rng, names = random.Random(4), [None, "system", "user", "assistant"]
    chats = {c: [rng.randrange(4) for _ in range(rng.randrange(1, 30))] for c in range(30)}
    rows = [(c, t, names[r], f"text {t}") for c, roles in chats.items() for t, r in enumerate(roles)]
    rows += [(None, None, "User ", None), (None, 1, "bot", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for block in (4096, 5):  # long conversations are solved in blocks, with the same result
        got = chat_format.format_chats(turns, block=block).collect()
        for conv, roles in chats.items():
            shares = sorted((r["turn"], r["rendered"]) for r in got if r["conv_id"] == conv)
            whole = "".join(s for _, s in shares)
            heads = [line[2:-2] for line in whole.split("\n") if line.startswith("<|") and line != "<|end|>"]
            body = heads[1:] if heads[0] == "system" else heads
            assert body == ["user", "assistant"] * (len(body) // 2) and body
            assert all(f"text {t}" in whole for t in range(len(roles)))
        assert len(got) == len(rows)
    for roles in chats.values():
        first, last = chat_format._edges([chat_format.block_costs(roles)])[0]
        assert chat_format.block_costs(roles)[first, last] + {1: 4, 2: 2, 3: 0}[last] == _cheapest(roles)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    benchmark = spark.createDataFrame([(1, _prose(1, 30))], "item_id long, text string")
    for df in (
        substring_dedup.remove_repeated_passages(none),
        suffix_dedup.remove_repeated_strings(none),
        near_dedup.near_duplicates(none),
        packing.pack(none, TOKENIZER),
        language.identify(none, language.learn_profiles(none)),
        decontaminate.find_leaks(none, benchmark),
        secrets.find_secrets(none),
        fingerprints.compare_with_edits(none),
        url_filter.judge_urls(none.selectExpr("text as url"), [url_filter.folder_rule("ads")]),
        chat_format.format_chats(none.selectExpr("doc_id as conv_id", "doc_id as turn", "lang as role", "text")),
    ):
        assert df.count() == 0
