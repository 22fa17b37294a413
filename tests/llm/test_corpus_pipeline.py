"""The stages of the corpus pipeline on small documents made up here, odd rows among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, at int"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randrange(3, 9))) for _ in range(words))


def _row(doc_id, text, lang="en"):
    return (doc_id, text, lang, "web", None if text is None else len(text), True, 1)


ITEM = _prose(1, 30)
LEAK, CLEAN, BASE = f"{_prose(2, 40)} {ITEM} {_prose(3, 40)}", _prose(4, 90), _prose(5, 200)
NEAR = BASE + " one more"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame([(1, ITEM, None), (2, None, None)], "item_id long, text string, answer string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _kept(stage, spark, rows, folder):
    docs = spark.createDataFrame(rows, DOCS)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return sorted(map(tuple, out.collect()), key=str)


def test_one_near_duplicate_stays_whatever_its_id(spark, folder):
    others = [_row(7, CLEAN), _row(None, None), _row(8, ""), _row(9, "few words")]
    for ids in ((1, 2, 3), (None, None, None), (7, 7, 7), (1, None, 1)):
        rows = [_row(i, t) for i, t in zip(ids, (BASE, NEAR, BASE))]
        kept = _kept(corpus_pipeline.keep_one_of_near_duplicates, spark, [*rows, *others, others[0]], folder)
        assert len(kept) == 5 and set(others) < set(kept)


def test_leaks_go_and_clean_documents_with_their_id_stay(spark, folder):
    clean = [_row(1, CLEAN), _row(None, BASE), _row(3, None), _row(4, "")]
    kept = _kept(corpus_pipeline.drop_benchmark_leaks, spark, [_row(1, LEAK), _row(None, LEAK), *clean, clean[0]], folder)
    assert kept == sorted([*clean, clean[0]], key=str)


def test_masked_secrets(spark, folder):
    # credentials made up for this test
    rows = [_row(1, "token=abcdef12 rest"), _row(2, None), _row(3, CLEAN)]
    assert _kept(corpus_pipeline.mask_secrets, spark, rows, folder) == sorted([_row(1, "[secret] rest"), rows[1], rows[2]], key=str)


def test_whole_pipeline(spark, folder):
    rows = [_row(1, BASE), _row(2, NEAR), _row(3, LEAK), _row(4, CLEAN, None), _row(5, None), _row(6, "12 34"), _row(None, _prose(8, 3000))]
    for some in (rows, []):
        spark.createDataFrame(some, DOCS).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
        ids = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
        assert ids in ([{1, 4, None}, {2, 4, None}] if some else [set()])


def test_sequences_hold_one_language_found_from_the_text(spark, tmp_path):
    # made-up texts in two invented languages; documents 1 and 2 have the other's label and none
    words = {"xa": ["kato", "mika", "tomika", "kimato"], "xb": ["brunz", "gwelz", "zwurb", "gruwelz"]}
    rng = random.Random(5)
    text = lambda lang: " ".join(rng.choices(words[lang], k=60))
    rows = [_row(k, text(lang), lang) for k, lang in enumerate(["xa", "xb"] * 20, 10)]
    rows += [_row(1, text("xa"), "xb"), _row(2, text("xb"), None)]
    found = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), str(tmp_path))
    packed = corpus_pipeline.pack_sequences(spark, found, str(tmp_path)).collect()
    langs = {r["doc_id"]: r["lang"] for r in packed}
    assert (langs[1], langs[2]) == ("xa", "xb") and len(langs) == len(rows)
    assert {len({r["lang"] for r in packed if r["sequence_id"] == s}) for s in {r["sequence_id"] for r in packed}} == {1}
