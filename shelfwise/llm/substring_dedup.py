"""Remove word passages that occur earlier in the corpus, by fixed-block anchors.

Every document is cut into non-overlapping reference blocks of half a window.
The blocks form an index, and every rolling window of that length probes it.
A repeat of a full window holds at least one whole block of either copy, so
both copies have a hit at the same place; nothing without a hit can repeat.
Hits are then extended: the full windows around them are compared exactly, and
runs of repeated windows make up the maximal exact repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm import cells
from shelfwise.llm.rolling import covered, window_hashes, word_items, word_spans

RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def _anchor_windows(words: list[np.ndarray], block: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all rolling block-sized windows of a cell, and whether each is a reference block."""
    rolled = [window_hashes(w, block) for w in words]
    return cells.joined(rolled), np.concatenate([np.arange(len(r)) % block == 0 for r in rolled] or [np.zeros(0, bool)])


def _in_block_index(values: np.ndarray, cell: np.ndarray, is_block: np.ndarray) -> np.ndarray:
    """Fingerprints that another cell has too, where at least one of them is a reference block."""
    _, _, group, count = cells.repeats(values)
    return (count > 1)[group] & (np.bincount(group, is_block) > 0)[group]


def _not_first(values: np.ndarray, cell: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Fingerprints that a smaller document (then a smaller cell) has too."""
    order = np.lexsort((cell, doc_id, values))
    later = np.zeros(len(values), bool)
    later[order[1:]] = values[order[1:]] == values[order[:-1]]
    return later


def _candidate_windows(words: list[np.ndarray], hits: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Full windows around hits: fingerprint, document's number in the cell and start of each."""
    block = window // 2
    _, _, group, count = cells.repeats(_anchor_windows(words, block)[0])
    hit = (cells.chosen(hits, len(count)) | (count > 1))[group]
    values, docs, starts, at = [], [], [], 0
    for k, w in enumerate(words):
        n = max(0, len(w) - block + 1)
        near = covered(np.flatnonzero(hit[at : at + n]), window - block + 1, n + window - block)[window - block :][: max(0, len(w) - window + 1)]
        at += n
        if near.any():
            found = np.flatnonzero(near)
            values.append(window_hashes(w, window)[found])
            docs.append(np.full(len(found), k))
            starts.append(found)
    return cells.joined(values), cells.joined(docs).astype(np.int64), cells.joined(starts).astype(np.int64)


def remove_repeated_passages(docs: DataFrame, window: int = 20, cell_bytes: int = 4 << 20, keep_text: bool = True) -> DataFrame:
    """Drop each word covered by a `window`-word sequence that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id or further up in the
    same one.  Words are runs of anything but ASCII white space; windows are
    judged on the input.  Returns one row per input row: doc_id, n_words,
    n_removed, kept_sha256 (of the kept words joined by one space) and kept,
    that text itself (null unless keep_text).

    A missing or empty text has no words.  A missing doc_id counts as larger
    than all others.  Rows with equal doc_id are separate documents; which of
    them counts as earlier is fixed but unspecified.  Other columns are ignored.
    """
    if window < 2 or window % 2:
        raise ValueError("window must be an even number of words")
    dealt, n_cells = cells.deal(docs, cell_bytes)
    buckets = max(4, n_cells // 2)
    block = window // 2

    def probe(table: pa.Table) -> pa.Table:
        words = [word_items(t) for t in cells.read_cell(table)[1]]
        values, is_block = _anchor_windows(words, block)
        distinct, _, group, _ = cells.repeats(values)
        return cells.offer(table["cell"][0].as_py(), distinct, buckets, np.bincount(group, is_block, len(distinct)) > 0, shift=16)

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        ids, texts = cells.read_cell(table)
        values, docs_at, _ = _candidate_windows([word_items(t) for t in texts], hits, window)
        distinct, first, _, _ = cells.repeats(values)
        order = np.array([(1 << 64) - 1 if i is None else i + (1 << 63) for i in ids], np.uint64)
        return cells.offer(table["cell"][0].as_py() if len(table) else 0, distinct, buckets, order[docs_at[first]])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = cells.read_cell(table)
        words = [word_items(t) for t in texts]
        kinds = answers["kind"].to_numpy()
        values, docs_at, starts = _candidate_windows(words, answers.filter(pa.array(kinds == 0)), window)
        distinct, first, group, _ = cells.repeats(values)
        repeated = cells.chosen(answers.filter(pa.array(kinds == 1)), len(distinct))[group]
        repeated |= first[group] != np.arange(len(values))
        bounds = np.searchsorted(docs_at, np.arange(len(ids) + 1))
        rows = []
        for k, text in enumerate(texts):
            at = slice(bounds[k], bounds[k + 1])
            gone = covered(starts[at][repeated[at]], window, len(words[k]))
            kept = b" ".join(text[a:b] for a, b in zip(*(x[~gone].tolist() for x in word_spans(text))))
            rows.append((ids[k], len(gone), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode() if keep_text else None))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    by_cell = dealt.groupBy("cell")
    hits = cells.ask(by_cell.applyInArrow(probe, cells.OFFER), _in_block_index)
    repeats = cells.ask(by_cell.cogroup(hits.groupBy("to_cell")).applyInArrow(extend, cells.OFFER), _not_first)
    answers = hits.selectExpr("*", "0 as kind").unionAll(repeats.selectExpr("*", "1 as kind"))
    return by_cell.cogroup(answers.groupBy("to_cell")).applyInArrow(cut, RESULT)


def deduplicate_passages(spark, data_dir: str) -> DataFrame:
    """Digest of every document once passages of 20 words that occur earlier are removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs, keep_text=False).drop("kept")
