"""Remove long byte strings that occur more than once, by distributed prefix doubling.

Each position is named by the string that starts there, first a quarter of the
threshold long, then half, then whole: a doubling joins the names of a pair of
positions one length apart.  After each doubling Spark sorts the names of the
whole corpus by range, and positions whose string is unique drop out; those
left at the full length repeat.  In the two shorter rounds only the smallest
name in each stretch of positions is sorted.  Copies agree on it, since it
depends on nothing but the string, so a string can only repeat where all the
smallest names inside it do.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm import cells
from shelfwise.llm.rolling import byte_items, covered, mix, window_hashes

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _doubled(names: np.ndarray, length: int) -> np.ndarray:
    """Names of strings twice as long, from the pairs of names `length` apart."""
    return mix(names[:-length] * np.uint64(0x9E3779B97F4A7C15) + names[length:]) if len(names) > length else names[:0]


def _smallest(names: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive names."""
    if len(names) < width:
        return names[:0]
    step = 1
    while 2 * step <= width:
        names = np.minimum(names[:-step], names[step:])
        step *= 2
    return np.minimum(names[: len(names) - (width - step)], names[width - step :]) if width > step else names


def _survivors(texts: list[bytes], threshold: int, answers: list[pa.Table]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a cell sorts after the rounds that have answers: names, and document number and start of each.

    Numbers and starts are given at the full length only.
    """
    quarter = threshold // 4
    texts = [(k, t) for k, t in enumerate(texts) if len(t) >= threshold]
    names = [window_hashes(byte_items(t), quarter) for _, t in texts]
    alive = [np.ones(len(t) - threshold + 1, bool) for _, t in texts]
    for done, length in enumerate((quarter, 2 * quarter)):
        least = [_smallest(n, quarter) for n in names]
        # a stretch counts while some live string holds it whole
        span = threshold - length - quarter + 1
        needed = [covered(np.flatnonzero(a), span, len(m)) for a, m in zip(alive, least)]
        new = [np.flatnonzero(np.diff(m, prepend=~m[:1]) != 0) for m in least]
        if done == len(answers):
            return cells.joined(m[i[_any_from(i, d)]] for m, i, d in zip(least, new, needed)), np.zeros(0, np.int64), np.zeros(0, np.int64)
        offered = [i[_any_from(i, d)] for i, d in zip(new, needed)]
        # one position is the least of a quarter at most; a longer run of one name has it at several positions
        periodic = cells.joined(np.diff(i, append=len(m))[_any_from(i, d)] > quarter for m, i, d in zip(least, new, needed)).astype(bool)
        _, _, group, count = cells.repeats(cells.joined(m[i] for m, i in zip(least, offered)))
        repeated = (cells.chosen(answers[done], len(count)) | (count > 1))[group] | periodic
        at = 0
        for k, (m, i) in enumerate(zip(least, offered)):
            unique = np.zeros(len(m) + 1, np.int64)
            if len(i):
                run = np.searchsorted(i, np.arange(len(m)), "right") - 1
                np.cumsum(~repeated[at : at + len(i)][run], out=unique[1:])
            at += len(i)
            alive[k] &= (unique[span:] - unique[:-span])[: len(alive[k])] == 0
        names = [_doubled(n, length) for n in names]
    starts = [np.flatnonzero(a) for a in alive]
    docs = [np.full(len(s), k) for (k, _), s in zip(texts, starts)]
    return cells.joined(n[s] for n, s in zip(names, starts)), cells.joined(docs).astype(np.int64), cells.joined(starts).astype(np.int64)


def _any_from(starts: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Which runs, given by their starts, hold a needed place."""
    return np.logical_or.reduceat(needed, starts) if len(starts) else np.zeros(0, bool)


def _elsewhere(values: np.ndarray, cell: np.ndarray, marks: None) -> np.ndarray:
    _, _, group, count = cells.repeats(values)
    return (count > 1)[group]


def remove_repeated_strings(docs: DataFrame, threshold: int = 400, cell_bytes: int = 4 << 20, keep_text: bool = True) -> DataFrame:
    """Drop each byte covered by a `threshold`-byte string that starts anywhere else too.

    Texts are taken as UTF-8 bytes, and strings never cross documents; they
    may overlap each other, and are judged on the input.  All copies go, the
    first one included.  Returns one row per input row: doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the
    remaining bytes, which may cut a character; null unless keep_text).

    A missing text counts as empty; texts shorter than the threshold stay
    whole.  Repeated rows are copies of each other, whatever their doc_id,
    which may be missing.  Other columns are ignored.
    """
    if threshold < 4 or threshold % 4:
        raise ValueError("threshold must be a multiple of four bytes")
    dealt, n_cells = cells.deal(docs, cell_bytes)
    buckets = max(4, n_cells // 2)

    def rounds(answers: pa.Table) -> list[pa.Table]:
        kinds = answers["kind"].to_numpy()
        return [answers.filter(pa.array(kinds == k)) for k in range(3)]

    def sort_names(table: pa.Table, answers: list[pa.Table]) -> pa.Table:
        names, _, _ = _survivors(cells.read_cell(table)[1], threshold, answers)
        return cells.offer(table["cell"][0].as_py() if len(table) else 0, np.unique(names), buckets)

    def first(table: pa.Table) -> pa.Table:
        return sort_names(table, [])

    def second(table: pa.Table, answers: pa.Table) -> pa.Table:
        return sort_names(table, rounds(answers)[:1])

    def third(table: pa.Table, answers: pa.Table) -> pa.Table:
        return sort_names(table, rounds(answers)[:2])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = cells.read_cell(table)
        *shorter, last = rounds(answers)
        names, docs_at, starts = _survivors(texts, threshold, shorter)
        _, _, group, count = cells.repeats(names)
        repeated = (cells.chosen(last, len(count)) | (count > 1))[group]
        docs_at, starts = docs_at[repeated], starts[repeated]
        bounds = np.searchsorted(docs_at, np.arange(len(ids) + 1))
        rows = []
        for k, text in enumerate(texts):
            gone = covered(starts[bounds[k] : bounds[k + 1]], threshold, len(text))
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            spans = int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1))
            rows.append((ids[k], len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept if keep_text else None))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    by_cell = dealt.groupBy("cell")
    answers = cells.ask(by_cell.applyInArrow(first, cells.OFFER), _elsewhere).selectExpr("*", "0 as kind")
    for kind, step in ((1, second), (2, third)):
        offers = by_cell.cogroup(answers.groupBy("to_cell")).applyInArrow(step, cells.OFFER)
        answers = answers.unionAll(cells.ask(offers, _elsewhere).selectExpr("*", f"{kind} as kind"))
    return by_cell.cogroup(answers.groupBy("to_cell")).applyInArrow(cut, RESULT)


def deduplicate_strings(spark, data_dir: str) -> DataFrame:
    """Digest of every document once byte strings of 400 bytes that occur twice are removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_strings(docs, keep_text=False).drop("kept")
