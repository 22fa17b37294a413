"""Find stretches of a text that repeat the same words over and over, and collapse them.

Internal pattern matching: blocks of 1, 2, 4, ... words, each starting half a
block after the one before, look up their next occurrence in the window that
follows.  The suffix array, sorted by prefix doubling, holds all occurrences of
a block in one range; a wavelet tree over it answers "the first one after this
place" (a range successor query).  The distance to it is a candidate period:
within a run, occurrences of a block that is at least one period long form a
progression whose step is the period.  Candidates grow to maximal runs by
comparing blocks of halving length, so each step takes a logarithm of the
text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

SLICE_CHARS = 1 << 21


class WaveletTree:
    """Answers range successor queries over a permutation of 0 .. n - 1."""

    def __init__(self, values: np.ndarray):
        self.levels = []  # per bit, from the highest: the number of zeros before each place
        for bit in reversed(range(max(1, int(len(values)).bit_length()))):
            ones = (values >> bit) & 1
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(1 - ones, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least `least` in each range [low, high) of places; -1 if there is none."""
        smaller, left, right = np.zeros(len(low), np.int64), low, high
        for bit, zeros in self.levels:
            z_left, z_right = zeros[left], zeros[right]
            up = (least >> bit) & 1 == 1
            smaller += np.where(up, z_right - z_left, 0)
            left, right = np.where(up, zeros[-1] + left - z_left, z_left), np.where(up, zeros[-1] + right - z_right, z_right)
        found, rank, value, left, right = smaller < high - low, smaller, np.zeros(len(low), np.int64), low, high
        for bit, zeros in self.levels:
            z_left, z_right = zeros[left], zeros[right]
            up = rank >= z_right - z_left
            rank = np.where(up, rank - (z_right - z_left), rank)
            value |= up.astype(np.int64) << bit
            left, right = np.where(up, zeros[-1] + left - z_left, z_left), np.where(up, zeros[-1] + right - z_right, z_right)
            right = np.maximum(left, right)
        return np.where(found, value, -1)


def _dense(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal rows alike, and count each row's equals."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        key = key * (int(column.max(initial=0)) + 1) + column
    _, number, counts = np.unique(key, return_inverse=True, return_counts=True)
    return number, counts[number]


def _stretches(text: np.ndarray, word: np.ndarray, exponent: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that runs can cover, and the stretch of neighbours that each is in.

    A run holds each of its words `exponent` times, so words that are rarer in
    their stretch part it, until all that is left is frequent enough.
    """
    at, stretch = np.arange(len(word)), text
    while len(at):
        frequent = _dense(stretch, word[at])[1] >= exponent
        left, inside = at[frequent], stretch[frequent]
        new = np.ones(len(left), bool)
        new[1:] = (np.diff(left) > 1) | (np.diff(inside) > 0)
        number = np.cumsum(new) - 1
        long = np.bincount(number)[number] >= shortest if len(left) else new
        if long.all() and len(left) == len(at):
            break
        at, stretch = left[long], number[long]
    return at, stretch


def find_runs(text: np.ndarray, word: np.ndarray, exponent: int = 4, shortest: int = 6) -> np.ndarray:
    """Maximal runs as rows (start, length, period), by start, then period.

    text and word number the text of each word and the word itself; equal words
    have equal numbers, and texts follow each other.  A run never leaves its
    text, has at least `shortest` words and `exponent` times its smallest period.
    """
    if exponent < 4:
        raise ValueError("exponent must be 4 or more: shorter runs may hold no whole block and its next occurrence")
    at, stretch = _stretches(text, word, exponent, shortest)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # stretches in a row, with a separator after each that equals nothing
    place = np.arange(len(at)) + stretch
    n = len(at) + int(stretch[-1]) + 1
    items = np.arange(n) + len(at)
    items[place] = _dense(stretch, word[at])[0]
    origin = np.zeros(n, np.int64)
    origin[place] = at

    ranks, queries, size, longest = [], [], 1, int(np.bincount(stretch).max())
    key = items
    while True:
        order = np.argsort(key, kind="stable")
        first = np.ones(n, bool)
        first[1:] = np.diff(key[order]) > 0
        begins = np.flatnonzero(first)
        group = np.cumsum(first) - 1
        rank, end = np.empty(n, np.int32), np.empty(n, np.int32)
        rank[order], end[order] = begins[group], np.append(begins[1:], n)[group]
        ranks.append(rank)
        starts = np.arange(0, n, max(1, size // 2))
        starts = starts[end[starts] - rank[starts] > 1]
        queries.append((size, starts, rank[starts], end[starts]))
        if size * exponent >= longest or len(begins) == n:
            break
        later = np.zeros(n, np.int64)
        later[: n - size] = rank[size:] + np.int64(1)
        key = rank * np.int64(n + 1) + later
        size *= 2

    tree, found = WaveletTree(order), []
    for size, starts, low, high in queries:
        period = tree.successor(low.astype(np.int64), high.astype(np.int64), starts + 1) - starts
        near = (period > 0) & (period <= size)
        starts, period = starts[near], period[near]
        # neighbouring blocks with one period lie in one run
        same = np.zeros(len(starts), bool)
        same[1:] = (np.diff(starts) == max(1, size // 2)) & (np.diff(period) == 0)
        found.append(np.stack([starts[~same], period[~same]]))
    start, period = np.concatenate(found, axis=1)

    begin, end = start.copy(), start.copy()
    for k in reversed(range(len(ranks))):
        rank, size, moving = ranks[k], 1 << k, np.arange(len(start))
        while len(moving):  # more than once only for the longest blocks
            e, p = end[moving], period[moving]
            moving = moving[(e + p < n) & (rank[np.minimum(e, n - 1)] == rank[np.minimum(e + p, n - 1)])]
            end[moving] += size
        moving = np.arange(len(start))
        while len(moving):
            b, p = begin[moving] - size, period[moving]
            moving = moving[(b >= 0) & (rank[np.maximum(b, 0)] == rank[np.maximum(b, 0) + p])]
            begin[moving] -= size
    length = end + period - begin
    enough = length >= np.maximum(shortest, exponent * period)
    return np.unique(np.stack([origin[begin[enough]], length[enough], period[enough]], axis=1)[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _collapsed(texts: list[str | None], exponent: int, shortest: int) -> tuple[list[list[tuple]], list[str]]:
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]  # of bytes: at ASCII white space only
    ends = np.cumsum([len(w) for w in split])
    words = np.empty(int(ends[-1]), object)
    words[:] = [w for part in split for w in part]
    text = np.repeat(np.arange(len(split)), [len(w) for w in split])
    runs = find_runs(text, pd.factorize(words)[0], exponent, shortest)
    changes = np.zeros(len(words) + 1, np.int64)
    np.add.at(changes, runs[:, 0] + runs[:, 2], 1)
    np.add.at(changes, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(changes)[:-1] == 0
    of = text[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
    listed: list[list[tuple]] = [[] for _ in split]
    for k, (start, length, period) in zip(of.tolist(), runs.tolist()):
        listed[k].append((start - int(ends[k]) + len(split[k]), length, period))
    joined = []
    for k, part in enumerate(split):
        if listed[k]:
            part = words[ends[k] - len(part) : ends[k]][kept[ends[k] - len(part) : ends[k]]]
        joined.append(b" ".join(part).decode("utf-8", "surrogatepass"))
    return listed, joined


def collapse_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6) -> DataFrame:
    """Add runs and collapsed to rows with a column text.

    runs lists (start, length, period), in words from 0, of every stretch that
    repeats its first `period` words at least `exponent` times (4 or more) and can't be
    extended; stretches under `shortest` words don't count.  They come by
    start, then period, and may overlap.  collapsed is the text's words, joined
    by one space, with only the first period of each run left.

    Words are parted by ASCII white space.  A missing or empty text has no runs
    and collapses to an empty one.  Columns named runs or collapsed are
    replaced, all others stay, and repeated rows are treated one by one.  A
    text is worked on whole, in one task: about 200 bytes of memory a word that
    runs can cover.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pa.compute.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            start = 0
            while start < batch.num_rows:
                end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_CHARS, "right")))
                part = batch.slice(start, end - start)
                runs, collapsed = _collapsed(part["text"].to_pylist(), exponent, shortest)
                entries = np.array([r for found in runs for r in found], np.int64).reshape(-1, 3)
                offsets = np.concatenate([[0], np.cumsum([len(found) for found in runs])]).astype(np.int32)
                struct = pa.StructArray.from_arrays([pa.array(entries[:, c]) for c in range(3)], names=["start", "length", "period"])
                arrays = [*part.columns, pa.ListArray.from_arrays(pa.array(offsets), struct), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, names=[*part.schema.names, "runs", "collapsed"])
                start = end

    docs = docs.drop("runs", "collapsed")
    added = StructType.fromDDL("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return docs.mapInArrow(collapse, StructType([*docs.schema.fields, *added.fields]))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the one repeated most often, and digests of runs and collapsed text.

    exponent_milli is length over period in thousandths, rounded down; among
    equals the first run counts, then the shorter period.  Without runs, these
    columns are null.
    """
    found = collapse_runs(docs.select("doc_id", "text")).drop("text")
    best = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))),
        F.try_element_at("runs", F.lit(1)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
