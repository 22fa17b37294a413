"""Compare every window of a corpus with all others while moving little data.

Documents are dealt into *cells* of a few megabytes of text.  A cell offers
the sorted distinct fingerprints of its windows to *buckets*, each of which
holds one range of fingerprints from all cells.  A bucket answers with the
numbers (places in the cell's sorted list) of the fingerprints that it picks.
Since a cell can compute its list again from its text, no position has to
travel, and a passage found in a third of all documents reaches its bucket
only once from each cell.

The text is shuffled once: every step that reads cells starts from the same
exchange, which Spark reuses.  Nothing is kept in memory between steps, so a
lost executor costs only the tasks that it ran.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

OFFER = "bucket int, cell int, first int, n int, marks binary, body binary"
ANSWER = "to_cell int, n int, body binary"


def squeeze(values: np.ndarray) -> bytes:
    """64-bit integers as compressed differences; small when they are sorted."""
    steps = np.diff(values.astype(np.uint64, copy=False), prepend=np.uint64(0))
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def expand(body: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(body, 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def deal(docs: DataFrame, cell_bytes: int) -> tuple[DataFrame, int]:
    """Documents (doc_id, text) with their cell, and the number of cells.

    The cell follows from identifier and text, so it is the same each time the
    row is read.  A missing text counts as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    n = max(8, -(-size // cell_bytes))
    return docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int").alias("cell"), "doc_id", "text"), n


def read_cell(table: pa.Table) -> tuple[list, list[bytes]]:
    """Identifiers and UTF-8 texts of a cell in a fixed order."""
    table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return table["doc_id"].to_pylist(), table["text"].cast(pa.binary()).to_pylist()


def offer(cell: int, values: np.ndarray, buckets: int, marks: np.ndarray | None = None, shift: int = 0) -> pa.Table:
    """Rows that bring sorted distinct fingerprints to their buckets.

    marks: another integer for each fingerprint.  shift: leave out so many of
    the lowest bits of a fingerprint.
    """
    edges = np.searchsorted(values, np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64))
    rows = []
    for bucket, (a, b) in enumerate(zip([0, *edges], [*edges, len(values)])):
        if a < b:
            rows.append((bucket, cell, int(a), int(b - a), None if marks is None else squeeze(marks[a:b]), squeeze(values[a:b] >> np.uint64(shift))))
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    names = ("bucket", "cell", "first", "n", "marks", "body")
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)


def answer(pick: Callable[[np.ndarray, np.ndarray, np.ndarray | None], np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """A function for the rows of one bucket: tells each cell which of its fingerprints `pick` chose.

    pick gets the fingerprints, the cell of each and the marks; it returns a mask.
    """

    def judge(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("cell").to_pydict()
        values = np.concatenate([expand(b, n) for b, n in zip(rows["body"], rows["n"])])
        marks = None if rows["marks"][0] is None else np.concatenate([expand(b, n) for b, n in zip(rows["marks"], rows["n"])])
        picked = pick(values, np.repeat(np.array(rows["cell"], np.int64), rows["n"]), marks)
        out, at = [], 0
        for cell, first, n in zip(rows["cell"], rows["first"], rows["n"]):
            places = np.flatnonzero(picked[at : at + n]) + first
            at += n
            if len(places):
                out.append((cell, len(places), squeeze(places)))
        return pa.table([pa.array([r[i] for r in out], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.binary()))], names=["to_cell", "n", "body"])

    return judge


def ask(offers: DataFrame, pick: Callable) -> DataFrame:
    """The answers of all buckets to the offers, addressed to cells."""
    return offers.groupBy("bucket").applyInArrow(answer(pick), ANSWER)


def chosen(answers: pa.Table, n: int) -> np.ndarray:
    """Mask over a cell's n sorted distinct fingerprints: those that buckets picked."""
    mask = np.zeros(n, bool)
    for count, body in zip(answers["n"].to_pylist(), answers["body"].to_pylist()):
        mask[expand(body, count).astype(np.int64)] = True
    return mask


def joined(values: Iterable[np.ndarray]) -> np.ndarray:
    values = list(values)
    return np.concatenate(values) if values else np.zeros(0, np.uint64)


def repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """np.unique with first places, inverse and counts."""
    return np.unique(values, return_index=True, return_inverse=True, return_counts=True)
