"""Near-duplicate documents by MinHash, confirmed on whole shingle sets.

One-permutation hashing puts each shingle into one of the signature's bins and
keeps the least of each; empty bins borrow from a full bin that a fixed random
sequence picks (optimal densification).  Bands of the signature are bucket
keys.  A bucket gives star-shaped candidate edges, from its centre to every
other member, so their number stays linear in the members.

A star misses links between members that its centre does not resemble.  So
where a bucket still holds several groups afterwards, the members outside its
largest group are compared with all members, block by block, and each pair of
blocks reports only the links that join groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.links import components, settled
from shelfwise.llm.rolling import mix, window_hashes, word_items

BINS, ROWS, BLOCK = 128, 4, 256
_BORROW = np.random.default_rng(5).integers(0, BINS, (1024, BINS))
_EDGES = np.arange(BINS, dtype=np.uint64) * np.uint64(2**64 // BINS)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct fingerprints of the text's word shingles, A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    words = word_items((text or "").encode().lower())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def signature(members: np.ndarray) -> np.ndarray:
    """The least member in each bin of the hash range; a set must not be empty."""
    at = np.searchsorted(members, _EDGES)
    full = np.diff(at, append=len(members)) > 0
    source = np.arange(BINS)
    for picked in _BORROW:
        empty = ~full[source]
        if not empty.any():
            break
        source[empty] = picked[empty]
    else:
        source[~full[source]] = np.flatnonzero(full)[0]
    return members[at[source]]


def bands(signed: np.ndarray) -> np.ndarray:
    """One bucket key for each band of the signature."""
    keys = np.arange(BINS // ROWS, dtype=np.uint64)
    for column in signed.reshape(-1, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _set_id(members: np.ndarray) -> bytes | None:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest() if len(members) else None


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, size) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s) for s in sets], pa.binary()),
                    pa.array([bands(signature(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_id", "bands"],
            )

    return sketch


def _confirm(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, centre = None, None
        for batch in batches:
            rows = batch.to_pydict()
            linked = []
            for a, text_a, text_b in zip(rows["a"], rows["text_a"], rows["text_b"]):
                if a != held:
                    held, centre = a, shingles(text_a, size)
                other = shingles(text_b, size)
                both = len(np.intersect1d(centre, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(centre) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every left with every right set."""
    counts = np.zeros((len(left), len(right)), np.float32)
    known, columns = np.unique(np.concatenate(left)), []
    rows = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right)]
    for side in (left, right):
        members = np.concatenate(side)
        at = np.minimum(np.searchsorted(known, members), len(known) - 1)
        columns.append(np.where(known[at] == members, at, -1))
    for start in range(0, len(known), 8192):
        parts = []
        for side, row, column in zip((left, right), rows, columns):
            inside = (column >= start) & (column < start + 8192)
            parts.append(np.zeros((len(side), 8192), np.float32))
            parts[-1][row[inside], column[inside] - start] = 1
        counts += parts[0] @ parts[1].T
    return counts


def _joining_links(size: int, percent: int):
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.to_pydict()
        sides = [[k for k, outer in enumerate(rows["outer"]) if outer == side] for side in (True, False)]
        if not all(sides):
            return pa.table({"a": pa.array([], pa.binary()), "b": pa.array([], pa.binary())})
        left, right = ([shingles(rows["text"][k], size) for k in side] for side in sides)
        both = shared_counts(left, right)
        union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right]) - both
        group = {root: root for root in rows["root"]}

        def top(root: bytes) -> bytes:
            while group[root] != root:
                root = group[root]
            return root

        links = []
        for i, j in np.argwhere(100 * both >= percent * union).tolist():
            a, b = sides[0][i], sides[1][j]
            x, y = top(rows["root"][a]), top(rows["root"][b])
            if x != y:
                group[x] = y
                links.append((rows["set_id"][a], rows["set_id"][b]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    return compare


def _star_links(shared: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between each bucket's centre, the member that shares most buckets, and its other members."""
    popular = shared.groupBy("set_id").agg(F.struct(F.sum("n"), "set_id").alias("rank"))
    centres = shared.join(popular, "set_id").groupBy("key").agg(F.max("rank").alias("rank"))
    pairs = shared.join(centres.select("key", F.col("rank.set_id").alias("a")), "key").where("set_id != a").select("a", F.col("set_id").alias("b")).distinct()
    return (
        pairs.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "text_a", "b", "text_b")
        .mapInArrow(_confirm(size, percent), "a binary, b binary")
    )


def _rest_links(shared: DataFrame, roots: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that join groups within a bucket, found by comparing blocks of its members."""
    members = shared.join(roots, F.col("set_id") == F.col("node"), "left").select("key", "set_id", "n", F.coalesce("root", "set_id").alias("root"))
    sizes = members.groupBy("key", "root").agg(F.count("*").alias("of_root"), F.first("n").alias("n"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("of_root", "root")).alias("most"), F.first("n").alias("n")).where("most.of_root < n")
    members = members.drop("n").join(largest.selectExpr("key", "most.root as main", f"int(ceil(n / {BLOCK})) as blocks", f"int(ceil((n - most.of_root) / {BLOCK})) as outer_blocks"), "key")
    inner = members.selectExpr("key", "set_id", "root", "false as outer", "pmod(hash(set_id), blocks) as i", "explode(sequence(0, outer_blocks - 1)) as j")
    outer = members.where("root != main").selectExpr("key", "set_id", "root", "true as outer", "explode(sequence(0, blocks - 1)) as i", "pmod(hash(set_id), outer_blocks) as j")
    return inner.unionAll(outer).join(texts, "set_id").groupBy("key", "i", "j").applyInArrow(_joining_links(size, percent), "a binary, b binary")


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Group documents whose sets of `size`-word shingles overlap by `percent` of their union.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id among all documents reachable over links) and kept
    (doc_id = component_id).

    Missing and empty texts, and those of white space only, have no shingles
    and are linked with nothing.  A row without doc_id takes part in links; it
    is kept only where no other row of its group has a doc_id.  Repeated rows
    fall into one component.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = settled(docs.mapInArrow(_sketches(size), "doc_id long, n_shingles long, set_id binary, bands array<long>"))
    distinct = sketches.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    banded = distinct.select("set_id", F.explode("bands").alias("key"))
    shared = settled(banded.join(banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"))

    wanted = distinct.select("set_id", "doc_id").join(shared.select("set_id").distinct(), "set_id", "left_semi")
    same_id = docs.join(wanted.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id"))).select("set_id", "text")
    texts = settled(same_id.mapInArrow(_own_text(size), "set_id binary, text string").dropDuplicates(["set_id"]))

    links = settled(_star_links(shared, texts, size, percent))
    links = links.unionAll(settled(_rest_links(shared, components(links), texts, size, percent)))
    roots = components(links)

    least = distinct.select("set_id", "doc_id").join(roots, F.col("set_id") == F.col("node"), "left").select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    groups = least.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = least.join(groups, "root").select("set_id", "component_id")
    return sketches.join(named, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.expr("doc_id <=> component_id"))


def _own_text(size: int):
    """Keep texts that have the set they were fetched for: rows that share a doc_id may differ."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = [_set_id(shingles(t, size)) == i for i, t in zip(batch["set_id"].to_pylist(), batch["text"].to_pylist())]
            yield batch.filter(pa.array(right, pa.bool_()))

    return check


def deduplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, 85 percent overlap."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
