"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Candidates lie in blocks, each with a cover tree.  An extra component gives
every candidate the same norm, so that inner products become angles.  Each node
covers its rows within a radius, and its children do so within smaller ones;
the angle to a node's centre therefore bounds the inner product with any row
below it.  A query descends to the nodes with the highest bounds first, leaves
out those whose bounds lie outside its score window or below what it has found
already, and scores the rows of the leaves that remain exactly.

Blocks are parts of a few cells around far-apart centres.  Queries are sent only
to cells that their windows reach, and stream past a block's tree, so a task
holds one block and one batch of queries, however many there are of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

CELLS, SAMPLE_ROWS, FANOUT, LEAF_ROWS, QUERY_ROWS = 32, 4096, 16, 256, 1024
_GOALS = "array<struct<goal_id:bigint,goal_score:double>>"


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _directions(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Unit vectors of the candidates, after an extra component has raised all norms to `norm`."""
    rest = np.sqrt(np.maximum(0, norm**2 - (vectors**2).sum(axis=1, keepdims=True)))
    raised = np.concatenate([vectors, rest], axis=1)
    return raised / np.maximum(np.linalg.norm(raised, axis=1, keepdims=True), 1e-300)


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def _far_apart(points: np.ndarray, most: int, radius: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres, each the point farthest from those before it, until all points lie within `radius`.

    Returns the centres' places and, for each point, its nearest centre and the angle to it.
    """
    centres, nearest = [0], np.zeros(len(points), np.int64)
    angle = _angles(points, points[:1])[:, 0]
    while len(centres) < most and angle.max() > max(radius, 1e-7):
        centres.append(int(angle.argmax()))
        new = _angles(points, points[centres[-1:]])[:, 0]
        nearest[new < angle] = len(centres) - 1
        angle = np.minimum(angle, new)
    return np.array(centres), nearest, angle


def score_bounds(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each query with any row within each centre's radius."""
    lengths = np.linalg.norm(queries, axis=1, keepdims=True)
    angle = _angles(np.pad(queries, ((0, 0), (0, 1))) / np.maximum(lengths, 1e-300), centres)
    slack = 1e-6 * lengths * norm + 1e-6
    return lengths * norm * np.cos(np.minimum(np.pi, angle + radii)) - slack, lengths * norm * np.cos(np.maximum(0, angle - radii)) + slack


class CoverTree:
    """A block's rows, with covering radii level by level."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.norm = float(np.sqrt((vectors**2).sum(axis=1).max()))
        points = _directions(vectors, self.norm)
        self.levels, leaves = [], []  # a level: parent, centres, radii and leaf number (-1: has children) of its nodes
        members = [(0, np.arange(len(ids)), points[:1], float(_angles(points, points[:1]).max()))]
        while members:
            below, number = [], np.full(len(members), -1)
            for k, (_, rows, _, radius) in enumerate(members):
                if len(rows) <= LEAF_ROWS or radius <= 1e-7:
                    number[k] = len(leaves)
                    leaves.append(rows)
                    continue
                centres, nearest, angle = _far_apart(points[rows], FANOUT, radius / 2)
                for c, centre in enumerate(centres):
                    inside = nearest == c
                    below.append((k, rows[inside], points[rows[centre]][None], float(angle[inside].max())))
            self.levels.append((np.array([m[0] for m in members]), np.concatenate([m[2] for m in members]), np.array([m[3] for m in members]), number))
            members = below
        order = np.concatenate(leaves)
        self.ends = np.cumsum([len(rows) for rows in leaves])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]

    def search(self, queries: np.ndarray, of: np.ndarray, low: np.ndarray, high: np.ndarray, most: int, allowed) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The `most` best rows for each window [low, high] of scores; of names each window's query.

        allowed(windows, rows) tells which rows count.  Returns windows, rows and scores.
        """
        reached = np.ones((len(of), 1), bool)
        bound = np.full((len(of), len(self.ends)), -np.inf)
        for parent, centres, radii, leaf in self.levels:
            least, greatest = (b[of] for b in score_bounds(queries, centres, radii, self.norm))
            reached = reached[:, parent] & (greatest >= low[:, None]) & (least <= high[:, None])
            is_leaf = leaf >= 0
            bound[:, leaf[is_leaf]] = np.where(reached, greatest, -np.inf)[:, is_leaf]
        order = np.argsort(-bound, axis=1)
        window, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        worst = np.full(len(of), -np.inf)  # of the `most` found so far
        done, step = 0, 1
        while done < order.shape[1]:
            part = order[:, done : done + step]
            best = np.take_along_axis(bound, part, axis=1)
            windows, places = np.nonzero((best > -np.inf) & (best >= worst[:, None]))
            if not len(windows):
                break
            leaf = part[windows, places]
            by_leaf = np.argsort(leaf, kind="stable")
            found = [(window, row, score)]
            for same in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
                asking, end = windows[same], self.ends[leaf[same[0]]]
                for start in range(self.ends[leaf[same[0]] - 1] if leaf[same[0]] else 0, end, 4 * LEAF_ROWS):
                    rows = slice(start, min(end, start + 4 * LEAF_ROWS))
                    scores = queries[of[asking]] @ self.vectors[rows].T
                    w, r = np.nonzero((scores >= np.maximum(low, worst)[asking, None]) & (scores <= high[asking, None]))
                    counts = allowed(asking[w], r + start)
                    w, r = w[counts], r[counts]
                    found.append((asking[w], r + start, scores[w, r]))
            window, row, score = (np.concatenate(c) for c in zip(*found))
            ranked = np.lexsort((self.ids[row], -score, window))
            window, row, score = window[ranked], row[ranked], score[ranked]
            rank = np.arange(len(window)) - np.searchsorted(window, window)
            window, row, score, rank = (c[rank < most] for c in (window, row, score, rank))
            worst[window[rank == most - 1]] = score[rank == most - 1]
            done, step = done + step, 2 * step
        return window, row, score


def _search_blocks(size: int, most: int, same_label: bool, low: float, high: float):
    """Task code: rows come by block, candidates before queries; gives the best candidates of each block for each goal."""

    def answer(tree: CoverTree, numbers: dict, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels = batch["vec_id"].to_numpy(), np.array([numbers.get(v, -1) for v in batch["label"].to_pylist()])
        goals = batch["goals"]
        of = np.repeat(np.arange(len(ids)), pa.compute.list_value_length(goals).to_numpy(zero_copy_only=False))
        goal_id, goal_score = (goals.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(2))

        def allowed(windows: np.ndarray, rows: np.ndarray) -> np.ndarray:
            alike = labels[of[windows]] == tree.labels[rows]
            return alike & (ids[of[windows]] != tree.ids[rows]) if same_label else ~alike

        everything = np.full(len(of), np.inf)
        least, greatest = (-everything, everything) if same_label else (np.ceil(goal_score * low / 100), np.floor(goal_score * high / 100))
        window, row, score = tree.search(_matrix(batch["vector"], size), of, least, greatest, most, allowed)
        columns = [ids[of[window]], goal_id[window], goal_score[window], tree.ids[row], score]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "goal_id", "goal_score", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, tree, numbers = None, [], None, {}
        for batch in batches:
            key = batch["block"].to_numpy() * 2 + batch["is_query"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if key[start] // 2 != block:
                    block, held, tree = key[start] // 2, [], None
                part = batch.slice(start, end - start)
                if key[start] % 2 == 0:
                    held.append((part["vec_id"].to_numpy(), part["label"].to_pylist(), _matrix(part["vector"], size)))
                    continue
                if tree is None and held:
                    ids, labels, vectors = zip(*held)
                    codes, names = pd.factorize(np.array([v for part in labels for v in part], object))
                    numbers, held = {name: k for k, name in enumerate(names)}, []
                    tree = CoverTree(np.concatenate(ids), codes, np.concatenate(vectors))
                for at in range(0, part.num_rows if tree else 0, QUERY_ROWS):
                    yield from answer(tree, numbers, part.slice(at, QUERY_ROWS))

    return search


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, block_values: int = 1 << 22
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within a score window.

    vectors has vec_id (long), label and vector (array of numbers); is_anchor
    is a condition on them.  A score is the inner product with the anchor; it is
    exact for whole numbers while it stays below 2**53.  An anchor's positives
    are the `positives` other rows of its label with the highest scores.  A
    negative's score lies between `low` and `high` percent of the positive's,
    so a positive with a score below zero has none.  Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows take no part when vec_id, label, vector or one of
    its components is missing or not finite.  Shorter vectors count as filled
    up with zeros.  Rows that share a vec_id are separate candidates, but one
    anchor, the smallest of them; equal rows are one positive.  Other columns are ignored.

    The centres of the cells come from SAMPLE_ROWS rows; they only decide which
    rows lie together.  A block holds about `block_values` numbers.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.col("vector").cast("array<double>").alias("vector"), F.expr(is_anchor).alias("anchor"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    size, norm = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.sqrt(F.max(square)), F.lit(0.0))).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        sample = pa.array([[0.0] * size], pa.list_(pa.float64()))
    points = _directions(_matrix(sample, size), norm)
    centres = points[_far_apart(points, CELLS)[0]]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(_directions(_matrix(batch["vector"], size), norm), centres)
            cell = angles.argmin(axis=1)
            added = [pa.array(cell.astype(np.int32)), pa.array(angles[np.arange(len(cell)), cell])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "cell", "angle"])

    placed = rows.drop("anchor").mapInArrow(place, "vec_id long, label string, vector array<double>, cell int, angle double")
    cells = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("angle").alias("radius")).collect()}  # CELLS rows at most
    parts = np.array([-(-cells[c]["rows"] * max(size, 1) // block_values) if c in cells else 0 for c in range(len(centres))])
    radii = np.array([cells[c]["radius"] if c in cells else 0.0 for c in range(len(centres))])
    first = np.cumsum(parts) - parts
    blocks = max(1, int(parts.sum()))
    by_cell = [F.element_at(F.array(*map(F.lit, v.tolist())), F.col("cell") + 1) for v in (first, np.maximum(parts, 1))]
    block = (by_cell[0] + F.pmod(F.xxhash64("vec_id"), by_cell[1])).cast("int")
    candidates = placed.select(block.alias("block"), F.lit(False).alias("is_query"), "vec_id", "label", "vector", F.lit(None).cast(_GOALS).alias("goals"))

    def send(same_label: bool):
        """Task code: repeat each query for every block that its windows may reach."""

        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, QUERY_ROWS):
                    batch = whole.slice(at, QUERY_ROWS)
                    reached = np.ones((batch.num_rows, len(centres)), bool)
                    if not same_label:
                        scores = batch["goals"].flatten().field(1).to_numpy(zero_copy_only=False)
                        begins = np.cumsum([0, *pa.compute.list_value_length(batch["goals"]).to_pylist()])[:-1]
                        least, greatest = score_bounds(_matrix(batch["vector"], size), centres, radii, norm)
                        reached = (greatest >= np.minimum.reduceat(scores, begins)[:, None] * low / 100) & (least <= np.maximum.reduceat(scores, begins)[:, None] * high / 100)
                    for cell in range(len(centres)):
                        chosen = batch.filter(pa.array(reached[:, cell]))
                        for block in range(first[cell], first[cell] + parts[cell]):
                            yield pa.RecordBatch.from_arrays([pa.array(np.full(chosen.num_rows, block, np.int32)), *chosen.columns], names=["block", *chosen.schema.names])

        return sent

    def best(queries: DataFrame, most: int, same_label: bool) -> DataFrame:
        """The `most` best candidates for each goal of each query, with their rank."""
        sent = queries.select(F.lit(True).alias("is_query"), "vec_id", "label", "vector", "goals").mapInArrow(
            send(same_label), f"block int, is_query boolean, vec_id long, label string, vector array<double>, goals {_GOALS}"
        )
        together = candidates.unionByName(sent).repartition(blocks, "block").sortWithinPartitions("block", "is_query")
        found = together.mapInArrow(_search_blocks(size, most, same_label, low, high), "anchor_id long, goal_id long, goal_score double, vec_id long, score double")
        rank = F.row_number().over(Window.partitionBy("anchor_id", "goal_id", "goal_score").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= most)

    anchors = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a")).select("vec_id", "a.label", "a.vector")
    no_goal = F.array(F.struct(F.lit(-1).cast("bigint").alias("goal_id"), F.lit(0.0).alias("goal_score")))
    near = best(anchors.withColumn("goals", no_goal), positives, True)
    goals = near.where("score >= 0").groupBy("anchor_id").agg(F.collect_set(F.struct(F.col("vec_id").alias("goal_id"), F.col("score").alias("goal_score"))).alias("goals"))
    found = best(anchors.join(goals, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), negatives, False)
    return found.select(
        "anchor_id",
        F.col("goal_id").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        F.col("goal_score").cast("bigint").alias("positive_score"),
        F.col("score").cast("bigint").alias("negative_score"),
    )
