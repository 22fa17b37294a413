"""Find documents that hold benchmark text, copied or reworded, by latent semantic retrieval.

Windows of document words that lie largely on the benchmark's own terms become
passages: a window with fewer of them cannot have the required cosine with any
item.  A distributed randomised SVD of passages and items gives a latent space,
in which each passage looks up similar items.  A longest common subsequence of
words, and the presence of the item's answer, decide.

All words weigh the same in windows and cosines.  Weights by rarity in the
documents would hide an item that many of them hold, since its words are common
then.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.links import settled
from shelfwise.llm.rolling import byte_items, prefix_sums, span_hashes, word_items, word_spans

STEP, SIZES, RANK = 4, (16, 24, 32, 48, 64), 256
READ_BYTES = 1 << 18  # text read at once
PART = 256  # passages multiplied at once: neighbours share most of their terms
TERMS = 64  # terms whose sums travel together
_PASSAGES = "doc_id long, at long, size int, before int, words binary"


def _words(text: str | None) -> np.ndarray:
    return word_items((text or "").lower().encode())


class Benchmark:
    """The benchmark's passages of 64 words at most, and its terms.

    Passages of a longer item overlap by 48 words, so any 64 words copied from
    it are nearly one of them.  Those without half of the item's answer have no
    answer of their own.
    """

    def __init__(self, rows: list):
        self.items, self.passages, self.answers = [], [], []
        for item, text, answer in rows:
            words, asked = _words(text), _words(answer)
            last = max(len(words) - SIZES[-1], 0)
            for at in [*range(0, last, SIZES[0]), last] if len(words) else []:
                part = words[at : at + SIZES[-1]]
                self.items.append(item)
                self.passages.append(part)
                self.answers.append(asked if last == 0 or 2 * np.isin(asked, part).sum() >= len(asked) else asked[:0])
        self.terms = np.unique(np.concatenate([*self.passages, np.zeros(0, np.uint64)]))
        lengths = np.array([len(p) for p in self.passages])
        self.sizes = np.array(SIZES)[np.abs(np.log2(np.maximum(lengths, 1))[:, None] - np.log2(SIZES)).argmin(axis=1)] if len(lengths) else lengths

    def find(self, words: np.ndarray) -> np.ndarray:
        """Number of each word's term, or -1."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def vectors(self, passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the terms that occur, and the passages' unit vectors over these alone.

        Entries grow with the root of a term's count, so that every word adds
        the same to the squared length.  Other words share one last number.
        """
        rows = np.repeat(np.arange(len(passages)), [len(p) for p in passages])
        found = self.find(np.concatenate(passages)) % (len(self.terms) + 1)
        terms, columns = np.unique(found, return_inverse=True)
        out = np.zeros((len(passages), len(terms)), np.float32)
        np.add.at(out, (rows, columns), 1)
        out = np.sqrt(out)
        return terms, out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def project(self, passages: list[np.ndarray], space: np.ndarray) -> np.ndarray:
        """The passages' unit vectors in the latent space."""
        near = np.zeros((len(passages), space.shape[1]), np.float32)
        for k in range(0, len(passages), PART):
            terms, vectors = self.vectors(passages[k : k + PART])
            near[k : k + PART] = vectors @ space[terms]
        return near / np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-9)

    def multiply(self, passages: list[np.ndarray], basis: np.ndarray, product: np.ndarray) -> None:
        """Add to product what the passages' matrix, times itself transposed, makes of the basis."""
        for k in range(0, len(passages), PART):
            terms, part = self.vectors(passages[k : k + PART])
            product[terms] += part.T @ (part @ basis[terms])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Some neighbouring documents at a time: identifiers, all their words, and where each one's words begin.

    The last document's end follows.  Small documents are read together since
    NumPy is slow on many small arrays; a long one is read alone and whole.
    """
    for batch in batches:
        ids, texts = batch["doc_id"].to_pylist(), [(t or "").lower().encode() for t in batch["text"].to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        parts = np.flatnonzero(np.diff(offsets // READ_BYTES, prepend=-1))
        for a, b in zip(parts.tolist(), [*parts[1:].tolist(), len(texts)]):
            if a < b:
                data = b" ".join(texts[a:b])
                starts, ends = word_spans(data)
                words = span_hashes(prefix_sums(byte_items(data)), starts, ends)
                yield ids[a:b], words, np.searchsorted(starts, offsets[a : b + 1] - offsets[a])


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    best = np.zeros(len(b) + 1, np.int64)
    for word in a:
        best[1:] = np.maximum(best[1:], best[:-1] + (b == word))
        best = np.maximum.accumulate(best)
    return int(best[-1])


def _document_frequencies(docs: DataFrame, benchmark: Benchmark) -> np.ndarray:
    """Number of documents that hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(benchmark.terms) + 1, np.int64)
        for ids, words, begins in _read(batches):
            pairs = np.repeat(np.arange(len(ids)), np.diff(begins)) * len(seen) + benchmark.find(words) % len(seen)
            seen += np.bincount(np.unique(pairs) % len(seen), minlength=len(seen))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], names=["term", "n"])

    counted = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(len(benchmark.terms) + 1)
    seen[counted["term"]] = counted["n"]
    return seen[:-1]


def _candidate_passages(benchmark: Benchmark, cosines: np.ndarray, answers: list[np.ndarray]):
    """Windows that can match some item of their size, with some words around them.

    They need enough benchmark terms for the least of the items' cosines, and
    as many answer words as the item with the fewest asks for.
    """
    in_answer = np.isin(benchmark.terms, np.concatenate(answers))
    asked = {int(size): min(-(-len(answers[k]) // 2) for k in np.flatnonzero(benchmark.sizes == size)) for size in np.unique(benchmark.sizes)}
    shares = {size: float(cosines[benchmark.sizes == size].min()) ** 2 for size in asked}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words, begins in _read(batches):
            rows = []
            found = benchmark.find(words)
            inside = np.concatenate([[0], np.cumsum(found >= 0)])
            answering = np.concatenate([[0], np.cumsum((found >= 0) & in_answer[found])])
            for size, least in asked.items():
                windows = np.maximum(1, -(-(np.diff(begins) - size + STEP) // STEP))
                doc = np.repeat(np.arange(len(ids)), windows)
                starts = begins[doc] + STEP * (np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows))
                ends = np.minimum(starts + size, begins[doc + 1])
                first, last = np.maximum(starts - size // 4, begins[doc]), np.minimum(ends + size // 4, begins[doc + 1])
                fits = answering[last] - answering[first] >= max(least, 1)
                fits &= inside[ends] - inside[starts] >= np.maximum(shares[size] * (ends - starts), 1e-9)
                places = zip(*(x[fits].tolist() for x in (doc, begins[doc], starts, first, last)))
                rows += [(ids[d], a - begin, size, s - a, words[a:b].tobytes()) for d, begin, s, a, b in places]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["doc_id", "at", "size", "before", "words"])

    return search


def _window(words: bytes, before: int, size: int) -> np.ndarray:
    return np.frombuffer(words, np.uint64)[before : before + size]


def _add_up(rows: pa.Table) -> pa.Table:
    sums = sum(np.frombuffer(s.as_py(), np.float32) for s in rows["sums"])
    return pa.table({"block": rows["block"][:1], "sums": pa.array([sums.tobytes()], pa.binary())})


def _latent_space(passages: DataFrame, benchmark: Benchmark, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of the matrix of all passages and items."""
    rng = np.random.default_rng(11)
    width = len(benchmark.terms) + 1
    basis = rng.standard_normal((width, min(RANK, width))).astype(np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(basis)[0]

        def multiply(batches: Iterator[pa.RecordBatch], basis=basis) -> Iterator[pa.RecordBatch]:
            product = np.zeros_like(basis)
            for batch in batches:
                rows = batch.select(["words", "before", "size"]).to_pydict().values()
                benchmark.multiply([_window(*r) for r in zip(*rows)], basis, product)
            touched = [k for k in range(0, len(product), TERMS) if product[k : k + TERMS].any()]
            blocks = [product[k : k + TERMS].tobytes() for k in touched]
            yield pa.RecordBatch.from_arrays([pa.array(touched, pa.int32()), pa.array(blocks, pa.binary())], names=["block", "sums"])

        partial = passages.mapInArrow(multiply, "block int, sums binary")
        total = partial.groupBy("block").applyInArrow(_add_up, "block int, sums binary").collect()
        items, corpus = np.zeros_like(basis), np.zeros_like(basis)
        benchmark.multiply(benchmark.passages, basis, items)
        for row in total:
            corpus[row["block"] : row["block"] + TERMS] = np.frombuffer(row["sums"], np.float32).reshape(-1, basis.shape[1])
        # both sides count alike, or a passage found everywhere would crowd items out
        basis = items / np.linalg.norm(items) + corpus / max(np.linalg.norm(corpus), 1e-9)
    return np.linalg.qr(basis)[0]


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.5, share: float = 0.6, block_bytes: int = 1 << 22) -> DataFrame:
    """Pairs of documents and benchmark items whose text they hold.

    benchmark has item_id, text and, if it likes, answer.  About `block_bytes`
    of its text are held in memory at once; a larger benchmark is searched for
    block by block, each with a pass over the documents.  A passage matches if
    it has `share` of the item's words in the item's order (for items of under
    eight words all of them) and half of the answer's words; where there is no
    answer, the item's rarest third stands for it.  Items of over 64 words are
    found by any 64 of them in a row.

    Returns doc_id, item_id, common (largest share of words in common) and
    at (word where that passage begins), one row per pair, none for clean
    documents.  Missing and empty texts match nothing; rows with one doc_id
    count as one document, and repeated items as one item.  Texts of any length
    are searched whole.  Other columns are ignored.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block_bytes)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_find_block(docs.select("doc_id", "text"), Benchmark(items.where(block == k).collect()), cosine, share) for k in range(blocks)]
    best = reduce(DataFrame.unionAll, found).groupBy("doc_id", "item_id").agg(F.max(F.struct("common", -F.col("at"))).alias("best"))
    return best.select("doc_id", "item_id", "best.common", (-F.col("best.col2")).alias("at"))


def _find_block(docs: DataFrame, known: Benchmark, cosine: float, share: float) -> DataFrame:
    """All matches of documents (doc_id, text) with the benchmark's passages."""
    schema = "doc_id long, item_id long, common double, at long"
    if not len(known.terms):
        return docs.sparkSession.createDataFrame([], schema)
    seen = _document_frequencies(docs, known)
    answers = [np.unique(a if len(a) else p[np.argsort(seen[known.find(p)], kind="stable")[: -(-len(p) // 3)]]) for p, a in zip(known.passages, known.answers)]
    # an item much shorter than its window can't have a larger cosine with it than this root
    cosines = np.minimum(cosine, np.sqrt([len(p) for p in known.passages] / known.sizes) - 1e-3)
    passages = settled(docs.mapInArrow(_candidate_passages(known, cosines, answers), _PASSAGES))
    space = _latent_space(passages, known)
    latent = known.project(known.passages, space)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hits = batch.to_pydict(), []
            for k in range(0, batch.num_rows, PART):
                part = [rows[c][k : k + PART] for c in ("doc_id", "at", "size", "words", "before")]
                near = known.project([_window(w, b, s) for _, _, s, w, b in zip(*part)], space)
                close = (near @ latent.T >= cosines) & (np.array(part[2])[:, None] == known.sizes)
                for i, j in np.argwhere(close).tolist():
                    words, item = np.frombuffer(part[3][i], np.uint64), known.passages[j]
                    if 2 * np.isin(answers[j], words).sum() < len(answers[j]):
                        continue
                    common = common_subsequence(item, words)
                    if common >= max(share * len(item), min(len(item), 8)):
                        hits.append((part[0][i], known.items[j], common / len(item), part[1][i]))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([h[i] for h in hits], kind) for i, kind in enumerate(kinds)], names=["doc_id", "item_id", "common", "at"])

    return passages.mapInArrow(confirm, schema)


def find_benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
