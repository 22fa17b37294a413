"""Pack tokenized documents into training sequences by bulk-synchronous best fit.

Pieces are sorted by length and the gaps of open sequences by size.  The
longest remaining pieces look up their successor, the smallest gap that holds
them; pieces and gaps of one size are matched in bulk, by rank, so no two
pieces claim one gap.  The gaps shrink and the next sweep follows.  Lengths and
gaps have at most as many values as a sequence has tokens, so the sweeps run
over runs of equal ones, whose number doesn't grow with the corpus, and Spark
places every piece by its rank.
"""

from __future__ import annotations

import bisect
import json
import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shelfwise.llm.links import settled

SLICE_CHARS, KNOWN_WORDS = 1 << 21, 60_000
#: Texts sent to a Python worker at once.  Spark's default of 10,000 holds some 35 MB of text several times over.
BATCH_TEXTS = 1_000
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: How the tokenizer cuts lower-case text into the parts that its merges work on.
_CUT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same for words of ASCII and the accented letters of Latin-1 only.
_LATIN_CUT, _LATIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+"), re.compile(r"[!-~À-ÖØ-öø-ÿ]*")
#: Byte-level models write bytes that have no printable character as the characters from 256 on.
_BYTE_NAMES = {byte: 256 + k for k, byte in enumerate([*range(33), *range(127, 161), 173])}


@lru_cache(1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


class WordEncoder:
    """Token ids of texts, word by word; remembers the words of the last texts, KNOWN_WORDS and one slice's at most, twice.

    Serves byte-level tokenizers that ignore case and cut text by _CUT; with
    any other, texts are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = _tokenizer(definition)
        cuts = (json.loads(definition).get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        self.by_word = cuts[0].get("pattern") == {"Regex": _CUT}
        self.tokenize = self.tokenizer.model.tokenize
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        name = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_NAMES)
        return array("I", [t.id for t in self.tokenize(name)]).tobytes()

    def _words(self, words: list[str]) -> list[bytes]:
        recent, older = self.recent.get, self.older.get
        known = [recent(w) or older(w) for w in words]
        other, marks = [], {}
        for k, word in enumerate(words):
            if known[k] is not None:
                continue
            if word.isascii() and word.isalpha():
                known[k] = self._part(word)
            elif not _LATIN.fullmatch(word):
                other.append(k)
            else:
                parts = _LATIN_CUT.findall(word.lower())
                known[k] = b"".join([self._part(p) if p.isalpha() else marks.get(p) or marks.setdefault(p, self._part(p)) for p in parts])
        coded = self.tokenizer.encode_batch_fast([words[k] for k in other], add_special_tokens=False)
        for k, code in zip(other, coded):
            known[k] = array("I", code.ids).tobytes()
        if len(self.recent) > KNOWN_WORDS:
            self.older, self.recent = self.recent, {}
        self.recent.update(zip(words, known))
        return known

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's token ids and a closing 0; a missing text has only that."""
        texts = pc.fill_null(texts, "")
        # a special token is found before words are split
        whole = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False) | (not self.by_word)
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(pa.array(whole), "", texts)))
        table = words.flatten().dictionary_encode()
        codes = self._words(table.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, sizes = np.frombuffer(b"".join(codes), "<u4"), np.array([len(c) // 4 for c in codes], np.int64)
        word = table.indices.to_numpy()
        length = sizes[word]
        ends = np.cumsum(length)
        at = np.repeat((np.cumsum(sizes) - sizes)[word] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
        text_ends = np.concatenate([[0], ends])[np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))]
        tokens = np.insert(ids[at], text_ends, 0)
        found = np.split(tokens, (text_ends + np.arange(1, len(texts) + 1))[:-1])
        for k in np.flatnonzero(whole).tolist():
            found[k] = np.array([*self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, 0], "<u4")
        return found


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside send at most BATCH_TEXTS rows to a Python worker at once."""
    usual = spark.conf.get(_BATCH_CONF)
    if not 0 < int(usual) <= BATCH_TEXTS:
        spark.conf.set(_BATCH_CONF, str(BATCH_TEXTS))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_CONF, usual)


def _pieces(definition, size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            first = 0
            while first < batch.num_rows:
                end = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE_CHARS, "right")))
                part, rows = batch.slice(first, end - first), []
                for doc_id, group, ids in zip(part["doc_id"].to_pylist(), part["group"].to_pylist(), encoder.encode(part["text"])):
                    for piece, at in enumerate(range(0, len(ids), size)):
                        rows.append((doc_id, piece, at, min(size, len(ids) - at), zlib.crc32(ids[at : at + size]), group))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string())
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "group"]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)
                first = end

    return cut


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Place counts[length] pieces of each length into sequences of `size` tokens.

    Returns runs (length, first rank, end rank, first sequence, offset): the
    pieces of a length with these ranks go to consecutive sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by size: runs of sequences (first, number)
    sizes: list[int] = []
    placed, opened = [], 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if not gaps[gap]:
                bisect.insort(sizes, gap)
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-(end - rank) // (size // length))
                leave(size, opened, number)
                opened += number
                continue
            gap = sizes[at]
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                sizes.pop(at)
            taken = min(number, end - rank)
            placed.append((length, rank, rank + taken, first, size - gap))
            leave(gap, first + taken, number - taken)
            leave(gap - length, first, taken)
            rank += taken
    return placed


def pack(docs: DataFrame, tokenizer_file: str, size: int = 2048, block_rows: int = 100_000, apart: str | None = None) -> DataFrame:
    """Lay documents out in as few sequences of at most `size` tokens as best fit finds.

    A document is its text's token ids and a closing id 0; only longer ones
    are cut, into pieces of `size` tokens and a rest.  Returns one row per
    piece: doc_id, piece (from 0), start (its document's ids before it),
    length, ids_crc32 (of the little-endian 32-bit ids), sequence_id and
    offset (its place there; sequences have no holes).

    A missing text counts as empty: one piece of one id.  Rows with equal or
    missing doc_id are separate documents.  An empty table gives no rows.
    Documents that differ in the text column `apart`, such as their language,
    share no sequence; it is returned, too, and must have few distinct values.
    Other columns are ignored.  A text is encoded whole, in one task.
    tokenizer_file: a `tokenizers` file, read on the driver; WordEncoder tells
    which ones are fast.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    texts = docs.select("doc_id", "text", (F.col(apart) if apart else F.lit(None).cast("string")).alias("group"))
    cut = texts.mapInArrow(_pieces(definition, size), "doc_id long, piece int, start long, length long, ids_crc32 long, group string")
    with _small_batches(docs.sparkSession):
        pieces = settled(cut).withColumn("group", F.coalesce("group", F.lit("")))
    counts: dict[str, dict[int, int]] = defaultdict(dict)
    for r in pieces.groupBy("group", "length").count().collect():  # at most `size` rows a group
        counts[r["group"]][r["length"]] = r["count"]
    blocks = max(1, -(-sum(sum(of.values()) for of in counts.values()) // block_rows))
    # ranks among pieces of one length: within blocks first, since one length may hold most pieces
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
    before = pieces.groupBy("group", "length", "block").count().select(
        "group", "length", "block", (F.sum("count").over(Window.partitionBy("group", "length").orderBy("block")) - F.col("count")).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("group", "length", "block").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = pieces.withColumn("rank", within - 1).join(before, ["group", "length", "block"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed, opened = [], 0
    for group in sorted(counts):
        runs = best_fit(counts[group], size)
        placed += [(group, length, first, end, opened + sequence, offset) for length, first, end, sequence, offset in runs]
        opened += max(sequence + end - first for _, first, end, sequence, _ in runs)
    runs = docs.sparkSession.createDataFrame(placed, "run_group string, run_length long, first long, end long, sequence long, offset long")
    return ranked.join(F.broadcast(runs), F.expr("group = run_group and length = run_length and rank >= first and rank < end")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.expr("sequence + rank - first").alias("sequence_id"), "offset",
        *([F.nullif("group", F.lit("")).alias(apart)] if apart else []),
    )


def pack_documents(spark, data_dir: str) -> DataFrame:
    """Layout of all documents in sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
