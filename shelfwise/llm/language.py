"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds its
letters' vectors, each permuted by its place, by multiplication; a text's
vector bundles its n-grams by addition.  A language's prototype bundles the
texts known to be in it, and a text gets the language whose prototype has the
largest cosine with its own vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.rolling import mix

DIMENSIONS, LETTERS, SLICE_CHARS, SLICE_GRAMS = 1024, 3, 1 << 21, 1024
_LETTER_BITS = 21  # of a code point


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A fixed random vector for each code point."""
    places = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = mix(letters.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + places + np.uint64(1))
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def _grams(text: str) -> np.ndarray:
    """Codes of the text's letter n-grams; anything between words counts as one blank."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_is_letter()[points], points, 32).astype(np.uint64)
    points = points[np.concatenate([[True], (points[1:] != 32) | (points[:-1] != 32)])]
    if len(points) < LETTERS:
        return np.zeros(0, np.uint64)
    codes = np.zeros(len(points) - LETTERS + 1, np.uint64)
    for k in range(LETTERS):
        codes = (codes << np.uint64(_LETTER_BITS)) | points[k : k + len(codes)]
    return codes


def _gram_vectors(codes: np.ndarray) -> np.ndarray:
    letters, at = np.unique(np.stack([(codes >> np.uint64(_LETTER_BITS * k)) & np.uint64(2**_LETTER_BITS - 1) for k in range(LETTERS)]), return_inverse=True)
    vectors = _letter_vectors(letters)
    bound = np.ones((len(codes), DIMENSIONS), np.float32)
    for k, place in enumerate(at.reshape(LETTERS, -1)):
        bound *= np.roll(vectors, k, axis=1)[place]
    return bound


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One vector of unit length for each text; zeros for a text without letters."""
    out, start = np.zeros((len(texts), DIMENSIONS), np.float32), 0
    while start < len(texts):
        counted, end, chars = [], start, 0
        while end < len(texts) and (end == start or chars + len(texts[end] or "") <= SLICE_CHARS):
            chars += len(texts[end] or "")
            counted.append(np.unique(_grams(texts[end] or ""), return_counts=True))
            end += 1
        codes, at = np.unique(np.concatenate([c for c, _ in counted]), return_inverse=True)
        rows = np.repeat(np.arange(end - start), [len(c) for c, _ in counted])
        numbers = np.sqrt(np.concatenate([n for _, n in counted]))  # so that one word said over and over doesn't outweigh the rest
        for first in range(0, len(codes), SLICE_GRAMS):
            part = (at >= first) & (at < first + SLICE_GRAMS)
            weights = np.zeros((end - start, min(SLICE_GRAMS, len(codes) - first)), np.float32)
            weights[rows[part], at[part] - first] = numbers[part]
            out[start:end] += weights @ _gram_vectors(codes[first : first + SLICE_GRAMS])
        start = end
    lengths = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(lengths > 0, lengths, 1)


def learn_profiles(labelled: DataFrame, per_language: int = 5000) -> dict[str, np.ndarray]:
    """Prototype of each language, from rows with text and lang.

    Learns from about `per_language` different texts of each language at most,
    picked by their hash; copies of a text count once.  Rows without text or lang are passed over; without
    any other the result is empty.  The prototypes go through the driver, so
    lang must have few distinct values, not one for each document.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("texts") < 1_000_000 * per_language
    picked = labelled.join(F.broadcast(sizes), "lang").where(share).select("lang", "text").distinct().repartition(16)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, vectors = np.array(batch["lang"].to_pylist(), object), text_vectors(batch["text"].to_pylist())
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float32()))], names=["lang", "vector"])

    profiles: dict[str, np.ndarray] = {}
    for row in picked.mapInArrow(bundle, "lang string, vector array<float>").collect():
        profiles[row["lang"]] = profiles.get(row["lang"], 0) + np.array(row["vector"], np.float32)
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(profiles.items()) if v.any()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], unknown: str = "und") -> DataFrame:
    """Add lang_pred and score to rows with a column text; nothing but text is looked at.

    score is the cosine with the language's prototype, or 0 where it is
    negative.  A text that is missing or has no letter gets `unknown` and 0,
    as does every text if there are no profiles.  Columns named lang_pred or
    score are replaced; all others stay.
    """
    names, prototypes = list(profiles), np.array(list(profiles.values()), np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = text_vectors(batch["text"].to_pylist())
            near = vectors @ prototypes.T if names else np.zeros((len(vectors), 1))
            known = vectors.any(axis=1) & bool(names)
            best = near.argmax(axis=1)
            langs = [names[b] if k else unknown for b, k in zip(best, known)]
            scores = np.clip(near[np.arange(len(best)), best] * known, 0, 1)
            arrays = [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    added = StructType().add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(predict, StructType([*docs.schema.fields, *added.fields]))


def identify_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.select("doc_id", "text", "lang", F.expr("coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)").alias("held_out"))
    profiles = learn_profiles(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")
