"""Toxicity of texts by multiple-instance learning, with the sentences that cause it.

Labels mark whole documents, but a few sentences make one toxic.  Each sentence
gets a probability from the words that it holds (logistic regression); a
document is toxic if at least one of its sentences is, or by chance: noisy-or
over the sentences and a leak.  Fitting this to the documents' labels teaches
the sentence scores, which then point at the offending sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.links import settled

_SENTENCE, _WORD = re.compile(r"[^.!?\n。！？]+"), re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of known words, the bias of a sentence that holds any, and the chance of a toxic label without a toxic sentence."""

    words: dict[str, float]
    bias: float
    leak: float

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and probability of every sentence with a known word."""
        found = []
        for sentence in _SENTENCE.finditer(text):
            known = self.words.keys() & _WORD.findall(sentence.group().lower())
            if known:
                weight = self.bias + sum(self.words[w] for w in sorted(known))
                found.append((*sentence.span(), 1 / (1 + float(np.exp(-weight)))))
        return found


def _fit(docs: np.ndarray, sentences: np.ndarray, words: np.ndarray, toxic: np.ndarray, weights: np.ndarray, size: int, steps: int = 600, penalty: float = 1e-5):
    """Word weights, bias and leak of least logistic loss, by Adam.

    docs names the document of each sentence; sentences and words list which
    sentence holds which word; toxic and weights are per document.
    """
    state = np.concatenate([np.zeros(size), [-3.0, -3.0]])
    mean, square, share = np.zeros_like(state), np.zeros_like(state), weights / weights.sum()
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(state[size] + np.bincount(sentences, state[words], len(docs)))))
        leak = 1 / (1 + np.exp(-state[size + 1]))
        clean = np.exp(np.log1p(-leak) + np.bincount(docs, np.log(np.maximum(1 - p, 1e-12)), len(toxic)))
        pull = share * np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1.0)  # slope of the loss by the log of `clean`, negated
        by_sentence = pull[docs] * p
        slope = np.concatenate([np.bincount(words, by_sentence[sentences], size) + penalty * state[:size], [by_sentence.sum(), pull.sum() * leak]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state = state - 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return state[:size], state[size], 1 / (1 + np.exp(-state[size + 1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 20_000, vocabulary: int = 20_000) -> ToxicityModel:
    """Fit the model to docs (doc_id, text) and labels (doc_id, toxic: 1, or 0 for clean ones).

    Learns from about `per_label` documents of each label at most, picked by a
    hash of doc_id, each standing for its share of its label's; copies among
    them count once.  Words take part if they occur in five of these texts
    and are tied to the label beyond chance; at most `vocabulary`, the most
    telling ones.  Rows without doc_id or text or with another label are passed
    over.  Without any row left, every text scores 0; with one label only, all
    texts score alike.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    shares = {r["toxic"]: min(1.0, per_label / r["count"]) for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, shares.get(1, 1.0)).otherwise(shares.get(0, 1.0))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    # bounded by per_label, so texts stay where they are until they are picked
    sample = settled(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id").select("text", "toxic").distinct())
    texts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(texts) < 2:
        return ToxicityModel({}, 0.0, float(sum(texts)))

    def known_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(set(_WORD.findall(t.lower()))) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(words, pa.list_(pa.string()))], names=["toxic", "words"])

    counts = sample.mapInArrow(known_words, "toxic int, words array<string>").select("toxic", F.explode("words").alias("word"))
    counts = counts.groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits")).where("n >= 5")
    expected = texts[1] / (texts[0] + texts[1])
    tied = F.abs(F.col("hits") - F.col("n") * expected) / F.sqrt(F.col("n") * expected * (1 - expected))
    words = [r["word"] for r in counts.withColumn("tied", tied).where("tied > 3.3").orderBy(F.desc("tied"), "word").limit(vocabulary).collect()]
    number = {word: k for k, word in enumerate(words)}

    def sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                parts = ({number[w] for w in _WORD.findall(s.lower()) if w in number} for s in _SENTENCE.findall(text))
                found.append([sorted(p) for p in parts if p])
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.list_(pa.int32())))], names=["toxic", "sentences"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(t, s) for batch in batches for t, s in zip(batch["toxic"].to_pylist(), batch["sentences"].to_pylist())]
        toxic = np.array([t == 1 for t, _ in rows])
        docs = np.repeat(np.arange(len(rows)), [len(s) for _, s in rows])
        parts = [p for _, s in rows for p in s]
        holds = np.repeat(np.arange(len(parts)), [len(p) for p in parts]).astype(np.int64)
        weights = np.where(toxic, 1 / shares[1], 1 / shares[0])
        learned, bias, leak = _fit(docs, holds, np.array([w for p in parts for w in p], np.int64), toxic, weights, len(number))
        yield pa.RecordBatch.from_arrays([pa.array([learned.tolist()]), pa.array([float(bias)]), pa.array([float(leak)])], names=["weights", "bias", "leak"])

    # the sample is bounded, so one task can hold it; sorted, so that a repeated run learns the same
    features = sample.mapInArrow(sentences, "toxic int, sentences array<array<int>>").repartition(1).sortWithinPartitions("toxic", "sentences")
    learned = features.mapInArrow(fit, "weights array<double>, bias double, leak double").first()
    return ToxicityModel(dict(zip(words, learned["weights"])), learned["bias"], learned["leak"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, offending: float = 0.5) -> DataFrame:
    """Add score and offending to rows with a column text; nothing but text is looked at.

    score is the chance that the text is labelled toxic.  offending lists
    (start, end, score) of the sentences with a probability of `offending` or
    more, in code points, the end exclusive.  A missing, empty or blank text
    gets the score of one without known words and no sentences.  Columns named
    score or offending are replaced, all others stay; repeated rows score alike.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [], []
            for text in batch["text"].to_pylist():
                found = model.sentences(text or "")
                clean = 1 - model.leak
                for _, _, p in found:
                    clean *= 1 - p
                scores.append(1 - clean)
                spans.append([{"start": a, "end": b, "score": p} for a, b, p in found if p >= offending])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(spans, kind)], names=[*batch.schema.names, "score", "offending"])

    docs = docs.drop("score", "offending")
    added = StructType.fromDDL("score double, offending array<struct<start:bigint,end:bigint,score:double>>")
    return docs.mapInArrow(score, StructType([*docs.schema.fields, *added.fields]))


def flag_toxic_documents(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    held_out = F.expr("coalesce(crc32(cast(doc_id as string)) % 3 = 1, false)").alias("held_out")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", held_out, "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = learn_toxicity(docs.where("not held_out"), labels)
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", F.expr("int(score >= 0.7)").alias("predicted"), "offending")
