"""Text quality by the vote of labelled neighbours in a latent semantic space.

A text becomes the shares of its character-shape trigrams (lower case, upper
case, digit, blank or the symbol itself) and of its repeated words, weighted by
how rare each term is among the labelled texts. The leading singular directions
of the labelled texts give every text a short dense vector. Each text is compared
with all labelled vectors by cosine, and the most similar ones vote on its label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.frames import keep_documents, per_document
from shelfwise.llm.words import BLANK_SEPARATED, Splitter, mix, utf8

TERMS = 2048
# The last terms are kept for words: repeated at once, repeated anywhere, and the text's length class.
WORD_TERMS = 16
REPEATED_NEXT, REPEATED, LENGTH = 0.3, 0.1, 0.01


def shape_table() -> np.ndarray:
    """Byte to shape class; the second bytes of accented Latin letters tell their case."""
    shapes = np.arange(256, dtype=np.uint64)
    shapes[ord("a"):ord("z") + 1] = shapes[0xA0:] = 1
    shapes[ord("A"):ord("Z") + 1] = shapes[0x80:0xA0] = 2
    shapes[ord("0"):ord("9") + 1] = 3
    return shapes


class TermCounter:
    """Weights of a batch of texts over the hashed terms, one row per text."""

    def __init__(self) -> None:
        self.split, self.shapes = Splitter(BLANK_SEPARATED), shape_table()

    def __call__(self, texts: pa.Array) -> np.ndarray:
        data, offsets = utf8(texts)
        n, first = len(texts), TERMS - WORD_TERMS
        shape, row = self.shapes[data], np.repeat(np.arange(n), np.diff(offsets))
        whole = row[2:] == row[:-2]
        trigrams = ((shape[:-2] << np.uint64(16)) + (shape[1:-1] << np.uint64(8)) + shape[2:])[whole]
        cells = row[2:][whole] * TERMS + (mix(trigrams) % np.uint64(first)).astype(np.int64)
        found = np.bincount(cells, minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)
        found /= np.maximum(found.sum(axis=1), 1)[:, None]
        words, text, _, _ = self.split(data, offsets)
        count = np.bincount(text, minlength=n)
        for term, weight, order in ((0, REPEATED_NEXT, slice(None)), (1, REPEATED, np.lexsort((words, text)))):
            w, t = words[order], text[order]
            share = np.bincount(t[1:][(w[1:] == w[:-1]) & (t[1:] == t[:-1])], minlength=n) / np.maximum(count, 1)
            found[:, first + term] = weight * share ** (term + 1)
        length = np.minimum(np.log2(count + 1), WORD_TERMS - 3).astype(np.int64)
        found[np.arange(n), first + 2 + length] = LENGTH
        return np.sqrt(found)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Neighbours:
    """Labelled latent vectors and the projection that puts a text beside them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", sample: int = 4000, dims: int = 32) -> Neighbours:
    """Learns from at most ``sample`` labelled documents, the first by a hash of their id.

    The bound keeps the fit and the broadcast vectors small at any corpus size.
    Rows without a label are ignored; of several labels of one document the lowest holds.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
             .dropna().groupBy("id").agg(F.min("label").alias("label")))
    present = docs.select(F.col(id_col).alias("id"))
    chosen = known.join(present, "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(sample)
    taken = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), "id").select(F.struct("id", "label").alias("id"), "text"))

    def start():
        count = TermCounter()
        return lambda texts: {"terms": [row.tobytes() for row in count(texts)]}

    rows = per_document(taken, "terms binary", start, "id").select("id.id", "id.label", "terms").toArrow()
    rows = rows.sort_by("id")
    terms = np.frombuffer(b"".join(rows["terms"].to_pylist()), np.float32).reshape(-1, TERMS)
    if not len(terms):
        return Neighbours(np.zeros((TERMS, dims), np.float32), np.zeros((0, dims), np.float32), np.zeros(0))
    rarity = np.maximum(0.3 - np.log((terms > 0).mean(axis=0) + 1e-3), 0.3).astype(np.float32)
    weighted = unit(terms * rarity)
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    projection = (rarity[:, None] * directions[:, -dims:]).astype(np.float32)
    return Neighbours(projection, unit(terms @ projection), rows["label"].to_numpy())


def scorer(docs: DataFrame, model: Neighbours, neighbours: int):
    """What scores texts in a task: a function that starts one, with the model broadcast."""
    shared = docs.sparkSession.sparkContext.broadcast((model.projection, model.vectors, model.labels))

    def start():
        count, (projection, vectors, labels) = TermCounter(), shared.value
        near = min(neighbours, len(labels))

        def score(texts: pa.Array) -> np.ndarray:
            if not near:
                return np.full(len(texts), 0.5)
            cosine = unit(count(texts) @ projection) @ vectors.T
            best = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
            weight = np.clip(np.take_along_axis(cosine, best, axis=1), 1e-3, 1).astype(np.float64) ** 8
            return (weight * labels[best]).sum(axis=1) / weight.sum(axis=1)
        return score
    return start


def score_quality(docs: DataFrame, model: Neighbours, id_col: str = "doc_id", text_col: str = "text",
                  neighbours: int = 7) -> DataFrame:
    """``score`` of every document: its most similar labelled texts' mean label, weighted by similarity.

    One row per input row. A null text counts as empty; without any labelled
    text every score is 0.5.
    """
    begin = scorer(docs, model, neighbours)

    def start():
        score = begin()
        return lambda texts: {"score": score(texts)}

    return per_document(docs, "score double", start, id_col, text_col)


def keep_good(docs: DataFrame, model: Neighbours, least: float, text_col: str = "text",
              neighbours: int = 7) -> DataFrame:
    """The documents, with all their columns, that score at least ``least``."""
    begin = scorer(docs, model, neighbours)

    def start():
        score = begin()
        return lambda texts: score(texts) >= least

    return keep_documents(docs, start, text_col)
