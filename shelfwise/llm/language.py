"""The languages of a text and their shares, by a mixture of trigram models.

Every language has a probability for each hashed trigram of letters. A text is
taken as a mixture of languages. Expectation-maximisation finds the shares that
make its trigrams most likely. Then languages are dropped as long as the
likelihood, less a penalty for each language, doesn't fall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.frames import per_document
from shelfwise.llm.words import mix, slices, utf8

BUCKETS = 1 << 14
STEPS, STEPS_LESS = 12, 5
# Neighbouring trigrams share letters, so a text holds about a third as much evidence as trigrams.
OVERLAP = 3
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """Byte to code: letters in lower case, everything else 0. Accented letters keep their bytes."""
    table = np.arange(256, dtype=np.uint64)
    table[ord("A"):ord("Z") + 1] += 32
    table[[b for b in range(128) if not chr(b).isalpha()]] = 0
    return table


def trigram_counts(texts: pa.Array, letters: np.ndarray) -> np.ndarray:
    """How often each text holds each hashed trigram; a gap between words counts as one letter."""
    data, offsets = utf8(pc.utf8_lower(texts))
    code, row = letters[data], np.repeat(np.arange(len(texts)), np.diff(offsets))
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] > 0) | (code[:-1] > 0) | (row[1:] != row[:-1])
    code, row = code[keep], row[keep]
    whole = row[2:] == row[:-2]
    runs = ((code[:-2] << np.uint64(16)) + (code[1:-1] << np.uint64(8)) + code[2:])[whole]
    cells = row[2:][whole] * BUCKETS + (mix(runs) % np.uint64(BUCKETS)).astype(np.int64)
    return np.bincount(cells, minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS)


@dataclass
class Languages:
    """Trigram probabilities, one row per language."""

    names: list[str]
    chances: np.ndarray


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> Languages:
    """Counts the trigrams of all texts with a language. Rows without either are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, total = letter_table(), {}
        for batch in batches:
            for low, high in slices(batch.column(1)):
                part = batch.slice(low, high - low)
                counts, langs = trigram_counts(part.column(1), letters), np.array(part.column(0).to_pylist())
                for lang in np.unique(langs).tolist():
                    total[lang] = total.get(lang, 0) + counts[langs == lang].sum(axis=0)
        for lang, counts in total.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(counts[at], pa.int64())],
                names=["lang", "bucket", "n"])

    texts = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    found = (texts.mapInArrow(run, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(found["lang"].to_pylist()))
    counts = np.full((len(names), BUCKETS), 0.5)
    place = {name: k for k, name in enumerate(names)}
    np.add.at(counts, ([place[x] for x in found["lang"].to_pylist()], found["bucket"].to_numpy()), found["n"].to_numpy())
    return Languages(names, counts / counts.sum(axis=1, keepdims=True))


def mixtures(counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The languages' shares of each text (a row of ``counts``), zero for those not chosen."""
    texts, buckets = np.nonzero(counts)
    n, weight = len(counts), counts[texts, buckets].astype(np.float64)
    likely = np.ascontiguousarray(chances[:, buckets].T)
    size = np.maximum(np.bincount(texts, weight, n), 1)
    first = np.flatnonzero(np.r_[True, texts[1:] != texts[:-1]]) if len(texts) else np.zeros(0, np.int64)
    has = texts[first]

    def fitted(shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        shares = shares.copy()
        for _ in range(steps):
            parts = likely * shares[texts]
            parts *= (weight / np.maximum(parts.sum(axis=1), 1e-300))[:, None]
            shares[has] = np.add.reduceat(parts, first) / size[has, None]
        chance = np.log(np.maximum((likely * shares[texts]).sum(axis=1), 1e-300))
        return shares, np.bincount(texts, weight * chance, n) / OVERLAP

    if not len(texts):
        return np.full((n, len(chances)), 1 / len(chances))
    shares, fit = fitted(np.full((n, len(chances)), 1 / len(chances)), STEPS)
    # A text too short for a trigram keeps equal shares, whatever texts are beside it.
    penalty, open_ = 0.5 * np.log(1 + size / OVERLAP), np.isin(np.arange(n), has)
    for _ in range(len(chances) - 1):
        fewer = shares.copy()
        fewer[np.arange(n), np.where(shares > 0, shares, np.inf).argmin(axis=1)] = 0
        left = fewer.sum(axis=1)
        open_ &= left > 0
        fewer[open_] /= left[open_, None]
        fewer[~open_] = shares[~open_]
        fewer, less = fitted(fewer, STEPS_LESS)
        open_ &= less + penalty >= fit
        shares[open_], fit[open_] = fewer[open_], less[open_]
        if not open_.any():
            break
    return shares


def predict_languages(docs: DataFrame, model: Languages, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its main language ``lang``, that language's share as ``score``, and all ``languages``.

    One row per input row. A text without letters, or null, is ``und`` with score
    0, and so is every text if no language was learned. Of equal shares the
    alphabetically first language wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.names, model.chances))

    def start():
        (names, chances), letters = shared.value, letter_table()
        texts_at_once = max(1, 2_000_000 // (BUCKETS * max(1, len(names) // 4)))

        def run(texts: pa.Array) -> dict[str, object]:
            lang, score, languages = [], [], []
            letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
            for low in range(0, len(texts), texts_at_once):
                part = texts.slice(low, texts_at_once)
                shares = mixtures(trigram_counts(part, letters), chances) if names else np.zeros((len(part), 0))
                for k, row in enumerate(shares):
                    known = bool(names) and letter[low + k]
                    best = int(row.argmax()) if known else 0
                    lang.append(names[best] if known else UNKNOWN)
                    score.append(min(1.0, float(row[best])) if known else 0.0)
                    languages.append([{"lang": names[x], "share": float(row[x])}
                                      for x in np.argsort(-row, kind="stable") if row[x] > 0] if known else [])
            return {"lang": lang, "score": score, "languages": languages}
        return run

    return per_document(docs, "lang string, score double, languages array<struct<lang: string, share: double>>",
                        start, id_col, text_col)
