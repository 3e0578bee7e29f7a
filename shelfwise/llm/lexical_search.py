"""The best documents for each item of a query set by exact BM25-like scores, found with ball trees.

A document is a sparse vector over the items' terms, an item the sum of its terms,
and a score their inner product. Every task builds ball trees over blocks of its
documents. A ball's centroid and radius bound the score of all documents in it, so
subtrees are visited best first, and those that can't reach an item's list are
skipped. Bounds are widened by more than rounding can take from them. At the leaves
scores are counted exactly, in integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import Workspace, arrow_type, per_document
from shelfwise.llm.words import ALPHANUMERIC, Splitter, utf8

BLOCK_DOCS, LEAF_DOCS = 4096, 64
# The items' terms are broadcast, so their number must be bounded. Larger sets are searched in parts.
ITEMS_BYTES = 2_000_000
# So many lists of one item are merged by one task.
MERGED = 1000


class BallTree:
    """Balls around sparse vectors, given as entries (row, term, value) sorted by row.

    Ball 0 holds all rows. ``order`` tells which row stands at each place, and a
    ball holds the places of its ``span``.
    """

    def __init__(self, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, count: int, n_terms: int):
        rows, terms, values = rows.copy(), terms.copy(), values.copy()
        self.order, self.span, self.children = np.arange(count), [(0, count)], []
        ends, radius, centres = np.searchsorted(rows, np.arange(count + 1)), [], []
        for low, high in self.span:  # grows on the way
            part = slice(ends[low], ends[high])
            row, term, value, n = rows[part] - low, terms[part], values[part].astype(np.float64), high - low
            centre = np.bincount(term, value, n_terms) / n
            squares, size = np.bincount(row, value * value, n), centre @ centre
            apart = squares - 2 * np.bincount(row, value * centre[term], n) + size
            lost = 1e-9 * (squares.max() + size)  # more than rounding takes from these differences
            radius.append(math.sqrt(max(apart.max(), 0) + lost))
            most = np.zeros(n_terms)
            np.maximum.at(most, term, value)
            at = np.flatnonzero(most)
            centres.append((at, centre[at], most[at] - centre[at]))
            if n <= LEAF_DOCS or apart.max() <= lost:
                self.children.append(())
                continue
            # Rows are split halfway between the one furthest from the centre and the one furthest from that.
            a = int(apart.argmax())
            pole = np.bincount(term[row == a], value[row == a], n_terms)
            b = int((squares - 2 * np.bincount(row, value * pole[term], n)).argmax())
            pole -= np.bincount(term[row == b], value[row == b], n_terms)
            order = np.argsort(np.bincount(row, value * pole[term], n), kind="stable")
            place = np.argsort(order)[row]
            moved = np.argsort(place, kind="stable")
            rows[part], terms[part], values[part] = place[moved] + low, term[moved], values[part][moved]
            self.order[low:high] = self.order[low:high][order]
            ends[low:high] = part.start + np.searchsorted(place[moved], np.arange(n))
            self.children.append((len(self.span), len(self.span) + 1))
            self.span += [(low, low + n // 2), (low + n // 2, high)]
        self.radius, self.count = np.array(radius), count
        ball = np.repeat(np.arange(len(centres)), [len(at) for at, _, _ in centres])
        term, value, beyond = map(np.concatenate, zip(*centres, strict=True))
        by_term = np.argsort(term, kind="stable")
        self.centres = ball[by_term], term[by_term], value[by_term], beyond[by_term]
        by_term = np.lexsort((rows, terms))
        self.keys, self.rows, self.values = (terms * count + rows)[by_term], rows[by_term], values[by_term]

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """Per ball, no less than the score of any of its rows for a query with these terms.

        A row lies no further from the centre than the ball's radius, nor than its
        radius along each of the terms.
        """
        ball, term, value, beyond = self.centres
        at = spread(np.searchsorted(term, query), np.searchsorted(term, query, "right"))
        middle, along = (np.bincount(ball[at], x[at], len(self.radius)) for x in (value, beyond))
        return (middle + np.minimum(along, math.sqrt(len(query)) * self.radius)) * (1 + 1e-9) + 1

    def scores(self, query: np.ndarray, low: int, high: int) -> np.ndarray:
        """Exact scores of the rows at these places. Sums stay below 2 ** 53, so doubles hold them."""
        at = spread(np.searchsorted(self.keys, query * self.count + low), np.searchsorted(self.keys, query * self.count + high))
        return np.bincount(self.rows[at] - low, self.values[at], high - low).astype(np.int64)

    def search(self, query: np.ndarray, best: list[tuple], most: int, ids: list) -> None:
        """Adds to ``best`` (score below zero, id known, id), in order, the rows that belong to its first ``most``."""
        bounds = self.bounds(query)
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, ball = heapq.heappop(waiting)
            least = -best[-1][0] if len(best) == most else 1
            if -bound < least:
                return
            for child in self.children[ball]:
                if bounds[child] >= least:
                    heapq.heappush(waiting, (-bounds[child], child))
            if not self.children[ball]:
                low, high = self.span[ball]
                scores = self.scores(query, low, high)
                good = np.flatnonzero(scores >= least)
                if len(good):
                    found = [(-s, ids[k] is not None, ids[k])
                             for s, k in zip(scores[good].tolist(), self.order[low + good].tolist(), strict=True)]
                    best[:] = sorted(best + found)[:most]


def spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from each start to its end."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def count_terms(docs: DataFrame, known: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Per document the number of its terms ``n``, and which of the ``known`` ones it has, how often."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def start():
        split, known = Splitter(ALPHANUMERIC), shared.value

        def count(texts: pa.Array) -> dict[str, object]:
            words, text, _, _ = split(*utf8(texts))
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            there = known[at] == words
            pairs, times = np.unique(text[there] * len(known) + at[there], return_counts=True)
            row, term = np.divmod(pairs, len(known))
            ends = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
            return {"n": np.bincount(text, minlength=len(texts)),
                    "terms": pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                    "times": pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))}
        return count

    return per_document(docs, "n long, terms array<int>, times array<int>", start, id_col, text_col)


def best_in_tasks(counted: DataFrame, items: list[tuple[object, np.ndarray]], item_kind: object, weights: np.ndarray,
                  n_docs: int, n_terms: int, most: int) -> DataFrame:
    """Every task's ``most`` best documents for each item, with the group of tasks (``part``) it belongs to."""
    id_kind = counted.schema["id"].dataType
    kinds = [arrow_type(item_kind), arrow_type(id_kind)]
    shared = counted.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        items, weights = shared.value
        best: list[list[tuple]] = [[] for _ in items]
        for batch in batches:
            for first in range(0, len(batch), BLOCK_DOCS):
                block = batch.slice(first, BLOCK_DOCS)
                terms, times = (block.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
                rows = np.repeat(np.arange(len(block)), block.column(2).value_lengths().to_numpy())
                length = 50 + 50 * block.column(1).to_numpy() * n_docs // n_terms
                values = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[rows]))
                tree, ids = BallTree(rows, terms, values, len(block), len(weights)), block.column(0).to_pylist()
                for (_, query), found in zip(items, best, strict=True):
                    tree.search(query, found, most, ids)
        part = TaskContext.get().partitionId() // MERGED
        for (item, _), found in zip(items, best, strict=True):
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(found), pa.int32()), pa.array([item] * len(found), kinds[0]),
                 pa.array([x[2] for x in found], kinds[1]), pa.array([-x[0] for x in found], pa.int64())],
                names=["part", "item", "id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(
        run, f"part int, item {item_kind.simpleString()}, id {id_kind.simpleString()}, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``most`` highest-scoring documents of each item: item, ``rank`` from 1, document, ``score``.

    Terms are runs of letters and digits, A-Z in lower case; every character beyond
    ASCII counts as a letter. A term weighs the more the fewer documents have it, and
    its repeats count less and less, the longer the document the less. Only scores
    above 0 are listed. Equal scores are ranked by document id, null first.

    Null and empty texts have no terms and count as no documents. Items with the same
    id, null among them, are one item with the terms of all its texts. Repeated rows of
    ``docs`` are documents of their own.
    """
    session = docs.sparkSession
    texts = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text")).dropna(subset="text")
    parts = math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEMS_BYTES)
    item_kind, id_kind = items.schema[item_col].dataType, docs.schema[id_col].dataType
    work, split, found = Workspace(session, "lexical-search"), Splitter(ALPHANUMERIC), None
    for part in range(parts):
        own = texts.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toArrow()
        words, row, _, _ = split(*utf8(own["text"].combine_chunks()))
        known, number = np.unique(words, return_inverse=True)
        if not len(known):
            continue
        terms: dict[object, set[int]] = {}
        names = own["item"].to_pylist()
        for k, term in zip(row.tolist(), number.tolist(), strict=True):
            terms.setdefault(names[k], set()).add(term)
        counted = work.save(count_terms(docs, known, id_col, text_col).toDF("id", "n", "terms", "times"))
        size = counted.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
        holding = np.zeros(len(known), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * size.docs + 2) / (2 * n + 1))) for n in holding.tolist()])
        best = best_in_tasks(counted, [(item, np.array(sorted(has))) for item, has in terms.items()], item_kind, weights,
                             size.docs, size.terms or 1, most)
        found = best if found is None else found.union(best)
    if found is None:
        found = session.createDataFrame([], f"part int, item {item_kind.simpleString()}, id {id_kind.simpleString()}, score long")
    for keys in (["item", "part"], ["item"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
        found = found.withColumn("rank", rank).where(F.col("rank") <= most)
    return found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
