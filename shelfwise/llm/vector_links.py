"""Links between similar vectors, found by NN-descent and counted exactly.

Vectors that fall on the same sides of random planes give first neighbour lists.
Then every vector's neighbours, in both directions, are compared with each other,
and each keeps the best it has met. Pairs that reach the threshold are links. Of all
pairs measured, those that join different groups are kept, however full the lists are.

A list is saturated if all its neighbours are links: more may lie beyond. Such a list
takes further neighbours, twice as many each round, until one is below the threshold.
Each further search starts from new planes and knows the groups found so far. A vector
then has a list of its own for neighbours in other groups, so a dense group, which would
saturate any list, no longer hides what it touches. The search ends when it joins hardly
any more groups and an audit of some vectors against all others finds their links. Links
are then counted by blocked products within each group, so dense groups need no list of
all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import Workspace, arrow_type, consecutive
from shelfwise.llm.links import components

NEIGHBOURS = 6
CELL, BLOCK = 256, 512
ROUNDS = 2
# The share of pairs at the threshold that one search's planes may separate in every forest.
SEPARATED = 0.05
# A search that joins no more than this share of the groups is the last.
JOINED = 0.005
AUDITED, RECALL = 2000, 0.98
# A table that needs more searches than this has links that planes don't find.
SEARCHES = 20


def unit(vectors: list[bytes], kind: str) -> np.ndarray:
    """Vectors of length one in double precision. All have the same number of components."""
    rows = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers don't fit a double
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def by_length(vectors: list[bytes]) -> list[np.ndarray]:
    """Places of the vectors, those with the same number of components together."""
    sizes = np.array([len(vector) for vector in vectors])
    return [np.flatnonzero(sizes == size) for size in np.unique(sizes)]


def packed(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, str]:
    """``id`` and ``vector`` as bytes, null unless all components are finite and one isn't zero."""
    double = "double" in vectors.schema[vector_col].dataType.simpleString()
    kind, dtype = ("<f8", pa.float64()) if double else ("<f4", pa.float32())
    name = vectors.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.column(1).cast(pa.list_(dtype)):
                values = row.values.to_numpy(zero_copy_only=False) if row.is_valid and not row.values.null_count else None
                usable = values is not None and np.isfinite(values).all() and values.any()
                found.append((values + 0).astype(kind).tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["id", "vector"])

    return vectors.select(F.col(id_col).alias("id"), vector_col).mapInArrow(run, f"id {name}, vector binary"), kind


def joining(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all that the matrix ``close`` links, without those between what is joined already."""
    left, a, b = close.any(axis=1), [], []
    for root in np.flatnonzero(left):
        stack = [root] if left[root] else []
        left[root] = False
        while stack:
            x = stack.pop()
            near = np.flatnonzero(close[x] & left)
            left[near] = False
            a += [x] * len(near)
            b += near.tolist()
            stack += near.tolist()
    return np.array(a, np.int64), np.array(b, np.int64)


def best_pairs(blocks: DataFrame, kind: str, most: int, threshold: float) -> DataFrame:
    """Compares the vectors (key, id, group, vector) that share a key.

    Each one's ``most`` best partners in its own group and in others, up to twice as
    many in others if those are all links, and links that join all groups with a pair
    at the threshold.
    """
    ids = arrow_type(blocks.schema["id"].dataType)
    name = blocks.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in consecutive(batches, BLOCK):
            if len(held) < 2:
                continue
            rows = unit([vector for _, _, vector in held], kind)
            cosine = rows @ rows.T
            number: dict[object, int] = {}
            group = np.array([number.setdefault(g, len(number)) for _, g, _ in held])
            same = group[:, None] == group
            k = min(2 * most, len(held) - 1)
            found = [joining((cosine >= threshold) & ~same)]
            np.fill_diagonal(cosine, -2)
            for side, least in ((same, 2), (~same, threshold)):
                masked = np.where(side, cosine, -2)
                best = np.argpartition(-masked, k - 1, axis=1)[:, :k]
                best = np.take_along_axis(best, np.argsort(-np.take_along_axis(masked, best, axis=1), axis=1), axis=1)
                worth = np.take_along_axis(masked, best, axis=1)
                wanted = worth > -2
                wanted[:, most:] &= worth[:, most - 1:-1] >= least
                a, at = np.nonzero(wanted)
                found.append((a, best[a, at]))
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            own = pa.array([x for x, _, _ in held], ids)
            yield pa.RecordBatch.from_arrays(
                [own.take(pa.array(a)), own.take(pa.array(b)), pa.array(cosine[a, b]), pa.array(same[a, b])],
                names=["a", "b", "cosine", "same"])

    return (blocks.select("key", "id", "group", "vector").repartition("key").sortWithinPartitions("key", "id")
            .mapInArrow(run, f"a {name}, b {name}, cosine double, same boolean"))


def nearest(pairs: DataFrame, longest: int, threshold: float) -> DataFrame:
    """Each vector's best neighbours among all pairs (a, b, cosine, same), in its own group and in others.

    A list of neighbours in other groups that are all links goes on to the first below
    the threshold, or to ``longest`` entries.
    """
    pairs = pairs.groupBy("a", "b", "same").agg(F.max("cosine").alias("cosine"))
    order = Window.partitionBy("a", "same").orderBy(F.desc("cosine"), "b")
    listed = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= longest)
    saturated = ~F.col("same") & (F.col("before") >= threshold)
    return (listed.withColumn("before", F.lag("cosine").over(order))
            .where((F.col("rank") <= NEIGHBOURS) | saturated).select("a", "b", "cosine", "same"))


def forests(bits: int, threshold: float) -> int:
    """So many forests of ``bits`` planes that few pairs at the threshold are separated in all of them."""
    together = (1 - acos(max(-1.0, min(1.0, threshold))) / pi) ** bits
    return ceil(log(SEPARATED) / log(1 - together)) if together < 1 - SEPARATED else 1


def search(work: Workspace, vectors: DataFrame, kind: str, seed: int, threshold: float) -> DataFrame:
    """Links (a, b) between the groups of ``vectors`` (id, group, vector, planes), by NN-descent."""
    name = vectors.schema["id"].dataType.simpleString()

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(2).to_pylist()
            for at in by_length(held):
                part, rows = batch.take(pa.array(at)), unit([held[k] for k in at], kind)
                bits = part.column(3)[0].as_py()
                trees = forests(bits, threshold)
                planes = np.random.default_rng(seed).normal(size=(rows.shape[1], trees * bits))
                sides = (rows @ planes > 0).reshape(len(rows), trees, bits)
                for tree in range(trees):
                    cell = sides[:, tree] @ (1 << np.arange(bits)) * trees + tree if bits else np.full(len(rows), tree)
                    yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int64)), *part.columns[:3]],
                                                     names=["cell", "id", "group", "vector"])

    placed = work.save(vectors.select("id", "group", "vector", "planes")
                       .mapInArrow(cells, f"cell long, id {name}, group {name}, vector binary")
                       .withColumn("cell", F.xxhash64("cell", F.length("vector"))))
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    first = placed.join(parts, "cell").withColumn(
        "key", F.xxhash64("cell", F.pmod(F.xxhash64("id", F.lit(seed)), "parts")))
    met = work.save(best_pairs(first, kind, NEIGHBOURS, threshold))
    work.drop(placed)
    link = ~F.col("same") & (F.col("cosine") >= threshold)
    links, lists = met.where(link).select("a", "b"), work.save(nearest(met, 2 * NEIGHBOURS, threshold))
    for turn in range(ROUNDS):
        near = (lists.select(F.col("a").alias("hub"), F.col("b").alias("id"))
                .union(lists.select(F.col("b").alias("hub"), F.col("a").alias("id"))).distinct())
        parts = near.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
        blocks = near.join(parts, "hub").join(vectors, "id").withColumn(
            "key", F.xxhash64("hub", F.pmod(F.xxhash64("id"), "parts")))
        met = work.save(best_pairs(blocks, kind, NEIGHBOURS // 2, threshold))
        links = links.union(met.where(link).select("a", "b"))
        better = work.save(nearest(met.union(lists), NEIGHBOURS << turn + 2, threshold))
        work.drop(lists)
        lists = better
    return links.distinct()


def count_links(groups: DataFrame, kind: str, threshold: float) -> DataFrame:
    """For vectors in groups (component, id, vector, copies): all links of each, by products of blocks."""
    ids = arrow_type(groups.schema["id"].dataType)
    name = groups.schema["id"].dataType.simpleString()
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    placed = groups.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    own = placed.select("component", "part", others, F.lit(True).alias("own"), "id", "copies", "vector")
    met = placed.select("component", F.col("part").alias("other"), others.alias("part"), F.lit(False).alias("own"),
                        "id", "copies", "vector")
    blocks = own.unionByName(met).withColumn("key", F.xxhash64("component", "part", "other"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in consecutive(batches):
            mine, theirs = ([row for row in held if row[0] == side] for side in (True, False))
            if mine and theirs:
                cosine = unit([row[3] for row in mine], kind) @ unit([row[3] for row in theirs], kind).T
                links = (cosine >= threshold) @ np.array([row[2] for row in theirs])
                yield pa.RecordBatch.from_arrays([pa.array([row[1] for row in mine], ids), pa.array(links, pa.int64())],
                                                 names=["id", "links"])

    return (blocks.select("key", "own", "id", "copies", "vector").repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, f"id {name}, links long").groupBy("id").agg((F.sum("links") - 1).alias("n_links")))


def recall(vectors: DataFrame, counted: DataFrame, kind: str, threshold: float) -> float:
    """Share of their links that audited vectors have in ``counted`` (id, n_links, component).

    Every group counts the same, so a large one doesn't hide what small ones lack.
    """
    audited = (vectors.orderBy(F.xxhash64("id", F.lit(7)), "id").limit(AUDITED).join(counted, "id")
               .select("vector", "n_links", "component").collect())
    if not audited:
        return 1.0
    shared = vectors.sparkSession.sparkContext.broadcast([bytes(row.vector) for row in audited])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = {len(shared.value[at[0]]): (at, unit([shared.value[k] for k in at], kind)) for at in by_length(shared.value)}
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                held, copies = batch.column(0).slice(low, BLOCK).to_pylist(), batch.column(1).slice(low, BLOCK).to_numpy()
                for at in by_length(held):
                    if len(held[at[0]]) in sample:
                        own, rows = sample[len(held[at[0]])]
                        total[own] += copies[at] @ (unit([held[k] for k in at], kind) @ rows.T >= threshold)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["k", "n"])

    there = vectors.select("vector", "copies").mapInArrow(run, "k long, n long").groupBy("k").agg(F.sum("n").alias("n"))
    shares: dict[object, list[float]] = {}
    for k, n in there.collect():
        if n > 1:
            shares.setdefault(audited[k].component, []).append(audited[k].n_links / (n - 1))
    return float(np.mean([np.mean(x) for x in shares.values()])) if shares else 1.0


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 threshold: float = 0.95) -> DataFrame:
    """Per vector: links to others with at least this cosine, its component and whether it stands for it.

    One row per input row. Equal vectors are searched once and counted as often as
    they occur. Vectors that are null, zero or not finite throughout have no links,
    and none link with vectors that have another number of components.
    """
    work = Workspace(vectors.sparkSession, "vector-links")
    rows, kind = packed(vectors, id_col, vector_col)
    rows = work.save(rows)
    distinct = work.save(rows.where("vector is not null").groupBy("vector")
                         .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    length = F.length("vector").alias("length")
    # So many planes that a cell holds about CELL of the vectors with the same length.
    planes = F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / CELL))).alias("planes")
    distinct = work.save(distinct.withColumn("length", length)
                         .join(work.save(distinct.groupBy(length).agg(planes)), "length").drop("length"))
    found, joined, share = None, 0, 0.0
    grouped = distinct.withColumn("group", F.col("id"))
    for seed in range(SEARCHES):
        links = search(work, grouped, kind, seed, threshold)
        found = work.save(links if found is None else found.union(links))
        groups = components(work, found)
        size = groups.agg(F.count("*").alias("ids"), F.countDistinct("component").alias("groups")).first()
        more, joined = size.ids - size.groups - joined, size.ids - size.groups
        grouped = work.save(distinct.join(groups, "id", "left").select(
            "id", "vector", "copies", "planes", F.coalesce("component", "id").alias("group")))
        if more > JOINED * size.groups:
            continue
        counted = count_links(distinct.join(groups, "id"), kind, threshold)
        known = work.save(grouped.join(counted, "id", "left").select(
            "id", "vector", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"), F.col("group").alias("component")))
        share = recall(distinct, known.drop("vector"), kind, threshold)
        if share >= RECALL:
            break
    else:
        raise RuntimeError(f"{SEARCHES} searches didn't find all links; share found at the last audit: {share:.3f}")
    known = known.drop("id")
    component = F.coalesce("component", "id")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("id")).alias("kept"))
