"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A sketch keeps, for each of several hash functions, the few smallest of the
text's five-word shingles in the order in which each first occurs. A text with
repeats has a second sketch, in which they are told apart by their occurrence, so that
copies meet however often they repeat a line. Two texts share such an entry only
if they share these shingles in the same order, so sketches follow edit
similarity rather than mere overlap.

Texts that share an entry are compared: an alignment of their distinct shingles,
in the order in which each first occurs, must match at least ``similarity`` of all
shingles of both within a band. A line that a text repeats thus counts once.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.frames import Workspace, arrow_type, consecutive, per_document
from shelfwise.llm.links import components
from shelfwise.llm.words import ALPHANUMERIC, Splitter, mix, utf8

SHINGLE_WORDS = 5
# Two texts at the similarity of 0.8 share about half of their entries, so that one of 20 is missed by chance only.
ENTRIES = 20
ENTRY_SHINGLES = 3
# Texts compared in one go. Larger groups are split, see near_duplicates().
BLOCK_TEXTS = 256
BLOCK_WORDS = 1_000_000
BROADCAST_IDS = 1_000_000

ODD = np.random.default_rng(5).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of a text's five-word runs in order. A shorter text is one run."""
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1 if len(words) else 0
    return mix(sum((words[k:k + n].astype(np.uint64) * ODD[k] for k in range(size)), np.zeros(n, np.uint64)))


def by_occurrence(runs: np.ndarray) -> np.ndarray:
    """The same runs, the n-th repeat of a run told from its first occurrence, which stays as it is."""
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    if new.all():
        return runs
    place = np.arange(len(runs))
    occurrence = np.empty(len(runs), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.where(occurrence > 0, mix(runs + occurrence * ODD[9]), runs)


def distinct(runs: np.ndarray) -> np.ndarray:
    """The runs in the order in which each first occurs."""
    return runs[np.sort(np.unique(runs, return_index=True)[1])]


def sketch(runs: np.ndarray) -> np.ndarray:
    """The sketch's entries: per hash function one number for its smallest shingles in text order."""
    size, found = min(ENTRY_SHINGLES, len(runs)), []
    rows = max(1, min(ENTRIES, 2_000_000 // len(runs)))
    for low in range(0, ENTRIES, rows):
        ranks = ((runs[None, :] ^ ODD[16 + low:16 + low + rows, None]) * ODD[10] >> np.uint64(32)).astype(np.uint32)
        if size < len(runs):
            least = np.sort(np.argpartition(ranks, size - 1, axis=1)[:, :size], axis=1)
        else:
            least = np.broadcast_to(np.arange(size), ranks.shape)
        found.append((runs[least] * ODD[:size]).sum(axis=1, dtype=np.uint64))
    return mix(np.concatenate(found)[:ENTRIES] ^ ODD[40:40 + ENTRIES]).view(np.int64)


def entries_of(words: np.ndarray) -> np.ndarray:
    """The entries of a text's distinct shingles and, if some repeat, those of all its shingles."""
    runs = shingles(words)
    once = distinct(runs)
    return sketch(once) if len(once) == len(runs) else np.union1d(sketch(once), sketch(by_occurrence(runs)))


def aligned_share(a: np.ndarray, b: np.ndarray, similarity: float) -> float:
    """Shingles matched in order, as a share of all shingles of both texts.

    Matches further from the diagonal than an alignment of the wanted similarity
    can reach are left out, which changes no result at or above it.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - similarity) / (1 + similarity) * (len(a) + len(b)) + 1
    i, j = i[near := np.abs(i - j) <= band], j[near]
    j = j[np.argsort(i)]
    if (np.diff(j) > 0).all():
        matched = len(j)
    else:
        tails: list[int] = []  # the smallest end of an increasing run of each length
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at:at + 1] = [x]
        matched = len(tails)
    return matched / (len(a) + len(b) - matched)


def linked(texts: list[np.ndarray], guests: int, similarity: float) -> list[tuple[int, int]]:
    """Links that join all similar texts among these, without those that join what is joined already.

    With ``guests``, the first so many texts are compared with the others only.
    Overlap is counted for all pairs by a matrix product over shared shingles; it
    bounds the aligned share from above, so only pairs that reach it are aligned.
    """
    n = len(texts)
    size = np.array([len(t) for t in texts], np.float32)
    if n == 2:
        overlap = np.full((2, 2), size.min())
    else:
        _, column, count = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(n), size.astype(np.int64))
        shared = count > 1
        number = np.cumsum(shared) - 1
        row, column = row[shared[column]], number[column[shared[column]]]
        order = np.argsort(column)
        row, column, overlap = row[order], column[order], np.zeros((n, n), np.float32)
        for low in range(0, int(shared.sum()), 8192):
            a, b = np.searchsorted(column, (low, low + 8192))
            holds = np.zeros((n, 8192), np.float32)
            holds[row[a:b], column[a:b] - low] = 1
            overlap += holds @ holds.T
    share = overlap / np.maximum(size[:, None] + size[None, :] - overlap, 1)
    share[np.tril_indices(n)] = 0
    if guests:
        share[:guests, :guests] = share[guests:, guests:] = 0
    i, j = np.nonzero(share >= similarity - 1e-6)
    order = np.argsort(-share[i, j], kind="stable")
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    found = []
    for x, y in zip(i[order].tolist(), j[order].tolist(), strict=True):
        a, b = root(x), root(y)
        if a != b and aligned_share(texts[x], texts[y], similarity) >= similarity:
            parent[b] = a
            found.append((x, y))
    return found


def compare(members: DataFrame, similarity: float) -> DataFrame:
    """Links within the groups of ``members`` (block, guest, id, words), each block in one task."""
    kind = arrow_type(members.schema["id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for held in consecutive(batches):
            guests = sum(guest for guest, _, _ in held)
            if len(held) < 2 or guests == len(held):
                continue
            texts = [distinct(shingles(np.frombuffer(words, np.uint32))) for _, _, words in held]
            for x, y in linked(texts, guests, similarity):
                a.append(held[x][1])
                b.append(held[y][1])
        yield pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], names=["a", "b"])

    name = members.schema["id"].dataType.simpleString()
    return (members.select("block", "guest", "id", "words").repartition("block")
            .sortWithinPartitions("block", F.desc("guest"), "id").mapInArrow(run, f"a {name}, b {name}"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = 0.8) -> DataFrame:
    """One row per document: its id, ``group_id`` (the smallest id among its near copies) and ``kept``.

    ``kept`` is true for the document that represents its group. Words are runs of
    letters and digits, whatever their case. Texts with the same words are copies.
    Texts without words are copies only if equal; null and empty texts have none.
    Rows with the same id count as one document in the result of a later join on the id.

    Copies meet once, by a digest. Different texts that share a sketch entry form
    a group around one of them. A group too large for one task is split into
    blocks. Whatever its own block has not joined to the group's largest part is
    then compared with every other block, so no similar pair is missed.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def start():
        split = Splitter(ALPHANUMERIC)

        def sketches(texts: pa.Array) -> dict[str, object]:
            data, offsets = utf8(texts)
            words, text, _, _ = split(data, offsets)
            ends = np.searchsorted(text, np.arange(len(texts) + 1))
            digests, entries = [], []
            for k in range(len(texts)):
                own, raw = words[ends[k]:ends[k + 1]], data[offsets[k]:offsets[k + 1]]
                digests.append(hashlib.blake2b((own if len(own) else raw).tobytes(), digest_size=16,
                                               person=b"words" if len(own) else b"bytes").digest()
                               if len(raw) else None)
                entries.append(entries_of(own.astype(np.uint32)) if len(own) else [])
            return {"digest": digests, "n_words": np.diff(ends), "entries": entries}
        return sketches

    sketched = work.save(per_document(docs, "digest binary, n_words long, entries array<long>", start, "id"))
    texts = work.save(sketched.where("digest is not null").groupBy("digest")
                      .agg(F.min("id").alias("id"), F.first("n_words").alias("n_words"),
                           F.first("entries").alias("entries")))
    entries = texts.select("id", "n_words", F.explode("entries").alias("entry"))
    centres = work.save(entries.groupBy("entry")
                        .agg(F.min(F.struct(F.xxhash64("id").alias("h"), "id"))["id"].alias("centre"),
                             F.count("*").alias("n")).where("n > 1").select("entry", "centre"))
    members = work.save(entries.join(centres, "entry").select("centre", "id", "n_words").distinct())
    pieces = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_words") / BLOCK_WORDS))
    blocks = work.save(members.groupBy("centre").agg(pieces.alias("blocks")))
    wanted = work.save(members.select("id").distinct())
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)

    def word_start():
        split = Splitter(ALPHANUMERIC)

        def words(texts: pa.Array) -> dict[str, object]:
            found, text, _, _ = split(*utf8(texts))
            ends = np.searchsorted(text, np.arange(len(texts) + 1))
            return {"words": [found[a:b].astype(np.uint32).tobytes() for a, b in zip(ends, ends[1:], strict=False)]}
        return words

    words = work.save(per_document(docs.join(wanted, "id", "left_semi"), "words binary", word_start, "id"))
    placed = work.save(members.join(blocks, "centre").select(
        "centre", "id", "n_words", "blocks", F.pmod(F.xxhash64("id"), "blocks").alias("own")))
    first = placed.select(F.xxhash64("centre", "own").alias("block"), F.lit(False).alias("guest"), "id")
    links = work.save(compare(first.join(words, "id"), similarity))
    found = components(work, links)

    split = placed.where("blocks > 1")
    if not split.isEmpty():
        part = split.join(found, "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")
        parts = part.groupBy("centre", "part").agg(F.count("*").alias("n"))
        largest = parts.groupBy("centre").agg(F.max(F.struct("n", "part"))["part"].alias("largest"))
        apart = work.save(part.join(largest, "centre").where("part <> largest"))
        chunks = work.save(apart.groupBy("centre").agg(pieces.alias("chunks")))
        apart = apart.join(chunks, "centre").withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(1)), "chunks"))
        guests = (apart.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                  .where("other <> own")
                  .select(F.xxhash64("centre", "other", "chunk").alias("block"), F.lit(True).alias("guest"), "id"))
        hosts = (split.join(chunks, "centre")
                 .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
                 .select(F.xxhash64("centre", "own", "chunk").alias("block"), F.lit(False).alias("guest"), "id"))
        more = compare(guests.union(hosts).join(words, "id"), similarity)
        found = components(work, links.union(more))

    groups = texts.select("digest", "id").join(found, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("group"))
    result = sketched.select("id", "digest").join(work.save(groups), "digest", "left")
    group = F.coalesce("group", "id")
    return result.select(F.col("id").alias(id_col), group.alias("group_id"), (group == F.col("id")).alias("kept"))
