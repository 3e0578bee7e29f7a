"""Passages that occur earlier in the corpus, found by sorting suffixes, and the texts without them.

A passage repeats if 100 bytes of it start earlier somewhere. Sorting every suffix of
a corpus would move it many times over, so seeds come first. Of all the runs of 32
bytes within a window of 100, the one with the smallest hash is the window's seed.
Equal windows have equal seeds at the same place, so only windows around seeds that
occur more than once can repeat.

Their suffixes are sorted twice, as in a merge sort over machines: once in the tasks
that read the texts, which settles whatever repeats there, and then, for what is
left, by seed across tasks. Suffixes are compared through hashes of their beginnings:
a binary search finds how far two of them agree, so that a comparison takes seven
steps, not a hundred. The sorted order is then checked byte by byte, and sorted again
with other hashes should it be wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.frames import Workspace, arrow_type
from shelfwise.llm.words import RADIX, SLICE_BYTES, mix, slices, utf8

WINDOW, SEED = 100, 32
# Passages sorted in one go, in bytes.
SORTED_BYTES = 4 << 20
# Windows around a seed that occurs more often are dealt to tasks by most of their bytes, not by the seed alone.
FREQUENT = 2000
CLASS = 8
ODD = np.uint64(0x9E3779B97F4A7C15)


class Prefixes:
    """Hashes of all beginnings of a text, which give the hash of any part of it."""

    def __init__(self, radix: int = RADIX):
        self.radix, self.up, self.down = radix, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def read(self, data: np.ndarray) -> Prefixes:
        if len(data) >= len(self.up):
            size = max(len(data), SLICE_BYTES) + 1
            self.up, self.down = (np.cumprod(np.r_[np.ones(1, np.uint64), np.full(size, x, np.uint64)], dtype=np.uint64)
                                  for x in (self.radix, pow(self.radix, -1, 1 << 64)))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:len(data)], out=self.total[1:])
        return self

    def part(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.total[start + length] - self.total[start]) * self.down[start]


def agreement(hashes: Prefixes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of the first 100 bytes from each ``a`` on equal those from ``b`` on."""
    same = np.zeros(len(a), np.int64)
    for step in (64, 32, 16, 8, 4, 2, 1):
        longer = np.minimum(same + step, WINDOW)
        same = np.where(hashes.part(a, longer) == hashes.part(b, longer), longer, same)
    return same


def merge_sort(data: np.ndarray, hashes: Prefixes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sorts suffixes by their first 100 bytes within consecutive groups of these ``sizes``. Equal ones keep their order.

    All runs of a level are merged at once: each suffix finds its place in the
    neighbouring run by binary search.
    """
    order = np.arange(len(starts))
    group = np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends, place, run = group + np.repeat(sizes, sizes), order - group, 1
    while run < sizes.max(initial=0):
        own = place // run
        other = group + (own ^ 1) * run
        at = np.flatnonzero(other < ends)
        right, first = own[at] % 2 == 1, other[at]
        low, high = first.copy(), np.minimum(first + run, ends[at])
        mine = starts[order[at]]
        open_ = np.arange(len(at))
        while len(open_ := open_[low[open_] < high[open_]]):
            middle = (low[open_] + high[open_]) // 2
            a, b = starts[order[middle]], mine[open_]
            same = agreement(hashes, a, b)
            rest = np.minimum(same, WINDOW - 1)
            before = np.where(same == WINDOW, right[open_], data[a + rest] < data[b + rest])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        target = np.arange(len(order))
        target[at] = at - np.where(right, run, 0) + low - first
        merged = np.empty_like(order)
        merged[target] = order
        order, run = merged, 2 * run
    return order


def repeated(groups: np.ndarray, offsets: np.ndarray, passages: list[bytes]) -> np.ndarray:
    """For each window of each passage, whether an earlier passage of its group has it at the same distance from the seed."""
    counts = np.array([len(p) - WINDOW + 1 for p in passages], np.int64)
    seen: dict[tuple[int, int, bytes], int] = {}
    new = np.array([seen.setdefault(key, k) == k for k, key in
                    enumerate(zip(groups.tolist(), offsets.tolist(), passages, strict=True))], bool)
    found = np.repeat(~new, counts)
    data = np.frombuffer(b"".join(p for p, first in zip(passages, new.tolist(), strict=True) if first), np.uint8)
    begins = np.zeros(len(passages), np.int64)
    begins[new] = np.cumsum(counts[new] + WINDOW - 1) - (counts[new] + WINDOW - 1)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    number = np.flatnonzero(~found)
    piece = np.repeat(np.arange(len(passages)), counts)[number]
    starts = begins[piece] + within[number]
    bucket = mix(groups[piece] + (offsets[piece] - within[number]).astype(np.uint64) * ODD)
    order = np.argsort(bucket, kind="stable")
    sizes = np.diff(np.flatnonzero(np.r_[True, bucket[order][1:] != bucket[order][:-1], True])) if len(order) else order
    order = order[np.repeat(sizes, sizes) > 1]
    sizes = sizes[sizes > 1]
    if not len(order):
        return found
    starts, number, radix = starts[order], number[order], RADIX
    after = np.ones(len(starts), bool)
    after[np.cumsum(sizes) - sizes] = False
    after = np.flatnonzero(after)
    while True:
        hashes = Prefixes(radix).read(data)
        ranked = merge_sort(data, hashes, starts, sizes)
        a, b = starts[ranked[after - 1]], starts[ranked[after]]
        same = np.empty(len(a), bool)
        sorted_ = True
        for low in range(0, len(a), 1 << 16):
            x, y = (data[s[low:low + (1 << 16), None] + np.arange(WINDOW)] for s in (a, b))
            differ = x != y
            first = differ.argmax(axis=1)[:, None]
            same[low:low + (1 << 16)] = ~differ.any(axis=1)
            sorted_ &= bool((np.take_along_axis(x, first, 1) <= np.take_along_axis(y, first, 1)).all())
        if sorted_:
            found[number[ranked[after[same]]]] = True
            return found
        radix = (radix * 5 + 2) | 1


def seeds(data: np.ndarray, offsets: np.ndarray, hashes: Prefixes) -> tuple[np.ndarray, ...]:
    """Hash and place of every seed, its text, and the first and last window start that it is the seed of."""
    n = len(data) - WINDOW + 1
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:max(n, 0)]
    starts = np.flatnonzero(np.arange(len(text)) + WINDOW <= offsets[text + 1])
    if not len(starts):
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4)
    marks = mix(hashes.read(data).part(np.arange(len(data) - SEED + 1), SEED))
    least = marks & np.uint64(0xFFFFFFFF00000000) | np.arange(len(marks), dtype=np.uint64)
    width = 1
    while width < WINDOW - SEED + 1:
        step = min(width, WINDOW - SEED + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.r_[True, chosen[1:] != chosen[:-1]]
    return marks[chosen[new]], chosen[new], text[starts[new]], starts[new], starts[np.roll(new, -1)]


def count_seeds(docs: DataFrame) -> DataFrame:
    """How often each ``seed`` occurs in each text (doc, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Prefixes()
        for batch in batches:
            for low, high in slices(batch.column(1)):
                data, offsets = utf8(batch.column(1).slice(low, high - low))
                mark, _, text, _, _ = seeds(data, offsets, hashes)
                order = np.lexsort((mark, text))
                mark, text = mark[order], text[order]
                new = np.flatnonzero(np.r_[True, (mark[1:] != mark[:-1]) | (text[1:] != text[:-1])][:len(mark)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mark[new].view(np.int64)), batch.column(0).slice(low, high - low).take(pa.array(text[new])),
                     pa.array(np.diff(np.r_[new, len(mark)]), pa.int32())], names=["seed", "doc", "n"])

    return docs.select("doc", "text").mapInArrow(run, "seed long, doc long, n int")


def cut(found: np.ndarray, counts: np.ndarray, kinds: np.ndarray | int = 0) -> tuple[np.ndarray, ...]:
    """Passage, first and last window of every stretch of windows that are alike in ``found`` and ``kinds``."""
    piece = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    kinds = np.broadcast_to(kinds, len(piece))
    new = np.ones(len(piece), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (found[1:] != found[:-1]) | (kinds[1:] != kinds[:-1])
    return piece[new], within[new], within[np.roll(new, -1)], found[new]


def sort_in_tasks(docs: DataFrame) -> DataFrame:
    """Windows of texts (doc, id, text, seeds) that repeat within a task, and passages with the others (``passage``).

    ``first`` and ``last`` tell where the windows start in their text.
    """
    kind, name = arrow_type(docs.schema["id"].dataType), docs.schema["id"].dataType.simpleString()

    def settle(texts: list[pa.Table], held: list[tuple]) -> Iterator[pa.RecordBatch]:
        owners = pa.concat_tables(texts)
        rank = np.argsort(pc.sort_indices(owners, [("id", "ascending"), ("doc", "ascending")], null_placement="at_start"))
        text, mark, offset, start, often = (np.concatenate([h[k] for h in held]) for k in range(5))
        passages = [p for h in held for p in h[5]]
        order = np.lexsort((start, rank[text]))
        text, mark, offset, start, often = (x[order] for x in (text, mark, offset, start, often))
        passages = [passages[k] for k in order.tolist()]
        found = repeated(mark, offset, passages)
        counts = np.array([len(p) for p in passages]) - WINDOW + 1
        piece = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        kinds = np.where(often[piece] & ~found, (offset[piece] - within) // CLASS, 0)
        piece, low, high, gone = cut(found, counts, kinds)
        away = offset[piece] - low
        left = [None if done else passages[k][a:b + WINDOW]
                for k, a, b, done in zip(piece.tolist(), low.tolist(), high.tolist(), gone.tolist(), strict=True)]
        group = mark[piece].copy()
        for k in np.flatnonzero(often[piece] & ~gone).tolist():
            # All windows of this class share these bytes.
            core = int(away[k]) % CLASS
            shared = left[k][core:core + WINDOW - CLASS + 1]
            group[k] = np.uint64(hash_bytes(shared) ^ int(group[k]))
        owner = pa.array(text[piece])
        yield pa.RecordBatch.from_arrays(
            [pa.array(group.view(np.int64)), pa.array(away, pa.int32()),
             *(owners[c].combine_chunks().take(owner).cast(t) for c, t in (("id", kind), ("doc", pa.int64()))),
             pa.array(start[piece] + low), pa.array(start[piece] + high), pa.array(left, pa.binary())],
            names=["seed", "offset", "id", "doc", "first", "last", "passage"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, texts, held, size, rows = Prefixes(), [], [], 0, 0
        for batch in batches:
            for low, high in slices(batch.column(2)):
                part = batch.slice(low, high - low)
                data, offsets = utf8(part.column(2))
                mark, place, text, first, last = seeds(data, offsets, hashes)
                lists = part.column(3)
                wanted = lists.flatten()
                owner = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy()).astype(np.uint64)
                known = mix(wanted.field("seed").to_numpy().view(np.uint64) + owner * ODD)
                order = np.argsort(known)
                known, often = known[order], wanted.field("often").to_numpy(zero_copy_only=False)[order]
                own = mix(mark + text.astype(np.uint64) * ODD)
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                keep = np.flatnonzero(known[at] == own)
                whole = data.tobytes()
                passages = [whole[a:b + WINDOW] for a, b in zip(first[keep].tolist(), last[keep].tolist(), strict=True)]
                held.append((text[keep] + rows, mark[keep], (place - first)[keep], (first - offsets[text])[keep],
                             often[at[keep]], passages))
                texts.append(pa.Table.from_batches([part.select(["doc", "id"])]))
                rows += len(part)
                size += sum(map(len, passages))
                if size > SORTED_BYTES:
                    yield from settle(texts, held)
                    texts, held, size, rows = [], [], 0, 0
        if held:
            yield from settle(texts, held)

    return docs.select("doc", "id", "text", "seeds").mapInArrow(
        run, f"seed long, offset int, id {name}, doc long, first long, last long, passage binary")


def hash_bytes(data: bytes) -> int:
    import hashlib
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little")


def sort_across_tasks(passages: DataFrame) -> DataFrame:
    """Windows (doc, first, last) that repeat among the passages with the same seed."""
    def settle(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        mark, offset, doc, first = (rows[c].to_numpy() for c in ("seed", "offset", "doc", "first"))
        held = rows["passage"].to_pylist()
        found = repeated(mark.view(np.uint64), offset, held)
        piece, low, high, gone = cut(found, np.array([len(p) for p in held]) - WINDOW + 1)
        piece, low, high = piece[gone], low[gone], high[gone]
        yield pa.RecordBatch.from_arrays([pa.array(doc[piece]), pa.array(first[piece] + low), pa.array(first[piece] + high)],
                                         names=["doc", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > SORTED_BYTES:
                rows = pa.Table.from_batches(held)
                marks = rows["seed"].to_numpy()
                whole = int(np.searchsorted(marks, marks[-1]))  # the last group may go on
                if whole:
                    yield from settle(rows.slice(0, whole))
                    rows = rows.slice(whole)
                held, size = rows.combine_chunks().to_batches(), rows.nbytes
        if held:
            yield from settle(pa.Table.from_batches(held))

    return (passages.select("seed", "offset", "id", "doc", "first", "passage").repartition("seed")
            .sortWithinPartitions("seed", "id", "doc", "first")
            .select("seed", "offset", "doc", "first", "passage").mapInArrow(run, "doc long, first long, last long"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Texts (id, text, windows) without the bytes that their ``windows`` cover."""
    kind, name = arrow_type(docs.schema["id"].dataType), docs.schema["id"].dataType.simpleString()
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, windows in zip(batch.column(1), batch.column(2), strict=True):
                data = (text.as_py() or "").encode()
                found: list[list[int]] = []
                for x in sorted((w["first"], w["last"] + WINDOW) for w in windows.as_py() or ()):
                    if found and x[0] <= found[-1][1]:
                        found[-1][1] = max(found[-1][1], x[1])
                    else:
                        found.append(list(x))
                removed.append([{"start": a, "end": b} for a, b in found])
                edges = [0, *(e for span in found for e in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(kind), pa.array(removed, spans),
                                              pa.array(kept, pa.binary())], names=["id", "spans", "kept"])

    return docs.select("id", "text", "windows").mapInArrow(run, f"id {name}, spans array<struct<start: long, end: long>>, kept binary")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the ``spans`` of its UTF-8 bytes that repeat earlier text, and the bytes ``kept``.

    A byte goes if it lies in any 100 bytes that also start earlier: in a document
    with a smaller id, null being the smallest, or further ahead in the same one.
    Passages never go on from one document into the next, and are sought in the texts
    as they are, not in what is left of them. One row per input row. Null and empty
    texts have no bytes. Repeated rows count as one document. Different texts with the
    same id come in an order that depends on nothing but the texts.
    """
    work = Workspace(docs.sparkSession, "repeats")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("id", "text"))
    long_ = texts.where(F.octet_length("text") >= WINDOW)
    counted = count_seeds(long_)  # counted twice, which takes less than writing them down
    common = counted.groupBy("seed").agg(F.sum("n").alias("n")).where("n > 1")
    wanted = (counted.join(common.select("seed", (F.col("n") > FREQUENT).alias("often")), "seed")
              .groupBy("doc").agg(F.collect_set(F.struct("seed", "often")).alias("seeds")))
    settled = work.save(sort_in_tasks(long_.dropDuplicates(["doc"]).join(wanted, "doc")))
    later = sort_across_tasks(settled.where("passage is not null"))
    windows = (settled.where("passage is null").select("doc", "first", "last").union(later)
               .groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("windows")))
    return without_repeats(texts.join(windows, "doc", "left")).select(F.col("id").alias(id_col), "spans", "kept")
