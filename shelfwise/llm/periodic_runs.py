"""Stretches of text that repeat the same words over and over, and the text without the repeats.

Periods are searched by octave: those from ``scale`` up to, not including, twice
``scale``. Every octave lays overlapping tiles over a text, one around each multiple
of ``scale``. A tile is solved on its own: two Z-functions tell how far each period
reaches to the right and to the left of the tile's middle. A long run thus comes out
in fragments. They are shuffled by document and period and stitched where they
overlap. Tiles are solved where the text is read, as together they are many times
its size, so only the fragments travel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import Workspace, arrow_type, per_document
from shelfwise.llm.words import BLANK_SEPARATED, Splitter, mix, utf8

# A run has at least so many words, and repeats its period at least so often.
LEAST_WORDS, LEAST_REPEATS = 6, 4
RUNS = "array<struct<start: long, length: long, period: long>>"

# Words between blanks, with capitals kept apart from small letters.
CASED = BLANK_SEPARATED.copy()
CASED[ord("A"):ord("Z") + 1] -= 32


def z_function(words: Sequence[int | None]) -> list[int]:
    """How many words from each place on equal the first words."""
    n = len(words)
    z, low, high = [n] + [0] * (n - 1), 0, 0
    for k in range(1, n):
        same = min(z[k - low], high - k) if k < high else 0
        if k + same >= high:
            while k + same < n and words[same] == words[k + same]:
                same += 1
            low, high = k, k + same
        z[k] = same
    return z


def solve_tile(words: list[int], first: int, middle: int, last: int, scale: int) -> Iterator[tuple[int, int, int]]:
    """Period, start and end of the stretches around ``middle``, within ``first`` and ``last``, that repeat at least once.

    Only smallest periods of this octave are given.
    """
    reach = z_function(words[middle:last])
    top = min(last, middle + 2 * scale)
    back = z_function([*words[first:middle][::-1], None, *words[first:top][::-1]])
    periods = np.arange(scale, min(2 * scale, last - middle))
    right = np.array(reach)[periods]
    left = np.array(back)[middle - first + 1 + top - middle - periods]
    found = left + right >= periods
    if not found.any():
        return
    # The smallest period of the first q words is the first d from which on they go on to q.
    whole = np.maximum.accumulate(np.array(reach[1:]) + np.arange(1, len(reach)))
    for q, a, b in zip(periods[found].tolist(), left[found].tolist(), right[found].tolist(), strict=True):
        least = int(np.searchsorted(whole, q)) + 1
        if least >= q or q % least:
            yield q, middle - a, middle + q + b


def longer(blocks: np.ndarray, width: int) -> np.ndarray:
    """Hashes of twice as many words from each place on as ``width``, which those in ``blocks`` cover."""
    after = np.zeros_like(blocks)
    after[:-width] = blocks[width:]
    return mix(blocks + after * np.uint64(0x9E3779B97F4A7C15))


def fragments(words: np.ndarray, ends: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Period, start and end of stretches of every text. ``ends`` tells where each text starts and the last ends.

    A long enough run holds a multiple of ``scale`` from which the next 2 * ``scale``
    words, four at least, come again one period later. Where several in a row do, the
    period goes on between them, so only the tiles around the first and the last are
    solved. Periods that only repeat a smaller one are left out where that is known.
    """
    starts, lengths = ends[:-1], np.diff(ends)
    text = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(words)) - starts[text]
    found: list[list[tuple[int, int, int]]] = [[] for _ in lengths]
    stretch, periods, plain = np.zeros(len(words), np.int64), [0], []
    scale, width = 1, 4
    blocks = longer(longer(words, 1), 2)
    while scale * LEAST_REPEATS <= lengths.max(initial=0):
        inside = np.flatnonzero((place >= scale) & (place + width <= lengths[text]))
        earlier = inside - place[inside] % scale - scale
        same = blocks[inside] == blocks[earlier]
        middle, period = earlier[same], (inside - earlier)[same]
        order = np.lexsort((middle, period, text[middle]))
        middle, period = middle[order], period[order]
        new = np.ones(len(middle), bool)
        new[1:] = (np.diff(middle) != scale) | (np.diff(period) != 0) | (np.diff(text[middle]) != 0)
        last = np.roll(new, -1)
        middles = set()
        for first, last, q in zip(middle[new].tolist(), middle[last].tolist(), period[new].tolist(), strict=True):
            end = last + q + width
            centre = (first + end) // 2
            known = stretch[max(first, centre - q)]
            if known and known == stretch[min(end, centre + q) - 1] and q % periods[known] == 0:
                continue
            stretch[first:end] = len(periods)
            periods.append(q)
            k = text[first]
            found[k].append((q, first - int(starts[k]), end - int(starts[k])))
            middles |= {first, last}
        if middles and not plain:
            plain = words.tolist()
        for m in sorted(middles):
            k = text[m]
            low, high = int(starts[k]), int(ends[k + 1])
            found[k] += [(q, a - low, b - low) for q, a, b in
                         solve_tile(plain, max(low, m - 2 * scale), m, min(high, m + 5 * scale), scale)]
        scale *= 2
        if width < 2 * scale:
            blocks, width = longer(blocks, width), 2 * width
    return found


def stitched(parts: DataFrame) -> DataFrame:
    """``row`` and its ``runs``, from fragments (row, period, start, end) that overlap by a period or more."""
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("start") + F.col("period") > reached).cast("int"), F.lit(1))
    whole = (parts.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order))
             .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    length = F.col("end") - F.col("start")
    runs = (whole.where(length >= F.greatest(F.lit(LEAST_WORDS), LEAST_REPEATS * F.col("period")))
            .groupBy("row", "start", "end").agg(F.min("period").alias("period")))
    return runs.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", length.alias("length"), "period"))).alias("runs"))


def collapsed(texts: DataFrame) -> DataFrame:
    """Texts (id, text, runs) with only the first period of every run kept."""
    kind, name = arrow_type(texts.schema["id"].dataType), texts.schema["id"].dataType.simpleString()
    runs_type = arrow_type(texts.schema["runs"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, runs in zip(batch.column(1), batch.column(2), strict=True):
                words = text.as_py().split(" ")
                change = np.zeros(len(words) + 1, np.int64)
                for x in runs.as_py():
                    change[x["start"] + x["period"]] += 1
                    change[x["start"] + x["length"]] -= 1
                kept.append(" ".join(words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(kind), pa.array(kept, pa.string()),
                                              batch.column(2).cast(runs_type)], names=["id", "text", "runs"])

    return texts.select("id", "text", "runs").mapInArrow(run, f"id {name}, text string, runs {RUNS}")


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ``runs`` of repeated words and its ``collapsed`` text.

    A run (start, length, period, counted in words) is a longest stretch in which every
    word equals the one a period before, with the smallest such period. It has at
    least six words and four periods. The collapsed text keeps the first period of
    each run, and all words outside runs, with one blank between words. One row per
    input row, repeated rows included. Null, empty and blank texts have no words, so no
    runs and an empty text. Words are told apart by 64-bit hashes.
    """
    work = Workspace(docs.sparkSession, "periodic-runs")

    def start():
        split = Splitter(CASED)

        def search(texts: pa.Array) -> dict[str, object]:
            texts = texts.fill_null("")
            words, text, _, _ = split(*utf8(texts))
            found = fragments(words, np.searchsorted(text, np.arange(len(texts) + 1)))
            plain = pc.utf8_trim(pc.replace_substring_regex(texts, r"[\x09-\x0D ]+", " "), " ")
            return {"words": plain, "parts": [[dict(zip(("period", "start", "end"), x, strict=True)) for x in parts]
                                              for parts in found]}
        return search

    parts = "array<struct<period: long, start: long, end: long>>"
    read = work.save(per_document(docs, f"words string, parts {parts}", start, id_col, text_col)
                     .toDF("id", "text", "parts").withColumn("row", F.monotonically_increasing_id()))
    some = read.where(F.size("parts") > 0)
    runs = stitched(some.select("row", F.explode("parts").alias("part")).select("row", "part.*"))
    none = F.array().cast(RUNS)
    joined = some.join(runs, "row", "left").select("id", "text", F.coalesce("runs", none).alias("runs"))
    return (read.where(F.size("parts") == 0).select("id", "text", none.alias("runs")).union(collapsed(joined))
            .select(F.col("id").alias(id_col), "runs", F.col("text").alias("collapsed")))
