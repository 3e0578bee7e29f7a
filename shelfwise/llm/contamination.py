"""Benchmark passages in documents, found in one scan by an Aho-Corasick automaton.

Benchmark items and documents are compared as words: runs of letters and digits,
A-Z in lower case. Every 13 consecutive words of an item are a window; a shorter item is
one window as a whole. Each window of 13 holds one of its item's consecutive blocks
of seven words, so the automaton has to know each item once, not thirteen times. Where it
meets a block, the windows around it are looked up.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.frames import keep_documents, per_document
from shelfwise.llm.words import mix

WINDOW_WORDS = 13
BLOCK_WORDS = (WINDOW_WORDS + 1) // 2
# The benchmark is broadcast, so its size must be bounded.
BENCHMARK_BYTES = 50_000_000

NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
WORD = re.compile(rb"[^ ]+")
# The automaton reads words as three letters each, since it looks through a state's letters one by one.
LETTERS, UNKNOWN = 3, "\u0300" * 3


def spelled(number: int) -> str:
    """A word number below 2 ** 24 as letters. Each place has letters of its own, so that matches begin with a word."""
    return chr(number >> 16) + chr(256 + (number >> 8 & 255)) + chr(512 + (number & 255))


class Windows:
    """All windows of a benchmark's items (id, words), and the automaton that finds them in a text."""

    def __init__(self, items: list[tuple[str, list[bytes]]]):
        self.names = sorted({name for name, _ in items})
        place = {name: k for k, name in enumerate(self.names)}
        self.numbers: dict[bytes, int] = {}
        blocks: set[tuple[int, ...]] = set()
        short: dict[tuple[int, ...], set[int]] = {}
        text, starts, owners = [], [], []
        for name, words in items:
            item = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
            if len(item) < WINDOW_WORDS:
                short.setdefault(item, set()).add(place[name])
                continue
            blocks.update(item[k:k + BLOCK_WORDS] for k in range(0, len(item) - BLOCK_WORDS + 1, BLOCK_WORDS))
            count = len(item) - WINDOW_WORDS + 1
            starts.append(np.arange(count) + len(text))
            owners.append(np.full(count, place[name]))
            text += item
        self.letters = {word: spelled(number) for word, number in self.numbers.items()}
        self.automaton = ahocorasick.Automaton()
        for words in blocks | short.keys():
            self.automaton.add_word("".join(map(spelled, words)), (len(words), words in blocks, short.get(words)))
        self.automaton.make_automaton()
        self.text = np.array(text, np.uint64)
        starts, owners = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, owners))
        seed = 0
        while True:  # until no two different windows have the same hash
            self.factors = np.random.default_rng(seed).integers(1 << 63, size=WINDOW_WORDS, dtype=np.uint64) | np.uint64(1)
            self.hashes, first, window = np.unique(self.hashed(self.text, starts), return_index=True, return_inverse=True)
            self.first, seed = starts[first], seed + 1
            if all((self.text[starts + k] == self.text[self.first[window] + k]).all() for k in range(WINDOW_WORDS)):
                break
        pairs = np.unique(window * max(len(self.names), 1) + owners)
        window, self.owners = np.divmod(pairs, max(len(self.names), 1))
        self.ends = np.searchsorted(window, np.arange(len(self.hashes) + 1))

    def hashed(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return mix(sum((text[starts + k] * self.factors[k] for k in range(WINDOW_WORDS)), np.zeros(len(starts), np.uint64)))

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which of a text's words lie in windows (nothing if none does), and the windows' items."""
        letters = self.letters.get
        hit, items, blocks = None, set(), []
        for end, (length, block, owners) in self.automaton.iter("".join([letters(w, UNKNOWN) for w in words])):
            end //= LETTERS
            if block:
                blocks.append(end)
            if owners:
                hit = np.zeros(len(words), bool) if hit is None else hit
                hit[end - length + 1:end + 1] = True
                items |= owners
        if blocks and len(self.hashes):
            starts = np.unique(np.array(blocks)[:, None] - np.arange(BLOCK_WORDS - 1, WINDOW_WORDS))
            starts = starts[(starts >= 0) & (starts + WINDOW_WORDS <= len(words))]
            known = np.array([self.numbers.get(w, 0) for w in words], np.uint64)
            own = self.hashed(known, starts)
            at = np.minimum(np.searchsorted(self.hashes, own), len(self.hashes) - 1)
            same = self.hashes[at] == own
            starts, at = starts[same], at[same]
            same = np.ones(len(starts), bool)
            for k in range(WINDOW_WORDS):
                same &= known[starts + k] == self.text[self.first[at] + k]
            if same.any():
                hit = np.zeros(len(words), bool) if hit is None else hit
                hit[(starts[same][:, None] + np.arange(WINDOW_WORDS)).ravel()] = True
                for window in np.unique(at[same]).tolist():
                    items.update(self.owners[self.ends[window]:self.ends[window + 1]].tolist())
        return hit if hit is not None else np.zeros(0, bool), {self.names[k] for k in items}


def finder(docs: DataFrame, benchmark: DataFrame, item_col: str, item_text_col: str):
    """Starts a task's search: a function from texts to words, hit words and items of each."""
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text_col).cast("string").alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search for {BENCHMARK_BYTES} at a time")
    words = [(item, text.encode().translate(NORMAL)) for item, text in items.toLocalIterator()]
    shared = docs.sparkSession.sparkContext.broadcast({"items": words})

    def start():
        known = shared.value  # stays in the Python worker, and with it the automaton
        if "windows" not in known:
            split = ((item, text.split()) for item, text in known["items"])
            known["windows"] = Windows([(item, words) for item, words in split if words])

        def find(texts: pa.Array) -> list[tuple[int, np.ndarray, set[str]]]:
            words = [(text or "").encode().translate(NORMAL).split() for text in texts.to_pylist()]
            return [(len(w), *known["windows"].find(w)) for w in words]
        return find
    return start


def spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Where the runs of hit words lie in the text, in characters."""
    data = text.encode()
    places = [m.span() for m in WORD.finditer(data.translate(NORMAL))]
    # Characters begin at every byte that doesn't continue one.
    before = np.r_[0, np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)]
    edge = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    return [{"start": int(before[places[a][0]]), "end": int(before[places[b - 1][1]])}
            for a, b in zip(edge[::2], edge[1::2], strict=True)]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: its words, those inside a benchmark window, the items' ids and the passages' ``spans``.

    One row per input row. Null and empty texts have no words and no hits, and
    match nothing as benchmark items. A null item id counts as an empty one.
    """
    begin = finder(docs, benchmark, item_col, item_text_col)

    def start():
        find = begin()

        def search(texts: pa.Array) -> dict[str, object]:
            found = find(texts)
            return {"n_words": [n for n, _, _ in found], "n_hit": [int(hit.sum()) for _, hit, _ in found],
                    "items": [sorted(items) for _, _, items in found],
                    "spans": [spans(texts[k].as_py(), hit) if len(hit) else [] for k, (_, hit, _) in enumerate(found)]}
        return search

    return per_document(docs, "n_words long, n_hit long, items array<string>, "
                              "spans array<struct<start: long, end: long>>", start, id_col, text_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.05, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, of whose words less than ``share`` lie in benchmark passages."""
    begin = finder(docs, benchmark, item_col, item_text_col)

    def start():
        find = begin()
        return lambda texts: [not hit.any() or hit.sum() < share * n for n, hit, _ in find(texts)]

    return keep_documents(docs, start, text_col)
