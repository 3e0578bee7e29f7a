"""Benchmark windows in texts against a search for every window, and places in very long texts."""

from __future__ import annotations

import random
import time

import numpy as np

from shelfwise.llm import contamination


def test_windows_of_items_that_share_many_words():
    pick = random.Random(9)

    def words(count):
        return [pick.choice((b"a", b"b", b"c")) for _ in range(count)]

    items = [(f"q{k}", words(pick.choice((1, 5, 7, 12, 13, 14, 20, 45)) + 9 * (k % 2))) for k in range(60)]
    items += [("q3", items[5][1]), ("copy", items[6][1])]
    found = contamination.Windows(items)
    for _ in range(200):
        text = words(pick.choice((0, 3, 12, 13, 40)))
        if pick.random() < 0.5:
            item = pick.choice(items)[1]
            text += [b"z", *item[pick.randrange(3):]] + words(4)
        hit, names = set(), set()
        for name, item in items:
            size = min(len(item), contamination.WINDOW_WORDS)
            windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)}
            for at in range(len(text) - size + 1):
                if tuple(text[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    names.add(name)
        got, items_found = found.find(text)
        assert (set(np.flatnonzero(got).tolist()), items_found) == (hit, names)


def test_places_in_a_long_text_take_linear_time():
    text = "é word " * 150_000
    hit = np.arange(300_000) % 2 == 1
    started = time.perf_counter()
    places = contamination.spans(text, hit)
    assert time.perf_counter() - started < 20
    assert len(places) == 150_000 and all(text[p["start"]:p["end"]] == "word" for p in places[::1000])
