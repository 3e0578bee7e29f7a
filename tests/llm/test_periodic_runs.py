"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import random

import numpy as np

from shelfwise.llm import periodic_runs
from tests.llm.test_corpus import ODD, by_id, documents


def all_runs(words):
    """Longest stretches with each period, smallest period first, so that the first one found for a stretch is its own."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        same = [k for k in range(len(words) - q) if words[k] == words[k + q]]
        k = 0
        while k < len(same):
            last = k
            while last + 1 < len(same) and same[last + 1] == same[last] + 1:
                last += 1
            start, length = same[k], same[last] - same[k] + 1 + q
            if length >= max(6, 4 * q):
                found.setdefault((start, length), q)
            k = last + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up(pick):
    """Words with repeats of repeats, whole ones and broken ones."""
    words = []
    while len(words) < 150:
        part = [pick.choice("abAB") for _ in range(pick.choice((1, 1, 2, 3, 5, 9, 17)))]
        words += (part * pick.choice((1, 2, 4, 5, 11)))[pick.randrange(3):]
        words += [pick.choice("abcdefg") for _ in range(pick.choice((0, 0, 1, 4)))]
    return words


def test_runs_and_collapsed_texts_against_all_periods(spark):
    pick = random.Random(1)
    texts = [pick.choice((" ", "\n", " \t ")).join(made_up(pick)) for _ in range(400)] + ODD
    found = by_id(periodic_runs.find_runs(documents(spark, texts)))
    assert len(found) == len(texts)
    for k, text in enumerate(texts[:-1]):
        words = (text or "").split()
        runs = all_runs(words)
        assert [tuple(run) for run in found[k].runs] == runs
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert found[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert [tuple(run) for run in found[len(texts) - 1].runs] == [(0, 40_000, 2)]
    assert found[len(texts) - 1].collapsed == "a b"


def test_texts_in_a_row_do_not_run_on():
    words = np.full(16, 7, np.uint64)
    assert all(end <= 8 for part in periodic_runs.fragments(words, np.array([0, 8, 16])) for _, _, end in part)


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["go " * 9])
    assert [r.collapsed for r in periodic_runs.find_runs(docs.union(docs)).collect()] == ["go", "go"]
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
