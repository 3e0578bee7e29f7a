"""Repeated passages against a search of every 100 bytes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfwise.llm import repeats
from tests.llm.test_corpus import ODD, VOCABULARY, by_id, documents


def expected(texts):
    """Removed spans of each text, in the order given."""
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 99):
            part = data[k:k + 100]
            if part in seen:
                gone[k:k + 100] = True
            seen.add(part)
        edges = np.flatnonzero(np.diff(np.r_[False, gone]))
        found.append(list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)))
    return found


def made_up():
    pick = random.Random(4)
    passages = [" ".join(pick.choices(VOCABULARY, k=k)) for k in (18, 20, 25, 60, 200)]
    texts = []
    for _ in range(150):
        parts = [pick.choice(passages)[pick.randrange(20):] if pick.random() < 0.5 else
                 " ".join(pick.choices(VOCABULARY, k=pick.randrange(40))) for _ in range(4)]
        texts.append(pick.choice((" ", "\n", "é")).join(parts))
    return [*texts, texts[3], texts[3], "x" * 99, "x" * 100, "x" * 101, "xy" * 300, *ODD[:-1], "a b " * 400]


@pytest.mark.parametrize("frequent, size", [(2000, 16 << 20), (1, 5000)])
def test_removed_bytes_against_all_windows(spark, monkeypatch, frequent, size):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    monkeypatch.setattr(repeats, "SORTED_BYTES", size)
    texts = made_up()
    found = by_id(repeats.remove_repeats(documents(spark, texts).repartition(5)))
    assert len(found) == len(texts)
    for k, spans in enumerate(expected(texts)):
        assert [tuple(span) for span in found[k].spans] == spans, k
        data = (texts[k] or "").encode()
        assert found[k].kept == b"".join(data[a:b] for a, b in zip(
            [0, *(end for _, end in spans)], [*(start for start, _ in spans), len(data)], strict=True))


def test_repeated_rows_are_one_document(spark):
    docs = documents(spark, [" ".join(VOCABULARY)])
    assert [row.spans for row in repeats.remove_repeats(docs.union(docs)).collect()] == [[], []]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_hashes_that_collide_are_noticed(monkeypatch):
    """With a radix of one, texts with the same letters in another order have the same hash."""
    monkeypatch.setattr(repeats, "RADIX", 1)
    pick = random.Random(5)
    passages = [bytes(pick.sample(range(65, 91), 26)) * 4 for _ in range(40)]
    passages += passages[:5]
    marks, offsets = np.zeros(45, np.uint64), np.zeros(45, np.int64)
    found = repeats.repeated(marks, offsets, [p[:100] for p in passages])
    assert found.tolist() == [False] * 40 + [True] * 5
