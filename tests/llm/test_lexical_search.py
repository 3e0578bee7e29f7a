"""Ranked search against scores counted for every document and item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm import lexical_search
from tests.llm.test_corpus import ODD, VOCABULARY, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(texts, items, most):
    docs = [(k, Counter(terms(t))) for k, t in texts]
    docs = [(k, c) for k, c in docs if c]
    holding = Counter(t for _, c in docs for t in c)
    count, size = len(docs), sum(sum(c.values()) for _, c in docs)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    for item, query in wanted.items():
        scores = []
        for k, c in docs:
            m = 50 + 50 * sum(c.values()) * count // size
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in query if t in c)
            if score > 0:
                scores.append((-score, k))
        yield from ((item, n, k, -s) for n, (s, k) in enumerate(sorted(scores)[:most], 1))


@pytest.mark.parametrize("item_bytes", [100, 1_000_000])
def test_ranks_against_all_scores(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 128)
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", 4)
    monkeypatch.setattr(lexical_search, "ITEMS_BYTES", item_bytes)  # small: several passes
    pick = random.Random(2)
    texts = [" ".join(pick.choices(VOCABULARY, k=pick.choice((3, 20, 90)))) for _ in range(600)]
    texts += [texts[0], texts[0].upper(), *ODD]
    items = [(k, " ".join(pick.choices(VOCABULARY + ["unheard"], k=6))) for k in range(12)]
    items += [(3, "word É"), (20, None), (21, "--"), (None, "a word"), (None, "b")]
    found = lexical_search.search(documents(spark, texts), spark.createDataFrame(items, "item_id int, text string"), 9)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(row) for row in found.collect()} == set(ranked(enumerate(texts), items, 9))


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "word")], "item_id int, text string")
    assert lexical_search.search(documents(spark, ODD).limit(0), items).count() == 0
    assert lexical_search.search(documents(spark, ODD), items.limit(0)).count() == 0


def test_bounds_hold_for_every_row_of_a_ball():
    random_ = np.random.default_rng(1)
    rows, terms_ = np.divmod(np.unique(random_.integers(0, 300 * 50, 3000)), 50)
    values = random_.integers(0, 10**10, len(rows))
    tree, query = lexical_search.BallTree(rows, terms_, values, 300, 50), np.array([1, 7, 30])
    scores = np.bincount(rows, np.where(np.isin(terms_, query), values, 0), 300)
    assert len(tree.span) > 1 and sorted(tree.order) == list(range(300))
    for (low, high), bound in zip(tree.span, tree.bounds(query), strict=True):
        assert (tree.scores(query, low, high) == scores[tree.order[low:high]]).all()
        assert scores[tree.order[low:high]].max() <= bound
