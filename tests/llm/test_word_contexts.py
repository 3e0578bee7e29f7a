"""What the language model learns from the words before a word, on texts made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.llm import language_model
from shelfwise.llm.frames import Workspace


def test_every_word_tells_what_follows_it(spark, monkeypatch):
    """200 words that are spelled alike and are too many for contexts of their own, alone and before "the"."""
    phrase = lambda k, between, side: f"qa{k} {between}{('left', 'right')[side]}"
    texts = [phrase(k, between, (k + bool(between)) % 2) for k in range(200) for between in ("", "the ")] * 10
    asked = [phrase(k, between, (k + bool(between) + wrong) % 2) for k in range(200) for between in ("", "the ") for wrong in (0, 1)]
    docs = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    work = Workspace(spark, "test")

    def scores():
        model = language_model.fit(work, docs(texts))
        found = language_model.score(work, docs([*asked, *asked[:9], asked[0]]), model).collect()
        return model.groups, [row.score for row in sorted(found, key=lambda row: row.doc_id)]

    groups, found = scores()
    assert all(right > wrong + 0.3 for right, wrong in zip(found[:800:2], found[1:800:2], strict=True))
    assert found[800:] == pytest.approx([*found[:9], found[0]])  # texts that come again
    monkeypatch.setattr(language_model, "PACKET", 50)
    more, again = scores()
    assert groups < more and again == pytest.approx(found)


def test_probabilities_of_all_classes_add_up_to_one():
    make, classes, contexts = np.random.default_rng(1), language_model.CLASSES, language_model.CONTEXTS
    table = make.random((contexts, contexts, classes))
    table /= table.sum(axis=2, keepdims=True)
    words = make.integers(1, 400, 30_000).astype(np.uint64)
    context, group = make.integers(0, contexts * contexts, 400), make.integers(0, classes, len(words))
    context = context[words.astype(int)]
    at, _, counted = language_model.followed(words, context, group)
    for k in at[2:42]:
        near = np.repeat(words[k - 2:k + 1][None], classes, axis=0).ravel()
        place = np.repeat(context[k], len(near))
        here, _, asked = language_model.followed(near, place, np.repeat(np.arange(classes), 3))
        asked = asked[here % 3 == 2]
        gain = language_model.context_gains(np.sort(counted), np.sort(asked), table)
        skip, previous = divmod(context[k], contexts)
        assert np.abs(gain).max() > 0.01 and (table[skip, previous] * 10 ** gain).sum() == pytest.approx(1)
