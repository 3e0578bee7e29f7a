"""Languages of texts that are too short to tell."""

from __future__ import annotations

from shelfwise.llm import language
from tests.llm.test_corpus import VOCABULARY, by_id, documents, sentences


def test_a_short_text_does_not_depend_on_the_texts_beside_it(spark):
    texts = [*sentences(1, 30, VOCABULARY), *sentences(2, 30, [w[::-1] for w in VOCABULARY])]
    known = spark.createDataFrame([(t, "ab"[k >= 30]) for k, t in enumerate(texts)], "text string, lang string")
    model = language.fit_languages(known)
    alone = language.predict_languages(documents(spark, ["é"]), model).first()
    beside = by_id(language.predict_languages(documents(spark, ["é", texts[40], "é", texts[3]]).coalesce(1), model))
    assert (alone.lang, alone.score) == (beside[0].lang, beside[0].score) == (beside[2].lang, beside[2].score) == ("a", 0.5)
    assert (beside[1].lang, beside[3].lang) == ("b", "a")
