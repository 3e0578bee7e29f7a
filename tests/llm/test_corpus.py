"""Corpus operators on small rows made up for these tests, odd ones included.

Secrets, personal data and benchmark items below are invented.
"""

from __future__ import annotations

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from shelfwise.llm import (
    contamination,
    jobs,
    language,
    language_model,
    near_duplicates,
    pieces,
    pseudonyms,
    quality,
    secrets,
    token_files,
    vector_links,
)
from shelfwise.llm.frames import Workspace
from shelfwise.llm.links import components

ODD = [None, "", "  \n", "!!", "é", "word", "word", "a b " * 20_000]


def documents(spark, texts, start=0):
    """Columns named like the operators' own results must not disturb them."""
    rows = [(k, t, "x", 0.5, None) for k, t in enumerate(texts, start)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score double, words string")


def sentences(seed, count, vocabulary, words=60):
    pick = random.Random(seed)
    return [" ".join(pick.choice(vocabulary) for _ in range(words)) for _ in range(count)]


VOCABULARY = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sa", "lo", "ne") for b in ("lin", "tor", "mas", "ved", "pur")]


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def test_quality_of_held_out_texts(spark):
    good = sentences(1, 120, VOCABULARY)
    bad = [re.sub(" ", "$$ ", t).upper() for t in sentences(2, 120, VOCABULARY)]
    docs = documents(spark, [*good, *bad, *ODD])
    labels = spark.createDataFrame([(k, int(k < 120)) for k in range(0, 240, 2)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    score = {k: row.score for k, row in by_id(quality.score_quality(docs, model)).items()}
    assert all((score[k] >= 0.3) == (k < 120) for k in range(1, 240, 2))
    assert len(score) == 248 and all(0 <= s <= 1 for s in score.values())
    kept = quality.keep_good(docs, model, 0.3)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k, s in score.items() if s >= 0.3}
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_near_duplicates_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)  # groups take several blocks
    pick, texts = random.Random(3), sentences(3, 20, VOCABULARY, 120)
    for _ in range(60):
        words = texts[0].split()
        for _ in range(pick.choice((1, 2, 4))):
            words[pick.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[5].upper(), *ODD]
    runs = []
    for t in texts:
        w = re.findall("[a-z0-9é]+", (t or "").lower())
        runs.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if runs[a] and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = by_id(near_duplicates.near_duplicates(documents(spark, texts)))
    assert [found[k].group_id for k in range(len(texts))] == group
    assert all(row.kept == (row.group_id == k) for k, row in found.items())
    assert near_duplicates.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_a_repeated_line_hides_no_near_copy():
    """A sketch must not change as a whole because one text repeats a few words."""
    text = np.arange(1, 301, dtype=np.uint32)
    repeated = np.r_[text, text[:6]]
    first, second = (set(near_duplicates.sketch(near_duplicates.by_occurrence(near_duplicates.shingles(t))).tolist())
                     for t in (text, repeated))
    assert len(first & second) > near_duplicates.ENTRIES / 2


@pytest.mark.parametrize("times", [5, 50])
def test_copies_meet_however_often_a_line_repeats(times):
    text = np.arange(1, 301, dtype=np.uint32)
    repeated = np.r_[text[:100], np.tile(text[100:200], times), text[200:]]
    first, second = (set(near_duplicates.entries_of(t).tolist()) for t in (text, repeated))
    assert len(first & second) > near_duplicates.ENTRIES / 2


def test_one_of_each_group_loses_no_other_text(spark):
    a, b, c, d = sentences(10, 4, VOCABULARY)
    rows = [(1, a), (2, a + " end"), (3, b), (3, b), (4, a), (4, c), (None, d), (None, c + " " + d), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    assert set(found.values()) == {1}
    assert {(1, a), (3, b), (4, c), (None, d), (None, c + " " + d), (5, None), (6, "")} <= set(found)
    assert (2, a + " end") not in found


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 150)] + [(7, 7)]
    found = components(Workspace(spark, "test"), spark.createDataFrame(links, "a long, b long"))
    assert {r.id: r.component for r in found.collect()} == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 150)}


def test_benchmark_words_by_brute_force(spark):
    items = [*sentences(4, 5, VOCABULARY, 20), "Short one", None, "", "!"]
    texts = [f"Start, {items[0].upper()}. End", " ".join(items[1].split()[3:17]), " ".join(items[1].split()[:12]),
             "é short  ONE shortone", *sentences(5, 5, VOCABULARY), *ODD]
    split = lambda t: re.findall("[a-z0-9é]+", (t or "").lower())
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = by_id(contamination.find_benchmark(docs, benchmark))
    for k, text in enumerate(texts):
        words, hit, ids = split(text), set(), set()
        for item, content in enumerate(items):
            w = split(content)
            for window in [w[x:x + 13] for x in range(max(1, len(w) - 12))] if w else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        ids.add(str(item))
        assert (found[k].n_words, found[k].n_hit, found[k]["items"]) == (len(words), len(hit), sorted(ids))
        assert sum(len(split(text[s.start:s.end])) for s in found[k].spans) == len(hit)
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and not {0, 1, 3} & {r.doc_id for r in kept.collect()}
    assert kept.count() == len(texts) - 3


def test_pseudonyms_keep_format_and_links_and_can_be_undone(spark):
    text = ("anna.b55@mail.example.com, +1 (017) 555-7713, 10.2.30.176, 4111111111111111, 1984-02-29, 31/12/1999, "
            "GB82 WEST 1234 5698 7654 32, 078-05-1120; not 4111111111111112, 2023-02-30, 300.1.1.1, version 4.0")
    docs = documents(spark, [text, "x " + text, *ODD])
    found = by_id(pseudonyms.find_personal(docs, b"key"))
    new = found[0].text
    assert len(new) == len(text) and new.endswith(text[text.index("; not"):]) and found[1].text == "x " + new
    assert [f.kind for f in found[0].found] == ["mail", "phone", "address", "card", "date", "date", "account", "security"]
    assert all(text[f.start:f.end] not in new for f in found[0].found)
    assert [f.kind for f in found[0].found] == [m.lastgroup for m in pseudonyms.PERSONAL.finditer(new[:new.index("; not")])]
    changed = pseudonyms.pseudonymise(docs, b"key")
    assert changed.columns == docs.columns
    back = by_id(pseudonyms.pseudonymise(changed, b"key", back=True))
    assert [back[k].text for k in range(10)] == [text, "x " + text, *ODD]


@pytest.mark.parametrize("text, values", [
    ("4111 1111 1111 1111 12/25", ["4111 1111 1111 1111"]), ("4111 1111 1111 1111 123", ["4111 1111 1111 1111"]),
    ("4111111111111111 7", ["4111111111111111"]), ("on 12/25/1990, 25.12.1990", ["12/25/1990", "25.12.1990"])])
def test_card_numbers_before_other_digits_and_dates_in_both_orders(text, values):
    """Test numbers of no real card."""
    for key in (b"%d" % k for k in range(40)):
        new, found = pseudonyms.replacer(key)()(text)
        assert [text[f["start"]:f["end"]] for f in found] == values and not any(v in new for v in values)
        assert pseudonyms.replacer(key, back=True)()(new)[0] == text


def test_very_long_words_take_one_pass():
    """Made-up runs without a blank, which a search from every letter would take hours for."""
    replace = pseudonyms.replacer(b"key")()
    for run in ("z1" * 500_000, "z.1-" * 250_000, "eyJ" * 300_000):
        assert replace(run) == (run, []) and not list(secrets.spans(run))
    assert [f["start"] for f in replace("..-anna@mail.example.com")[1]] == [3]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_one_to_one(size):
    taken = [pseudonyms.permuted(x, size, b"k", "test") for x in range(size)]
    assert sorted(taken) == list(range(size))
    assert [pseudonyms.permuted(x, size, b"k", "test", back=True) for x in taken] == list(range(size))


def test_pieces_match_sentencepiece_and_decode_exactly(spark):
    import sentencepiece
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = ["Hello  world\n", "漢字 🙂🙂 x", " lead", "<s>no mark</s>", *sentences(6, 3, VOCABULARY), *ODD]
    encoded = pieces.encode(documents(spark, texts), model)
    found = by_id(encoded)
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert [found[k].ids for k in range(len(texts))] == own.encode([t or "" for t in texts])
    assert all(row.exact for row in found.values())
    assert [by_id(pieces.decode(encoded, model))[k].text for k in range(len(texts))] == [t or "" for t in texts]


def test_secrets_are_confirmed_by_structure(spark):
    number = lambda x: bytes([2, len(x)]) + x
    content = number(b"\0") + b"".join(number(bytes([k + 1] * 12)) for k in range(8))
    key = bytes([0x30, 0x81, len(content)]) + content if len(content) > 127 else bytes([0x30, len(content)]) + content
    plain = lambda data: base64.b64encode(data).decode()
    header = plain(b'{"alg":"HS256","typ":"JWT"}').rstrip("=")
    texts = [f"see {plain(key)} there", f"see {plain(key[:-1] + b'xx')} there", f"id {header}.e30.c2ln", "id eyJhbGciOiJ4.e30.c2ln",
             'é Password: "abc123" token=abc', f"AKIA{'A1' * 8} AKIAAAAA {'0f' * 12}", *ODD]
    found = by_id(secrets.find_secrets(documents(spark, texts)))
    kinds = [[s.kind for s in found[k].spans] for k in range(len(texts))]
    assert kinds == [["key"], [], ["signed"], [], ["assign"], ["access", "hex"], *[[]] * len(ODD)]
    assert (found[4].spans[0].start, found[4].spans[0].end) == (2, 19)


def test_secrets_in_escaped_text():
    """A token and a key made up for this test, as addresses, logs and JSON files write them."""
    plain = lambda data: base64.b64encode(data).decode()
    token = plain(b'{"alg":"HS256","typ":"JWT"}').rstrip("=") + ".e30.c2ln"
    for before in ("Bearer%20", "jwt%3D", "line\\n", "sess_", "long-prefix-1.", "eyJ", ""):
        assert list(secrets.spans(before + token)) == [(len(before), 3, len(before + token))]
    assert not list(secrets.spans("eyJ" * 300_000 + ".e30.c2ln"))
    content = b"\2\1\0" + b"".join(bytes([2, 12]) + bytes([k + 1] * 12) for k in range(8))
    key = bytes([0x30, len(content)]) + content
    code = plain(key)
    for lines in ("\n", "\\n", "\\\\n"):
        text = lines.join(["-----BEGIN RSA PRIVATE KEY-----", code[:64], code[64:], "-----END RSA PRIVATE KEY-----"])
        assert (0, 4, len(text)) in list(secrets.spans(text))
    assert (0, 4, 2 * len(key)) in list(secrets.spans(key.hex().upper()))


def test_languages_and_mixtures(spark):
    other = [w[::-1].replace("i", "ü") for w in VOCABULARY]
    a, b = sentences(7, 40, VOCABULARY), sentences(8, 40, other)
    train = spark.createDataFrame([(t, "aa") for t in a[:20]] + [(t, "bb") for t in b[:20]] + [(None, "aa"), ("x", None)],
                                  "text string, lang string")
    model = language.fit_languages(train)
    found = by_id(language.predict_languages(documents(spark, [*a[20:], *b[20:], a[0] + " " + a[1] + " " + b[0], *ODD]), model))
    assert [found[k].lang for k in range(41)] == ["aa"] * 20 + ["bb"] * 20 + ["aa"]
    assert len(found[40].languages) == 2 and 0.5 < found[40].score < 0.8 and len(found[0].languages) == 1
    assert [found[k].lang == "und" for k in range(41, 49)] == [True] * 4 + [False] * 4
    nothing = language.fit_languages(train.limit(0))
    assert {r.lang for r in language.predict_languages(documents(spark, ["word"]), nothing).collect()} == {"und"}


def test_language_model_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 20)  # most counts are joined
    pairs = [" ".join(f"{w} {w}x" for w in t.split()) for t in sentences(9, 60, VOCABULARY)]
    texts = [*pairs, "Unseen words here", *ODD]
    work, docs = Workspace(spark, "test"), documents(spark, texts)
    train = docs.where("doc_id < 40")
    found = by_id(language_model.score(work, docs, language_model.fit(work, train)))
    split = lambda t: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
    count = Counter(w for t in texts[:40] for w in split(t))
    size = sum(count.values()) + 0.5 * (len(count) + 1)
    for k, text in enumerate(texts):
        words = split(text)
        assert (found[k].n_tokens, found[k].n_known) == (len(words), sum(w in count for w in words))
        assert found[k].base_score == pytest.approx(sum(math.log10((count[w] + 0.5) / size) for w in words))
    assert sum(found[k].score - found[k].base_score for k in range(40, 60)) > 0
    empty = language_model.fit(work, train.limit(0))
    assert language_model.score(work, docs, empty).count() == len(texts)


def test_vector_links_by_brute_force(spark):
    make = np.random.default_rng(1)
    rows = make.normal(size=(600, 16))
    rows[100:160] = rows[0] + make.normal(size=(60, 16)) * 0.05
    rows[200:230] = rows[1]
    rows[300:310] = rows[2:12] * 2
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3, []]
    vectors = spark.createDataFrame([(k, v) for k, v in enumerate([*rows.tolist(), *odd])],
                                    "vec_id long, embedding array<double>")
    found = by_id(vector_links.link_vectors(vectors), "vec_id")
    assert [found[k].n_links for k in range(606)] == [*links.tolist(), *[0] * 6]
    assert found[150].component_id == 0 and found[229].component_id == 1 and found[605].kept
    assert vector_links.link_vectors(vectors.limit(0)).count() == 0


def test_vectors_of_every_length_and_size_are_linked(spark):
    make = np.random.default_rng(8)
    long, short = make.normal(size=(300, 12)), make.normal(size=(40, 5))
    long[200:220], short[10:14] = long[0] * 1.5, short[0] + 0.01
    large = [[1e300, 2e300, -1e300], [1e-310, 2e-310, -1e-310], [1.0, 2.0, -1.0], [1.0, 2.0, float("inf")]]
    rows = [*long.tolist(), *short.tolist(), *large]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = by_id(vector_links.link_vectors(vectors), "vec_id")
    for part, first in ((long, 0), (short, 300)):
        unit = part / np.linalg.norm(part, axis=1, keepdims=True)
        links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
        assert [found[first + k].n_links for k in range(len(part))] == links.tolist()
    assert found[313].component_id == 300 and [found[k].n_links for k in range(340, 344)] == [2, 2, 2, 0]


def test_saturated_neighbour_lists_grow_to_the_first_that_is_no_link(spark):
    pairs = [("full", k, 0.99 - k / 1000, False) for k in range(20)] + [("full", 90 + k, 0.9, False) for k in range(9)]
    pairs += [("few", k, 0.97 if k < 3 else 0.5, False) for k in range(20)] + [("own", k, 0.99, True) for k in range(20)]
    lists = vector_links.nearest(spark.createDataFrame(pairs, "a string, b long, cosine double, same boolean"), 48, 0.95)
    assert {r.a: r["count"] for r in lists.groupBy("a").count().collect()} == {"full": 21, "few": 6, "own": 6}


def test_groups_that_touch_at_their_edges_are_one(spark):
    make = np.random.default_rng(5)
    centre = np.zeros((2, 64))
    centre[0, 0], centre[1, :2] = 1, (0.94, math.sqrt(1 - 0.94 ** 2))
    rows = np.repeat(centre, 200, axis=0) + make.normal(size=(400, 64)) * 0.018
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    assert 0 < close[:200, 200:].sum() < 400
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = by_id(vector_links.link_vectors(vectors), "vec_id")
    assert {r.component_id for r in found.values()} == {0}
    assert [found[k].n_links for k in range(400)] == (close.sum(axis=1) - 1).tolist()


def test_lone_pairs_are_found_beside_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL", 8)  # as many planes as a table of 100,000 vectors has
    make = np.random.default_rng(6)
    rows = make.normal(size=(3000, 64))
    rows[2000:] = rows[0] + make.normal(size=(1000, 64)) * 0.1
    rows[1000:1300] = rows[100:400] + make.normal(size=(300, 64)) * 0.29
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert 200 < (links[100:400] == 1).sum()
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = by_id(vector_links.link_vectors(vectors), "vec_id")
    assert sum(found[k].n_links != links[k] for k in range(3000)) <= 6


def test_documents_of_token_files_span_blocks(spark, tmp_path):
    ids = [[5, 6, 0, 0, 7, 7, 7, 7, 7, 7, 7, 0], [1, 0, 2, 3], [], [0]]
    for k, file in enumerate(ids):
        (tmp_path / f"{k}.bin").write_bytes(np.array(file, "<u2").tobytes() + b"\1" * (k == 1))
    found = token_files.document_lengths(spark, str(tmp_path), 0, block_bytes=6).collect()
    assert sorted((r.file[-5], r.number, r.first_token, r.n_tokens, r.ended) for r in found) == [
        ("0", 0, 0, 2, True), ("0", 1, 3, 0, True), ("0", 2, 4, 7, True),
        ("1", 0, 0, 1, True), ("1", 1, 2, 2, False), ("3", 0, 0, 0, True)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_pipeline_and_held_out_quality(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    kept = corpus_pipeline.run(spark, folder)
    assert 500 < kept.count() < 1000 and kept.where("exact").count() == kept.count()
    predicted = jobs.document_quality(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet").dropna(), "doc_id")
    assert predicted.where("predicted = quality").count() >= 0.9 * predicted.count()
