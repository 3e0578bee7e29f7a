"""Scores of texts under a maximum-entropy model of the next word.

The probability of a word is that of its class, given the two words before it,
times the word's share of its class. The most frequent words are classes of their
own, all others are classed by their first letters. Class probabilities are a
softmax over features: the previous word, the word before it (a skip), and both
together. This has two layers:

* A few very frequent words are told apart, all others by their spelling. These
  weights are few. They are fitted by gradients that tasks compute and the driver adds up.
* Every other word, and every pair of words, has weights of its own for the classes
  seen after it. They grow with the corpus, so they are never in one place: texts to
  score are sent, as numbers, to the tasks that hold the counts of the same words. The
  weights are the one step of scaling that makes the first layer agree with the
  counts, smoothed. A pair builds on its previous word or, where that is one of the
  few very frequent ones, on the word before it.

A plain smoothed word-frequency score is given beside it, for comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.frames import Workspace, consecutive, per_document
from shelfwise.llm.words import BLANK_SEPARATED, Splitter, mix, slices, utf8

END = np.uint64(0x656E64)  # stands for the end of a text; no word has this hash but by chance
SPELLINGS = 64
OWN_CLASSES = 160
# Contexts: a word's own number if it is among the most frequent, else one by its spelling. 0 is the text's start.
OWN_CONTEXTS, CONTEXTS = 47, 64
JOINT = 1024
CLASSES = OWN_CLASSES + SPELLINGS
UPDATES = 15
# So many words at most are broadcast with their counts. Counts of rarer words are joined.
FREQUENT = 400_000
# So many words of the first layer weigh as much as the counts of a word, and of a pair of words.
WORD_PRIOR, PAIR_PRIOR = 20.0, 5.0
# Words are sent in packets of about this many. A group of contexts gets about as many on average, or fewer.
PACKET = 3_000_000
# Groups are dealt over so many tasks, at any size, since each returns a sum for every text.
SHARES = 32
# So many sums of texts at most are held by a task before it returns them.
SUMS = 16_000_000
# Contexts whose weights are held as full tables at a time.
BLOCK = 2048


class Reader:
    """Words of a batch of texts as hashes, each text followed by its end, with a spelling class for each."""

    def __init__(self) -> None:
        self.split = Splitter(BLANK_SEPARATED)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = utf8(texts)
        words, text, starts, ends = self.split(data, offsets)
        first = self.split.table[data[starts]] * np.uint64(256) if len(words) else np.zeros(0, np.uint64)
        second = starts + 1 < ends
        first[second] += self.split.table[data[starts[second] + 1]]
        at = np.searchsorted(text, np.arange(len(texts)), "right")
        return (np.insert(words, at, END), np.insert((mix(first) % np.uint64(SPELLINGS)).astype(np.int64), at, 0),
                np.insert(text, at, np.arange(len(texts))))


def find(table: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, words), max(len(table) - 1, 0))
    return at, table[at] == words if len(table) else np.zeros(len(words), bool)


def numbered(own: tuple[np.ndarray, np.ndarray], words: np.ndarray, spelling: np.ndarray,
             text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context and class of every word. ``own`` holds the classes' words in order of hash and their ranks."""
    at, there = find(own[0], words)
    rank = np.where(there, own[1][at] if len(own[0]) else 0, CLASSES)
    context = np.where(rank < OWN_CONTEXTS, rank + 1, OWN_CONTEXTS + 1 + spelling % (CONTEXTS - OWN_CONTEXTS - 1))
    before = np.zeros((2, len(words)), np.int64)
    for k in (1, 2):
        same = text[k:] == text[:-k]
        before[k - 1, k:][same] = context[:-k][same]
    return before[1] * CONTEXTS + before[0], np.where(there, rank, OWN_CLASSES + spelling)


def followed(words: np.ndarray, context: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words that the first layer doesn't tell apart by their context: where they are, a hash of the context's
    leading word, and a number made of that word (28 bits), the context's other word (28) and the class (8).

    Leading is the previous word or, if that has a context of its own, the one before.
    """
    skip, previous = np.divmod(context, CONTEXTS)
    at = np.flatnonzero((previous > OWN_CONTEXTS) | (skip > OWN_CONTEXTS))
    skip, previous, skips = skip[at], previous[at], previous[at] <= OWN_CONTEXTS
    before, last = np.where(skip > 0, words[at - 2], 0), words[at - 1]
    lead, other = np.where(skips, before, last), np.where(skips, last, before)
    kind = np.where(skips, CONTEXTS + skip, previous).astype(np.uint64)
    place = np.where(skips, previous, skip).astype(np.uint64)
    lead, other = mix(lead), mix(other)
    number = kind << np.uint64(21) | lead >> np.uint64(43)
    number = number << np.uint64(28) | place << np.uint64(22) | other >> np.uint64(42)
    return at, lead & np.uint64(0xFFFFFFFF), number << np.uint64(8) | group[at].astype(np.uint64)


def text_keys(words: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """A hash of each text's words in their order."""
    starts = np.searchsorted(text, np.arange(n + 1))
    place = (np.arange(len(words)) - starts[text]).astype(np.uint64)
    total = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(words + mix(place + np.uint64(1))), dtype=np.uint64)]
    return total[starts[1:]] - total[starts[:-1]]


def pack(values: np.ndarray) -> bytes:
    """Compressed byte by byte of all values, since the high bytes of sorted numbers hardly change."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def send_contexts(docs: DataFrame, own: tuple[np.ndarray, np.ndarray], groups: int, text_col: str,
                  training: bool) -> DataFrame:
    """Packets of words with their contexts, by group of leading words. Those to score also tell their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, held, size, texts = Reader(), [], 0, 0

        def packets() -> Iterator[pa.RecordBatch]:
            lead, number, text = (np.concatenate([x[k] for x in held]) for k in range(3))
            keys = np.concatenate([x[3] for x in held])
            group = (lead % np.uint64(groups)).astype(np.int64)
            order = np.argsort(number)
            order = order[np.argsort(group[order], kind="stable")]
            ends = np.searchsorted(group[order], np.arange(groups + 1))
            for k in np.flatnonzero(np.diff(ends)):
                part = order[ends[k]:ends[k + 1]]
                seen, place = np.unique(text[part], return_inverse=True)
                row = [k, len(part), pack(number[part]), *([0, None, None] if training else
                                                           [len(seen), pack(place.astype(np.uint32)), keys[seen].tobytes()])]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds, strict=True)], names=names)

        for batch in batches:
            for low, high in slices(batch.column(0)):
                words, spelling, text = read(batch.column(0).slice(low, high - low))
                at, lead, number = followed(words, *numbered(own, words, spelling, text))
                keys = np.zeros(0, np.uint64) if training else text_keys(words, text, high - low)
                held.append((lead, number, text[at] + texts, keys))
                size, texts = size + len(at), texts + high - low
                if size + texts > PACKET:
                    yield from packets()
                    held, size, texts = [], 0, 0
        if size:
            yield from packets()

    names = ["group", "n", "numbers", "texts", "places", "keys"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary()]
    return docs.select(F.col(text_col).cast("string")).mapInArrow(
        run, "group long, n long, numbers binary, texts long, places binary, keys binary")


def context_gains(counted: np.ndarray, asked: np.ndarray, table: np.ndarray) -> np.ndarray:
    """What the second layer adds to the log10 probability of each word of ``asked``.

    Both are sorted numbers from :func:`followed`, ``counted`` those of the training
    texts. ``table`` has the first layer's probabilities by skip, previous word and class.
    """
    gain = np.zeros(len(asked))
    if not len(counted) or not len(asked):
        return gain
    lead, asked_lead = counted >> np.uint64(36), asked >> np.uint64(36)
    first = np.flatnonzero(np.r_[True, lead[1:] != lead[:-1]])
    leads, first = lead[first], np.r_[first, len(counted)]
    kinds = leads >> np.uint64(21)
    cuts = np.flatnonzero(np.r_[True, kinds[1:] != kinds[:-1], True])
    for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
        kind = int(kinds[start])
        chance = table[kind - CONTEXTS] if kind >= CONTEXTS else table[:, kind]
        for low in range(start, stop, BLOCK):
            high = min(low + BLOCK, stop)
            known, size = counted[first[low]:first[high]], high - low
            a, b = np.searchsorted(asked_lead, leads[low]), np.searchsorted(asked_lead, leads[high - 1], "right")
            new = asked[a:b]
            row, there = find(leads[low:high], asked_lead[a:b])
            new, row = new[there], row[there]
            if not len(new):
                continue
            total = np.diff(first[low:high + 1])
            group, place = ((x & np.uint64(255)).astype(np.int64) for x in (known, known >> np.uint64(30)))
            line = np.repeat(np.arange(size), total)
            seen = np.bincount(line * CLASSES + group, minlength=size * CLASSES).reshape(size, CLASSES)
            places = np.bincount(line * CONTEXTS + (place & 63), minlength=size * CONTEXTS).reshape(size, CONTEXTS)
            factor = seen * total[:, None] / (WORD_PRIOR * (places @ chance))
            norm = 1 + factor @ chance.T
            group = (new & np.uint64(255)).astype(np.int64)
            place = (new >> np.uint64(30) & np.uint64(63)).astype(np.int64)
            plain = chance[place, group]
            word = plain * (1 + factor[row, group]) / norm[row, place]
            both, pairs = (np.searchsorted(x, y, "right") - np.searchsorted(x, y)
                           for x, y in ((known, new), (known >> np.uint64(8), new >> np.uint64(8))))
            gain[a + np.flatnonzero(there)] = np.log10((PAIR_PRIOR * word + both) / (PAIR_PRIOR + pairs) / plain)
    return gain


def score_contexts(packets: DataFrame, table: np.ndarray) -> DataFrame:
    """The second layer's share of the score by text (``key``), and the number of words that it is for."""
    shared = packets.sparkSession.sparkContext.broadcast(table.reshape(CONTEXTS, CONTEXTS, CLASSES))

    def gains(packets: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counted, asked, text, keys, texts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [], [], 0
        for n, numbers, count, places, key in packets:
            (counted if key is None else asked).append(unpack(numbers, n, np.uint64))
            if key is not None:
                text.append(unpack(places, n, np.uint32).astype(np.int64) + texts)
                keys.append(np.frombuffer(key, np.int64))
                texts += count
        if not texts:
            return np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        asked, text = np.concatenate(asked), np.concatenate(text)
        order = np.argsort(asked)
        gain = context_gains(np.sort(np.concatenate(counted)), asked[order], shared.value)
        return summed([(np.concatenate(keys), np.bincount(text[order], gain, texts), np.bincount(text, minlength=texts))])

    def summed(held: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, gain, words = (np.concatenate(x) for x in zip(*held, strict=True))
        keys, place = np.unique(keys, return_inverse=True)
        return keys, np.bincount(place, gain, len(keys)), np.bincount(place, words, len(keys)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for packets in consecutive(batches):
            held.append(gains(packets))
            if sum(len(x[0]) for x in held) > SUMS:
                held = [summed(held)]
                if len(held[0][0]) > SUMS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], names=["key", "gain", "words"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in summed(held)], names=["key", "gain", "words"])

    return (packets.repartition(F.col("group") % SHARES).sortWithinPartitions("group")
            .mapInArrow(run, "key long, gain double, words long")
            .groupBy("key").agg(F.sum("gain").alias("gain"), F.sum("words").alias("words")))


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """How often each word (by its hash) occurs in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, held, size = Reader(), [], 0

        def summed() -> Iterator[pa.RecordBatch]:
            words, spelling, count = (np.concatenate(x) for x in zip(*held, strict=True))
            words, first, place = np.unique(words, return_index=True, return_inverse=True)
            total = np.bincount(place, count).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(spelling[first]), pa.array(total)],
                                             names=["word", "spelling", "n"])

        for batch in batches:
            for low, high in slices(batch.column(0)):
                words, spelling, _ = read(batch.column(0).slice(low, high - low))
                words, first, count = np.unique(words, return_index=True, return_counts=True)
                held.append((words, spelling[first], count))
                size += len(words)
                if size > 3_000_000:
                    yield from summed()
                    held, size = [], 0
        if held:
            yield from summed()

    return (docs.select(F.col(text_col).cast("string")).mapInArrow(run, "word long, spelling long, n long")
            .groupBy("word", "spelling").agg(F.sum("n").alias("n")))


def count_contexts(docs: DataFrame, own: tuple[np.ndarray, np.ndarray], text_col: str) -> DataFrame:
    """How often each class follows each context, one row per context seen."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, total = Reader(), np.zeros(CONTEXTS * CONTEXTS * CLASSES, np.int64)
        for batch in batches:
            for low, high in slices(batch.column(0)):
                words, spelling, text = read(batch.column(0).slice(low, high - low))
                context, group = numbered(own, words, spelling, text)
                total += np.bincount(context * CLASSES + group, minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at // CLASSES), pa.array(at % CLASSES), pa.array(total[at])],
                                         names=["context", "class", "n"])

    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "context long, class long, n long")
    return (counts.groupBy("context", "class").agg(F.sum("n").alias("n")).groupBy("context")
            .agg(F.collect_list("class").alias("classes"), F.collect_list(F.col("n").cast("double")).alias("counts")))


def features(context: np.ndarray) -> list[np.ndarray]:
    """The rows of the weights that a context adds up: previous word, the one before, both."""
    skip, previous = np.divmod(context, CONTEXTS)
    joint = (mix(context.astype(np.uint64)) % np.uint64(JOINT)).astype(np.int64)
    return [previous, CONTEXTS + skip, 2 * CONTEXTS + joint]


def chances(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Probability of every class in each context."""
    power = sum(weights[rows] for rows in features(context))
    power = np.exp(power - power.max(axis=1, keepdims=True))
    return power / power.sum(axis=1, keepdims=True)


def fit_classes(contexts: DataFrame) -> np.ndarray:
    """Weights of the features, one column per class."""
    session = contexts.sparkSession
    weights = np.zeros((2 * CONTEXTS + JOINT, CLASSES))
    for _ in range(UPDATES):
        shared = session.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            seen, expected = np.zeros(shared.value.shape), np.zeros(shared.value.shape)
            for batch in batches:
                context = batch.column(0).to_numpy()
                counts = np.zeros((len(context), CLASSES))
                for k, (group, n) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                    counts[k, group] = n
                model = chances(shared.value, context) * counts.sum(axis=1, keepdims=True)
                for rows in features(context):
                    np.add.at(seen, rows, counts)
                    np.add.at(expected, rows, model)
            yield pa.RecordBatch.from_arrays([pa.array([seen.tobytes()]), pa.array([expected.tobytes()])],
                                             names=["seen", "expected"])

        seen, expected = np.zeros(weights.shape), np.zeros(weights.shape)
        for row in contexts.mapInArrow(run, "seen binary, expected binary").toLocalIterator():
            seen += np.frombuffer(row.seen).reshape(weights.shape)
            expected += np.frombuffer(row.expected).reshape(weights.shape)
        # The gradient is seen - expected. Dividing by their size gives each weight a fitting step.
        weights = weights + (seen - expected) / (seen + expected + 1) * 0.8
        shared.destroy()
    return weights


def first_layer(contexts: DataFrame) -> np.ndarray:
    """Probability of every class in each context: the fitted ones, made to agree with the context's own counts."""
    chance = chances(fit_classes(contexts), np.arange(CONTEXTS * CONTEXTS))
    for row in contexts.select("context", F.col("classes").cast("array<int>"), F.col("counts").cast("array<float>")).toLocalIterator():
        plain = chance[row.context] * PAIR_PRIOR
        plain[row.classes] += row.counts
        chance[row.context] = plain / plain.sum()
    return chance


@dataclass
class Model:
    """Counts of all training words and contexts, and what the tasks need to score texts."""

    counts: DataFrame
    contexts: DataFrame
    groups: int
    total: int
    distinct: int
    rare_below: int
    frequent: tuple[np.ndarray, np.ndarray]
    own: tuple[np.ndarray, np.ndarray]
    spelling_mass: np.ndarray
    chance: np.ndarray


def fit(work: Workspace, docs: DataFrame, text_col: str = "text") -> Model:
    """Counts all texts of ``docs`` and fits the class model to the counts. A null text counts as empty."""
    counts = work.save(count_words(docs, text_col))
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.min("n").alias("least"),
                                                      F.sum("n").alias("n")).orderBy(F.desc("level")).collect()
    held, rare_below = 0, (levels[0].least + 1) if levels else 1
    for row in levels:
        held += row.words
        if held > FREQUENT:
            break
        rare_below = row.least
    frequent = counts.where(F.col("n") >= rare_below).select("word", "n").toArrow()
    words, n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    top = np.lexsort((words, -n, words != END))[:OWN_CLASSES]  # the end comes first
    ranks = np.argsort(words[top])
    own = words[top][ranks], ranks
    mass = np.full(SPELLINGS, 0.5)
    rest = counts.where(~F.col("word").isin([int(x) for x in own[0].view(np.int64)]))
    for row in rest.groupBy("spelling").agg(F.sum(F.col("n") + 0.5).alias("mass")).collect():
        mass[row.spelling] += row.mass
    chance = first_layer(work.save(count_contexts(docs, own, text_col).coalesce(8)))
    total = sum(row.n for row in levels)
    groups = SHARES * (total // (SHARES * PACKET) + 1)
    return Model(counts, send_contexts(docs, own, groups, text_col, True), groups, total, sum(row.words for row in levels),
                 rare_below, (words, n), own, mass, chance)


def score(work: Workspace, docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its words and end (``n_tokens``), those seen in training (``n_known``), and two scores.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of
    its words' smoothed frequencies. One row per input row; null and empty texts are
    an end alone.
    """
    table = np.log10(model.chance).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.frequent[0], np.log10(model.frequent[1] + 0.5), model.own, np.log10(model.spelling_mass), table))

    def start():
        (known, chance, own, mass, table), read = shared.value, Reader()

        def run(texts: pa.Array) -> dict[str, object]:
            words, spelling, text = read(texts)
            context, group = numbered(own, words, spelling, text)
            at, there = find(known, words)
            plain = np.where(there, chance[at] if len(known) else 0, 0)
            in_class = np.where(group < OWN_CLASSES, 0, plain - mass[spelling])
            n, rare = len(texts), ~there
            ends = np.searchsorted(text[rare], np.arange(n + 1))
            followers = np.bincount(text[followed(words, context, group)[0]], minlength=n)
            return {"key": text_keys(words, text, n).view(np.int64), "followers": followers,
                    "n_tokens": np.bincount(text, minlength=n), "n_frequent": np.bincount(text[there], minlength=n),
                    "base": np.bincount(text, plain, n), "model": np.bincount(text, table[context, group] + in_class, n),
                    "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[rare].view(np.int64)))}
        return run

    scored = work.save(per_document(
        docs, "key long, followers long, n_tokens long, n_frequent long, base double, model double, rare array<long>", start, id_col, text_col)
        .withColumn("row", F.monotonically_increasing_id()))
    counts = model.counts.where(F.col("n") < model.rare_below).select("word", "n")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("chance"), F.count("n").alias("n_rare")))
    # Equal texts share a key, and their gains are equal: the sum is divided by how often the text's words were sent.
    asked = send_contexts(docs, model.own, model.groups, text_col, False)
    gains = score_contexts(model.contexts.unionAll(asked), model.chance.astype(np.float32))
    size = model.total + 0.5 * (model.distinct + 1)

    def none(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    return scored.drop("rare").join(rare, "row", "left").join(gains, "key", "left").select(
        id_col, "n_tokens", (F.col("n_frequent") + none("n_rare")).alias("n_known"),
        (F.col("base") + none("chance") - F.col("n_tokens") * float(np.log10(size))).alias("base_score"),
        (F.col("model") + none("chance") + none("gain") * F.col("followers") / F.greatest("words", F.lit(1))).alias("score"))
