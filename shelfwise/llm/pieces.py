"""SentencePiece models run by the tokenizers library, in both directions.

The model file's protobuf is read for its pieces, scores and normaliser, and an
equal tokenizer is built from them: the marker for blanks, unigram scores or
merge order, and bytes for characters without a piece.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from shelfwise.llm.frames import per_document

BLANK = "▁"
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
# Each thread of the tokenizer keeps memory of its own, and so does each text until its batch is done.
THREADS, TEXTS_AT_ONCE = 2, 64


def fields(data: bytes) -> Iterator[tuple[int, object]]:
    """Number and value of each field of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
            continue
        size = number() if kind == 2 else 8 if kind == 1 else 4
        value = data[at:at + size]
        at += size
        yield field, struct.unpack("<f", value)[0] if kind == 5 else value


def build_tokenizer(model: bytes) -> Tokenizer:
    """A tokenizer that gives the same ids as the SentencePiece model (unigram or BPE)."""
    pieces: list[tuple[str, float, int]] = []
    trainer: dict[int, object] = {}
    normal: dict[int, object] = {}
    for field, value in fields(model):
        if field == 1:
            piece = {1: b"", 2: 0.0, 3: NORMAL} | dict(fields(value))
            pieces.append((piece[1].decode(), piece[2], piece[3]))
        elif field == 2:
            trainer = dict(fields(value))
        elif field == 3:
            normal = dict(fields(value))
    unknown = next((k for k, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN), None)
    fallback = any(kind == BYTE for _, _, kind in pieces)
    if trainer.get(3, UNIGRAM) == UNIGRAM:
        lowest = min(score for _, score, _ in pieces) - 1e4  # control pieces never come from text
        core = models.Unigram([(p, s if kind in (NORMAL, USER) else lowest) for p, s, kind in pieces],
                              unknown, fallback)
    elif trainer[3] == BPE:
        ids = {piece: k for k, (piece, _, _) in enumerate(pieces)}
        usable = {piece for piece, _, kind in pieces if kind in (NORMAL, USER)}
        merges = [(-pieces[ids[piece]][1], ids[piece], ids[piece[:k]], piece[:k], piece[k:])
                  for piece in usable for k in range(1, len(piece)) if piece[:k] in usable and piece[k:] in usable]
        core = models.BPE(ids, [(a, b) for *_, a, b in sorted(merges)], unk_token=pieces[unknown][0],
                          fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(normal[2])] if normal.get(2) else []
    if normal.get(4, 1):
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(BLANK)] * bool(normal.get(3, 1)) + [normalizers.Replace(" ", BLANK)]
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(BLANK in piece.lstrip(BLANK) for piece, _, kind in pieces if kind in (NORMAL, USER)):
        # No piece goes on past a blank, so words can be looked up one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{BLANK}+[^{BLANK}]*"), "isolated")
    tokenizer.add_tokens([piece for piece, _, kind in pieces if kind == USER])
    return tokenizer


def text_pieces(model: bytes) -> tuple[list[bytes], bool]:
    """The text that each id stands for, and whether a blank was put before the first word."""
    found, marked = [], True
    for field, value in fields(model):
        if field == 1:
            piece = {1: b"", 3: NORMAL} | dict(fields(value))
            found.append(bytes([int(piece[1][3:5], 16)]) if piece[3] == BYTE
                         else b"" if piece[3] == CONTROL else piece[1].replace(BLANK.encode(), b" "))
        elif field == 3:
            marked = bool(dict(fields(value)).get(3, 1))
    return found, marked


def joined(ids: Iterable[int], pieces: tuple[list[bytes], bool]) -> str:
    """The text of a sequence of ids; bytes that are no UTF-8 become replacement characters."""
    text = b"".join(map(pieces[0].__getitem__, ids)).decode(errors="replace")
    return text[1:] if pieces[1] and text[:1] == " " else text


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its piece ``ids``, ``n_tokens`` and whether decoding them gives the text back (``exact``).

    One row per input row. A null text counts as empty and has no ids. A text is
    not exact where the model's own normaliser changes it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"json": build_tokenizer(model).to_str(), "pieces": text_pieces(model)})

    def start():
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        known = shared.value  # stays in the Python worker, and with it the tokenizer
        if "tokenizer" not in known:
            known["tokenizer"] = Tokenizer.from_str(known["json"])

        def run(texts: pa.Array) -> dict[str, object]:
            plain = [t or "" for t in texts.to_pylist()]
            ids = [e.ids for low in range(0, len(plain), TEXTS_AT_ONCE) for e in known["tokenizer"].encode_batch_fast(
                plain[low:low + TEXTS_AT_ONCE], add_special_tokens=False)]
            return {"ids": ids, "n_tokens": [len(x) for x in ids],
                    "exact": [joined(a, known["pieces"]) == b for a, b in zip(ids, plain, strict=True)]}
        return run

    return per_document(docs, "ids array<int>, n_tokens long, exact boolean", start, id_col, text_col)


def decode(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Per row: its id and the ``text`` of its piece ids. Null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(text_pieces(model))
    kind = encoded.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [joined(ids or [], shared.value) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    return encoded.select(id_col, ids_col).mapInArrow(run, f"`{id_col}` {kind}, text string")
