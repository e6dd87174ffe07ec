"""SentencePiece models run by the tokenizers library: encoding and decoding of whole corpora.

The model file is a protocol buffer. It is read here field by field, and its
normaliser, white-space marker, pieces, scores and byte fallback are rebuilt as
a ``tokenizers.Tokenizer``, which encodes batches on several threads. Both kinds
of models are supported: unigram (pieces with scores) and BPE (the scores rank
the merges).

Where no piece continues over the start of a word, encoding a text is encoding
its words one by one. So normalised texts are cut there, each batch's new words
are encoded together, and the ids of known words come from a bounded cache.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from zaiko.llm.texts import documents, id_and_body, per_document

MARK = "▁"  # stands for a space inside pieces
# Field numbers of the model file's messages, and its numbers for kinds of models and pieces.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
MODEL_TYPE, BYTE_FALLBACK = 3, 35
CHARSMAP, DUMMY_PREFIX, REMOVE_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
CACHED_WORDS = 400_000
WORDS_AT_ONCE = 200
# Put before pieces that no text may match; normalised texts have no plain spaces.
HIDDEN = " \uffff"


def message(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of each field of a protocol buffer message."""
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
        size = {1: 8, 5: 4}.get(kind) or number()
        yield field, data[at : at + size]
        at += size


def read_model(path: str) -> tuple[list[tuple[str, float, int]], dict, dict]:
    """Pieces as (text, score, kind), and the trainer's and normaliser's fields."""
    pieces, specs = [], {TRAINER: {}, NORMALIZER: {}}
    with open(path, "rb") as file:
        for field, value in message(file.read()):
            if field == PIECES:
                piece = dict(message(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif field in specs:
                specs[field] = dict(message(value))
    return pieces, specs[TRAINER], specs[NORMALIZER]


def merges_of(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score of the joined piece first."""
    ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED)}
    found = []
    for text, i in ids.items():
        splits = [(text[:k], text[k:]) for k in range(1, len(text)) if text[:k] in ids and text[k:] in ids]
        found += [(-pieces[i][1], ids[a], ids[b], a, b) for a, b in splits]
    return [(a, b) for *_, a, b in sorted(found)]


def build_tokenizer(path: str) -> Tokenizer:
    """The model file as a tokenizer that gives the same ids and texts."""
    pieces, trainer, normalizer = read_model(path)
    fallback = bool(trainer.get(BYTE_FALLBACK, 0))
    unknown = next(i for i, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN)
    if trainer.get(MODEL_TYPE, UNIGRAM) == UNIGRAM:
        vocab = [(text if kind in (NORMAL, USER_DEFINED) else HIDDEN + text, score) for text, score, kind in pieces]
        model = models.Unigram(vocab, unk_id=unknown)  # ``PieceCodec`` turns unknown text into bytes
    elif trainer[MODEL_TYPE] == BPE:
        vocab = {text: i for i, (text, _, _) in enumerate(pieces)}
        model = models.BPE(vocab, merges_of(pieces), unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(model)
    steps = []
    if normalizer.get(CHARSMAP):
        steps.append(normalizers.Precompiled(normalizer[CHARSMAP]))
    if normalizer.get(REMOVE_SPACES, 1):
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    dummy = bool(normalizer.get(DUMMY_PREFIX, 1))
    if dummy:
        steps.append(normalizers.Prepend(" "))
    if normalizer.get(ESCAPE_SPACES, 1):
        steps.append(normalizers.Replace(" ", MARK))
    tokenizer.normalizer = normalizers.Sequence(steps)
    own = [AddedToken(text, normalized=False) for text, _, kind in pieces if kind == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    tail = [decoders.Strip(" ", 1, 0)] if dummy else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(HIDDEN, ""), decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *tail])
    return tokenizer


class PieceCodec:
    """Encodes and decodes lists of texts."""

    def __init__(self, path: str):
        pieces, trainer, normalizer = read_model(path)
        self.tokenizer = build_tokenizer(path)
        self.normalizer = self.tokenizer.normalizer
        whole_words = not any(MARK in text.lstrip(MARK) for text, _, _ in pieces)
        own = any(kind == USER_DEFINED for *_, kind in pieces)
        self.words = re.compile(" *[^ ]+| +") if whole_words and not own and normalizer.get(ESCAPE_SPACES, 1) else None
        self.plain = not normalizer.get(CHARSMAP) and not normalizer.get(REMOVE_SPACES, 1)
        if self.words:  # the tokenizer gets words of texts that are normalised already
            self.tokenizer.normalizer = None
        # Unigram models with byte fallback: the unknown piece, and the piece of each byte.
        unigram = trainer.get(MODEL_TYPE, UNIGRAM) == UNIGRAM
        self.bytes = {int(text[1:-1], 16): i for i, (text, _, kind) in enumerate(pieces) if kind == BYTE and unigram}
        self.unknown = next(i for i, (*_, kind) in enumerate(pieces) if kind == UNKNOWN) if self.bytes else None
        self.known: dict[str, bytes] = {}  # ids of words
        self.altered: dict[str, str] = {}  # what words decode to that don't give themselves back
        self.strip = bool(normalizer.get(DUMMY_PREFIX, 1))
        # What each piece adds to a text; None where the library has to put several bytes together.
        self.texts: list[str | None] = []
        # How many letters end with each piece; unknown where some text has no pieces of its own.
        self.letters = None if unigram or not trainer.get(BYTE_FALLBACK, 0) else np.array(
            [int(not 0x80 <= int(text[1:-1], 16) < 0xC0) if kind == BYTE else len(text) for text, _, kind in pieces]
        )
        for text, _, kind in pieces:
            byte = int(text[1:-1], 16) if kind == BYTE else None
            plain = text.replace(MARK, " ") if kind in (NORMAL, USER_DEFINED) else None
            self.texts.append(chr(byte) if byte is not None and byte < 128 else plain)

    def normal(self, text: str) -> str:
        """The normalised text, still with spaces."""
        if self.plain:
            return " " + text if self.strip else text
        return self.normalizer.normalize_str(text).replace(MARK, " ")

    def ids(self, texts: list[str]) -> list[list[int]]:
        """What the tokenizer gives, with the bytes of unknown text where the model has pieces for them."""
        if self.unknown is None:
            return [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        found = []
        for encoding in self.tokenizer.encode_batch(texts, add_special_tokens=False):
            both = zip(encoding.ids, encoding.tokens, strict=True)
            found.append([i for piece, text in both for i in (map(self.bytes.get, text.encode()) if piece == self.unknown else (piece,))])
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self.encode_and_decode(texts)[0]

    def encode_and_decode(self, texts: list[str]) -> tuple[list[np.ndarray], list[str]]:
        """Each text's ids, and the text that they give back."""
        if self.words is None:
            found = [np.array(own, np.int32) for own in self.ids(texts)]
            return found, self.decode(found)
        normal = [self.normal(text) if text else "" for text in texts]
        cut = list(map(self.words.findall, normal))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
            self.altered.clear()
        self.learn(list(set(chain.from_iterable(cut)).difference(self.known)))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in cut]
        if self.altered:
            normal = ["".join([self.altered.get(word, word) for word in words]) for words in cut]
        return ids, list(map(self.start, normal))

    def learn(self, words: list[str]) -> None:
        """Encode new words, many at a time where their pieces can be told apart by length."""
        # After another word, only one that begins with a space and has letters keeps its pieces.
        whole = [word for word in words if word[0] == " " != word[-1]] if self.letters is not None else []
        groups = [whole[i : i + WORDS_AT_ONCE] for i in range(0, len(whole), WORDS_AT_ONCE)]
        groups += [[word] for word in set(words).difference(whole)]
        lines = ["".join(group) for group in groups]
        for group, line, own in zip(groups, lines, self.ids([line.replace(" ", MARK) for line in lines]), strict=True):
            ids = np.array(own, np.int32)
            cuts = [0, len(ids)]
            if len(group) > 1:
                cuts[1:] = np.searchsorted(np.cumsum(self.letters[ids]), np.cumsum([*map(len, group)]), "right").tolist()
            packed = ids.tobytes()
            self.known.update((word, packed[4 * a : 4 * b]) for word, a, b in zip(group, cuts, cuts[1:]))
            if self.spell(own) != line:
                spelt = ((word, self.spell(own[a:b])) for word, a, b in zip(group, cuts, cuts[1:]))
                self.altered.update((word, text) for word, text in spelt if text != word)

    def start(self, text: str) -> str:
        """A text without the space that encoding puts before it."""
        return text[1:] if self.strip and text[:1] == " " else text

    def spell(self, ids: list[int]) -> str:
        """The text of some pieces, with its first space."""
        try:
            return "".join(map(self.texts.__getitem__, ids))
        except TypeError:
            lost = " " if self.strip and (self.texts[ids[0]] or "")[:1] == " " else ""
            return lost + self.tokenizer.decode(ids, skip_special_tokens=True)

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return [self.start(self.spell(own.tolist())) for own in ids]


@lru_cache(1)
def shared_codec(path: str) -> tuple[PieceCodec, SentencePieceProcessor]:
    """One codec for all tasks of a worker, so that its words stay known."""
    return PieceCodec(path), SentencePieceProcessor(model_file=path)


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, token_ids, round_trip, parity) for each row of ``docs``.

    ``model`` is the path of a SentencePiece model, readable on every executor.
    ``round_trip`` tells whether decoding the ids gives the text back (models
    that normalise texts may change them). ``parity`` tells whether the
    sentencepiece library gives the same ids for the whole text; a difference is
    reported, not hidden. A null or empty text has an empty list of ids; repeated
    rows each get their row.
    """

    def make():
        codec, peer = shared_codec(model)

        def work(bodies: list[bytes]):
            texts = [body.decode("utf-8", "replace") for body in bodies]
            ids, decoded = codec.encode_and_decode(texts)
            back = [a == b for a, b in zip(decoded, texts, strict=True)]
            same = [array("i", peer.encode(text)).tobytes() == own.tobytes() for text, own in zip(texts, ids, strict=True)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
            return np.diff(ends), lists, back, same

        return work

    fields = [("n_tokens", pa.int64()), ("token_ids", pa.list_(pa.int32())), ("round_trip", pa.bool_()), ("parity", pa.bool_())]
    return per_document(id_and_body(docs, id_col, text_col), make, fields)


def decode_pieces(encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """(doc_id, text) from lists of piece ids; a null list gives a null text."""
    rows = encoded.select(encoded[id_col].alias("doc_id"), encoded[ids_col].cast("array<int>").alias("token_ids"))

    def run(batches):
        codec = PieceCodec(model)
        for batch in batches:
            ids = batch.column("token_ids").to_pylist()
            texts = iter(codec.decode([np.array(own, np.int32) for own in ids if own is not None]))
            made = pa.array([None if own is None else next(texts) for own in ids], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), made], names=["doc_id", "text"])

    return rows.mapInArrow(run, rows.select("doc_id").schema.add("text", "string"))


def encoded_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """All documents as piece ids; the model defaults to piece_bpe_32k.model in TOKENIZER_DIR."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(documents(spark, tables_dir), path)
