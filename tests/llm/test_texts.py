"""Tokens, pieces and personal data against the libraries and plain regular expressions."""

import os
import random
import re
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from zaiko.llm import personal_data, piece_codec, token_counts

LETTERS = "ab 'lrevtsd   \n\t|é漢🙂\x1c\x85 _12²'"


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def odd_texts(count, letters=LETTERS):
    draw = random.Random(4)
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 30))) for _ in range(count)]
    return ["", " ", "they've   'll<|endoftext|> x", "a" * 3000, *texts]


def test_counts_equal_the_library_at_every_prefix(vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    ours, library = token_counts.PrefixCounter(path), Tokenizer.from_file(path)
    for text in odd_texts(150):
        assert ours.count(text) == len(library.encode(text, add_special_tokens=False).ids)
        if len(text) < 100:
            counts = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
            assert ours.prefix_counts(text) == counts
            assert ours.fits(text, 4) == max(i for i, n in enumerate(counts) if n <= 4)
            assert ours.count_and_fit(text, 4) == (counts[-1], ours.fits(text, 4))


def test_special_strings_in_long_texts(vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    ours, library = token_counts.PrefixCounter(path), Tokenizer.from_file(path)
    draw = random.Random(5)
    for _ in range(60):
        text = "".join(draw.choice(["<|endoftext|>", "<|endof", " ", "漢字", "ab's", "<", "\n"]) for _ in range(6))
        assert ours.prefix_counts(text) == [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
    text = "".join(chr(draw.randrange(0x4E00, 0x9FA0)) for _ in range(330_000)) + "<|endoftext|>"
    count, fitting = ours.count_and_fit(text, 512)  # takes seconds, not hours
    assert count == len(library.encode(text, add_special_tokens=False).ids)
    assert ours.count(text[:fitting]) <= 512 < ours.count(text[: fitting + 1])


def test_token_query_columns(spark, vocabularies):
    docs = spark.createDataFrame([(1, None), (2, "one two " * 400), (None, "x"), (2, "one two " * 400)], "doc_id long, text string")
    rows = token_counts.count_tokens(docs, os.path.join(vocabularies, "byte_bpe_50k.json")).collect()
    assert [(r.doc_id, r.n_bytes, r.over_limit) for r in rows] == [(1, 0, False), (2, 3200, True), (None, 1, False), (2, 3200, True)]


def test_pieces_equal_the_library(vocabularies):
    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    codec, library = piece_codec.PieceCodec(path), SentencePieceProcessor(model_file=path)
    texts = odd_texts(200)
    ids = codec.encode(texts)
    assert [own.tolist() for own in ids] == library.encode(texts)
    assert codec.decode(ids) == texts == library.decode([own.tolist() for own in ids])


def message(*fields):
    """A protocol buffer message of (number, value) fields with short values."""
    out = b""
    for number, value in fields:
        if isinstance(value, int):
            key = number << 3
            out += bytes([key] if key < 128 else [key & 127 | 128, key >> 7]) + bytes([value])
        elif isinstance(value, float):
            out += bytes([number << 3 | 5]) + struct.pack("<f", value)
        else:
            out += bytes([number << 3 | 2, len(value)]) + value
    return out


def test_unigram_models(tmp_path):
    """A tiny unigram model made up for this test."""
    words = {"▁": -3.0, "a": -3.5, "b": -3.6, "ab": -4.0, "▁ab": -5.0, "ba": -4.5, "aba": -6.1, "▁a": -4.1}
    pieces = [message((1, b"<unk>"), (2, 0.0), (3, 2)), message((1, b"<s>"), (2, 0.0), (3, 3)), message((1, b"</s>"), (2, 0.0), (3, 3))]
    pieces += [message((1, word.encode()), (2, score)) for word, score in words.items()]
    normalizer = message((1, b"identity"), (3, 1), (4, 0), (5, 1))
    path = tmp_path / "unigram.model"
    path.write_bytes(message(*((1, piece) for piece in pieces), (2, message((3, 1))), (3, normalizer)))
    codec, library = piece_codec.PieceCodec(str(path)), SentencePieceProcessor(model_file=str(path))
    texts = odd_texts(100, "ab ")
    assert [own.tolist() for own in codec.encode(texts)] == library.encode(texts)


@pytest.mark.parametrize("fallback", [0, 1])
def test_unigram_models_keep_reserved_pieces_from_texts(tmp_path, fallback):
    """A tiny unigram model made up for this test, with control pieces and perhaps one piece per byte."""
    words = {"▁": -3.0, "a": -3.5, "b": -3.6, "ab": -4.0, "<": -5.0, ">": -5.1, "s": -4.4, "0": -5.5, "x": -5.6, "4": -5.7}
    kinds = [("<unk>", 2), ("<s>", 3), ("</s>", 3), *((f"<0x{byte:02X}>", 6) for byte in range(256 * fallback)), ("bb", 5)]
    pieces = [message((1, text.encode()), (2, 0.0), (3, kind)) for text, kind in kinds]
    pieces += [message((1, word.encode()), (2, score)) for word, score in words.items()]
    normalizer = message((1, b"identity"), (3, 1), (4, 0), (5, 1))
    path = tmp_path / "reserved.model"
    path.write_bytes(b"".join(message((1, piece)) for piece in pieces) + message((2, message((3, 1), (35, fallback))), (3, normalizer)))
    codec, library = piece_codec.PieceCodec(str(path)), SentencePieceProcessor(model_file=str(path))
    draw = random.Random(6)
    parts = ["<s>", "</s>", "<unk>", "<0x41>", "a", "b", " ", "é漢", "bb"]
    texts = ["a<s>b", *("".join(draw.choice(parts) for _ in range(draw.randint(0, 8))) for _ in range(200))]
    ids, decoded = codec.encode_and_decode(texts)
    assert [own.tolist() for own in ids] == library.encode(texts)
    if fallback:
        assert decoded == texts


def test_encoding_and_decoding_tables(spark, vocabularies):
    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "Zwei Wörter\n"), (2, None), (3, "漢\u0001")], "doc_id long, text string")
    encoded = piece_codec.encode_pieces(docs, path)
    assert all(row.round_trip and row.parity for row in encoded.collect())
    assert {tuple(r) for r in piece_codec.decode_pieces(encoded, path).collect()} == {(1, "Zwei Wörter\n"), (2, ""), (3, "漢\u0001")}


def test_every_text_is_compared_with_the_library(spark, vocabularies):
    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    docs = spark.createDataFrame(list(enumerate(odd_texts(100))), "doc_id long, text string")
    assert [row.parity for row in piece_codec.encode_pieces(docs, path).collect()] == [True] * 104


def plain_spans(text):
    """The base kinds by regular expressions over the whole text."""
    found = {"email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]}
    found["ip"] = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    cards = [(m.span(), re.sub("[ -]", "", m[0])) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)]
    found["card"] = [span for span, digits in cards if 13 <= len(digits) <= 19 and passes_luhn(digits)]
    phones = [(m.span(), len(re.sub("[^0-9]", "", m[0]))) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)]
    found["phone"] = [span for span, digits in phones if 9 <= digits <= 15]
    return found


def passes_luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def test_personal_data_equals_plain_search():
    """Addresses, numbers and tokens here are made up for the test."""
    anchors, draw = personal_data.automaton(), random.Random(8)
    parts = ["1.2.3.4", "300.1.1.1", "a@b.co", "@", "+", "+1 (555) 010-2030", "4111 1111 1111 1111", "0", "12", ".", " ", "-", "x", "é"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 9)))
        found = personal_data.find_spans(text, anchors)
        assert {kind: found[kind] for kind in personal_data.BASE_KINDS} == plain_spans(text), text
    assert personal_data.find_spans("0" * 5000 + ".0.0.1 and " + "9" * 5000 + ".0.0.1", anchors)["ip"] == [(0, 5006)]
    text = 'see ftp://me:pass@host.example and TOKEN = "12ab34cd56ef78"; token of thanks'
    found = personal_data.find_spans(text, anchors)
    assert [text[a:b] for a, b in found["login"] + found["secret"]] == ["me:pass@host.example", "12ab34cd56ef78"]


def test_account_numbers_and_quoted_cues():
    """Account numbers and passwords here are made up for the test or standard examples."""
    anchors = personal_data.automaton()
    for text, value in (
        ("account: 12345678", "12345678"),
        ("Account number: 1234 5678 90, thanks", "1234 5678 90"),
        ("account=user-1234-abcd", "user-1234-abcd"),
        ("IBAN: DE89 3704 0044 0532 0130 00 at the bank", "DE89 3704 0044 0532 0130 00"),
        ("iban=GB82WEST12345698765432", "GB82WEST12345698765432"),
        ("IBAN: DE88 3704 0044 0532 0130 00", None),
        ('{"password": "made-up-pass-1"}', "made-up-pass-1"),
        ("on account of 12345678", None),
    ):
        assert [text[a:b] for a, b in personal_data.find_spans(text, anchors)["secret"]] == ([value] if value else []), text


def test_long_texts_stay_fast():
    """Runs of one anchor character take time in proportion to their length."""
    anchors = personal_data.automaton()
    for unit in ("1", "1.", "+1", "a@", "1-"):
        assert personal_data.find_spans(unit * 200_000, anchors)["card"] == []
