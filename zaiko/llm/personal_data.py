"""Finding personal data in texts by anchors and local parsers.

One Aho-Corasick automaton walks each text once and stops only at anchors: at
signs, plus signs, digits, address schemes and identifier cues such as
``token`` or ``password``. A small parser per kind then expands from the anchor
to the boundaries of the email address, network address, card number, phone
number, login address or account secret, and validates what it found. Text
without anchors costs nothing beyond the walk.
"""

from __future__ import annotations

import re
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from zaiko.llm.texts import documents, id_and_body, per_document

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "secret")
CUES = ("token", "password", "passwd", "secret", "api_key", "apikey", "api-key", "access_key")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
DIGITS = re.compile(r"[0-9]+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/:@]+:[^\s/@]+@[A-Za-z0-9.-]+")
# After a cue, whose own closing quote may follow: an assignment and a value without spaces, perhaps in quotes.
SECRET = re.compile(r"""["']?[\x20]{0,3}[:=][\x20]{0,3}["']?([A-Za-z0-9+/_=.-]{12,})""")

# After "account": 5 to 17 digits, perhaps in groups.
ACCOUNT = re.compile(
    r"""(?:[\x20_-]?(?:number|no\.?|nr\.?))?["']?[\x20]{0,3}[:=][\x20]{0,3}["']?([0-9](?:[\x20-]?[0-9]){4,16})(?![A-Za-z0-9])""", re.I
)
# After "iban": what may be one, perhaps in groups and with words behind it.
IBAN = re.compile(r"""["']?[\x20]{0,3}[:=]?[\x20]{0,3}["']?([A-Za-z]{2}[0-9]{2}(?:\x20?[A-Za-z0-9]){11,30})""")


def iban_end(text: str, start: int, end: int) -> int | None:
    """Where the longest part of ``text[start:end]`` ends that is whole words and has right check digits."""
    for stop in range(end, start, -1):
        if text[stop - 1] != " " and not text[stop : stop + 1].isalnum():
            plain = text[start:stop].replace(" ", "")
            if len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
                return stop
    return None


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def automaton() -> ahocorasick.Automaton:
    """Anchors to the name of what they begin; cues in lower, upper and title case."""
    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, "digit")
    for word, name in (("@", "at"), ("+", "plus"), ("://", "scheme")):
        anchors.add_word(word, name)
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            anchors.add_word(form, "cue")
    for cue in ("account", "iban"):
        for form in (cue, cue.upper(), cue.capitalize()):
            anchors.add_word(form, cue)
    anchors.make_automaton()
    return anchors


def find_spans(text: str, anchors: ahocorasick.Automaton) -> dict[str, list[tuple[int, int]]]:
    """The (start, end) of each finding by kind, in order, without overlaps within a kind.

    A match that fails its check (a part over 255, a wrong check digit, a wrong
    number of digits) is dropped together with the text it covers.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the next finding of a kind may begin

    for last, anchor in anchors.iter(text):
        if anchor == "digit":
            if last >= free["ip"]:
                if match := IP.match(text, last):
                    free["ip"] = match.end()
                    if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
                        found["ip"].append(match.span())
                else:
                    free["ip"] = DIGITS.match(text, last).end()
            if last >= free["card"]:
                if match := CARD.match(text, last):
                    free["card"] = match.end()
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and luhn(digits):
                        found["card"].append(match.span())
        elif anchor == "at":
            start = last
            while start > free["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < last and (match := DOMAIN.match(text, last + 1)):
                found["email"].append((start, match.end()))
                free["email"] = match.end()
        elif anchor == "plus":
            if last >= free["phone"] and (match := PHONE.match(text, last)):
                free["phone"] = match.end()
                if 9 <= sum(map(match[0].count, "0123456789")) <= 15:
                    found["phone"].append(match.span())
        elif anchor == "scheme":
            if last >= free["login"] and (match := LOGIN.match(text, last - 2)):
                found["login"].append((last + 1, match.end()))
                free["login"] = match.end()
        elif anchor == "iban":
            if last >= free["secret"] and (match := IBAN.match(text, last + 1)) and (end := iban_end(text, *match.span(1))):
                found["secret"].append((match.start(1), end))
                free["secret"] = end
        elif anchor == "account" and last >= free["secret"] and (match := ACCOUNT.match(text, last + 1)):
            found["secret"].append(match.span(1))
            free["secret"] = match.end()
        elif last >= free["secret"] and (match := SECRET.match(text, last + 1)) and DIGITS.search(match[1]):
            found["secret"].append(match.span(1))
            free["secret"] = match.end()
    return found


def listed(found: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in found[kind])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) for each row of ``docs``.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by kind
    and start; ``base_sha256`` is the digest of that list for the first four
    kinds alone. A null or empty text has no spans; repeated rows each get
    their row.
    """

    def make():
        anchors = automaton()

        def work(bodies: list[bytes]):
            found = [find_spans(body.decode("utf-8", "replace"), anchors) for body in bodies]
            counts = [[len(spans[kind]) for spans in found] for kind in BASE_KINDS]
            digests = [sha256(listed(spans, BASE_KINDS).encode()).hexdigest() for spans in found]
            return *counts, digests, [listed(spans, KINDS) for spans in found]

        return work

    counts = [(f"n_{kind}", pa.int64()) for kind in BASE_KINDS]
    fields = [*counts, ("base_sha256", pa.string()), ("spans", pa.string())]
    return per_document(id_and_body(docs, id_col, text_col), make, fields)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(documents(spark, tables_dir))
