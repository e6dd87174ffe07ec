"""Document fingerprints by winnowing, with DataFrame operations only.

Every word is hashed once, and a rolling hash (a cyclic polynomial: rotate by one
bit, add the next word) makes one hash of each run of five. Of each 16 neighbouring hashes the smallest is
kept, the rightmost if several are equal, together with its position. So two
texts that share 20 words in a row always share a fingerprint entry, and the
positions tell where. Very long words count as several, so text without spaces
has fingerprints too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.llm.texts import documents
from zaiko.operators.ranking import number_rows
from zaiko.session import shared_dir

GRAM_WORDS = 5
WINDOW = 16
SPACES = " \t\n\x0b\f\r"
LONG_WORD = 64
# An entry is one number: hash bits above, and below them the position counted down.
POSITION_BITS = 26
LAST = (1 << POSITION_BITS) - 1
NO_ID = -(1 << 63)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text; longer ones than LONG_WORD characters in pieces."""
    own = F.btrim(text, F.lit(SPACES))
    pieces = F.regexp_extract_all(own, F.lit(f"[^{SPACES}]{{1,{LONG_WORD}}}"), F.lit(0))
    split = let(
        F.split(own, f"[{SPACES}]+"),
        lambda words: F.when(F.exists(words, lambda w: F.length(w) > LONG_WORD), pieces).otherwise(words),
    )
    return F.when(own != "", split).otherwise(F.array().cast("array<string>"))


def run_hashes(words: Column) -> Column:
    """A hash of each run of GRAM_WORDS words; of all words if there are fewer."""

    def rolled(hashes: Column) -> Column:
        runs = hashes
        for step in range(1, GRAM_WORDS):
            runs = F.transform(runs, add_word(hashes, step))
        return F.slice(runs, F.lit(1), F.greatest(F.size(words) - GRAM_WORDS + 1, F.lit(1)))

    def add_word(hashes: Column, step: int) -> Callable[[Column, Column], Column]:
        """Lengthen the run from each place on by the word ``step`` places on."""
        return lambda run, i: (
            F.shiftleft(run, 1).bitwiseOR(F.shiftrightunsigned(run, 63)).bitwiseXOR(F.get(hashes, i + step))
        )

    padding = F.array_repeat(F.lit(0).cast("bigint"), GRAM_WORDS - 1)
    own = let(F.concat(F.transform(words, lambda word: F.xxhash64(word)), padding), rolled)
    return F.when(F.size(words) > 0, own).otherwise(F.array().cast("array<bigint>"))


def winnow(text: Column) -> Column:
    """The fingerprint of a text as an array of entries, in text order."""

    def grams(words: Column) -> Column:
        return F.transform(run_hashes(words), lambda run, i: F.shiftleft(run, POSITION_BITS).bitwiseOR(LAST - i))

    def least(step: int) -> Callable[[Column], Column]:
        """The least of four entries ``step`` apart, from each place on."""
        return lambda own: F.transform(own, lambda _, i: F.least(*(F.get(own, i + n * step) for n in range(4))))

    def kept(own: Column) -> Column:
        return F.array_distinct(F.slice(own, F.lit(1), F.greatest(F.size(own) - WINDOW + 1, F.lit(1))))

    # Least of 4, then of 4 times 4 neighbours; only whole windows count, or else the one there is.
    return let(let(let(let(words_of(text), grams), least(1)), least(4)), kept)


def entry_hashes(entries: Column) -> Column:
    return F.array_distinct(F.transform(entries, lambda entry: F.shiftright(entry, POSITION_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Shared entries of two fingerprints over their mean number, from 0 to 1; two empty ones are alike."""
    sizes = F.size(a) + F.size(b)
    return F.when(sizes == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / sizes)


def as_text(entries: Column) -> Column:
    """The entries as ``hash:position``, hash in hexadecimal and position in words from 0."""
    digits = lambda e: F.lower(F.hex(F.shiftrightunsigned(e, POSITION_BITS)))
    place = lambda e: (LAST - e.bitwiseAND(LAST)).cast("string")
    return F.array_join(F.transform(entries, lambda e: F.concat(digits(e), F.lit(":"), place(e))), " ")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, entries) for each row of ``docs``; a null or blank text has no entries."""
    return docs.select(docs[id_col].alias("doc_id"), winnow(F.coalesce(docs[text_col], F.lit(""))).alias("entries"))


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints react to edits: (doc_id, n_chars, edited, entries, edited_entries, near_edited, near_next).

    The edited text has its second half replaced by the beginning of the next
    document by id (after the last comes the first). Rows with equal ids follow
    each other by a hash of their text; repeated rows are one document in that
    order and each get their row. A null id sorts first.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(
        F.coalesce(docs[id_col].cast("bigint"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(text).alias("digest"),
        text.alias("text"),
        winnow(text).alias("entries"),
    )
    lengths = docs.select(
        F.coalesce(docs[id_col].cast("bigint"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("digest"), F.length(text).alias("n")
    ).distinct()
    order = number_rows(lengths, ["id", "digest"], "place", start=0).checkpoint()
    asks = order.select(
        F.pmod(F.col("place") + 1, F.lit(max(1, order.count()))).alias("place"),
        F.struct("id", "digest").alias("by"),
        F.floor(F.col("n") / 2).cast("int").alias("half"),
    )
    # Texts meet by merge joins: they are too large to broadcast.
    asked = order.select("place", "id", "digest").join(asks, "place").select("id", "digest", "by", "half")
    given = rows.join(asked.hint("merge"), ["id", "digest"]).select(
        F.col("by.id").alias("id"), F.col("by.digest").alias("digest"), F.expr("substring(text, 1, half)").alias("tail"), "entries"
    )
    # Repeated rows give the same tail several times.
    given = given.groupBy("id", "digest").agg(F.first("tail").alias("tail"), F.first("entries").alias("next_entries"))
    size = F.length("text")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))"), F.col("tail"))
    both = rows.join(given.hint("merge"), ["id", "digest"]).select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"),
        size.cast("bigint").alias("n_chars"),
        "entries",
        "next_entries",
        let(edited, lambda e: F.struct(e.alias("text"), winnow(e).alias("entries"))).alias("edited"),
    )
    own = entry_hashes(F.col("entries"))
    return both.select(
        "doc_id",
        "n_chars",
        F.col("edited.text").alias("edited"),
        "entries",
        F.col("edited.entries").alias("edited_entries"),
        likeness(own, entry_hashes(F.col("edited.entries"))).alias("near_edited"),
        likeness(own, entry_hashes(F.col("next_entries"))).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    found = compare_with_edited(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("entries")).alias("fingerprint"),
        as_text(F.col("edited_entries")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
