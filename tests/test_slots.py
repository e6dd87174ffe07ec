"""Slot resolution and late uploads on hand-made upload rows."""

import datetime

from zaiko.operators.slots import late_uploads, slot_upsert
from zaiko.sources import schemas


def t(hour):
    return datetime.datetime(2026, 3, 1, hour)


def uploads(spark, rows):
    full = [(uid, store, slot, name, "table", 1, at, None, None) for uid, store, slot, name, at in rows]
    return spark.createDataFrame(full, schemas.UPLOADS)


def test_latest_arrival_wins_and_ties_go_to_greater_id(spark):
    df = uploads(
        spark,
        [
            (1, "A", 1, "a.csv", t(1)),
            (2, "A", 1, "b.csv", t(3)),
            (3, "A", 1, "c.csv", t(2)),
            (4, "A", 2, "d.csv", t(5)),
            (5, "A", 2, "e.csv", t(5)),
            (6, "A", 3, None, None),
            (7, "A", 4, "f.csv", None),
            (8, "A", 4, None, None),
        ],
    )
    got = {(r["slot_no"]): (r["upload_id"], r["replaced"], r["has_file"]) for r in slot_upsert(df).collect()}
    assert got == {1: (2, 2, True), 2: (5, 1, True), 3: (6, 0, False), 4: (8, 1, False)}


def test_late_uploads_counts_earlier_arrivals_of_later_slots(spark):
    df = uploads(
        spark,
        [
            (1, "A", 1, "a", t(9)),
            (2, "A", 2, "b", t(5)),
            (3, "A", 3, "c", t(7)),
            (4, "A", 3, "c2", t(9)),
            (5, "A", 2, "b2", t(8)),
            (6, "B", 1, "x", t(1)),
            (7, "B", 2, "y", t(2)),
            (8, "A", 4, None, None),
        ],
    )
    got = {r["upload_id"]: (r["overtaken_by"], r["latest_overtaker_slot"]) for r in late_uploads(df).collect()}
    # Upload 1 (slot 1 at 9h): slots 2 and 3 arrived at 5h, 7h and 8h before it; the slot-3 upload at 9h ties and does not count.
    assert got == {1: (3, 3), 5: (1, 3)}
