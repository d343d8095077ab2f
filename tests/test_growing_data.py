"""Token ids outlive corrections, and a day that is run again changes nothing."""

from datetime import date

from sentiframe.operators.growing_data import GrowingData

COLUMNS = "day date, msg_id string, line_no long, label int, tokens array<string>"


def test_later_days_keep_earlier_ids(spark, tmp_path):
    # Made up for the test: message a is corrected, b loses its label, c has no tokens.
    days = [
        [("a", 1, 0, ["so", "bad"]), ("b", 2, 1, ["bad", "day"]), ("x", 3, None, ["unread"])],
        [("a", 4, 2, ["so", "good", "so"]), ("b", 5, None, ["day"]), ("c", 6, 1, [])],
        [("a", 0, 1, ["late"]), ("d", 7, 1, ["good", "unread", "bad", "day", "so"])],
    ]
    rows = [(date(2026, 3, n + 1), *r) for n, day in enumerate(days) for r in day]
    df = spark.createDataFrame(rows, COLUMNS)
    data = GrowingData(spark, str(tmp_path / "g"), maxlen=4)
    assert data.read().count() == data.vocabulary().count() == 0
    found = []
    for n in (1, 2, 2, 3):
        data.advance(df.where(f"day(day) <= {n}"))
        found.append({r.msg_id: (r.row_id, r.label, r.seq) for r in data.read().collect()})
    assert found[0] == {"a": (1, 0, [0, 0, 1, 2]), "b": (2, 1, [0, 0, 2, 3])}
    assert found[1] == found[2] == {"a": (4, 2, [0, 1, 4, 1]), "c": (6, 1, [0, 0, 0, 0])}
    assert found[3] == found[2] | {"d": (7, 1, [4, 6, 2, 3])}
    assert {r.token: r.token_id for r in data.vocabulary().collect()} == {"so": 1, "bad": 2, "day": 3, "good": 4, "late": 5, "unread": 6}

    at_once = GrowingData(spark, str(tmp_path / "h"), maxlen=4)
    at_once.advance(df)
    assert {r.msg_id: (r.row_id, r.label, r.seq) for r in at_once.read().collect()} == found[3]
