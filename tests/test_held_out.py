"""Predictions by classifiers that never saw a row's group, on messages made up for the test."""

import random
from datetime import datetime

from sentiframe.plans.held_out import suspect_labels, unseen_topic_test

NAMES = ("negative", "neutral", "positive")
WORDS = ("awful", "usual", "great")


def _write(spark, folder, rows, table):
    schema = "line_no long, msg_id string, sentiment string, text string, received_at timestamp, topic string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def _topics(flipped=None, topics=6):
    rng, rows = random.Random(7), []
    for i in range(240):
        topic, good = f" Topic {i % topics}", rng.random() < 0.6
        text = f"{WORDS[2 if good else 0]} w{rng.randrange(9)}" if i % 40 else None
        rows.append((i, str(i), NAMES[2 if good != (i % topics == flipped) else 0], text, datetime(2026, 3, 1), topic))
    return rows


def test_unseen_topics(spark, tmp_path):
    plain, flipped = ({r.topic_key: r for r in unseen_topic_test(spark, _write(spark, tmp_path / name, _topics(f), "topic_messages")).collect()}
                      for name, f in (("plain", None), ("flipped", 3)))
    assert len(plain) == 6 and sum(r.messages for r in plain.values()) == 240
    assert sum(r.correct for r in plain.values()) >= 230
    changed = flipped["topic 3"]
    assert changed.predicted_positive == plain["topic 3"].predicted_positive
    assert changed.positive == changed.messages - plain["topic 3"].positive and changed.correct <= 5


def test_a_single_topic_is_not_predicted(spark, tmp_path):
    (row,) = unseen_topic_test(spark, _write(spark, tmp_path / "one", _topics(topics=1), "topic_messages")).collect()
    assert row.messages == 240 and row.predicted_positive is None and row.correct is None


def test_wrong_labels_are_suspected(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, f"m{i}", NAMES[i % 3], f"{WORDS[i % 3]} {WORDS[i % 3]}ly w{rng.randrange(9)} x{i}", None, None) for i in range(240)]
    # Rows 0 and 3 carry a wrong label, and so do their copies, which must not vouch for them.
    rows[0], rows[3] = (0, "m0", NAMES[2], *rows[0][3:]), (3, "m3", NAMES[1], *rows[3][3:])
    rows += [(300 + i, f"m{i % 2 * 3}", rows[i % 2 * 3][2], rows[i % 2 * 3][3], None, None) for i in range(20)]
    found = {r.row_id: r for r in suspect_labels(spark, _write(spark, tmp_path / "m", rows, "messages")).collect()}
    assert len(found) == 260 and all(abs(sum(r.probs) - 1) < 1e-6 for r in found.values())
    wrong = {0, 3, *range(300, 320)}
    assert all(found[i].suggested == 0 for i in wrong)
    assert sum(r.suggested is not None for i, r in found.items() if i not in wrong) == 0


def test_one_group_has_no_suggestions(spark, tmp_path):
    rows = [(i, "same", NAMES[i % 3], None, None, None) for i in range(5)]
    found = suspect_labels(spark, _write(spark, tmp_path / "s", rows, "messages")).collect()
    assert len(found) == 5 and all(r.probs is None and r.suggested is None for r in found)
