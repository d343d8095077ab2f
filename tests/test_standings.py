"""Standings do not depend on how days are dealt over runs, and survive a stop between writes."""

import random
from datetime import date, timedelta

import pytest

from sentiframe.operators.standings import TopicStandings

COLUMNS = "day date, msg_id string, topic_key string, line_no long, sentiment string"


@pytest.fixture(scope="module")
def rows(spark):
    # Made up for the test: few messages, so that most are corrected later, also by rows that land late.
    rng = random.Random(2)
    return [
        (date(2026, 3, 1) + timedelta(rng.randrange(12)), f"m{rng.randrange(25)}", rng.choice("ab"), i, rng.choice(["positive", "negative", "neutral", None]))
        for i in range(200)
    ]


def directly(rows):
    out = {}
    for day, topic in {(r[0], r[2]) for r in rows}:
        current = {r[1]: r[4] for r in sorted(rows, key=lambda r: r[3]) if r[2] == topic and r[0] <= day}
        opinions = list(current.values())
        out[day, topic] = (len(opinions), opinions.count("positive"), opinions.count("negative"))
    return out


def result(standings):
    found = standings.read().collect()
    assert len({(r.day, r.topic_key) for r in found}) == len(found)
    return {(r.day, r.topic_key): (r.messages, r.positive, r.negative) for r in found}


def test_days_in_several_runs(spark, rows, tmp_path):
    df = spark.createDataFrame(rows, COLUMNS)
    standings = TopicStandings(spark, str(tmp_path / "s"))
    assert result(standings) == {}
    for first, last in ((1, 1), (2, 7), (5, 7), (8, 12)):
        standings.advance(df.where(f"day(day) between {first} and {last}"))
        assert result(standings) == directly([r for r in rows if r[0].day <= last])


def test_a_stopped_run_leaves_nothing_behind(spark, rows, tmp_path, monkeypatch):
    df = spark.createDataFrame(rows, COLUMNS)
    standings = TopicStandings(spark, str(tmp_path / "s"))
    standings.advance(df.where("day(day) <= 6"))
    before = result(standings)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(standings._standings, "merge", stop)
        standings.advance(df)
    again = TopicStandings(spark, standings.folder)
    assert result(again) == before
    again.advance(df)
    assert result(again) == directly(rows)
