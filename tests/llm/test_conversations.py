"""Edits equal the best of all possible ones on short conversations, however the turns are spread over tasks."""

import hashlib
import itertools
import random
import re

from sentiframe.llm.conversations import repair_report, repaired_turns
from sentiframe.llm.edit_paths import EMPTY, EditPaths

COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def in_order(turns):
    rows = [(t, r or " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def replay(rows, edits):
    """Roles and texts after the edits, or None if they give no proper conversation."""
    n, left, out = 0, len(edits) - edits.count("D"), []
    for e in edits:
        if e != "D":
            free = "assistant" if left % 2 else "user"
            out.append(("", free, "") if e == "I" else rows[n] if e == "K" else (0, free, rows[n][2]))
            left -= 1
        n += e != "I"
    return out if re.fullmatch("(s?(ua)+)?", "".join(r[1][:1] or "-" for r in out)) else None


def cheapest(rows):
    """Try all edits with at most one insertion in each gap, or two at the end."""
    wrong, best = faults(rows), []
    for own in itertools.product("KRD", repeat=len(rows)):
        if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(wrong, own, strict=True)):
            continue
        base = sum(COST[e] + 5 * (f == "truncated" and e != "D") for f, e in zip(wrong, own, strict=True))
        for gaps in itertools.product(("", "I"), repeat=len(rows) + 1):
            edits = "".join(g + e for g, e in zip(gaps, (*own, ""), strict=True))
            if replay(rows, edits) is not None:
                best.append((base + 5 * gaps.count("I"), edits))
    return min(best)


def conversation(rng, n):
    texts = ["Yes.", "No", "Why? ", "", " \n", "Fine!\n", None]
    return [(rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(["user", "user", "assistant", "assistant", "system", "tool", "", None]), rng.choice(texts + ["a.", "b.", "c."] * 3)) for _ in range(n)]


def test_short_conversations(spark):
    # Chat turns made up for the test.
    rng = random.Random(11)
    convs = {i: conversation(rng, rng.randrange(1, 7)) for i in range(100)}
    convs[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    df = spark.createDataFrame([(c, *t, 0, "own") for c, turns in convs.items() for t in turns], "conv_id long, turn long, role string, text string, cost int, audit string")
    got = {r.conv_id: r for r in repair_report(df.repartition(5)).collect()}
    assert got.keys() == convs.keys()
    after: dict = {c: [] for c in convs}
    for r in sorted(repaired_turns(df).collect(), key=lambda r: r.place):
        after[r.conv_id].append(f"{r.role}:{r.text}")
    for c, turns in convs.items():
        rows, r = in_order(turns), got[c]
        assert (r.cost, r.audit) == cheapest(rows)
        mended = [f"{role}:{text}" for _, role, text in replay(rows, r.audit)]
        assert after[c] == mended and r.repaired_sha256 == hashlib.sha256("\n".join(mended).encode()).hexdigest()
        wrong, numbers = faults(rows), {t for t, _, _ in rows if t is not None}
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(wrong.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))


def test_long_conversation_over_many_ranges(spark):
    # Chat turns made up for the test: one conversation holds nearly all of them.
    rng = random.Random(3)
    turns = [(7, i, rng.choice(["user", "assistant"]), f"{i}." if rng.random() < 0.9 else "again.") for i in range(6000)] + [(c, 0, "user", "Hi.") for c in (1, 9)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    one = {r.conv_id: r for r in repair_report(df).collect()}  # small ranges are merged into one
    spark.conf.set(merging, "false")
    try:
        wide = {r.conv_id: r for r in repair_report(df).collect()}
    finally:
        spark.conf.unset(merging)
    assert wide == one
    assert wide[1].audit == "D" and replay(in_order([t[1:] for t in turns[:6000]]), wide[7].audit) is not None


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_paths_sort_like_strings_even_if_hashes_collide():
    rng = random.Random(1)
    for prime in ((1 << 61) - 1, 7):
        paths = EditPaths(prime)
        nodes = {EMPTY: ""}
        for _ in range(400):
            above = rng.choice(list(nodes))
            letter = rng.choice("DIKR" if rng.random() < 0.3 else "D")
            nodes[paths.add(above, letter)] = nodes[above] + letter
        for a, b in itertools.product(rng.sample(list(nodes), 90), repeat=2):
            assert paths.text(a) == nodes[a] and paths.before(a, b) == (nodes[a] < nodes[b])
