"""Groups over shared keys equal those of a direct search, for stars, chains and rows that stand alone."""

import random

from sentiframe.operators.linked_groups import linked_groups


def directly(pairs):
    group = {row: row for row, _ in pairs}
    changed = True
    while changed:
        changed = False
        smallest = {}
        for row, key in pairs:
            smallest[key] = min(smallest.get(key, row), group[row])
        for row, key in pairs:
            if smallest[key] < group[row]:
                group[row], changed = smallest[key], True
    sizes = [*group.values()]
    return {row: g for row, g in group.items() if sizes.count(g) > 1}


def test_equals_direct_search(spark):
    rng = random.Random(3)
    chain = [(row, f"c{key}") for key in range(60) for row in (1000 + key * 37 % 61, 1000 + (key + 1) * 37 % 61)]
    star = [(row, "all") for row in range(2000, 2100)]
    loose = [(rng.randrange(150), f"k{rng.randrange(120)}") for _ in range(150)]
    pairs = chain + star + loose + [(5000, "alone"), (5000, "alone")]
    found = linked_groups(spark.createDataFrame(pairs + [(5001, None), (5002, None)], "row_id long, key string")).collect()
    assert len({r.row_id for r in found}) == len(found)
    assert {r.row_id: r.group_id for r in found} == directly(pairs)


def test_no_links(spark):
    assert linked_groups(spark.createDataFrame([(1, "a"), (2, "b")], "row_id long, key string")).count() == 0
    assert linked_groups(spark.createDataFrame([], "row_id long, key string")).count() == 0
