"""DuckDB SQL stating what the split jobs return, used as test oracles."""

from sentiframe.plans.corpus_sql import TOKENS_CTE

_A_LABEL = "CASE sentiment WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1 WHEN 'positive' THEN 2 END::INTEGER"
_B_LABEL = "CASE sentiment WHEN 'negative' THEN 0 WHEN 'positive' THEN 1 END::INTEGER"


def _ranked(table: str, label: str) -> str:
    return f"""
(SELECT row_id, label, h, rank, n,
        (n + 9) // 10 AS t, ((n - (n + 9) // 10) * 4) // 5 AS f
 FROM (SELECT row_id, label, h, row_number() OVER (ORDER BY h, row_id) - 1 AS rank, count(*) OVER () AS n
       FROM (SELECT line_no AS row_id, {label} AS label, md5('0:' || line_no::VARCHAR) AS h FROM {table})
       WHERE label IS NOT NULL))"""


_SPLIT = "CASE WHEN rank < t THEN 'test' WHEN rank < t + f THEN 'fit' ELSE 'validation' END"

SHUFFLE_ROWS_SQL = f"SELECT row_id, h, rank FROM {_ranked('messages', _A_LABEL)}"

TRAIN_TEST_SPLIT_SQL = (
    f"SELECT row_id, label, rank, CASE WHEN rank < t THEN 'test' ELSE 'train' END AS split FROM {_ranked('messages', _A_LABEL)}"
)

VALIDATION_SPLIT_SQL = f"SELECT row_id, rank, {_SPLIT} AS split FROM {_ranked('messages', _A_LABEL)}"

SPLIT_DISTRIBUTION_SQL = f"""
WITH a AS (SELECT 'A' AS task, {_SPLIT} AS split, label FROM {_ranked('messages', _A_LABEL)}),
b AS (SELECT 'B' AS task, {_SPLIT} AS split, label FROM {_ranked('topic_messages', _B_LABEL)}),
grid AS (SELECT 'A' AS task, s AS split, c AS label FROM unnest(['test', 'fit', 'validation']) t(s), unnest([0, 1, 2]) u(c)
         UNION ALL
         SELECT 'B', s, c FROM unnest(['test', 'fit', 'validation']) t(s), unnest([0, 1]) u(c)),
cnt AS (SELECT task, split, label, count(*) AS n FROM (SELECT * FROM a UNION ALL SELECT * FROM b) GROUP BY ALL)
SELECT g.task, g.split, g.label::INTEGER AS label, coalesce(cnt.n, 0)::BIGINT AS n
FROM grid g LEFT JOIN cnt USING (task, split, label)"""

ONE_HOT_LABELS_SQL = f"""
SELECT 'A' AS task, row_id, label, list_transform(range(3), lambda i: (i = label)::INTEGER::FLOAT) AS target
FROM (SELECT line_no AS row_id, {_A_LABEL} AS label FROM messages) WHERE label IS NOT NULL
UNION ALL
SELECT 'B', row_id, label, list_transform(range(2), lambda i: (i = label)::INTEGER::FLOAT)
FROM (SELECT line_no AS row_id, {_B_LABEL} AS label FROM topic_messages) WHERE label IS NOT NULL"""

# Copies of a message share its id or its tokens; ``reach`` holds all pairs of rows that are linked over any number of steps.
LEAK_FREE_SPLIT_SQL = (
    "WITH RECURSIVE src AS (SELECT line_no AS row_id, text FROM messages WHERE sentiment IN ('negative', 'neutral', 'positive')),"
    + TOKENS_CTE
    + """,
keys AS (SELECT row_id, 't' || array_to_string(tokens, ' ') AS key FROM tok WHERE len(tokens) > 0
         UNION SELECT line_no, 'i' || msg_id FROM messages WHERE msg_id IS NOT NULL AND line_no IN (SELECT row_id FROM src)),
links AS (SELECT DISTINCT x.row_id AS a, y.row_id AS b FROM keys x JOIN keys y USING (key)),
reach AS (SELECT row_id AS a, row_id AS b FROM src UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
grouped AS (SELECT a AS row_id, min(b) AS group_id FROM reach GROUP BY a),
sizes AS (SELECT group_id, count(*) AS n FROM src JOIN grouped USING (row_id) GROUP BY group_id),
placed AS (SELECT *, sum(n) OVER (ORDER BY md5('0:' || group_id), group_id) - n AS before, sum(n) OVER () AS total FROM sizes),
tested AS (SELECT *, before < (total + 9) // 10 AS test FROM placed),
rest AS (SELECT *, coalesce(sum(n) FILTER (WHERE test) OVER (), 0) AS t FROM tested)
SELECT row_id, group_id, CASE WHEN test THEN 'test' WHEN before - t < (total - t) * 8 // 10 THEN 'fit' ELSE 'validation' END AS split
FROM src JOIN grouped USING (row_id) JOIN rest USING (group_id)"""
)
