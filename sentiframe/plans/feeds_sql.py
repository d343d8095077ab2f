"""DuckDB SQL stating what the ingestion and merge jobs return, used as test oracles."""

from sentiframe.plans.corpus_sql import TOKENS_CTE

_PREP = r"regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')"

INGEST_POLARITY_FEED_SQL = rf"""
WITH p AS (SELECT line_id, file_name, {_PREP} AS l FROM tsv_lines WHERE starts_with(file_name, 'polarity/')),
f AS (SELECT line_id, file_name, string_split(l, chr(9)) AS f FROM p WHERE l <> '')
SELECT line_id AS row_id, file_name, f[1] AS id, f[2] AS sentiment, nullif(f[3], '') AS text,
       CASE f[2] WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1 WHEN 'positive' THEN 2 END::INTEGER AS label
FROM f WHERE len(f) IN (3, 4)"""

INGEST_TOPIC_FEED_SQL = rf"""
WITH p AS (SELECT line_id, file_name, {_PREP} AS l FROM tsv_lines WHERE starts_with(file_name, 'topic/')),
f AS (SELECT line_id, file_name, string_split(l, chr(9)) AS f FROM p WHERE l <> '')
SELECT line_id AS row_id, file_name, f[1] AS id, nullif(f[2], '') AS topic, f[3] AS sentiment, nullif(f[4], '') AS text,
       CASE f[3] WHEN 'negative' THEN 0 WHEN 'positive' THEN 1 END::INTEGER AS label,
       nullif(f[2], '') || ' ' || nullif(f[4], '') AS model_text
FROM f WHERE len(f) IN (4, 5)"""

FEED_FILE_REPORT_SQL = rf"""
WITH p AS (SELECT file_name, split_part(file_name, '/', 1) AS kind, {_PREP} AS l, ends_with(line, chr(13)) AS crlf FROM tsv_lines),
f AS (SELECT *, len(string_split(l, chr(9))) AS n, string_split(l, chr(9)) AS fs FROM p),
c AS (SELECT *, l = '' AS blank,
             l <> '' AND CASE kind WHEN 'polarity' THEN n IN (3, 4) WHEN 'topic' THEN n IN (4, 5) ELSE false END AS valid,
             CASE kind WHEN 'polarity' THEN fs[2] IN ('negative', 'neutral', 'positive') ELSE fs[3] IN ('negative', 'positive') END AS known
      FROM f)
SELECT file_name, kind, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE NOT blank AND NOT valid) AS malformed,
       count(*) FILTER (WHERE valid AND NOT coalesce(known, false)) AS unknown_label,
       count(*) FILTER (WHERE crlf) AS crlf
FROM c GROUP BY file_name, kind"""

UPSERT_MESSAGES_BY_ID_SQL = """
SELECT msg_id, max(line_no) AS line_no, arg_max_null(sentiment, line_no) AS sentiment,
       CASE arg_max_null(sentiment, line_no) WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1 WHEN 'positive' THEN 2 END::INTEGER AS label,
       arg_max_null(text, line_no) AS text, arg_max_null(received_at, line_no) AS received_at, count(*) AS versions
FROM messages WHERE msg_id IS NOT NULL GROUP BY msg_id"""

UPSERT_TOPIC_MESSAGES_BY_ID_SQL = r"""
SELECT msg_id, topic_key, max(line_no) AS line_no, arg_max_null(topic, line_no) AS topic,
       arg_max_null(sentiment, line_no) AS sentiment,
       CASE arg_max_null(sentiment, line_no) WHEN 'negative' THEN 0 WHEN 'positive' THEN 1 END::INTEGER AS label,
       arg_max_null(text, line_no) AS text, count(*) AS versions
FROM (SELECT *, lower(regexp_replace(replace(trim(topic), 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS topic_key
      FROM topic_messages WHERE msg_id IS NOT NULL)
GROUP BY msg_id, topic_key"""

TOPIC_STANDINGS_BY_DAY_SQL = r"""
WITH m AS (SELECT msg_id, line_no, sentiment, CAST(received_at AS DATE) AS day,
                  lower(regexp_replace(replace(trim(topic), 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS topic_key
           FROM topic_messages WHERE msg_id IS NOT NULL AND topic IS NOT NULL),
counted AS (SELECT d.day, d.topic_key, m.sentiment
            FROM (SELECT DISTINCT day, topic_key FROM m) d JOIN m ON m.topic_key = d.topic_key AND m.day <= d.day
            QUALIFY row_number() OVER (PARTITION BY d.day, d.topic_key, m.msg_id ORDER BY m.line_no DESC) = 1)
SELECT day, topic_key, count(*) AS messages, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM counted GROUP BY day, topic_key"""

# Ids follow the first day of a token among labelled rows, then its first place on that day.
GROW_TRAINING_DATA_SQL = (
    "WITH src AS (SELECT line_no AS row_id, text FROM messages WHERE msg_id IS NOT NULL AND sentiment IN ('negative', 'neutral', 'positive')),"
    + TOKENS_CTE
    + """,
firsts AS (SELECT token, min((received_at::DATE, row_id, pos)) AS place FROM exploded JOIN messages ON line_no = row_id GROUP BY token),
ids AS (SELECT token, row_number() OVER (ORDER BY place) AS id FROM firsts),
seqs AS (SELECT row_id, list(id ORDER BY pos) AS ids FROM exploded JOIN ids USING (token) WHERE pos < 64 GROUP BY row_id),
latest AS (SELECT * FROM messages WHERE msg_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY line_no DESC) = 1)
SELECT msg_id, line_no AS row_id, CASE sentiment WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1 ELSE 2 END::INTEGER AS label,
       list_concat(list_transform(range(64 - coalesce(len(ids), 0)), lambda x: 0::BIGINT), coalesce(ids, [])) AS seq
FROM latest LEFT JOIN seqs ON row_id = line_no WHERE sentiment IN ('negative', 'neutral', 'positive')"""
)
