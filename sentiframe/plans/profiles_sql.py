"""DuckDB SQL stating what the profile and label jobs return, used as test oracles."""

_A_LABEL = "CASE sentiment WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1 WHEN 'positive' THEN 2 END::INTEGER"
_B_LABEL = "CASE sentiment WHEN 'negative' THEN 0 WHEN 'positive' THEN 1 END::INTEGER"
_TOPIC_KEY = r"lower(regexp_replace(replace(trim(topic), 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'))"

ENCODE_LABELS_SQL = f"SELECT line_no AS row_id, sentiment, {_A_LABEL} AS label FROM messages"

ENCODE_TOPIC_LABELS_SQL = f"SELECT line_no AS row_id, sentiment, {_B_LABEL} AS label FROM topic_messages"

PREFIX_TOPIC_SQL = "SELECT line_no AS row_id, topic || ' ' || text AS model_text FROM topic_messages"

LABEL_DISTRIBUTION_SQL = f"""
SELECT sentiment, label, count(*) AS n
FROM (SELECT sentiment, {_A_LABEL} AS label FROM messages) WHERE label IS NOT NULL GROUP BY ALL"""

TOPIC_LABEL_DISTRIBUTION_SQL = f"""
SELECT sentiment, label, count(*) AS n
FROM (SELECT sentiment, {_B_LABEL} AS label FROM topic_messages) WHERE label IS NOT NULL GROUP BY ALL"""

TOPIC_COUNT_SQL = f"""
SELECT count(DISTINCT topic) AS topics, count(DISTINCT {_TOPIC_KEY}) AS topic_keys,
       count(*) FILTER (WHERE topic IS NULL) AS null_topics
FROM topic_messages"""

TOPIC_SENTIMENT_SUMMARY_SQL = f"""
SELECT topic_key, count(*) AS messages, count(*) FILTER (WHERE label = 1) AS positive,
       count(*) FILTER (WHERE label = 0) AS negative,
       (count(*) FILTER (WHERE label = 1)) / count(*)::DOUBLE AS positive_share,
       min(received_at) AS first_seen
FROM (SELECT {_TOPIC_KEY} AS topic_key, {_B_LABEL} AS label, received_at FROM topic_messages WHERE topic IS NOT NULL)
WHERE label IS NOT NULL GROUP BY topic_key"""

DAILY_SENTIMENT_TREND_SQL = f"""
WITH k AS (SELECT (posted_at AT TIME ZONE 'UTC')::DATE AS day, {_A_LABEL} AS label FROM messages WHERE posted_at IS NOT NULL),
d AS (SELECT day, count(*) FILTER (WHERE label = 0) AS negative, count(*) FILTER (WHERE label = 1) AS neutral,
             count(*) FILTER (WHERE label = 2) AS positive FROM k WHERE label IS NOT NULL GROUP BY day),
cal AS (SELECT unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY))::DATE AS day),
f AS (SELECT cal.day, coalesce(negative, 0) AS negative, coalesce(neutral, 0) AS neutral, coalesce(positive, 0) AS positive
      FROM cal LEFT JOIN d USING (day))
SELECT day, negative, neutral, positive,
       sum(positive) OVER w / nullif(sum(negative + neutral + positive) OVER w, 0)::DOUBLE AS positive_share_7d
FROM f WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

TEXT_LENGTH_PROFILE_SQL = f"""
SELECT 'A' AS task, label, count(*) AS rows, count(*) FILTER (WHERE text IS NULL) AS null_text,
       min(length(text))::INTEGER AS min_chars, max(length(text))::INTEGER AS max_chars, avg(length(text)) AS mean_chars
FROM (SELECT {_A_LABEL} AS label, text FROM messages) WHERE label IS NOT NULL GROUP BY label
UNION ALL
SELECT 'B', label, count(*), count(*) FILTER (WHERE text IS NULL),
       min(length(text))::INTEGER, max(length(text))::INTEGER, avg(length(text))
FROM (SELECT {_B_LABEL} AS label, text FROM topic_messages) WHERE label IS NOT NULL GROUP BY label"""

UNKNOWN_SENTIMENT_REPORT_SQL = """
SELECT 'A' AS task, sentiment AS value, count(*) AS rows, min(line_no) AS first_line_no FROM messages
WHERE sentiment IS NULL OR sentiment NOT IN ('negative', 'neutral', 'positive') GROUP BY sentiment
UNION ALL
SELECT 'B', sentiment, count(*), min(line_no) FROM topic_messages
WHERE sentiment IS NULL OR sentiment NOT IN ('negative', 'positive') GROUP BY sentiment"""

MESSAGE_ID_CONFLICTS_SQL = """
SELECT msg_id, count(*) AS rows, count(DISTINCT sentiment) AS sentiments, count(DISTINCT text) AS texts,
       count(DISTINCT sentiment) > 1 OR count(DISTINCT text) > 1 AS conflict
FROM messages WHERE msg_id IS NOT NULL GROUP BY msg_id HAVING count(*) > 1"""


def _late(table: str) -> str:
    return f"""
SELECT '{table}' AS source, (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS rows,
       count(*) FILTER (WHERE prev > received_at) AS out_of_order,
       count(*) FILTER (WHERE posted_at IS NOT NULL AND epoch_us(received_at) - epoch_us(posted_at) > 86400000000) AS stale,
       (max(epoch_us(received_at) - epoch_us(posted_at)) // 1000000)::BIGINT AS max_delay_s
FROM (SELECT *, max(received_at) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM {table})
GROUP BY ALL"""


LATE_LANDING_REPORT_SQL = _late("messages") + "\nUNION ALL\n" + _late("topic_messages")


LABEL_AGREEMENT_BY_ID_SQL = """
SELECT msg_id, count(*) AS rows, count(label) AS labelled,
       count(*) FILTER (WHERE label = 'negative') AS negative, count(*) FILTER (WHERE label = 'neutral') AS neutral,
       count(*) FILTER (WHERE label = 'positive') AS positive,
       CASE WHEN count(label) >= 2 THEN count(DISTINCT label) = 1 END AS agree
FROM (SELECT msg_id, CASE WHEN sentiment IN ('negative', 'neutral', 'positive') THEN sentiment END AS label
      FROM messages WHERE msg_id IS NOT NULL)
GROUP BY msg_id HAVING count(*) > 1"""

TOPIC_TURNING_POINTS_SQL = f"""
WITH o AS (SELECT {_TOPIC_KEY} AS topic_key, (posted_at AT TIME ZONE 'UTC')::DATE AS day, {_B_LABEL} AS label
           FROM topic_messages WHERE topic IS NOT NULL AND posted_at IS NOT NULL),
sides AS (SELECT d.topic_key, d.day, count(*) FILTER (WHERE o.day < d.day AND label = 1) AS before_positive,
                 count(*) FILTER (WHERE o.day < d.day AND label = 0) AS before_negative,
                 count(*) FILTER (WHERE o.day >= d.day AND label = 1) AS after_positive,
                 count(*) FILTER (WHERE o.day >= d.day AND label = 0) AS after_negative
          FROM (SELECT DISTINCT topic_key, day FROM o WHERE label IS NOT NULL) d JOIN o USING (topic_key)
          WHERE label IS NOT NULL GROUP BY d.topic_key, d.day),
parts AS (SELECT *, unnest([[before_positive, before_negative, 1], [after_positive, after_negative, 1],
                            [before_positive + after_positive, before_negative + after_negative, -1]]) AS s
          FROM sides WHERE before_positive + before_negative > 0),
gains AS (SELECT * EXCLUDE (s), s[3] * (CASE WHEN s[1] > 0 THEN s[1] * ln(s[1] / (s[1] + s[2])) ELSE 0 END
                                       + CASE WHEN s[2] > 0 THEN s[2] * ln(s[2] / (s[1] + s[2])) ELSE 0 END) AS l FROM parts)
SELECT * FROM (SELECT topic_key, day, before_positive, before_negative, after_positive, after_negative, round(abs(sum(l)), 6) AS gain
               FROM gains GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY topic_key ORDER BY gain DESC, day) = 1"""
