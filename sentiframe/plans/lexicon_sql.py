"""DuckDB SQL stating what the lexical jobs return, used as test oracles."""

from sentiframe.plans.corpus_sql import TOKENS_CTE

_LOWER = r"lower(regexp_replace(replace({x}, 'İ', 'i̇'), '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g'))"

FIX_HTML_SQL = r"""
WITH p AS (SELECT line_no, text,
  list_transform(regexp_extract_all(text, '&(?:amp|lt|gt|quot|apos|nbsp);|&#[0-9]+;|&#[xX][0-9a-fA-F]+;|[^&]+|&'),
    lambda s: CASE
      WHEN s = '&amp;' THEN '&' WHEN s = '&lt;' THEN '<' WHEN s = '&gt;' THEN '>' WHEN s = '&quot;' THEN '"'
      WHEN s = '&apos;' THEN '''' WHEN s = '&nbsp;' THEN chr(160)
      WHEN regexp_matches(s, '^&#[0-9]{1,8};$') AND s[3:-2]::BIGINT BETWEEN 1 AND 1114111
           AND NOT (s[3:-2]::BIGINT BETWEEN 55296 AND 57343) THEN chr(s[3:-2]::INTEGER)
      ELSE s END) AS pieces
  FROM messages)
SELECT line_no AS row_id, CASE WHEN text IS NOT NULL THEN array_to_string(pieces, '') END AS fixed,
       (CASE WHEN text IS NOT NULL THEN array_to_string(pieces, '') END) IS DISTINCT FROM text AS changed
FROM p""".replace("AS fixed", "AS text")

HASHTAG_COUNTS_SQL = (
    r"""
WITH t AS (SELECT text FROM messages UNION ALL SELECT text FROM topic_messages),
h AS (SELECT list_transform(regexp_extract_all(text, '(?:^|[^\p{L}\p{N}_])#([\p{L}\p{N}_]+)', 1), lambda x: """
    + _LOWER.format(x="x")
    + r""") AS tags FROM t),
u AS (SELECT tag, len(list_filter(tags, lambda x: x = tag)) AS k FROM (SELECT tags, unnest(list_distinct(tags)) AS tag FROM h))
SELECT tag, sum(k)::BIGINT AS uses, count(*) AS messages FROM u GROUP BY tag"""
)

MENTION_COUNTS_SQL = r"""
SELECT lower(handle) AS handle, label, count(*) AS uses
FROM (SELECT unnest(regexp_extract_all(text, '(?:^|[^A-Za-z0-9_.])@([A-Za-z0-9_]+)', 1)) AS handle,
             CASE sentiment WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1 WHEN 'positive' THEN 2 END::INTEGER AS label
      FROM messages)
GROUP BY ALL"""

EMOTICON_COUNTS_SQL = r"""
WITH m AS (SELECT line_no, CASE sentiment WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1 WHEN 'positive' THEN 2 END::INTEGER AS label,
                  regexp_split_to_array(trim(text), '\s+') AS toks FROM messages),
t AS (SELECT line_no, label, unnest(toks) AS tok FROM m WHERE label IS NOT NULL)
SELECT e.tag, t.label, count(*) AS uses, count(DISTINCT t.line_no) AS messages
FROM t JOIN emoticon_map e ON e.emoticon = t.tok GROUP BY ALL"""

REPLACE_EMOTICONS_SQL = r"""
WITH m AS (SELECT line_no, text, CASE WHEN trim(text) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(trim(text), '\s+') END AS toks
           FROM messages),
t AS (SELECT line_no, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM m),
r AS (SELECT t.line_no, string_agg(coalesce(e.tag, t.tok), ' ' ORDER BY t.pos) AS joined, count(e.tag) AS replaced
      FROM t LEFT JOIN emoticon_map e ON e.emoticon = t.tok GROUP BY t.line_no)
SELECT m.line_no AS row_id, CASE WHEN m.text IS NOT NULL THEN coalesce(r.joined, '') END AS text,
       coalesce(r.replaced, 0)::INTEGER AS replaced
FROM m LEFT JOIN r USING (line_no)"""


SENTIMENT_LEXICON_SQL = (
    "WITH src AS (SELECT line_no AS row_id, text FROM messages WHERE sentiment IN ('positive', 'negative')),"
    + TOKENS_CTE
    + """, total AS (SELECT count(*) FILTER (WHERE sentiment = 'positive') AS p, count(*) FILTER (WHERE sentiment = 'negative') AS n FROM messages),
c AS (SELECT token, count(*) FILTER (WHERE sentiment = 'positive') AS positive, count(*) FILTER (WHERE sentiment = 'negative') AS negative
      FROM (SELECT DISTINCT row_id, token FROM exploded) JOIN messages ON line_no = row_id GROUP BY token)
SELECT token, positive, negative, ln(((positive + 0.5) / (p + 1)) / ((negative + 0.5) / (n + 1))) AS score FROM c, total"""
)
