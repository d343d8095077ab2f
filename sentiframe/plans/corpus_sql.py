"""DuckDB SQL stating what the corpus jobs return, used as test oracles.

DuckDB's ``lower`` uses simple case mapping, so the dotted capital I and a
word-final capital sigma are rewritten first to match full case mapping.
"""

# Message tokens of a text column ``text`` in a relation ``src(row_id, text)``.
TOKENS_CTE = r"""
low AS (
  SELECT row_id,
         lower(regexp_replace(replace(text, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS lt
  FROM src
),
tok AS (
  SELECT row_id,
         coalesce(list_filter(regexp_extract_all(lt, '[\p{L}\p{M}\p{N}]+|\S'),
                              lambda t: t <> 's' AND t <> ''''), []::VARCHAR[]) AS tokens
  FROM low
),
exploded AS (
  SELECT row_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS pos FROM tok
),
freq AS (
  SELECT token, count(*) AS n,
         arg_min(row_id, (row_id, pos)) AS first_row,
         arg_min(pos, (row_id, pos))::INTEGER AS first_pos
  FROM exploded GROUP BY token
),
vocab AS (
  SELECT token, row_number() OVER (ORDER BY first_row, first_pos) AS token_id, n, first_row, first_pos FROM freq
)
"""

MESSAGES_SRC = "src AS (SELECT line_no AS row_id, text FROM messages),"

TOKENIZE_MESSAGES_SQL = (
    "WITH " + MESSAGES_SRC + TOKENS_CTE
    + "SELECT row_id, array_to_string(tokens, ' ') AS tokens, len(tokens)::INTEGER AS n_tokens FROM tok"
)

TOKEN_FREQUENCIES_SQL = "WITH " + MESSAGES_SRC + TOKENS_CTE + "SELECT token, n, first_row, first_pos FROM freq"

CORPUS_STATS_SQL = (
    "WITH " + MESSAGES_SRC + TOKENS_CTE
    + """SELECT count(*) AS rows, sum(len(tokens))::BIGINT AS tokens,
       (SELECT count(*) FROM freq) AS distinct_tokens,
       count(*) FILTER (WHERE len(tokens) = 0) AS empty_rows
FROM tok"""
)

TOP_TOKENS_SQL = (
    "WITH " + MESSAGES_SRC + TOKENS_CTE
    + """SELECT (row_number() OVER (ORDER BY n DESC, first_row, first_pos))::INTEGER AS rank, token, n
FROM freq ORDER BY n DESC, first_row, first_pos LIMIT 30"""
)

BUILD_VOCAB_SQL = "WITH " + MESSAGES_SRC + TOKENS_CTE + "SELECT token, token_id, n FROM vocab"

TOPIC_VOCAB_SQL = (
    "WITH src AS (SELECT line_no AS row_id, topic || ' ' || text AS text FROM topic_messages),"
    + TOKENS_CTE
    + r""",
tsrc AS (SELECT DISTINCT unnest(list_filter(regexp_extract_all(
          lower(regexp_replace(replace(topic, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')),
          '[\p{L}\p{M}\p{N}]+|\S'), lambda t: t <> 's' AND t <> '''')) AS token
        FROM topic_messages WHERE topic IS NOT NULL)
SELECT v.token, v.token_id, v.n, (t.token IS NOT NULL) AS in_topic
FROM vocab v LEFT JOIN tsrc t ON v.token = t.token"""
)

# Kept ids per row: vocabulary ids of tokens that have a word vector.
_ENCODED = r""",
kept AS (SELECT v.token, v.token_id FROM vocab v SEMI JOIN word_vectors w ON v.token = w.token),
enc AS (
  SELECT t.row_id, len(t.tokens) AS n_tokens,
         coalesce((SELECT list(k.token_id ORDER BY e.pos)
                   FROM (SELECT unnest(t.tokens) AS token, generate_subscripts(t.tokens, 1) AS pos) e
                   JOIN kept k ON k.token = e.token), []::BIGINT[]) AS ids
  FROM tok t
)
"""

ENCODE_TOKENS_SQL = (
    "WITH " + MESSAGES_SRC + TOKENS_CTE + _ENCODED
    + """SELECT row_id, array_to_string(ids, ' ') AS ids_text, len(ids)::INTEGER AS n_ids,
       (n_tokens - len(ids))::INTEGER AS dropped FROM enc"""
)

PAD_SEQUENCES_SQL = (
    "WITH " + MESSAGES_SRC + TOKENS_CTE + _ENCODED
    + """SELECT row_id,
       list_concat(list_transform(range(greatest(64 - len(ids), 0)), lambda x: 0::BIGINT), ids[1:64]) AS seq,
       len(ids) > 64 AS truncated FROM enc"""
)

EMBEDDING_TABLE_SQL = (
    "WITH " + MESSAGES_SRC + TOKENS_CTE
    + """SELECT v.token_id::BIGINT AS token_id, v.token,
       coalesce(w.vector, list_transform(range(100), lambda x: 0.0::FLOAT)) AS vector,
       w.token IS NOT NULL AS has_vector
FROM vocab v LEFT JOIN word_vectors w ON v.token = w.token
UNION ALL
SELECT 0, NULL, list_transform(range(100), lambda x: 0.0::FLOAT), false"""
)

VECTOR_COVERAGE_SQL = (
    "WITH " + MESSAGES_SRC + TOKENS_CTE
    + """, j AS (SELECT f.token, f.n, w.token IS NOT NULL AS hit FROM freq f LEFT JOIN word_vectors w ON f.token = w.token)
SELECT count(*) AS distinct_tokens,
       count(*) FILTER (WHERE hit) AS covered_tokens,
       coalesce(sum(n), 0)::BIGINT AS occurrences,
       coalesce(sum(n) FILTER (WHERE hit), 0)::BIGINT AS covered_occurrences,
       count(*) FILTER (WHERE hit) / nullif(count(*), 0)::DOUBLE AS type_coverage,
       coalesce(sum(n) FILTER (WHERE hit), 0) / nullif(sum(n), 0)::DOUBLE AS token_coverage,
       (SELECT count(*) FROM word_vectors w ANTI JOIN freq f ON f.token = w.token) AS unused_vectors
FROM j"""
)


def _length_profile(task: str, src: str, maxlen: int) -> str:
    return (
        "(WITH " + src + TOKENS_CTE
        + f""", k AS (
  SELECT t.row_id,
         (SELECT count(*) FROM (SELECT unnest(t.tokens) AS token) e SEMI JOIN word_vectors w ON w.token = e.token) AS k
  FROM tok t)
SELECT '{task}' AS task, count(*) AS rows,
       count(*) FILTER (WHERE k = 0) AS empty,
       count(*) FILTER (WHERE k > 0 AND k < {maxlen}) AS padded,
       count(*) FILTER (WHERE k = {maxlen}) AS exact_fit,
       count(*) FILTER (WHERE k > {maxlen}) AS truncated,
       avg(k) AS mean_ids FROM k)"""
    )


SEQUENCE_LENGTH_PROFILE_SQL = (
    _length_profile("A", MESSAGES_SRC, 64)
    + "\nUNION ALL\n"
    + _length_profile("B", "src AS (SELECT line_no AS row_id, topic || ' ' || text AS text FROM topic_messages),", 100)
)

TOP_TOKENS_PER_TOPIC_SQL = (
    "WITH src AS (SELECT line_no AS row_id, text FROM topic_messages WHERE topic IS NOT NULL),"
    + TOKENS_CTE
    + r""", keyed AS (
  SELECT t.row_id, lower(regexp_replace(replace(trim(m.topic), 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS topic_key, t.tokens
  FROM tok t JOIN topic_messages m ON m.line_no = t.row_id
),
c AS (SELECT topic_key, token, count(*) AS n FROM (SELECT topic_key, unnest(tokens) AS token FROM keyed) GROUP BY ALL),
r AS (SELECT topic_key, (row_number() OVER (PARTITION BY topic_key ORDER BY n DESC, token))::INTEGER AS rank, token, n FROM c)
SELECT topic_key, rank, token, n FROM r WHERE rank <= 10"""
)

EMBED_SEQUENCES_SQL = (
    "WITH " + MESSAGES_SRC + TOKENS_CTE + _ENCODED
    + """, padded AS (
  SELECT row_id, list_concat(list_transform(range(greatest(64 - len(ids), 0)), lambda x: 0::BIGINT), ids[1:64]) AS seq FROM enc),
cells AS (SELECT row_id, unnest(seq) AS token_id, generate_subscripts(seq, 1) - 1 AS pos FROM padded),
emb AS (SELECT v.token_id::BIGINT AS token_id, coalesce(w.vector, list_transform(range(100), lambda x: 0.0::FLOAT)) AS vector
        FROM vocab v LEFT JOIN word_vectors w ON v.token = w.token
        UNION ALL SELECT 0, list_transform(range(100), lambda x: 0.0::FLOAT))
SELECT c.row_id, c.pos::INTEGER AS pos, c.token_id, e.vector FROM cells c JOIN emb e USING (token_id)"""
)

TOKEN_DOCUMENT_FREQUENCY_SQL = (
    "WITH " + MESSAGES_SRC + TOKENS_CTE
    + "SELECT token, count(*) AS n, count(DISTINCT row_id) AS documents FROM exploded GROUP BY token"
)
