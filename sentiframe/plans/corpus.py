"""Corpus jobs over the message tables: tokens, vocabularies, sequences.

Every function takes ``(spark, tables_dir)``, reads the tables it needs and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiframe.functions.text import message_tokens, model_text, topic_key
from sentiframe.operators import embeddings, vocab
from sentiframe.presets import TASK_A, TASK_B
from sentiframe.sources import tables


def message_token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(row_id, tokens)`` over all rows of ``messages``."""
    return vocab.tokenized(tables.spread(tables.messages(spark, tables_dir), "line_no"))


def topic_token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(row_id, tokens)`` over topic + ' ' + text of all ``topic_messages`` rows."""
    tm = tables.spread(tables.topic_messages(spark, tables_dir), "line_no")
    return tm.select(F.col("line_no").alias("row_id"), message_tokens(model_text("topic", "text")).alias("tokens"))


def tokenize_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message as lower-cased word and symbol tokens joined by spaces."""
    t = message_token_table(spark, tables_dir)
    return t.select("row_id", F.array_join("tokens", " ").alias("tokens"), F.size("tokens").cast("int").alias("n_tokens"))


def token_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token over the corpus and where it first appears."""
    return vocab.token_frequencies(message_token_table(spark, tables_dir))


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, total and distinct tokens and empty rows of the message corpus."""
    return vocab.corpus_stats(message_token_table(spark, tables_dir))


def top_tokens(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` most frequent tokens, ties to the token seen first."""
    return vocab.top_tokens(token_frequencies(spark, tables_dir), k)


def build_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids 1..V by first appearance over all messages."""
    return vocab.build_vocab(token_frequencies(spark, tables_dir)).select("token", "token_id", "n")


def topic_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary over topic + text, flagging tokens that occur in a topic alone."""
    v = vocab.build_vocab(vocab.token_frequencies(topic_token_table(spark, tables_dir)))
    tm = tables.topic_messages(spark, tables_dir)
    topic_toks = (
        tm.where(F.col("topic").isNotNull())
        .select(F.explode(message_tokens("topic")).alias("token"))
        .distinct()
        .withColumn("in_topic", F.lit(True))
    )
    return v.join(topic_toks, "token", "left").select(
        "token", "token_id", "n", F.coalesce("in_topic", F.lit(False)).alias("in_topic")
    )


def _encoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = message_token_table(spark, tables_dir)
    v = vocab.build_vocab(vocab.token_frequencies(toks))
    return vocab.encode_tokens(toks, v, tables.word_vectors(spark, tables_dir))


def encode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary ids of each message's tokens, without tokens lacking a vector."""
    e = _encoded_messages(spark, tables_dir)
    return e.select(
        "row_id",
        F.array_join(F.transform("ids", lambda i: i.cast("string")), " ").alias("ids_text"),
        F.size("ids").cast("int").alias("n_ids"),
        "dropped",
    )


def pad_sequences(spark: SparkSession, tables_dir: str, maxlen: int = TASK_A.maxlen) -> DataFrame:
    """Left-padded id sequences of the first ``maxlen`` kept ids."""
    return vocab.padded_sequences(_encoded_messages(spark, tables_dir), maxlen)


def embedding_table(spark: SparkSession, tables_dir: str, dim: int = TASK_A.vector_dim) -> DataFrame:
    """Word vectors aligned to message vocabulary ids, zeros where missing."""
    v = vocab.build_vocab(vocab.token_frequencies(message_token_table(spark, tables_dir)))
    return embeddings.embedding_table(v, tables.word_vectors(spark, tables_dir), dim)


def embed_sequences(spark: SparkSession, tables_dir: str, maxlen: int = TASK_A.maxlen, dim: int = TASK_A.vector_dim) -> DataFrame:
    """The vector at every position of every padded message sequence."""
    toks = message_token_table(spark, tables_dir)
    v = vocab.build_vocab(vocab.token_frequencies(toks))
    wv = tables.word_vectors(spark, tables_dir)
    padded = vocab.padded_sequences(vocab.encode_tokens(toks, v, wv), maxlen)
    return embeddings.embed_sequences(padded, embeddings.embedding_table(v, wv, dim), dim)


def vector_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the corpus the word vectors cover."""
    return vocab.vector_coverage(token_frequencies(spark, tables_dir), tables.word_vectors(spark, tables_dir))


def _kept_id_counts(toks: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(row_id, k)``: tokens of each row that have a word vector.

    Whether a token has an id and a vector does not depend on the id itself,
    so the vocabulary need not be built to count kept ids.
    """
    exploded = toks.select("row_id", F.explode_outer("tokens").alias("token"))
    hit = exploded.join(vectors.select("token").withColumn("_hit", F.lit(1)), "token", "left")
    return hit.groupBy("row_id").agg(F.coalesce(F.sum("_hit"), F.lit(0)).alias("k"))


def sequence_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task, sequences that are empty, padded, an exact fit or truncated."""
    wv = tables.word_vectors(spark, tables_dir)
    parts = []
    for preset, toks in ((TASK_A, message_token_table(spark, tables_dir)), (TASK_B, topic_token_table(spark, tables_dir))):
        k = _kept_id_counts(toks, wv)
        m = preset.maxlen
        parts.append(
            k.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("k") == 0).alias("empty"),
                F.count_if((F.col("k") > 0) & (F.col("k") < m)).alias("padded"),
                F.count_if(F.col("k") == m).alias("exact_fit"),
                F.count_if(F.col("k") > m).alias("truncated"),
                F.avg("k").alias("mean_ids"),
            ).select(F.lit(preset.task).alias("task"), "*")
        )
    return parts[0].unionByName(parts[1])


def top_tokens_per_topic(spark: SparkSession, tables_dir: str, k: int = 10, salts: int = 16) -> DataFrame:
    """Per topic, the ``k`` most frequent text tokens; ties by token.

    Counts are combined map-side per (topic, token).  The top ``k`` is taken
    first within ``salts`` hash slices of each topic's tokens and then over
    the survivors, so a topic with a large share of the rows is ranked by
    many tasks.  The result is exact: a topic's top ``k`` are among the top
    ``k`` of the slice that holds them.
    """
    tm = tables.spread(tables.topic_messages(spark, tables_dir).where(F.col("topic").isNotNull()), "line_no")
    toks = tm.select(topic_key("topic").alias("topic_key"), F.explode(message_tokens("text")).alias("token"))
    counts = toks.groupBy("topic_key", "token").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.col("token")]
    sliced = counts.withColumn("_salt", F.pmod(F.xxhash64("token"), F.lit(salts)))
    w1 = Window.partitionBy("topic_key", "_salt").orderBy(*order)
    cand = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("topic_key").orderBy(*order)
    top = cand.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k)
    return top.select("topic_key", "rank", "token", "n")


def export_word_vectors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The word vectors in the plain text format, written as one file and returned as lines."""
    from sentiframe.session import shared_folder
    from sentiframe.sources.vector_text import vector_lines, write_vector_text

    lines = vector_lines(tables.word_vectors(spark, tables_dir), TASK_A.vector_dim)
    path = write_vector_text(lines, out_dir or shared_folder(spark, "word-vectors-text"))
    text = spark.read.text(path).select(F.col("value").alias("line"))
    return lines.select("line_no", "line").join(text, "line", "left_semi").select("line_no", "line")


def train_word_vectors(spark: SparkSession, tables_dir: str, out_dir: str | None = None, epochs: int = TASK_A.vector_epochs) -> DataFrame:
    """Learn 100-value vectors for every message token; write them as a table and as text."""
    from sentiframe.operators.word_vectors import train_word_vectors as fit
    from sentiframe.session import shared_folder
    from sentiframe.sources.vector_text import vector_lines, write_vector_text

    p = TASK_A
    vectors = fit(message_token_table(spark, tables_dir), p.vector_dim, p.vector_window, p.vector_min_count, epochs, p.seed)
    out = out_dir or shared_folder(spark, "word-vectors")
    vectors.write.mode("overwrite").parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    write_vector_text(vector_lines(table, p.vector_dim), f"{out}/text")
    return table


def token_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message token: occurrences and the number of messages containing it."""
    return vocab.document_frequencies(message_token_table(spark, tables_dir))


def similar_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest tokens of every token with a word vector."""
    from sentiframe.operators.similarity import nearest_tokens
    from sentiframe.session import python_tasks

    python_tasks(spark)
    return nearest_tokens(tables.word_vectors(spark, tables_dir))
