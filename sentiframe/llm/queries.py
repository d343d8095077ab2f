"""Jobs over a folder of corpus tables: each applies one operator to a whole table.

Every job takes the session and the folder that holds ``documents.parquet`` and
its companions, and returns one row per input row unless its docstring says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.llm.bpe import with_decoded_text, with_token_ids
from sentiframe.llm.collocations import best_collocations, collocations
from sentiframe.llm.fingerprint import likeness, with_fingerprint
from sentiframe.llm.language import language_samples, with_language
from sentiframe.llm.licences import with_licences
from sentiframe.llm.mixture import draw_key, mixing_plan, quality_weight, with_taken, word_count
from sentiframe.llm.near_duplicates import near_duplicates
from sentiframe.llm.neighbours import nearest
from sentiframe.llm.ordering import with_next
from sentiframe.llm.quality import fit_quality, with_quality_scores, with_text_stats
from sentiframe.llm.stored import stored
from sentiframe.llm.token_count import with_token_counts
from sentiframe.llm.warc import read_archives, record_number, with_originals, write_archives
from sentiframe.sources.tables import read_table


def _fold(folds: int) -> Column:
    """Fold of a document, by the CRC-32 of its id as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of accepted quality.

    Learns from the labelled documents outside fold 1 of 3, which is held out.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    stats = stored(with_text_stats(docs).drop("text"), "text-stats")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").distinct()
    model = fit_quality(stats.filter(_fold(3) != 1).join(labels, "doc_id"))
    return with_quality_scores(stats, model).select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learnt from the labelled documents outside fold 2 of 4, which is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    samples = language_samples(docs.filter(_fold(4) != 2))
    return with_language(docs.drop("lang"), samples).select("doc_id", (_fold(4) == 2).alias("held_out"), "language.*")


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2,048 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = with_token_counts(sized, tokenizer_file=tokenizer_file)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = with_token_ids(docs, tokenizer_file=tokenizer_file).drop("text")
    decoded = with_decoded_text(encoded, tokenizer_file=tokenizer_file)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, and how well it tells an edited copy from another document.

    The edited copy ends, for a quarter of its characters, with the beginning
    of the next document by id.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")
    lost = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - lost), F.substring("next", F.lit(1), lost))
    texts = with_next(docs, "doc_id", "text").select("doc_id", size.cast("long").alias("n_chars"), "text", "next", edited.alias("edited"))
    for column in ("text", "next", "edited"):
        texts = with_fingerprint(texts, column, f"{column}_fingerprint")
    return texts.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.col("text_fingerprint").alias("fingerprint"),
        "edited_fingerprint",
        likeness("text_fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("text_fingerprint", "next_fingerprint").alias("near_next"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of each document whose three-word shingles are 85% alike, directly or through others; one is kept."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, equal payloads once, and list the records read back from them."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    archives = write_archives(with_originals(pages, "page_id", "html"), "page_id", "url", "html")
    return read_archives(archives, with_data=False).filter("last").select(
        record_number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        record_number("refers_to").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every vector whose id is divisible by 20."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document; the mix is as large as the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", word_count().alias("size"), draw_key("doc_id", quality_weight()).alias("key"))
    sized = stored(sized, "document-sizes")
    return with_taken(sized, mixing_plan(sized)).select("doc_id", "size", "source_size", "target", "taken")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words in each language, one row per phrase."""
    return best_collocations(collocations(read_table(spark, tables_dir, "documents")))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names, and where."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_licences(docs).select("doc_id", "licence.*")
