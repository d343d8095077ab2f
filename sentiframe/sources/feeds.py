"""Landed tab-separated feed files: validation, quarantine and reports.

A landed line is prepared (one trailing carriage return and a leading
byte-order mark removed), blank lines are skipped, and the rest is split on
tabs.  Lines with the expected field count become rows; the others go to a
quarantine table with their file, line number and reason.  Every step is a
projection or filter, so ingestion is one pass over the lines, with no
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiframe.functions.text import label_index, model_text
from sentiframe.presets import POLARITY_CLASSES, TOPIC_CLASSES


@dataclass(frozen=True)
class FeedKind:
    name: str
    fields: tuple[str, ...]
    min_fields: int
    max_fields: int
    classes: tuple[str, ...]

    @property
    def sentiment_field(self) -> int:
        return self.fields.index("sentiment")


# Field layouts of the two landed feeds; the trailing filler field may be missing.
POLARITY = FeedKind("polarity", ("id", "sentiment", "text"), 3, 4, POLARITY_CLASSES)
TOPIC = FeedKind("topic", ("id", "topic", "sentiment", "text"), 4, 5, TOPIC_CLASSES)
KINDS = {k.name: k for k in (POLARITY, TOPIC)}


def prepared_line(line: str | Column = "line") -> Column:
    """The line without one trailing CR and without a leading U+FEFF."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, r"\r\z", ""), r"\A\x{FEFF}", "")


def feed_kind(file_name: str | Column = "file_name") -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", 1)


def classify_lines(lines: DataFrame, kind: FeedKind) -> DataFrame:
    """Adds ``_fields``, ``_n``, ``_crlf`` and ``outcome`` (blank, valid, malformed)."""
    prep = prepared_line("line")
    out = lines.withColumn("_crlf", F.col("line").endswith("\r")).withColumn("_prep", prep)
    out = out.withColumn("_fields", F.split(F.col("_prep"), "\t", -1)).withColumn("_n", F.size("_fields"))
    outcome = (
        F.when(F.col("_prep") == "", "blank")
        .when(F.col("_n").between(kind.min_fields, kind.max_fields), "valid")
        .otherwise("malformed")
    )
    return out.withColumn("outcome", outcome)


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def valid_rows(classified: DataFrame, kind: FeedKind) -> DataFrame:
    """One row per valid line, fields verbatim; empty text (and topic) become null."""
    v = classified.where(F.col("outcome") == "valid")
    cols = [F.col("line_id").alias("row_id"), "file_name"]
    for i, name in enumerate(kind.fields):
        value = _field(i)
        if name in ("text", "topic"):
            value = F.when(value != "", value)
        cols.append(value.alias(name))
    out = v.select(*cols).withColumn("label", label_index("sentiment", kind.classes))
    if "topic" in kind.fields:
        out = out.withColumn("model_text", model_text("topic", "text"))
    return out


def quarantined(classified: DataFrame, kind: FeedKind) -> DataFrame:
    """Malformed lines with where they came from and why they were rejected."""
    q = classified.where(F.col("outcome") == "malformed")
    reason = F.format_string(f"expected {kind.min_fields} or {kind.max_fields} tab-separated fields, found %d", F.col("_n"))
    return q.select("line_id", "file_name", "line_in_file", "line", F.col("_n").alias("fields"), reason.alias("reason"))


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Read, valid, skipped (blank) and quarantined line counts of one ingestion."""
    return classified.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("outcome") == "valid").alias("valid"),
        F.count_if(F.col("outcome") == "blank").alias("skipped"),
        F.count_if(F.col("outcome") == "malformed").alias("quarantined"),
    )


def file_report(lines: DataFrame) -> DataFrame:
    """Per landed file: lines by validation outcome, unknown labels and CRLF endings."""
    kind = feed_kind("file_name")
    prep = prepared_line("line")
    n = F.size(F.split(prep, "\t", -1))
    valid = (
        F.when(kind == POLARITY.name, n.between(POLARITY.min_fields, POLARITY.max_fields))
        .when(kind == TOPIC.name, n.between(TOPIC.min_fields, TOPIC.max_fields))
        .otherwise(F.lit(False))
    )
    fields = F.split(prep, "\t", -1)
    sentiment = F.when(kind == POLARITY.name, F.get(fields, POLARITY.sentiment_field)).otherwise(
        F.get(fields, TOPIC.sentiment_field)
    )
    known = F.when(kind == POLARITY.name, sentiment.isin(*POLARITY.classes)).otherwise(sentiment.isin(*TOPIC.classes))
    blank = prep == ""
    staged = lines.select(
        "file_name", kind.alias("kind"), blank.alias("_blank"), (~blank & valid).alias("_valid"),
        F.coalesce(known, F.lit(False)).alias("_known"), F.col("line").endswith("\r").alias("_crlf"),
    )
    return staged.groupBy("file_name", "kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_blank").alias("blank"),
        F.count_if("_valid").alias("valid"),
        F.count_if(~F.col("_blank") & ~F.col("_valid")).alias("malformed"),
        F.count_if(F.col("_valid") & ~F.col("_known")).alias("unknown_label"),
        F.count_if("_crlf").alias("crlf"),
    )


@dataclass
class IngestResult:
    rows: DataFrame
    quarantine: DataFrame
    counts: DataFrame
    classified: DataFrame | None = None

    def release(self) -> None:
        """Drop the persisted classified lines, if any."""
        if self.classified is not None:
            self.classified.unpersist()


def ingest(lines: DataFrame, kind: FeedKind, persist: bool = False) -> IngestResult:
    """Validate the lines of one feed kind (lines of other kinds are ignored).

    With ``persist`` the classified lines are kept for the three outputs, so
    writing all of them parses the lines once; call ``release`` afterwards.
    """
    mine = lines.where(F.col("file_name").startswith(kind.name + "/"))
    c = classify_lines(mine, kind)
    if persist:
        c = c.persist()
    return IngestResult(valid_rows(c, kind), quarantined(c, kind), outcome_counts(c), c if persist else None)


def write_ingest(result: IngestResult, out_dir: str, mode: str = "overwrite") -> dict[str, str]:
    """Write the rows, quarantine and counts tables under ``out_dir``."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("rows", "quarantine", "counts")}
    result.rows.write.mode(mode).parquet(paths["rows"])
    result.quarantine.write.mode(mode).parquet(paths["quarantine"])
    result.counts.write.mode(mode).parquet(paths["counts"])
    return paths
