"""Near-duplicate documents by one-permutation min-hashing.

A document's set of word shingles is hashed once.  The hash range is cut into
bins, and the smallest hash of each bin is one min-hash; an empty bin borrows
from the first non-empty one of its own random sequence of bins, which keeps
collision rates equal to Jaccard similarity.  Documents that agree on a whole
band of min-hashes share a bucket.  A bucket gives one link from its smallest
document to each other one, and one from a centre drawn by hash, so these links
never outnumber bucket entries.  Members of buckets that still hold several
groups are then compared by their rarest shingles, which finds every remaining
link among them.  Every link is confirmed on the full shingle sets.

With 25 bands of 5, a pair of similarity 0.85 shares no bucket with probability
1e-6, one of 0.8 with 5e-5.  Texts with equal sets are one node from the start.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiframe.llm.components import connected_components
from sentiframe.llm.hashing import mixed, shingle_hashes, word_hashes
from sentiframe.llm.stored import few_or_shuffled, stored
from sentiframe.llm.tasks import text_tasks

BANDS, ROWS = 25, 5
_BINS = BANDS * ROWS
_PROBES = 2048


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles, A to Z in lower case."""
    return np.unique(shingle_hashes(word_hashes((text or "").encode("utf-8", "replace").lower()), width))


@lru_cache(maxsize=1)
def _plan() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower ends of the bins, each bin's sequence of bins to borrow from, and the factors of a band's rows."""
    rng = np.random.Generator(np.random.PCG64(20))
    starts = np.array([-(-(b << 64) // _BINS) for b in range(_BINS)], np.uint64)
    probes = rng.integers(0, _BINS, (_BINS, _PROBES))
    factors = rng.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
    return starts, probes, factors


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """One min-hash per bin for a non-empty sorted set."""
    starts, probes, _ = _plan()
    first = np.searchsorted(shingles, starts)
    filled = first < np.append(first[1:], len(shingles))
    source = np.arange(_BINS)
    empty = np.flatnonzero(~filled)
    if len(empty):
        usable = filled[probes[empty]]
        # Where no probe finds a filled bin, the document's first one serves.
        source[empty] = np.where(
            usable.any(axis=1), probes[empty, usable.argmax(axis=1)], np.flatnonzero(filled)[0]
        )
    return shingles[first[source]]


def buckets(shingles: np.ndarray) -> np.ndarray:
    """One bucket per band."""
    factors = _plan()[2]
    return mixed((min_hashes(shingles).reshape(BANDS, ROWS) * factors).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, buckets)`` of every row; key and buckets are null without words."""
    kind = pa.struct([("n", pa.int64()), ("set_key", pa.binary()), ("buckets", pa.list_(pa.int64()))])

    @F.arrow_udf("n long, set_key binary, buckets array<long>")
    def signature(texts: pa.Array) -> pa.Array:
        sizes, keys, found = [], [], []
        for t in texts:
            shingles = shingle_set(t.as_py(), width)
            sizes.append(len(shingles))
            keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            found.append(buckets(shingles) if len(shingles) else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
            fields=list(kind),
        )

    return docs.select("doc_id", signature("text").alias("s")).select(
        "doc_id", F.col("s.n").alias("n_shingles"), "s.set_key", "s.buckets"
    )


def _shingle_sets(nodes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, row, s)``: the full set of every row whose id is among the stored ``nodes``, and a number of that row."""

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), width).view(np.int64) for t in texts], pa.list_(pa.int64()))

    texts = docs.join(few_or_shuffled(nodes), "doc_id", "left_semi")
    return stored(texts.select("doc_id", F.monotonically_increasing_id().alias("row"), shingles("text").alias("s")), "shingle-sets")


def _sharing_rare_shingles(groups: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) from different groups of the stored ``groups`` (doc_id, group), among them all that reach the similarity.

    Every set is put in one common order, rarest shingles first.  The first
    shingle that two sets share leaves at most the rest of either to be shared
    as well, which must be enough for the similarity.  So it stands near the
    front of both, and within ``front`` of the smaller one.  What a crowd of
    documents has in common comes later unless they are alike.

    Of the groups that share a shingle the largest is told apart from the
    others, and its sets are joined only to those of other groups.  So documents
    that are linked already, of which there may be very many, don't meet.
    """
    sets = _shingle_sets(groups.select("doc_id"), docs, width).filter(F.size("s") > 0)
    terms = sets.select("doc_id", "row", F.size("s").alias("n"), F.explode("s").alias("term"))
    # Counts are dealt anew, so that a term of very many documents is split over tasks.
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("times")).hint("rebalance")
    place = F.row_number().over(Window.partitionBy("row").orderBy("times", "term"))
    ranked = terms.join(counts, "term").withColumn("place", place)
    # Two sets of n and m >= n shingles share at least 2t / (1 + t) of n and t of m.
    front = F.col("n") - F.ceil(2 * percent * F.col("n") / F.lit(100 + percent) - 1e-6) + 1
    reach = F.col("n") - F.ceil(percent * F.col("n") / F.lit(100) - 1e-6) + 1
    near = ranked.filter((F.col("times") > 1) & (F.col("place") <= reach)).withColumn("first", F.col("place") <= front)
    near = stored(near.join(groups, "doc_id").select("term", "doc_id", "n", "place", "first", "group"), "rare-shingles")
    present = near.groupBy("term", "group").agg(F.count(F.lit(1)).alias("members"))
    several = present.groupBy("term").agg(F.max_by("group", F.struct("members", "group")).alias("largest"), F.count(F.lit(1)).alias("groups"))
    placed = near.join(several.filter("groups > 1").hint("rebalance"), "term").withColumn("inside", F.col("group") == F.col("largest"))
    small = placed.filter("first").withColumn("meets", F.col("inside")).alias("x")
    large = placed.withColumn("meets", F.explode(F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))).alias("y")
    shared = 1 + F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    fits = (
        (F.col("x.term") == F.col("y.term"))
        & (F.col("x.meets") == F.col("y.meets"))
        & (F.col("x.n") <= F.col("y.n"))
        & (F.col("x.group") != F.col("y.group"))
        & ((100 + percent) * shared >= percent * (F.col("x.n") + F.col("y.n")))
    )
    return small.join(large, fits).select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the stored ``pairs`` (a, b) whose full sets reach the similarity."""
    nodes = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "linked-ids")
    sets = _shingle_sets(nodes, docs, width)
    both = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("s").alias("sa")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("s").alias("sb")), "b")
        .withColumn("common", F.size(F.array_intersect("sa", "sb")))
    )
    return both.filter(100 * F.col("common") >= percent * (F.size("sa") + F.size("sb") - F.col("common"))).select("a", "b")


def _joined(groups: DataFrame, pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``groups`` (node, component) after those of the stored ``pairs`` that are confirmed have joined some of them."""
    if pairs.isEmpty():
        return groups
    links = stored(_confirmed(pairs, docs, width, percent), "further-links")
    if links.isEmpty():
        return groups
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))


def near_duplicates(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of distinct ``shingle_words``-word
    shingles have a Jaccard similarity of at least ``percent`` hundredths; a
    text with fewer words is one shingle.  ``component_id`` is the smallest id
    reachable over links, and the row that bears it is kept.  Texts without
    words are linked with nothing.  Rows with a null id take part through equal
    texts only; one that equals no identified row has a null component and is
    kept.  Rows that repeat an id are judged together with that id.
    """
    text_tasks(df.sparkSession)
    docs = df.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    rows = stored(_signatures(docs, shingle_words), "signatures")
    classes = stored(
        rows.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets")),
        "distinct-sets",
    )
    entries = classes.filter("node is not null").select("node", "n", F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(
        F.min(F.struct("node", "n")).alias("low"), F.max("node").alias("high")
    ).filter("low.node != high")
    # Sets whose sizes differ by more than the similarity allows can't be linked.
    members = stored(entries.join(shared.select("bucket", "low").hint("rebalance"), "bucket"), "bucket-members")
    alike = 100 * F.least("n", "low.n") >= percent * F.greatest("n", "low.n")
    first = stored(members.filter((F.col("node") != F.col("low.node")) & alike).select(F.col("low.node").alias("a"), F.col("node").alias("b")).distinct(), "candidate-links")
    links = stored(_confirmed(first, docs, shingle_words, percent), "confirmed-links")
    groups = connected_components(links)
    # A link between two members that are both unlike the first one shows in a bucket that still holds several
    # groups: there a centre drawn by hash is tried as well.
    placed = members.join(groups, "node", "left").select(
        "bucket", "node", "n", F.coalesce("component", "node").alias("group"), F.xxhash64("bucket", "node").alias("draw")
    )
    divided = (
        placed.groupBy("bucket")
        .agg(F.min("group").alias("g"), F.max("group").alias("h"), F.min(F.struct("draw", "node", "n", "group")).alias("centre"))
        .filter("g != h")
        .select("bucket", "centre")
    )
    divided = stored(divided, "divided-buckets")
    alike = 100 * F.least("n", "centre.n") >= percent * F.greatest("n", "centre.n")
    second = (
        placed.join(divided, "bucket")
        .filter((F.col("group") != F.col("centre.group")) & alike)
        .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
        .distinct()
        .join(first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    )
    groups = _joined(groups, stored(second, "further-candidates"), docs, shingle_words, percent)
    # Each member has now been compared with the first one and the centre.  Where the others are still of several
    # groups, links between them are found by rare shingles.
    others = (
        members.filter(F.col("node") != F.col("low.node"))
        .select("bucket", "node")
        .join(divided.select("bucket", F.col("centre.node").alias("centre")), "bucket")
        .filter("node != centre")
        .join(groups, "node", "left")
        .select("bucket", "node", F.coalesce("component", "node").alias("group"))
        .hint("rebalance")
    )
    crowded = others.groupBy("bucket").agg(F.min("group").alias("g"), F.max("group").alias("h")).filter("g != h").select("bucket")
    rest = others.join(crowded.hint("rebalance"), "bucket").select(F.col("node").alias("doc_id"), "group").distinct()
    rest = stored(rest, "undecided-members")
    if not rest.isEmpty():
        third = stored(_sharing_rare_shingles(rest, docs, shingle_words, percent), "rare-candidates")
        groups = _joined(groups, third, docs, shingle_words, percent)
    labels = classes.select("set_key", "node").join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("found"))
    out = rows.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
