"""URL filters whose lists change over time.

Dated list entries, which put a domain on a list or take it off, become
intervals during which it is listed.  Every capture of a page is judged by the
entries that were active when it was fetched, not by today's list.

Domains are matched once per host.  Captures then join their host's intervals,
so a host with very many captures is never grouped, and Spark can split it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: str = "url") -> Column:
    """Lower-case host of a URL column, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@\s]*@)?([^/?#:\s]+)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"\.+$", ""), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(domain, list_name, valid_from, valid_to)`` from dated entries ``(domain, list_name, dated, listed)``.

    An entry holds until the next one of its domain and list; ``valid_to`` is
    exclusive, and null while the domain is still listed.  Of entries with the
    same date, one that lists the domain wins.  Entries that repeat the state
    extend the interval.  Entries with a null in any column are left out.
    """
    states = (
        entries.dropna(subset=["domain", "list_name", "dated", "listed"])
        .withColumn("domain", F.regexp_replace(F.lower(F.trim("domain")), r"^\.+|\.+$", ""))
        .groupBy("domain", "list_name", "dated")
        .agg(F.max("listed").alias("listed"))
    )
    history = Window.partitionBy("domain", "list_name").orderBy("dated")
    changes = states.withColumn("was", F.lag("listed", 1, False).over(history)).filter("listed != was")
    return (
        changes.withColumn("valid_to", F.lead("dated").over(history))
        .filter("listed")
        .select("domain", "list_name", F.col("dated").alias("valid_from"), "valid_to")
    )


def filter_urls(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``host``, ``blocked``, and the entry that blocked: ``listed_domain``, ``list_name``, ``listed_since``.

    An entry covers its domain and all subdomains.  Of several active entries
    the longest domain counts, then the list that sorts first.  Captures
    without a host or a fetch time are not blocked.  Existing columns of these
    names are replaced.
    """
    named = captures.withColumn("host", url_host(url))
    hosts = named.select("host").filter("host is not null").distinct()
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    found = (
        hosts.withColumn("domain", F.explode(suffixes))
        .join(validity_intervals(entries), "domain")
        .withColumn("order", -F.length("domain"))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct("order", "list_name", "valid_from", "valid_to", "domain"))).alias("_entries"))
    )
    at = F.col(fetched_at)
    active = F.filter("_entries", lambda e: (e.valid_from <= at) & (e.valid_to.isNull() | (at < e.valid_to)))
    return (
        named.join(found.hint("rebalance"), "host", "left")
        .withColumn("_entry", F.get(active, F.lit(0)))
        .withColumns(
            {
                "blocked": F.col("_entry").isNotNull(),
                "listed_domain": F.col("_entry.domain"),
                "list_name": F.col("_entry.list_name"),
                "listed_since": F.col("_entry.valid_from"),
            }
        )
        .drop("_entries", "_entry")
    )
