"""URL filtering against a list as it stood when each page was fetched.

Block lists change. A page fetched while its domain was listed is blocked even
if the domain was taken off later, and the other way round. Dated list entries
become validity intervals, and every capture is joined as of its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlens.session import materialize

#: Intervals are cut at multiples of so many days, and captures meet only those of their own period.
PERIOD_DAYS = 30


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without user, port or a final dot; ``""`` if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:@]+)", 1)
    return F.lower(F.rtrim(host, F.lit(".")))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain, valid_from, valid_to`` from dated entries ``domain, listed, since``.

    An entry holds until the domain's next one; ``listed`` false takes the domain
    off. Of entries with the same time, one that lists wins. ``valid_to`` is null
    while the last one holds. Entries without domain, time or ``listed`` are void.
    """
    domain = F.lower(F.trim(F.trim(F.col("domain")), F.lit(".")))
    dated = (entries.select(domain.alias("domain"), "since", "listed").filter("domain <> '' and since is not null")
             .groupBy("domain", "since").agg(F.max("listed").alias("listed")).filter("listed is not null"))
    following = F.lead("since").over(Window.partitionBy("domain").orderBy("since"))
    return dated.withColumn("valid_to", following).filter("listed").select(
        "domain", F.col("since").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture ``page_id, url, fetched_at`` by the entries active when it was fetched.

    Returns ``page_id, url, fetched_at, host, blocked, blocked_by, listed_since``,
    one row per input row. A listed domain covers its subdomains; of several that
    apply, ``blocked_by`` is the most specific. Captures without host or fetch time
    aren't blocked. An interval includes its start and excludes its end.
    """
    rows = captures.select("page_id", "url", "fetched_at", url_host(F.col("url")).alias("host"))
    period = lambda t: F.floor(F.unix_seconds(t) / (86_400 * PERIOD_DAYS))
    # The verdict depends on host and time alone.
    asked = rows.filter("host <> '' and fetched_at is not null").select("host", "fetched_at").distinct()
    first, last = rows.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    span = lambda t: F.lit(t).cast("timestamp")
    intervals = (validity_intervals(entries).filter(F.col("valid_from") <= span(last))
                 .filter(F.col("valid_to").isNull() | (F.col("valid_to") > span(first)))
                 .withColumn("period", F.explode(F.sequence(
                     period(F.greatest("valid_from", span(first))), period(F.least("valid_to", span(last)))))))
    # Written first: a list of a size to broadcast is broadcast, and with a longer one adaptive execution
    # can split the partition in which nearly all captures meet at a last label such as "com".
    intervals = materialize(intervals, "list-intervals")
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size("labels")),
                          lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    names = (asked.withColumn("labels", labels)
             .select("host", "fetched_at", period(F.col("fetched_at")).alias("period"), F.explode(domains).alias("domain")))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    blocked = (names.join(intervals, ["domain", "period"]).filter(active)
               .groupBy("host", "fetched_at").agg(F.max(F.struct(F.length("domain"), "domain", "valid_from")).alias("by")))
    return rows.join(blocked, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "host", F.col("by").isNotNull().alias("blocked"),
        F.col("by.domain").alias("blocked_by"), F.col("by.valid_from").alias("listed_since"))
