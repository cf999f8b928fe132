"""Networks of addresses that share browsers, and connected components of any graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.operators.bots import DEFAULT_BUSY_THRESHOLD
from hitlens.operators.common import require_columns
from hitlens.session import materialize


def _to_smallest(neighbours: DataFrame, stars: DataFrame) -> DataFrame:
    """``neighbours`` (a, b) with the smallest node ``m`` of each ``a``'s star in ``stars``, ``a`` included.

    The smallest nodes are written first. Both sides of the join are then plain tables, so
    adaptive execution can split the partition of a node with very many neighbours.
    """
    smallest = stars.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return neighbours.join(materialize(smallest, "smallest-neighbours"), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (a, b): ``node, component``.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014), which
    need few rounds even for long chains. Each step is written to the checkpoint folder.
    Nodes without an edge to another node, and edges with a null end, aren't returned.
    """
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialize(links.distinct(), "links")
    before = None
    while True:
        summary = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == before or summary[0] == 0:
            break
        before = summary
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: the larger neighbours of a node move to its smallest neighbour.
        large = materialize(_to_smallest(both.filter("b > a"), both).select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "large-star")
        # Small star: a node and its smaller neighbours move to the smallest of them.
        small = _to_smallest(large, large)
        links = materialize(small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                            .filter("a <> b").distinct(), "links")
    # Now every node links straight to the smallest one.
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))


def address_networks(log: DataFrame, most_browsers: int = 20, least_hits: int = 2,
                     busy_threshold: int = DEFAULT_BUSY_THRESHOLD, browser: str = "randPAS_user_agent_id") -> DataFrame:
    """Join addresses that share browsers: ``ip, network, network_addresses, requests, network_requests, is_busy``.

    An address is linked to a browser with which it has at least ``least_hits`` rows.
    Chains of links, however long, form one network, named by its smallest address. An
    address seen with more than ``most_browsers`` browsers, like a carrier's, links
    nothing and is a network of its own. A network is busy above ``busy_threshold`` rows.
    """
    require_columns(log, ["ip", browser])
    pairs = materialize(log.filter("ip is not null").groupBy("ip", F.col(browser).alias("browser")).agg(
        F.count(F.lit(1)).alias("hits")), "address-browsers")
    addresses = materialize(pairs.groupBy("ip").agg(F.sum("hits").alias("requests"), F.count("browser").alias("browsers")), "addresses")
    own = addresses.filter(F.col("browsers") <= most_browsers).select("ip")
    linked = materialize(pairs.filter(F.col("browser").isNotNull() & (F.col("hits") >= least_hits)).join(own, "ip")
                         .select("ip", "browser"), "linked-browsers")
    # All addresses of a browser meet at its smallest one, so browsers need no node of their own.
    smallest = materialize(linked.groupBy("browser").agg(F.min("ip").alias("b")), "browser-addresses")
    found = connected_components(linked.join(smallest, "browser").select(F.col("ip").alias("a"), "b"))
    placed = materialize(addresses.join(found.withColumnRenamed("node", "ip"), "ip", "left").select(
        "ip", F.coalesce("component", "ip").alias("network"), "requests"), "placed-addresses")
    networks = materialize(placed.groupBy("network").agg(
        F.count(F.lit(1)).alias("network_addresses"), F.sum("requests").alias("network_requests")), "networks")
    return placed.join(networks, "network").select(
        "ip", "network", "network_addresses", "requests", "network_requests",
        (F.col("network_requests") > busy_threshold).alias("is_busy"))
