"""Bot scores for addresses, learned from how declared bots behave.

The traffic of an address is described by a few traits, each cut into a small number
of levels. How often declared bots and other addresses show each level is counted over
the whole log, and an address is scored by the log-odds of its levels. The counts are
whole numbers, so the result doesn't depend on partitioning, and an address's own
share is taken out of them before it is scored: no address teaches its own score.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.flags import declared_positive
from hitlens.functions.text import mentions_any
from hitlens.functions.timeparts import utc_date, utc_hour
from hitlens.operators.common import count_true, require_columns
from hitlens.operators.segments import single_device
from hitlens.operators.spikes import PAGE_VIEW
from hitlens.session import materialize

SCORE_DIGITS = 4
#: Highest level of any trait; levels start at 0.
TOP_LEVEL = 20


def _amount(n: Column) -> Column:
    """Level of a count: doubling it moves one level up."""
    return F.least(F.floor(F.log2(F.coalesce(n, F.lit(0)) + 1.0)), F.lit(TOP_LEVEL)).cast("int")


def _share(n: Column, of: Column) -> Column:
    """Level of a share: 0 for none, 1 to 10 for its tenth, 11 for all."""
    return F.when(n == 0, 0).otherwise(F.least(F.floor(10 * n / of) + 1, F.lit(11))).cast("int")


def address_traits(log: DataFrame) -> DataFrame:
    """``ip, requests, declared`` and the array ``levels`` of every address.

    An address is declared when at least two of its rows, and more than half of those with
    a bot value, declare a bot. Neither that value nor the address itself is a trait.
    """
    require_columns(log, ["ip", "ts", "event", "ua_is_bot", "ua_header", "randPAS_user_agent_id", "randPAS_session_id",
                          "page_view_order_number", "url"])
    rows, distinct = F.col("requests"), lambda c: F.approx_count_distinct(c)
    counts = log.filter("ip is not null").groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"), count_true(declared_positive("ua_is_bot")).alias("bots"),
        F.count("ua_is_bot").alias("judged"), distinct("randPAS_user_agent_id").alias("browsers"),
        distinct("randPAS_session_id").alias("sessions"), distinct("url").alias("urls"),
        distinct(utc_date("ts")).alias("days"), distinct(utc_hour("ts")).alias("hours"),
        F.max("page_view_order_number").alias("counter"), count_true(F.col("event") == PAGE_VIEW).alias("views"),
        count_true(utc_hour("ts") < 8).alias("at_night"), count_true(mentions_any("ua_header")).alias("bot_agents"),
        count_true(F.col("randPAS_session_id").isNull()).alias("no_session"), count_true(single_device().isNull()).alias("no_device"))
    levels = [_amount(rows), _amount(rows / F.greatest("browsers", F.lit(1))), _amount(rows / F.greatest("sessions", F.lit(1))),
              _amount(rows / F.greatest("days", F.lit(1))), _amount(F.greatest("counter", F.lit(0))), _share(F.col("urls"), rows),
              F.col("hours").cast("int"), *(_share(F.col(c), rows) for c in ("views", "at_night", "bot_agents", "no_session", "no_device"))]
    declared = (F.col("bots") >= 2) & (2 * F.col("bots") > F.col("judged"))
    return counts.select("ip", "requests", declared.alias("declared"), F.array(*levels).alias("levels"))


def learned_bot_scores(log: DataFrame) -> DataFrame:
    """``ip, requests, declared, score`` of every address; a higher score, from 0 to 1, is more like declared bots.

    Every score is null where there are fewer than two declared or two other addresses.
    """
    traits = materialize(address_traits(log), "address-traits")
    sizes = traits.agg(count_true(F.col("declared")).alias("bots"), count_true(~F.col("declared")).alias("others")).first()
    if min(sizes) < 2:
        return traits.select("ip", "requests", "declared", F.lit(None).cast("double").alias("score"))
    # At most 25 levels for each of the traits, whatever the number of addresses.
    seen = traits.select("declared", F.posexplode("levels").alias("trait", "level")).groupBy("trait", "level").agg(
        count_true(F.col("declared")).alias("bots"), count_true(~F.col("declared")).alias("others")).collect()
    n_traits = 1 + max(r.trait for r in seen)
    table = F.create_map(*(x for r in seen for x in (F.lit(r.trait * 100 + r.level), F.array(F.lit(r.bots), F.lit(r.others)))))
    own_bot, own_other = F.col("declared").cast("int"), (~F.col("declared")).cast("int")

    def odds(trait: int) -> Column:
        found = table[F.get("levels", F.lit(trait)) + trait * 100]
        bots = (found[0] - own_bot + 0.5) / (sizes.bots - own_bot + 1.0)
        return F.log(bots / ((found[1] - own_other + 0.5) / (sizes.others - own_other + 1.0)))

    # Traits depend on each other, so their mean says more than their sum, which is near 0 or 1 almost always.
    mean = reduce(add, map(odds, range(n_traits))) / n_traits
    return traits.select("ip", "requests", "declared", F.round(1 / (1 + F.exp(-mean)), SCORE_DIGITS).alias("score"))


def score_quality(scores: DataFrame) -> DataFrame:
    """One row ``declared, others, probability``: how often a declared bot scores above another address, ties counting half.

    Every address was scored by counts without it, so this is a held-out figure. Null
    without scores. There is one row for each score that occurs, at most 10,001.
    """
    per_score = scores.filter("score is not null").groupBy("score").agg(
        count_true(F.col("declared")).alias("bots"), count_true(~F.col("declared")).alias("rest"))
    below = F.coalesce(F.sum("rest").over(Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wins = F.sum(F.col("bots") * (F.col("below") + F.col("rest") / 2))
    declared, others = F.coalesce(F.sum("bots"), F.lit(0)), F.coalesce(F.sum("rest"), F.lit(0))
    return per_score.withColumn("below", below).agg(
        declared.alias("declared"), others.alias("others"),
        F.try_divide(wins, (F.sum("bots") * F.sum("rest")).cast("double")).alias("probability"))
