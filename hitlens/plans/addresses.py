"""Jobs that judge addresses by all they did in the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.functions.flags import BOT_VALUE
from hitlens.operators import botscores, networks
from hitlens.operators.prepare import DEVICE_FLAGS
from hitlens.plans.exports import write_reports
from hitlens.plans.tables import whole_log
from hitlens.session import materialize

TRAIT_COLUMNS = ["ip", "ts", "event", "ua_is_bot", "ua_header", "randPAS_user_agent_id", "randPAS_session_id",
                 "page_view_order_number", "url", *DEVICE_FLAGS]


def address_networks(spark: SparkSession, folder: str, most_browsers: int = 20) -> DataFrame:
    """Addresses joined into networks by the browsers they share, so that a bot that changes its address counts as one client."""
    return networks.address_networks(whole_log(spark, folder, ["ip", "randPAS_user_agent_id"]), most_browsers=int(most_browsers))


def learned_bot_scores(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """How much every address behaves like declared bots.

    The CSV report ``bot_score_quality`` says how well declared bots are told from other
    addresses; it goes to ``out_dir``, by default a new folder below the checkpoint root.
    """
    scores = materialize(botscores.learned_bot_scores(whole_log(spark, folder, TRAIT_COLUMNS).drop(BOT_VALUE)), "bot-scores")
    write_reports(spark, {"bot_score_quality": botscores.score_quality(scores)}, out_dir, "bot-scores-csv")
    return scores
