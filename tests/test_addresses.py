"""Address networks and learned bot scores on made-up logs."""

import random

from pyspark.sql import functions as F

from hitlens.operators import botscores
from hitlens.operators.networks import address_networks, connected_components
from tests.rows import log_frame, utc


def _smallest_reachable(edges):
    neighbours: dict = {}
    for a, b in edges:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(neighbours):
        todo = [] if start in found else [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo.extend(neighbours[node])
    return found


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(2000, 2001 + i) for i in range(200)]
    edges = chain + star + [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    rng.shuffle(edges)
    got = dict(map(tuple, connected_components(spark.createDataFrame([*edges, (7, None)], "a long, b long")).collect()))
    assert got == _smallest_reachable([(a, b) for a, b in edges if a != b])
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_networks_follow_chains_but_not_shared_addresses(spark):
    seen = {("d", "u1"): 2, ("c", "u1"): 3, ("c", "u2"): 2, ("b", "u2"): 2,  # a chain from d to b
            ("a", "u1"): 1,  # once only: no link
            ("e", None): 200, **{("nat", f"u{i}"): 5 for i in range(4)}}
    rows = [{"ip": ip, "randPAS_user_agent_id": u} for (ip, u), n in seen.items() for _ in range(n)] + [{"ip": None}]
    got = {r.ip: tuple(r)[1:] for r in address_networks(log_frame(spark, rows), most_browsers=3).collect()}
    assert got == {**{ip: ("b", 3, n, 9, False) for ip, n in (("b", 2), ("c", 5), ("d", 2))},
                   "a": ("a", 1, 1, 1, False), "e": ("e", 1, 200, 200, True), "nat": ("nat", 1, 20, 20, False)}


def _crawlers_and_people(spark, crawlers=5, people=30):
    rng = random.Random(1)
    rows = []
    for i in range(crawlers + people):
        crawler = i < crawlers
        for j in range(60 if crawler else rng.randrange(1, 12)):
            rows.append({"ip": f"10.0.0.{i}", "ts": utc(2025, 3, 3, j % 24 if crawler else 18), "url": f"/{j}" if crawler else "/",
                         "event": "page_view" if crawler or j % 3 == 0 else "scroll", "ua_is_bot": int(crawler and i > 0),
                         "randPAS_user_agent_id": f"u{i}", "randPAS_session_id": f"s{i}", "ua_is_pc": not crawler})
    return log_frame(spark, rows)


def test_a_bot_that_declares_nothing_scores_like_those_that_do(spark):
    log = _crawlers_and_people(spark)
    rows = botscores.learned_bot_scores(log).orderBy(F.desc("score")).collect()
    assert {r.ip for r in rows[:5]} == {f"10.0.0.{i}" for i in range(5)} and sum(r.declared for r in rows) == 4
    again = botscores.learned_bot_scores(log.repartition(7, "url")).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_scores_need_two_addresses_of_each_kind(spark):
    scores = botscores.learned_bot_scores(_crawlers_and_people(spark, crawlers=2))
    assert scores.count() == 32 and scores.filter("score is not null").isEmpty()
    assert tuple(botscores.score_quality(scores).first()) == (0, 0, None)
    assert botscores.learned_bot_scores(log_frame(spark, [])).isEmpty()


def test_score_quality_counts_pairs_and_ties(spark):
    rng = random.Random(2)
    rows = [(rng.random() < 0.4, rng.randrange(6) / 5) for _ in range(40)]
    bots, rest = [s for d, s in rows if d], [s for d, s in rows if not d]
    wins = sum((b > r) + (b == r) / 2 for b in bots for r in rest)
    got = botscores.score_quality(spark.createDataFrame([*rows, (True, None)], "declared boolean, score double")).first()
    assert (got.declared, got.others) == (len(bots), len(rest)) and abs(got.probability - wins / len(bots) / len(rest)) < 1e-12
