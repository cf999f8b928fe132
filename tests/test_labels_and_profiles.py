"""Hit labels on hand-made rows, and column profiles against exact counts."""

import pytest
from pyspark.sql import functions as F

from hitlens.operators.labels import label_hits
from hitlens.operators.profile import profile_columns
from hitlens.plans.quality import daily_file_profile
from tests.rows import log_frame, utc

SESSION = {"randPAS_user_agent_id": "u", "randPAS_session_id": "s"}


def test_each_label_on_made_up_hits(spark):
    rows = [{"ua_is_bot": 1}, {"ua_is_bot": 0, "ua_header": "SomeSpider/1"}, {"ua_is_bot": -1}, {"ua_is_pc": True, "ua_is_tablet": True},
            {"url": ""}, {"url": "/a", "node_id": 1}, {"content_author_ids": []}]
    rows += [{**SESSION, "page_view_order_number": n, "ts": utc(2025, 3, 3, 1, i)} for i, n in enumerate([1, 2, 5, 1])]
    rows += [{**SESSION, "page_view_order_number": 1, "ts": utc(2025, 3, 3, 1, 3)},  # equal to the row before
             {**SESSION, "page_view_order_number": 40, "ua_is_bot": 1}, {**SESSION, "page_view_order_number": 2}]
    rows += [{"ip": "busy", "row_seq": 100 + i} for i in range(4)]
    got = {r.row_seq: r.labels for r in label_hits(log_frame(spark, rows), busy_threshold=3).collect()}
    assert got == {1: ["declared_bot"], 2: ["hidden_bot"], 4: ["device_conflict"], 5: ["missing_content_id"], 7: ["missing_content_id"],
                   10: ["counter_skip"], 11: ["counter_reset"], 12: ["resent"], 13: ["declared_bot"], 100: ["hidden_bot"],
                   **{100 + i: ["hidden_bot", "resent"] for i in (1, 2, 3)}}


def test_profile_of_every_column_type(spark):
    rows = [("f", 1, "", True, [], utc(2025, 3, 3), None), ("f", 1, " ", None, ["a", None], utc(2025, 3, 3), None),
            ("f", None, "x", False, ["a"], None, None), ("f", 2, None, False, None, utc(2025, 3, 4), None), ("g", 2, "", None, [], None, None)]
    df = spark.createDataFrame(rows, "file string, i tinyint, t string, b boolean, l array<string>, at timestamp, gone string")
    got = {(r.file, r.column_name): (r["rows"], r.nulls, r.empty_values, r.distinct_values) for r in profile_columns(df, "file").collect()}
    assert {c: v for (f, c), v in got.items() if f == "f"} == {
        "i": (4, 1, 0, 2), "t": (4, 1, 1, 3), "b": (4, 1, 0, 2), "l": (4, 1, 1, 3), "at": (4, 1, 0, 2), "gone": (4, 4, 0, 0)}
    assert got["g", "t"] == (1, 0, 1, 1) and got["g", "l"] == (1, 0, 1, 1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profiles_of_daily_files_are_close_to_exact(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {(r.source, r.src_file, r.column_name): r for r in daily_file_profile(spark, path).collect()}
    close = total = 0
    for source in ("hits", "hits_legacy"):
        table = spark.read.parquet(f"{path}/{source}.parquet")
        columns = [c for c in table.columns if c not in ("row_seq", "src_file")]
        exact = table.groupBy("src_file").agg(F.count("*").alias("rows"), *(F.count_distinct(c).alias(c) for c in columns),
                                              *(F.count(c).alias(f"n_{c}") for c in columns)).collect()
        for row in exact:
            for c in columns:
                r = got.pop((source, row.src_file, c))
                assert (r["rows"], r.nulls) == (row["rows"], row["rows"] - row[f"n_{c}"])
                assert abs(r.distinct_values - row[c]) <= max(2, 0.2 * row[c])
                close, total = close + (abs(r.distinct_values - row[c]) <= 0.05 * row[c]), total + 1
    assert not got and close >= 0.95 * total
