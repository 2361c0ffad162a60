"""Live feed streaming jobs: final results against SQL, and stop/restart without loss or repeats."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridcast.sources import load
from gridcast.streaming import live as LV
from tests.oracle import assert_matches_sql

CASES = [
    (LV.live_recording, LV.LIVE_RECORDING_SQL),
    (LV.live_message_parse, LV.LIVE_MESSAGE_PARSE_SQL),
    (LV.live_leaderboard, LV.LIVE_LEADERBOARD_SQL),
    (LV.live_message_count, LV.LIVE_MESSAGE_COUNT_SQL),
    (LV.session_top10, LV.SESSION_TOP10_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_quarantine_holds_unreadable_payloads(spark, sf001, scratch):
    LV.live_message_parse(spark, sf001, scratch)
    bad = spark.read.parquet(os.path.join(scratch, "quarantine"))
    timing = load(spark, sf001, "live_messages").where("Topic = 'TimingData'")
    assert bad.count() > 0
    assert bad.count() + spark.read.parquet(os.path.join(scratch, "timing")).count() == timing.count()
    assert bad.join(timing, ["msg_id", "Payload"]).count() == bad.count()


def test_restart_neither_loses_nor_repeats(spark, sf001, scratch):
    msgs = load(spark, sf001, "live_messages")
    landing = os.path.join(scratch, "landing")
    parts = msgs.randomSplit([0.25, 0.25, 0.25, 0.25], seed=7)
    table, ck = os.path.join(scratch, "rec"), os.path.join(scratch, "ck")
    board_log, board_ck = os.path.join(scratch, "board"), os.path.join(scratch, "board_ck")
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(landing)
        stream = LV.landing_stream(spark, landing, max_files_per_trigger=1)
        LV.record(stream, table, ck).awaitTermination()
        LV.keep_leaderboard(LV.landing_stream(spark, landing), board_log, board_ck).awaitTermination()
    recorded = spark.read.parquet(table)
    assert recorded.count() == msgs.count()
    assert recorded.select("msg_id").distinct().count() == msgs.count()
    same = recorded.select(*msgs.columns).exceptAll(msgs).count() + msgs.exceptAll(recorded.select(*msgs.columns)).count()
    assert same == 0
    board = LV.read_leaderboard(spark, board_log)
    batch = LV.place_drivers(LV.latest_positions(msgs)).select(*board.columns)
    assert board.exceptAll(batch).count() == 0 and batch.exceptAll(board).count() == 0


def test_places_are_gapless(spark, sf001):
    board = LV.live_leaderboard(spark, sf001)
    bad = board.groupBy(*LV.SESSION).agg(F.count("*").alias("n"), F.max("Place").alias("m")).where("n <> m")
    assert board.count() > 0 and bad.count() == 0


def test_json_lines_recording_round_trip(spark, sf0001, scratch):
    msgs = load(spark, sf0001, "live_messages")
    LV.record(LV.message_stream(spark, sf0001), f"{scratch}/rec", f"{scratch}/ck", file_format="json").awaitTermination()
    back = LV.read_recording(spark, f"{scratch}/rec", "json")
    assert back.exceptAll(msgs).count() == 0 and msgs.exceptAll(back).count() == 0


def test_compacted_log_keeps_the_current_view(spark, sf001, scratch):
    LV.live_leaderboard(spark, sf001, scratch)
    compact = LV.compact_updates(spark, f"{scratch}/updates", f"{scratch}/compact")
    a = LV.read_leaderboard(spark, f"{scratch}/updates")
    b = LV.read_leaderboard(spark, compact)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_provisional_results_ignore_the_order_of_arrival(spark, sf001, scratch):
    made = LV.live_provisional_results(spark, sf001, f"{scratch}/a")
    board = LV.live_leaderboard(spark, sf001)
    assert made.count() == board.count() and made.where("GridPosition is null or DriverName is null or RaceName is null").count() == 0
    # The same messages in four parts of another order, each a micro-batch; a part comes twice.
    msgs = load(spark, sf001, "live_messages")
    for i in (2, 0, 3, 1):
        msgs.where(F.pmod(F.xxhash64("msg_id"), F.lit(4)) == i).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    LV.keep_leaderboard(LV.landing_stream(spark, f"{scratch}/landing", 1), f"{scratch}/board", f"{scratch}/ck").awaitTermination()
    kept = LV.merged_board(spark.read.schema(LV.BOARD_LOG).parquet(f"{scratch}/board"))
    again = LV.provisional_results(kept, *(load(spark, sf001, t) for t in ("drivers", "calendar", "race_results")))
    assert made.exceptAll(again).count() == again.exceptAll(made).count() == 0
    # The table holds no more than its two copies.
    assert spark.read.parquet(f"{scratch}/board").count() <= 2 * made.count()


def test_payloads_are_read_strictly(spark):
    # Made-up payloads, each with one fault or none.
    payloads = {
        "fine": '{"Utc": "2026-05-03T10:15:00.5Z", "Num": "7", "Code": "ABC", "Lap": 3, "Position": 2, "Gap": "+1.2"}',
        "bare time": '{"Utc": "10:15:00", "Code": "ABC", "Lap": 3}',
        "text after": '{"Code": "ABC", "Lap": 3} more', "second object": '{"Code": "ABC", "Lap": 3}, {}',
        "second list": '{"Code": "ABC", "Lap": 3}] [1', "number code": '{"Code": 5, "Lap": 3}',
        "closed early": '{"Code": "ABC", "Lap": 3}]',
        "large lap": '{"Code": "ABC", "Lap": 30000000000}', "text lap": '{"Code": "ABC", "Lap": "3"}',
        "half lap": '{"Code": "ABC", "Lap": 3.5}', "list": "[1]", "cut off": '{"Code": "AB', "empty": "",
    }
    rows = spark.createDataFrame(list(payloads.items()), "name string, Payload string").withColumns({
        "Topic": F.lit("TimingData"), "Series": F.lit(1), "Year": F.lit(2026), "Round": F.lit(1),
        "Session": F.lit("R"), "ReceivedAt": F.current_timestamp(), "msg_id": F.col("name")})
    parsed = LV.parse_timing(rows)
    typed = {r["msg_id"]: r for r in LV.typed_timing(parsed).collect()}
    assert set(typed) == {"fine", "bare time"}
    assert typed["bare time"]["EventTime"] is None and typed["fine"]["EventTime"].microsecond == 500_000
    assert (typed["fine"]["Lap"], typed["fine"]["Position"], typed["fine"]["DriverNumber"]) == (3, 2, "7")
    assert LV.quarantined(parsed).count() == len(payloads) - 2


def test_an_empty_feed_gives_empty_tables(spark, sf0001, scratch):
    load(spark, sf0001, "live_messages").limit(0).write.parquet(f"{scratch}/live_messages.parquet")
    assert LV.live_leaderboard(spark, scratch).count() == 0
    assert LV.live_message_count(spark, scratch).count() == 0
