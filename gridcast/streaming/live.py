"""Live timing feed: durable recording, parsing, leaderboard and message counts.

The feed is read with Structured Streaming from a folder of parquet files
(a landing folder in production). Every job checkpoints its progress, so it
can be stopped at any point and started again without losing or repeating a
message:

* recording and parsing use the parquet file sink, which commits each
  micro-batch exactly once;
* the leaderboard and the message counts keep one state row per key. Each
  micro-batch merges its changed rows into the table written by the one
  before and writes the result to the other of two slots, so the table's size
  follows the number of keys and readers always find a whole copy. The
  aggregates only move one way (the latest and the first message by event time, a
  count), so merging a row again changes nothing: a replayed micro-batch is
  harmless, and both slots can be read together.

No watermark is needed: the state is one row per driver and session (or per
session and topic), and late messages are placed by their own event time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions import is_sprint_name, json_value, points_for_place
from gridcast.schemas import LIVE_MESSAGES
from gridcast.sources import load, load_optional, read_back, run_dir, write_table
from gridcast.sources.tables import table_path

SESSION = ["Series", "Year", "Round", "Session"]
# Timestamps in JSON recordings keep their microseconds and UTC offset.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Declared types of the fields of a timing message payload.
TIMING_PAYLOAD = {"Utc": "string", "Num": "string", "Code": "string", "Lap": "int", "Position": "int", "Gap": "string"}
UTC_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|\+00:00)$"

# Current tables: one row per driver and session, or per topic and session.
BOARD_LOG = (
    "Series bigint, Year int, Round int, Session string, Code string, "
    "latest struct<EventTime: timestamp, msg_id: bigint, Lap: int, Position: int>, "
    "first struct<Lap: int, earlier: bigint, older: bigint, Position: int>")
COUNT_LOG = "Series bigint, Year int, Round int, Session string, Topic string, Messages bigint"


# ---------------------------------------------------------------------------
# Sources
# ---------------------------------------------------------------------------


def message_stream(spark: SparkSession, root: str, name: str = "live_messages",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the messages of table ``name`` under ``root`` with the declared schema.

    A table stored as one parquet file is streamed from its folder with a
    file-name filter; a folder of parquet parts is streamed directly.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(LIVE_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(LIVE_MESSAGES).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream messages from a landing folder of parquet files."""
    reader = spark.readStream.schema(LIVE_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# ---------------------------------------------------------------------------
# Transformations (streaming or batch)
# ---------------------------------------------------------------------------


def parse_timing(messages: DataFrame) -> DataFrame:
    """Timing messages with their payload parsed; ``__readable`` marks usable payloads.

    A usable payload is one JSON object, with nothing after it, that holds a
    text ``Code`` and a whole number ``Lap`` within the range of an int.
    """
    timing = messages.where(F.col("Topic") == "TimingData")
    timing = timing.withColumn("__body", json_value("Payload"))
    body = F.col("__body")

    def is_a(name: str, kind: str):
        return F.schema_of_variant(F.try_variant_get(body, f"$.{name}", "variant")) == kind

    fields = F.struct(*[F.try_variant_get(body, f"$.{n}", t).alias(n) for n, t in TIMING_PAYLOAD.items()])
    return timing.withColumn("__p", fields).withColumn("__readable", F.coalesce(
        is_a("Code", "STRING") & is_a("Lap", "BIGINT") & F.col("__p.Lap").isNotNull(), F.lit(False))).drop("__body")


def typed_timing(parsed: DataFrame) -> DataFrame:
    """Readable timing messages as typed rows."""
    return parsed.where("__readable").select(
        "msg_id", "Series", "Year", "Round", "Session", "ReceivedAt",
        F.when(F.col("__p.Utc").rlike(UTC_TIME), F.col("__p.Utc").try_cast("timestamp")).alias("EventTime"),
        F.col("__p.Num").alias("DriverNumber"),
        F.col("__p.Code").alias("DriverCode"),
        F.col("__p.Lap").alias("Lap"),
        F.col("__p.Position").alias("Position"),
        F.col("__p.Gap").alias("Gap"),
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Timing messages whose payload cannot be read, unchanged."""
    return parsed.where(~F.col("__readable")).select("msg_id", "Payload")


def latest_positions(messages: DataFrame) -> DataFrame:
    """Per session and driver, the newest usable timing message and the one of the lowest lap.

    Of equal laps or event times, the later message counts, then the larger msg_id.
    """
    rows = typed_timing(parse_timing(messages)).where(
        F.col("Position").isNotNull() & F.col("EventTime").isNotNull())
    first = F.struct("Lap", (-F.unix_micros("EventTime")).alias("earlier"), (-F.col("msg_id")).alias("older"), "Position")
    return rows.groupBy(*SESSION, F.col("DriverCode").alias("Code")).agg(
        F.max(F.struct("EventTime", "msg_id", "Lap", "Position")).alias("latest"), F.min(first).alias("first"))


def place_drivers(latest: DataFrame) -> DataFrame:
    """Order each session's drivers: most laps first, then running position, then code."""
    order = Window.partitionBy(*SESSION).orderBy(F.col("LastLap").desc(), "Position", "Code")
    flat = latest.select(*SESSION, "Code", F.col("latest.Lap").alias("LastLap"),
                         F.col("latest.Position").alias("Position"), F.col("latest.EventTime").alias("EventTime"))
    return flat.withColumn("Place", F.row_number().over(order))


def message_counts(messages: DataFrame) -> DataFrame:
    """Messages per session and topic, re-sent copies and unreadable payloads included."""
    return messages.groupBy(*SESSION, "Topic").agg(F.count(F.lit(1)).alias("Messages"))


# ---------------------------------------------------------------------------
# Streaming jobs
# ---------------------------------------------------------------------------


def _triggered(writer, available_now: bool):
    """Run to the end of the available input and stop, or keep polling every ten seconds."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def record(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True,
           file_format: str = "parquet"):
    """Append every message, unchanged, to the recording table (exactly once per message).

    ``file_format`` is ``"parquet"`` or ``"json"`` (one JSON object per line,
    readable back with :func:`read_recording`).
    """
    writer = messages.writeStream.format(file_format).option("checkpointLocation", checkpoint) \
        .option("timestampFormat", JSON_TIMESTAMP).partitionBy("Year").outputMode("append")
    return _triggered(writer, available_now).start(table)


def read_recording(spark: SparkSession, table: str, file_format: str = "parquet") -> DataFrame:
    """A recording table read back with the declared message schema."""
    reader = spark.read.schema(LIVE_MESSAGES).option("timestampFormat", JSON_TIMESTAMP)
    df = reader.json(table) if file_format == "json" else reader.parquet(table)
    return df.select(*LIVE_MESSAGES.fieldNames())


def parse_to_tables(messages: DataFrame, parsed_table: str, quarantine_table: str, checkpoint: str,
                    available_now: bool = True):
    """Write readable timing rows and unreadable payloads to two tables, exactly once each."""
    parsed = parse_timing(messages)
    queries = []
    for df, table, name in [(typed_timing(parsed), parsed_table, "parsed"),
                            (quarantined(parsed), quarantine_table, "quarantine")]:
        w = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
        queries.append(_triggered(w, available_now).start(table))
    return queries


def merged_board(rows: DataFrame) -> DataFrame:
    """One row per session and driver from rows of several micro-batches."""
    return rows.groupBy(*SESSION, "Code").agg(F.max("latest").alias("latest"), F.min("first").alias("first"))


def merged_counts(rows: DataFrame) -> DataFrame:
    """One row per session and topic from rows of several micro-batches."""
    return rows.groupBy(*SESSION, "Topic").agg(F.max("Messages").alias("Messages"))


def _keep(changes: DataFrame, table: str, schema: str, merge: Callable[[DataFrame], DataFrame], checkpoint: str,
          available_now: bool):
    spark, columns = changes.sparkSession, T.StructType.fromDDL(schema)
    # An empty part makes the table readable before the first message arrives.
    spark.createDataFrame([], columns).write.mode("append").parquet(f"{table}/slot=0")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = load_optional(batch.sparkSession, f"{table}/slot={(batch_id + 1) % 2}", columns)
        merge(before.unionByName(batch.select(*columns.names))).write.mode("overwrite").parquet(f"{table}/slot={batch_id % 2}")

    w = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _triggered(w, available_now).start()


def keep_leaderboard(messages: DataFrame, log: str, checkpoint: str, available_now: bool = True):
    """Keep the newest and the first timing message per session and driver in the table ``log``."""
    return _keep(latest_positions(messages), log, BOARD_LOG, merged_board, checkpoint, available_now)


def keep_counts(messages: DataFrame, log: str, checkpoint: str, available_now: bool = True):
    """Keep running message counts per session and topic in the table ``log``."""
    return _keep(message_counts(messages), log, COUNT_LOG, merged_counts, checkpoint, available_now)


def _current(spark: SparkSession, log: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return merge(spark.read.schema(schema).parquet(log))


def read_leaderboard(spark: SparkSession, log: str) -> DataFrame:
    """The current leaderboard of a table kept by :func:`keep_leaderboard`."""
    return place_drivers(_current(spark, log, BOARD_LOG, merged_board)).select(
        *SESSION, "Code", "LastLap", "Position", "EventTime", "Place")


def read_counts(spark: SparkSession, log: str) -> DataFrame:
    """The current message counts of a table kept by :func:`keep_counts`."""
    return _current(spark, log, COUNT_LOG, merged_counts)


def compact_updates(spark: SparkSession, log: str, out: str, kind: str = "leaderboard") -> str:
    """Write one row per key of a kept table to ``out``, as a copy for other readers."""
    schema, merge = (BOARD_LOG, merged_board) if kind == "leaderboard" else (COUNT_LOG, merged_counts)
    return write_table(_current(spark, log, schema, merge), out)


def provisional_results(board: DataFrame, drivers: DataFrame, calendar: DataFrame, results: DataFrame) -> DataFrame:
    """Race and sprint results as the feed has them, from a table kept by :func:`keep_leaderboard`.

    ``Stored`` tells whether the results store has the session already.
    """
    placed = place_drivers(board).select(*SESSION, "Code", "LastLap", "Place").join(
        board.select(*SESSION, "Code", F.col("first.Position").cast("double").alias("GridPosition")), [*SESSION, "Code"])
    roster = drivers.dropDuplicates(["Series", "code"]).select("Series", F.col("code").alias("Code"), F.col("number").cast(
        "string").alias("DriverNumber"), F.col("name").alias("DriverName"), F.col("team").alias("Team"))
    races = calendar.dropDuplicates(["Series", "Year", "round"]).select("Series", "Year", F.col("round").alias("Round"), "name")
    stored = results.select("Series", "Year", "Round", F.when(is_sprint_name("RaceName"), "S").otherwise("R").alias(
        "Session")).distinct().withColumn("Stored", F.lit(True))
    joined = placed.join(roster, ["Series", "Code"], "left").join(races, ["Series", "Year", "Round"], "left").join(
        stored, SESSION, "left")
    return joined.select(
        *SESSION, F.when(F.col("Session") == "S", F.concat("name", F.lit(" - Sprint"))).otherwise(F.col("name")).alias("RaceName"),
        F.col("Code").alias("DriverCode"), "DriverNumber", "DriverName", "Team", "GridPosition", F.col("Place").alias("Position"),
        F.col("LastLap").alias("LapsCompleted"), points_for_place("Place").alias("Points"),
        F.coalesce("Stored", F.lit(False)).alias("Stored"))


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


# Jobs over a folder of stored tables: the feed table is consumed as a stream
# to its end and the final result is returned.


def live_recording(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The durable recording of the whole feed."""
    base = out or run_dir(spark, "live_recording")
    _await(record(message_stream(spark, root), f"{base}/table", f"{base}/_checkpoint"))
    return read_recording(spark, f"{base}/table")


def live_message_parse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed timing rows of the whole feed; unreadable payloads go to the quarantine table."""
    base = out or run_dir(spark, "live_message_parse")
    _await(parse_to_tables(message_stream(spark, root), f"{base}/timing", f"{base}/quarantine",
                           f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/timing").select(
        "msg_id", "Series", "Year", "Round", "Session", "ReceivedAt", "EventTime", "DriverNumber", "DriverCode",
        "Lap", "Position", "Gap")


def live_leaderboard(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Leaderboard of every session after the whole feed has been consumed."""
    base = out or run_dir(spark, "live_leaderboard")
    _await(keep_leaderboard(message_stream(spark, root), f"{base}/updates", f"{base}/_checkpoint"))
    return read_leaderboard(spark, f"{base}/updates")


def live_provisional_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Provisional results of every live session; those that the store lacks are written as rows for it."""
    base = out or run_dir(spark, "live_results")
    _await(keep_leaderboard(message_stream(spark, root), f"{base}/board", f"{base}/_checkpoint"))
    made = read_back(spark, provisional_results(
        _current(spark, f"{base}/board", BOARD_LOG, merged_board), load(spark, root, "drivers"), load(spark, root, "calendar"),
        load(spark, root, "race_results")), f"{base}/provisional")
    new = made.where("not Stored").select("Series", "Year", "RaceName", "Round", "DriverNumber", "DriverCode", "DriverName", "Team",
                                          "GridPosition", F.col("Position").cast("string").alias("Position"), "Points",
                                          F.lit("Provisional").alias("Status"))
    write_table(new, f"{base}/new_results")
    return made


def live_message_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Message counts per session and topic after the whole feed has been consumed."""
    base = out or run_dir(spark, "live_message_count")
    _await(keep_counts(message_stream(spark, root), f"{base}/updates", f"{base}/_checkpoint"))
    return read_counts(spark, f"{base}/updates")


def session_top10(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Top ten of every live-recorded session."""
    board = live_leaderboard(spark, root, out)
    return board.where(F.col("Place") <= 10).select(*SESSION, "Place", "Code", "LastLap", "Position")


# SQL statements (DuckDB dialect)

_TIMING_CTE = """t AS (SELECT * FROM live_messages WHERE Topic = 'TimingData'),
p AS (SELECT *, CASE WHEN json_valid(Payload) THEN
                   CASE WHEN json_type(Payload) = 'OBJECT' THEN Payload END END AS j FROM t),
r AS (SELECT msg_id, Series, Year, Round, Session, ReceivedAt, Payload,
             try_cast(j->>'$.Utc' AS TIMESTAMPTZ) AS EventTime, j->>'$.Num' AS DriverNumber,
             j->>'$.Code' AS DriverCode, try_cast(j->>'$.Lap' AS INTEGER) AS Lap,
             try_cast(j->>'$.Position' AS INTEGER) AS Position, j->>'$.Gap' AS Gap,
             j IS NOT NULL AND j->>'$.Code' IS NOT NULL AND j->>'$.Lap' IS NOT NULL AS readable
      FROM p)"""

LIVE_MESSAGE_PARSE_SQL = "WITH " + _TIMING_CTE + """
SELECT msg_id, Series, Year, Round, Session, ReceivedAt, EventTime, DriverNumber, DriverCode, Lap, Position, Gap
FROM r WHERE readable"""

_BOARD_CTE = _TIMING_CTE + """,
u AS (SELECT * FROM r WHERE readable AND Position IS NOT NULL AND EventTime IS NOT NULL),
l AS (SELECT Series, Year, Round, Session, DriverCode AS Code,
             arg_max(Lap, (EventTime, msg_id)) AS LastLap, arg_max(Position, (EventTime, msg_id)) AS Position,
             max(EventTime) AS EventTime
      FROM u GROUP BY ALL),
board AS (SELECT *, row_number() OVER (PARTITION BY Series, Year, Round, Session
                                       ORDER BY LastLap DESC, Position, Code) AS Place FROM l)"""

LIVE_LEADERBOARD_SQL = "WITH " + _BOARD_CTE + """
SELECT Series, Year, Round, Session, Code, LastLap, Position, EventTime, Place FROM board"""

SESSION_TOP10_SQL = "WITH " + _BOARD_CTE + """
SELECT Series, Year, Round, Session, Place, Code, LastLap, Position FROM board WHERE Place <= 10"""

LIVE_MESSAGE_COUNT_SQL = """SELECT Series, Year, Round, Session, Topic, count(*) AS Messages
FROM live_messages GROUP BY ALL"""

LIVE_RECORDING_SQL = "SELECT * FROM live_messages"
