"""Declared table schemas, feature lists and domain constants.

Every table is read with one of these schemas, never with inference, so a
file whose columns drift fails at the scan instead of deep inside a job.
All tables carry ``Series``: one row set per independent championship, and
every key of the library is scoped by it.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _B, _TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RESULTS = _schema(
    ("Series", _L), ("Year", _I), ("RaceName", _S), ("Round", _I),
    ("DriverNumber", _S), ("DriverCode", _S), ("DriverName", _S), ("Team", _S),
    ("GridPosition", _D), ("Position", _S), ("Points", _D), ("Status", _S),
    ("Time", _S), ("FetchedAt", _TS),
)

QUALI = _schema(
    ("Series", _L), ("Year", _I), ("RaceName", _S), ("Round", _I),
    ("DriverNumber", _S), ("DriverCode", _S), ("QualifyingPosition", _D),
    ("Q1", _S), ("Q2", _S), ("Q3", _S), ("FetchedAt", _TS),
)

LAPS = _schema(
    ("Series", _L), ("Year", _I), ("Round", _I), ("Session", _S), ("RaceName", _S),
    ("Driver", _S), ("DriverNumber", _S), ("Team", _S), ("LapNumber", _I),
    ("LapTime", _D), ("Time", _D), ("Position", _D), ("Compound", _S),
    ("TyreLife", _D), ("PitInTime", _D), ("TrackStatus", _S), ("Deleted", _B),
)

DRIVERS = _schema(
    ("Series", _L), ("number", _L), ("code", _S), ("name", _S), ("team", _S),
    ("championships", _L), ("rookie_year", _D),
)

TEAMS = _schema(
    ("Series", _L), ("Team", _S), ("ChampionshipsWon", _L), ("YearsInSeries", _L),
    ("TeamTier", _S), ("Notes", _S),
)

CALENDAR = _schema(
    ("Series", _L), ("Year", _I), ("round", _I), ("name", _S), ("location", _S),
    ("date", _S), ("format", _S),
)

TESTING_LAPS = _schema(
    ("Series", _L), ("Year", _I), ("Day", _I), ("Driver", _S), ("Team", _S),
    ("LapNumber", _I), ("LapTime", _D), ("Compound", _S),
)

LIVE_MESSAGES = _schema(
    ("msg_id", _L), ("Series", _L), ("Year", _I), ("Round", _I), ("Session", _S),
    ("ReceivedAt", _TS), ("Topic", _S), ("Payload", _S),
)

SCENARIO_REQUESTS = _schema(
    ("request_id", _L), ("Series", _L), ("SubmittedAt", _TS), ("Body", _S),
)

TABLES: dict[str, T.StructType] = {
    "race_results": RESULTS,
    "round_feed": RESULTS,
    "quali_results": QUALI,
    "laps": LAPS,
    "drivers": DRIVERS,
    "teams": TEAMS,
    "calendar": CALENDAR,
    "testing_laps": TESTING_LAPS,
    "live_messages": LIVE_MESSAGES,
    "scenario_requests": SCENARIO_REQUESTS,
}

# Key of one stored classification row: a car in one session.
RESULT_KEY = ["Series", "Year", "Round", "RaceName", "DriverCode"]

# Championship points for finishing places 1 to 10; every other place scores 0.
POINTS_BY_PLACE = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]

# Training weight per season: recent seasons count more.
YEAR_WEIGHTS = {2025: 2.5, 2024: 1.5, 2023: 0.5}
RACE_DEFAULT_WEIGHT = 0.5
SPRINT_DEFAULT_WEIGHT = 1.0

# Classified finishes used for training are places 1..20.
MAX_POSITION = 20
# Predictions are clipped to the grid size of a full field.
CLIP_LOW, CLIP_HIGH = 1.0, 22.0

CURRENT_SEASON = 2026

# The race model's 30 inputs, in model order.
RACE_FEATURES = [
    "GridPosition", "QualifyingPosition",
    "Position_Rolling_3", "Position_Rolling_5", "Position_Rolling_10",
    "GridPosition_Rolling_3", "GridPosition_Rolling_5",
    "Points_Rolling_3", "Points_Rolling_5",
    "PositionsGained_Rolling_3", "PositionsGained_Rolling_5",
    "RecentForm", "AvgFinishPosition", "AvgGridPosition", "TotalPoints", "BestFinish",
    "TeamYearPoints", "TeamYearAvgPosition", "TeamRaceAvgPosition",
    "ChampionshipsWon", "YearsInSeries",
    "CircuitAvgPosition", "CircuitBestPosition", "CircuitRacesCount",
    "DriverTrackAvg", "DriverTrackBest", "DriverTrackRaces", "TeamTrackAvg",
    "DriverTrackConsistency", "RecencyWeight",
]

# The 25 race inputs that need no venue history.
NON_TRACK_FEATURES = [
    f for f in RACE_FEATURES
    if f not in ("DriverTrackAvg", "DriverTrackBest", "DriverTrackRaces", "TeamTrackAvg",
                 "DriverTrackConsistency")
]

# The sprint model's 17 inputs, in model order.
SPRINT_FEATURES = [
    "GridPosition_Weighted", "QualifyingPerformance", "FirstLapGain_Rolling3",
    "OvertakingScore", "ConsistencyScore", "SprintRacePace", "AggressiveScore",
    "GridPosition", "QualifyingPosition", "Experience", "CareerAvgPosition",
    "Position_Rolling_3", "Position_Rolling_5", "TeamYearAvgPosition", "TeamYearPoints",
    "CircuitAvgPosition", "RecencyWeight",
]
