"""Declared schemas of the three feeds and the column groups the builders use.

Schemas are declared, never inferred: inference costs an extra pass over the
input and turns a time of day into a timestamp on the day of the run.
"""

from __future__ import annotations

from pyspark.sql import types as T

MATCH_FEED = "match_feed"
PLAYER_APPS = "player_apps"
KEEPER_APPS = "keeper_apps"
FEEDS = (MATCH_FEED, PLAYER_APPS, KEEPER_APPS)

# Text layouts of the Date column: the match feed writes year-month-day, the
# appearance feeds month/day/year. One-digit months and days are accepted.
DATE_PATTERNS = {
    MATCH_FEED: "yyyy-M-d",
    PLAYER_APPS: "M/d/yyyy",
    KEEPER_APPS: "M/d/yyyy",
}

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MATCH_FIELDS = [
    ("Club", S), ("Season", S), ("Tour", I), ("Date", S), ("Time", S),
    ("Opponent", S), ("HoAw", S), ("TeamScore", I), ("OpponentScore", I),
    ("Stadium", S), ("Attendance", I), ("Coach", S), ("Referee", S),
    ("Loaded", TS),
]

# The twenty per-appearance measures of the player feed, in feed order.
PLAYER_MEASURES = [
    "G", "A", "PK", "PKA", "S", "SoT", "YK", "RK", "Touches", "Tackles",
    "Ints", "Blocks", "xG", "npxG", "xAG", "Passes", "PassesA", "PrgPas",
    "Carries", "PrgCar",
]
_PLAYER_DOUBLES = {"xG", "npxG", "xAG"}

PLAYER_FIELDS = (
    [("Club", S), ("LastName", S), ("FirstName", S), ("Date", S),
     ("Start", I), ("Pos", S), ("Min", I)]
    + [(m, D if m in _PLAYER_DOUBLES else I) for m in PLAYER_MEASURES]
    + [("Line", S), ("C", I), ("Loaded", TS)]
)

# The twelve per-appearance measures of the goalkeeper feed, in feed order.
KEEPER_MEASURES = [
    "SoTA", "GA", "Saves", "PSxG", "PKatt", "PKA", "PKm", "PassAtt",
    "Throws", "AvgLen", "GKAtt", "GKAvgLen",
]
_KEEPER_DOUBLES = {"PSxG", "AvgLen", "GKAvgLen"}

KEEPER_FIELDS = (
    [("Club", S), ("LastName", S), ("FirstName", S), ("Date", S),
     ("Start", I), ("Pos", S), ("Min", I)]
    + [(m, D if m in _KEEPER_DOUBLES else I) for m in KEEPER_MEASURES]
    + [("C", I), ("Loaded", TS)]
)

SCHEMAS = {
    MATCH_FEED: _struct(MATCH_FIELDS),
    PLAYER_APPS: _struct(PLAYER_FIELDS),
    KEEPER_APPS: _struct(KEEPER_FIELDS),
}

# The register of players kept by the clubs' association; not a delivered feed.
REGISTRATIONS = "registrations"
REGISTRATION_SCHEMA = _struct([
    ("RegistrationID", T.LongType()), ("PersonID", T.LongType()), ("Club", S), ("LastName", S),
    ("FirstName", S), ("BirthDate", T.DateType()), ("Line", S), ("FromDate", T.DateType()),
    ("ToDate", T.DateType()),
])


def columns(feed: str) -> list[str]:
    """Column names of a feed, in feed order."""
    return [f.name for f in SCHEMAS[feed].fields]


def string_schema(feed: str) -> T.StructType:
    """The feed's columns, all as text (for inspection before typing)."""
    return _struct([(n, S) for n in columns(feed)])
