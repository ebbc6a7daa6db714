"""SQL statements (DuckDB dialect) stating what the warehouse queries return.

Each constant is a self-contained statement over the raw feed tables, which
must be registered as views named ``match_feed``, ``player_apps`` and
``keeper_apps``. The test suite runs them in DuckDB and compares the rows
with the Spark results. They are deliberately written the plain way - global
windows, correlated rules spelled out - because they state the meaning, not
the plan.
"""

from __future__ import annotations

# A valid date: the text trimmed of spaces, in the feed's layout with one- or
# two-digit month and day and a four-digit year, naming a real day.
ISO_DATE = ("CASE WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
             "THEN try_strptime(trim(Date), '%Y-%m-%d')::DATE END")
MDY_DATE = ("CASE WHEN regexp_full_match(trim(Date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
             "THEN try_strptime(trim(Date), '%m/%d/%Y')::DATE END")

_MATCH_TIEBREAK = ", ".join(
    f"{c} DESC NULLS LAST" for c in
    ["Season", "Tour", "Date", "Time", "Opponent", "HoAw", "TeamScore", "OpponentScore",
     "Stadium", "Attendance", "Coach", "Referee"])

CURRENT_MATCHES_CTE = f"""
cm AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Club, MatchDate
                                 ORDER BY Loaded DESC, {_MATCH_TIEBREAK}) AS rn
    FROM (SELECT *, {ISO_DATE} AS MatchDate FROM match_feed)
    WHERE MatchDate IS NOT NULL)
  WHERE rn = 1)"""


def _current_apps_cte(name: str, feed: str) -> str:
    return f"""
{name} AS (
  SELECT DISTINCT * EXCLUDE (latest) FROM (
    SELECT *, max(Loaded) OVER (PARTITION BY Club, MatchDate) AS latest
    FROM (SELECT *, {MDY_DATE} AS MatchDate FROM {feed})
    WHERE MatchDate IS NOT NULL)
  WHERE Loaded = latest)"""


CURRENT_PLAYERS_CTE = _current_apps_cte("cp", "player_apps")
CURRENT_KEEPERS_CTE = _current_apps_cte("ck", "keeper_apps")

_POINTS = ("CASE WHEN TeamScore > OpponentScore THEN 3 WHEN TeamScore = OpponentScore THEN 1 "
           "WHEN TeamScore < OpponentScore THEN 0 END")
_PLAYED = "(TeamScore IS NOT NULL AND OpponentScore IS NOT NULL)"
_RECORD = f"""
  count(*) FILTER (WHERE {_PLAYED}) AS played,
  count(*) FILTER (WHERE TeamScore > OpponentScore) AS won,
  count(*) FILTER (WHERE TeamScore = OpponentScore) AS drawn,
  count(*) FILTER (WHERE TeamScore < OpponentScore) AS lost,
  coalesce(sum(TeamScore) FILTER (WHERE {_PLAYED}), 0)::BIGINT AS goals_for,
  coalesce(sum(OpponentScore) FILTER (WHERE {_PLAYED}), 0)::BIGINT AS goals_against"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


DIM_MATCH_CTE = """
dm AS (
  SELECT Club, Season, Tour, MatchDate AS Date, Time, Opponent, HoAw, TeamScore,
         OpponentScore, Stadium, Attendance, Coach, Referee,
         row_number() OVER (ORDER BY MatchDate, Club)::BIGINT AS MatchID,
         strftime(MatchDate, '%Y-%m-%d') AS FormattedDate
  FROM cm)"""


def _dim_person_cte(name: str, source: str, id_col: str, with_pos: bool) -> str:
    pos = ""
    if with_pos:
        pos = (", (SELECT max(Pos) FROM "
               f"{source} s2 WHERE concat_ws(' ', s2.FirstName, s2.LastName) = g.fullname "
               f"AND s2.MatchDate = g.last_day) AS Pos")
    return f"""
{name} AS (
  SELECT names.LastName, names.FirstName{', Pos' if with_pos else ''}, fullname,
         row_number() OVER (ORDER BY fullname)::BIGINT AS {id_col}
  FROM (
    SELECT fullname, names{pos} FROM (
      SELECT concat_ws(' ', FirstName, LastName) AS fullname,
             first({{'LastName': LastName, 'FirstName': FirstName}}
                   ORDER BY LastName ASC NULLS FIRST, FirstName ASC NULLS FIRST) AS names,
             max(MatchDate) AS last_day
      FROM {source} GROUP BY 1) g))"""


DIM_PLAYER_CTE = _dim_person_cte("dp", "cp", "PlayerID", False)
DIM_KEEPER_CTE = _dim_person_cte("dg", "ck", "GkID", True)

_PLAYER_MEASURES = ("G, A, PK, PKA, S, SoT, YK, RK, Touches, Tackles, Ints, Blocks, xG, npxG, "
                    "xAG, Passes, PassesA, PrgPas, Carries, PrgCar")
_KEEPER_MEASURES = "SoTA, GA, Saves, PSxG, PKatt, PKA, PKm, PassAtt, Throws, AvgLen, GKAtt, GKAvgLen"

FACT_PLAYER_CTE = f"""
fp AS (
  SELECT strftime(a.MatchDate, '%Y-%m-%d') AS FormattedDate, a.Club, a.Start, a.Pos, a.Min,
         {', '.join('a.' + m.strip() for m in _PLAYER_MEASURES.split(','))}, a.C,
         dp.PlayerID, dm.TeamScore, dm.OpponentScore, dm.Attendance, dm.MatchID
  FROM cp a
  LEFT JOIN dp ON dp.fullname = concat_ws(' ', a.FirstName, a.LastName)
  LEFT JOIN dm ON dm.Club = a.Club AND dm.Date = a.MatchDate)"""

FACT_KEEPER_CTE = f"""
fg AS (
  SELECT strftime(a.MatchDate, '%Y-%m-%d') AS FormattedDate, a.Club, a.Start, a.Min,
         {', '.join('a.' + m.strip() for m in _KEEPER_MEASURES.split(','))}, a.C,
         dg.GkID, dm.TeamScore, dm.OpponentScore, dm.Attendance, dm.MatchID
  FROM ck a
  LEFT JOIN dg ON dg.fullname = concat_ws(' ', a.FirstName, a.LastName)
  LEFT JOIN dm ON dm.Club = a.Club AND dm.Date = a.MatchDate)"""

_STAR = _with(CURRENT_MATCHES_CTE, DIM_MATCH_CTE)
_PLAYER_STAR = _with(CURRENT_MATCHES_CTE, DIM_MATCH_CTE, CURRENT_PLAYERS_CTE, DIM_PLAYER_CTE,
                     FACT_PLAYER_CTE)
_KEEPER_STAR = _with(CURRENT_MATCHES_CTE, DIM_MATCH_CTE, CURRENT_KEEPERS_CTE, DIM_KEEPER_CTE,
                     FACT_KEEPER_CTE)

DIM_MATCH = _STAR + "SELECT * FROM dm"
DIM_CLUB = _with(CURRENT_MATCHES_CTE) + """
, g AS (SELECT Club, Stadium, row_number() OVER (PARTITION BY Club ORDER BY count(*) DESC, Stadium) AS r
        FROM cm WHERE HoAw = 'home' AND Stadium IS NOT NULL GROUP BY Club, Stadium)
SELECT Club, min(Season) AS first_season, max(Season) AS last_season, min(MatchDate) AS first_date,
       max(MatchDate) AS last_date, count(DISTINCT Season) AS seasons, count(*) AS matches,
       (SELECT Stadium FROM g WHERE g.Club = cm.Club AND r = 1) AS home_ground
FROM cm GROUP BY Club"""
DIM_PLAYER = _with(CURRENT_PLAYERS_CTE, DIM_PLAYER_CTE) + "SELECT * FROM dp"
DIM_GOALKEEPER = _with(CURRENT_KEEPERS_CTE, DIM_KEEPER_CTE) + "SELECT * FROM dg"
FACT_PLAYER = _PLAYER_STAR + "SELECT * FROM fp"
FACT_GOALKEEPER = _KEEPER_STAR + "SELECT * FROM fg"

_CALENDAR = ("SELECT d AS Date, year(d)::INT AS Year, month(d)::INT AS Month, day(d)::INT AS Day, "
             "(dayofweek(d) + 1)::INT AS Weekday, quarter(d)::INT AS Quarter")
DIM_DATE = _with(CURRENT_MATCHES_CTE) + f"""
{_CALENDAR} FROM (
  SELECT unnest(generate_series(min(MatchDate), max(MatchDate), INTERVAL 1 DAY))::DATE AS d
  FROM cm HAVING count(*) > 0)"""
RANGE_SOURCE = _with(CURRENT_MATCHES_CTE) + """
SELECT o::BIGINT AS day_offset, (lo + o::INT)::DATE AS Date
FROM (SELECT min(MatchDate) AS lo, max(MatchDate) AS hi FROM cm HAVING count(*) > 0),
     LATERAL (SELECT unnest(range(0, hi - lo + 1)) AS o)"""
DIM_DATE_OBSERVED = _with(CURRENT_MATCHES_CTE) + f"{_CALENDAR} FROM (SELECT DISTINCT MatchDate AS d FROM cm)"

KEYED_PLAYER_APPEARANCES = _with(CURRENT_PLAYERS_CTE, DIM_PLAYER_CTE) + """
SELECT cp.* EXCLUDE (MatchDate), concat_ws(' ', cp.FirstName, cp.LastName) AS fullname, dp.PlayerID
FROM cp LEFT JOIN dp ON dp.fullname = concat_ws(' ', cp.FirstName, cp.LastName)"""
KEYED_KEEPER_APPEARANCES = _with(CURRENT_KEEPERS_CTE, DIM_KEEPER_CTE) + """
SELECT ck.* EXCLUDE (MatchDate), concat_ws(' ', ck.FirstName, ck.LastName) AS fullname, dg.GkID
FROM ck LEFT JOIN dg ON dg.fullname = concat_ws(' ', ck.FirstName, ck.LastName)"""

FACT_PLAYER_ALL_MATCHES = _PLAYER_STAR + f"""
SELECT dm.MatchID, dm.Club, dm.FormattedDate, dm.TeamScore, dm.OpponentScore, dm.Attendance,
       fp.PlayerID, fp.Start, fp.Pos, fp.Min,
       {', '.join('fp.' + m.strip() for m in _PLAYER_MEASURES.split(','))}, fp.C
FROM dm LEFT JOIN fp ON fp.Club = dm.Club AND fp.FormattedDate = dm.FormattedDate"""
FACT_KEEPER_ALL_MATCHES = _KEEPER_STAR + f"""
SELECT dm.MatchID, dm.Club, dm.FormattedDate, dm.TeamScore, dm.OpponentScore, dm.Attendance,
       fg.Start, fg.Min, {', '.join('fg.' + m.strip() for m in _KEEPER_MEASURES.split(','))},
       fg.C, fg.GkID
FROM dm LEFT JOIN fg ON fg.Club = dm.Club AND fg.FormattedDate = dm.FormattedDate"""

# ------------------------------------------------------------------ reports

MATCH_RESULTS = _STAR + f"""
SELECT MatchID, Club, FormattedDate,
  CASE WHEN TeamScore > OpponentScore THEN 'W' WHEN TeamScore = OpponentScore THEN 'D'
       WHEN TeamScore < OpponentScore THEN 'L' END AS result,
  (TeamScore - OpponentScore)::INT AS goal_diff, ({_POINTS})::INT AS points
FROM dm"""

_CLUB_SEASON = f"""
rec AS (SELECT Club, Season, {_RECORD}, coalesce(sum({_POINTS}), 0)::BIGINT AS points
        FROM cm GROUP BY Club, Season)"""

SEASON_TRENDS = _with(CURRENT_MATCHES_CTE, _CLUB_SEASON) + """
SELECT Club, Season, played, won, drawn, lost, goals_for, goals_against, points, ppm,
       ppm - lag(ppm) OVER (PARTITION BY Club ORDER BY Season) AS ppm_change
FROM (SELECT *, CASE WHEN played > 0 THEN points / played END AS ppm FROM rec)"""

LEAGUE_TABLE = _with(CURRENT_MATCHES_CTE, _CLUB_SEASON) + """
SELECT Season, Club, played, won, drawn, lost, goals_for, goals_against,
       (goals_for - goals_against)::BIGINT AS goal_diff, points,
       row_number() OVER (PARTITION BY Season ORDER BY points DESC,
                          goals_for - goals_against DESC, goals_for DESC, Club)::INT AS position
FROM rec"""

HEAD_TO_HEAD = _with(CURRENT_MATCHES_CTE) + f"SELECT Club, Opponent, {_RECORD} FROM cm GROUP BY Club, Opponent"

HOME_AWAY_SPLIT = _with(CURRENT_MATCHES_CTE) + f"""
SELECT Club, Season, HoAw, count(*) FILTER (WHERE {_PLAYED}) AS played,
       coalesce(sum({_POINTS}), 0)::BIGINT AS points, avg(Attendance) AS mean_attendance
FROM cm GROUP BY Club, Season, HoAw"""

CLUB_FORM_ROLLING = _with(CURRENT_MATCHES_CTE) + f"""
SELECT Club, MatchDate, pts::INT AS points,
  sum(pts) OVER w::INT AS form5, count(*) OVER w::INT AS form_matches
FROM (SELECT Club, MatchDate, {_POINTS} AS pts FROM cm WHERE {_PLAYED})
WINDOW w AS (PARTITION BY Club ORDER BY MatchDate ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

UNBEATEN_RUNS = _with(CURRENT_MATCHES_CTE) + f"""
, g AS (SELECT Club, MatchDate, TeamScore < OpponentScore AS lost,
          sum(CASE WHEN TeamScore < OpponentScore THEN 1 ELSE 0 END)
            OVER (PARTITION BY Club ORDER BY MatchDate) AS run
        FROM cm WHERE {_PLAYED})
, r AS (SELECT Club, min(MatchDate) AS run_start, max(MatchDate) AS run_end, count(*)::INT AS matches
        FROM g WHERE NOT lost GROUP BY Club, run)
SELECT Club, run_start, run_end, matches FROM (
  SELECT *, row_number() OVER (PARTITION BY Club ORDER BY matches DESC, run_start) AS rn FROM r)
WHERE rn = 1"""

COACH_TENURES = _with(CURRENT_MATCHES_CTE) + f"""
, o AS (SELECT *, CASE WHEN lag(MatchDate) OVER w IS NULL
                         OR lag(Coach) OVER w IS DISTINCT FROM Coach THEN 1 ELSE 0 END AS brk
        FROM cm WINDOW w AS (PARTITION BY Club ORDER BY MatchDate))
, t AS (SELECT *, sum(brk) OVER (PARTITION BY Club ORDER BY MatchDate) AS tenure FROM o)
SELECT Club, any_value(Coach) AS Coach, min(MatchDate) AS first_date, max(MatchDate) AS last_date,
       count(*) AS matches, count(*) FILTER (WHERE {_PLAYED}) AS played,
       CASE WHEN count(*) FILTER (WHERE {_PLAYED}) > 0
            THEN sum({_POINTS}) / count(*) FILTER (WHERE {_PLAYED}) END AS ppm
FROM t GROUP BY Club, tenure"""

ATTENDANCE_BY_STADIUM = _with(CURRENT_MATCHES_CTE) + """
SELECT Stadium, Season, count(*) AS home_matches, sum(Attendance)::BIGINT AS total_attendance,
       avg(Attendance) AS mean_attendance, max(Attendance) AS max_attendance
FROM cm WHERE HoAw = 'home' AND Attendance IS NOT NULL GROUP BY Stadium, Season"""

FIXTURE_CONGESTION = _with(CURRENT_MATCHES_CTE) + """
SELECT a.Club, a.MatchDate,
  (a.MatchDate - (SELECT max(b.MatchDate) FROM cm b
                  WHERE b.Club = a.Club AND b.MatchDate < a.MatchDate))::INT AS days_rest,
  (SELECT count(*) FROM cm b WHERE b.Club = a.Club
     AND b.MatchDate BETWEEN a.MatchDate - 14 AND a.MatchDate - 1)::INT AS prior14
FROM cm a"""

_NAME = "concat_ws(' ', FirstName, LastName)"

PLAYER_STATISTICS = _with(CURRENT_MATCHES_CTE, CURRENT_PLAYERS_CTE, DIM_PLAYER_CTE) + f"""
SELECT dp.PlayerID, t.* FROM (
  SELECT {_NAME} AS fullname, cm.Season, count(*) AS appearances,
    sum(Start)::BIGINT AS starts, sum(Min)::BIGINT AS minutes, sum(G)::BIGINT AS goals,
    sum(A)::BIGINT AS assists, sum(xG) AS xg,
    90.0 * sum(G) FILTER (WHERE G IS NOT NULL AND Min IS NOT NULL)
      / nullif(sum(Min) FILTER (WHERE G IS NOT NULL AND Min IS NOT NULL), 0) AS goals_per90
  FROM cp LEFT JOIN cm USING (Club, MatchDate) GROUP BY 1, 2) t
JOIN dp USING (fullname)"""

FACT_PLAYER_SEASON = _with(CURRENT_MATCHES_CTE, CURRENT_PLAYERS_CTE, DIM_PLAYER_CTE) + f"""
SELECT dp.PlayerID, t.* FROM (
  SELECT {_NAME} AS fullname, cp.Club, cm.Season, count(*) AS appearances,
    sum(Start)::BIGINT AS starts, sum(Min)::BIGINT AS minutes, sum(G)::BIGINT AS goals,
    sum(A)::BIGINT AS assists, sum(YK)::BIGINT AS yellow, sum(RK)::BIGINT AS red, sum(xG) AS xg
  FROM cp LEFT JOIN cm USING (Club, MatchDate) GROUP BY 1, 2, 3) t
JOIN dp USING (fullname)"""

GOALKEEPER_TRENDS = _with(CURRENT_MATCHES_CTE, CURRENT_KEEPERS_CTE, DIM_KEEPER_CTE) + f"""
SELECT dg.GkID, t.* FROM (
  SELECT {_NAME} AS fullname, cm.Season, count(*) AS appearances,
    sum(Min)::BIGINT AS minutes, sum(GA)::BIGINT AS goals_against, sum(Saves)::BIGINT AS saves,
    sum(Saves) FILTER (WHERE Saves IS NOT NULL AND SoTA IS NOT NULL)
      / nullif(sum(SoTA) FILTER (WHERE Saves IS NOT NULL AND SoTA IS NOT NULL), 0) AS save_rate,
    sum(PSxG - GA) AS goals_prevented
  FROM ck LEFT JOIN cm USING (Club, MatchDate) GROUP BY 1, 2) t
JOIN dg USING (fullname)"""

_SEASONED_PLAYERS = _with(CURRENT_MATCHES_CTE, CURRENT_PLAYERS_CTE) + f"""
, sp AS (SELECT cp.*, {_NAME} AS fullname, cm.Season FROM cp JOIN cm USING (Club, MatchDate))
"""
_SEASONED_KEEPERS = _with(CURRENT_MATCHES_CTE, CURRENT_KEEPERS_CTE) + f"""
, sk AS (SELECT ck.*, {_NAME} AS fullname, cm.Season FROM ck JOIN cm USING (Club, MatchDate))
"""

TOP_SCORERS = _SEASONED_PLAYERS + """
SELECT Season, fullname, goals, rnk::INT AS rank FROM (
  SELECT Season, fullname, goals, rank() OVER (PARTITION BY Season ORDER BY goals DESC) AS rnk
  FROM (SELECT Season, fullname, sum(G)::BIGINT AS goals FROM sp GROUP BY 1, 2) WHERE goals > 0)
WHERE rnk <= 10"""

PER90_LEADERBOARD = _SEASONED_PLAYERS + """
SELECT Season, fullname, minutes, ga, ga_per90, rnk::INT AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY Season ORDER BY ga_per90 DESC) AS rnk FROM (
    SELECT *, 90.0 * ga / minutes AS ga_per90 FROM (
      SELECT Season, fullname, sum(Min)::BIGINT AS minutes,
             (coalesce(sum(G), 0) + coalesce(sum(A), 0))::BIGINT AS ga
      FROM sp WHERE Min IS NOT NULL GROUP BY 1, 2) WHERE minutes >= 900))
WHERE rnk <= 20"""

PENALTY_RECORD = _with(CURRENT_PLAYERS_CTE) + f"""
SELECT fullname, attempts, scored, scored / attempts AS conversion FROM (
  SELECT {_NAME} AS fullname, sum(PKA)::BIGINT AS attempts, sum(PK)::BIGINT AS scored
  FROM cp GROUP BY 1) WHERE attempts > 0"""

KEEPER_PENALTY_RECORD = _with(CURRENT_KEEPERS_CTE) + f"""
SELECT fullname, faced, conceded, missed, missed / faced AS stop_rate FROM (
  SELECT {_NAME} AS fullname, sum(PKatt)::BIGINT AS faced, sum(PKA)::BIGINT AS conceded,
         sum(PKm)::BIGINT AS missed
  FROM ck GROUP BY 1) WHERE faced > 0"""

PLAYER_CAREER_SUMMARY = _with(CURRENT_PLAYERS_CTE) + f"""
SELECT {_NAME} AS fullname, min(MatchDate) AS first_date, max(MatchDate) AS last_date,
       count(DISTINCT Club) AS clubs, count(*) AS appearances, sum(Min)::BIGINT AS minutes,
       sum(G)::BIGINT AS goals
FROM cp GROUP BY 1"""

XG_OVERPERFORMANCE = _SEASONED_PLAYERS + """
SELECT fullname, Season, count(*) AS xg_rows, sum(G)::BIGINT AS goals, sum(xG) AS xg,
       sum(G) - sum(xG) AS over
FROM sp WHERE xG IS NOT NULL AND G IS NOT NULL GROUP BY 1, 2"""

KEEPER_CLEAN_SHEETS = _SEASONED_KEEPERS + """
SELECT fullname, Season, count(*) FILTER (WHERE Start = 1) AS starts,
       count(*) FILTER (WHERE Start = 1 AND Min >= 90 AND GA = 0) AS clean_sheets
FROM sk GROUP BY 1, 2"""

DISCIPLINE_BY_CLUB_SEASON = _SEASONED_PLAYERS + """
SELECT Club, Season, sum(YK)::BIGINT AS yellow, sum(RK)::BIGINT AS red,
       count(DISTINCT fullname) FILTER (WHERE YK > 0 OR RK > 0) AS booked
FROM sp GROUP BY 1, 2"""

REFEREE_DISCIPLINE = _with(CURRENT_MATCHES_CTE, CURRENT_PLAYERS_CTE) + """
, cards AS (SELECT Club, MatchDate, sum(YK) AS y, sum(RK) AS r FROM cp GROUP BY 1, 2)
SELECT Referee, count(*) AS club_matches, coalesce(sum(y), 0)::BIGINT AS yellow,
       coalesce(sum(r), 0)::BIGINT AS red,
       (coalesce(sum(y), 0) + coalesce(sum(r), 0)) / count(*) AS cards_per_match
FROM cm LEFT JOIN cards USING (Club, MatchDate) WHERE Referee IS NOT NULL GROUP BY Referee"""

SQUAD_USAGE = _SEASONED_PLAYERS + """
, pn AS (SELECT Club, Season, fullname, sum(Min) AS m, bool_or(Start = 1) AS started
         FROM sp GROUP BY 1, 2, 3)
SELECT Club, Season, count(*) AS players, count(*) FILTER (WHERE started) AS starters,
       sum(m)::BIGINT AS minutes, max(m) / nullif(sum(m), 0) AS top_share
FROM pn GROUP BY 1, 2"""

CONSECUTIVE_START_STREAKS = _with(CURRENT_PLAYERS_CTE) + f"""
, cd AS (SELECT Club, MatchDate, row_number() OVER (PARTITION BY Club ORDER BY MatchDate) AS idx
         FROM (SELECT DISTINCT Club, MatchDate FROM cp))
, st AS (SELECT DISTINCT Club, {_NAME} AS fullname, MatchDate FROM cp WHERE Start = 1)
, s AS (SELECT st.*, cd.idx - row_number() OVER (PARTITION BY st.Club, st.fullname ORDER BY cd.idx) AS grp
        FROM st JOIN cd USING (Club, MatchDate))
, g AS (SELECT Club, fullname, count(*)::INT AS longest, min(MatchDate) AS streak_start
        FROM s GROUP BY Club, fullname, grp)
SELECT Club, fullname, longest, streak_start FROM (
  SELECT *, row_number() OVER (PARTITION BY Club, fullname ORDER BY longest DESC, streak_start) AS rn
  FROM g) WHERE rn = 1"""



# ------------------------------------------------------ current state, history

CURRENT_MATCH_ROWS = _with(CURRENT_MATCHES_CTE) + "SELECT * FROM cm"
CURRENT_PLAYER_ROWS = _with(CURRENT_PLAYERS_CTE) + "SELECT * FROM cp"
CURRENT_KEEPER_ROWS = _with(CURRENT_KEEPERS_CTE) + "SELECT * FROM ck"
CURRENT_ROWS_AS_OF = _with(CURRENT_MATCHES_CTE.replace(
    "FROM match_feed)", "FROM match_feed WHERE Loaded <= TIMESTAMPTZ '2020-01-01 00:00:00+00')")
) + "SELECT * FROM cm"

MATCH_ROW_HISTORY = f"""
WITH v AS (SELECT DISTINCT * FROM (SELECT *, {ISO_DATE} AS MatchDate FROM match_feed)
           WHERE MatchDate IS NOT NULL),
s AS (SELECT Club, MatchDate, Loaded,
             row_number() OVER (PARTITION BY Club, MatchDate ORDER BY Loaded)::INT AS version,
             lead(Loaded) OVER (PARTITION BY Club, MatchDate ORDER BY Loaded) AS valid_to
      FROM (SELECT DISTINCT Club, MatchDate, Loaded FROM v))
SELECT v.*, s.version, s.valid_to, s.valid_to IS NULL AS is_current
FROM v JOIN s USING (Club, MatchDate, Loaded)"""

ROW_IDS = _with(CURRENT_MATCHES_CTE) + """
SELECT Club, MatchDate, (row_number() OVER (ORDER BY MatchDate, Club) - 1)::BIGINT AS row_id FROM cm"""

DENSE_RANK_GLOBAL = _with(CURRENT_MATCHES_CTE) + """
SELECT Club, MatchDate, dense_rank() OVER (ORDER BY MatchDate)::BIGINT AS day_number FROM cm"""

COUNT_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, count(*) AS rows FROM {feed}"
    for feed in ("match_feed", "player_apps", "keeper_apps"))

DISTINCT_KEYS = ("SELECT concat_ws(' ', FirstName, LastName) AS fullname, count(*) AS rows "
                 "FROM player_apps GROUP BY 1")

FIRST_ROWS = _with(CURRENT_MATCHES_CTE) + """
SELECT row_number() OVER (ORDER BY MatchDate, Club)::INT AS position, Club, MatchDate, Opponent,
       TeamScore, OpponentScore
FROM (SELECT * FROM cm ORDER BY MatchDate, Club LIMIT 20)"""

# ------------------------------------------------------------------ quality

_KEEPER_COLUMNS = ["Club", "LastName", "FirstName", "Date", "Start", "Pos", "Min", "SoTA", "GA",
                   "Saves", "PSxG", "PKatt", "PKA", "PKm", "PassAtt", "Throws", "AvgLen", "GKAtt",
                   "GKAvgLen", "C", "Loaded"]
_MATCH_COLUMNS = ["Club", "Season", "Tour", "Date", "Time", "Opponent", "HoAw", "TeamScore",
                  "OpponentScore", "Stadium", "Attendance", "Coach", "Referee", "Loaded"]
_PLAYER_COLUMNS = (["Club", "LastName", "FirstName", "Date", "Start", "Pos", "Min"]
                   + [m.strip() for m in _PLAYER_MEASURES.split(",")] + ["Line", "C", "Loaded"])
_FEED_COLUMNS = {"match_feed": _MATCH_COLUMNS, "player_apps": _PLAYER_COLUMNS,
                 "keeper_apps": _KEEPER_COLUMNS}
_FEED_DATE = {"match_feed": ISO_DATE, "player_apps": MDY_DATE, "keeper_apps": MDY_DATE}

DEDUPLICATE_ROWS = "SELECT DISTINCT * FROM keeper_apps"
ROWS_WITH_NULLS = ("SELECT * FROM keeper_apps WHERE "
                   + " OR ".join(f"{c} IS NULL" for c in _KEEPER_COLUMNS))

_NO_NAME = ("((LastName IS NULL OR trim(LastName) = '') AND "
            "(FirstName IS NULL OR trim(FirstName) = ''))")
_BAD_MIN = "(Min IS NULL OR Min < 0 OR Min > 130)"


def _any_true(conds: list[str]) -> str:
    return "(" + " OR ".join(f"coalesce({c}, false)" for c in conds) + ")"


QUARANTINE_MATCH_FEED = f"""
SELECT *, CASE
  WHEN ({ISO_DATE}) IS NULL THEN 'bad_date'
  WHEN lower(trim(HoAw)) IS NULL OR lower(trim(HoAw)) NOT IN ('home', 'away') THEN 'bad_venue'
  WHEN (TeamScore IS NULL) <> (OpponentScore IS NULL) THEN 'half_score'
  WHEN {_any_true(["TeamScore < 0", "OpponentScore < 0", "Attendance < 0"])} THEN 'negative'
END AS reason FROM match_feed"""

QUARANTINE_PLAYER_FEED = f"""
SELECT *, CASE
  WHEN ({MDY_DATE}) IS NULL THEN 'bad_date'
  WHEN {_NO_NAME} THEN 'no_name'
  WHEN {_BAD_MIN} THEN 'bad_minutes'
  WHEN {_any_true([f"{c} < 0" for c in ["G", "A", "PK", "PKA", "S", "SoT", "YK", "RK"]]
                  + ["SoT > S", "PK > PKA", "PK > G"])} THEN 'bad_counts'
END AS reason FROM player_apps"""

QUARANTINE_KEEPER_FEED = f"""
SELECT *, CASE
  WHEN ({MDY_DATE}) IS NULL THEN 'bad_date'
  WHEN {_NO_NAME} THEN 'no_name'
  WHEN {_BAD_MIN} THEN 'bad_minutes'
  WHEN {_any_true([f"{c} < 0" for c in ["SoTA", "GA", "Saves", "PKatt", "PKA", "PKm"]]
                  + ["PKA > PKatt", "PKm > PKatt"])} THEN 'bad_counts'
END AS reason FROM keeper_apps"""

FEED_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, '{c}' AS column_name, count(*) AS rows, count({c}) AS non_null, "
    f"count(DISTINCT {c}) AS distinct_values FROM {feed}"
    for feed, cols in _FEED_COLUMNS.items() for c in cols)

DATE_BOUNDS = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, min(d) AS first_date, max(d) AS last_date, count(d) AS valid_rows, "
    f"count(*) FILTER (WHERE d IS NULL) AS invalid_rows "
    f"FROM (SELECT {_FEED_DATE[feed]} AS d FROM {feed})"
    for feed in _FEED_COLUMNS)

CHECK_UNIQUE_KEY = _with(CURRENT_MATCHES_CTE) + f"""
, raw AS (SELECT Club, {ISO_DATE} AS MatchDate FROM match_feed)
SELECT input_name, rows, null_keys, distinct_keys, null_keys = 0 AND distinct_keys = rows AS passed
FROM (
  SELECT 'raw' AS input_name, (SELECT count(*) FROM raw) AS rows,
         (SELECT count(*) FROM raw WHERE MatchDate IS NULL OR Club IS NULL) AS null_keys,
         (SELECT count(*) FROM (SELECT DISTINCT Club, MatchDate FROM raw
                                WHERE MatchDate IS NOT NULL AND Club IS NOT NULL)) AS distinct_keys
  UNION ALL
  SELECT 'current', (SELECT count(*) FROM cm), 0,
         (SELECT count(*) FROM (SELECT DISTINCT Club, MatchDate FROM cm)))"""

CHECK_KEY_COVERAGE = f"""
WITH m AS (SELECT DISTINCT Club, d FROM (SELECT Club, {ISO_DATE} AS d FROM match_feed) WHERE d IS NOT NULL),
""" + ",\n".join(
    f"""{f}_k AS (SELECT DISTINCT Club, d FROM (SELECT Club, {MDY_DATE} AS d FROM {f}) WHERE d IS NOT NULL)"""
    for f in ("player_apps", "keeper_apps")) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feed, (SELECT count(*) FROM m) AS match_keys,
       (SELECT count(*) FROM {f}_k) AS feed_keys,
       (SELECT count(*) FROM m JOIN {f}_k USING (Club, d)) AS both,
       (SELECT count(*) FROM m ANTI JOIN {f}_k USING (Club, d)) AS match_only,
       (SELECT count(*) FROM {f}_k ANTI JOIN m USING (Club, d)) AS feed_only"""
    for f in ("player_apps", "keeper_apps"))

LATE_DELIVERIES = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, Club, MatchDate, first_loaded,
       (timezone('UTC', first_loaded)::DATE - MatchDate)::INT AS days_late
FROM (SELECT Club, MatchDate, min(Loaded) AS first_loaded
      FROM (SELECT Club, Loaded, {_FEED_DATE[feed]} AS MatchDate FROM {feed})
      WHERE MatchDate IS NOT NULL GROUP BY 1, 2)
WHERE timezone('UTC', first_loaded)::DATE - MatchDate > 7"""
    for feed in _FEED_COLUMNS)

REDELIVERY_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  WITH d AS (SELECT *, {_FEED_DATE[feed]} AS MatchDate FROM {feed}),
  a AS (SELECT Club, count(*) AS rows, count(*) FILTER (WHERE MatchDate IS NULL) AS bad_date_rows
        FROM d GROUP BY Club),
  b AS (SELECT Club, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {feed}) GROUP BY Club),
  c AS (SELECT Club, count(*) AS club_matches, count(*) FILTER (WHERE loads >= 2) AS resent_matches
        FROM (SELECT Club, MatchDate, count(DISTINCT Loaded) AS loads FROM d
              WHERE MatchDate IS NOT NULL GROUP BY 1, 2) GROUP BY Club)
  SELECT '{feed}' AS feed, a.Club, a.rows, b.distinct_rows, coalesce(c.club_matches, 0) AS club_matches,
         coalesce(c.resent_matches, 0) AS resent_matches, a.bad_date_rows
  FROM a LEFT JOIN b USING (Club) LEFT JOIN c USING (Club))"""
    for feed in _FEED_COLUMNS)

VIEWPOINT_RECONCILIATION = _with(CURRENT_MATCHES_CTE) + """
SELECT a.Club, a.Opponent, a.MatchDate,
  (a.TeamScore IS NOT DISTINCT FROM b.OpponentScore
   AND a.OpponentScore IS NOT DISTINCT FROM b.TeamScore) AS scores_agree,
  coalesce((a.HoAw = 'home' AND b.HoAw = 'away') OR (a.HoAw = 'away' AND b.HoAw = 'home'), false)
    AS venues_agree,
  a.Attendance IS NOT DISTINCT FROM b.Attendance AS attendance_agree
FROM cm a JOIN cm b
  ON a.Club = b.Opponent AND a.Opponent = b.Club AND a.MatchDate = b.MatchDate AND a.Club < b.Club"""

GOALS_RECONCILIATION = _with(CURRENT_MATCHES_CTE, CURRENT_PLAYERS_CTE) + """
, g AS (SELECT Club, MatchDate, count(*) AS n, sum(G) AS goals FROM cp GROUP BY 1, 2)
SELECT cm.Club, cm.MatchDate, cm.TeamScore, coalesce(g.n, 0) AS player_rows,
       g.goals::BIGINT AS player_goals, (cm.TeamScore - g.goals)::BIGINT AS gap
FROM cm LEFT JOIN g USING (Club, MatchDate)"""

KEEPER_PLAYER_CONSISTENCY = _with(CURRENT_KEEPERS_CTE, CURRENT_PLAYERS_CTE) + f"""
, k AS (SELECT Club, MatchDate, {_NAME} AS fullname, sum(Min)::BIGINT AS m FROM ck GROUP BY 1, 2, 3)
, p AS (SELECT Club, MatchDate, {_NAME} AS fullname, sum(Min)::BIGINT AS m FROM cp
        WHERE Line = 'GK' GROUP BY 1, 2, 3)
SELECT coalesce(k.Club, p.Club) AS Club, coalesce(k.MatchDate, p.MatchDate) AS MatchDate,
       coalesce(k.fullname, p.fullname) AS fullname, k.m AS keeper_minutes, p.m AS player_minutes,
       CASE WHEN p.Club IS NULL THEN 'keeper_only' WHEN k.Club IS NULL THEN 'player_only'
            WHEN k.m IS NOT DISTINCT FROM p.m THEN 'equal' ELSE 'differ' END AS status
FROM k FULL OUTER JOIN p ON k.Club = p.Club AND k.MatchDate = p.MatchDate AND k.fullname = p.fullname"""

CAPTAINCY_CHECK = _with(CURRENT_PLAYERS_CTE) + """
SELECT Club, MatchDate, coalesce(sum(C), 0)::BIGINT AS captains, count(*) AS rows
FROM cp GROUP BY 1, 2 HAVING coalesce(sum(C), 0) <> 1"""

NAMESAKE_COLLISIONS = _with(CURRENT_PLAYERS_CTE) + f"""
SELECT Club, MatchDate, {_NAME} AS fullname, count(*) AS rows, sum(Min)::BIGINT AS minutes
FROM cp GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

JOIN_MIXED_DATES = f"""
SELECT m.Club, m.MatchDate, m.Opponent, k.LastName, k.FirstName, k.Min, k.GA
FROM (SELECT Club, Opponent, {ISO_DATE} AS MatchDate FROM match_feed) m
LEFT JOIN (SELECT *, {MDY_DATE} AS MatchDate FROM keeper_apps) k
  ON k.Club = m.Club AND k.MatchDate = m.MatchDate"""

SQL_OVER_VIEWS = _KEEPER_STAR + """
SELECT dg.GkID, dg.fullname, count(fg.GkID) AS appearances, sum(fg.Min)::BIGINT AS minutes,
       sum(fg.GA)::BIGINT AS goals_against
FROM dg LEFT JOIN fg ON fg.GkID = dg.GkID GROUP BY dg.GkID, dg.fullname"""

# ---------------------------------------------------------------------- names

# Python's \s white space, spelled out for RE2, plus the no-break space.
_WHITE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _fold(expr: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({expr})), '{_WHITE}', ' ', 'g'))"


FULL_NAME = "SELECT DISTINCT LastName, FirstName, concat_ws(' ', FirstName, LastName) AS fullname FROM player_apps"
FULL_NAME_STRICT = ("SELECT DISTINCT LastName, FirstName, FirstName || ' ' || LastName AS fullname_strict "
                    "FROM player_apps")

NAME_VARIANT_GROUPS = f"""
SELECT name_key, count(*) AS variants, sum(rows)::BIGINT AS rows FROM (
  SELECT fullname, {_fold('fullname')} AS name_key, count(*) AS rows
  FROM (SELECT {_NAME} AS fullname FROM player_apps) GROUP BY fullname)
GROUP BY name_key HAVING count(*) >= 2"""

OPPONENT_NAME_MISMATCHES = f"""
WITH clubs AS (SELECT DISTINCT Club FROM match_feed),
folded AS (SELECT {_fold('Club')} AS k, count(*) AS n, min(Club) AS candidate FROM clubs GROUP BY 1),
opp AS (SELECT Opponent, count(*) AS rows FROM match_feed WHERE Opponent IS NOT NULL GROUP BY 1)
SELECT o.Opponent, o.rows, CASE WHEN f.n = 1 THEN f.candidate END AS candidate
FROM opp o LEFT JOIN folded f ON f.k = {_fold('o.Opponent')}
WHERE o.Opponent NOT IN (SELECT Club FROM clubs)"""

PARSE_FEED_DATES = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, Date, {_FEED_DATE[feed]} AS parsed,
       strftime({_FEED_DATE[feed]}, '%Y-%m-%d') AS FormattedDate
FROM (SELECT DISTINCT Date FROM {feed})"""
    for feed in _FEED_COLUMNS)

RANK_DATES_WITHIN_PLAYER = _with(CURRENT_PLAYERS_CTE) + f"""
SELECT fullname, MatchDate, dense_rank() OVER (PARTITION BY fullname ORDER BY MatchDate)::INT AS date_rank
FROM (SELECT DISTINCT {_NAME} AS fullname, MatchDate FROM cp)"""


# ----------------------------------------------------------- careers, games


def _folded(text: str) -> str:
    """Unicode composed, lower case, runs of white space made one space."""
    return f"trim(regexp_replace(lower(nfc_normalize({text})), '[\\s\\x{{00A0}}]+', ' ', 'g'))"


_PLAYER_NAME = "concat_ws(' ', FirstName, LastName)"

CAREER_FACTS_CTE = f"""
apps AS (SELECT *, {_folded(_PLAYER_NAME)} AS key, row_number() OVER () AS row FROM cp),
found AS (
  SELECT a.row, count(DISTINCT r.PersonID) AS candidates, max(r.PersonID) AS person
  FROM apps a LEFT JOIN (SELECT *, {_folded(_PLAYER_NAME)} AS key FROM registrations) r
    ON r.key = a.key AND a.key <> '' AND r.Club = a.Club AND r.Line = a.Line
   AND a.MatchDate >= r.FromDate AND a.MatchDate <= coalesce(r.ToDate, DATE '9999-12-31')
  GROUP BY 1),
sole AS (SELECT apps.*, candidates, CASE WHEN candidates = 1 THEN person END AS person FROM apps JOIN found USING (row)),
claimed AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY Club, MatchDate, person) = 1 THEN person END AS PersonID FROM sole),
pcf AS (
  SELECT *, CASE WHEN PersonID IS NOT NULL THEN row_number() OVER (
      PARTITION BY PersonID ORDER BY MatchDate, Club) END AS career_no
  FROM claimed)"""

PERSON_CAREER_FACTS = _with(CURRENT_PLAYERS_CTE, CAREER_FACTS_CTE) + f"""
SELECT PersonID, career_no, candidates, Club, MatchDate, Start, Pos, Min, {_PLAYER_MEASURES}, Line, C
FROM pcf"""

PERFORMANCE_BY_AGE = _with(CURRENT_PLAYERS_CTE, CAREER_FACTS_CTE) + """
SELECT Line, date_part('year', age(MatchDate, born))::INT
         - CASE WHEN strftime(born, '%m-%d') = '02-29' AND strftime(MatchDate, '%m-%d') = '02-28'
                 AND date_part('year', age(MatchDate, born)) > date_part('year', age(MatchDate - 1, born))
                THEN 1 ELSE 0 END AS age,
       count(DISTINCT PersonID) AS persons, count(*) AS appearances, sum(Min)::BIGINT AS minutes,
       90.0 * sum(G) FILTER (WHERE Min IS NOT NULL) / nullif(sum(Min) FILTER (WHERE G IS NOT NULL), 0) AS goals_per90,
       90.0 * sum(A) FILTER (WHERE Min IS NOT NULL) / nullif(sum(Min) FILTER (WHERE A IS NOT NULL), 0) AS assists_per90
FROM pcf JOIN (SELECT PersonID, min(BirthDate) AS born FROM registrations GROUP BY 1) USING (PersonID)
WHERE born IS NOT NULL GROUP BY 1, 2"""

TRANSFER_EFFECTS = _with(CURRENT_PLAYERS_CTE, CAREER_FACTS_CTE) + """
, runs AS (
  SELECT *, sum(moved) OVER (PARTITION BY PersonID ORDER BY career_no) AS stint FROM (
    SELECT *, (lag(Club) OVER (PARTITION BY PersonID ORDER BY career_no) IS DISTINCT FROM Club)::INT AS moved
    FROM pcf WHERE PersonID IS NOT NULL)),
stints AS (
  SELECT PersonID, stint, min(Club) AS Club, min(MatchDate) AS first_day, max(MatchDate) AS last_day, count(*) AS n,
         sum(Min)::BIGINT AS minutes,
         90.0 * (sum(G + A) FILTER (WHERE Min IS NOT NULL)) / nullif(sum(Min) FILTER (WHERE G + A IS NOT NULL), 0) AS ga
  FROM runs GROUP BY 1, 2)
SELECT b.PersonID, a.stint::INT AS move_no, a.Club AS from_club, b.Club AS to_club, a.last_day AS left_on,
       b.first_day AS joined_on, a.n AS appearances_before, b.n AS appearances_after, a.minutes AS minutes_before,
       b.minutes AS minutes_after, a.ga AS ga_per90_before, b.ga AS ga_per90_after
FROM stints a JOIN stints b ON a.PersonID = b.PersonID AND b.stint = a.stint + 1"""

COMPLETE_MATCH_ROWS = _with(CURRENT_MATCHES_CTE) + f"""
, clubs AS (
  SELECT {_folded('Club')} AS key, max(Club) AS name FROM match_feed WHERE Club IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT Club) = 1),
mirrored AS (
  SELECT name AS Club, MatchDate, Season, Club AS Opponent,
         CASE lower(trim(HoAw)) WHEN 'home' THEN 'away' WHEN 'away' THEN 'home' END AS HoAw,
         OpponentScore AS TeamScore, TeamScore AS OpponentScore, Stadium, Attendance, Referee, 'mirrored' AS source
  FROM cm JOIN clubs ON key = {_folded('Opponent')})
SELECT Club, MatchDate, Season, Opponent, HoAw, TeamScore, OpponentScore, Stadium, Attendance, Referee, 'own' AS source
FROM cm UNION ALL
SELECT * FROM mirrored m WHERE NOT EXISTS (SELECT 1 FROM cm WHERE cm.Club = m.Club AND cm.MatchDate = m.MatchDate)
QUALIFY count(*) OVER (PARTITION BY Club, MatchDate) = 1"""

STARTING_PARTNERSHIPS = _with(CURRENT_PLAYERS_CTE, CURRENT_MATCHES_CTE) + f"""
, starters AS (SELECT DISTINCT Club, MatchDate, {_PLAYER_NAME} AS name FROM cp WHERE Start = 1)
SELECT a.Club, a.name AS name_a, b.name AS name_b, count(*) AS together, count(*) FILTER (WHERE {_PLAYED}) AS played,
       coalesce(sum({_POINTS}), 0)::BIGINT AS points,
       coalesce(sum(TeamScore) FILTER (WHERE {_PLAYED}), 0)::BIGINT AS goals_for,
       coalesce(sum(OpponentScore) FILTER (WHERE {_PLAYED}), 0)::BIGINT AS goals_against
FROM starters a JOIN starters b
  ON a.Club IS NOT DISTINCT FROM b.Club AND a.MatchDate = b.MatchDate AND a.name < b.name
LEFT JOIN cm ON cm.Club = a.Club AND cm.MatchDate = a.MatchDate
GROUP BY 1, 2, 3"""

_STATE_TOTALS = """count(*) AS appearances, sum(Min)::BIGINT AS minutes, sum(G)::BIGINT AS goals, sum(A)::BIGINT AS assists"""


def _state_cte(state: str, pick: str) -> str:
    return f"""
{state} AS (
  SELECT {_PLAYER_NAME} AS fullname, Season, {_STATE_TOTALS} FROM (
    SELECT DISTINCT * FROM (SELECT *, {MDY_DATE} AS MatchDate FROM player_apps) WHERE MatchDate IS NOT NULL
    QUALIFY Loaded = {pick}(Loaded) OVER (PARTITION BY Club, MatchDate)) p
  LEFT JOIN (SELECT Club, MatchDate, Season FROM cm) m ON m.Club = p.Club AND m.MatchDate = p.MatchDate
  GROUP BY 1, 2)"""


CORRECTION_IMPACT = _with(CURRENT_MATCHES_CTE, _state_cte("f", "min"), _state_cte("n", "max")) + """
SELECT coalesce(f.fullname, n.fullname) AS fullname, coalesce(f.Season, n.Season) AS Season,
       coalesce(f.appearances, 0) AS appearances_first, f.minutes AS minutes_first, f.goals AS goals_first,
       f.assists AS assists_first, coalesce(n.appearances, 0) AS appearances_now, n.minutes AS minutes_now,
       n.goals AS goals_now, n.assists AS assists_now
FROM f FULL JOIN n ON f.fullname = n.fullname AND f.Season IS NOT DISTINCT FROM n.Season
WHERE (coalesce(f.appearances, 0), f.minutes, f.goals, f.assists)
      IS DISTINCT FROM (coalesce(n.appearances, 0), n.minutes, n.goals, n.assists)"""


def oracle_sql_texts() -> dict[str, str]:
    """Query name -> SQL statement, for every query stated here."""
    return {
        "dim_match": DIM_MATCH,
        "dim_player": DIM_PLAYER,
        "dim_club": DIM_CLUB,
        "dim_goalkeeper": DIM_GOALKEEPER,
        "fact_player": FACT_PLAYER,
        "fact_goalkeeper": FACT_GOALKEEPER,
        "dim_date": DIM_DATE,
        "dim_date_observed": DIM_DATE_OBSERVED,
        "range_source": RANGE_SOURCE,
        "keyed_player_appearances": KEYED_PLAYER_APPEARANCES,
        "keyed_keeper_appearances": KEYED_KEEPER_APPEARANCES,
        "fact_player_all_matches": FACT_PLAYER_ALL_MATCHES,
        "fact_keeper_all_matches": FACT_KEEPER_ALL_MATCHES,
        "match_results": MATCH_RESULTS,
        "season_trends": SEASON_TRENDS,
        "league_table": LEAGUE_TABLE,
        "head_to_head": HEAD_TO_HEAD,
        "home_away_split": HOME_AWAY_SPLIT,
        "club_form_rolling": CLUB_FORM_ROLLING,
        "unbeaten_runs": UNBEATEN_RUNS,
        "coach_tenures": COACH_TENURES,
        "attendance_by_stadium": ATTENDANCE_BY_STADIUM,
        "fixture_congestion": FIXTURE_CONGESTION,
        "player_statistics": PLAYER_STATISTICS,
        "goalkeeper_trends": GOALKEEPER_TRENDS,
        "fact_player_season": FACT_PLAYER_SEASON,
        "top_scorers": TOP_SCORERS,
        "per90_leaderboard": PER90_LEADERBOARD,
        "penalty_record": PENALTY_RECORD,
        "keeper_penalty_record": KEEPER_PENALTY_RECORD,
        "player_career_summary": PLAYER_CAREER_SUMMARY,
        "xg_overperformance": XG_OVERPERFORMANCE,
        "keeper_clean_sheets": KEEPER_CLEAN_SHEETS,
        "discipline_by_club_season": DISCIPLINE_BY_CLUB_SEASON,
        "referee_discipline": REFEREE_DISCIPLINE,
        "squad_usage": SQUAD_USAGE,
        "consecutive_start_streaks": CONSECUTIVE_START_STREAKS,
        "current_match_rows": CURRENT_MATCH_ROWS,
        "current_player_rows": CURRENT_PLAYER_ROWS,
        "current_keeper_rows": CURRENT_KEEPER_ROWS,
        "current_rows_as_of": CURRENT_ROWS_AS_OF,
        "match_row_history": MATCH_ROW_HISTORY,
        "row_ids": ROW_IDS,
        "first_rows": FIRST_ROWS,
        "dense_rank_global": DENSE_RANK_GLOBAL,
        "count_rows": COUNT_ROWS,
        "distinct_keys": DISTINCT_KEYS,
        "deduplicate_rows": DEDUPLICATE_ROWS,
        "rows_with_nulls": ROWS_WITH_NULLS,
        "quarantine_match_feed": QUARANTINE_MATCH_FEED,
        "quarantine_player_feed": QUARANTINE_PLAYER_FEED,
        "quarantine_keeper_feed": QUARANTINE_KEEPER_FEED,
        "feed_profile": FEED_PROFILE,
        "date_bounds": DATE_BOUNDS,
        "check_unique_key": CHECK_UNIQUE_KEY,
        "check_key_coverage": CHECK_KEY_COVERAGE,
        "late_deliveries": LATE_DELIVERIES,
        "redelivery_audit": REDELIVERY_AUDIT,
        "viewpoint_reconciliation": VIEWPOINT_RECONCILIATION,
        "goals_reconciliation": GOALS_RECONCILIATION,
        "keeper_player_consistency": KEEPER_PLAYER_CONSISTENCY,
        "captaincy_check": CAPTAINCY_CHECK,
        "namesake_collisions": NAMESAKE_COLLISIONS,
        "join_mixed_dates": JOIN_MIXED_DATES,
        "sql_over_views": SQL_OVER_VIEWS,
        "full_name": FULL_NAME,
        "full_name_strict": FULL_NAME_STRICT,
        "name_variant_groups": NAME_VARIANT_GROUPS,
        "opponent_name_mismatches": OPPONENT_NAME_MISMATCHES,
        "parse_feed_dates": PARSE_FEED_DATES,
        "rank_dates_within_player": RANK_DATES_WITHIN_PLAYER,
        "complete_match_rows": COMPLETE_MATCH_ROWS,
        "starting_partnerships": STARTING_PARTNERSHIPS,
        "correction_impact": CORRECTION_IMPACT,
    }
