"""Quality checks return outcomes; quarantine routes every row exactly once."""

from __future__ import annotations

from pyspark.sql import functions as F
from matchmart.plans.audits import check_unique_key, redelivery_audit, route_quarantine, with_reason
from matchmart.sources.tables import WRITERS, write_cut
from tests.conftest import feed_rows, utc


def test_check_unique_key_on_raw_and_current(spark):
    rows = [{"Club": "A", "Season": "s", "HoAw": "home", "Date": "2019-1-5", "Loaded": utc(2019, 1, 5)},
            {"Club": "A", "Season": "s", "HoAw": "home", "Date": "2019-01-05", "Loaded": utc(2019, 1, 6)},
            {"Club": "A", "Season": "s", "HoAw": "home", "Date": "TBD", "Loaded": utc(2019, 1, 6)}]
    got = {r.input_name: tuple(r)[1:] for r in check_unique_key(feed_rows(spark, "match_feed", rows)).collect()}
    assert got == {"raw": (3, 1, 1, False), "current": (1, 0, 1, True)}


def test_first_failed_rule_and_routing(spark, scratch_dir):
    rows = [
        {"Club": "A", "Season": "s", "HoAw": "home", "Date": "2019-1-5", "TeamScore": 1,
         "OpponentScore": 0, "Loaded": utc(2019, 1, 5)},                       # clean
        {"Club": "A", "Season": "s", "HoAw": "Home ", "Date": "bad", "TeamScore": 1,
         "Loaded": utc(2019, 1, 5)},                                            # bad date first
        {"Club": "A", "Season": "s", "HoAw": "neutral", "Date": "2019-1-6", "Loaded": utc(2019, 1, 6)},
        {"Club": "A", "Season": "s", "HoAw": " Home", "Date": "2019-1-7", "TeamScore": 2,
         "Loaded": utc(2019, 1, 7)},                                            # half score
        {"Club": "A", "Season": "s", "HoAw": "away", "Date": "2019-1-8", "TeamScore": 1,
         "OpponentScore": 1, "Attendance": -5, "Loaded": utc(2019, 1, 8)},     # negative crowd
    ]
    checked = with_reason(feed_rows(spark, "match_feed", rows), "match_feed")
    assert [r.reason for r in checked.collect()] == [None, "bad_date", "bad_venue", "half_score", "negative"]
    paths = route_quarantine(checked, f"{scratch_dir}/routed")
    clean = spark.read.parquet(paths["clean"])
    held = spark.read.parquet(paths["quarantine"])
    assert clean.count() == 1 and held.count() == 4
    assert held.filter(F.col("reason").isNull()).count() == 0


def test_appearance_rules_in_order(spark):
    base = {"Club": "A", "LastName": "Doe", "FirstName": "J", "Date": "3/1/2020", "Start": 1,
            "Min": 90, "Loaded": utc(2020, 3, 2)}
    players = [
        base,
        dict(base, Date="2020-03-01", LastName=" "),          # bad date comes first
        dict(base, LastName=" ", FirstName=None),             # no name
        dict(base, Min=None),                                 # bad minutes
        dict(base, Min=131),
        dict(base, S=1, SoT=2),                               # more on target than shots
        dict(base, G=0, PK=1, PKA=1),                         # penalty goal without a goal
        dict(base, YK=-1),
        dict(base, S=None, SoT=3, G=None),                    # nulls pass the count rule
    ]
    got = [r.reason for r in with_reason(feed_rows(spark, "player_apps", players), "player_apps").collect()]
    assert got == [None, "bad_date", "no_name", "bad_minutes", "bad_minutes", "bad_counts",
                   "bad_counts", "bad_counts", None]
    keepers = [
        dict(base, SoTA=3, GA=1, Saves=1),                    # SoTA need not be GA + Saves
        dict(base, PKatt=1, PKA=2),
        dict(base, PKatt=None, PKm=1),
        dict(base, Saves=-2),
    ]
    got = [r.reason for r in with_reason(feed_rows(spark, "keeper_apps", keepers), "keeper_apps").collect()]
    assert got == [None, "bad_counts", None, "bad_counts"]


def test_late_delivery_boundary_uses_utc_calendar_days(spark):
    from matchmart.plans.audits import join_mixed_dates, late_deliveries

    rows = [
        {"Club": "A", "Season": "s", "HoAw": "home", "Date": "2020-1-1", "Loaded": utc(2020, 1, 8, 23, 59)},
        {"Club": "B", "Season": "s", "HoAw": "home", "Date": "2020-1-1", "Loaded": utc(2020, 1, 9, 0, 1)},
        {"Club": "B", "Season": "s", "HoAw": "home", "Date": "2020-1-1", "Loaded": utc(2020, 2, 1)},
        {"Club": "C", "Season": "s", "HoAw": "home", "Date": "junk", "Loaded": utc(2021, 1, 1)},
    ]
    matches = feed_rows(spark, "match_feed", rows)
    got = [(r.Club, r.days_late) for r in late_deliveries(matches, "match_feed").collect()]
    assert got == [("B", 8)]
    keepers = feed_rows(spark, "keeper_apps", [
        {"Club": "B", "LastName": "K", "Date": "1/1/2020", "Start": 1, "Min": 90, "Loaded": utc(2020, 1, 2)},
        {"Club": "C", "LastName": "K", "Date": "junk", "Start": 1, "Loaded": utc(2020, 1, 2)}])
    joined = sorted((r.Club, r.LastName) for r in join_mixed_dates(matches, keepers).collect())
    assert joined == [("A", None), ("B", "K"), ("B", "K"), ("C", None)]


def test_a_cut_table_takes_one_writer_a_value(spark, scratch_dir):
    before = spark.conf.get(WRITERS)
    write_cut(spark.range(10).selectExpr("id", "id % 3 as part"), scratch_dir, "part")
    assert spark.read.parquet(scratch_dir).where("part = 1").count() == 3
    assert spark.conf.get(WRITERS) == before


def test_redeliveries_are_counted_after_one_shuffle_of_rows(spark, capsys):
    first = {"Club": "A", "LastName": "Varenko", "Date": "8/10/2019", "Start": 1, "Loaded": utc(2019, 8, 11)}
    rows = [first, first, dict(first, Loaded=utc(2019, 9, 1)), dict(first, Date="soon"), dict(first, Date="8/17/2019")]
    audit = redelivery_audit(feed_rows(spark, "player_apps", rows), "player_apps")
    assert [tuple(r) for r in audit.collect()] == [("player_apps", "A", 5, 4, 2, 1, 1)]
    capsys.readouterr()
    redelivery_audit(feed_rows(spark, "player_apps", rows), "player_apps").explain()
    assert capsys.readouterr().out.count("Exchange") == 2
