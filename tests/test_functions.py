"""Column functions: date parsing, display names, name folding, results."""

from __future__ import annotations

import datetime as dt

from matchmart.functions.dates import calendar_parts, days_late, normalize_date, parse_date, utc_date
from matchmart.functions.names import fold_name, full_name, full_name_strict, name_key
from tests.conftest import utc


def test_parse_date_accepts_unpadded_and_trims_spaces_only(spark):
    cases = [("2017-08-05", dt.date(2017, 8, 5)), ("2017-8-5", dt.date(2017, 8, 5)),
             (" 2017-8-5 ", dt.date(2017, 8, 5)), ("2019-02-30", None), ("TBD", None),
             ("", None), (None, None), ("2017-13-01", None), ("17-8-5", None),
             (" 2017-8-5", None), ("2020-02-29", dt.date(2020, 2, 29))]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_date("s", "yyyy-M-d")).collect()]
    assert got == [e for _, e in cases]


def test_parse_month_first_layout(spark):
    cases = [("5/9/2018", dt.date(2018, 5, 9)), ("05/09/2018", dt.date(2018, 5, 9)),
             ("2/30/2019", None), ("2018-05-09", None), ("13/1/2018", None), ("5/9/18", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_date("s", "M/d/yyyy")).collect()]
    assert got == [e for _, e in cases]


def test_normalize_and_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2023, 1, 1),)], "d date")
    rows = df.select(normalize_date("d"), *calendar_parts("d").values()).collect()
    assert tuple(rows[0]) == ("2024-02-29", 2024, 2, 29, 5, 1)   # a Thursday
    assert tuple(rows[1]) == ("2023-01-01", 2023, 1, 1, 1, 1)    # a Sunday counts as 1


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(utc(2020, 3, 1, 23, 30), dt.date(2020, 2, 20))], "ts timestamp, d date")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = df.select(utc_date("ts"), days_late("d", "ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(got) == (dt.date(2020, 3, 1), 10)


def test_full_names_skip_or_refuse_null_parts(spark):
    rows = [("Smith", "Ann"), ("Smith", None), (None, "Ann"), (None, None), ("", "Ann"),
            ("Smith ", "Ann")]
    df = spark.createDataFrame(rows, "LastName string, FirstName string")
    got = [tuple(r) for r in df.select(full_name(), full_name_strict()).collect()]
    assert got == [("Ann Smith", "Ann Smith"), ("Smith", None), ("Ann", None), ("", None),
                   ("Ann ", "Ann "), ("Ann Smith ", "Ann Smith ")]


def test_fold_name_unifies_case_spacing_and_composition(spark):
    # Decomposed accents, a no-break space and a trailing space (made up for the test).
    decomposed = "Jose\u0301\u00a0 Mu N\u0303ez "
    composed = "jos\u00e9 mu \u00f1ez"
    assert fold_name(decomposed) == fold_name(composed.upper()) == composed
    assert fold_name("\u0130stanbul")[0] == "i"
    df = spark.createDataFrame([(decomposed,), (None,)], "n string")
    assert [r[0] for r in df.select(name_key("n")).collect()] == [composed, None]
