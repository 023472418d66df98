"""Elapsed seconds, days and years on random timestamp pairs, against plain Python."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tripkit.functions.time import elapsed_days, elapsed_seconds, elapsed_years

moments = st.datetimes(min_value=dt.datetime(1999, 1, 1), max_value=dt.datetime(2031, 12, 31))


def _complete_years(a: dt.datetime, b: dt.datetime) -> int:
    if b < a:
        return -_complete_years(b, a)
    years = b.year - a.year
    if (b.month, b.day, b.time()) < (a.month, a.day, a.time()):
        years -= 1
    return years


def _truncate(micros: int, unit: int) -> int:
    return micros // unit if micros >= 0 else -((-micros) // unit)


def _expected(a, b):
    micros = (b - a) // dt.timedelta(microseconds=1)
    return _truncate(micros, 86_400_000_000), _complete_years(a, b), _truncate(micros, 1_000_000)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(moments, moments), min_size=50, max_size=200))
def test_elapsed_units_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = df.select(elapsed_days("a", "b"), elapsed_years("a", "b"), elapsed_seconds("a", "b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in got] == [_expected(a, b) for a, b in pairs]
