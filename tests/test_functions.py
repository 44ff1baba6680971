"""Edge cases of the column functions, worked out by hand from the cleaning rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from samplestream.functions.geo import grid_cell, with_lat_lon
from samplestream.functions.numbers import clean_double, to_int
from samplestream.functions.regions import producer_region
from samplestream.functions.times import parse_sample_time, utc_hour, utc_month, utc_weekday

NUMBERS = [
    (" 1,234.5 ", 1234.5, 1234), ("1,5", 15.0, 15), ("-1.9", -1.9, -1), ("0", 0.0, 0),
    ("1e3", 1000.0, 1000), ("1_000", 1000.0, 1000), ("", None, None), ("NULL", None, None),
    ("None", None, None), ("NaN", None, None), ("<0.5", None, None), ("1d", None, None),
    ("0x1p3", None, None), ("12 mg", None, None), ("\t7\t", 7.0, 7), ("-nan", None, None),
    ("3e9", 3e9, None), ("-2147483648.9", -2147483648.9, -2147483648), (None, None, None),
]


def test_clean_numbers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBERS], "t string")
    got = df.select(clean_double(F.col("t")).alias("d"), to_int(clean_double(F.col("t"))).alias("i")).collect()
    for (text, d, i), row in zip(NUMBERS, got):
        assert row.d == d and row.i == i, (text, row)
    inf = spark.createDataFrame([("inf",), ("-Infinity",)], "t string").select(
        clean_double(F.col("t")).alias("d"), to_int(clean_double(F.col("t"))).alias("i")).collect()
    assert inf[0].d == math.inf and inf[0].i is None
    assert inf[1].d == -math.inf and inf[1].i is None


TIMES = [
    ("2025-01-13T12:04:00", dt.datetime(2025, 1, 13, 12, 4)),
    ("2025-01-13 12:04:00", dt.datetime(2025, 1, 13, 12, 4)),
    ("20250113T120400", dt.datetime(2025, 1, 13, 12, 4)),
    ("2025-01-13T12:04:00Z", dt.datetime(2025, 1, 13, 12, 4)),
    ("2025-01-13T12:04:00+01:00", dt.datetime(2025, 1, 13, 12, 4)),
    ("2025-01-13", dt.datetime(2025, 1, 13)),
    ("2025-1-13", dt.datetime(2025, 1, 13)),
    ("2025-01-13T12:04", dt.datetime(2025, 1, 13, 12, 4)),
    ("2025-01-13T12:04:00.25", dt.datetime(2025, 1, 13, 12, 4, 0, 250000)),
    ("", None), ("2025", None), ("2025-01", None), ("13/01/2025", None), ("2025-02-30", None),
    (" 2025-01-13", None), ("2025-01-13 ", None), ("2025-W03-1", None), ("pending", None), (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_parse_sample_time_ignores_offsets_and_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
        ts = parse_sample_time(F.col("t"))
        rows = df.select(F.unix_micros(ts).alias("us"), utc_hour(ts).alias("h"),
                         utc_weekday(ts).alias("dow"), utc_month(ts).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for (text, expected), row in zip(TIMES, rows):
        if expected is None:
            assert row.us is None, text
        else:
            want = int((expected.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000)
            assert row.us == want, text
            assert (row.h, row.dow, row.m) == (expected.hour, expected.weekday(), expected.month), text


def test_producer_region_routing(spark):
    codes = [("AN-1", "AN"), ("SO-2", "SO"), ("SW-3", "SW"), ("NW-4", "NW"), ("TH-1", "MD"), ("MD-1", "MD"),
             ("an-1", "MD"), ("AN1", "MD"), ("", "MD"), (None, "MD"), (" AN-1", "MD")]
    df = spark.createDataFrame([(c,) for c, _ in codes], "c string")
    got = [r.r for r in df.select(producer_region(F.col("c")).alias("r")).collect()]
    assert got == [r for _, r in codes]


def _os_inverse(e, n):
    """Reference evaluation of the Ordnance Survey inverse projection, iterated to convergence."""
    a, b, f0 = 6377563.396, 6356256.909, 0.9996012717
    lat0, lon0, e0, n0 = math.radians(49), math.radians(-2), 400000.0, -100000.0
    e2 = 1 - b * b / (a * a)
    nn = (a - b) / (a + b)

    def arc(p):
        return b * f0 * ((1 + nn + 1.25 * nn ** 2 + 1.25 * nn ** 3) * (p - lat0)
                         - (3 * nn + 3 * nn ** 2 + 21 / 8 * nn ** 3) * math.sin(p - lat0) * math.cos(p + lat0)
                         + (15 / 8 * nn ** 2 + 15 / 8 * nn ** 3) * math.sin(2 * (p - lat0)) * math.cos(2 * (p + lat0))
                         - 35 / 24 * nn ** 3 * math.sin(3 * (p - lat0)) * math.cos(3 * (p + lat0)))

    phi = lat0
    while True:
        step = (n - n0 - arc(phi)) / (a * f0)
        phi += step
        if abs(step) < 1e-12:
            break
    s, t = math.sin(phi), math.tan(phi)
    nu = a * f0 / math.sqrt(1 - e2 * s * s)
    rho = a * f0 * (1 - e2) / (1 - e2 * s * s) ** 1.5
    eta2 = nu / rho - 1
    sec = 1 / math.cos(phi)
    de = e - e0
    lat = (phi - t / (2 * rho * nu) * de ** 2
           + t / (24 * rho * nu ** 3) * (5 + 3 * t * t + eta2 - 9 * t * t * eta2) * de ** 4
           - t / (720 * rho * nu ** 5) * (61 + 90 * t * t + 45 * t ** 4) * de ** 6)
    lon = (lon0 + sec / nu * de - sec / (6 * nu ** 3) * (nu / rho + 2 * t * t) * de ** 3
           + sec / (120 * nu ** 5) * (5 + 28 * t * t + 24 * t ** 4) * de ** 5
           - sec / (5040 * nu ** 7) * (61 + 662 * t * t + 1320 * t ** 4 + 720 * t ** 6) * de ** 7)
    return math.degrees(lat), math.degrees(lon)


def test_geolocate_matches_worked_examples_and_series(spark):
    pts = [("400000", "-100000"), ("651409.903", "313177.270"), ("550387", "345766"), ("100000", "1200000"),
           ("480,000", "240000"), ("", "240000"), ("nan", "1"), (None, "5"), ("inf", "5")]
    df = spark.createDataFrame(pts, "e string, n string")
    rows = with_lat_lon(df, "e", "n").collect()
    assert rows[0].latitude == pytest.approx(49.0, abs=1e-9) and rows[0].longitude == pytest.approx(-2.0, abs=1e-9)
    assert rows[1].latitude == pytest.approx(52.657570, abs=1e-6)
    assert rows[1].longitude == pytest.approx(1.717922, abs=1e-6)
    for (e, n), row in zip(pts[:4], rows[:4]):
        lat, lon = _os_inverse(float(e), float(n))
        assert row.latitude == pytest.approx(lat, abs=1e-9) and row.longitude == pytest.approx(lon, abs=1e-9)
    for row in rows[4:]:
        assert row.latitude is None and row.longitude is None


def test_grid_cells(spark):
    pts = [("480123", "240999", "E480000_N240000"), ("-1", "9999.9", "E-10000_N0"),
           ("480,000", "1", None), ("", "1", None), ("nan", "1", None), ("1", "inf", None),
           ("999999999999", "5", "E999999990000_N0")]
    df = spark.createDataFrame([(e, n) for e, n, _ in pts], "e string, n string")
    got = [r.g for r in df.select(grid_cell(F.col("e"), F.col("n")).alias("g")).collect()]
    assert got == [g for _, _, g in pts]
