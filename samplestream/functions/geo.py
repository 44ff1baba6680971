"""British National Grid coordinates: latitude/longitude and 10 km grid cells.

Latitude and longitude come from the Ordnance Survey inverse transverse
Mercator series on the Airy 1830 ellipsoid with no datum shift, so results are
on the grid's own survey datum (about 100 m from WGS84).  The footpoint
latitude is found by fixed-point iteration; each round shrinks the error by a
factor of about 1e-3, so a fixed number of rounds reaches the converged value.
Every round is its own projection so the expression tree stays linear in size
and inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplestream.functions.numbers import clean_double, is_finite, to_long

# Airy 1830 ellipsoid and National Grid projection constants.
A = 6377563.396
B = 6356256.909
F0 = 0.9996012717
LAT0 = math.radians(49.0)
LON0 = math.radians(-2.0)
E0 = 400000.0
N0 = -100000.0
E2 = 1.0 - (B * B) / (A * A)
N = (A - B) / (A + B)

FOOTPOINT_ROUNDS = 7
GRID_CELL_METRES = 10000


def _meridional_arc(phi: Column) -> Column:
    """Meridional arc from the true origin to ``phi``.

    The double and triple angles use multiple-angle identities, so each call
    needs four trigonometric evaluations instead of eight.
    """
    n, n2, n3 = N, N * N, N * N * N
    d = phi - F.lit(LAT0)
    s = phi + F.lit(LAT0)
    sd, cd, cs = F.sin(d), F.cos(d), F.cos(s)
    sin2d = F.lit(2.0) * sd * cd
    cos2s = F.lit(2.0) * cs * cs - F.lit(1.0)
    sin3d = sd * (F.lit(3.0) - F.lit(4.0) * sd * sd)
    cos3s = cs * (F.lit(4.0) * cs * cs - F.lit(3.0))
    return F.lit(B * F0) * (
        F.lit(1 + n + 1.25 * n2 + 1.25 * n3) * d
        - F.lit(3 * n + 3 * n2 + 21.0 / 8 * n3) * sd * cs
        + F.lit(15.0 / 8 * n2 + 15.0 / 8 * n3) * sin2d * cos2s
        - F.lit(35.0 / 24 * n3) * sin3d * cos3s
    )


def coordinate_value(text: Column) -> Column:
    """A grid coordinate text read as a finite double; commas make it unreadable."""
    d = clean_double(text, drop_commas=False)
    return F.when(is_finite(d), d)


def position_value(text: Column, cleaned: Column) -> Column:
    """:func:`coordinate_value` of a text whose :func:`clean_double` is already known."""
    return F.when(is_finite(cleaned) & ~text.contains(","), cleaned)


def with_lat_lon(df: DataFrame, easting_text: str, northing_text: str,
                 lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add latitude and longitude (degrees) computed from two coordinate text columns."""
    tmp = "__geo_"
    out = df.withColumns({
        tmp + "e": coordinate_value(F.col(easting_text)),
        tmp + "n": coordinate_value(F.col(northing_text)),
    })
    return with_lat_lon_values(out, tmp + "e", tmp + "n", lat, lon)


def with_lat_lon_values(df: DataFrame, easting: str, northing: str,
                        lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add latitude and longitude from two finite-or-null double coordinate columns."""
    tmp = "__geo_"
    e, n, phi = easting, northing, tmp + "phi"
    out = df
    out = out.withColumn(phi, F.when(F.col(e).isNotNull() & F.col(n).isNotNull(), F.lit(LAT0)))
    for _ in range(FOOTPOINT_ROUNDS):
        p = F.col(phi)
        out = out.withColumn(phi, p + (F.col(n) - F.lit(N0) - _meridional_arc(p)) / F.lit(A * F0))
    out = out.withColumns({
        tmp + "sin": F.sin(F.col(phi)),
        tmp + "tan": F.tan(F.col(phi)),
        tmp + "sec": F.lit(1.0) / F.cos(F.col(phi)),
        tmp + "de": F.col(e) - F.lit(E0),
    })
    sin_p, tan_p, sec_p, de = (F.col(tmp + x) for x in ("sin", "tan", "sec", "de"))
    base = F.lit(1.0) - F.lit(E2) * sin_p * sin_p
    out = out.withColumns({
        tmp + "nu": F.lit(A * F0) / F.sqrt(base),
        tmp + "rho": F.lit(A * F0 * (1 - E2)) / F.pow(base, F.lit(1.5)),
    })
    nu, rho = F.col(tmp + "nu"), F.col(tmp + "rho")
    eta2 = nu / rho - F.lit(1.0)
    t2 = tan_p * tan_p
    t4 = t2 * t2
    t6 = t4 * t2
    vii = tan_p / (F.lit(2.0) * rho * nu)
    viii = tan_p / (F.lit(24.0) * rho * F.pow(nu, 3)) * (F.lit(5.0) + F.lit(3.0) * t2 + eta2 - F.lit(9.0) * t2 * eta2)
    ix = tan_p / (F.lit(720.0) * rho * F.pow(nu, 5)) * (F.lit(61.0) + F.lit(90.0) * t2 + F.lit(45.0) * t4)
    x = sec_p / nu
    xi = sec_p / (F.lit(6.0) * F.pow(nu, 3)) * (nu / rho + F.lit(2.0) * t2)
    xii = sec_p / (F.lit(120.0) * F.pow(nu, 5)) * (F.lit(5.0) + F.lit(28.0) * t2 + F.lit(24.0) * t4)
    xiia = sec_p / (F.lit(5040.0) * F.pow(nu, 7)) * (
        F.lit(61.0) + F.lit(662.0) * t2 + F.lit(1320.0) * t4 + F.lit(720.0) * t6)
    phi_out = F.col(phi) - vii * F.pow(de, 2) + viii * F.pow(de, 4) - ix * F.pow(de, 6)
    lam_out = F.lit(LON0) + x * de - xi * F.pow(de, 3) + xii * F.pow(de, 5) - xiia * F.pow(de, 7)
    out = out.withColumns({lat: F.degrees(phi_out), lon: F.degrees(lam_out)})
    # A NaN from absurd inputs never leaks out as a position.
    out = out.withColumns({
        lat: F.when(is_finite(F.col(lat)) & is_finite(F.col(lon)), F.col(lat)),
        lon: F.when(is_finite(F.col(lat)) & is_finite(F.col(lon)), F.col(lon)),
    })
    return out.drop(*[c for c in out.columns if c.startswith(tmp)])


# The published seven-parameter shift from the survey's datum to WGS84: metres, scale, radians; and the WGS84 ellipsoid.
SHIFT_X, SHIFT_Y, SHIFT_Z = 446.448, -125.157, 542.060
SHIFT_SCALE = 1 - 0.0000204894
TURN_X, TURN_Y, TURN_Z = (math.radians(seconds / 3600) for seconds in (0.1502, 0.2470, 0.8421))
WGS84_A, WGS84_B = 6378137.0, 6356752.3142


def with_wgs84(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Move a position on the survey's own datum, at height 0, to WGS84.

    The way leads through Cartesian coordinates.  Bowring's formula turns them
    back into a latitude, near the ground right to far less than a millimetre.
    """
    phi, lam = F.radians(lat), F.radians(lon)
    nu = F.lit(A) / F.sqrt(F.lit(1.0) - F.lit(E2) * F.sin(phi) * F.sin(phi))
    out = df.withColumns({"__x": nu * F.cos(phi) * F.cos(lam), "__y": nu * F.cos(phi) * F.sin(lam), "__z": nu * F.lit(1 - E2) * F.sin(phi)})
    x, y, z = F.col("__x"), F.col("__y"), F.col("__z")
    out = out.withColumns({"__wx": F.lit(SHIFT_X) + SHIFT_SCALE * x - TURN_Z * y + TURN_Y * z,
                           "__wy": F.lit(SHIFT_Y) + TURN_Z * x + SHIFT_SCALE * y - TURN_X * z,
                           "__wz": F.lit(SHIFT_Z) - TURN_Y * x + TURN_X * y + SHIFT_SCALE * z})
    x, y, z = F.col("__wx"), F.col("__wy"), F.col("__wz")
    out = out.withColumn("__p", F.sqrt(x * x + y * y)).withColumn("__t", F.atan2(z * WGS84_A, F.col("__p") * WGS84_B))
    high = z + (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B * F.pow(F.sin("__t"), F.lit(3.0))
    flat = F.col("__p") - (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_A * F.pow(F.cos("__t"), F.lit(3.0))
    return out.withColumns({lat: F.degrees(F.atan2(high, flat)), lon: F.degrees(F.atan2(y, x))}) \
        .drop("__x", "__y", "__z", "__wx", "__wy", "__wz", "__p", "__t")


def grid_cell(easting_text: Column, northing_text: Column) -> Column:
    """``E{e}_N{n}``: each coordinate truncated to an integer, floored to 10 km."""
    return grid_cell_of_values(coordinate_value(easting_text), coordinate_value(northing_text))


def grid_cell_of_values(easting: Column, northing: Column) -> Column:
    """Grid cell name from finite-or-null double coordinates."""
    e = to_long(easting)
    n = to_long(northing)
    size = F.lit(GRID_CELL_METRES)
    cell_e = e - F.pmod(e, size)
    cell_n = n - F.pmod(n, size)
    return F.when(e.isNotNull() & n.isNotNull(),
                  F.concat(F.lit("E"), cell_e.cast("string"), F.lit("_N"), cell_n.cast("string")))
