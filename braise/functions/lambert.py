"""Lambert conformal conic projections as native Spark column expressions.

Two French systems meet in the wildfire inputs: weather cells named in
Lambert II extended (EPSG:27572, NTF datum, Clarke 1880 IGN ellipsoid) and
survey plots in Lambert-93 (EPSG:2154, RGF93 datum, GRS80 ellipsoid).  Town
centres come as longitude and latitude.  The formulas follow the public
Lambert conformal conic definitions (IOGP Guidance Note 7-2; Snyder 1987),
written with the isometric latitude, and the three-parameter NTF to RGF93
datum shift.  Every stage is its own ``select``, so the chain runs as plain
column arithmetic on the executors with no Python in the loop.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ellipsoid:
    a: float
    e2: float

    @property
    def e(self) -> float:
        return math.sqrt(self.e2)

    @property
    def b(self) -> float:
        return self.a * math.sqrt(1.0 - self.e2)

    @staticmethod
    def from_inverse_flattening(a: float, inv_f: float) -> "Ellipsoid":
        f = 1.0 / inv_f
        return Ellipsoid(a, f * (2.0 - f))

    @staticmethod
    def from_axes(a: float, b: float) -> "Ellipsoid":
        return Ellipsoid(a, (a * a - b * b) / (a * a))


# Defining parameters of the two ellipsoids (public geodetic constants).
GRS80 = Ellipsoid.from_inverse_flattening(6378137.0, 298.257222101)
CLARKE_1880_IGN = Ellipsoid.from_axes(6378249.2, 6356515.0)

# Translation from NTF to RGF93 geocentric coordinates, in metres.
NTF_TO_RGF93_SHIFT = (-168.0, -60.0, 320.0)


def _isometric_latitude(phi: float, e: float) -> float:
    s = math.sin(phi)
    return math.atanh(s) - e * math.atanh(e * s)


def _m(phi: float, e2: float) -> float:
    return math.cos(phi) / math.sqrt(1.0 - e2 * math.sin(phi) ** 2)


@dataclass(frozen=True)
class LambertConic:
    """A Lambert conformal conic in the form x = Xs + R sin(g), y = Ys - R cos(g).

    ``R = C * exp(-n * L)`` with ``L`` the isometric latitude and
    ``g = n * (lon - lon0)``.
    """

    ellipsoid: Ellipsoid
    n: float
    c: float
    xs: float
    ys: float
    lon0: float  # radians east of Greenwich

    @staticmethod
    def two_parallels(ell: Ellipsoid, lat1: float, lat2: float, lat0: float, lon0: float,
                      false_easting: float, false_northing: float) -> "LambertConic":
        p1, p2, p0 = (math.radians(v) for v in (lat1, lat2, lat0))
        m1, m2 = _m(p1, ell.e2), _m(p2, ell.e2)
        l1, l2, l0 = (_isometric_latitude(p, ell.e) for p in (p1, p2, p0))
        n = (math.log(m1) - math.log(m2)) / (l2 - l1)
        c = ell.a * m1 * math.exp(n * l1) / n
        return LambertConic(ell, n, c, false_easting, false_northing + c * math.exp(-n * l0), math.radians(lon0))

    @staticmethod
    def one_parallel(ell: Ellipsoid, lat0: float, lon0: float, k0: float,
                     false_easting: float, false_northing: float) -> "LambertConic":
        p0 = math.radians(lat0)
        n = math.sin(p0)
        l0 = _isometric_latitude(p0, ell.e)
        c = k0 * ell.a * _m(p0, ell.e2) * math.exp(n * l0) / n
        return LambertConic(ell, n, c, false_easting, false_northing + c * math.exp(-n * l0), math.radians(lon0))

    # --- column expressions -------------------------------------------------

    def forward(self, lon_rad: Column, lat_rad: Column) -> tuple[Column, Column]:
        e = self.ellipsoid.e
        s = F.sin(lat_rad)
        iso = F.atanh(s) - F.lit(e) * F.atanh(F.lit(e) * s)
        r = F.lit(self.c) * F.exp(F.lit(-self.n) * iso)
        g = F.lit(self.n) * (lon_rad - F.lit(self.lon0))
        return F.lit(self.xs) + r * F.sin(g), F.lit(self.ys) - r * F.cos(g)

    def inverse_stages(self, df: DataFrame, x: str, y: str, lon_out: str, lat_out: str,
                       iterations: int = 6) -> DataFrame:
        """Add longitude and latitude in radians; each stage is its own projection."""
        dx = F.col(x) - F.lit(self.xs)
        dy = F.lit(self.ys) - F.col(y)
        tmp_iso = f"__iso_{lat_out}"
        out = df.withColumns({
            lon_out: F.lit(self.lon0) + F.atan2(dx, dy) / F.lit(self.n),
            tmp_iso: -F.log(F.hypot(dx, dy) / F.lit(self.c)) / F.lit(self.n),
        })
        e = self.ellipsoid.e
        out = out.withColumn(lat_out, F.asin(F.tanh(F.col(tmp_iso))))
        for _ in range(iterations):
            out = out.withColumn(
                lat_out, F.asin(F.tanh(F.col(tmp_iso) + F.lit(e) * F.atanh(F.lit(e) * F.sin(F.col(lat_out))))))
        return out.drop(tmp_iso)


# Lambert-93: GRS80, standard parallels 44 and 49 degrees, origin 46.5 N 3 E,
# false easting 700000 m, false northing 6600000 m.
LAMBERT_93 = LambertConic.two_parallels(GRS80, 44.0, 49.0, 46.5, 3.0, 700000.0, 6600000.0)

# Lambert II extended: Clarke 1880 IGN, origin 46.8 N on the Paris meridian
# (2 deg 20 min 14.025 s east of Greenwich), scale 0.99987742,
# false easting 600000 m, false northing 2200000 m.
LAMBERT_II_EXTENDED = LambertConic.one_parallel(
    CLARKE_1880_IGN, 46.8, 2.0 + 20.0 / 60.0 + 14.025 / 3600.0, 0.99987742, 600000.0, 2200000.0)


def reproject_lonlat(df: DataFrame, lon: str, lat: str, x_out: str = "X_L93", y_out: str = "Y_L93") -> DataFrame:
    """Project WGS84/GRS80 longitude and latitude in degrees to Lambert-93 metres.

    RGF93 and WGS84 agree to well under a metre, so no datum change is applied.
    Rows with a missing or NaN coordinate get NULL.
    """
    lon_c, lat_c = F.col(lon), F.col(lat)
    ok = lon_c.isNotNull() & lat_c.isNotNull() & ~F.isnan(lon_c) & ~F.isnan(lat_c)
    x, y = LAMBERT_93.forward(F.radians(lon_c), F.radians(lat_c))
    return df.withColumns({x_out: F.when(ok, x), y_out: F.when(ok, y)})


def reproject_lambert2e_to_l93(df: DataFrame, x: str, y: str, scale: float = 100.0,
                               x_out: str = "X_L93", y_out: str = "Y_L93") -> DataFrame:
    """Convert Lambert II extended coordinates (times ``scale`` metres) to Lambert-93 metres.

    Inverse Lambert II extended on Clarke 1880 IGN, geodetic to geocentric,
    the NTF to RGF93 translation, geocentric back to geodetic on GRS80
    (Bowring's formula), then forward Lambert-93.  Intended for the distinct
    cells of a grid, which are few, before they are joined to many points.
    """
    src, dst = CLARKE_1880_IGN, GRS80
    tx, ty, tz = NTF_TO_RGF93_SHIFT
    p = "__lam2e_"
    out = df.withColumns({f"{p}x": F.col(x) * F.lit(scale), f"{p}y": F.col(y) * F.lit(scale)})
    out = LAMBERT_II_EXTENDED.inverse_stages(out, f"{p}x", f"{p}y", f"{p}lon", f"{p}lat")
    lat, lon = F.col(f"{p}lat"), F.col(f"{p}lon")
    nu = F.lit(src.a) / F.sqrt(F.lit(1.0) - F.lit(src.e2) * F.sin(lat) * F.sin(lat))
    out = out.withColumn(f"{p}nu", nu)
    nu = F.col(f"{p}nu")
    out = out.withColumns({
        f"{p}gx": nu * F.cos(lat) * F.cos(lon) + F.lit(tx),
        f"{p}gy": nu * F.cos(lat) * F.sin(lon) + F.lit(ty),
        f"{p}gz": nu * F.lit(1.0 - src.e2) * F.sin(lat) + F.lit(tz),
    })
    gx, gy, gz = F.col(f"{p}gx"), F.col(f"{p}gy"), F.col(f"{p}gz")
    ep2 = dst.e2 / (1.0 - dst.e2)
    out = out.withColumns({
        f"{p}pp": F.hypot(gx, gy),
        f"{p}lon2": F.atan2(gy, gx),
    })
    pp = F.col(f"{p}pp")
    out = out.withColumn(f"{p}th", F.atan2(gz * F.lit(dst.a), pp * F.lit(dst.b)))
    th = F.col(f"{p}th")
    out = out.withColumn(
        f"{p}lat2",
        F.atan2(gz + F.lit(ep2 * dst.b) * F.pow(F.sin(th), 3), pp - F.lit(dst.e2 * dst.a) * F.pow(F.cos(th), 3)))
    fx, fy = LAMBERT_93.forward(F.col(f"{p}lon2"), F.col(f"{p}lat2"))
    out = out.withColumns({x_out: fx, y_out: fy})
    return out.drop(*[c for c in out.columns if c.startswith(p)])
