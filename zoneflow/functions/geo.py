"""Map projection and distance expressions.

Zone polygons are stored in US survey feet of a Lambert conformal conic
projection with two standard parallels on the GRS 80 ellipsoid. The inverse
projection (Snyder, Map Projections: A Working Manual, USGS Professional
Paper 1395, chapter 15) is plain column arithmetic; latitude is found by
fixed-point iteration, each round its own expression step so that the
expression tree stays linear in the number of rounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Projection of the zone polygons: GRS 80 ellipsoid; standard parallels
# 40 deg 40 min and 41 deg 02 min N; origin 40 deg 10 min N, 74 deg W;
# false easting 984250 ft, false northing 0; US survey foot in metres.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
LCC_LAT1_DEG = 40 + 40 / 60
LCC_LAT2_DEG = 41 + 2 / 60
LCC_LAT0_DEG = 40 + 10 / 60
LCC_LON0_DEG = -74.0
FALSE_EASTING_FT = 984250.0
FALSE_NORTHING_FT = 0.0
US_SURVEY_FOOT_M = 0.3048006096012192

# Mean Earth radius for great-circle distances, km.
EARTH_RADIUS_KM = 6371.0088

LATITUDE_ROUNDS = 5


@dataclass(frozen=True)
class LambertConic:
    """Constants of an ellipsoidal Lambert conformal conic projection (2SP)."""

    a: float
    e: float
    n: float
    big_f: float
    rho0: float
    lon0: float
    false_easting: float
    false_northing: float
    unit: float

    @classmethod
    def two_parallels(cls, a: float, inv_f: float, lat1: float, lat2: float, lat0: float,
                      lon0: float, false_easting: float, false_northing: float,
                      unit: float) -> "LambertConic":
        f = 1.0 / inv_f
        e = math.sqrt(2 * f - f * f)

        def m(phi: float) -> float:
            return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

        def t(phi: float) -> float:
            s = e * math.sin(phi)
            return math.tan(math.pi / 4 - phi / 2) / ((1 - s) / (1 + s)) ** (e / 2)

        p1, p2, p0 = (math.radians(v) for v in (lat1, lat2, lat0))
        n = math.log(m(p1) / m(p2)) / math.log(t(p1) / t(p2))
        big_f = m(p1) / (n * t(p1) ** n)
        rho0 = a * big_f * t(p0) ** n
        return cls(a, e, n, big_f, rho0, math.radians(lon0), false_easting, false_northing, unit)

    def start(self, x: Column, y: Column) -> tuple[Column, Column, Column]:
        """(longitude in degrees, t, first latitude guess in radians) of projected ``x, y``."""
        big_x = (x - self.false_easting) * self.unit
        big_y = self.rho0 - (y - self.false_northing) * self.unit
        sign = 1.0 if self.n > 0 else -1.0
        rho = F.hypot(big_x, big_y) * sign
        theta = F.atan2(big_x * sign, big_y * sign)
        lon = F.degrees(theta / self.n + self.lon0)
        t = F.pow(rho / (self.a * self.big_f), 1.0 / self.n)
        phi = F.lit(math.pi / 2) - 2 * F.atan(t)
        return lon, t, phi

    def refine(self, t: Column, phi: Column) -> Column:
        """One fixed-point round of the latitude (radians)."""
        s = F.sin(phi) * self.e
        return F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - s) / (1 + s), self.e / 2))

    def inverse_point(self, point: Column) -> Column:
        """``struct(x, y)`` in projected units to ``struct(lon, lat)`` in degrees.

        Usable inside ``transform`` over arrays of points: the rounds are
        nested single-reference steps, each reading the previous struct.
        """
        lon, t, phi = self.start(point["x"], point["y"])
        cur = F.struct(lon.alias("lon"), t.alias("t"), phi.alias("phi"))
        return _iterate_struct(cur, self, LATITUDE_ROUNDS)


def _iterate_struct(cur: Column, proj: LambertConic, rounds: int) -> Column:
    # Each round wraps the previous struct in a one-element array so the
    # refined value is computed from a single reference to it.
    arr = F.array(cur)
    for _ in range(rounds):
        arr = F.transform(arr, lambda p: F.struct(
            p["lon"].alias("lon"), p["t"].alias("t"), proj.refine(p["t"], p["phi"]).alias("phi")))
    return F.transform(arr, lambda p: F.struct(p["lon"].alias("x"), F.degrees(p["phi"]).alias("y")))[0]


ZONE_PROJECTION = LambertConic.two_parallels(
    GRS80_A, GRS80_INV_F, LCC_LAT1_DEG, LCC_LAT2_DEG, LCC_LAT0_DEG, LCC_LON0_DEG,
    FALSE_EASTING_FT, FALSE_NORTHING_FT, US_SURVEY_FOOT_M)


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                    radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return 2 * radius_km * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; chord length orders pairs like great-circle distance."""
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)
