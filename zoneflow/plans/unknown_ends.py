"""Sharing trips with one unknown end out over the zones that they probably joined.

A pair of zones gets its part of the trips from its origin to nowhere known, and of those from nowhere known
to its destination. With a share a of its origin's and b of its destination's row that are unknown at the other
end, a pair with t known trips stands for t / (1 - a - b). The shares are where a convex function of them is
least, which Newton's method finds in a few steps.

Trips are summed by pair first. So a year and service is at most the square of the number of zones, however many
trips there are, and each is solved by a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.operators.counts import pair_counts
from zoneflow.plans.common import load_trips
from zoneflow.session import ship_package

UNKNOWN_ZONE = 264
NEWTON_STEPS = 200
# A step that changes the function by less than this, relative to the trips, is the last.
LEAST_GAIN = 1e-24


def unknown_shares(known: np.ndarray, rows: np.ndarray, cols: np.ndarray, outgoing: np.ndarray, incoming: np.ndarray) -> np.ndarray:
    """Share of every origin's, then every destination's estimated trips whose other end is unknown.

    ``known`` holds the trips of each pair, ``rows`` and ``cols`` its origin and destination by number, ``outgoing``
    and ``incoming`` the trips with only that origin or destination.
    """
    n, half = len(outgoing) + len(incoming), len(outgoing)
    given = np.concatenate([outgoing, incoming]).astype(float)
    total = known.sum() + given.sum()
    full = np.concatenate([np.bincount(rows, known, half), np.bincount(cols, known, n - half)])
    shares, free = given / (full + given) / 2, given > 0

    def cost(x: np.ndarray) -> float:
        left = 1 - x[rows] - x[half + cols]
        if left.min() <= 0 or (x[free] <= 0).any():
            return np.inf
        return -(known @ np.log(left)) - given[free] @ np.log(x[free])

    for _ in range(NEWTON_STEPS if free.any() else 0):
        left = 1 - shares[rows] - shares[half + cols]
        first, second = known / left, known / left ** 2
        gradient = np.concatenate([np.bincount(rows, first, half), np.bincount(cols, first, n - half)])
        gradient[free] -= given[free] / shares[free]
        curve = np.zeros((n, n))
        np.add.at(curve, (rows, half + cols), second)
        curve += curve.T
        curve[np.arange(n), np.arange(n)] = np.concatenate([np.bincount(rows, second, half), np.bincount(cols, second, n - half)])
        curve = curve[np.ix_(free, free)] + np.diag(given[free] / shares[free] ** 2)
        step = np.zeros(n)
        step[free] = -np.linalg.solve(curve, gradient[free])
        gain, size, now = -(gradient @ step), 1.0, cost(shares)
        # Close to the end the cost can't tell steps apart, and whole ones are right.
        while gain > 1e-9 * total and cost(shares + size * step) > now - size * gain / 4:
            size /= 2
        while not np.isfinite(cost(shares + size * step)):
            size /= 2
        shares = shares + size * step
        if gain <= LEAST_GAIN * total:
            break
    return shares


def _estimate(counts: pd.DataFrame) -> pd.DataFrame:
    """The pairs of one year and service with their estimated trips."""
    pairs = counts[counts.pu_id.notna() & counts.do_id.notna()]
    origins, destinations = np.unique(pairs.pu_id.astype("int64")), np.unique(pairs.do_id.astype("int64"))
    rows, cols = np.searchsorted(origins, pairs.pu_id), np.searchsorted(destinations, pairs.do_id)
    only = lambda end, other, zones: (counts[counts[other].isna() & counts[end].notna()].set_index(end).trips
                                      .reindex(zones, fill_value=0).to_numpy(float))
    known = pairs.trips.to_numpy(float)
    if len(pairs):
        shares = unknown_shares(known, rows, cols, only("pu_id", "do_id", origins), only("do_id", "pu_id", destinations))
        known = known / (1 - shares[rows] - shares[len(origins) + cols])
    return pairs.assign(estimated_trips=known)


def estimate_unknown_trip_ends(spark: SparkSession, root: str, trips: DataFrame | None = None) -> DataFrame:
    """Trips per year, service and pair of zones, and with their part of the trips that have one unknown end.

    An end is unknown when it is null or the zone that stands for unknown. A zone's trips to or from unknown ends are
    divided among its pairs in proportion to their estimated trips. Trips whose known end is in no pair are left out.
    """
    ship_package(spark)
    end = lambda name: F.when(F.col(name) != UNKNOWN_ZONE, F.col(name)).alias(name)
    counts = pair_counts(load_trips(spark, root, trips), ["year", "service", end("pu_id"), end("do_id")])
    return counts.groupBy("year", "service").applyInPandas(
        _estimate, "year int, service string, pu_id long, do_id long, trips long, estimated_trips double")
