"""Pairs of events that are close in both place and time, found per region and period.

``in_regions`` deals events to regions of the earth and periods of time; ``earlier_nearby`` finds the pairs of one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_METRES = 6_371_000.0
#: Edge of a region in search radii, and length of a period in search spans. Events near a border are copied to the
#: other side, about one in five with these values.
REGION_RADII = 64
PERIOD_SPANS = 13
#: Events that look for others at a time, and pairs whose distance is taken at a time.
ASKING_ROWS = 50_000
PAIRS = 1_000_000


def in_regions(events: DataFrame, span: int, metres: float) -> DataFrame:
    """``events(sec, lat, lon, ...)`` with ``region``, ``period`` and ``home``.

    Regions are cubes that the sphere runs through, so neither poles nor the date line need care. Every event has one row
    with ``home`` true; the others put it into each region and period from which it can be seen, within ``metres`` and up to
    ``span`` seconds later.
    """
    edge, reach = REGION_RADII * metres, 1.001 * metres
    side = int(2 * EARTH_METRES / edge) + 4
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    cell = lambda at: F.floor((at + EARTH_METRES) / edge).cast("long")
    period = lambda at: F.floor(at / (PERIOD_SPANS * span)).cast("long")
    out = events.withColumns({name: EARTH_METRES * at for name, at in axes.items()})
    home: Column = F.lit(True)
    for name in axes:
        out = out.withColumn(f"{name}c", F.explode(F.sequence(cell(F.col(name) - reach), cell(F.col(name) + reach))))
        home = home & (F.col(f"{name}c") == cell(F.col(name)))
    out = out.withColumn("period", F.explode(F.sequence(period(F.col("sec")), period(F.col("sec") + span))))
    region = (F.col("_xc") * side + F.col("_yc")) * side + F.col("_zc")
    return out.select(*events.columns, region.alias("region"), "period", (home & (F.col("period") == period(F.col("sec")))).alias("home"))


def earlier_nearby(sec: np.ndarray, lat: np.ndarray, lon: np.ndarray, asking: np.ndarray, span: int,
                   metres: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of indices ``(asking, earlier)``, each once: at most ``span`` seconds before and ``metres`` away on the sphere.

    Events are sorted by square and time, so that an event's candidates are nine short stretches.
    """
    if not len(asking):
        return
    height = np.degrees(metres / EARTH_METRES) * 1.001
    top = np.abs(lat).max() + height
    # Around a pole all longitudes are close: one column.
    east = (lon - lon[0] + 540) % 360 - 180 if top < 88 else np.zeros(len(lon))
    width = height / np.cos(np.radians(min(top, 88))) * 1.001
    row, column = ((x - x.min()) // w for x, w in ((lat, height), (east, width)))
    columns, at = int(column.max()) + 3, sec - sec.min()
    ticks = int(at.max()) + 1
    key = ((row.astype(np.int64) + 1) * columns + column.astype(np.int64) + 1) * ticks + at
    order = np.argsort(key)
    ordered = key[order]
    beside = np.array([i * columns + j for i in (-1, 0, 1) for j in (-1, 0, 1)]) * ticks
    phi, theta = np.radians(lat), np.radians(lon)
    for some in (asking[i: i + ASKING_ROWS] for i in range(0, len(asking), ASKING_ROWS)):
        until = key[some][:, None] + beside
        first = np.searchsorted(ordered, until - np.minimum(at[some], span)[:, None]).ravel()
        sizes = np.searchsorted(ordered, until).ravel() - first
        ends = np.cumsum(sizes)
        cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], PAIRS), "right"), len(ends)))
        for a, b in zip([0, *cuts], cuts):
            n = sizes[a:b]
            one = some[np.repeat(np.arange(a, b) // len(beside), n)]
            other = order[np.repeat(first[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            chord = np.sin((phi[one] - phi[other]) / 2) ** 2 + np.cos(phi[one]) * np.cos(phi[other]) * np.sin(
                (theta[one] - theta[other]) / 2) ** 2
            close = 2 * EARTH_METRES * np.arcsin(np.sqrt(np.minimum(chord, 1))) <= metres
            yield one[close], other[close]
