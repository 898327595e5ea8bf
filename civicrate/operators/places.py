"""Places where points crowd together, found in cubes of a globe and linked into spots.

Points are put on a globe and into cubes, at any latitude. Each cube gets its own points
and those just outside, as two sides; many points are cut into blocks, so that a group stays small. Rows at
the same point are counted first and compared as one.

Within a group, points lie in narrow strips, sorted along them. Those within the search distance
of a point are a stretch of each strip, so most are counted by their places in the order. Only points near the
rim are compared one by one. Twice as many points in the same area so take about three times as long, not four.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicrate.operators.components import connected_components
from civicrate.plans.workspace import publish_new

EARTH_RADIUS = 6_371_000.0
BLOCK_POINTS = 500_000
RIM_PAIRS = 1 << 20
CUBE_DISTANCES = 5
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def degrees(text: str, limit: float) -> Column:
    """A plain decimal number within [-limit, limit], NULL for any other text."""
    value = F.when(F.col(text).rlike(DECIMAL_PATTERN), F.col(text).try_cast("double"))
    return F.when(value.between(-limit, limit), value)


def on_globe() -> list[Column]:
    """A point's three coordinates in metres."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [EARTH_RADIUS * axis for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def groups_of_near(points: DataFrame, metres: float) -> DataFrame:
    """Points (latitude, longitude, name, n) by cube and pair of blocks: ``asked`` ones in the cube, others up to ``metres`` around."""
    width, reach = metres * CUBE_DISTANCES, metres * 1.001
    inside = points.withColumns({k: F.floor(v / width) for k, v in zip("xyz", on_globe())})
    around = points.withColumns({k: F.sequence(F.floor((v - reach) / width), F.floor((v + reach) / width))
                                 for k, v in zip("xyz", on_globe())})
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(axis))
    sizes = around.groupBy("x", "y", "z").agg(F.ceil(F.count("*") / BLOCK_POINTS).alias("blocks"))
    both = inside.withColumn("asked", F.lit(True)).unionByName(around.withColumn("asked", F.lit(False)))
    own, every = F.pmod(F.xxhash64("latitude", "longitude"), "blocks"), F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    return both.join(sizes, ["x", "y", "z"]).withColumn("own", own).withColumn("other", F.explode(every)).select(
        "x", "y", "z", F.when(F.col("asked"), F.col("own")).otherwise(F.col("other")).alias("asked_block"),
        F.when(F.col("asked"), F.col("other")).otherwise(F.col("own")).alias("held_block"),
        "asked", "latitude", "longitude", "name", "n")


def distances(lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray) -> np.ndarray:
    """Great-circle distances in metres between points in radians."""
    half = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS * np.arcsin(np.sqrt(np.minimum(half, 1.0)))


class Strips:
    """Points of one group in strips of a plane that touches the globe, sorted along each strip."""

    def __init__(self, points: np.ndarray, metres: float):
        """``points`` has a latitude and a longitude in radians per column."""
        self.metres = metres
        self.slack = metres * (1e-6 + 200 * (metres / EARTH_RADIUS) ** 2)  # over what the plane shortens distances by
        lat, lon = points[:, 0]
        self.east = np.array([-np.sin(lon), np.cos(lon), 0.0])
        self.north = np.array([-np.sin(lat) * np.cos(lon), -np.sin(lat) * np.sin(lon), np.cos(lat)])
        along, across = self.on_plane(points)
        area = max(np.ptp(along), metres) * max(np.ptp(across), metres)
        self.width = float(np.clip(1.5 * np.sqrt(area / points.shape[1]), metres / 100, metres / 2))
        self.apart = 100 * metres  # between the strips' places in one common order
        self.order = self.order_of(points)
        self.points, self.along, self.across = points[:, self.order], along[self.order], across[self.order]
        self.keys = np.floor(self.across / self.width) * self.apart + self.along

    def on_plane(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lat, lon = points
        globe = EARTH_RADIUS * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
        return self.east @ globe, self.north @ globe

    def order_of(self, points: np.ndarray) -> np.ndarray:
        """The points' order by strip and along it. Those asked for in this order are found fastest."""
        along, across = self.on_plane(points)
        return np.argsort(np.floor(across / self.width) * self.apart + along, kind="stable")

    def near(self, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each strip around: first, own and end place of the stretch that is surely near each asked point."""
        along, across = self.on_plane(asked)
        surely, possibly = self.metres - self.slack, self.metres + self.slack
        for step in range(-int(possibly / self.width) - 1, int(possibly / self.width) + 2):
            strip = np.floor(across / self.width) + step
            low = strip * self.width - across
            high = low + self.width
            nearest = np.maximum(np.maximum(low, -high), 0)
            farthest = np.maximum(np.maximum(-low, high), self.width)
            middle = strip * self.apart + along
            outer = np.sqrt(np.maximum(possibly ** 2 - nearest ** 2, 0))
            inner = np.sqrt(np.maximum(surely ** 2 - farthest ** 2, 0))
            start, end = np.searchsorted(self.keys, middle - outer), np.searchsorted(self.keys, middle + outer, "right")
            own = np.searchsorted(self.keys, middle)
            some = (farthest < surely) & (surely > 0)
            first = np.where(some, np.searchsorted(self.keys, middle - inner), own)
            last = np.where(some, np.searchsorted(self.keys, middle + inner, "right"), own)
            yield first, own, last, self.rim(asked, along, across, np.concatenate([start, last]), np.concatenate([first, end]))

    def rim(self, asked: np.ndarray, along: np.ndarray, across: np.ndarray, start: np.ndarray,
            end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (asked, held) that are near, from two stretches per asked point whose points may be."""
        ends = np.cumsum(end - start)
        for begin in range(0, int(ends[-1]), RIM_PAIRS):
            until = min(begin + RIM_PAIRS, int(ends[-1]))
            stretch = np.repeat(np.arange(len(ends)), np.diff(np.clip(ends, begin, until), prepend=begin))
            held, place = (end - ends)[stretch] + np.arange(begin, until), stretch % len(along)
            flat = np.hypot(self.along[held] - along[place], self.across[held] - across[place])
            is_near = flat <= self.metres - self.slack
            close = np.flatnonzero(~is_near & (flat <= self.metres + self.slack))
            is_near[close] = distances(*asked[:, place[close]], *self.points[:, held[close]]) <= self.metres
            yield place[is_near], held[is_near]


def sides(group: pa.Table) -> list[tuple[np.ndarray, pa.Table]]:
    """The asked and the held points of a group, in radians, each with their rows."""
    asked = group.filter(group["asked"])
    held = group.filter(pa.compute.invert(group["asked"]))
    return [(np.radians(np.stack([t["latitude"].to_numpy(), t["longitude"].to_numpy()])), t) for t in (asked, held)]


def neighbour_counts(points: DataFrame, metres: float) -> DataFrame:
    """Points (latitude, longitude, name, n) with ``neighbours``, the sum of ``n`` of all at most ``metres`` away."""

    def count(group: pa.Table) -> pa.Table:
        (asked, rows), (held, others) = sides(group)
        total = np.zeros(len(rows), np.int64)
        if len(rows) and len(others):
            strips = Strips(held, metres)
            order = strips.order_of(asked)
            asked, rows = asked[:, order], rows.take(order)
            n = others["n"].to_numpy()[strips.order]
            before = np.concatenate([[0], np.cumsum(n)])
            for first, _, last, rim in strips.near(asked):
                total += before[last] - before[first]
                for place, other in rim:
                    np.add.at(total, place, n[other])
        return rows.select(["latitude", "longitude", "name", "n"]).append_column("neighbours", pa.array(total))

    schema = "latitude double, longitude double, name string, n bigint, neighbours bigint"
    return groups_of_near(points, metres).groupBy("x", "y", "z", "asked_block", "held_block").applyInArrow(count, schema) \
        .groupBy("latitude", "longitude", "name", "n").agg(F.sum("neighbours").alias("neighbours"))


def near_names(points: DataFrame, metres: float) -> DataFrame:
    """Links (a, b) between names of points (latitude, longitude, name, n) that join all points at most ``metres`` apart.

    A point is linked to the nearest on both sides in each strip, and neighbours in a strip to
    each other, so not every pair needs a link.
    """

    def link(group: pa.Table) -> pa.Table:
        (asked, rows), (held, others) = sides(group)
        found = []
        if len(rows) and len(others):
            strips = Strips(held, metres)
            order = strips.order_of(asked)
            asked, rows = asked[:, order], rows.take(order)
            names = pa.concat_arrays([*rows["name"].chunks, *others["name"].chunks]).dictionary_encode("encode")
            codes = names.indices.to_numpy().astype(np.int64)
            own_code, code = codes[:len(rows)], codes[len(rows):][strips.order]

            def add(a: np.ndarray, b: np.ndarray) -> None:
                found.append(np.unique((a * len(names.dictionary) + b)[a != b]))

            follows = np.diff(strips.keys) ** 2 + strips.width ** 2 <= (metres - strips.slack) ** 2
            add(code[:-1][follows], code[1:][follows])
            for first, own, last, rim in strips.near(asked):
                add(own_code[own > first], code[own[own > first] - 1])
                add(own_code[own < last], code[own[own < last]])
                for place, other in rim:
                    add(own_code[place], code[other])
        pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        if not len(pairs):
            return pa.table({"a": pa.array([], pa.string()), "b": pa.array([], pa.string())})
        return pa.table({side: names.dictionary.take(pa.array(codes)) for side, codes in
                         zip("ab", np.divmod(pairs, len(names.dictionary)))})

    return groups_of_near(points, metres).groupBy("x", "y", "z", "asked_block", "held_block").applyInArrow(link, "a string, b string")


def hot_spots(rows: DataFrame, metres: float = 200.0, times_average: int = 2) -> DataFrame:
    """Spots of rows (id, latitude, longitude) that have at least ``times_average`` times the mean number of neighbours.

    A row's neighbours are all rows at most ``metres`` away, itself included. Crowded
    rows linked by steps of at most that length form one spot, named after its smallest id.
    """
    spark = rows.sparkSession
    points = rows.where("latitude is not null and longitude is not null").groupBy("latitude", "longitude") \
        .agg(F.min("id").alias("name"), F.count("*").alias("n"))
    counted = neighbour_counts(publish_new(spark, points, "complaint_points"), metres)
    counted = publish_new(spark, counted, "point_neighbours")
    weight = F.col("n").cast("decimal(38,0)")
    total, all_neighbours = counted.agg(F.sum(weight), F.sum(weight * F.col("neighbours"))).first()
    if not total:
        total, all_neighbours = 1, 0
    is_crowded = F.col("neighbours") * F.lit(total).cast("decimal(38,0)") >= times_average * F.lit(all_neighbours)
    # All points of a cube half as wide as the distance are near each other, and so in one spot.
    cell = [F.floor(axis / (metres / 2)).alias(name) for name, axis in zip("xyz", on_globe())]
    crowded = counted.where(is_crowded).select("latitude", "longitude", "name", "n", *cell)
    cells = publish_new(spark, crowded.groupBy("x", "y", "z").agg(
        F.min("name").alias("cell"), F.sum("n").alias("n"),
        *(F.sum(F.col(name) * F.col("n")).alias(name) for name in ("latitude", "longitude"))), "crowded_cells")
    named = crowded.join(cells.select("x", "y", "z", "cell"), ["x", "y", "z"]) \
        .select("latitude", "longitude", F.col("cell").alias("name"), "n")
    linked = cells.join(connected_components(near_names(named, metres)), F.col("cell") == F.col("node"), "left") \
        .withColumn("spot", F.coalesce("component", "cell"))
    return linked.groupBy("spot").agg(
        F.sum("n").alias("complaints"),
        *((F.sum(name) / F.sum("n")).alias(name) for name in ("latitude", "longitude")))
