"""Regions where inventors concentrate, whatever city or country they are in."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.functions.text import clean_text, strip
from grantlake.operators.columns import ensure_columns, standardize_columns
from grantlake.operators.dedup import dedup_first
from grantlake.plans.sql_text import CLEAN_TABLES_SQL, clean_sql, strip_sql
from grantlake.schemas import COLUMN_ALIASES, COUNTRY_KEEP, LANDING_COLUMNS, SOURCE_ORDER, UNKNOWN_COUNTRY
from grantlake.session import staged

EARTH_KM = 6371.0


def _degrees(column: str, most: int) -> Column:
    """A stripped decimal number within ``most`` either way, else null."""
    number = F.when(strip(column).rlike(r"^-?[0-9]+(\.[0-9]+)?$"), strip(column).try_cast("double"))
    return F.when(F.abs(number) <= most, number)


def located_places(raw_locations: DataFrame) -> DataFrame:
    """``location_id, city, country, latitude, longitude`` of locations with coordinates.

    All values come from the location's first line in source order.
    """
    extra = ("disambig_city", "latitude", "longitude")
    df = standardize_columns(raw_locations, COLUMN_ALIASES["locations"], passthrough=(*LANDING_COLUMNS, *extra))
    lines = ensure_columns(df, ("location_id", "country", *extra), keep=SOURCE_ORDER).select(
        clean_text("location_id").alias("location_id"),
        clean_text("disambig_city").alias("city"),
        F.coalesce(F.upper(clean_text("country", keep=COUNTRY_KEEP)), F.lit(UNKNOWN_COUNTRY)).alias("country"),
        _degrees("latitude", 90).alias("latitude"),
        _degrees("longitude", 180).alias("longitude"),
        *SOURCE_ORDER,
    )
    first = dedup_first(lines.where("location_id is not null"), ["location_id"], SOURCE_ORDER)
    return first.where("latitude is not null and longitude is not null").drop(*SOURCE_ORDER)


def patent_places(raw_inventors: DataFrame) -> DataFrame:
    """``patent_id, location_id``: the distinct locations that a patent's lines name."""
    df = standardize_columns(raw_inventors, COLUMN_ALIASES["inventors"], passthrough=LANDING_COLUMNS)
    df = ensure_columns(df, ("patent_id", "location_id"))
    return df.select(clean_text("patent_id").alias("patent_id"), clean_text("location_id").alias("location_id")).dropna().distinct()


def _neighbours(points: DataFrame, radius_km: float) -> DataFrame:
    """``point, near``: points at most ``radius_km`` apart, each with itself too.

    The globe is cut into cubes as wide as the straight line between two points that
    far apart, so only points of adjoining cubes are compared, also at the poles and
    across the date line.
    """
    chord = 2 * EARTH_KM * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2))
    width = max(chord, 1.0) * 1.000001
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = points.select("point", lat.alias("lat"), lon.alias("lon"), *[F.floor(EARTH_KM * v / width).alias(a) for a, v in axes.items()])
    others = cubes.select(F.col("point").alias("near"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *axes)
    for axis in axes:
        others = others.withColumn(axis, F.explode(F.array(F.col(axis) - 1, F.col(axis), F.col(axis) + 1)))
    square = lambda c: c * c
    half = square(F.sin((F.col("lat2") - F.col("lat")) / 2)) + F.cos("lat") * F.cos("lat2") * square(F.sin((F.col("lon2") - F.col("lon")) / 2))
    apart = 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return cubes.join(others, list(axes)).where((F.col("point") == F.col("near")) | (apart <= radius_km)).select("point", "near")


def innovation_hubs(places: DataFrame, named: DataFrame, radius_km: float = 100) -> DataFrame:
    """``location_id, city, country, patents, locations``: centres of invention.

    A location's area reaches ``radius_km`` around it, and its patents are those that
    name any location of the area. A hub is a location with more patents than any
    other in its area; ties go to the smaller id. ``places`` is
    :func:`located_places`, ``named`` is :func:`patent_places`; locations that no
    patent names don't count.

    Locations with the same coordinates are one point, and patents that name the same
    points are counted together, so work grows with the map more than with patents.
    """
    named = staged(named.join(places.select("location_id", "latitude", "longitude"), "location_id"), "patent-places")
    used = named.select("location_id", "latitude", "longitude").distinct()
    spot = ["latitude", "longitude"]
    points = staged(used.groupBy(*spot).agg(F.min("location_id").alias("point"), F.count(F.lit(1)).alias("held")), "points")
    near = staged(_neighbours(points, radius_km), "neighbours")

    # -0.0 and 0.0 are one point, as in the grouping above.
    visits = named.join(points, spot).select("patent_id", "point").distinct()
    sets = (
        visits.groupBy("patent_id")
        .agg(F.array_sort(F.collect_list("point")).alias("points"))
        .groupBy("points")
        .agg(F.count(F.lit(1)).alias("patents"))
        .select(F.xxhash64("points").alias("set"), "patents", F.explode("points").alias("near"))
    )
    patents = sets.join(near, "near").select("point", "set", "patents").distinct().groupBy("point").agg(F.sum("patents").alias("patents"))
    counted = staged(points.join(patents, "point").select("point", "held", "patents"), "area-patents")
    rival = counted.withColumnRenamed("point", "near")
    hubs = (
        near.join(rival, "near")
        .groupBy("point")
        .agg(F.min(F.struct((-F.col("patents")).alias("less"), "near")).alias("best"), F.sum("held").alias("locations"))
        .where("best.near = point")
        .select(F.col("point").alias("location_id"), (-F.col("best.less")).alias("patents"), "locations")
    )
    return hubs.join(places, "location_id").select("location_id", "city", "country", "patents", "locations")


# ------------------------------------------------------------ SQL statement


def _degrees_sql(column: str, most: int) -> str:
    number = f"CASE WHEN regexp_full_match({strip_sql(column)}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({strip_sql(column)} AS DOUBLE) END"
    return f"(CASE WHEN abs({number}) <= {most} THEN {number} END)"


INNOVATION_HUBS_SQL = CLEAN_TABLES_SQL + f"""
, named AS (
  SELECT DISTINCT {clean_sql('patent_id')} AS patent_id, {clean_sql('location_id')} AS location_id
  FROM raw_inventors WHERE {clean_sql('patent_id')} IS NOT NULL),
places AS (
  SELECT DISTINCT c.location_id, c.country, {clean_sql('r.disambig_city')} AS city,
         radians({_degrees_sql('r.latitude', 90)}) AS lat, radians({_degrees_sql('r.longitude', 180)}) AS lon
  FROM clean_locations c JOIN raw_locations r ON r.src_file = c.src_file AND r.src_line = c.src_line
  WHERE c.location_id IN (SELECT location_id FROM named)),
near AS (
  SELECT a.location_id, b.location_id AS other FROM places a JOIN places b ON a.location_id = b.location_id OR
    2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))) <= 100
  WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL),
areas AS (
  SELECT n.location_id, count(DISTINCT patent_id) AS patents, count(DISTINCT other) AS locations
  FROM near n JOIN named ON named.location_id = n.other GROUP BY n.location_id)
SELECT a.location_id, p.city, p.country, a.patents, a.locations
FROM areas a JOIN places p ON p.location_id = a.location_id
WHERE NOT EXISTS (
  SELECT 1 FROM near n JOIN areas b ON b.location_id = n.other
  WHERE n.location_id = a.location_id AND (b.patents > a.patents OR (b.patents = a.patents AND b.location_id < a.location_id)))
"""
