"""Heatwaves of each admin area and the people exposed to them, the heat side of the risk maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityscope.functions import stored_tag, utc_date
from cityscope.operators import geo
from cityscope.plans.areas import latest_density, region_population_density
from cityscope.plans.inputs import readings
from cityscope.plans.weather import HEAT_LIMIT_K
from cityscope.tables import materialize, read_table

MIN_DAYS = 3


def heatwaves(hot: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days per area, from one row per area and hot day.

    ``hot`` has ``osm_id``, ``day`` and ``peak_temp``. An area has at most one row a day, so its window stays small.
    """
    place = F.row_number().over(Window.partitionBy("osm_id").orderBy("day"))
    runs = hot.withColumn("start", F.date_sub("day", place)).groupBy("osm_id", "start")
    return (runs.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"),
                     F.max("peak_temp").alias("peak_temp"))
            .filter(F.col("days") >= min_days).drop("start"))


def exposed_people(waves: DataFrame, areas: DataFrame, vertices: DataFrame, density: DataFrame) -> DataFrame:
    """The heatwaves with the people in their area: its size times its region's density last known when the wave began.

    Both figures are null for areas without such a density or without a size.
    """
    codes = areas.select("osm_id", stored_tag("other_tags", "ref:code").alias("region_code"))
    known = latest_density(waves.select("osm_id", F.year("first_day").alias("year")).distinct().join(codes, "osm_id"), density)
    sizes = geo.area_sizes(vertices).filter("area_km2 > 0")
    people = F.col("area_km2") * F.col("population_density")
    return (waves.withColumn("year", F.year("first_day")).join(known, ["osm_id", "year"], "left").join(sizes, "osm_id", "left")
            .select("osm_id", "first_day", "last_day", "days", "peak_temp", people.alias("people"), (people * F.col("days")).alias("person_days")))


def heatwave_exposure(spark: SparkSession, root: str, limit: float = HEAT_LIMIT_K, min_days: int = MIN_DAYS) -> DataFrame:
    """Every run of days on which some reading inside an area was hotter than ``limit`` kelvin, and the people there.

    Only the hottest reading of each place and day is tested against the areas, and only if it is hot.
    """
    areas = read_table(spark, root, "admin_areas")
    vertices = materialize(geo.to_wgs84(geo.polygon_vertices(areas)), "area_vertices")
    hot = (readings(spark, root).filter(F.col("coord.lat").isNotNull() & F.col("coord.lon").isNotNull())
           .groupBy(F.col("coord.lon").alias("lon"), F.col("coord.lat").alias("lat"), utc_date("dt").alias("day"))
           .agg(F.max("main.temp_max").alias("peak_temp")).filter(F.col("peak_temp") > limit))
    inside = geo.points_in_areas(hot, vertices, ["day", "peak_temp"]).groupBy("osm_id", "day").agg(F.max("peak_temp").alias("peak_temp"))
    waves = materialize(heatwaves(inside, min_days), "heatwaves")
    return exposed_people(waves, areas, vertices, region_population_density(spark, root))
