import datetime as dt
import math

from pyspark.sql import functions as F

from cityscope.operators.clean import clean_census, clean_weather
from cityscope.plans.composite import uvi_composite
from cityscope.plans.osm import uvi_grid
from cityscope.plans.yearly import READING_PARTS, uvi_yearly
from cityscope.sinks.tables import write_partitioned
from tests.helpers import doc, raw_rows


def epoch(year, month=6, day=1):
    return int(dt.datetime(year, month, day, tzinfo=dt.timezone.utc).timestamp())


def weather(spark, docs):
    rows = [(f"f{i}.json", 0, body) for i, body in enumerate(docs)]
    return clean_weather(raw_rows(spark, rows).select("file_name", "body"))


def census(spark, rows):
    raw = spark.createDataFrame([(c, y, p, "population.csv") for c, y, p in rows],
                                "region_code string, year string, population string, source_file string")
    return clean_census(raw)


def areas(spark, names):
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "osm_id bigint, name string")


def test_yearly_formula(spark):
    w = weather(spark, [doc("London", epoch(2025), temp=290.0, humidity=80, clouds=50)])
    out = uvi_yearly(w, census(spark, [("LON", "2025", "9000000")]), areas(spark, ["London"])).collect()
    assert len(out) == 1 and math.isclose(out[0].uvi, 900.26, rel_tol=1e-12)


def test_yearly_readings_of_a_frequent_city_are_shared_by_tasks_before_areas_repeat_them(spark, scratch):
    w = weather(spark, [doc("London", epoch(2025) + i) for i in range(200)])
    out = uvi_yearly(w, census(spark, [("LON", "2025", "9000000")]), areas(spark, ["London"] * 3))
    tasks = out.groupBy(F.spark_partition_id()).count().count()
    assert 1 < tasks <= READING_PARTS
    stored = spark.read.parquet(write_partitioned(out, f"{scratch}/index", clustered=True))
    assert len(stored.inputFiles()) == tasks  # written by the tasks that held them, without another shuffle
    assert stored.count() == stored.select("dt", "osm_id").distinct().count() == 600


def test_yearly_fill_and_leading_gap(spark):
    w = weather(spark, [doc("London", epoch(y)) for y in (2020, 2021, 2022, 2023)])
    c = census(spark, [("LON", "2021", "10"), ("LON", "2023", "30")])
    out = uvi_yearly(w, c, areas(spark, ["London"])).orderBy("year").collect()
    assert [r.population for r in out] == [None, 10, 10, 30]
    assert out[0].uvi is None


def test_yearly_ignores_census_before_first_reading_unless_seeded(spark):
    w = weather(spark, [doc("London", epoch(2025))])
    c = census(spark, [("LON", "2021", "5000")])
    a = areas(spark, ["London"])
    assert uvi_yearly(w, c, a).first().population is None
    assert uvi_yearly(w, c, a, seed_from_history=True).first().population == 5000


def test_yearly_fans_out_per_area_and_drops_unknown_cities(spark):
    w = weather(spark, [doc("London", epoch(2025)), doc("london", epoch(2025)), doc("Leeds", epoch(2025))])
    c = census(spark, [("LON", "2025", "1000"), ("LON", "2025", "2000")])
    out = uvi_yearly(w, c, areas(spark, ["London", "London", "LONDON ", "Leeds"])).collect()
    assert len(out) == 2
    assert {r.osm_id for r in out} == {1, 2}
    assert {r.population for r in out} == {2000}


def test_composite_formula_and_unknowns(spark):
    w = weather(spark, [doc("London", epoch(2025)), doc("Leeds", epoch(2025)), doc("london", epoch(2024))])
    c = census(spark, [("LON", "2025", "9000000")])
    flood = spark.createDataFrame([("LON", 2025, 0.5)], "region_code string, flood_year int, flood_risk double")
    out = sorted((r.region, r.uvi_score) for r in uvi_composite(w, c, areas(spark, ["Anywhere"]), flood).collect())
    assert out[0][0] == "LON" and math.isclose(out[0][1], 2700.25, rel_tol=1e-12)
    assert out[1:] == [("UNK", 0.0), ("UNK", 0.0)]


def test_composite_repeats_per_geo_row_and_empty_flood(spark):
    w = weather(spark, [doc("London", epoch(2025))])
    c = census(spark, [])
    flood = spark.createDataFrame([], "region_code string, flood_year int, flood_risk double")
    out = uvi_composite(w, c, areas(spark, ["a", "b", "c"]), flood).collect()
    assert len(out) == 3 and all(math.isclose(r.uvi_score, 0.2) for r in out)


def test_grid_counts_pairs(spark):
    w = weather(spark, [doc("X", epoch(2025), lat=0.285, lon=1.0), doc("X", epoch(2025) + 60, lat=0.2851, lon=1.001),
                        doc("X", epoch(2025), lat=5.0, lon=5.0)])
    nodes = spark.createDataFrame([(0.29, 1.0), (0.2850001, 0.9999), (0.294, 1.004), (None, 1.0), (5.1, 5.0)],
                                  "lat double, lon double")
    out = uvi_grid(w, nodes).collect()
    assert [(r.lat_round, r.lon_round, r.geo_density) for r in out] == [(0.29, 1.0, 6)]
    assert math.isclose(out[0].uvi, 0.6)


def test_yearly_with_no_known_readings_is_empty(spark):
    w = weather(spark, [doc("Leeds", epoch(2025))])
    out = uvi_yearly(w, census(spark, [("LON", "2025", "9000000")]), areas(spark, ["London"]))
    assert out.count() == 0 and out.columns[-1] == "uvi"


def test_publish_appends_by_position(spark, scratch):
    from cityscope.plans.composite import publish_scores

    scores = spark.createDataFrame([("LON", None, 1.5), ("UNK", None, 0.0)],
                                   "region string, timestamp timestamp, uvi_score double")
    wh = scratch + "/warehouse"
    s1 = publish_scores(spark, scores, scratch + "/snap", "snap_t", "wh_t", wh).first()
    s2 = publish_scores(spark, scores, scratch + "/snap", "snap_t", "wh_t", wh).first()
    assert (s1.row_count, s1.min_score, s1.max_score) == (2, 0.0, 1.5) and s2.row_count == 2
    assert spark.table("wh_t").count() == 4
    spark.sql("DROP TABLE IF EXISTS wh_t")
    spark.sql("DROP TABLE IF EXISTS snap_t")
