"""Weather reports over deduplicated city readings.

Every report starts from the landed documents, parses them with the declared
schema and keeps one row per city reading ``(id, dt)`` (the copy from the
greatest file name). Aggregations are plain ``groupBy``s, so Spark combines
partial results map-side and a hot city does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityscope.functions import epoch_to_timestamp, haversine_m, region_code, utc_date, utc_month, utc_year
from cityscope.operators.clean import FLAT_WEATHER_COLUMNS, latest_per_key
from cityscope.operators.joins import join_small
from cityscope.operators.sequence import consecutive_pairs
from cityscope.plans.inputs import (CLEAN_WEATHER_ROWS_SQL, FLAT_READINGS_SQL, READINGS_SQL, clean_weather_rows, flat_readings,
                                    readings)
from cityscope.sources.weather import WEATHER_FIELDS, is_one_object, parse_weather
from cityscope.operators.upsert import upsert_parquet
from cityscope.session import fresh_dir
from cityscope.sinks.raw import land_raw
from cityscope.tables import materialize, read_table, spread

# Default limits of the reports.
HEAT_LIMIT_K = 303.15
GAP_LIMIT_HOURS = 6
LATE_LIMIT_SECONDS = 3600
TOP_CITIES_MIN_READINGS = 100

# Upper edges (m/s) of the wind speed bands 0, 1 and 2; band 3 is everything above.
WIND_BANDS = (2.0, 5.0, 10.0)


def clean_weather_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of all landed documents, parsed with one declared schema."""
    return clean_weather_rows(spark, root)


def dedupe_weather_readings(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per city reading."""
    return flat_readings(spark, root).select(*FLAT_WEATHER_COLUMNS)


def city_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Readings, temperature range and means per city and UTC day."""
    r = flat_readings(spark, root)
    return (r.groupBy("id", utc_date("dt").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("temp").alias("temp_low"),
                 F.max("temp").alias("temp_high"), F.avg("temp").alias("temp_mean"),
                 F.avg("humidity").alias("humidity_mean")))


def monthly_climatology(flat: DataFrame) -> DataFrame:
    return (flat.groupBy("id", utc_month("dt").alias("month"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("temp_mean"),
                 F.count_distinct(utc_year("dt")).alias("years")))


def city_weekly_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weekly summary per city on ISO weeks (Monday to Sunday, UTC): readings, temperature, humidity, rain."""
    r = readings(spark, root, rain=True)
    day = utc_date("dt")
    week_start = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    return (r.groupBy("id", week_start.alias("week_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("main.temp").alias("temp_mean"),
                 F.min("main.temp").alias("temp_min"), F.max("main.temp").alias("temp_max"),
                 F.avg("main.humidity").alias("humidity_mean"),
                 F.coalesce(F.sum("rain"), F.lit(0.0)).alias("rain_mm")))


def city_monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Per city and calendar month across all years: readings, mean temperature, years seen."""
    return monthly_climatology(flat_readings(spark, root))


def temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's temperature minus its city's calendar-month mean.

    The readings' four columns are materialised once and feed both the
    climatology and the join. The climatology has at most twelve rows per
    city, so it is broadcast (after a size check) and the readings are not
    shuffled for the join.
    """
    r = materialize(flat_readings(spark, root).filter(F.col("temp").isNotNull()).select("id", "dt", "temp"), "anomaly_readings")
    return with_anomaly(r).select("id", "dt", "temp", "anomaly")


def with_anomaly(r: DataFrame) -> DataFrame:
    """Add ``anomaly``, the difference of ``temp`` from its city's mean in that calendar month, to stored readings."""
    r = r.withColumn("month", utc_month("dt"))
    clim = r.groupBy("id", "month").agg(F.avg("temp").alias("temp_mean"))
    return (join_small(r, clim, ["id", "month"], "left")
            .withColumn("anomaly", F.col("temp") - F.col("temp_mean")).drop("month", "temp_mean"))


def heat_stress_days(spark: SparkSession, root: str, limit: float = HEAT_LIMIT_K) -> DataFrame:
    """City days whose highest maximum temperature is above ``limit`` kelvin."""
    r = flat_readings(spark, root)
    days = (r.groupBy("id", utc_date("dt").alias("day"))
            .agg(F.max("temp_max").alias("max_temp"),
                 F.count_if(F.col("temp_max") > F.lit(limit)).alias("hot_readings")))
    return days.filter(F.col("max_temp") > F.lit(limit))


def hottest_cities_top10(spark: SparkSession, root: str, n: int = 10,
                         min_readings: int = TOP_CITIES_MIN_READINGS) -> DataFrame:
    """The ``n`` cities with the highest mean temperature among those with enough readings."""
    r = flat_readings(spark, root)
    cities = (r.groupBy("id").agg(F.count("temp").alias("readings"), F.avg("temp").alias("temp_mean"))
              .filter(F.col("readings") >= min_readings))
    top = cities.orderBy(F.col("temp_mean").desc(), F.col("id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("temp_mean").desc(), F.col("id").asc()))
    return top.select(rank.cast("int").alias("rank"), "id", "temp_mean", "readings")


def rainfall_monthly_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rainfall per city from the one-hour rain amounts."""
    r = readings(spark, root, rain=True)
    return (r.groupBy("id", utc_year("dt").alias("year"), utc_month("dt").alias("month"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count("rain").alias("rain_readings"),
                 F.coalesce(F.sum("rain"), F.lit(0.0)).alias("rain_mm")))


def reading_gaps(spark: SparkSession, root: str, limit_hours: float = GAP_LIMIT_HOURS) -> DataFrame:
    """Gaps longer than ``limit_hours`` between consecutive readings of a city."""
    r = readings(spark, root).select("id", "dt")
    pairs = consecutive_pairs(r, "id", "dt", bucket_seconds=3600)
    hours = (F.unix_micros("next") - F.unix_micros("prev")) / F.lit(3_600_000_000.0)
    return (pairs.select("id", F.col("prev").alias("gap_start"), F.col("next").alias("gap_end"),
                         hours.alias("gap_hours"))
            .filter(F.col("gap_hours") > F.lit(float(limit_hours))))


def late_readings(spark: SparkSession, root: str, limit_seconds: int = LATE_LIMIT_SECONDS) -> DataFrame:
    """Files that landed more than ``limit_seconds`` after the reading they carry."""
    rows = clean_weather_rows(spark, root, extra={"fetched_at": F.col("fetched_at")})
    files = rows.select("file_name", "id", "dt", "fetched_at").dropDuplicates(["file_name"])
    late = F.expr("(unix_micros(fetched_at) - unix_micros(dt)) div 1000000")
    return (files.filter(F.col("dt").isNotNull())
            .select("file_name", "id", "dt", "fetched_at", late.alias("lateness_seconds"))
            .filter(F.col("lateness_seconds") > F.lit(limit_seconds)))


def weather_condition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per city and main condition, with the condition's share of the city."""
    r = flat_readings(spark, root)
    counts = r.groupBy("id", F.col("weather_main").alias("condition")).agg(F.count(F.lit(1)).alias("readings"))
    total = F.sum("readings").over(Window.partitionBy("id"))
    return counts.withColumn("share", F.col("readings") / total)


def wind_rose(spark: SparkSession, root: str) -> DataFrame:
    """Readings per city, sixteen compass sectors (0 = north) and four speed bands."""
    r = flat_readings(spark, root).filter(F.col("wind_deg").isNotNull() & F.col("wind_speed").isNotNull())
    sector = F.floor(F.pmod(F.col("wind_deg") + F.lit(11.25), F.lit(360.0)) / F.lit(22.5)).cast("int")
    speed = F.col("wind_speed")
    band = (F.when(speed < WIND_BANDS[0], 0).when(speed < WIND_BANDS[1], 1)
            .when(speed < WIND_BANDS[2], 2).otherwise(3))
    return r.groupBy("id", sector.alias("sector"), band.alias("band")).agg(F.count(F.lit(1)).alias("readings"))


def weather_region_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every city name with the region code the exact-match rule gives it, and its row count."""
    rows = clean_weather_rows(spark, root)
    return (rows.groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
            .select("name", region_code("name").alias("region_code"), "rows"))


def approx_temperature_percentiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile temperature per city.

    ``percentile_approx`` keeps a small quantile sketch per city and merges
    sketches across tasks, so every city is summarised in one pass.
    """
    r = flat_readings(spark, root).filter(F.col("temp").isNotNull())
    q = F.percentile_approx("temp", [0.05, 0.5, 0.95], accuracy)
    return (r.groupBy("id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("id", "readings", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


def approx_daily_active_cities(spark: SparkSession, root: str, method: str = "pairs", rsd: float = 0.01) -> DataFrame:
    """Distinct reporting cities per UTC day.

    ``method="pairs"`` (default) counts distinct (day, city) pairs in two
    aggregations, both combined map-side; its state is bounded by days x
    cities, not by readings, and the count is exact. ``method="sketch"``
    merges HyperLogLog++ sketches instead (relative error ``rsd``), which
    suits very many cities per day, but two of a handful of cities can share
    a register, so small days may be off by more than ``rsd``.
    """
    rows = clean_weather_rows(spark, root).filter(F.col("id").isNotNull() & F.col("dt").isNotNull())
    if method == "sketch":
        return (rows.groupBy(utc_date("dt").alias("day"))
                .agg(F.approx_count_distinct("id", rsd).cast("double").alias("cities")))
    pairs = rows.select(utc_date("dt").alias("day"), "id").distinct()
    return pairs.groupBy("day").agg(F.count(F.lit(1)).cast("double").alias("cities"))


# Reasons a landed file is set aside, in the order they are tested.
QUARANTINE_REASONS = ("unparsable", "no_observation", "bad_dt", "no_coord", "no_main", "no_name")


def weather_file_checks(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each landed file once with ``reason``: the first failed check, NULL when good.

    Repeats are removed after the parse, so that documents aren't shuffled.
    ``keep`` names further columns of ``raw`` to carry along.
    """
    files = raw.select("file_name", "body", *keep, is_one_object("body").alias("_is_object"))
    parsed = parse_weather(files, keep=("file_name", *keep, "_is_object"))
    empty = ~F.greatest(*[F.col(c).isNotNull() for c in WEATHER_FIELDS])
    dt = epoch_to_timestamp("dt")
    trimmed = F.regexp_replace(F.col("name"), r"^\s+|\s+$", "")
    reason = (F.when(~F.col("_is_object"), "unparsable")
              .when(empty, "no_observation")
              .when(dt.isNull(), "bad_dt")
              .when(F.col("coord").isNull() | F.col("coord.lat").isNull() | F.col("coord.lon").isNull(), "no_coord")
              .when(F.col("main").isNull() | F.col("main.temp").isNull(), "no_main")
              .when(F.col("name").isNull() | (trimmed == ""), "no_name"))
    return parsed.withColumns({"reason": reason, "dt": dt}).drop("_is_object").dropDuplicates(["file_name"])


def weather_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that fail validation, with the first reason."""
    checks = weather_file_checks(spread(read_table(spark, root, "weather_raw").select("file_name", "body")))
    return checks.filter(F.col("reason").isNotNull()).select("file_name", "reason")


def ingestion_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and rejected files of the feed on every UTC day from its first to its last, outages included."""
    raw = spread(read_table(spark, root, "weather_raw").select(
        "file_name", "body", utc_date("fetched_at").alias("day"), F.coalesce(F.octet_length("body"), F.lit(0)).alias("size")))
    files = weather_file_checks(raw, keep=("day", "size")).filter(F.col("day").isNotNull())
    daily = materialize(files.groupBy("day").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"),
                                                 F.count("reason").alias("rejected")), "daily_files")
    days = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    return days.join(daily, "day", "left").na.fill(0, ["files", "bytes", "rejected"])


# Half a grid cell.
DRIFT_LIMIT_M = 500.0


def coordinate_drift(spark: SparkSession, root: str, limit: float = DRIFT_LIMIT_M) -> DataFrame:
    """Readings more than ``limit`` metres from their city's usual location, its most frequent coordinates."""
    r = materialize(flat_readings(spark, root).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                    .select("id", "dt", "file_name", "lat", "lon"), "located_readings")
    places = r.groupBy("id", F.col("lat").alias("usual_lat"), F.col("lon").alias("usual_lon")).agg(F.count(F.lit(1)).alias("uses"))
    usual = latest_per_key(places, ["id"], [F.desc("uses"), F.asc("usual_lat"), F.asc("usual_lon")]).drop("uses")
    distance = haversine_m(F.col("usual_lat"), F.col("usual_lon"), F.col("lat"), F.col("lon"))
    return (join_small(r, usual, ["id"]).withColumn("distance_m", distance).filter(F.col("distance_m") > limit)
            .select("id", "dt", "file_name", "lat", "lon", "usual_lat", "usual_lon", "distance_m"))


# Fields whose JSON types are tracked, and a schema that reads each with its own type.
TRACKED_FIELDS = ("dt", "name", "coord.lat", "main.temp", "main.humidity", "clouds.all", "weather")
TRACKED_SCHEMA = ("dt variant, name variant, coord struct<lat: variant>, main struct<temp: variant, humidity: variant>, "
                  "clouds struct<all: variant>, weather variant")


def json_type_of(variant_value) -> F.Column:
    """JSON type name of a VARIANT value; SQL NULL (missing path) is 'absent'."""
    s = F.schema_of_variant(variant_value)
    return (F.when(variant_value.isNull(), "absent")
            .when(s.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), "integer")
            .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "decimal")
            .when(s == "STRING", "string").when(s == "BOOLEAN", "boolean").when(s == "VOID", "null")
            .when(s.startswith("OBJECT"), "object").when(s.startswith("ARRAY"), "array")
            .otherwise(F.lower(s)))


def field_types(files: DataFrame) -> DataFrame:
    """``(field, json_type)``: one row per tracked field of every file whose ``body`` is one JSON object."""
    docs = files.filter(is_one_object("body")).select("file_name", F.inline(F.array(F.from_json("body", TRACKED_SCHEMA))))
    kinds = F.array(*[F.struct(F.lit(f).alias("field"), json_type_of(F.col(f)).alias("json_type")) for f in TRACKED_FIELDS])
    return docs.select("file_name", kinds.alias("kinds")).dropDuplicates(["file_name"]).select(F.inline("kinds"))


def weather_field_types(spark: SparkSession, root: str) -> DataFrame:
    """Files per tracked field and the JSON type its value arrives with."""
    files = spread(read_table(spark, root, "weather_raw").select("file_name", "body"))
    return field_types(files).groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("files"))


CURRENT_CONDITION_COLUMNS = ["id", "dt", "file_name", "name", "temp", "humidity", "weather_main"]


def upsert_current_conditions(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Merge flat readings into the current-conditions table: each city's latest reading.

    A newer ``dt`` replaces the stored row; an older or equal one changes
    nothing, so reruns and out-of-order batches give the same table.
    """
    return upsert_parquet(spark, batch.select(*CURRENT_CONDITION_COLUMNS), path, ["id"],
                          [F.col("dt").desc(), F.col("file_name").desc()])


def current_conditions_upsert(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Upsert all readings into a current-conditions table, then rerun the same batch."""
    path = path or fresh_dir(spark, "current_conditions")
    batch = flat_readings(spark, root)
    upsert_current_conditions(spark, batch, path)
    return upsert_current_conditions(spark, batch, path)


def land_weather_payloads(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store each landed document unchanged as its own file named by ``file_name``.

    The listing of written files is materialised, so the writes run once.
    """
    raw = read_table(spark, root, "weather_raw")
    return materialize(land_raw(raw, path or fresh_dir(spark, "raw_weather")), "landed_files")


# Reference SQL (DuckDB) of the reports above, over the raw tables.
CLEAN_WEATHER_FILES_SQL = f"""
SELECT file_name, id, name, dt, coord, main, wind, clouds, weather FROM ({CLEAN_WEATHER_ROWS_SQL})
"""

DEDUPE_WEATHER_READINGS_SQL = f"SELECT * EXCLUDE (rain) FROM ({FLAT_READINGS_SQL})"

CITY_DAILY_WEATHER_SQL = f"""
SELECT id, CAST(dt AS DATE) AS day, count(*) AS readings, min(temp) AS temp_low, max(temp) AS temp_high,
       avg(temp) AS temp_mean, avg(humidity) AS humidity_mean
FROM ({FLAT_READINGS_SQL}) GROUP BY ALL
"""

HEAT_STRESS_DAYS_SQL = f"""
SELECT id, CAST(dt AS DATE) AS day, max(temp_max) AS max_temp, count(*) FILTER (WHERE temp_max > 303.15) AS hot_readings
FROM ({FLAT_READINGS_SQL}) GROUP BY ALL HAVING max(temp_max) > 303.15
"""

RAINFALL_MONTHLY_BY_CITY_SQL = f"""
SELECT id, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month, count(*) AS readings,
       count(rain) AS rain_readings, coalesce(sum(rain), 0.0) AS rain_mm
FROM ({FLAT_READINGS_SQL}) GROUP BY ALL
"""

WIND_ROSE_SQL = f"""
SELECT id, CAST(floor(((wind_deg + 11.25) % 360 + 360) % 360 / 22.5) AS INTEGER) AS sector,
       CASE WHEN wind_speed < 2 THEN 0 WHEN wind_speed < 5 THEN 1 WHEN wind_speed < 10 THEN 2 ELSE 3 END AS band,
       count(*) AS readings
FROM ({FLAT_READINGS_SQL}) WHERE wind_deg IS NOT NULL AND wind_speed IS NOT NULL GROUP BY ALL
"""

WEATHER_REGION_CODES_SQL = f"""
SELECT name, CASE name WHEN 'London' THEN 'LON' WHEN 'Manchester' THEN 'MAN' WHEN 'Birmingham' THEN 'BIR' END
       AS region_code, count(*) AS rows
FROM ({CLEAN_WEATHER_ROWS_SQL}) GROUP BY ALL
"""

LATE_READINGS_SQL = f"""
SELECT DISTINCT file_name, id, dt, fetched_at,
       CAST(trunc((epoch_us(fetched_at) - epoch_us(dt)) / 1000000) AS BIGINT) AS lateness_seconds
FROM ({CLEAN_WEATHER_ROWS_SQL})
WHERE dt IS NOT NULL AND trunc((epoch_us(fetched_at) - epoch_us(dt)) / 1000000) > 3600
"""

CITY_MONTHLY_CLIMATOLOGY_SQL = f"""
SELECT id, CAST(month(dt) AS INTEGER) AS month, count(*) AS readings, avg(temp) AS temp_mean,
       count(DISTINCT year(dt)) AS years
FROM ({FLAT_READINGS_SQL}) GROUP BY ALL
"""

TEMPERATURE_ANOMALY_SQL = f"""
WITH r AS ({FLAT_READINGS_SQL}),
c AS (SELECT id, month(dt) AS m, avg(temp) AS mean FROM r GROUP BY ALL)
SELECT r.id, r.dt, r.temp, r.temp - c.mean AS anomaly
FROM r JOIN c ON r.id = c.id AND month(r.dt) = c.m WHERE r.temp IS NOT NULL
"""

WEATHER_CONDITION_COUNTS_SQL = f"""
SELECT id, condition, readings, readings / sum(readings) OVER (PARTITION BY id) AS share
FROM (SELECT id, weather_main AS condition, count(*) AS readings FROM ({FLAT_READINGS_SQL}) GROUP BY id, weather_main)
"""

HOTTEST_CITIES_TOP10_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY temp_mean DESC, id) AS INTEGER) AS rank, id, temp_mean, readings
FROM (SELECT id, avg(temp) AS temp_mean, count(temp) AS readings FROM ({FLAT_READINGS_SQL}) GROUP BY id
      HAVING count(temp) >= 100)
ORDER BY temp_mean DESC, id LIMIT 10
"""

READING_GAPS_SQL = f"""
SELECT id, dt AS gap_start, nxt AS gap_end, (epoch_us(nxt) - epoch_us(dt)) / 3600000000.0 AS gap_hours
FROM (SELECT id, dt, lead(dt) OVER (PARTITION BY id ORDER BY dt) AS nxt FROM ({READINGS_SQL}))
WHERE nxt IS NOT NULL AND (epoch_us(nxt) - epoch_us(dt)) / 3600000000.0 > 6
"""

CURRENT_CONDITIONS_UPSERT_SQL = f"""
SELECT id, dt, file_name, name, temp, humidity, weather_main FROM ({FLAT_READINGS_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt DESC, file_name DESC) = 1
"""

LAND_WEATHER_PAYLOADS_SQL = "SELECT DISTINCT file_name, CAST(strlen(body) AS BIGINT) AS bytes FROM weather_raw"

WEATHER_FIELD_TYPES_SQL = """
WITH f AS (SELECT DISTINCT file_name, body FROM weather_raw
           WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
t AS (SELECT unnest(['dt', 'name', 'coord.lat', 'main.temp', 'main.humidity', 'clouds.all', 'weather']) AS field,
             body FROM f)
SELECT field,
       CASE json_type(body, '$.' || field) WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'decimal' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'absent' END AS json_type,
       count(*) AS files
FROM t GROUP BY ALL
"""

WEATHER_QUARANTINE_SQL = f"""
WITH files AS (SELECT DISTINCT file_name, body FROM weather_raw),
parsed AS (
  SELECT f.file_name, CASE WHEN json_valid(f.body) THEN json_type(f.body) = 'OBJECT' ELSE false END AS is_object,
         c.file_name AS kept,
         c.dt, c.coord, c.main, c.name
  FROM files f LEFT JOIN (SELECT DISTINCT file_name, dt, coord, main, name FROM ({CLEAN_WEATHER_ROWS_SQL})) c
    USING (file_name))
SELECT file_name,
       CASE WHEN NOT coalesce(is_object, false) THEN 'unparsable' WHEN kept IS NULL THEN 'no_observation'
            WHEN dt IS NULL THEN 'bad_dt' WHEN coord IS NULL OR coord.lat IS NULL OR coord.lon IS NULL THEN 'no_coord'
            WHEN main IS NULL OR main.temp IS NULL THEN 'no_main'
            WHEN name IS NULL OR trim(name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = ''
            THEN 'no_name' END AS reason
FROM parsed
WHERE NOT coalesce(is_object, false) OR kept IS NULL OR dt IS NULL OR coord IS NULL OR coord.lat IS NULL
   OR coord.lon IS NULL OR main IS NULL OR main.temp IS NULL OR name IS NULL
   OR trim(name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = ''
"""

CITY_WEEKLY_WEATHER_SQL = f"""
SELECT id, CAST(date_trunc('week', CAST(dt AS DATE)) AS DATE) AS week_start, count(*) AS readings,
       avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max, avg(humidity) AS humidity_mean,
       coalesce(sum(rain), 0.0) AS rain_mm
FROM ({FLAT_READINGS_SQL}) GROUP BY ALL
"""

INGESTION_THROUGHPUT_SQL = f"""
WITH f AS (SELECT DISTINCT file_name, CAST(CAST(fetched_at AS TIMESTAMP) AS DATE) AS day,
                  coalesce(octet_length(encode(body)), 0) AS size FROM weather_raw),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM f)
SELECT CAST(d.day AS DATE) AS day, count(f.day) AS files, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
       count(q.reason) AS rejected
FROM d LEFT JOIN f ON f.day = d.day LEFT JOIN ({WEATHER_QUARANTINE_SQL}) q ON q.file_name IS NOT DISTINCT FROM f.file_name
  AND f.day IS NOT NULL
GROUP BY ALL
"""

COORDINATE_DRIFT_SQL = f"""
WITH r AS (SELECT id, dt, file_name, lat, lon FROM ({FLAT_READINGS_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL),
places AS (SELECT id, lat, lon, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, lat, lon) AS place
           FROM r GROUP BY id, lat, lon),
d AS (SELECT r.*, p.lat AS usual_lat, p.lon AS usual_lon,
             2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(r.lat - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - p.lon) / 2), 2)))) AS distance_m
      FROM r JOIN places p ON p.id = r.id AND p.place = 1)
SELECT * FROM d WHERE distance_m > {DRIFT_LIMIT_M}
"""
