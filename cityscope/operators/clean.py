"""Cleaning operators: null drops, casts, renames, constants and weather flattening."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityscope.functions import epoch_to_timestamp, first_condition, parse_int_text
from cityscope.sources.weather import WEATHER_FIELDS, WEATHER_SCHEMA, WEATHER_WITH_RAIN_SCHEMA, parse_weather


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with NULL (or NaN, for floating columns) in any listed column.

    A struct column counts as NULL only when the struct itself is NULL.
    """
    return df.dropna(how="any", subset=list(cols)) if cols else df


def drop_empty_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which every listed column (default: all) is NULL."""
    return df.dropna(how="all", subset=list(cols or df.columns))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; int columns from text follow :func:`parse_int_text`, others ``try_cast``."""
    out = {}
    for c, t in types.items():
        if t == "int" and dict(df.dtypes)[c] == "string":
            out[c] = parse_int_text(c)
        else:
            out[c] = F.col(c).try_cast(t)
    return df.withColumns(out)


def rename_if_present(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename columns that exist; a target that already exists wins over the source."""
    renames = {src: dst for src, dst in aliases.items() if src in df.columns and dst not in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def drop_if_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    present = [c for c in cols if c in df.columns]
    return df.drop(*present) if present else df


def with_constants(df: DataFrame, values: Mapping[str, object], overwrite: bool = True) -> DataFrame:
    """Stamp literal columns; with ``overwrite=False`` existing columns are kept."""
    cols = {k: (v if isinstance(v, Column) else F.lit(v)) for k, v in values.items()
            if overwrite or k not in df.columns}
    return df.withColumns(cols) if cols else df


def valid_locations(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Keep rows with a set location inside lat [-90, 90] and lon [-180, 180]."""
    return df.filter(F.col(lat).between(-90.0, 90.0) & F.col(lon).between(-180.0, 180.0))


def filter_bbox(df: DataFrame, bbox: Sequence[float] | None, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Keep points in ``(min_lon, min_lat, max_lon, max_lat)``, edges included; None keeps all."""
    if bbox is None:
        return df
    min_lon, min_lat, max_lon, max_lat = bbox
    return df.filter(F.col(lon).between(min_lon, max_lon) & F.col(lat).between(min_lat, max_lat))


def clean_weather(raw: DataFrame, body: str = "body", keep: tuple[str, ...] = ("file_name",),
                  rain: bool = False) -> DataFrame:
    """Landed documents to typed weather rows.

    Parses ``body`` with the declared schema, drops rows whose parsed fields
    are all NULL (error documents, broken bodies) and turns epoch ``dt`` into a
    UTC timestamp, NULL when out of range. Repeated rows stay repeated. With
    ``rain`` a ``rain`` column carries the one-hour rain amount (NULL when
    absent or not a number).
    """
    schema = WEATHER_WITH_RAIN_SCHEMA if rain else WEATHER_SCHEMA
    parsed = drop_empty_rows(parse_weather(raw, body=body, keep=keep, schema=schema), WEATHER_FIELDS)
    extra = [F.col("rain").getField("1h").alias("rain")] if rain else []
    return parsed.withColumn("dt", epoch_to_timestamp("dt")).select(*keep, *WEATHER_FIELDS, *extra)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``.

    ``row_number() == 1`` lets Spark insert a per-partition group limit before
    the shuffle, so repeated keys are reduced map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def weather_readings(clean: DataFrame) -> DataFrame:
    """One row per city reading ``(id, dt)``: the copy from the greatest file name.

    Removes repeated files and readings fetched again under a later file.
    """
    rows = clean.filter(F.col("id").isNotNull() & F.col("dt").isNotNull())
    return latest_per_key(rows, ["id", "dt"], [F.col("file_name").desc()])


FLAT_WEATHER_COLUMNS = ["id", "dt", "file_name", "name", "lat", "lon", "temp", "temp_min", "temp_max",
                        "humidity", "wind_speed", "wind_deg", "clouds", "weather_main", "weather_desc"]


def flatten_weather(df: DataFrame) -> DataFrame:
    """Nested weather fields to flat columns; NULL structs and empty arrays give NULLs."""
    flat = {
        "lat": F.col("coord.lat"), "lon": F.col("coord.lon"),
        "temp": F.col("main.temp"), "temp_min": F.col("main.temp_min"),
        "temp_max": F.col("main.temp_max"), "humidity": F.col("main.humidity"),
        "wind_speed": F.col("wind.speed"), "wind_deg": F.col("wind.deg"),
        "clouds": F.col("clouds.all"),
        "weather_main": first_condition("weather", "main"),
        "weather_desc": first_condition("weather", "description"),
    }
    rest = [c for c in df.columns if c not in ("coord", "main", "wind", "clouds", "weather", "sys")]
    return df.select(*rest, *[v.alias(k) for k, v in flat.items()])


def clean_census(raw: DataFrame) -> DataFrame:
    """Census CSV rows: drop NULL region code or population, *then* cast.

    Text that fails to cast survives as NULL. Codes and file names are copied
    unchanged; repeated rows stay repeated.
    """
    kept = raw.filter(F.col("region_code").isNotNull() & F.col("population").isNotNull())
    return kept.select("region_code", parse_int_text("year").alias("year"),
                       parse_int_text("population").alias("population"), "source_file")


def census_counts(clean: DataFrame) -> DataFrame:
    """One count per region and year: the largest of the non-NULL counts."""
    return (clean.filter(F.col("year").isNotNull() & F.col("population").isNotNull())
            .groupBy("region_code", "year").agg(F.max("population").alias("population")))


def map_region(df: DataFrame, mapping=None, default: str | None = None, name: str = "name",
               out: str = "region_code") -> DataFrame:
    """Add the region code of an exact, case-sensitive name; unknown names get ``default``."""
    from cityscope.functions import REGION_CODES, region_code

    return df.withColumn(out, region_code(name, mapping or REGION_CODES, default))


def with_year(df: DataFrame, col: str = "dt", out: str = "year") -> DataFrame:
    """Add the UTC year of ``col``: epoch seconds (bigint) or a timestamp.

    Any other type raises ``TypeError`` when the plan is built.
    """
    from cityscope.functions import utc_year

    kind = dict(df.dtypes).get(col)
    if kind in ("bigint", "int"):
        return df.withColumn(out, utc_year(epoch_to_timestamp(col)))
    if kind in ("timestamp", "timestamp_ntz"):
        return df.withColumn(out, utc_year(F.col(col).cast("timestamp")))
    raise TypeError(f"{col} must be epoch seconds or a timestamp, not {kind}")


def limit_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; ordered (and so repeatable) when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
