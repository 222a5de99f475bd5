"""Weather documents: the declared schema and the readers of landed files."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (ArrayType, DataType, DoubleType, LongType, StringType,
                               StructField, StructType, VariantType)

# The fields of a weather document the jobs use. Other fields are ignored.
WEATHER_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("dt", LongType()),
    StructField("coord", StructType([StructField("lat", DoubleType()), StructField("lon", DoubleType())])),
    StructField("main", StructType([
        StructField("temp", DoubleType()), StructField("temp_min", DoubleType()),
        StructField("temp_max", DoubleType()), StructField("humidity", LongType())])),
    StructField("wind", StructType([StructField("speed", DoubleType()), StructField("deg", LongType())])),
    StructField("clouds", StructType([StructField("all", LongType())])),
    StructField("weather", ArrayType(StructType([
        StructField("main", StringType()), StructField("description", StringType())]))),
])

WEATHER_FIELDS = [f.name for f in WEATHER_SCHEMA.fields]

# The declared fields plus the one-hour rain amount, for jobs that need rain.
WEATHER_WITH_RAIN_SCHEMA = StructType(WEATHER_SCHEMA.fields + [
    StructField("rain", StructType([StructField("1h", DoubleType())]))])


def is_one_object(body: str) -> Column:
    """Whether a text is exactly one JSON object, with nothing but white space around it.

    The text is put into an array beside a second key with a random name. Only a text that neither ends the array
    nor is cut off leaves exactly these two keys and one element, and no text can imitate a name it doesn't know.
    """
    framed = F.concat(F.lit('{"a":['), F.col(body), F.lit(f'],"{uuid.uuid4().hex}":[]}}'))
    parsed = F.from_json(framed, "map<string,array<string>>", {"allowSingleQuotes": "false"})
    whole = F.exists(F.array(parsed), lambda found: (F.size(found) == 2) & (F.size(found["a"]) == 1))  # parses once
    return F.coalesce(F.btrim(F.col(body), F.lit(" \t\r\n")).startswith("{") & whole, F.lit(False))


def _with_variants(kind: DataType) -> DataType:
    """``kind`` with every string declared as a variant, which keeps the JSON type of its value."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _with_variants(f.dataType)) for f in kind])
    if isinstance(kind, ArrayType):
        return ArrayType(_with_variants(kind.elementType))
    return VariantType() if isinstance(kind, StringType) else kind


def _strings_only(value: Column, kind: DataType) -> Column:
    """Turn the variants of :func:`_with_variants` back into strings; values of other JSON types become NULL."""
    if isinstance(kind, StringType):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    if kind == _with_variants(kind):
        return value
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: _strings_only(x, kind.elementType))
    return F.when(value.isNotNull(), F.struct(*[_strings_only(value[f.name], f.dataType).alias(f.name) for f in kind]))


def parse_weather(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ("file_name",),
                  schema: StructType = WEATHER_SCHEMA) -> DataFrame:
    """Parse JSON document text with the declared schema, one column per field.

    JSON integers are accepted where doubles are declared; a value of another
    JSON type becomes NULL on its own (the rest of the document survives); a
    body that is not one JSON object gives all fields NULL.

    The parsed struct is expanded through ``inline`` (a generator), so each
    document is parsed exactly once: filters on the fields stay above the
    parse instead of being pushed down with one parse per referenced field.
    """
    document = F.when(is_one_object(body), F.col(body))
    parsed = F.from_json(document, _with_variants(schema), {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
    return df.select(*keep, F.inline(F.array(parsed))).select(
        *keep, *[_strings_only(F.col(f.name), f.dataType).alias(f.name) for f in schema])


def whole_files(reader: DataFrameReader | DataStreamReader, suffix: str) -> DataFrameReader | DataStreamReader:
    """Let ``reader`` read each file whose name ends with ``suffix`` as one row, whatever its line breaks.

    The text source takes several times as long to open a file as the binary one, which matters for
    documents of some hundred bytes. It is left to names that may stand for compressed text, which it unpacks.
    """
    if suffix.endswith(".json"):
        reader = reader.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    else:
        reader = reader.format("text").option("wholetext", True)
    return reader.option("pathGlobFilter", f"*{suffix}")


def named_bodies(files: DataFrame) -> DataFrame:
    """``file_name`` and text (``body``) of the files read with :func:`whole_files`."""
    body = F.col("content").cast("string") if "content" in files.columns else F.col("value")
    return files.select(F.col("_metadata.file_name").alias("file_name"), body.alias("body"))


def read_landed_files(spark: SparkSession, path: str, suffix: str = ".json") -> DataFrame:
    """Read landed documents, one file per row: ``file_name``, ``body``."""
    return named_bodies(whole_files(spark.read, suffix).option("recursiveFileLookup", True).load(path))


def read_weather_json(spark: SparkSession, path: str, schema: StructType = WEATHER_SCHEMA,
                      suffix: str = ".json") -> DataFrame:
    """Landed documents under ``path`` parsed with one declared schema: ``file_name`` plus the fields."""
    return parse_weather(read_landed_files(spark, path, suffix), schema=schema)
