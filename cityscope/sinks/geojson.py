"""GeoJSON writer: every task writes one file that is a complete feature collection."""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EMPTY = '{"type":"FeatureCollection","features":[]}'


def write_geojson(df: DataFrame, path: str, geometry: str = "geometry") -> str:
    """Write rows as GeoJSON features to the folder ``path``, replacing what it holds.

    ``geometry`` holds GeoJSON geometry text, or null; the other columns become properties. Each file is a
    ``FeatureCollection`` with a feature per line; one without features is written if there are no rows.
    """
    properties = F.to_json(F.struct(*[F.col(c) for c in df.columns if c != geometry]), {"ignoreNullFields": "false"})
    features = df.select(F.concat(F.lit('{"type":"Feature","geometry":'), F.coalesce(geometry, F.lit("null")),
                                  F.lit(',"properties":'), properties, F.lit("}")).alias("value"))

    def collected(batches):
        begun = False
        lines = lambda values: pa.RecordBatch.from_arrays([pa.array(values, pa.string())], ["value"])
        for batch in batches:
            if batch.num_rows:
                first, *others = batch.column(0).to_pylist()
                yield lines([*(["," + first] if begun else ['{"type":"FeatureCollection","features":[', first]), *["," + x for x in others]])
                begun = True
        if begun:
            yield lines(["]}"])
        elif TaskContext.get().partitionId() == 0:  # its file is written even without rows
            yield lines([_EMPTY])

    save = lambda texts: texts.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)
    save(features.mapInArrow(collected, "value string"))
    if df.sparkSession.read.text(path).isEmpty():
        save(df.sparkSession.range(1).coalesce(1).select(F.lit(_EMPTY).alias("value")))
    return path
