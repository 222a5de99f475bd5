"""Tables of the daily jobs are written where asked, and hold what the queries return."""

import pytest

from cityscope.plans import census, composite, osm, stored, weather, yearly
from tests.helpers import assert_rows_close

PLAIN = {"clean_weather_files": weather, "dedupe_weather_readings": weather, "weather_quarantine": weather, "clean_census": census,
         "census_quarantine": census, "ingest_osm_nodes": osm, "uvi_grid_index": osm, "uvi_yearly_index": yearly, "uvi_composite_index": composite}


@pytest.mark.parametrize("name", PLAIN)
def test_table_is_stored(spark, data_dir, scratch, name):
    tables, path = f"{data_dir}/odd", f"{scratch}/{name}"
    expected = getattr(PLAIN[name], name)(spark, tables)
    returned = getattr(stored, name)(spark, tables, path)
    assert returned.columns == expected.columns and returned.schema.simpleString() == expected.schema.simpleString()
    # Nested columns compare as text.
    rows = lambda df: df.selectExpr(*[f"cast({c} as string) {c}" if t.startswith(("struct", "array", "map", "timestamp")) else c for c, t in df.dtypes]).collect()
    assert_rows_close([tuple(r) for r in rows(spark.read.schema(expected.schema).parquet(path).select(expected.columns))], [tuple(r) for r in rows(expected)])
    assert returned.count() == expected.count() > 0
