"""Shared test helpers: made-up weather documents and frame comparison."""

import json
import math

import pandas as pd


def doc(city, dt, temp=280.0, humidity=80, clouds=50, lat=51.5, lon=-0.12, cid=1, weather=("Clouds", "cloudy"),
        rain=None, deg=90, speed=3.0, temp_max=None):
    """A made-up weather document in the landed JSON shape."""
    body = {"coord": {"lon": lon, "lat": lat}, "main": {"temp": temp, "temp_min": temp - 2,
                                                        "temp_max": temp + 2 if temp_max is None else temp_max,
                                                        "humidity": humidity},
            "wind": {"speed": speed, "deg": deg}, "clouds": {"all": clouds}, "dt": dt, "id": cid, "name": city,
            "weather": [] if weather is None else [{"id": 1, "main": weather[0], "description": weather[1]}]}
    if rain is not None:
        body["rain"] = {"1h": rain}
    return json.dumps(body)


def raw_rows(spark, rows):
    """weather_raw-shaped frame from (file_name, fetched_at_epoch, body) tuples."""
    df = spark.createDataFrame(rows, "file_name string, fetched_s long, body string")
    from pyspark.sql import functions as F
    return df.select("file_name", F.timestamp_seconds("fetched_s").alias("fetched_at"), "body")


def sort_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    cols = list(pdf.columns)
    return pdf.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)


def assert_rows_close(left, right, rel=1e-9, abs_=1e-9):
    """Compare two lists of tuples as multisets, floats approximately."""
    def key(row):
        return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                     for v in row)

    a = sorted(left, key=key)
    b = sorted(right, key=key)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (x, y)
                elif math.isnan(u) or math.isnan(v):
                    assert math.isnan(u) and math.isnan(v)
                else:
                    assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_), (x, y)
            elif isinstance(u, tuple) and isinstance(v, tuple):
                assert_rows_close([u], [v], rel, abs_)
            else:
                assert u == v, (x, y)
