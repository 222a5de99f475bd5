"""Date-based queries give UTC answers whatever the session time zone."""

import pytest

from cityscope.plans import metrics, weather, yearly
from tests.oracle import assert_same

CASES = [
    (weather.city_daily_weather, weather.CITY_DAILY_WEATHER_SQL),
    (weather.rainfall_monthly_by_city, weather.RAINFALL_MONTHLY_BY_CITY_SQL),
    (metrics.late_metric_datapoints, metrics.LATE_METRIC_DATAPOINTS_SQL),
    (metrics.metric_period_aggregates, metrics.METRIC_PERIOD_AGGREGATES_SQL),
    (yearly.uvi_yearly_index, yearly.UVI_YEARLY_INDEX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_results_do_not_depend_on_session_zone(spark, sf001, query, sql):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_same(query(spark, sf001), sf001, sql, rel=1e-9, abs_=1e-6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
