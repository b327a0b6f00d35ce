"""What the warehouse believed at earlier load times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.bitemporal import bitemporal_history
from ledgerline.sources.tables import TableFolder

# Every past state is rebuilt from the rows loaded by then, and equal periods of successive states are joined.
CAR_RATE_HISTORY_BITEMPORAL_SQL = """WITH loads AS (
    SELECT car_code, load_dttm, row_number() OVER (PARTITION BY car_code ORDER BY load_dttm) AS n,
        lead(load_dttm) OVER (PARTITION BY car_code ORDER BY load_dttm) AS next_load
    FROM (SELECT DISTINCT car_code, load_dttm FROM car_feed)
),
win AS (
    SELECT l.car_code, l.n, l.load_dttm AS loaded, l.next_load, f.changed_at, f.cost_per_hour
    FROM loads l JOIN car_feed f ON f.car_code = l.car_code AND f.load_dttm <= l.load_dttm
    QUALIFY row_number() OVER (PARTITION BY l.car_code, l.n, f.changed_at
        ORDER BY f.load_dttm DESC, f.source_id DESC, f.cost_per_hour DESC NULLS LAST) = 1
),
starts AS (
    SELECT * FROM win WINDOW w AS (PARTITION BY car_code, n ORDER BY changed_at)
    QUALIFY row_number() OVER w = 1 OR cost_per_hour IS DISTINCT FROM lag(cost_per_hour) OVER w
),
periods AS (SELECT *, lead(changed_at) OVER (PARTITION BY car_code, n ORDER BY changed_at) AS ends FROM starts),
stretches AS (
    SELECT *, n - row_number() OVER (PARTITION BY car_code, cost_per_hour, changed_at, ends ORDER BY n) AS stretch FROM periods
)
SELECT car_code, cost_per_hour, changed_at AS valid_from_dttm, ends AS valid_to_dttm, min(loaded) AS known_from_dttm,
    arg_max(struct_pack(x := next_load), n).x AS known_to_dttm
FROM stretches GROUP BY car_code, cost_per_hour, changed_at, ends, stretch"""


def car_rate_history_bitemporal(car_feed: DataFrame) -> DataFrame:
    """Hourly rates of each car by business time, with the load times in which each period was believed."""
    return bitemporal_history(car_feed, "car_code", "changed_at", "cost_per_hour")


def run_car_rate_history_bitemporal(spark: SparkSession, folder: str) -> DataFrame:
    return car_rate_history_bitemporal(TableFolder(spark, folder).car_feed)
