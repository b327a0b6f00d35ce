"""How long customers stay, and how past months kept changing: answers that must count what isn't over yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import ntz_literal
from ledgerline.functions.numeric import int_div, micros_between
from ledgerline.functions.text import fold_name
from ledgerline.operators.latest import latest_per_key
from ledgerline.plans.warehouse import vault
from ledgerline.plans.warehouse.feeds import activity_history, latest_customers
from ledgerline.plans.warehouse.star import LOAD_DIM_CUSTOMER_SQL
from ledgerline.sources.tables import TableFolder

DEFAULT_UNTIL = dt.datetime(2026, 7, 1)

CUSTOMER_ACTIVITY_SURVIVAL_SQL = rf"""WITH spells AS (
    SELECT lower(regexp_replace(c.residence, '^\s+|\s+$', '', 'g')) AS residence_key,
        coalesce(valid_to_dttm <= TIMESTAMP '2026-07-01', false) AS ended,
        (epoch_us(least(coalesce(valid_to_dttm, TIMESTAMP '2026-07-01'), TIMESTAMP '2026-07-01')) - epoch_us(valid_from_dttm)) // 86400000000 AS days
    FROM ({vault.LOAD_SAT_CUSTOMER_ISACTIVE_SQL}) s JOIN ({LOAD_DIM_CUSTOMER_SQL}) c USING (customer_no)
    WHERE isactive AND valid_from_dttm < TIMESTAMP '2026-07-01'
),
grouped AS (SELECT false AS is_total, * FROM spells UNION ALL SELECT true, NULL, ended, days FROM spells),
ends AS (SELECT is_total, residence_key, days, count(*) AS n_ended FROM grouped WHERE ended GROUP BY ALL),
risk AS (
    SELECT e.*, (SELECT count(*) FROM grouped g WHERE g.is_total = e.is_total AND g.residence_key IS NOT DISTINCT FROM e.residence_key
        AND g.days >= e.days) AS n_at_risk FROM ends e
)
SELECT is_total, residence_key, CAST(days AS INTEGER) AS days, n_at_risk, n_ended,
    product(1 - n_ended / n_at_risk) OVER (PARTITION BY is_total, residence_key ORDER BY days) AS survival
FROM risk"""

REVENUE_BY_LOAD_MONTH_SQL = """WITH loads AS (SELECT DISTINCT date_trunc('month', load_dttm) AS m FROM rent_feed),
states AS (
    SELECT l.m, date_trunc('month', r.rent_start_dttm) AS s, r.rent_cost
    FROM loads l JOIN rent_feed r ON date_trunc('month', r.load_dttm) <= l.m
    QUALIFY row_number() OVER (PARTITION BY l.m, r.rent_code ORDER BY r.load_dttm DESC, r.source_id DESC,
        r.rent_cost DESC NULLS LAST, r.rent_start_dttm DESC NULLS LAST) = 1
),
cells AS (
    SELECT a.s, l.m, (SELECT count(*) FROM states x WHERE x.s = a.s AND x.m = l.m) AS n,
        coalesce((SELECT sum(rent_cost) FROM states x WHERE x.s = a.s AND x.m = l.m), 0) AS r
    FROM (SELECT DISTINCT s FROM states) a CROSS JOIN loads l
)
SELECT * FROM (
    SELECT CAST(s AS DATE) AS start_month, CAST(m AS DATE) AS load_month, n - lag(n, 1, 0) OVER w AS rentals_change, r - lag(r, 1, 0) OVER w AS revenue_change
    FROM cells WINDOW w AS (PARTITION BY s ORDER BY m)
) WHERE rentals_change <> 0 OR revenue_change <> 0"""


def customer_activity_survival(renter_feed: DataFrame, until: dt.datetime = DEFAULT_UNTIL) -> DataFrame:
    """Share of active periods that last beyond each length, by residence and, with ``is_total``, over all customers.

    A period that goes on at ``until`` is cut off there: it counts as at risk up to its length, but not as ended. Periods
    are reduced to counts for each length first, so the running sums see a row for each day at most.
    """
    limit = ntz_literal(until)
    ended = F.coalesce(F.col("valid_to_dttm") <= limit, F.lit(False))
    days = int_div(micros_between(F.col("valid_from_dttm"), F.when(ended, F.col("valid_to_dttm")).otherwise(limit)), F.lit(86_400_000_000))
    residence = latest_customers(renter_feed).select("customer_no", fold_name(F.col("residence")).alias("residence_key"))
    spells = activity_history(renter_feed).where(F.col("isactive") & (F.col("valid_from_dttm") < limit)).select("customer_no", days.cast("int").alias("days"), ended.alias("ended"))
    lengths = spells.join(residence, "customer_no").groupBy("residence_key", "days").agg(F.count("*").alias("n"), F.count_if("ended").alias("n_ended"))
    total = lengths.groupBy("days").agg(F.sum("n").alias("n"), F.sum("n_ended").alias("n_ended"))
    groups = lengths.withColumn("is_total", F.lit(False)).unionByName(total.withColumns({"is_total": F.lit(True), "residence_key": F.lit(None).cast("string")}))
    group = Window.partitionBy("is_total", "residence_key")
    at_risk = groups.withColumn("n_at_risk", F.sum("n").over(group.orderBy(F.desc("days")))).where("n_ended > 0")
    survival = F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(group.orderBy("days"))
    return at_risk.select("is_total", "residence_key", "days", "n_at_risk", "n_ended", survival.alias("survival"))


def revenue_by_load_month(rent_feed: DataFrame) -> DataFrame:
    """By how much each load month changed the number of rentals and the revenue of each start month.

    A rental's state at the end of a load month is its last delivery by then. Each new state adds itself and takes
    back the one before, wherever that was counted, so corrections that move or reprice a rental add up.
    """
    month = lambda at: F.trunc(F.to_date(at), "month")
    rows = rent_feed.withColumn("load_month", month("load_dttm"))
    order = ["load_dttm", "source_id", "rent_cost", "rent_start_dttm"]
    states = latest_per_key(rows, ["rent_code", "load_month"], order, payload=["rent_cost", "rent_start_dttm"])
    state = F.struct(month("rent_start_dttm").alias("start_month"), F.coalesce("rent_cost", F.lit(0)).cast("decimal(18,2)").alias("cost"))
    held = states.select("rent_code", "load_month", state.alias("new")).withColumn("old", F.lag("new").over(Window.partitionBy("rent_code").orderBy("load_month")))
    signed = lambda side, sign: F.struct(F.col(f"{side}.start_month"), F.when(F.col(side).isNotNull(), sign).alias("n"), (F.col(f"{side}.cost") * sign).alias("cost"))
    changes = held.select("load_month", F.explode(F.array(signed("new", 1), signed("old", -1))).alias("c")).where("c.n is not null")
    return (
        changes.groupBy("c.start_month", "load_month")
        .agg(F.sum("c.n").alias("rentals_change"), F.sum("c.cost").cast("decimal(28,2)").alias("revenue_change"))
        .where("rentals_change <> 0 or revenue_change <> 0")
    )


def run_customer_activity_survival(spark: SparkSession, folder: str) -> DataFrame:
    return customer_activity_survival(TableFolder(spark, folder).renter_feed)


def run_revenue_by_load_month(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_load_month(TableFolder(spark, folder).rent_feed)
