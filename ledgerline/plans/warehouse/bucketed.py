"""The star's rental fact and customer dimension stored so that joining them moves no rows.

Both tables are bucketed and sorted by the same key, so each task joins one bucket of either side as it lies
on disk. The exchange is paid once, when the tables are stored, and saved in every report that joins them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import new_work_dir, save_table
from ledgerline.plans.warehouse.star import _LATEST_RENT_SQL, dim_customer, fct_rent, star_fact
from ledgerline.sources.tables import TableFolder

#: What both tables are bucketed by and joined on.
JOIN_KEY = ("customer_id", "slice")

STAR_TABLES_FOR_JOINING_SQL = f"""WITH {_LATEST_RENT_SQL},
cust AS (
    SELECT customer_no, residence FROM renter_feed
    QUALIFY row_number() OVER (PARTITION BY customer_no ORDER BY changed_at DESC, load_dttm DESC, source_id DESC,
        full_name DESC, passport DESC, birth_date DESC, gender DESC, residence DESC, licence_num DESC) = 1
)
SELECT c.residence, count(*) AS n_rentals, sum(r.rent_cost) AS revenue
FROM latest_rent r LEFT JOIN cust c USING (customer_no) GROUP BY c.residence"""


def sliced(fact: DataFrame, customers: DataFrame, buckets: int, most_rentals: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``slice``, which keeps buckets even.

    The rentals of a customer with more than ``most_rentals`` are dealt over several slices, and the customer's row
    is repeated for each, so every rental still meets it once. Rentals without a known customer are dealt over
    all buckets.
    """
    busy = fact.where("customer_id is not null").groupBy("customer_id").agg(F.count("*").alias("n")).where(F.col("n") > most_rentals)
    slices = save_table(busy.select("customer_id", F.ceil(F.col("n") / most_rentals).cast("int").alias("slices")), "busy-customers")
    count = F.coalesce("slices", F.when(F.col("customer_id").isNull(), buckets).otherwise(1))
    rentals = fact.join(slices, "customer_id", "left").withColumn("slice", F.pmod(F.xxhash64("rent_id"), count).cast("int")).drop("slices")
    every = F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))
    return rentals, customers.join(slices, "customer_id", "left").withColumn("slice", every).drop("slices")


def store_for_joining(
    fact: DataFrame, customers: DataFrame, database: str, location: str, buckets: int = 64, most_rentals: int = 1_000_000
) -> tuple[DataFrame, DataFrame]:
    """Store fact and dimension as bucketed tables of a new ``database`` at ``location``, and return them.

    Choose ``buckets`` so that one bucket of the fact fits a task. A database of that name is an error.
    """
    spark = fact.sparkSession
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{location}'")
    stored = []
    for name, rows in zip(("fct_rent", "dim_customer"), sliced(fact, customers, buckets, most_rentals), strict=True):
        # Dealt by the bucket key first, so that each bucket is one sorted file.
        rows.repartition(buckets, *JOIN_KEY).write.bucketBy(buckets, *JOIN_KEY).sortBy(*JOIN_KEY).saveAsTable(f"`{database}`.`{name}`")
        stored.append(spark.table(f"`{database}`.`{name}`"))
    return stored[0], stored[1]


def revenue_by_residence(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Rentals and revenue by the customer's residence; unknown customers and those without a residence share a row."""
    joined = fact.select(*JOIN_KEY, "cost").join(customers.select(*JOIN_KEY, "residence"), list(JOIN_KEY), "left")
    return joined.groupBy("residence").agg(F.count("*").alias("n_rentals"), F.sum("cost").alias("revenue"))


def run_star_tables_for_joining(spark: SparkSession, folder: str) -> DataFrame:
    """Store the two tables, then report revenue by residence from them."""
    t = TableFolder(spark, folder)
    fact = save_table(star_fact(fct_rent(t.rent_feed, t.renter_feed, t.car_feed)), "rental-fact")
    location = new_work_dir(spark, "joined_star")
    database = location.rpartition("/")[2].replace("-", "_")
    return revenue_by_residence(*store_for_joining(fact, dim_customer(t.renter_feed), database, location))
