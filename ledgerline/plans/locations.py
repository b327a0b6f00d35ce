"""Cities and member locations matched better: misspelt city names, and a crosswalk in which nobody counts twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import fold_name
from ledgerline.operators.matching import match_one_to_one
from ledgerline.operators.similar import pairs_within_edits
from ledgerline.sources.tables import TableFolder


def misspelt_city_names(city_ref: DataFrame) -> DataFrame:
    """Pairs of folded city names one or two typing errors apart, with the number of city ids of each."""
    named = city_ref.where(F.col("city_name").isNotNull()).select("city_id", fold_name(F.col("city_name")).alias("name"))
    ids = named.groupBy("name").agg(F.countDistinct("city_id").alias("n_ids"))
    pairs = pairs_within_edits(ids, "name", 2)
    for side in ("a", "b"):
        pairs = pairs.join(ids.select(F.col("name").alias(f"text_{side}"), F.col("n_ids").alias(f"n_ids_{side}")), f"text_{side}")
    return pairs.select(F.col("text_a").alias("name_a"), F.col("text_b").alias("name_b"), "edits", "n_ids_a", "n_ids_b")


def crosswalk_one_to_one(city_links: DataFrame, members: DataFrame) -> DataFrame:
    """The crosswalk with one city for a location and one location for a city, those with most members first."""
    pairs = city_links.where("ok_city_id is not null and rs_city_id is not null").select("ok_city_id", "rs_city_id").distinct()
    living = members.select(F.col("id_location").alias("ok_city_id"), "id").distinct().groupBy("ok_city_id").agg(F.count("id").alias("n_members"))
    counted = pairs.join(living, "ok_city_id", "left").fillna(0, ["n_members"])
    return match_one_to_one(counted, "ok_city_id", "rs_city_id", [-F.col("n_members")]).select("ok_city_id", "rs_city_id", "n_members")


def run_misspelt_city_names(spark: SparkSession, folder: str) -> DataFrame:
    return misspelt_city_names(TableFolder(spark, folder).city_ref)


def run_crosswalk_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return crosswalk_one_to_one(t.city_links, t.members)
