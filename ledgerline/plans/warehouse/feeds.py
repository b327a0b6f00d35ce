"""Views of the raw car-rental feeds shared by the star, the vault and the analyses.

Every feed arrives out of order, with re-deliveries and corrections. The winning row of a
business key is chosen by an aggregation (see ``operators.latest``), never by load order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_ws
from ledgerline.operators.history import validity_intervals
from ledgerline.operators.latest import latest_per_key

RENT_COLUMNS = ["customer_no", "car_code", "rent_cost", "rent_start_dttm", "rent_end_dttm", "load_dttm", "source_id"]


def latest_rentals(rent_feed: DataFrame) -> DataFrame:
    """One row per ``rent_code``: its delivery with the greatest ``load_dttm``, then ``source_id``."""
    return latest_per_key(rent_feed, ["rent_code"], ["load_dttm", "source_id"], payload=RENT_COLUMNS)


def latest_cars(car_feed: DataFrame) -> DataFrame:
    """One row per ``car_code``: the version with the greatest ``changed_at``, ``load_dttm``, ``source_id``."""
    payload = ["car_model", "brand", "release_year", "model_year", "cost_per_hour", "load_dttm", "source_id"]
    return latest_per_key(car_feed, ["car_code"], ["changed_at", "load_dttm", "source_id"], payload=payload)


def latest_customers(renter_feed: DataFrame) -> DataFrame:
    """One row per ``customer_no``: the version with the greatest ``changed_at``, ``load_dttm``, ``source_id``."""
    payload = [c for c in renter_feed.columns if c != "customer_no"]
    return latest_per_key(renter_feed, ["customer_no"], ["changed_at", "load_dttm", "source_id"], payload=payload)


def latest_jobs(service_jobs: DataFrame) -> DataFrame:
    """One row per ``job_no``: its delivery with the greatest ``load_dttm``, then ``source_id``."""
    payload = ["car_code", "job_type", "start_dttm", "end_dttm", "cost", "load_dttm", "source_id"]
    return latest_per_key(service_jobs, ["job_no"], ["load_dttm", "source_id"], payload=payload)


def latest_fines(fine_feed: DataFrame) -> DataFrame:
    """One row per ``(customer_no, fixed_dttm)``: greatest ``load_dttm``, then paid first, then ``source_id``."""
    payload = ["fine_reason", "place", "is_paid", "cost", "load_dttm", "source_id"]
    return latest_per_key(fine_feed, ["customer_no", "fixed_dttm"], ["load_dttm", "is_paid", "source_id"], payload=payload)


def car_events(rent_events: DataFrame) -> DataFrame:
    """Open and close events with the kind trimmed and lower-cased; other kinds are dropped."""
    kind = F.lower(strip_ws(F.col("event_kind")))
    return (
        rent_events.withColumn("kind", kind)
        .where(F.col("kind").isin("open", "close"))
        .select("rent_code", "kind", "place", "event_dttm", "load_dttm", "source_id")
    )


def car_state_versions(rent_events: DataFrame) -> DataFrame:
    """Per rental, intervals of the car's (open/close, place) state from its events.

    Equal event times resolve to the greatest ``load_dttm``, then ``source_id``; an event that
    repeats the previous kept state is dropped. Columns: ``rent_code, kind, place,
    valid_from_dttm, valid_to_dttm, load_dttm, source_id``.
    """
    return validity_intervals(car_events(rent_events), ["rent_code"], "event_dttm", ["kind", "place"])


def rate_history(car_feed: DataFrame) -> DataFrame:
    """Hourly-rate versions of each car: ``car_code, cost_per_hour, valid_from_dttm, valid_to_dttm, ...``."""
    return validity_intervals(car_feed, ["car_code"], "changed_at", ["cost_per_hour"])


def activity_history(renter_feed: DataFrame) -> DataFrame:
    """Active/inactive periods of each customer: ``customer_no, isactive, valid_from_dttm, valid_to_dttm, ...``."""
    return validity_intervals(renter_feed, ["customer_no"], "changed_at", ["isactive"])


def known_keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct non-NULL values of ``key`` with a constant true ``flag``, for existence tests by left join."""
    return df.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))
