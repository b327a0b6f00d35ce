"""Fixed schemas of the raw input tables, applied on read and never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CITY_REF = _schema(("city_id", LongType()), ("city_name", StringType()))
PRODUCT_REF = _schema(("product_id", LongType()), ("product_name", StringType()))
WATCH_PRODUCTS = _schema(("product_id", LongType()))
CITY_LINKS = _schema(("ok_city_id", LongType()), ("rs_city_id", LongType()))
MEMBERS = _schema(
    ("id", LongType()),
    ("create_date", LongType()),
    ("birth_date", LongType()),
    ("gender", ByteType()),
    ("id_country", LongType()),
    ("id_location", LongType()),
    ("id_region", LongType()),
)
PRICE_REPORTS = _schema(("city_id", LongType()), ("product_id", LongType()), ("price", StringType()))

RENTER_FEED = _schema(
    ("customer_no", StringType()),
    ("full_name", StringType()),
    ("passport", StringType()),
    ("birth_date", DateType()),
    ("gender", StringType()),
    ("residence", StringType()),
    ("licence_num", StringType()),
    ("licence_category", StringType()),
    ("licence_valid_from", TimestampNTZType()),
    ("licence_valid_to", TimestampNTZType()),
    ("isactive", BooleanType()),
    ("changed_at", TimestampNTZType()),
    ("load_dttm", TimestampNTZType()),
    ("source_id", StringType()),
)
CAR_FEED = _schema(
    ("car_code", StringType()),
    ("car_model", StringType()),
    ("brand", StringType()),
    ("release_year", IntegerType()),
    ("model_year", IntegerType()),
    ("cost_per_hour", MONEY),
    ("changed_at", TimestampNTZType()),
    ("load_dttm", TimestampNTZType()),
    ("source_id", StringType()),
)
RENT_FEED = _schema(
    ("rent_code", StringType()),
    ("customer_no", StringType()),
    ("car_code", StringType()),
    ("rent_cost", MONEY),
    ("rent_start_dttm", TimestampNTZType()),
    ("rent_end_dttm", TimestampNTZType()),
    ("load_dttm", TimestampNTZType()),
    ("source_id", StringType()),
)
RENT_EVENTS = _schema(
    ("rent_code", StringType()),
    ("event_kind", StringType()),
    ("place", StringType()),
    ("event_dttm", TimestampNTZType()),
    ("load_dttm", TimestampNTZType()),
    ("source_id", StringType()),
)
SERVICE_JOBS = _schema(
    ("job_no", StringType()),
    ("car_code", StringType()),
    ("job_type", StringType()),
    ("start_dttm", TimestampNTZType()),
    ("end_dttm", TimestampNTZType()),
    ("cost", MONEY),
    ("load_dttm", TimestampNTZType()),
    ("source_id", StringType()),
)
FINE_FEED = _schema(
    ("customer_no", StringType()),
    ("fine_reason", StringType()),
    ("place", StringType()),
    ("fixed_dttm", TimestampNTZType()),
    ("is_paid", BooleanType()),
    ("cost", MONEY),
    ("load_dttm", TimestampNTZType()),
    ("source_id", StringType()),
)

TABLES: dict[str, StructType] = {
    "city_ref": CITY_REF,
    "product_ref": PRODUCT_REF,
    "watch_products": WATCH_PRODUCTS,
    "city_links": CITY_LINKS,
    "members": MEMBERS,
    "price_reports": PRICE_REPORTS,
    "renter_feed": RENTER_FEED,
    "car_feed": CAR_FEED,
    "rent_feed": RENT_FEED,
    "rent_events": RENT_EVENTS,
    "service_jobs": SERVICE_JOBS,
    "fine_feed": FINE_FEED,
}

# Headerless delimited exports of the regional datasets: column order as delivered.
DELIMITED = {
    "price": (";", _schema(("city_id", StringType()), ("product_id", StringType()), ("price", StringType()))),
    "watchlist": (";", _schema(("product_id", StringType()))),
    "city": (";", _schema(("city_name", StringType()), ("city_id", StringType()))),
    "product": (";", _schema(("product_name", StringType()), ("product_id", StringType()))),
    "crosswalk": ("\t", _schema(("ok_city_id", StringType()), ("rs_city_id", StringType()))),
    "users": (
        "\t",
        _schema(
            ("id", StringType()),
            ("create_date", StringType()),
            ("birth_date", StringType()),
            ("gender", StringType()),
            ("id_country", StringType()),
            ("id_location", StringType()),
            ("id_region", StringType()),
        ),
    ),
}
