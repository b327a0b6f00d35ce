"""Column expressions shared by the reports and loaders; all run inside Spark's codegen."""

from ledgerline.functions.dates import age_years, epoch_days_to_date, truncated_age, truncated_mean_age
from ledgerline.functions.keys import hash_key
from ledgerline.functions.numeric import half_up_mean, half_up_ratio, hours_between
from ledgerline.functions.prices import parse_price, price_format
from ledgerline.functions.text import fold_name, strip_ws

__all__ = [
    "age_years",
    "epoch_days_to_date",
    "truncated_age",
    "truncated_mean_age",
    "hash_key",
    "half_up_mean",
    "half_up_ratio",
    "hours_between",
    "parse_price",
    "price_format",
    "fold_name",
    "strip_ws",
]
