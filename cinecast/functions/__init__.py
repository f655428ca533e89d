"""Column expressions shared by the operators."""

from cinecast.functions.columns import (
    HALF_STAR_RATINGS,
    UNSIGNED_DECIMAL,
    UNSIGNED_INTEGER,
    bounded_epoch_to_time,
    epoch_in_seconds,
    epoch_to_time,
    fits_bigint,
    is_half_star,
    normalize_genre,
    ntz_as_instant,
    release_year,
    split_order_key,
    utc_date_of_epoch,
    utc_epoch_seconds,
)

__all__ = [
    "HALF_STAR_RATINGS",
    "UNSIGNED_DECIMAL",
    "UNSIGNED_INTEGER",
    "bounded_epoch_to_time",
    "epoch_in_seconds",
    "epoch_to_time",
    "fits_bigint",
    "is_half_star",
    "normalize_genre",
    "ntz_as_instant",
    "release_year",
    "split_order_key",
    "utc_date_of_epoch",
    "utc_epoch_seconds",
]
