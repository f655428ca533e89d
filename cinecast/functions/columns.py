"""Column expressions: everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never calls back into Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: half stars from 0.5 to 5.0.
HALF_STAR_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Text forms accepted when parsing numbers out of dump lines.
# \z, not $, which also matches before a final line ending.
UNSIGNED_INTEGER = r"\A[0-9]+\z"
UNSIGNED_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"

# The release year is the first bracketed run of ASCII digits in a title; the pattern is
# deliberately unanchored, so "(250) Paper Hours (2004)" gives "250".
RELEASE_YEAR_PATTERN = r"\(([0-9]+)\)"

_BIGINT_MAX = "9223372036854775807"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_half_star(rating: Column | str) -> Column:
    """True when the rating is one of 0.5, 1.0, ..., 5.0; NULL ratings give NULL."""
    return _col(rating).isin(HALF_STAR_RATINGS)


def release_year(title: Column | str, pattern: str = RELEASE_YEAR_PATTERN) -> Column:
    """Digits of the first ``(digits)`` run in the title, as written; NULL when absent."""
    return F.nullif(F.regexp_extract(_col(title), pattern, 1), F.lit(""))


# Seconds that a TIMESTAMP, a 64-bit count of microseconds, can hold on either side of 1970.
TIMESTAMP_SECONDS = 9_223_372_036_854


def _within_timestamps(epoch_s: Column) -> Column:
    """The epoch, or NULL where no TIMESTAMP can hold it, as with epochs in microseconds."""
    return F.when(epoch_s.between(-TIMESTAMP_SECONDS, TIMESTAMP_SECONDS), epoch_s)


def epoch_to_time(epoch_s: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC as a TIMESTAMP instant; NULL where that cannot hold them."""
    return F.timestamp_seconds(_within_timestamps(_col(epoch_s)))


# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, the range of
# timestamps that ordinary clients can hold.
EARLIEST_EPOCH_S = -62135596800
LATEST_EPOCH_S = 253402300799


def bounded_epoch_to_time(epoch_s: Column | str) -> Column:
    """``epoch_to_time`` for years 0001-9999; NULL outside (e.g. epochs given in milliseconds)."""
    e = _col(epoch_s)
    return F.when(e.between(EARLIEST_EPOCH_S, LATEST_EPOCH_S), F.timestamp_seconds(e))


def epoch_in_seconds(epoch: Column | str) -> Column:
    """Epochs after the year 9999 are in milliseconds; bring them to whole seconds."""
    e = _col(epoch)
    return F.when(e > LATEST_EPOCH_S, F.call_function("div", e, F.lit(1000))).otherwise(e)


def ntz_as_instant(ts: Column | str) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as UTC and return the TIMESTAMP instant.

    Casting would interpret the wall clock in the session time zone; measuring the
    distance from the epoch in the NTZ domain keeps the result independent of it."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, _col(ts)))


def split_order_key(salt: str, user_id: Column | str, movie_id: Column | str) -> Column:
    """Lower-case hex MD5 of ``salt:user_id:movie_id``, the repeatable order of a holdout."""
    return F.md5(F.concat_ws(":", F.lit(salt), _col(user_id).cast("string"), _col(movie_id).cast("string")))


def fits_bigint(digits: Column | str) -> Column:
    """True when a string of ASCII digits denotes a value that fits in a signed BIGINT.

    Compares the digits without leading zeros against the largest BIGINT by length, then
    lexically, so no cast can overflow."""
    stripped = F.regexp_replace(_col(digits), r"^0+(?=[0-9])", "")
    n = F.length(stripped)
    max_len = len(_BIGINT_MAX)
    return (n < max_len) | ((n == max_len) & (stripped <= F.lit(_BIGINT_MAX)))


def normalize_genre(piece: Column | str) -> Column:
    """A genre name trimmed of spaces and lower-cased, so spelling variants meet."""
    return F.lower(F.trim(_col(piece)))


def utc_date_of_epoch(epoch_s: Column | str) -> Column:
    """Calendar day, in UTC, of an epoch in seconds; independent of the session time zone.

    NULL where ``epoch_to_time`` is."""
    return F.date_from_unix_date(F.floor(_within_timestamps(_col(epoch_s)) / F.lit(86400)).cast("int"))


def utc_epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC of a TIMESTAMP, rounded down."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("long")
