"""Ticks: a bar's time and start price as a single value, ordered by time and then by price.

Taking the min or max of a struct forces a sort-based aggregation, whereas integers support hash
aggregation. Ticks are therefore packed into integers whenever the encoding is lossless.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmill.functions.clock import is_valid_time

# A packed tick stores the price in millionths in its last 13 digits and the time in the rest.
_PRICE_SCALE = 10**6
_SCALED_PRICE_LIMIT = 10**13


def tick(time_column: str, price_column: str) -> Column:
    """Build a struct of ``time`` and ``price`` from the two named columns."""
    return F.struct(
        F.col(time_column).alias("time"), F.col(price_column).alias("price")
    )


def pack_tick(time: Column, price: Column) -> Column:
    """Encode a tick as an integer that sorts by time string and then by price.

    Returns null unless the time is valid and the price is positive, below ten million and has at
    most six decimal places.
    """
    scaled = F.rint(price * _PRICE_SCALE)
    is_packable = (
        (price > 0) & (scaled < _SCALED_PRICE_LIMIT) & (scaled / _PRICE_SCALE == price)
    )
    digits = F.replace(time, F.lit(":")).try_cast("bigint")
    # As a string, 09:00 sorts just before 09:00:00, so the lowest bit flags explicit seconds.
    time_key = F.when(F.octet_length(time) > 5, digits * 2 + 1).otherwise(digits * 200)
    return F.when(
        is_packable & is_valid_time(time),
        time_key * _SCALED_PRICE_LIMIT + scaled.cast("bigint"),
    )


def unpack_tick(packed: Column) -> Column:
    """Decode an integer from ``pack_tick`` into a struct of ``time`` and ``price``."""
    time_key = F.call_function("div", packed, F.lit(_SCALED_PRICE_LIMIT))
    digits = F.lpad(F.shiftright(time_key, 1).cast("string"), 6, "0")
    hours, minutes, seconds = (F.substring(digits, pos, 2) for pos in (1, 3, 5))
    time = F.concat_ws(":", hours, minutes, F.when(time_key % 2 == 1, seconds))
    return F.struct(
        time.alias("time"), (packed % _SCALED_PRICE_LIMIT / _PRICE_SCALE).alias("price")
    )
