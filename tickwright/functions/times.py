"""UTC timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000


def slot_of_micros(micros: str, seconds: int) -> str:
    """Return the index, from the epoch, of the ``seconds``-long time slot containing ``micros``."""
    slot_micros = seconds * MICROS_PER_SECOND
    return f"((({micros}) - pmod({micros}, {slot_micros}L)) DIV {slot_micros}L)"


def slot_of(ts: str, seconds: int) -> str:
    """Return the index of the time slot containing a timestamp; slot starts are inclusive."""
    return slot_of_micros(f"unix_micros({ts})", seconds)


def next_slot(ts: str, seconds: int) -> str:
    """Return the index of the first time slot that starts strictly after a timestamp."""
    return f"({slot_of(ts, seconds)} + 1)"


def slot_start(slot: str, seconds: int) -> str:
    """Return the start timestamp for a slot index."""
    return f"timestamp_seconds(({slot}) * {seconds}L)"


def floor_time(ts: str, seconds: int) -> str:
    """Truncate a timestamp to the start of its time slot."""
    return slot_start(slot_of(ts, seconds), seconds)


def seconds_before(ts: str, seconds: int) -> str:
    """Subtract ``seconds`` from a timestamp, unaffected by daylight saving transitions."""
    return f"timestamp_micros(unix_micros({ts}) - {seconds * MICROS_PER_SECOND}L)"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND}D)"


def utc_date(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({slot_of(ts, DAY)}))"


def utc_hour(ts: str) -> str:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return f"int({_second_of_day(ts)} DIV {HOUR})"


def format_utc_timestamp(ts: str) -> str:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` in UTC."""
    second = _second_of_day(ts)
    hhmmss = f"{second} DIV {HOUR} * 10000 + {second} DIV {MINUTE} % 60 * 100 + {second} % 60"
    return f"concat(date_format({utc_date(ts)}, 'yyyyMMdd'), '_', lpad(string({hhmmss}), 6, '0'))"


def from_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds, rounded down, to a timestamp; null outside years 1 to 9999."""
    return f"IF({_in_timestamp_range(f'{millis} / 1000')}, timestamp_millis(floor({millis})), NULL)"


def from_epoch_seconds(seconds: str) -> str:
    """Convert possibly fractional epoch seconds to a timestamp; null outside years 1 to 9999."""
    micros = f"bigint(rint({seconds} * {MICROS_PER_SECOND}))"
    return f"IF({_in_timestamp_range(seconds)}, timestamp_micros({micros}), NULL)"


def _second_of_day(ts: str) -> str:
    return (
        f"(pmod(unix_micros({ts}), {DAY * MICROS_PER_SECOND}L) DIV {MICROS_PER_SECOND})"
    )


def _in_timestamp_range(epoch_seconds: str) -> str:
    return f"({epoch_seconds} >= -62135596800 AND {epoch_seconds} < 253402300800)"
