"""Text renderings used by the result table."""

from __future__ import annotations

from pyspark.sql import Column


def java_double_text(value: Column) -> Column:
    """A double as Java's ``Double.toString`` prints it.

    Plain decimal with at least one fractional digit ('660.0') when
    0.001 <= |x| < 10^7, otherwise scientific ('1.23456789E7'). Spark's cast of
    a double to text follows the same rules.
    """
    return value.cast("double").cast("string")


def iso_duration(seconds: int) -> str:
    """ISO-8601 duration text as ``java.time.Duration`` prints it (PT1H, PT15S)."""
    if seconds <= 0:
        return "PT0S"
    hours, rest = divmod(seconds, 3600)
    minutes, secs = divmod(rest, 60)
    out = "PT"
    if hours:
        out += f"{hours}H"
    if minutes:
        out += f"{minutes}M"
    if secs:
        out += f"{secs}S"
    return out
