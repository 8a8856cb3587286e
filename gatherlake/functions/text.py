"""String cleaning. Trimming strips leading and trailing spaces, but not tabs or no-break spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_trimmed(text: Column | str) -> Column:
    """Trim and uppercase a string. Used to normalize city names for comparison."""
    return F.upper(F.trim(text))


def lower_trimmed(text: Column | str) -> Column:
    """Trim and lowercase a string. Used to normalize codes, such as countries, for comparison."""
    return F.lower(F.trim(text))


def trimmed_length(text: Column | str) -> Column:
    """Return the character count after trimming, or 0 for null."""
    return F.coalesce(F.length(F.trim(text)), F.lit(0))


def coalesce_default(text: Column | str, default: str) -> Column:
    """Replace null with ``default``, leaving empty strings unchanged."""
    return F.coalesce(text, F.lit(default))
