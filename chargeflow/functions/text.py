"""Normalisation of delivered text keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a delivered key: space, tab, no-break space.
BLANKS = " \t\u00a0"


def strip_blanks(col: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and no-break spaces."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(BLANKS))


def sector_key(col: Column | str) -> Column:
    """The matching key of a sector name: blanks stripped, lower case.

    A null stays null and an all-blank value becomes the empty string.
    """
    return F.lower(strip_blanks(col))
