"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: separators (Z), the ASCII controls
# tab, line feed, vertical tab, form feed, carriage return, the four information
# separators 0x1C-0x1F and next line 0x85.  Written so that both Java and RE2
# regular expressions read it the same way.
WHITESPACE_CLASS = r"[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]"


def rstrip(col: Column) -> Column:
    """Remove all trailing white space, Unicode included; null stays null."""
    return F.regexp_replace(col, WHITESPACE_CLASS + "+$", "")


def strip(col: Column) -> Column:
    """Remove surrounding white space, Unicode included; null stays null."""
    return F.regexp_replace(col, "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", "")


def canonical_label(col: Column) -> Column:
    """Surrounding white space removed and letters lower-cased, to compare labels loosely."""
    return F.lower(strip(col))


def empty_to_null(col: Column) -> Column:
    """Empty text becomes null, as the text and XML readers of the source files do."""
    return F.when(col == F.lit(""), F.lit(None)).otherwise(col)
