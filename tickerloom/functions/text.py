"""String expressions for normalizing ticker symbols and formatting recommendations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, upper, when

# Every character with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# User-facing text for labels 0 and 1.
HOLD_TEXT = "Hold"
ACTION_TEXT = "Action (Buy/Sell)"


def strip(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_ticker(text: Column | str) -> Column:
    """Strip and uppercase a ticker, returning null if the result is empty."""
    return nullif(upper(strip(text)), lit(""))


def label_text(label: Column) -> Column:
    """Map a 0/1 label to its recommendation text, preserving nulls."""
    return when(label == 1, ACTION_TEXT).when(label.isNotNull(), HOLD_TEXT)
