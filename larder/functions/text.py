"""Text and date cleaning expressions for recipe fields.

All built-in Spark expressions.  Java's ``(?U)`` flag makes ``\\s`` and
``\\p{L}`` follow Unicode, so non-breaking and other Unicode blanks count as
white space and accented letters count as letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written exactly as YYYY-MM-DD (validity checked separately).
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Four digits then '-' at the start: the year of a publication date.
YEAR_PREFIX = r"^[0-9]{4}-"
UNICODE_BLANKS = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """DATE for text that is a real calendar day written exactly YYYY-MM-DD.

    Slashes, a time part, '' and impossible days such as 2017-02-30 give
    NULL; year 0000 does not exist and gives NULL too.
    """
    c = _col(c)
    shaped = c.rlike(ISO_DATE_SHAPE) & (F.substring(c, 1, 4) != "0000")
    return F.when(shaped, F.try_to_date(c, "yyyy-MM-dd"))


def year_prefix(c: Column | str) -> Column:
    """Year as INT when the text starts with four digits and '-', else NULL."""
    c = _col(c)
    return F.when(c.rlike(YEAR_PREFIX), F.substring(c, 1, 4).cast("int"))


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def squeeze_blanks(c: Column | str) -> Column:
    """Trim, then turn inner runs of white space into one blank; NULL stays NULL."""
    return F.regexp_replace(strip_blanks(c), UNICODE_BLANKS, " ")


def has_text(c: Column | str) -> Column:
    """TRUE when the value is neither NULL nor ''."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def is_blank(c: Column | str) -> Column:
    """TRUE for NULL or text made only of white space."""
    c = _col(c)
    return c.isNull() | (strip_blanks(c) == "")


def contains_any(c: Column | str, keywords, ignore_case: bool = False) -> Column:
    """TRUE when the text contains any keyword as a substring; NULL text gives NULL.

    In a filter NULL counts as no match.  Built from ``contains`` (not a
    regular expression) and left without a NULL guard so that Parquet scans
    receive the pushed-down ``StringContains`` filters.
    """
    keywords = list(keywords)
    if not keywords:
        raise ValueError("at least one keyword is needed")
    c = _col(c)
    subject = F.lower(c) if ignore_case else c
    cond = None
    for k in keywords:
        k = k.lower() if ignore_case else k
        term = subject.contains(k)
        cond = term if cond is None else (cond | term)
    return cond


def split_lines(c: Column | str) -> Column:
    """Ingredient text split at newlines, each part trimmed, empty parts dropped."""
    parts = F.split(_col(c), "\n")
    return F.filter(F.transform(parts, lambda p: strip_blanks(p)), lambda p: p != "")
