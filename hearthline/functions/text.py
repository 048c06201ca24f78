"""Text normalisation used for keys and groupings.

Stored text keeps its original spelling.  String keys are compared on their
lower case without trailing blanks (leading blanks stay significant), and
free-text categories such as statuses or education levels are compared on
their lower case without surrounding blanks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_form(c: str | Column) -> Column:
    """Comparison form of a string key: lower case, trailing blanks removed."""
    return F.lower(F.rtrim(_col(c)))


def category(c: str | Column) -> Column:
    """Comparison form of a category label: lower case, surrounding blanks removed."""
    return F.lower(F.trim(_col(c)))


def loose_text(c: str | Column) -> Column:
    """Loose comparison form: lower case, trimmed, inner runs of blanks squeezed to one."""
    return F.regexp_replace(F.lower(F.trim(_col(c))), " +", " ")


def trimmed_length(c: str | Column) -> Column:
    """Length in code points after dropping trailing blanks."""
    return F.length(F.rtrim(_col(c)))
