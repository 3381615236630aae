"""Text normalisation as JVM-side column expressions.

Category labels arrive padded, in upper case, or with decomposed accents
(a base letter followed by a combining mark).  Folding makes these spellings
one value while keeping genuinely different words apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode canonical composition through ICU4J, which ships with Spark.  Plain
# ASCII is composed already, so the reflective call is guarded by a cheap
# regex test (and NULL never reaches it).
_NOT_ASCII = r"[^\x00-\x7F]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nfc(c: str | Column) -> Column:
    """Unicode NFC form of a string column; NULL stays NULL."""
    c = _col(c)
    composed = F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False)
    )
    return F.when(c.rlike(_NOT_ASCII), composed).otherwise(c)


def squeeze_spaces(c: str | Column) -> Column:
    """Trim both ends and collapse inner white-space runs to one space."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def fold(c: str | Column) -> Column:
    """Folded text key: NFC, trimmed, inner spaces collapsed, lower case.

    An empty result becomes NULL.
    """
    folded = F.lower(squeeze_spaces(nfc(c)))
    return F.when(folded == "", F.lit(None).cast("string")).otherwise(folded)


def trim_code(c: str | Column) -> Column:
    """Trimmed code; empty becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def unclean(c: str | Column) -> Column:
    """True when a value changes under NFC plus trimming (case is ignored)."""
    c = _col(c)
    return F.coalesce(F.trim(nfc(c)) != c, F.lit(False))


def or_unknown(c: str | Column) -> Column:
    """Missing level becomes the explicit level 'unknown'."""
    return F.coalesce(_col(c), F.lit("unknown"))
