"""Column functions that parse the locale text found in the raw tables.

All of them are native Spark expressions (no Python UDFs), so they stay inside
whole-stage code generation and return NULL instead of failing on bad text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)

# Brazilian money text: optional '-', digits either plain or in '.'-separated
# groups of three, optional ',' with one or two decimals.
BRL_PATTERN = r"^-?(\d{1,3}(\.\d{3})+|\d+)(,\d{1,2})?$"
DMY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
DMY_HMS_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed from the edges of text: ASCII white space and no-break space.
EDGE_SPACE = " \t\n\r\f\v\u00a0"


def strip_ws(c) -> Column:
    """Remove edge white space of any kind (spaces, tabs, newlines, no-break)."""
    return F.btrim(col_of(c), F.lit(EDGE_SPACE))


def parse_brl(c, currency: str | None = None) -> Column:
    """Brazilian money text ('1.234,56', '-12,3') to DECIMAL(18,2); NULL if malformed.

    ``currency`` (such as 'R$') is removed first, with any white space after it.
    """
    s = strip_ws(c)
    if currency:
        s = strip_ws(F.regexp_replace(s, "^" + currency.replace("$", r"\$") + r"[\s ]*", ""))
    number = F.translate(F.regexp_replace(s, r"\.", ""), ",", ".")
    return F.when(s.rlike(BRL_PATTERN), number.try_cast(MONEY))


def parse_dmy(c) -> Column:
    """Day-first 'd/m/yyyy' text to a date; impossible dates give NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(DMY_PATTERN), F.try_to_date(s, "d/M/yyyy"))


def parse_dmy_hms(c) -> Column:
    """Day-first 'dd/MM/yyyy HH:mm:ss' text to a zone-less timestamp."""
    s = strip_ws(c)
    return F.when(s.rlike(DMY_HMS_PATTERN),
                  F.try_to_timestamp(s, F.lit("d/M/yyyy H:mm:ss")).cast("timestamp_ntz"))


def norm_category(c) -> Column:
    """Category text trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(col_of(c), digits)


# Lower/upper Latin letters with diacritics and their base letters, position by
# position, for accent stripping with ``translate``.
ACCENTED = "ÀÁÂÃÄÅàáâãäåÈÉÊËèéêëÌÍÎÏìíîïÒÓÔÕÖòóôõöÙÚÛÜùúûüÇçÑñÝýÿ"
UNACCENTED = "AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuCcNnYyy"


def strip_accents(c) -> Column:
    """Replace accented Latin letters by their base letter; NULL stays NULL."""
    return F.translate(col_of(c), ACCENTED, UNACCENTED)


def exact_avg(c, scale: int = 2) -> Column:
    """Mean as an exact decimal (sum / count with 15 places kept).

    Rounding a mean to 2 or 4 places after a binary floating mean can land on
    the wrong side of a tie; this keeps ``.xx5`` means exact.
    """
    x = col_of(c)
    return F.try_divide(F.sum(x.cast(DecimalType(24, scale))).cast(DecimalType(20 + scale, scale)),
                        F.count(x).cast(DecimalType(14 - scale, 0)))
