"""Validation and normalization of text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, octet_length, translate, unhex, when

from curbflow.functions.columns import ColumnOrName, as_column

ID_DIGITS = 32

_PADDING_CHARS = " \t\N{NO-BREAK SPACE}"


def is_not_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains a character above U+0020. Never null.

    Unlike a check based on `trim`, this also treats tabs, line breaks and control characters as blank.
    """
    text = as_column(text)
    return text.isNotNull() & text.rlike(r"[^\x00-\x20]")


def is_well_formed_id(text: ColumnOrName) -> Column:
    """Check whether a medallion or licence is exactly 32 uppercase hex digits. Never null."""
    text = as_column(text)
    return octet_length(text).eqNullSafe(ID_DIGITS) & F.hex(unhex(text)).eqNullSafe(
        text
    )


def normalize_id(text: ColumnOrName) -> Column:
    """Trim and uppercase a medallion or licence if that makes it well-formed; otherwise return it unchanged."""
    cleaned = translate(btrim(text, lit(_PADDING_CHARS)), "abcdef", "ABCDEF")
    return when(
        ~is_well_formed_id(text) & is_well_formed_id(cleaned), cleaned
    ).otherwise(as_column(text))


def normalize_payment_type(text: ColumnOrName) -> Column:
    """Normalize a payment type to `CSH`, `CRD` or `OTHER`, ignoring ASCII case and surrounding spaces.

    Avoids `upper`, which also maps some non-ASCII letters to ASCII ones.
    """
    text = as_column(text)
    return (
        when(text.isin("CSH", "CRD"), text)
        .when(text.rlike(r"(?i)^ *CSH *\z"), "CSH")
        .when(text.rlike(r"(?i)^ *CRD *\z"), "CRD")
        .otherwise("OTHER")
    )
