"""Text normalization for matching variants of names and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using the Unicode collation, so the result is locale-independent."""
    return F.lower(F.collate(text, "UNICODE")).cast("string collate UTF8_BINARY")


def normal_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(lower_case(name)), " {2,}", " ")


def normal_label(label: ColumnOrName) -> Column:
    """Trim, NFC-normalize and lowercase a label.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF. Apply this
    to distinct labels rather than to every row.
    """
    normalize_nfc = F.pandas_udf(lambda labels: labels.str.normalize("NFC"), "string")
    return lower_case(normalize_nfc(F.trim(label)))
