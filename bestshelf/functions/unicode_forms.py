"""Unicode normal form of names, as an Arrow-batched pandas UDF.

Spark SQL has no Unicode normalisation function, so NFC runs in Python on
Arrow batches.  The module is self-contained so it can be shipped to
executors by value.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf


def normal_form_text(value):
    """NFC, every white-space run as one space, trimmed; None stays None."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split())


def _normal_forms(names: pd.Series) -> pd.Series:
    return names.map(normal_form_text, na_action="ignore")


def normal_form(column):
    """Column of normal forms (built on call, so importing needs no session)."""
    return pandas_udf(_normal_forms, "string")(column)
