"""Text normalisation of customer names, to find spellings of one customer."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_form(name: str | None) -> str | None:
    """NFC, then full case folding, then outer white space removed and inner runs made one space."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFC", name).casefold()
    return " ".join(folded.split())


def normal_name(c: Column) -> Column:
    """The normal form of a name column, computed in Arrow batches.

    The batch function is self-contained, so executors need only the
    standard library and pandas, not this package.
    """
    def batch(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(s):
            return " ".join(ud.normalize("NFC", s).casefold().split())

        return names.map(one, na_action="ignore")

    return F.pandas_udf(batch, "string")(c)


def tidy_name(c: Column) -> Column:
    """A name column in NFC without outer white space and with single inner spaces; case stays."""
    def batch(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda s: " ".join(ud.normalize("NFC", s).split()), na_action="ignore")

    return F.pandas_udf(batch, "string")(c)
