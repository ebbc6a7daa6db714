"""Name expressions: display names and a folded key for spelling variants."""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def full_name(first: str = "FirstName", last: str = "LastName") -> Column:
    """FirstName, one space, LastName; a null part and its space are skipped.

    Two null parts give ''. Text is used exactly as given, so case, spaces and
    Unicode form keep names apart.
    """
    return F.concat_ws(" ", F.col(first), F.col(last))


def full_name_strict(first: str = "FirstName", last: str = "LastName") -> Column:
    """FirstName, one space, LastName; null when either part is null."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


@lru_cache(maxsize=100_000)
def fold_name(text: str | None) -> str | None:
    """NFC form, simple lower case, trimmed, white-space runs made one space.

    Simple case mapping keeps one character per character, which Python's
    full mapping does not for a handful of letters (such as a dotted capital
    I); the first character of the full mapping is the simple one.
    """
    if text is None:
        return None
    s = unicodedata.normalize("NFC", text)
    s = "".join(ch.lower()[0] if ch.lower() else ch for ch in s)
    return _SPACES.sub(" ", s).strip()


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_name`; run it on distinct names, not on rows."""
    return names.map(fold_name, na_action="ignore")
