"""User-id predicates shared by the feature families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Account ids start with this text, in any case; guests and bare numbers do not.
ACCOUNT_PREFIX = "USER"


def has_prefix(user: Column, prefix: str | None) -> Column:
    """True when the upper-cased id starts with ``prefix``; always true for ``None``."""
    if prefix is None:
        return user.isNotNull()
    return user.isNotNull() & F.upper(user).startswith(prefix.upper())


def known_users(df: DataFrame, prefix: str | None = None, user_col: str = "user_id") -> DataFrame:
    """Rows with a non-null user id, optionally restricted to account ids.

    Ids are kept as stored: ``user_x`` and ``USER_x`` remain two users.
    """
    return df.where(has_prefix(F.col(user_col), prefix))


def normalized_id(user: Column) -> Column:
    """Id with surrounding spaces removed and upper-cased, for spotting variants."""
    return F.upper(F.trim(user))
