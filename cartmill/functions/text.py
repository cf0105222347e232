"""String expressions to format, normalise and compare names, statuses and email addresses."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def customer_name() -> Column:
    return F.concat("first_name", F.lit(" "), "last_name").alias("customer_name")


def is_status_in(*statuses: str, status: Column | str = "status") -> Column:
    """Match ``status`` against the lowercase ``statuses``, ignoring case but without trimming."""
    return F.lower(status).isin(*statuses)


def carrier() -> Column:
    return F.lower("shipping_method").alias("carrier")


def email_key(email: Column | str) -> Column:
    """Normalise an email address by trimming spaces and lowercasing ASCII letters only."""
    return F.translate(F.trim(email), string.ascii_uppercase, string.ascii_lowercase)
