"""Phrase-based review sentiment.

Matching is on the whole review text, exact: case, spaces and Unicode variants
of a phrase do not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Overall review sentiment: the 17 phrases scored -1.
NEGATIVE_PHRASES = (
    "Horrible service", "Packaging was poor", "Not worth the price",
    "Portion size smaller than expected", "Food quality is not good", "Food safety issue",
    "Very late", "Cold food", "Worst order", "Never again", "Stale food served",
    "Could be hotter", "Packaging issue", "Bad taste", "Terrible hygiene",
    "Food quality not great", "Not recommended",
)
# Overall review sentiment: the 8 phrases scored +1.
POSITIVE_PHRASES = (
    "Fresh and delicious", "Excellent service", "Satisfied overall", "Okay experience",
    "Good but can improve", "Great taste!", "Loved it!", "Super fast delivery",
)
# Overall review sentiment: the 2 phrases scored 0.
NEUTRAL_PHRASES = ("Average experience", "Tasty but a bit late")

# Food sentiment: phrases scored -1 and +1.
FOOD_NEGATIVE = (
    "Not worth the price", "Portion size smaller than expected", "Food quality is not good",
    "Food safety issue", "Bad taste", "Food quality not great", "Not recommended",
)
FOOD_POSITIVE = ("Fresh and delicious", "Great taste!", "Satisfied overall", "Loved it!")

# Delivery sentiment: phrases scored -1 and +1.
DELIVERY_NEGATIVE = (
    "Packaging was poor", "Packaging issue", "Very late", "Cold food", "Stale food served",
    "Could be hotter",
)
DELIVERY_POSITIVE = ("Super fast delivery",)

# Service sentiment: phrases scored -1 and +1.
SERVICE_NEGATIVE = ("Horrible service", "Terrible hygiene")
SERVICE_POSITIVE = ("Excellent service", "Loved it!")

VOCABULARY = NEGATIVE_PHRASES + POSITIVE_PHRASES + NEUTRAL_PHRASES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_sentiment(text: Column | str) -> Column:
    """-1, 0 or +1 for a known phrase; NULL for any other text and for NULL."""
    t = _col(text)
    return (F.when(t.isin(*NEGATIVE_PHRASES), F.lit(-1))
            .when(t.isin(*POSITIVE_PHRASES), F.lit(1))
            .when(t.isin(*NEUTRAL_PHRASES), F.lit(0))
            .cast("int"))


def _aspect(text: Column | str, negative: tuple[str, ...], positive: tuple[str, ...]) -> Column:
    t = _col(text)
    return (F.when(t.isNull(), F.lit(None).cast("int"))
            .when(t.isin(*negative), F.lit(-1))
            .when(t.isin(*positive), F.lit(1))
            .otherwise(F.lit(0)))


def food_sentiment(text: Column | str) -> Column:
    """-1 or +1 for a food phrase, 0 for other text, NULL for NULL."""
    return _aspect(text, FOOD_NEGATIVE, FOOD_POSITIVE)


def delivery_sentiment(text: Column | str) -> Column:
    """-1 or +1 for a delivery phrase, 0 for other text, NULL for NULL."""
    return _aspect(text, DELIVERY_NEGATIVE, DELIVERY_POSITIVE)


def service_sentiment(text: Column | str) -> Column:
    """-1 or +1 for a service phrase, 0 for other text, NULL for NULL."""
    return _aspect(text, SERVICE_NEGATIVE, SERVICE_POSITIVE)


def is_negative_phrase(text: Column | str) -> Column:
    """True when the text is exactly one of the phrases the overall score rates -1."""
    return F.coalesce(_col(text).isin(*NEGATIVE_PHRASES), F.lit(False))


def in_vocabulary(text: Column | str) -> Column:
    return F.coalesce(_col(text).isin(*VOCABULARY), F.lit(False))
