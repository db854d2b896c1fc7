"""Column builders: phase labels, flags, prep bands, phrase sentiment, exact sums."""

from winback.functions.flags import yes_no
from winback.functions.phases import crisis_phase, pre_crisis
from winback.functions.prep import prep_time_level
from winback.functions.sentiment import (
    delivery_sentiment,
    food_sentiment,
    is_negative_phrase,
    review_sentiment,
    service_sentiment,
)

__all__ = [
    "crisis_phase", "pre_crisis", "yes_no", "prep_time_level", "review_sentiment",
    "food_sentiment", "delivery_sentiment", "service_sentiment", "is_negative_phrase",
]
