"""Business rules for bucketing ages and prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# (inclusive upper bound, label) pairs. The bounds define the groups, even where a label suggests otherwise.
AGE_GROUPS = ((25, "18-25"), (35, "26-35"), (45, "36-45"), (60, "46-60"), (120, "60+"))

# (exclusive upper bound, label) pairs.
PRICE_TIERS = ((200, "Budget"), (1000, "Mid-Range"), (5000, "Premium"))
TOP_PRICE_TIER = "Luxury"


def age_group(age: Column) -> Column:
    """Return the age group, or null if the age is not positive or exceeds the highest bound."""
    return F.when(
        age > 0,
        F.coalesce(*(F.when(age <= bound, label) for bound, label in AGE_GROUPS)),
    )


def price_tier(price: Column) -> Column:
    """Return the price tier. A null price matches no bound, so it defaults to the top tier."""
    return F.coalesce(
        *(F.when(price < bound, label) for bound, label in PRICE_TIERS),
        F.lit(TOP_PRICE_TIER)
    )
