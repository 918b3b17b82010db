"""The three storefront profiles, and helpers for applying per-profile rules to a multi-brand table.

``tile``  one HTML listing per category, plus detail pages for the cards that show no sizes
``feed``  one HTML page per category and size, which points to a JSON feed
``grid``  paginated HTML pages of cards
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, when

from shelflake.errors import InvalidRequestError
from shelflake.scaling import broadcast_join_if_small

TILE, FEED, GRID = PROFILES = ("tile", "feed", "grid")


def is_profile(*profiles: str) -> Column:
    return col("profile").isin(*profiles)


def when_profile(otherwise: Column | None = None, **values: Column) -> Column:
    """Build a CASE WHEN expression on ``profile``, so that all brands are processed in a single pass."""
    (profile, value), *remaining = values.items()
    case_expr = when(is_profile(profile), value)
    for profile, value in remaining:
        case_expr = case_expr.when(is_profile(profile), value)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def with_profile(
    df: DataFrame, storefronts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``profile`` column. With ``how="left"``, brands without a storefront are kept with a null profile."""
    return broadcast_join_if_small(
        df, storefronts.select("brand", "profile"), ["brand"], how
    )


def get_active_profiles(storefronts: DataFrame) -> list[str]:
    """Return the profiles in use, or all if none are. Skipping unused profiles gives a smaller, faster query plan."""
    active_profiles = storefronts.coalesce(1).agg(collect_set("profile")).first()[0]
    return [profile for profile in PROFILES if profile in active_profiles] or list(
        PROFILES
    )


def resolve_brand(storefronts: DataFrame, brand: str | None) -> str:
    """Return the lowercased brand name, or raise ``InvalidRequestError`` if it has no configured storefront."""
    name = (brand or "").lower()
    if storefronts.filter(col("brand") == name).isEmpty():
        raise InvalidRequestError(f"No storefront is configured for brand {brand!r}")
    return name
