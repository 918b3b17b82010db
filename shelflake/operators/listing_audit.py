"""Data quality reports on raw listings, exposing issues that cleaning would hide.

Listings can be heavily skewed towards one promoted product, so every report aggregates before it shuffles
and none uses a window over the listings of a product or brand.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
    min_by,
    percentile,
    sequence,
    struct,
    unix_date,
    when,
)

from shelflake.functions.dates import utc_date
from shelflake.functions.json_text import parse_object, text_value
from shelflake.functions.text import (
    join_with_commas,
    first_non_empty,
    is_non_empty,
    get_matching_names,
    or_empty,
    trim,
)
from shelflake.functions.titles import (
    CLOTHING_KEYWORDS,
    contains_any_keyword,
    contains_word,
    build_search_text,
)
from shelflake.profiles import FEED, when_profile, is_profile
from shelflake.scaling import skew_aware_join
from shelflake.schema import DROP_KEY, PRODUCT_FIELDS, RECORD_FIELDS
from shelflake.workspace import materialize


def enrich_from_categories(listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Enrich listings with the current settings of the category named in ``extra``. Requires a ``profile`` column.

    If that category is not configured, ``known`` is false and the settings are empty.
    """
    category_name = text_value(col("named.category"))
    category_path = text_value(col("named.category_path"))
    category = when_profile(
        tile=concat(lit("/"), category_name), feed=category_name, grid=category_path
    )
    listings = (
        _with_parsed_category(listings).withColumn("category", category).drop("named")
    )

    settings = categories.select(
        "brand", "category", struct("gender", "age_group", "subtitle").alias("settings")
    )
    subtitle = col("settings.subtitle")
    return (
        skew_aware_join(listings, settings, ["brand", "category"])
        .withColumns(
            {
                "known": col("settings").isNotNull(),
                "gender": coalesce("settings.gender", array()),
                "age_group": or_empty(col("settings.age_group")),
                "subtitle": when_profile(
                    tile=subtitle, feed=col("subtitle"), grid=or_empty(subtitle)
                ),
            }
        )
        .drop("settings")
    )


def compute_category_yield(listings: DataFrame) -> DataFrame:
    """Count each category's products, including how many are exclusive to it and how many it lists first."""
    category = first_non_empty(
        text_value(col("named.category_path")), text_value(col("named.category"))
    )
    memberships = (
        _with_parsed_category(_filter_with_id(listings))
        .groupBy("brand", "id", category.alias("category"))
        .agg(count("*").alias("listings"), F.min("record_order").alias("first_seen"))
        .withColumn("first_seen", when(col("category") != "", col("first_seen")))
    )
    # Aggregate by category and by product in a single pass. Each product is attributed to its first category.
    totals = memberships.groupingSets(
        [["brand", "category"], ["brand", "id"]], "brand", "category", "id"
    ).agg(
        min_by("category", "first_seen").alias("credited"),
        F.sum("listings").alias("listings"),
        count("first_seen").alias("members"),
    )
    is_product = col("id").isNotNull()
    return (
        totals.filter(col("members") > 0)
        .groupBy("brand", col("credited").alias("category"))
        .agg(
            F.sum(when(~is_product, col("listings"))).alias("listings"),
            F.sum(when(~is_product, col("members"))).alias("products"),
            count_if(is_product & (col("members") == 1)).alias("exclusive_products"),
            count_if(is_product).alias("first_products"),
        )
    )


def count_keyword_matches(
    listings: DataFrame, keywords: Sequence[str] = CLOTHING_KEYWORDS
) -> DataFrame:
    """Count the feed listings and products that each clothing keyword filters out, and its substring-only matches."""
    text = col("text")
    matches = [
        when(
            contains_any_keyword(text, [keyword]),
            struct(lit(keyword), contains_word(text, keyword)),
        )
        for keyword in keywords
    ]
    return (
        _filter_with_id(listings)
        .withColumn("text", build_search_text(col("title"), col("subtitle")))
        .filter(is_profile(FEED) & contains_any_keyword(text, keywords))
        .select("brand", "id", inline(array(*matches)).alias("keyword", "as_word"))
        .filter(col("keyword").isNotNull())
        .groupBy("brand", "keyword")
        .agg(
            count("*").alias("listings"),
            count_distinct("id").alias("products"),
            count_if(~col("as_word")).alias("inside_word_only"),
        )
    )


def find_duplicate_conflicts(listings: DataFrame) -> DataFrame:
    """Find products that are duplicated within a drop, and the fields on which the duplicates conflict."""
    fields = [or_empty(col(name)).alias(name) for name in PRODUCT_FIELDS]
    versions = (
        _filter_with_id(listings)
        .groupBy(*DROP_KEY, "id", *fields)
        .agg(count("*").alias("listings"), F.min("record_order").alias("first_record"))
    )
    conflicting_fields = get_matching_names(
        {name: F.min(name) != F.max(name) for name in PRODUCT_FIELDS}
    )
    products = versions.groupBy(*DROP_KEY, "id").agg(
        F.sum("listings").alias("listings"),
        count("*").alias("versions"),
        join_with_commas(conflicting_fields).alias("conflicting_fields"),
        F.min("first_record").alias("first_record"),
    )
    return products.filter(col("listings") > 1)


def profile_columns(
    listings: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Profile each text field per drop. Values are counted first, so each distinct value is inspected once."""
    unpivoted = listings.unpivot(list(DROP_KEY), list(fields), "field", "value")
    value_counts = unpivoted.groupBy(*DROP_KEY, "field", "value").count()
    value, row_count = col("value"), col("count")
    return value_counts.groupBy(*DROP_KEY, "field").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
        F.sum(when(trim(value) == "", row_count).otherwise(0)).alias("blank_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
    )


def check_drop_freshness(listings: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Classify each brand's drop as on time, late, partly late or missing for every day in the covered date range."""
    drops = listings.groupBy(*DROP_KEY).agg(
        count("*").alias("listings"),
        count_if(utc_date(col("landed_at")) > col("snapshot_date")).alias(
            "late_listings"
        ),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    drops = materialize(drops)
    date_range = drops.agg(
        sequence(F.min("snapshot_date"), F.max("snapshot_date"))
    ).scalar()
    brands = drops.select("brand").union(storefronts.select("brand")).distinct()
    expected_drops = brands.withColumn("snapshot_date", explode(date_range))

    listing_count = col("listings")
    late_count = col("late_listings")
    state = (
        when(listing_count == 0, "missing")
        .when(late_count == 0, "on_time")
        .when(late_count == listing_count, "late")
    )
    freshness = expected_drops.join(drops, list(DROP_KEY), "left").fillna(
        0, ["listings", "late_listings"]
    )
    return freshness.withColumn("state", state.otherwise("partly_late"))


def detect_low_volume_drops(
    listings: DataFrame,
    lookback_days: int = 7,
    min_days: int = 3,
    min_share: float = 0.5,
) -> DataFrame:
    """Compare each drop's distinct product count with the brand's rolling median over the preceding days."""
    product_id = when(is_non_empty(col("id")), col("id"))
    drops = listings.groupBy(*DROP_KEY).agg(
        count_distinct(product_id).alias("products")
    )

    lookback_window = (
        Window.partitionBy("brand")
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline = when(
        count("*").over(lookback_window) >= min_days,
        percentile("products", 0.5).over(lookback_window),
    )
    state = (
        when(col("baseline").isNull(), "no_baseline")
        .when(col("products") < col("baseline") * min_share, "thin")
        .otherwise("normal")
    )
    return drops.withColumn("baseline", baseline).withColumn("state", state)


def _filter_with_id(listings: DataFrame) -> DataFrame:
    return listings.filter(is_non_empty(col("id")))


def _with_parsed_category(listings: DataFrame) -> DataFrame:
    return listings.withColumn(
        "named", parse_object(col("extra"), "category variant, category_path variant")
    )
