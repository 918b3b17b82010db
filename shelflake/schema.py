"""Column names and schemas of the records passed between jobs. The library never uses schema inference.

A *listing* is one observation of a product, with every field stored as a string. It belongs to a *drop*, which
is one brand's delivery for one day. Since a DataFrame has no row order, "the first listing" always means the one
with the lowest ``record_order``, a column of any sortable type. A row with a null ``record_order`` is not a
listing, but a placeholder indicating that its drop was delivered.
"""

# The header of a product CSV file.
STANDARD_HEADER = (
    "id",
    "title",
    "subTitle",
    "url",
    "image",
    "price_sale",
    "price_original",
    "gender",
    "age_group",
    "brand",
    "extra",
)

# Maps CSV header names to DataFrame columns. ``brand`` is reserved for the drop's brand, which is authoritative.
HEADER_TO_COLUMN = {name: name for name in STANDARD_HEADER} | {
    "subTitle": "subtitle",
    "brand": "row_brand",
}

RECORD_FIELDS = tuple(HEADER_TO_COLUMN.values())
PRODUCT_FIELDS = tuple(
    name for name in RECORD_FIELDS if name not in ("id", "row_brand")
)
PRICE_FIELDS = ("price_sale", "price_original")

DROP_KEY = ("brand", "snapshot_date")
PRODUCT_KEY = ("brand", "id")
PAGE_KEY = ("brand", "crawl_date", "url")

EMBEDDING_DIMENSIONS = 64

TABLE_SCHEMAS = {
    "storefronts": "brand string, profile string, site_root string, base_url string, api_base string",
    "categories": (
        "category_id bigint, brand string, category string, legacy_path string, gender array<string>, "
        "age_group string, subtitle string"
    ),
    "size_facets": "facet_id bigint, category_id bigint, size_label string, facet_path string",
    "extract_requests": "request_id bigint, run_date date, brand string, category string, max_pages string",
    "responses": (
        "response_id bigint, brand string, crawl_date date, url string, fetched_at timestamp, status int, "
        "content_type string, body string"
    ),
    "raw_listings": (
        "row_id bigint, brand string, snapshot_date date, landed_at timestamp, "
        + ", ".join(f"{name} string" for name in RECORD_FIELDS)
    ),
    "lake_objects": "object_key string, created_at timestamp, body string",
    "fact_products": (
        "dwid string, year int, month int, day int, brand string, id string, title string, subtitle string, "
        "url string, image string, price_sale double, price_original double, gender array<string>, "
        "age_group string, extra string"
    ),
    "product_embeddings": "id string, embedding array<double>, last_updated timestamp",
    "staged_vectors": "stage_id bigint, id string, embedding array<float>, staged_at timestamp",
    "search_requests": (
        "search_id bigint, search_text string, embedding array<double>, brand string, gender string, "
        "max_price double"
    ),
}
