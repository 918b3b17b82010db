"""Synthetic test data for a complete crawl of one category per storefront profile."""

import json

from tests.odd_rows import make_feed_page
from tests.support import DAY, NOON

CATEGORIES = [
    {
        "category_id": category_id,
        "brand": brand,
        "category": name,
        "gender": ["male"],
        "age_group": "adult",
    }
    for category_id, (brand, name) in enumerate(
        {"tilo": "/road", "fedo": "men", "grido": "/court"}.items(), 1
    )
]
SIZE_FACETS = [
    {"facet_id": 1, "category_id": 2, "size_label": "9 US", "facet_path": "/men-9"}
]

TILE_LISTING = ("tilo", "https://t.example/en/road/?sz=200")
TILE_DETAIL = ("tilo", "https://t.example/en/t1.html")
_FEED_PRODUCT = {
    "productCode": "f1",
    "copy": {"title": "Sprint", "subTitle": "Road"},
    "featuredAttributes": ["BEST_SELLER"],
}

PAGES = {
    TILE_LISTING: '<div class="product" data-pid="t1"><a class="js-pdp-link" href="t1.html">Glide</a></div>',
    TILE_DETAIL: '<div class="size"><button>9</button></div>',
    ("fedo", "https://f.example/en/men-9"): make_feed_page("/wall?anchor=24"),
    ("fedo", "https://api.f.example/wall?anchor=0"): json.dumps(
        {"productGroupings": [{"products": [_FEED_PRODUCT]}]}
    ),
    (
        "grido",
        "https://g.example/collections/court",
    ): '<div class="pagination"><a>2</a></div>',
    (
        "grido",
        "https://g.example/collections/court?page=1",
    ): '<div class="grid__item" data-product-id="g1"></div>',
    (
        "grido",
        "https://g.example/collections/court?page=2",
    ): '<div class="grid__item" data-product-id="g2"></div>',
}


def make_response_rows(pages, crawl_date=DAY, status=200, first_id=0):
    """Build ``responses`` table rows from a mapping of ``(brand, url)`` to response body."""
    fetch_metadata = {"crawl_date": crawl_date, "fetched_at": NOON, "status": status}
    return [
        {
            "response_id": response_id,
            "brand": brand,
            "url": url,
            "body": body,
            **fetch_metadata,
        }
        for response_id, ((brand, url), body) in enumerate(pages.items(), first_id)
    ]
