"""Reference implementation that replays a crawl one fetch at a time."""

import html
import re
from itertools import product
from urllib.parse import urlsplit

from tests.brute_force.markup import parse
from tests.brute_force.values import (
    ALLOWED_SIZES,
    INVALID_JSON,
    get_nested,
    first,
    group_rows,
    parse_strict_json,
)

CLOTHING_PATTERN = "sportswear|tshirt|drifit|t-shirt|cap|short|jacket|hoodie|backpack|socks|trousers|bag"


def resolve_url(url, prefixes):
    """Prepend the value of the first key in ``prefixes`` that ``url`` starts with."""
    return (
        first(prefix for start, prefix in prefixes.items() if url.startswith(start))
        + url
    )


def tile_cards(body, storefront):
    nodes = [node for node in parse(body).below("div", "product") if node["data-pid"]]
    return [
        {"card_pos": pos, **_parse_tile_card(node, storefront)}
        for pos, node in enumerate(nodes, 1)
    ]


def _parse_tile_card(node, storefront):
    link = node.part("a", "js-pdp-link")
    image = node.part("img", "tile-image")
    prefixes = {"http": "", "//": "https:", "/": storefront["site_root"], "": ""}
    href = link["href"].strip()
    card = {
        "id": node["data-pid"],
        "url": href
        and resolve_url(href, prefixes | {"": storefront["base_url"] + "/"}),
    }

    entries = [
        entry
        for name in ("srcset", "data-srcset")
        for entry in reversed(image[name].split(","))
    ]
    srcset_url = first((entry.split()[0] for entry in entries if entry.split()), "")
    card["image"] = resolve_url(
        (image["src"] or image["data-src"]).strip() or srcset_url, prefixes
    )

    segments = [
        "",
        *filter(None, urlsplit(card["url"], allow_fragments=False).path.split("/")),
    ]
    slug = segments[-2 if len(segments) > 2 and segments[-1].endswith(".html") else -1]
    audience_pattern = re.compile(
        r"^((wo)?men['’]s|kid['’]s|kids['’]?)\s+", re.IGNORECASE
    )
    titles = {
        "title": image["title"].strip(),
        "alt": image["alt"].strip(),
        "link": audience_pattern.sub(
            "", link.text(" ", skip=link.part("span", "product-group"))
        ),
        "url": audience_pattern.sub(
            "", " ".join(slug.replace("-", " ").split()).title()
        ),
    }
    card["title_source"], card["title"] = first(
        (item for item in titles.items() if item[1]), ("none", "")
    )

    price_nodes = {
        "sale": (
            node.part("span", "sales"),
            node.part(None, "price-sales", "ProductPrice"),
        ),
        "original": (
            node.part("span", "original-price"),
            node.part(None, "price-standard", "Price--compareAt"),
        ),
    }
    for kind, (primary, alternate) in price_nodes.items():
        candidates = {
            "primary": _parse_price(primary) or None,
            "alternate": _parse_price(alternate),
        }
        candidates["default"] = card.get("price_sale", 0.0)
        selected = first(item for item in candidates.items() if item[1] is not None)
        card[f"{kind}_source"], card[f"price_{kind}"] = selected

    stock = parse_strict_json(html.unescape(node["data-all-sizes"]))
    card["sizes"] = ",".join(
        size for size in ALLOWED_SIZES if isinstance(stock, dict) and size in stock
    )
    return card


def _parse_price(node):
    digits = first(
        re.findall(r"[0-9,]+(?:\.[0-9]+)?", node.text(" ").replace("₱", "")), ""
    ).replace(",", "")
    return float(digits) if digits else None


def detail_sizes(body):
    page = parse(body)
    size_pickers = [
        node
        for node in page.below()
        if "size" in (node["data-attribute-id"], node["data-attr"])
    ]
    size_pickers += page.below(None, "size", "product-size")
    size_labels = {
        (
            node["data-attr-value"]
            or node["data-value"]
            or node["value"]
            or node.text("")
        ).strip()
        or (node["aria-label"] or node["title"]).strip()
        for scope in size_pickers or [page]
        for node in scope.below()
        if node.tag in ("button", "a", "label", "span", "option")
    }
    return {
        "scoped": bool(size_pickers),
        "sizes": ",".join(size for size in ALLOWED_SIZES if size in size_labels),
    }


def grid_cards(body, storefront):
    nodes = [
        node
        for node in parse(body).below("div", "grid__item")
        if "data-product-id" in node.attributes
    ]
    for pos, node in enumerate(nodes, 1):
        amounts = re.findall(
            r"[0-9]{1,3}(?:,[0-9]{3})*\.[0-9]{2}",
            node.part("div", "grid-product__price").text(" "),
        )
        original, sale, *_ = [
            float(amount.replace(",", "")) for amount in amounts or ["0"]
        ] * 2
        image = node.part("img", "grid-product__image")["src"]
        yield {
            "card_pos": pos,
            "id": node["data-product-id"].strip(),
            "title": node.part("div", "grid-product__title").text(""),
            "url": resolve_url(
                node.part("a", "grid-product__link")["href"],
                {"http": "", "": storefront["base_url"]},
            ),
            "image": resolve_url(
                image, {"//": "https:", "/": storefront["base_url"], "": ""}
            ),
            "price_sale": sale,
            "price_original": original,
        }


def feed_entries(response):
    """Parse a response as a product feed and return ``(outcome, entries)``."""
    if (response["content_type"] or "").startswith("text/html"):
        return "blocked", []
    feed = parse_strict_json(response["body"], parse_int=float)
    if feed is INVALID_JSON:
        return "bad_json", []
    items = [
        item
        for group in get_nested(feed, "productGroupings") or []
        for item in get_nested(group, "products") or []
    ]
    return "ok", [
        {"entry_pos": pos, **_parse_feed_entry(item)}
        for pos, item in enumerate(items, 1)
    ]


def _parse_feed_entry(item):
    features = get_nested(item, "featuredAttributes")
    return {
        "id": get_nested(item, "productCode") or "",
        "title": get_nested(item, "copy.title") or "",
        "subtitle": get_nested(item, "copy.subTitle"),
        "url": get_nested(item, "pdpUrl.url") or "",
        "image": get_nested(item, "colorwayImages.portraitURL") or "",
        "price_sale": get_nested(item, "prices.currentPrice"),
        "price_original": get_nested(item, "prices.initialPrice"),
        "colour": get_nested(item, "displayColors.colorDescription") or None,
        **{
            flag: flag.upper() in features if features else None
            for flag in ("best_seller", "out_of_stock")
        },
    }


class CrawlReference:
    """Each public method returns the expected rows for the query of the same name."""

    def __init__(self, tables):
        self.tables = tables
        self.shops = {
            storefront["brand"]: storefront for storefront in tables["storefronts"]
        }
        self.days = {response["crawl_date"] for response in tables["responses"]}
        self.categories = group_rows(
            sorted(tables["categories"], key=lambda row: row["category_id"]), "brand"
        )
        self.facets = group_rows(
            sorted(tables["size_facets"], key=lambda row: row["facet_id"]),
            "category_id",
        )
        sorted_responses = sorted(
            tables["responses"], key=lambda row: row["response_id"]
        )
        self.final = {
            (row["brand"], row["crawl_date"], row["url"]): row
            for row in sorted_responses
        }
        self.missed = set()

    def tile_card_links(self):
        return [
            {**page, **card}
            for storefront, page in self._tile_pages()
            for card in tile_cards(page["body"], storefront)
        ]

    tile_card_titles = tile_card_prices = tile_card_links

    def detail_page_sizes(self):
        pages = [
            page
            for _, page in self._tile_pages()
            if not page["url"].endswith("/?sz=200")
        ]
        return [{**page, **detail_sizes(page["body"])} for page in pages]

    def feed_variants(self):
        return [
            {
                **response,
                **entry,
                **{
                    name: entry[name] or 0.0
                    for name in ("price_sale", "price_original")
                },
            }
            for _, response in self._responses("feed")
            for entry in feed_entries(response)[1]
        ]

    def feed_endpoints(self):
        return [
            {**endpoint, "crawl_date": day, "entries": len(endpoint["entries"])}
            for storefront, day, categories in self._runs("feed")
            for endpoint in self._trails(storefront, day, categories)
        ]

    def grid_page_walk(self):
        results = [
            self._walk(storefront, day, category)
            for storefront, day, categories in self._runs("grid")
            for category in categories
        ]
        return [{**result, "cards": len(result["cards"])} for result in results]

    def extract_tile_catalog(self):
        return [record for run in self._runs("tile") for record in self._extract(*run)]

    stream_tile_extract = extract_tile_catalog

    def extract_feed_catalog(self):
        return [record for run in self._runs("feed") for record in self._extract(*run)]

    def extract_grid_catalog(self):
        return [record for run in self._runs("grid") for record in self._extract(*run)]

    def crawl_frontier(self):
        for run in self._runs("tile", "feed", "grid"):
            self._extract(*run)
        return [
            dict(zip(("brand", "crawl_date", "url", "kind"), miss))
            for miss in self.missed
            if miss[2]
        ]

    def extract_on_request(self):
        requests = {
            request["request_id"]: request
            for request in self.tables["extract_requests"]
        }
        return [
            {"records": None, "object_key": None, **request, **self._serve(request)}
            for request in requests.values()
        ]

    def run_on_request(self):
        results = sorted(
            self.extract_on_request(), key=lambda request: request["request_id"]
        )
        for request in {
            result["object_key"]: result for result in results if result["object_key"]
        }.values():
            cleaned = list(
                clean_records(
                    self.shops[request["brand"].lower()]["profile"], request["landed"]
                )
            )
            report = {
                "extracted": request["records"],
                "cleaned": len(cleaned),
                "passed": True,
            }
            for record in cleaned:
                yield {
                    **record,
                    **report,
                    "object_key": request["object_key"],
                    "request_id": request["request_id"],
                }

    def daily_brand_run(self):
        for storefront, day, categories in self._runs("tile", "feed", "grid"):
            yield from clean_records(
                storefront["profile"], self._extract(storefront, day, categories)
            )

    def daily_run_report(self):
        cleaned = group_rows(self.daily_brand_run(), "brand", "crawl_date")
        for storefront, day, categories in self._runs("tile", "feed", "grid"):
            yield {
                "brand": storefront["brand"],
                "snapshot_date": day,
                "status": "passed" if cleaned[storefront["brand"], day] else "empty",
                "rows_in": len(self._extract(storefront, day, categories)),
                "rows_cleaned": len(cleaned[storefront["brand"], day]),
                "failed_checks": "",
            }

    def _responses(self, profile):
        pairs = [
            (self.shops.get(response["brand"]), response)
            for response in self.tables["responses"]
        ]
        return [
            (storefront, response)
            for storefront, response in pairs
            if storefront and storefront["profile"] == profile
        ]

    def _tile_pages(self):
        return [
            (storefront, page)
            for storefront, page in self._responses("tile")
            if page["status"] in range(400)
        ]

    def _runs(self, *profiles):
        storefronts = [
            storefront
            for storefront in self.shops.values()
            if storefront["profile"] in profiles
        ]
        return [
            (storefront, day, self.categories[storefront["brand"],])
            for storefront, day in product(storefronts, self.days)
        ]

    def _fetch(self, storefront, day, url, kind, statuses=None):
        response = self.final.get((storefront["brand"], day, url))
        if response is None:
            self.missed.add((storefront["brand"], day, url, kind))
        return (
            response
            if response and (statuses is None or response["status"] in statuses)
            else None
        )

    def _extract(self, storefront, day, categories):
        if storefront["profile"] == "feed":
            endpoints = self._trails(storefront, day, categories)
            entries = [
                {**endpoint, **entry}
                for endpoint in endpoints
                for entry in endpoint["entries"]
            ]
            records = map(_merge_entries, group_rows(entries, "id").values())
        elif storefront["profile"] == "tile":
            records = [
                {**category, **card}
                for category in categories
                for card in self._listing(storefront, day, category)
            ]
        else:
            results = [self._walk(storefront, day, category) for category in categories]
            records = [
                {**result, **card, "subtitle": result["subtitle"] or ""}
                for result in results
                for card in result["cards"]
            ]
        return [
            {**record, "crawl_date": day, "gender": ",".join(record["gender"])}
            for record in records
        ]

    def _listing(self, storefront, day, category):
        page = self._fetch(
            storefront,
            day,
            f"{storefront['base_url']}{category['category']}/?sz=200",
            "listing",
            range(400),
        )
        for card in tile_cards(page and page["body"], storefront):
            if not card["sizes"]:
                detail = self._fetch(storefront, day, card["url"], "detail", range(400))
                if detail and not card["url"].endswith("/?sz=200"):
                    card["sizes"] = detail_sizes(detail["body"])["sizes"]
            yield card

    def _trails(self, storefront, day, categories):
        for category in categories:
            for facet in self.facets[category["category_id"],]:
                page = self._fetch(
                    storefront,
                    day,
                    storefront["base_url"] + facet["facet_path"],
                    "listing",
                )
                url = page and _extract_feed_url(
                    page["body"] or "", storefront["api_base"]
                )
                feed = url and self._fetch(storefront, day, url, "feed")
                failure_reason = "no_feed" if url else "no_link" if page else "no_page"
                outcome, entries = feed_entries(feed) if feed else (failure_reason, [])
                yield {
                    **category,
                    **facet,
                    "feed_url": url,
                    "outcome": outcome,
                    "entries": entries,
                }

    def _walk(self, storefront, day, category):
        url = f"{storefront['base_url']}/collections{category['category']}"
        result = {
            **category,
            "crawl_date": day,
            "total_pages": None,
            "pages_read": 0,
            "cards": [],
        }
        landing_page = self._fetch(storefront, day, url, "listing", [200])
        if not landing_page:
            return {**result, "stop_reason": "landing_failed"}
        paginators = parse(landing_page["body"]).below("div", "pagination")
        labels = [
            "".join(link.texts())
            for paginator in paginators
            for link in paginator.below("a")
        ]
        result["total_pages"] = max(
            (int(label) for label in labels if re.fullmatch("[0-9]+", label)), default=1
        )
        while result["pages_read"] < result["total_pages"]:
            page_no = result["pages_read"] + 1
            page = self._fetch(storefront, day, f"{url}?page={page_no}", "page", [200])
            cards = [
                {**card, "page_no": page_no}
                for card in grid_cards(page and page["body"], storefront)
            ]
            if not cards:
                return {
                    **result,
                    "stop_reason": "empty_page" if page else "page_failed",
                }
            result.update(pages_read=page_no, cards=result["cards"] + cards)
        return {**result, "stop_reason": "complete"}

    def _serve(self, request):
        max_pages = first([request["max_pages"]], "0").strip()
        category_name = request["category"]
        storefront = self.shops.get((request["brand"] or "").lower())
        checks = {
            "bad_pages": re.fullmatch("[+-]?[0-9]+", max_pages),
            "no_category": category_name,
            "unknown_brand": storefront,
        }
        if failed_check := first(name for name, passed in checks.items() if not passed):
            return {"outcome": failed_check}

        categories = self.categories[storefront["brand"],]
        if category_name.lower() != "all" and storefront["profile"] == "feed":
            categories = [
                row
                for row in categories
                if category_name.lower() in (row["category"], row["legacy_path"])
            ]
            if not categories:
                return {"outcome": "unknown_category"}
        elif category_name.lower() != "all":
            fallback_category = {
                "brand": storefront["brand"],
                "category": category_name,
                "gender": [],
                "subtitle": "",
                "age_group": "",
            }
            categories = [
                row for row in categories if row["category"] == category_name
            ] or [fallback_category]

        records = self._extract(storefront, request["run_date"], categories)
        output_records = [
            record
            for record in records
            if not 0 < int(max_pages) < record.get("page_no", 0)
        ]
        if not output_records:
            return {"outcome": "empty", "records": 0}
        key = f"raw/{request['run_date']:%Y/%m/%d}/{storefront['brand']}_{category_name}_extracted.csv"
        return {
            "outcome": "ok",
            "records": len(output_records),
            "object_key": key,
            "landed": output_records,
        }


def _extract_feed_url(body, api_base):
    uncommented_body = re.sub(r"(?s)<!--.*?-->", "", body)
    script = (
        uncommented_body.partition('<script id="__NEXT_DATA__"')[2]
        .partition(">")[2]
        .partition("</script>")[0]
    )
    link = get_nested(
        parse_strict_json(script), "props.pageProps.initialState.Wall.pageData.next"
    )
    if (
        not link
        or not isinstance(link, str)
        or not (link.startswith("http") or api_base)
    ):
        return None
    rewritten = re.sub("anchor=[0-9]+", "anchor=0", link).replace(
        "count=24", "count=100"
    )
    return resolve_url(rewritten, {"http": "", "": api_base})


def _merge_entries(entries):
    def get_non_null_values(name):
        return [entry[name] for entry in entries if entry[name] is not None]

    labels = sorted(
        {
            (float(label.split()[0]), label)
            for label in get_non_null_values("size_label")
        }
    )
    return {
        **entries[0],
        **{
            name: min(get_non_null_values(name), default=0.0)
            for name in ("price_sale", "price_original")
        },
        **{
            name: first(get_non_null_values(name))
            for name in ("colour", "best_seller", "out_of_stock")
        },
        "sizes": ",".join(label for _, label in labels),
    }


def clean_records(profile, records):
    def is_clothing(record):
        return re.search(
            CLOTHING_PATTERN,
            f"{record['title'] or ''} {record['subtitle'] or ''}",
            re.IGNORECASE,
        )

    valid_records = [
        record
        for record in records
        if record["id"] and not (profile == "feed" and is_clothing(record))
    ]
    return [
        _clean_record(profile, versions)
        for versions in group_rows(valid_records, "id").values()
    ]


def _clean_record(profile, versions):
    versions = versions if profile == "grid" else versions[:1]
    record = {"sizes": "", **versions[0]}
    for name in ("title", "subtitle", "url", "image", "age_group"):
        record[name] = first(version[name] or None for version in versions)
    genders = [
        item
        for version in versions
        for item in version["gender"].lower().split(",")
        if item
    ]
    if profile == "tile":
        title = re.sub(
            r"(?i)^\s*(men's|women's|kids?|kid's)\s+", "", record["title"] or ""
        )
        record.update(
            title=" ".join(title.split()), category=record["category"].lstrip("/")
        )
        record["image"] = record["image"] or "no_image.png"
    else:
        record.update(
            {name: max(record[name], 0.0) for name in ("price_sale", "price_original")}
        )
        genders = sorted(set(genders)) if profile == "grid" else genders
        if {"male", "female"} <= set(genders) and (
            profile == "grid" or len(set(genders)) == 2
        ):
            genders = ["unisex"]
    if profile != "grid" and record["price_original"] <= 0:
        record["price_original"] = record["price_sale"]
    return {**record, "gender": ",".join(genders)}
