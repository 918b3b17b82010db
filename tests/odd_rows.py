"""Generators for small input tables consisting mostly of edge cases. All values, including corrupt ones, are synthetic."""

import csv
import io
import json
import random
from datetime import timedelta

from tests.brute_force.lake import STANDARD_COLUMNS
from tests.support import DAY, NOON, STOREFRONTS, make_fact_row, make_lake_object

NBSP = "\N{NO-BREAK SPACE}"
PRICES = [
    None,
    "",
    "0",
    "-5",
    "12",
    "12.0",
    f"{NBSP}7.5\t",
    "1e2",
    ".5",
    "1e999",
    "NaN",
    "12d",
    "1,299.00",
]
FIELD_VALUES = {
    "id": [None, "", " ", "007", "7", "a", "a ", "A", "é"],
    "title": [
        None,
        "",
        f" Men's{NBSP} Kids  Run\n",
        "Men’s Run",
        "KID",
        "Escapade",
        "a cap",
        'say "hi", \\',
        "軽\r\n風",
    ],
    "subtitle": [None, "", "road", "T-Shirt", "shorts", "\t"],
    "url": [None, "", "https://t.example/a", "https://t.example/b"],
    "image": [None, "", "a.jpg", "no_image.png"],
    "price_sale": PRICES,
    "price_original": PRICES,
    "gender": [
        None,
        "",
        " ",
        "[]",
        "['male']",
        '["Female", "MALE"]',
        "['kids','female']",
        "MALE",
        "[male]",
        "['a,b']",
    ],
    "age_group": [None, "", "adult", "youth"],
    "row_brand": [None, "", "other"],
    "extra": [
        None,
        "",
        " ",
        "{bad",
        "[1]",
        "null",
        "{'category': 'a'}",
        '{"category": "road"} x',
        '{"category": null, "sizes": null}',
        '{"category": 5, "sizes": "9"}',
        '{"category": " road ", "sizes": [7, "12.5", "7", null, 8.5]}',
        '{"category": "road", "sizes": ["9", "6"]}',
        '{ "sizes" : [ ] , "category" : "men\\/s" }',
        '{"category": "men", "category_path": "", "sizes": ["7"]}',
        '{"category_path": "/court"}',
    ],
}

TILE_CARDS = [
    '<div class="product" data-pid=""></div>',
    "<DIV CLASS='x product' DATA-PID=bare><A class=js-pdp-link HREF=d/one.html>Kids’ <b>Run</A></DIV>",
    '<div class="product" data-pid=" p "><a class="js-pdp-link" href=" /en/d/two.html "><span class="product-group">'
    'Road</span></a><span class="sales">₱0</span><i class="ProductPrice">1,2 00</i></div>',
    '<div class="product" data-pid="outer" data-all-sizes="{&amp;quot;10&amp;#34;:1.5,&quot;6.5&quot;:{}}">'
    '<div class="product" data-pid="inner" data-all-sizes="{\'9\':1}"><img class="tile-image" src=" " '
    'data-src="/no.jpg" srcset="/s.jpg 1x, //c.example/l.jpg 2x , " alt=" Men\'s A "></div></div>',
    '<div class="product" data-pid="slug"><a class="js-pdp-link" href="//t.example/kids-glide--x2a-été/1.html?a=/b">'
    '</a><span class="sales">Sale, 100</span><s class="price-standard">0</s><img class="tile-image" src="a.jpg"></div>',
    '<div class="product" data-pid="open"><a class="js-pdp-link" href="d/three.html?x=1&copy=2">x<!-- y -->z</a>'
    '<span class="original-price">&#8369;1,000.5',
]
DETAIL_PAGES = [
    None,
    '<select class="size"><option>7<option value=" 9 ">x<option title="13"></select><span>8</span>',
    "<span>1<b>0</b></span><button data-value=' ' aria-label='6'>7</button><a>12.5</a>",
    '<div data-attr="size"></div><span>8</span>',
]
GRID_CARDS = [
    '<div class="grid__item">promo</div>',
    '<div class="grid__item" data-product-id></div>',
    '<div class="grid__item" data-product-id=" 007 "><a class="grid-product__link" href="p">'
    '<img class="grid-product__image" src="//c.example/a"/></a><div class="grid-product__title"> A <i>B</i></div>'
    '<div class="grid-product__price"><s>2,499.00</s>1299.00 5.00</div></div>',
    '<div class="grid__item" data-product-id="007"><div class="grid-product__price">₱999</div>'
    '<img class="grid-product__image" src="/b"></div>',
]
PAGINATION = [
    "",
    "<a>3</a><a>Next</a>",
    "<a> 3</a><a>2</a>",
    "<a>0</a>",
    "<a>2000000000</a>",
    "<a>0<b>4</b></a>",
]
FEED_ENTRIES = [
    None,
    {
        "productCode": "n1",
        "copy": None,
        "prices": {"currentPrice": 90, "initialPrice": 120},
    },
    {
        "productCode": "n1",
        "copy": {"title": "Run", "subTitle": ""},
        "prices": {"initialPrice": 110.5},
    },
    {
        "productCode": "n1",
        "featuredAttributes": ["NEW", None],
        "displayColors": {"colorDescription": ""},
    },
    {
        "productCode": "n1",
        "featuredAttributes": ["BEST_SELLER"],
        "displayColors": {"colorDescription": "Red"},
    },
    {
        "productCode": "n2",
        "copy": {"title": "Hoodie"},
        "featuredAttributes": [],
        "pdpUrl": {"url": "u"},
    },
    {
        "productCode": "n3",
        "prices": {"currentPrice": -1},
        "colorwayImages": {"portraitURL": "i"},
    },
]
CATEGORY_NAMES = {
    "tilo": ["/road", "//trail", "/kids"],
    "fedo": ["men", "women", "all"],
    "grido": ["/court", "/court/x", "/pool", "/gym"],
}


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    categories, size_facets = _generate_crawl_config(rng)
    return {
        "storefronts": STOREFRONTS,
        "categories": categories,
        "size_facets": size_facets,
        "extract_requests": _generate_requests(rng),
        "responses": _responses(rng, size_facets),
        "raw_listings": [
            _listing(rng, row_id) for row_id in rng.sample(range(-50, 950), 500)
        ],
        "lake_objects": _generate_lake_objects(rng),
        "fact_products": _generate_history(rng),
        "product_embeddings": [
            {
                "id": product_id,
                "embedding": _vector(rng),
                "last_updated": NOON - timedelta(days=rng.randrange(15, 45)),
            }
            for product_id in "abcdefghz"
        ],
        "staged_vectors": _generate_staged_embeddings(rng),
        "search_requests": [
            _generate_search(rng, search_id) for search_id in range(25)
        ],
    }


def to_csv_text(header, records, **csv_options):
    buffer = io.StringIO()
    csv.writer(buffer, **csv_options).writerows([header, *records])
    return buffer.getvalue()


def make_feed_page(next_link):
    state = {
        "props": {
            "pageProps": {"initialState": {"Wall": {"pageData": {"next": next_link}}}}
        }
    }
    return f'<script id="__NEXT_DATA__" type="application/json">{json.dumps(state)}</script>'


def _generate_crawl_config(rng):
    brand_categories = [
        (brand, name) for brand, names in CATEGORY_NAMES.items() for name in names
    ]
    categories = [
        {
            "category_id": category_id,
            "brand": brand,
            "category": name,
            "legacy_path": (
                rng.choice([None, f"/old-{name}"]) if brand == "fedo" else None
            ),
            "gender": rng.choice([[], ["Male"], ["female"], ["male", "female"]]),
            "age_group": rng.choice(["", "adult"]),
            "subtitle": None if brand == "fedo" else rng.choice([None, "", "sub"]),
        }
        for category_id, (brand, name) in zip(
            rng.sample(range(-5, 20), len(brand_categories)), brand_categories
        )
    ]
    size_labels = ("10 C", "2 Y", "2 C", "8.5 US")
    category_sizes = [
        (category["category_id"], label)
        for category in categories
        if category["brand"] == "fedo"
        for label in size_labels
    ]
    size_facets = [
        {
            "facet_id": facet_id,
            "category_id": category_id,
            "size_label": label,
            "facet_path": f"/s{facet_id % 9}",
        }
        for facet_id, (category_id, label) in zip(
            rng.sample(range(40), len(category_sizes)), category_sizes
        )
    ]
    return categories, size_facets


def _generate_requests(rng):
    requests = []
    for request_id in range(150):
        brand = rng.choice(list(CATEGORY_NAMES))
        names = CATEGORY_NAMES[brand]
        request = {
            "request_id": request_id,
            "run_date": DAY + timedelta(days=rng.randrange(5)),
            "brand": rng.choice([brand] * 6 + [brand.upper(), f" {brand}", None]),
            "category": rng.choice(
                [
                    *names,
                    *names,
                    names[0].upper(),
                    f"/old-{names[-1]}",
                    "all",
                    "ALL",
                    "",
                    None,
                ]
            ),
            "max_pages": rng.choice(
                [None, None, "-1", "0", "1", " +2 ", "99999999999999999999", "", "two"]
            ),
        }
        requests += [request] * rng.choice([1, 1, 2])
    return requests


def _responses(rng, size_facets):
    def sample_html(fragments):
        return "".join(rng.sample(fragments, rng.randrange(len(fragments) + 1)))

    def generate_grid_page():
        return f'{sample_html(GRID_CARDS * 2)}<div class="pagination">{rng.choice(PAGINATION)}</div><a>9</a>'

    def generate_facet_page():
        link = f"/w{rng.randrange(4)}?anchor=24&count=24"
        links = [link] * 5 + [f"https://api.f.example{link}", "", 5, None]
        return rng.choice(["", f"<!-- {make_feed_page('/old')} -->"]) + make_feed_page(
            rng.choice(links)
        )

    def generate_feed_body():
        groups = [
            None,
            {"products": None},
            *({"products": rng.sample(FEED_ENTRIES, 3)} for _ in range(2)),
        ]
        body = json.dumps({"productGroupings": groups})
        return rng.choice([body] * 7 + [body[:-1], body + "x", "[]", "{}", None])

    body_factories = {}
    for name in CATEGORY_NAMES["tilo"]:
        body_factories["tilo", f"https://t.example/en{name}/?sz=200"] = (
            lambda: sample_html(TILE_CARDS)
        )
    for name in ("one", "two"):
        body_factories["tilo", f"https://t.example/en/d/{name}.html"] = (
            lambda: rng.choice(DETAIL_PAGES)
        )
    for name in (*CATEGORY_NAMES["grido"], "/COURT"):
        for query_string in ("", "?page=1", "?page=2", "?page=3", "?page=04"):
            body_factories[
                "grido", f"https://g.example/collections{name}{query_string}"
            ] = generate_grid_page
    body_factories |= {
        ("fedo", f"https://f.example/en{facet['facet_path']}"): generate_facet_page
        for facet in size_facets
    }
    body_factories |= {
        ("fedo", f"https://api.f.example/w{i}?anchor=0&count=100"): generate_feed_body
        for i in range(4)
    }
    body_factories["outsider", "https://t.example/en/road/?sz=200"] = (
        lambda: sample_html(TILE_CARDS)
    )

    responses = [
        {
            "brand": brand,
            "crawl_date": DAY + timedelta(days=day_offset),
            "url": url,
            "fetched_at": NOON
            + timedelta(days=day_offset, minutes=5 * rng.randrange(6)),
            "status": rng.choice([200] * 20 + [203, 403, 429, 500, None]),
            "content_type": rng.choice(
                [
                    None,
                    "application/json",
                    "application/json",
                    "TEXT/HTML",
                    "text/html; x",
                ]
            ),
            "body": make_body(),
        }
        for day_offset in range(4)
        for (brand, url), make_body in body_factories.items()
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 2, 3]))
    ]
    rng.shuffle(responses)
    return [
        {"response_id": response_id, **response}
        for response_id, response in enumerate(responses)
    ]


def _listing(rng, row_id):
    day_offset = rng.choice([0, 1, 2, 3, 3, 3, 5, 12])
    return {
        "row_id": row_id,
        "brand": rng.choice(["tilo", "fedo", "grido", "grido", "Tilo", "a/b=c"]),
        "snapshot_date": DAY + timedelta(days=day_offset),
        "landed_at": NOON
        + timedelta(days=day_offset, hours=rng.choice([0, 0, 11.99, 12])),
        **{column: rng.choice(values) for column, values in FIELD_VALUES.items()},
    }


def _generate_lake_objects(rng):
    values_by_column = {
        **FIELD_VALUES,
        "subTitle": FIELD_VALUES["subtitle"],
        "brand": FIELD_VALUES["row_brand"],
    }
    valid_record = [
        "7",
        'a "b",\r\n c',
        "s",
        "u",
        "i",
        "12",
        "15",
        "['male']",
        "adult",
        "x",
        '{"category": 1, "sizes": [7]}',
    ]
    objects = {
        "raw/2025/04/01/tilo_a.csv": to_csv_text(
            STANDARD_COLUMNS, [valid_record, valid_record]
        ),
        "raw/2025/04/01/x/tilo_b.CSV": "\N{BOM}"
        + to_csv_text(
            STANDARD_COLUMNS[::-1], [valid_record[::-1]], quoting=csv.QUOTE_ALL
        ),
        "raw/2025/04/01/outsider.csv": 'price_sale,id,Title,year,"a, b."\n1e1,007,T,1,x\n10,007,T,1,x\n2,8,,,',
        "raw/2025/04/01/fedo_empty.csv": "",
        "raw/2025/04/01/grido_header.csv": "id,title\r\n",
        "raw/2025/04/02/notes.log": "id\n1\n",
        "raw/2025/04/03/tilo_only_header.csv": "id,brand,note",
        "raw/2025/04/04/_nameless.csv": "id,price_sale\n1,2\n",
        "Raw/2025/04/01/tilo_c.csv": "id\n1\n",
    }
    for file_index in range(40):
        header = rng.choice(
            [
                STANDARD_COLUMNS,
                STANDARD_COLUMNS,
                rng.sample([*STANDARD_COLUMNS, "subtitle"], rng.randrange(2, 13)),
            ]
        )
        records = [
            [rng.choice(values_by_column[column]) for column in header]
            for _ in range(rng.randrange(6))
        ]
        key = f"raw/2025/04/{rng.randrange(10, 16)}/{rng.choice([*CATEGORY_NAMES, 'Tilo'])}_{file_index}.csv"
        objects[key] = to_csv_text(
            header, records, lineterminator=rng.choice(["\n", "\r\n"])
        )
    return [
        {
            **make_lake_object(key, body),
            "created_at": NOON
            - timedelta(days=26, hours=rng.choice([-12, -11.99, 0, 24])),
        }
        for key, body in objects.items()
    ]


def _generate_history(rng):
    values_by_column = {
        **{
            column: FIELD_VALUES[column]
            for column in ("title", "subtitle", "age_group", "extra")
        },
        "url": [None, "", *map(str, range(150))],
        "image": [None, "", *["no_image.png"] * 30, *map(str, range(150))],
        "price_sale": [-1.0, 0.0, 5.0, 7.5, 10.0, 20.0],
        "price_original": [None, 0.0, 10.0, 20.0, 40.0],
        "gender": [
            None,
            [],
            [None],
            ["male"],
            ["male", "male", None],
            ["female", "male"],
        ],
    }
    rows = []
    for brand, end_day in (("tilo", 25), ("fedo", 25), ("outsider", 20)):
        days = [day for day in range(1, end_day) if rng.random() < 0.8]
        for product_id in rng.sample("abcdefghijkl", 9):
            fields = {}
            for day in days[12 if product_id in "kl" else 0 :]:
                fields |= {
                    column: rng.choice(values)
                    for column, values in values_by_column.items()
                    if not fields or rng.random() < 0.2
                }
                if rng.random() < 0.75:
                    rows.append(make_fact_row(day, product_id, brand, **fields))
    return rows


def _vector(rng):
    random_vector = [float(rng.randrange(-2, 3)) for _ in range(64)]
    return rng.choice(
        [
            None,
            [],
            [0.0] * 64,
            [1.0],
            [0.125] * 64,
            [0.125] * 64,
            [3.0] * 64,
            random_vector,
            random_vector,
        ]
    )


def _generate_staged_embeddings(rng):
    vectors = [None, [], [0.0], [-1e-9], [1.0], [1.0000001], [0.0078125], [0.125] * 64]
    rows = [
        {
            "stage_id": stage_id,
            "id": rng.choice([None, *"abcdeuvwxy"]),
            "embedding": rng.choice(vectors),
            "staged_at": NOON - timedelta(days=rng.randrange(60)),
        }
        for stage_id in sorted(rng.sample(range(-200_000, 400_000), 120))
    ]
    return rows + rng.sample(rows, 15)


def _generate_search(rng, search_id):
    return {
        "search_id": search_id,
        "embedding": _vector(rng),
        "brand": rng.choice([None, None, "tilo", "Tilo"]),
        "gender": rng.choice([None, None, "male"]),
        "max_price": rng.choice([None, None, 7.5]),
    }
