"""Tests for main text extraction. All pages other than the samples are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelflake.llm.main_text import extract_main_text
from shelflake.llm.main_text.blocks import OUTSIDE, read_blocks
from shelflake.llm.main_text.suffix_array import (
    count_pages_per_token,
    build_suffix_array,
)
from shelflake.llm.queries import page_main_texts
from tests.llm.corpus import read_rows, generate_sentence
from tests.support import assert_same_rows, collect_sorted_tuples


def pages(spark, rows):
    clashing_columns = dict.fromkeys(
        ("host", "group", "blocks", "text"), lit(None).cast("int")
    )
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).withColumns(clashing_columns)


def make_non_semantic_page(paragraphs, page_id):
    """Build an HTML page with no semantic markup to identify the article."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    offer = ("Two pairs for the price of one", "Free laces with every single order")[
        page_id % 2
    ]
    return (
        f"<body><div class=a1>Welcome to the finest shop in town</div><div class=a2>{offer}</div>"
        f"<div class=a3>{body}<p>Tell your friends about this page.</p></div>"
        f"<div class=a4>All rights are reserved by the owners, page {page_id}</div>"
    )


def test_extracts_exact_article_text_from_samples(spark, samples):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        {
            "page_id": page_id,
            "url": url,
            "text": extract_article(page),
            "n_chars": len(extract_article(page)),
        }
        for page_id, url, page in read_rows(
            samples, "pages", ["page_id", "url", "html"]
        )
    ]
    assert_same_rows(
        page_main_texts(spark, samples).select("page_id", "url", "text", "n_chars"),
        expected,
    )


@pytest.mark.parametrize("group_bytes", [1 << 22, 30_000])
def test_detects_template_from_repetition_alone(spark, group_bytes):
    rng = random.Random(1)
    quote = generate_sentence(rng)
    urls = (
        ["http://large.example/", "HTTPS://www.Large.example:443/a?b"] * 150
        + ["//small.example"] * 6
        + ["//lone"]
    )
    articles = [
        [generate_sentence(rng), *[quote] * (page_id % 4 == 0), generate_sentence(rng)]
        for page_id in range(len(urls))
    ]
    rows = [
        (page_id, url, make_non_semantic_page(articles[page_id], page_id))
        for page_id, url in enumerate(urls)
    ]

    extracted_df = extract_main_text(pages(spark, rows), group_bytes=group_bytes)
    *texts, single_page_host_text = [
        text for _, text in collect_sorted_tuples(extracted_df, "page_id", "text")
    ]
    assert texts == ["\n\n".join(article) for article in articles[:-1]]
    assert single_page_host_text.startswith("Welcome")


@pytest.mark.parametrize("group_bytes", [1 << 22, 10_000])
def test_removes_notices_repeated_on_few_pages_of_large_host(spark, group_bytes):
    rng = random.Random(1)
    notices = [generate_sentence(rng, 12) for _ in range(200)]
    articles = [generate_sentence(rng, 30) for _ in range(600)]
    rows = [
        (
            page_id,
            "//large.example",
            f"<div class=a>{notices[page_id % 200]}</div><div class=b>{article}</div>",
        )
        for page_id, article in enumerate(articles)
    ]
    extracted_df = extract_main_text(pages(spark, rows), group_bytes=group_bytes)
    assert collect_sorted_tuples(
        extracted_df, "page_id", "text", "n_template_blocks"
    ) == [(*row, 1) for row in enumerate(articles)]


def test_splitting_host_into_groups_does_not_change_result(spark):
    rng = random.Random(1)
    quotes = [generate_sentence(rng, 10) for _ in range(25)]
    rare_sentence = generate_sentence(rng, 10)
    frequent_sentence = generate_sentence(rng, 10)
    bodies = [
        f"<div class=a>{rng.choice(quotes)}</div><p>{generate_sentence(rng, 30)}<p>{rng.choice(quotes)}<p>{frequent_sentence * (i > 9)}"
        for i in range(60)
    ]
    # These duplicates count as two distinct pages, regardless of how many groups they span.
    bodies += [
        f"<nav>{generate_sentence(rng)}</nav><div class=c>{rare_sentence}</div><p>Part {i % 2}"
        for i in range(50)
    ]
    rows = [
        (page_id, "//a.example", body)
        for page_id, body in enumerate([*bodies, None, "", "<p>short"])
    ]

    single_group_rows, multi_group_rows = (
        collect_sorted_tuples(
            extract_main_text(pages(spark, rows), group_bytes=size),
            "page_id",
            "text",
            "n_template_blocks",
        )
        for size in (1 << 22, 300)
    )
    assert multi_group_rows == single_group_rows
    assert sum(rare_sentence in text for _, text, _ in multi_group_rows) == 50
    assert not any(frequent_sentence in text for _, text, _ in multi_group_rows)


def test_hosts_are_not_split_across_batches(spark, monkeypatch):
    rng = random.Random(1)
    articles = [generate_sentence(rng, 30) for _ in range(30)]
    rows = [
        (page_id, f"//{page_id // 6}.example", make_non_semantic_page([text], page_id))
        for page_id, text in enumerate(articles)
    ]
    monkeypatch.setattr(
        "shelflake.llm.main_text.hosts.PORTION_BYTES",
        sum(len(page) for *_, page in rows) - 1,
    )
    assert collect_sorted_tuples(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    ) == list(enumerate(articles))


def test_keeps_near_duplicate_articles_and_removes_in_article_boilerplate(spark):
    rng = random.Random(1)
    shared_article = generate_sentence(rng, 80)
    unique_articles = [generate_sentence(rng, 30) for _ in range(8)]
    rows = [
        (i, "//copies.example", f"<article><p>{shared_article}<p>Update {i}")
        for i in range(8)
    ]
    rows += [
        (8 + i, "//n.example", f"<article><p>{text}<p>Print this story")
        for i, text in enumerate(unique_articles)
    ]
    texts = [
        text
        for _, text in collect_sorted_tuples(
            extract_main_text(pages(spark, rows)), "page_id", "text"
        )
    ]
    assert (
        texts == [f"{shared_article}\n\nUpdate {i}" for i in range(8)] + unique_articles
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<P>a &amp;amp; b&#x21;\n&nbsp;c<b>d</b><br>e<p> </p><li>f<li>g",
            ["a &amp; b! cd e", "f", "g"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c --><p title='>'>1 < 2</x>",
            ["1 < 2"],
        ),
        (
            "<header>h</header><nav>n</nav>text<aside>a</aside><form>f</form><footer>f",
            ["text"],
        ),
        (
            "<div id=cookie-bar>c</div><p>a <span class='ad'>buy</span>b<div class=comments><article>c",
            ["a b"],
        ),
        (
            "<div>outside</div><main><h1>T</h1>by<article><header><h2>U</h2></header>v</article></main>",
            ["T", "U", "v"],
        ),
        (
            "<form><div class=sidebar-layout><main>kept<div class=sidebar>s</div></main></div></form>",
            ["kept"],
        ),
        ("<article class='post tag-cookies has-comments'><p>recipe", ["recipe"]),
        (
            "<div>ad</div><div><div><h1>T</h1></div><p>the whole story</div><div>reply",
            ["T", "the whole story"],
        ),
        (
            "<div><h1>Site</h1></div><div>the whole story</div>",
            ["Site", "the whole story"],
        ),
        (
            "<div><a href=/>Home</a> | <a>News</a></div><p>See <a>this</a>.<p hidden>h",
            ["See this."],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>d<hr>e<p class='never closed",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<div>" * 50_000 + "deep" + "&#" + "9" * 5_000,
            ["deep\N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=lambda value: str(value)[:20],
)
def test_identifies_content_blocks_from_single_page_markup(page, expected):
    assert [
        text for _, text, _, zone in read_blocks(page) if zone != OUTSIDE
    ] == expected


def test_handles_edge_case_pages(spark):
    long_text = " ".join(map(str, range(250_000)))
    rows = [
        (1, None, None),
        (None, "//a.example", ""),
        (2, "no address", "<p>plain"),
        (3, "//a.example", long_text),
    ]
    rows += [
        (4, "//b.example", "<div>The same page, delivered over and over again</div>")
    ] * 7
    assert collect_sorted_tuples(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    ) == [
        (None, ""),
        (1, ""),
        (2, "plain"),
        (3, long_text),
        *[(4, "The same page, delivered over and over again")] * 7,
    ]
    assert extract_main_text(pages(spark, [])).collect() == []


@pytest.mark.parametrize("length", [1, 3, 5, 64])
def test_suffix_array_matches_brute_force_substring_comparison(length):
    rng = np.random.default_rng(length)
    texts = [tuple(rng.integers(3, size=rng.integers(25)).tolist()) for _ in range(12)]
    content_ids = np.arange(12) % 9
    tokens = np.concatenate(texts).astype(np.int64)
    token_page_ids = np.repeat(np.arange(12), list(map(len, texts)))

    suffixes = [
        text[start : start + length] for text in texts for start in range(len(text))
    ]
    suffix_order, _ = build_suffix_array(
        tokens, np.cumsum(np.bincount(token_page_ids))[token_page_ids], length
    )
    assert [suffixes[start] for start in suffix_order] == sorted(suffixes)

    def count_distinct_pages(ngram):
        return len(
            {
                content_ids[page_id]
                for page_id, suffix in zip(token_page_ids, suffixes)
                if suffix == ngram
            }
        ) * (len(ngram) == length)

    expected = [
        max(
            count_distinct_pages(text[start : start + length])
            for start in range(max(position - length + 1, 0), position + 1)
        )
        for text in texts
        for position in range(len(text))
    ]
    assert (
        count_pages_per_token(tokens, token_page_ids, content_ids, length).tolist()
        == expected
    )
