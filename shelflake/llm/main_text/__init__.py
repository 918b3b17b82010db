"""Main text extraction for web pages, removing the boilerplate that repeats across a host.

Each page is tokenized into tags and words. A host's token streams are concatenated, and a suffix array finds the long
substrings that occur on several distinct pages. Blocks covered by those substrings are removed as the host's template,
and the unique text in between is kept. Ads and reader comments differ from page to page, and a host may have only one
page, so blocks that the markup places outside the article are removed as well.

A large host is processed in groups of bounded size. Counts are aggregated per host before any block is classified, so
the output does not depend on how the pages were grouped.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelflake.llm.main_text.blocks import ARTICLE, OUTSIDE, parse_page_blocks
from shelflake.llm.main_text.hosts import (
    GROUP_BYTES,
    TokenStream,
    assign_page_groups,
    split_into_host_batches,
    aggregate_substring_counts,
    find_template_paths,
)
from shelflake.llm.support.arrays import lengths_to_parent_indices, to_list_array
from shelflake.llm.support.documents import require, sanitized_text
from shelflake.workspace import Stager, short_lived_stages, stage

# Block verdicts: keep, drop only if its DOM path (``place``) mostly holds repeated text, or always drop.
_KEEP, _BY_PLACE, _DROP = range(3)
_TEMPLATE_SHARE = 0.6

_PASSTHROUGH_COLUMNS = ("page_id", "url", "host", "group")
_CLASSIFIED_SCHEMA = """host string, group long, blocks array<struct<text string, place long, verdict byte>>,
    places array<struct<place long, words long, repeated long>>"""


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for template detection. Only substrings of at least ``min_tokens`` tags and words are considered.

    At a DOM path that mostly holds repeated text, a block is dropped if substrings found on ``min_pages`` pages cover
    half its words. Articles quote each other, so at other paths, and inside a marked-up article, the substrings must
    cover nearly all its words and occur on at least ``article_share`` of the pages and at least ``article_pages``.
    """

    min_tokens: int = 5
    min_pages: int = 3
    article_share: float = 0.6
    article_pages: int = 5

    def __post_init__(self) -> None:
        require(
            self.min_tokens >= 1 and min(self.min_pages, self.article_pages) >= 2,
            "A repeat takes two pages",
        )


def extract_main_text(
    pages: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Extract the main text from rows of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_template_blocks`` for each row. Character references are decoded,
    whitespace within a block is collapsed, and blocks are separated by a blank line. A null or empty page yields empty
    text. Pages with identical content count once, so duplicate rows are not mistaken for a template. A page without a
    host is classified on its own, and ``page_id`` does not affect the result.
    """
    size = coalesce(octet_length("html"), lit(0))
    with_host_df = pages.select(
        "page_id",
        "url",
        "html",
        extract_host(col("url")).alias("host"),
        size.alias("size"),
    )
    text_dfs = []
    for batch_df in split_into_host_batches(with_host_df):
        with short_lived_stages(pages.sparkSession) as stager:
            text_dfs.append(
                stage(
                    _extract_batch_main_text(batch_df, config, group_bytes, stager),
                    "texts",
                )
            )
    return reduce(DataFrame.union, text_dfs)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without ``www.``, or an empty string if it has none."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return coalesce(regexp_extract(lower(url), pattern, 1), lit(""))


def _extract_batch_main_text(
    pages: DataFrame, config: TemplateConfig, group_bytes: int, stager: Stager
) -> DataFrame:
    parsed_df = pages.withColumns(
        {
            "blocks": parse_page_blocks(sanitized_text("html")),
            "row": monotonically_increasing_id(),
        }
    )
    content_hash = xxhash64(
        F.filter("blocks", lambda block: block.zone != OUTSIDE)["text"]
    )
    grouped_df = assign_page_groups(
        stager(parsed_df.drop("html").withColumn("content", content_hash)),
        group_bytes,
        stager,
    )
    counts_df = aggregate_substring_counts(
        grouped_df,
        config.min_tokens,
        min(config.min_pages, config.article_pages),
        stager,
    )

    def build_schema(fields_ddl: str) -> StructType:
        return StructType(
            [
                *pages.select("page_id", "url").schema.toNullable(),
                *StructType.fromDDL(fields_ddl),
            ]
        )

    def classify(group: pa.Table, host_counts: pa.Table) -> pa.Table:
        blocks, path_totals = _classify_group(group, host_counts, config)
        return pa.table(
            {name: group[name] for name in _PASSTHROUGH_COLUMNS}
            | {"blocks": blocks, "places": path_totals}
        )

    groups = grouped_df.select(
        *_PASSTHROUGH_COLUMNS, "host_pages", "content", "blocks"
    ).groupBy("group")
    classified_df = stager(
        groups.cogroup(counts_df.groupBy("group")).applyInArrow(
            classify, build_schema(_CLASSIFIED_SCHEMA)
        )
    )
    template_paths_df = find_template_paths(
        classified_df.select("host", "group", inline("places")), _TEMPLATE_SHARE, stager
    )
    groups = (
        classified_df.drop("host", "places")
        .groupBy("group")
        .cogroup(template_paths_df.groupBy("group"))
    )
    return groups.applyInArrow(
        _strip_template, build_schema("text string, n_template_blocks long")
    )


def _classify_group(
    group: pa.Table, host_counts: pa.Table, config: TemplateConfig
) -> tuple[pa.Array, pa.Array]:
    """Return each page's classified blocks, and the group's word totals per DOM path (stored on the first page)."""
    pages = group["blocks"].combine_chunks()
    blocks = pages.flatten()
    verdicts, word_counts, repeated_counts = (
        np.full(len(blocks), _KEEP),
        np.zeros(len(blocks)),
        np.zeros(len(blocks)),
    )
    if group["host"][0].as_py() and len(blocks):
        stream = TokenStream(group)
        host_pages = group["host_pages"][0].as_py()
        if host_pages is None:
            support = stream.own_support(config.min_tokens)
            host_pages = len(group["content"].unique())
        else:
            support = stream.host_support(host_counts, config.min_tokens)
        word_counts, (verdicts, repeated_counts) = stream.sizes, _classify_blocks(
            stream, support, host_pages, config
        )

    texts = pc.if_else(
        blocks.field("zone").to_numpy() != OUTSIDE,
        blocks.field("text").cast(pa.string()),
        None,
    )
    classified = [texts, blocks.field("place"), verdicts.astype(np.int8)]
    classified = pa.StructArray.from_arrays(classified, ["text", "place", "verdict"])
    paths, path_indices = np.unique(
        blocks.field("place").to_numpy(), return_inverse=True
    )
    totals = [
        np.bincount(path_indices, counts).astype(np.int64)
        for counts in (word_counts, repeated_counts)
    ]
    totals = pa.StructArray.from_arrays(
        [paths, *totals], ["place", "words", "repeated"]
    )
    totals_lengths = len(paths) * (np.arange(len(pages)) == 0)
    return to_list_array(
        classified, pc.list_value_length(pages).to_numpy()
    ), to_list_array(totals, totals_lengths)


def _classify_blocks(
    stream: TokenStream, support: np.ndarray, host_pages: int, config: TemplateConfig
) -> tuple[np.ndarray, ...]:
    """Return the verdict and the number of repeated words for each block."""
    page_indices = stream.page_of
    word_counts = stream.sizes

    def count_covered_words(min_pages: float) -> np.ndarray:
        return np.bincount(stream.block_of, stream.is_word & (support >= min_pages))

    repeated_counts = count_covered_words(config.min_pages)
    is_sitewide = (
        count_covered_words(
            max(config.article_pages, config.article_share * host_pages)
        )
        >= 0.9 * word_counts
    )

    in_article = stream.blocks.field("zone").to_numpy() == ARTICLE
    # An article with almost no unique text is a near duplicate, so leave it for deduplication to handle.
    article_words = word_counts * in_article
    is_near_duplicate = np.bincount(
        page_indices, article_words * ~is_sitewide
    ) < 0.2 * np.bincount(page_indices, article_words)
    is_template = is_sitewide & ~(in_article & is_near_duplicate[page_indices])
    return (
        np.select(
            [is_template, ~in_article & (repeated_counts >= 0.5 * word_counts)],
            [_DROP, _BY_PLACE],
            _KEEP,
        ),
        repeated_counts,
    )


def _strip_template(group: pa.Table, places: pa.Table) -> pa.Table:
    pages = group["blocks"].combine_chunks()
    blocks = pages.flatten()
    page_indices = lengths_to_parent_indices(pc.list_value_length(pages).to_numpy())
    verdicts = blocks.field("verdict").to_numpy()
    in_template_path = np.isin(
        blocks.field("place").to_numpy(), places["place"].to_numpy()
    )
    is_template = (verdicts == _DROP) | ((verdicts == _BY_PLACE) & in_template_path)

    keep_mask = (
        blocks.field("text").is_valid().to_numpy(zero_copy_only=False) & ~is_template
    )
    texts = blocks.field("text").filter(keep_mask).cast(pa.string())
    texts = pc.binary_join(
        to_list_array(
            texts, np.bincount(page_indices[keep_mask], minlength=len(pages))
        ),
        "\n\n",
    )
    template_counts = np.bincount(page_indices[is_template], minlength=len(pages))
    return pa.table(
        {
            "page_id": group["page_id"],
            "url": group["url"],
            "text": texts,
            "n_template_blocks": template_counts,
        }
    )
