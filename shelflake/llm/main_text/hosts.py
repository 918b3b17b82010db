"""Host-level substring counts, computed so that each task reads only a bounded group of pages.

Each group emits partial counts: the number of distinct pages containing each of its substrings. These are shuffled as
arrays, one per shard of the host's substring hashes, and the totals are sent back to the groups they came from.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelflake.llm.main_text.suffix_array import (
    count_substrings,
    max_covering_count,
    count_pages_per_token,
)
from shelflake.llm.support.arrays import (
    lengths_to_parent_indices,
    is_run_start,
    to_list_array,
)
from shelflake.llm.support.hashing import mix64, window_hashes
from shelflake.llm.support.words import split_words
from shelflake.workspace import Stager

GROUP_PAGES = 128
GROUP_BYTES = 8 << 20
PORTION_BYTES = 32 << 20

_GROUPS_PER_SHARD = 8
_MAX_HOST_BATCHES = 4
_HOST_BUCKETS = 256

_COUNT_FIELDS = {"keys": pa.list_(pa.int64()), "pages": pa.list_(pa.int64())}
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shard": pa.int64(),
        "group": pa.int64(),
        "circle": pa.int64(),
        **_COUNT_FIELDS,
    }
)
_TOTAL_COUNTS_SCHEMA = pa.schema({"group": pa.int64(), **_COUNT_FIELDS})


class TokenStream:
    """The concatenated tokens (tags and words) of all pages in a group."""

    def __init__(self, group: pa.Table) -> None:
        pages = group["blocks"].combine_chunks()
        self.blocks = pages.flatten()
        self.page_of = lengths_to_parent_indices(pc.list_value_length(pages).to_numpy())
        tags, texts = (
            self.blocks.field(name).cast(pa.string()) for name in ("tags", "text")
        )
        words = split_words(pc.binary_join_element_wise(tags, texts, " "))
        self.block_of = words.owners()
        self.sizes = pc.count_substring(texts, " ").to_numpy() + 1
        self.is_word = (
            np.arange(len(self.block_of))
            >= (words.bounds[1:] - self.sizes)[self.block_of]
        )
        self._tokens, self._token_pages = words.hashes(), self.page_of[self.block_of]
        self._content_of = np.unique(group["content"].to_numpy(), return_inverse=True)[
            1
        ]

    def substrings(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each distinct substring and the number of distinct pages in the group containing it."""
        starts, page_counts = count_substrings(
            self._tokens, self._token_pages, self._content_of, length
        )
        return self._keys(length)[starts], page_counts

    def own_support(self, length: int) -> np.ndarray:
        """Return each token's support within the group: the highest distinct page count of a substring covering it."""
        return count_pages_per_token(
            self._tokens, self._token_pages, self._content_of, length
        )

    def host_support(self, host_counts: pa.Table, length: int) -> np.ndarray:
        """Return each token's support across the host, given the group's rows from ``aggregate_substring_counts``."""
        keys, page_counts = (
            host_counts[name].combine_chunks().flatten() for name in _COUNT_FIELDS
        )
        window_counts = (
            page_counts.take(pc.index_in(self._keys(length), keys))
            .fill_null(0)
            .to_numpy()
        )
        counts_by_start = np.zeros(len(self._tokens), np.int64)
        counts_by_start[: len(window_counts)] = window_counts * (
            self._token_pages[: len(window_counts)] == self._token_pages[length - 1 :]
        )
        return max_covering_count(counts_by_start, length)

    def _keys(self, length: int) -> np.ndarray:
        return mix64(window_hashes(self._tokens, length)).view(np.int64)


def split_into_host_batches(pages: DataFrame) -> list[DataFrame]:
    """Split pages into a few batches of whole hosts, balanced by ``size`` as far as possible, largest first.

    Counting needs several times the input's size on disk, so processing one batch at a time limits peak disk usage.
    """
    host_bucket = pmod(xxhash64("host"), lit(_HOST_BUCKETS))
    bucket_sizes = dict.fromkeys(range(_HOST_BUCKETS), 0) | dict(
        pages.groupBy(host_bucket).agg(F.sum("size")).collect()
    )
    num_batches = min(
        math.ceil(sum(bucket_sizes.values()) / PORTION_BYTES) or 1, _MAX_HOST_BATCHES
    )
    batches: list[list[int]] = [[] for _ in range(num_batches)]

    def batch_bytes(batch: list[int]) -> int:
        return sum(map(bucket_sizes.get, batch))

    for bucket_id in sorted(bucket_sizes, key=bucket_sizes.get, reverse=True):
        min(batches, key=batch_bytes).append(bucket_id)
    return [
        pages.where(host_bucket.isin(batch))
        for batch in sorted(batches, key=batch_bytes, reverse=True)
        if batch
    ]


def assign_page_groups(pages: DataFrame, group_bytes: int, stager: Stager) -> DataFrame:
    """Add ``group`` and ``circle`` (a content bucket) to each page, plus ``host_pages`` and ``shards`` on large hosts.

    Requires ``host``, ``content``, ``size`` and a unique ``row``. Pages with the same content share a bucket, so
    distinct page counts are additive across buckets. A bucket is normally one group. Content too large for one group
    gets its own bucket, which is salted across several groups.
    """
    num_groups = ceil(greatest(col("pages") / GROUP_PAGES, col("size") / group_bytes))
    num_shards = ceil(
        greatest(num_groups / _GROUPS_PER_SHARD, col("size") / group_bytes)
    )
    total_size = F.sum("size").alias("size")
    contents_df = pages.groupBy("host", "content").agg(
        count("*").alias("pages"), total_size
    )
    hosts_df = contents_df.groupBy("host").agg(
        count("*").alias("host_pages"), F.sum("pages").alias("pages"), total_size
    )
    hosts_df = hosts_df.select(
        "host", "host_pages", num_groups.alias("groups"), num_shards.alias("shards")
    ).where("groups > 1")
    skewed_contents_df = contents_df.select(
        "host", "content", num_groups.alias("parts")
    ).where("parts > 1")

    joined_df = pages.join(stager(hosts_df), "host", "left").join(
        stager(skewed_contents_df), ["host", "content"], "left"
    )
    content_bucket = when(
        col("parts").isNull(), pmod("content", coalesce("groups", lit(1)))
    ).otherwise(col("content"))
    group_id = xxhash64("circle", pmod(xxhash64("row"), coalesce("parts", lit(1))))
    return joined_df.withColumn("circle", xxhash64("host", content_bucket)).withColumn(
        "group", group_id
    )


def aggregate_substring_counts(
    grouped_df: DataFrame, length: int, min_pages: int, stager: Stager
) -> DataFrame:
    """Return the substring hashes (``keys``) and host-level page counts (``pages``) for each ``group`` of a large host.

    Only substrings found on at least ``min_pages`` distinct pages of the host are included.
    """

    def compute_partial_counts(group: pa.Table) -> pa.Table:
        keys, page_counts = TokenStream(group).substrings(length)
        shards, *count_columns = _group_by_destination(
            keys % group["shards"][0].as_py(), keys, page_counts
        )
        host, group_id, bucket_id = (
            pa.repeat(group[name][0], len(shards))
            for name in ("host", "group", "circle")
        )
        return pa.table(
            [host, shards, group_id, bucket_id, *count_columns],
            schema=_PARTIAL_COUNTS_SCHEMA,
        )

    def merge_partial_counts(partials: pa.Table) -> pa.Table:
        keys, page_counts = (
            partials[name].combine_chunks().flatten().to_numpy()
            for name in _COUNT_FIELDS
        )
        row_indices = lengths_to_parent_indices(
            pc.list_value_length(partials["keys"]).to_numpy()
        )
        bucket_ids = partials["circle"].to_numpy()
        # Summing all partial counts gives an upper bound, which prunes most substrings before the second sort.
        order = np.argsort(keys)
        order = order[_sum_over_runs(keys[order], page_counts[order]) >= min_pages]
        order = order[np.lexsort((bucket_ids[row_indices[order]], keys[order]))]
        keys = keys[order]
        page_counts = page_counts[order]
        row_indices = row_indices[order]
        totals = _sum_over_runs(
            keys, page_counts * is_run_start(keys, bucket_ids[row_indices])
        )
        group_ids = partials["group"].to_numpy()[row_indices]
        is_repeated = totals >= min_pages
        return pa.table(
            _group_by_destination(
                group_ids[is_repeated], keys[is_repeated], totals[is_repeated]
            ),
            schema=_TOTAL_COUNTS_SCHEMA,
        )

    large_hosts_df = grouped_df.where(
        "shards IS NOT NULL AND host != '' AND size(blocks) > 0"
    )
    large_hosts_df = large_hosts_df.select(
        "group", "circle", "host", "shards", "content", "blocks"
    )
    partials_df = large_hosts_df.groupBy("group").applyInArrow(
        compute_partial_counts, from_arrow_schema(_PARTIAL_COUNTS_SCHEMA)
    )
    return stager(
        partials_df.groupBy("host", "shard").applyInArrow(
            merge_partial_counts, from_arrow_schema(_TOTAL_COUNTS_SCHEMA)
        )
    )


def find_template_paths(
    totals_df: DataFrame, min_share: float, stager: Stager
) -> DataFrame:
    """Return each ``group`` and DOM path (``place``) where at least ``min_share`` of the words repeat, host-wide."""
    is_template = F.sum("repeated") >= min_share * F.sum("words")
    template_paths_df = (
        totals_df.groupBy("host", "place")
        .agg(is_template.alias("is_template"))
        .where("is_template")
    )
    return stager(
        totals_df.join(stager(template_paths_df), ["host", "place"]).select(
            "group", "place"
        )
    )


def _sum_over_runs(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each row, the sum of ``values`` over its run of equal keys."""
    run_ids = np.cumsum(is_run_start(keys)) - 1
    return np.bincount(run_ids, values).astype(np.int64)[run_ids]


def _group_by_destination(destinations: np.ndarray, *columns: np.ndarray) -> list:
    """Return the distinct destinations, followed by each column's values collected into one list per destination."""
    order = np.argsort(destinations)
    run_starts = np.flatnonzero(is_run_start(destinations[order]))
    lengths = np.diff(run_starts, append=len(order))
    return [
        destinations[order[run_starts]],
        *(to_list_array(column[order], lengths) for column in columns),
    ]
