"""Queries that run the corpus operators with production settings. Each takes a SparkSession and an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from shelflake.llm.decontamination import flag_contamination
from shelflake.llm.line_dedup import remove_repeated_lines
from shelflake.llm.main_text import extract_main_text
from shelflake.llm.packing import pack_documents
from shelflake.llm.pii import detect_pii
from shelflake.llm.pii.candidates import STRICT_KINDS
from shelflake.llm.quality import classify_quality
from shelflake.llm.simhash import find_near_duplicate_groups
from shelflake.llm.substring_dedup import remove_repeated_passages
from shelflake.llm.support.tokenizer import resolve_tokenizer_path
from shelflake.llm.token_files import read_token_files, write_token_files
from shelflake.workspace import create_scratch_folder

# DuckDB SQL equivalent of ``deduplicated_passages``.
DEDUPLICATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words
    FROM documents
), words AS (
    SELECT row_id, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT *, string_agg(word, ' ') OVER thirteen_words AS run
    FROM words
    WINDOW thirteen_words AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, coalesce(place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY run) < doc_id, false) AS is_repeat
    FROM runs
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY row_id ORDER BY place ROWS 12 PRECEDING) AS is_removed
    FROM judged
)
SELECT texts.doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_id)
GROUP BY row_id, texts.doc_id
"""


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, sf_dir, "documents"), resolve_tokenizer_path(), end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier corpus lines removed."""
    documents = remove_repeated_lines(read_table(spark, sf_dir, "documents"))
    return documents.select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII in each document and return counts and a digest of the strict spans, plus all spans as a string."""

    def format_spans(column_name: str) -> Column:
        return array_join(
            transform(
                column_name,
                lambda span: concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter("strict", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = detect_pii(read_table(spark, sf_dir, "documents"))
    detections = detections.select(
        "doc_id",
        "pii_spans",
        F.filter("pii_spans", lambda span: span.is_strict).alias("strict"),
    )
    digest = sha2(format_spans("strict"), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_strict_spans, STRICT_KINDS),
        digest,
        format_spans("pii_spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score (the probability that it is prose) and ``keep`` flag."""
    return classify_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "quality_score", "keep"
    )


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files, then read them back and summarise their contents."""
    output_dir = create_scratch_folder(spark, "token-files")
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(),
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a large part of a benchmark item, and report the matching item."""
    flagged = flag_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "coverage", "n_items", "item_id")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages found in earlier documents and return word counts and a digest of the remaining text."""
    documents = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return documents.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
