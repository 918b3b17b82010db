"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage takes the session, the previous stage's output and the input table directory. All stages except the last
preserve the input schema, and the stage that modifies the text recomputes ``n_chars``.
Null handling, duplicate handling and tie-breaking follow the underlying operator. All stages accept empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size, struct

from shelflake.llm.decontamination import flag_contamination
from shelflake.llm.line_dedup import remove_repeated_lines
from shelflake.llm.packing import pack_documents
from shelflake.llm.quality import classify_quality
from shelflake.llm.queries import read_table
from shelflake.llm.simhash import drop_near_duplicates
from shelflake.llm.support.tokenizer import resolve_tokenizer_path
from shelflake.session import build_session
from shelflake.workspace import stage


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all documents with no words."""
    return _unpack_metadata(classify_quality(_pack_metadata(docs)).filter("keep"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines, and drop documents that become blank as a result."""
    deduped_df = remove_repeated_lines(_pack_metadata(docs)).filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    result_df = _unpack_metadata(deduped_df)
    if "n_chars" not in docs.columns:
        return result_df
    return result_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of SimHash fingerprints linked by Hamming distance <= 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a large part of any item in the ``benchmark`` table."""
    flagged_df = flag_contamination(
        _pack_metadata(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(flagged_df.filter(~col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into 2048-token sequences. Return the chunks with their token IDs and a checksum."""
    return pack_documents(docs, resolve_tokenizer_path(), end_id=1).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_prose),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack everything except the text into a struct so that columns added by an operator cannot overwrite it."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("box")
    )


def _unpack_metadata(docs: DataFrame) -> DataFrame:
    return docs.select(col("box").withField("text", col("text")).alias("box")).select(
        "box.*"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
