"""Helpers for building small test corpora. All generated text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that the operators use internally, added to test inputs to expose name collisions.
CLASHING_NAMES = "version key _KEY __key _value _finding number line tag fingerprint keep votes box item_id".split()

_SYLLABLES = "ka lo mi ren sut ba dé vo an ter is que ül po na shi".split()
_FUNCTION_WORDS = "the of and a to in is it".split()


def words(rng, count):
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_sentence(rng, length=None):
    return " ".join(words(rng, length or rng.randint(6, 14))).capitalize() + "."


def generate_prose(rng, lines=3):
    return "\n".join(
        " ".join(generate_sentence(rng) for _ in range(3)) for _ in range(lines)
    )


def make_edge_case_documents():
    """Return documents with nulls, empty and very long texts, duplicate rows and IDs, extreme IDs and unusual characters."""
    rng = random.Random(0)
    duplicate_text = generate_prose(rng)
    other_text = generate_prose(rng)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "one"),
        (5, "Two WORDS"),
        (6, duplicate_text),
        (6, duplicate_text),
        (6, other_text),
        (7, duplicate_text),
        (None, duplicate_text),
        (None, generate_prose(rng)),
        (None, None),
        (-(2**63), f"  {other_text}\r\n\r\n{generate_sentence(rng)}\n"),
        (2**63 - 1, other_text.upper()),
        (8, generate_prose(rng, lines=5_500)),
        (9, "x" * 70_000),
        (10, "echo " * 3_000),
        (11, "echo " * 40),
        (
            12,
            "İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} no\N{NO-BREAK SPACE}break 軽い靴 🥾 \0 it's <|endoftext|> 12.5%",
        ),
    ]


def create_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) pairs, with extra null columns whose names collide with internal ones."""
    table = pa.table(
        list(zip(*rows)) or [[], []],
        schema=pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    )
    clashing_columns = {
        name: lit(None).cast("map<string, int>") for name in CLASHING_NAMES
    }
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(clashing_columns)
    )


def write_corpus(data_dir, documents, benchmark=()):
    data_dir.mkdir(exist_ok=True)
    for table_name, id_column, rows in (
        ("documents", "doc_id", documents),
        ("benchmark", "item_id", benchmark),
    ):
        schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
        pq.write_table(
            pa.table(list(zip(*rows)) or [[], []], schema=schema),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table().to_pylist()
