"""The command line: one subcommand per job, for a scheduler to call.

A job prints one line of JSON. It exits with 0 on success, 1 if the data did not pass and 2 for a bad request.
"""

import argparse
import json
import pkgutil
import sys
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    map_from_entries,
    sort_array,
    struct,
)

from shelflake.embedders import EmbeddingService, SentenceEncoder
from shelflake.errors import InvalidRequestError, NoInputError, ShelflakeError
from shelflake.lakehouse import Lakehouse
from shelflake.operators.targets import ALL, CrawlConfig
from shelflake.plans import (
    by_key,
    cleaning,
    daily_run,
    embedding,
    extraction,
    fact,
    publish,
    quality,
    serving,
    text_search,
)
from shelflake.queries import discover_queries
from shelflake.schema import EMBEDDING_DIMENSIONS, TABLE_SCHEMAS
from shelflake.session import build_session
from shelflake.sources.formats import PARQUET
from shelflake.sources.lake import RAW_PREFIX, build_day_prefix
from shelflake.sources.lake_folder import read_lake_folder, stream_lake_folder
from shelflake.sources.tables import Tables
from shelflake.streaming.crawl import extract_tiles, monitor_fetches
from shelflake.streaming.embedding import apply_staged_embeddings, embed_new_products
from shelflake.streaming.fact import ingest_drops, log_price_changes
from shelflake.streaming.listings import (
    clean_new_listings,
    count_quality_violations,
    track_latest_products,
)


@dataclass(frozen=True)
class Call:
    """The options of one call, and the inputs and outputs that they name."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def tables(self) -> Tables:
        return Tables(self.spark, self._folder("tables"))

    @property
    def house(self) -> Lakehouse:
        return Lakehouse(self.spark, self._folder("house"))

    @property
    def storefronts(self) -> DataFrame:
        return self.tables.read("storefronts")

    @property
    def config(self) -> CrawlConfig:
        return CrawlConfig.read(self.tables)

    @property
    def responses(self) -> DataFrame:
        return self.tables.read("responses", spread=True)

    @property
    def lake_objects(self) -> DataFrame:
        if not self.options.lake:
            return self.tables.read("lake_objects", spread=True)
        day = getattr(self.options, "date", None)
        return read_lake_folder(
            self.spark, self.options.lake, build_day_prefix(day) if day else RAW_PREFIX
        )

    @property
    def service(self) -> EmbeddingService:
        options = self.options
        name = options.embedder or "shelflake.embedders:hash_words"
        try:
            embedder = (
                SentenceEncoder(options.encoder)
                if options.encoder
                else pkgutil.resolve_name(name)
            )
        except (AttributeError, ImportError, ValueError) as error:
            raise InvalidRequestError(
                f"The embedder {name!r} cannot be loaded: {error}"
            ) from error
        return EmbeddingService(embedder, max_concurrency=options.max_concurrency)

    def stream(self, table: str) -> DataFrame:
        if table == "lake_objects" and self.options.lake:
            return stream_lake_folder(
                self.spark, self.options.lake, self.house.path("lake_inbox")
            )
        return self.tables.stream(table, max_files_per_trigger=self.options.max_files)

    def _folder(self, option: str) -> str:
        if not getattr(self.options, option):
            raise InvalidRequestError(f"This command needs --{option}")
        return getattr(self.options, option)


def crawl_frontier(call: Call) -> dict:
    """List the addresses that the crawl of a day still has to fetch, in a new Parquet folder."""
    addresses = extraction.get_pending_fetches(
        call.config, call.responses, call.options.date
    )
    return asdict(PARQUET.write(addresses, call.options.output))


def extract(call: Call) -> dict:
    """Extract one category of a brand, or all, and store the records under their object key."""
    options = call.options
    request = (
        time.time_ns(),
        options.date,
        options.brand,
        options.category,
        options.pages,
    )
    requests = call.spark.createDataFrame([request], TABLE_SCHEMAS["extract_requests"])
    result = extraction.serve_requests(
        call.house, call.config, call.responses, requests
    ).first()
    if result.records is None:
        raise InvalidRequestError(f"The request was rejected: {result.outcome}")
    return {
        name: result[name]
        for name in ("request_id", "outcome", "records", "object_key")
    }


def serve_requests(call: Call) -> dict:
    """Run all requests in the table extract_requests."""
    requests = call.tables.read("extract_requests")
    return _count_by_column(
        extraction.serve_requests(call.house, call.config, call.responses, requests),
        "outcome",
    )


def run_requests(call: Call) -> dict:
    """Extract, clean and check all requests in the table extract_requests, each by its key."""
    report = by_key.run_requests(
        call.house, call.config, call.responses, call.tables.read("extract_requests")
    )
    keys, rows, failed = report.agg(
        count("*"), F.sum("cleaned"), count_if(~col("passed"))
    ).first()
    if call.options.output:
        PARQUET.write(report, call.options.output)
    return {"keys": keys, "rows": rows or 0, "failed": failed, "passed": not failed}


def run_daily(call: Call) -> dict:
    """Extract, clean and check every brand, for one day or for all captured days."""
    run = daily_run.run_daily_pipeline(
        call.house, call.config, call.responses, call.options.date
    )
    drops = _count_by_column(run.report, "status")
    return {
        **asdict(run.written),
        "drops": drops,
        "passed": "passed" in drops and "failed" not in drops,
    }


def land(call: Call) -> dict:
    """Land the table raw_listings in the raw zone."""
    return asdict(extraction.land_listings(call.house, call.tables.listings()))


def clean(call: Call) -> dict:
    """Clean the raw zone into the clean zone: all brands and days, or those given."""
    result = cleaning.clean_drops(
        call.house, call.storefronts, _read_raw_listings(call), call.options.brand
    )
    return _build_cleaning_summary(call, result)


def clean_drops(call: Call) -> dict:
    """Clean all files of each storefront's day in the lake together: all brands and days, or those given."""
    options = call.options
    result = cleaning.clean_lake(
        call.house, call.storefronts, call.lake_objects, options.brand, options.date
    )
    incomplete = {
        file.object_key: file.missing_columns
        for file in result.incomplete_files.toLocalIterator()
    }
    return {**_build_cleaning_summary(call, result), "incomplete_files": incomplete}


def clean_file(call: Call) -> dict:
    """Clean what extract has landed under a key, or one CSV file, and return the key of the cleaned records."""
    options = call.options
    result = by_key.clean_file(
        call.house,
        call.storefronts,
        options.brand,
        options.key,
        options.date,
        options.lake,
    )
    return {
        "key": result.key,
        "rows": result.rows,
        "location": result.drop.written.location,
    }


def check_file(call: Call) -> dict:
    """Run a brand's quality checks on the cleaned records under a key, or on one CSV file."""
    options = call.options
    report = by_key.check_file(
        call.house, call.storefronts, options.brand, options.key, options.lake
    )
    violations = map_from_entries(
        collect_list(struct("check_name", "violations"))
    ).alias("violations")
    return (
        report.agg(
            F.max("row_count").alias("rows"),
            violations,
            F.min("overall").alias("passed"),
        )
        .first()
        .asDict()
    )


def gate(call: Call) -> dict:
    """Release or hold the files of each brand and day in the lake."""
    return _count_by_column(
        quality.gate_files(call.house, call.storefronts, call.lake_objects), "decision"
    )


def quarantine(call: Call) -> dict:
    """Set the faulty rows of the table raw_listings apart from the others."""
    faulty = quality.quarantine_listings(call.house, call.tables.listings(spread=True))
    return _count_by_column(faulty.select(explode("reasons").alias("reason")), "reason")


def build_day(call: Call) -> dict:
    """Build one day of the fact table from the lake. Missing parts of the date are today's."""
    options = call.options
    lake = options.lake or call.lake_objects
    return asdict(
        fact.build_day(call.house, lake, options.year, options.month, options.day)
    )


def build_all_days(call: Call) -> dict:
    """Build or rebuild every day that the lake has files for."""
    build = fact.build_fact_partitions(call.house, call.lake_objects)
    return {**asdict(build), "passed": not build.rejected}


def publish_days(call: Call) -> dict:
    """Build one day, or all, from the clean zone together with the lake's drops of other brands."""
    build = fact.build_from_clean_zone(
        call.house, call.storefronts, call.lake_objects, call.options.date
    )
    return {**asdict(build), "passed": bool(build.published) and not build.rejected}


def publish_catalog(call: Call) -> dict:
    """Take the raw zone, or one day of it, through cleaning and both gates to the fact and embedding tables."""
    result = publish.publish_catalog(
        call.house, call.storefronts, _read_raw_listings(call), call.service
    )
    return {**asdict(result), "passed": not result.held and not result.rejected_days}


def import_warehouse(call: Call) -> dict:
    """Start the fact and embedding tables from the tables fact_products and product_embeddings."""
    vectors = call.tables.read("product_embeddings")
    return {
        "fact": asdict(
            call.house.fact.import_history(call.tables.read("fact_products"))
        ),
        "embeddings": asdict(
            embedding.import_embeddings(call.house, vectors, call.options.model)
        ),
    }


def backfill(call: Call) -> dict:
    """Embed the published products that have no vector yet, of one day or of all history."""
    limits = {
        name: getattr(call.options, name)
        for name in ("year", "month", "day", "budget", "instalments")
    }
    return {
        "embedded": embedding.backfill(
            call.house, call.house.fact.read(), call.service, **limits
        )
    }


def refresh_stale(call: Call) -> dict:
    """Embed the products again that were renamed after they were embedded."""
    return {
        "embedded": embedding.refresh_stale(
            call.house, call.house.fact.read(), call.service
        ).count()
    }


def switch_model(call: Call) -> dict:
    """Replace the embedding table by another model's vectors of all published products."""
    return asdict(
        embedding.switch_model(call.house, call.house.fact.read(), call.service)
    )


def set_text_model(call: Call) -> dict:
    """Store the model for typed searches: the given embedder or encoder, or else one learned from the fact table."""
    if call.options.embedder or call.options.encoder:
        model = text_search.save_text_model(call.house, call.service)
    else:
        model = text_search.train_text_model(call.house, call.house.fact.read())
    return {"model": model.name, "dimensions": model.dimensions}


def index_texts(call: Call) -> dict:
    """Embed the texts of current products that the stored model has not embedded yet."""
    return {
        "embedded": text_search.index_catalog(
            call.house, call.house.fact.read(), call.options.max_concurrency
        )
    }


def search(call: Call) -> dict:
    """Find the current products that are nearest to a typed text."""
    options = call.options
    request = (
        0,
        options.text,
        None,
        options.brand and options.brand.lower(),
        options.gender,
        options.max_price,
    )
    searches = call.spark.createDataFrame([request], TABLE_SCHEMAS["search_requests"])
    hits = text_search.search_catalog(
        call.house, call.house.fact.history(), searches
    ).orderBy("place")
    return {
        "products": hits.select("brand", "id", "title", "score").toArrow().to_pylist()
    }


def merge_vectors(call: Call) -> dict:
    """Merge the table staged_vectors into the embedding table."""
    return _count_by_column(
        embedding.upsert_staged_embeddings(
            call.house, call.tables.read("staged_vectors")
        ),
        "action",
    )


def refresh_catalog(call: Call) -> dict:
    """Replace the serving table with each published product's latest state."""
    catalog = serving.refresh_catalog(call.house, call.house.fact.read())
    return {"rows": catalog.count(), "location": call.house.catalog.path}


def summarize_ranges(call: Call) -> dict:
    """Store a sketch of the products in each drop of the raw zone, or of one day, before the drop expires."""
    sizes = serving.summarize_ranges(call.house, _read_raw_listings(call))
    return {"drops": sizes.count(), "location": call.house.range_sketches.path}


def segment(call: Call) -> dict:
    """Group the embedded products into style segments and store the centres."""
    segments = serving.segment_products(
        call.house, call.house.embeddings.read(), dimensions=call.options.dimensions
    )
    return {
        "products": _count_by_column(segments, "segment"),
        "location": call.house.segment_centres.path,
    }


def train_models(call: Call) -> dict:
    """Learn age groups and list prices from the fact table, and store both models."""
    history = call.house.fact.read()
    return {
        "age_group": serving.train_age_group_model(call.house, history).location,
        "list_price": serving.train_list_price_model(call.house, history).location,
    }


_STREAMS: dict[str, Callable[[Call], DataFrame]] = {
    "fetch-health": lambda call: monitor_fetches(call.house, call.stream("responses")),
    "tile-cards": lambda call: extract_tiles(
        call.house, call.config, call.stream("responses")
    ),
    "fault-counts": lambda call: count_quality_violations(
        call.house, call.stream("raw_listings")
    ),
    "priced-listings": lambda call: clean_new_listings(
        call.house, call.storefronts, call.stream("raw_listings")
    ),
    "latest-products": lambda call: track_latest_products(
        call.house, call.stream("raw_listings")
    ),
    "fact": lambda call: ingest_drops(call.house, call.stream("lake_objects")),
    "price-changes": lambda call: log_price_changes(
        call.house, call.stream("fact_products")
    ),
    "new-products": lambda call: embed_new_products(
        call.house, call.stream("fact_products"), call.service
    ),
    "staged-vectors": lambda call: apply_staged_embeddings(
        call.house, call.stream("staged_vectors")
    ),
}


def stream(call: Call) -> dict:
    """Let a streaming job take in the files that have arrived since its last run."""
    return {"rows": _STREAMS[call.options.job](call).count()}


def query(call: Call) -> dict:
    """Run a ready-made query and write its result to a new Parquet folder."""
    return asdict(
        PARQUET.write(
            discover_queries()[call.options.name](call.spark, call.tables.folder),
            call.options.output,
        )
    )


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = _build_parser().parse_args(arguments)
    try:
        summary = options.command(Call(spark or build_session(options.master), options))
    except ShelflakeError as error:
        print(json.dumps({"error": str(error)}), file=sys.stderr)
        return 2 if isinstance(error, InvalidRequestError) else 1
    print(json.dumps(summary))
    return 0 if summary.get("passed", True) else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelflake", description=__doc__)
    parser.add_argument("--tables", help="the folder of the input tables")
    parser.add_argument(
        "--house", help="the folder in which the jobs keep their zones and tables"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    known_options = {
        "--brand": {"help": "a storefront's brand, in any case"},
        "--category": {"default": ALL},
        "--pages": {"help": "the most pages to read of each grid category"},
        "--date": {"type": date.fromisoformat, "help": "YYYY-MM-DD"},
        "--year": {},
        "--month": {},
        "--day": {},
        "--key": {
            "help": "the key that the stage before returned, or that of a file in the lake"
        },
        "--lake": {
            "help": "the folder with CSV drops under raw/YYYY/MM/DD, in place of the table lake_objects"
        },
        "--embedder": {"help": "module:name of the embedder"},
        "--encoder": {
            "help": "a folder with model.onnx and tokenizer.json, in place of --embedder"
        },
        "--max-concurrency": {
            "type": int,
            "help": "the most tasks that call the embedder at a time",
        },
        "--budget": {"type": int, "help": "the most texts to embed in this run"},
        "--instalments": {
            "type": int,
            "help": "the number of parts that are merged one by one",
        },
        "--model": {
            "help": "the tag of the model that made the vectors, such as the module:name of its embedder"
        },
        "--dimensions": {
            "type": int,
            "default": EMBEDDING_DIMENSIONS,
            "help": "the length of the stored vectors",
        },
        "--text": {"help": "what the shopper typed"},
        "--gender": {},
        "--max-price": {"type": float},
        "--job": {"choices": list(_STREAMS)},
        "--max-files": {"type": int, "help": "the most files in one micro-batch"},
        "--name": {"choices": list(discover_queries()), "metavar": "QUERY"},
        "--output": {"help": "a folder that does not exist yet"},
    }

    def add(
        command: Callable[[Call], dict], required: str = "", optional: str = ""
    ) -> None:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        added.set_defaults(command=command)
        for option in (*required.split(), *optional.split()):
            added.add_argument(
                option, required=option in required.split(), **known_options[option]
            )

    embedder = "--embedder --encoder --max-concurrency"
    add(crawl_frontier, required="--output", optional="--date")
    add(extract, required="--brand --date", optional="--category --pages")
    add(serve_requests)
    add(run_requests, optional="--output")
    add(run_daily, optional="--date")
    add(land)
    add(clean, optional="--brand --date")
    add(clean_drops, optional="--brand --date --lake")
    add(clean_file, required="--brand --key", optional="--date --lake")
    add(check_file, required="--brand --key", optional="--lake")
    add(gate, optional="--lake")
    add(quarantine)
    add(build_day, optional="--year --month --day --lake")
    add(build_all_days, optional="--lake")
    add(publish_days, optional="--date --lake")
    add(publish_catalog, optional=f"--date {embedder}")
    add(import_warehouse, optional="--model")
    add(backfill, optional=f"--year --month --day --budget --instalments {embedder}")
    add(refresh_stale, optional=embedder)
    add(switch_model, optional=embedder)
    add(set_text_model, optional=embedder)
    add(index_texts, optional="--max-concurrency")
    add(search, required="--text", optional="--brand --gender --max-price")
    add(merge_vectors)
    add(refresh_catalog)
    add(summarize_ranges, optional="--date")
    add(segment, optional="--dimensions")
    add(train_models)
    add(stream, required="--job", optional=f"--lake --max-files {embedder}")
    add(query, required="--name --output")
    return parser


def _read_raw_listings(call: Call) -> DataFrame:
    listings = call.house.raw.read()
    day = call.options.date
    return listings.filter(col("snapshot_date") == day) if day else listings


def _build_cleaning_summary(call: Call, result: cleaning.Cleaning) -> dict:
    accounts = result.accounts.filter(col("rejected") == 0).toLocalIterator()
    drops = {
        call.house.clean.folder(drop.brand, drop.snapshot_date): drop.rows_out
        for drop in accounts
    }
    if not drops:
        raise NoInputError("There is no drop of a storefront to clean")
    return {**asdict(result.written), "drops": dict(sorted(drops.items()))}


def _count_by_column(rows: DataFrame, column: str) -> dict:
    """Count rows by a column that takes only a few values."""
    counts = map_from_entries(sort_array(collect_list(struct(column, "count"))))
    return rows.groupBy(column).count().agg(counts).first()[0]
