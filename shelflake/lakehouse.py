"""Storage layout of the lakehouse: the zones and tables that jobs write under one root directory."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelflake.schema import DROP_KEY, PRODUCT_KEY, RECORD_FIELDS, TABLE_SCHEMAS
from shelflake.sources.fact_table import FactTable
from shelflake.sources.formats import CSV
from shelflake.sources.keyed_table import KeyedTable
from shelflake.sources.zones import ZONE_PARTITIONS, ZONE_SCHEMA, CsvZone
from shelflake.workspace import get_unique_folder_path

_RECORD_SCHEMA = ", ".join(f"{name} string" for name in RECORD_FIELDS)


@dataclass(frozen=True)
class Lakehouse:
    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the shared working directory, for runs whose output is temporary."""
        return cls(spark, get_unique_folder_path(spark, "lakehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: str, key: tuple[str, ...], **options
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, key, **options)

    def table_like(
        self, name: str, df: DataFrame, key: tuple[str, ...], **options
    ) -> KeyedTable:
        """Return a table with the same schema as ``df``."""
        return self.table(
            name, ", ".join(" ".join(column) for column in df.dtypes), key, **options
        )

    @property
    def raw(self) -> CsvZone:
        """Raw listings, as extracted or delivered."""
        return CsvZone(self.spark, self.path("raw_zone"))

    @property
    def clean(self) -> CsvZone:
        """Cleaned records, stored separately from the raw listings so that cleaning can always be rerun."""
        return CsvZone(self.spark, self.path("clean_zone"))

    @property
    def requested(self) -> KeyedTable:
        """Records from extraction requests, stored as CSV and overwritten per object key."""
        return self._files_by_key("requested")

    @property
    def cleaned_files(self) -> KeyedTable:
        """Cleaned records from individual requests and files, stored as CSV and overwritten per object key."""
        return self._files_by_key("cleaned_files")

    @property
    def drop_reports(self) -> KeyedTable:
        """Processing status, row counts and data quality results for each drop."""
        schema = (
            "brand string, snapshot_date date, status string, rows_in bigint, rows_cleaned bigint, "
            "checks array<struct<check_name: string, violations: bigint, passed: boolean>>"
        )
        return self.table("drop_reports", schema, DROP_KEY)

    @property
    def gated(self) -> KeyedTable:
        """Records from delivered files, partitioned into ``released`` and ``held``."""
        schema = (
            f"object_key string, record_no int, {_RECORD_SCHEMA}, "
            "other_fields array<struct<name: string, value: string>>, area string, snapshot_date date, brand string"
        )
        return self.table(
            "gated", schema, DROP_KEY, partition_by=("area", "snapshot_date", "brand")
        )

    @property
    def screened(self) -> KeyedTable:
        """Raw listings, partitioned into ``accepted`` and ``quarantine``."""
        schema = f"{TABLE_SCHEMAS['raw_listings']}, reasons array<string>, area string"
        return self.table(
            "screened", schema, DROP_KEY, partition_by=("area",), gather=False
        )

    @property
    def fact(self) -> FactTable:
        return FactTable(self.spark, self.path("fact"))

    @property
    def day_reports(self) -> KeyedTable:
        """Fact table quality gate results from the latest build of each day."""
        schema = (
            "dwid string, overall boolean, row_count bigint, "
            "checks array<struct<check_name: string, violations: bigint, detail: string>>"
        )
        return self.table("day_reports", schema, ("dwid",))

    @property
    def embeddings(self) -> KeyedTable:
        """One embedding per id, with its lineage (source text, day and model, if known) and write count."""
        lineage = "embed_text string, source_dwid string, model string"
        return self.table(
            "embeddings",
            f"{TABLE_SCHEMAS['product_embeddings']}, {lineage}, writes bigint",
            ("id",),
        )

    @property
    def text_model(self) -> KeyedTable:
        """Single-row table with the model used to embed both products and search queries."""
        return self.table(
            "text_model", "model string, dimensions int, service binary", key=()
        )

    def text_vectors(self, model: str) -> KeyedTable:
        """Return a model's cache of product text embeddings. Embeddings never change, so it is append-only."""
        name = f"text_vectors/{hashlib.sha256(model.encode()).hexdigest()[:16]}"
        return self.table(
            name, "embed_text string, embedding array<double>, model string", key=()
        )

    @property
    def catalog(self) -> KeyedTable:
        """The serving table with each product's latest state."""
        schema = (
            "brand string, id string, title string, subtitle string, url string, image string, "
            "price_sale double, price_original double, first_seen date, last_seen date, days_seen bigint, "
            "active boolean, lowest_price double"
        )
        return self.table("catalog", schema, PRODUCT_KEY)

    @property
    def range_sketches(self) -> KeyedTable:
        """A compact sketch of each drop's product ids, retained after the raw data expires."""
        schema = "brand string, snapshot_date date, listings bigint, products binary"
        return self.table("range_sketches", schema, DROP_KEY)

    @property
    def segment_centres(self) -> KeyedTable:
        return self.table(
            "segment_centres", "segment int, centre array<double>", ("segment",)
        )

    def _files_by_key(self, name: str) -> KeyedTable:
        schema = f"{ZONE_SCHEMA}, object_key string, request_id bigint"
        return self.table(
            name,
            schema,
            ("snapshot_date", "object_key"),
            partition_by=ZONE_PARTITIONS,
            file_format=CSV,
        )
