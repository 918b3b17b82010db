"""Pure-Python reference implementation of the data lake queries, reading one file at a time."""

import ast
import csv
import io
import json
import re
from datetime import date

from tests.brute_force.crawl import clean_records
from tests.brute_force.values import (
    ALLOWED_SIZES,
    INVALID_JSON,
    get_nested,
    first,
    group_rows,
    is_json_string_array,
    number,
    parse_strict_json,
)

STANDARD_COLUMNS = "id,title,subTitle,url,image,price_sale,price_original,gender,age_group,brand,extra".split(
    ","
)
PRICE_COLUMNS = ("price_sale", "price_original")
DEFAULTS = {
    "title": "",
    "url": "",
    "price_sale": 0.0,
    "gender": "[]",
    "age_group": "adult",
    "brand": "unknown",
}


def read_csv(body):
    reader = csv.reader(io.StringIO(body.removeprefix("\N{BOM}"), newline=""))
    header, *lines = [line for line in reader if line] or [[]]
    return header, [
        {name: value or None for name, value in zip(header, line)} for line in lines
    ]


def _cast_prices(record):
    return {
        name: number(value) if name in PRICE_COLUMNS else value
        for name, value in record.items()
    }


def _has_required_keys(extra):
    parsed = parse_strict_json(extra)
    return isinstance(parsed, dict) and {"category", "sizes"} <= parsed.keys()


def _has_allowed_sizes(extra):
    sizes = (
        _has_required_keys(extra)
        and parse_strict_json(extra, parse_int=str, parse_float=str)["sizes"]
    )
    return isinstance(sizes, list) and all(size in ALLOWED_SIZES for size in sizes)


def _count_violations(profile, header, records):
    def count_invalid(is_invalid, *columns):
        if set(columns) <= set(header):
            return sum(
                any(is_invalid(record[name]) for name in columns) for record in records
            )
        return None

    def is_negative(price):
        return (number(price) or 0) < 0

    invalid_gender_count = count_invalid(
        lambda gender: not is_json_string_array(gender), "gender"
    )
    return {
        "tile": {
            "required_columns": len(set(STANDARD_COLUMNS) - set(header)),
            "prices_numeric": count_invalid(
                lambda price: price and number(price) is None, *PRICE_COLUMNS
            ),
            "no_missing_ids": count_invalid(lambda value: value is None, "id"),
            "gender_is_list": invalid_gender_count,
            "extra_valid_json": count_invalid(
                lambda extra: extra and not _has_allowed_sizes(extra), "extra"
            ),
        },
        "feed": {
            "required_columns": len(set(STANDARD_COLUMNS) - set(header)),
            "prices_ok": count_invalid(
                lambda price: number(price) is None or is_negative(price),
                *PRICE_COLUMNS,
            ),
            "gender_is_list": invalid_gender_count,
            "extra_valid": count_invalid(
                lambda extra: extra and not _has_required_keys(extra), "extra"
            ),
        },
        "grid": {
            "subtitle_and_extra": len({"subTitle", "extra"} - set(header)),
            "price_nulls": count_invalid(
                lambda price: number(price) is None, *PRICE_COLUMNS
            ),
            "price_non_negative": count_invalid(is_negative, *PRICE_COLUMNS),
            "gender_list": invalid_gender_count,
            "extra_valid_json": count_invalid(
                lambda extra: extra and parse_strict_json(extra) is INVALID_JSON,
                "extra",
            ),
            "duplicate_ids": (
                len(records) - len(group_rows(records, "id"))
                if "id" in header
                else None
            ),
        },
    }.get(profile, {})


def _normalize_genders(text):
    items = (
        ast.literal_eval(text.strip())
        if is_json_string_array(text)
        else [text] if (text or "").strip() else []
    )
    return ",".join(items)


def _to_listing(profile, file, record):
    extra = parse_strict_json(record.get("extra"), parse_int=str, parse_float=str)
    category, sizes = get_nested(extra, "category") or "", get_nested(extra, "sizes")
    sizes = (
        [size for size in sizes if size is not None] if isinstance(sizes, list) else []
    )
    if profile == "tile":
        category, sizes = category.strip(), [
            size for size in sizes if size in ALLOWED_SIZES
        ]
    return {
        **{name.lower(): record.get(name) for name in STANDARD_COLUMNS},
        **{name: number(record.get(name)) or 0.0 for name in PRICE_COLUMNS},
        "gender": _normalize_genders(record.get("gender")),
        "category": category,
        "sizes": ",".join(
            size if isinstance(size, str) else json.dumps(size) for size in sizes
        ),
        "source_key": file["key"],
    }


def _build_quality_report(violations, **extra_columns):
    all_passed = all(count == 0 for count in violations.values())
    return [
        {
            "check_name": name,
            "violations": count,
            "passed": count == 0,
            "overall": all_passed,
            **extra_columns,
        }
        for name, count in violations.items()
    ]


class LakeReference:
    """Each public method returns the expected rows for the query of the same name."""

    def __init__(self, tables):
        self.history = tables["fact_products"]
        profiles = {
            storefront["brand"]: storefront["profile"]
            for storefront in tables["storefronts"]
        }
        self.files, self.days = [], set()
        for lake_object in tables["lake_objects"]:
            key = lake_object["object_key"]
            if date_match := re.match(r"raw/(\d{4})/(\d\d)/(\d\d)/", key):
                day = date(*map(int, date_match.groups()))
                brand = key.split("/")[-1].split("_")[0]
                self.days.add(day)
                if key.lower().endswith(".csv"):
                    header, records = read_csv(lake_object["body"])
                    file = {
                        "key": key,
                        "day": day,
                        "brand": brand,
                        "profile": profiles.get(brand),
                    }
                    self.files.append(
                        {**file, "header": tuple(header), "records": records}
                    )

    def quality_tile_files(self):
        return self._checks("tile")

    def quality_feed_files(self):
        return self._checks("feed")

    def quality_grid_files(self):
        return self._checks("grid")

    def brand_quality_gate(self):
        failed_keys = {
            row["object_key"]
            for row in self._checks("tile", "feed", "grid")
            if not row["overall"]
        }
        for (day, brand, profile), files in group_rows(
            self.files, "day", "brand", "profile"
        ).items():
            failed_count = (
                sum(file["key"] in failed_keys for file in files) if profile else None
            )
            yield {
                "snapshot_date": day,
                "brand": brand,
                "files": len(files),
                "records": sum(len(file["records"]) for file in files),
                "failed_files": failed_count,
                "decision": {None: "unchecked", 0: "release"}.get(failed_count, "hold"),
            }

    def csv_conform_schema(self):
        for file in self.files:
            for record_no, record in enumerate(file["records"], 1):
                values = DEFAULTS | _cast_prices(record)
                fields = {name.lower(): values.get(name) for name in STANDARD_COLUMNS}
                yield {"object_key": file["key"], "record_no": record_no, **fields}

    def csv_header_drift(self):
        for (brand, header), files in group_rows(self.files, "brand", "header").items():
            known_columns = [name for name in header if name in STANDARD_COLUMNS]
            yield {
                "brand": brand,
                "header": ",".join(header),
                "files": len(files),
                "first_day": min(file["day"] for file in files),
                "last_day": max(file["day"] for file in files),
                "missing_columns": ",".join(
                    sorted(set(STANDARD_COLUMNS) - set(header))
                ),
                "unknown_columns": ",".join(
                    sorted(set(header) - set(STANDARD_COLUMNS))
                ),
                "reordered": known_columns
                != sorted(known_columns, key=STANDARD_COLUMNS.index),
            }

    def clean_lake_drops(self):
        files = sorted(
            (file for file in self.files if file["profile"]),
            key=lambda file: file["key"],
        )
        for (day, brand, profile), brand_files in group_rows(
            files, "day", "brand", "profile"
        ).items():
            listings = [
                _to_listing(profile, file, record)
                for file in brand_files
                for record in file["records"]
            ]
            listings_by_id = group_rows(listings, "id")
            for record in clean_records(profile, listings):
                extra = first(
                    listing["extra"] for listing in listings_by_id[record["id"],]
                )
                overrides = (
                    {"category": None, "sizes": None, "extra": extra}
                    if profile == "grid"
                    else {"extra": None}
                )
                yield {**record, **overrides, "brand": brand, "snapshot_date": day}

    def fact_from_clean_zone(self):
        files = [file for file in self.files if not file["profile"]]
        external_brands = {file["brand"] for file in files}
        files_by_day_brand = group_rows(self.files, "day", "brand")
        required_columns = set(STANDARD_COLUMNS) - {"subTitle", "brand", "extra"}
        for (day, brand), records in group_rows(
            self.clean_lake_drops(), "snapshot_date", "brand"
        ).items():
            has_required_columns = all(
                required_columns <= set(file["header"])
                for file in files_by_day_brand[day, brand]
                if file["records"]
            )
            if has_required_columns and all(
                parse_strict_json(record["extra"] or "{}") is not INVALID_JSON
                for record in records
            ):
                csv_records = [
                    {
                        name: (
                            None if record[name.lower()] == "" else record[name.lower()]
                        )
                        for name in STANDARD_COLUMNS
                    }
                    | {name: str(record[name]) for name in PRICE_COLUMNS}
                    | {
                        "gender": "[]",
                        "extra": record["extra"] if record["sizes"] is None else "{}",
                    }
                    for record in records
                ]
                files.append(
                    {
                        "day": day,
                        "brand": brand,
                        "header": STANDARD_COLUMNS,
                        "records": csv_records,
                    }
                )
        rows = self._published(files)
        return [
            {
                **row,
                "origin": "outside" if row["brand"] in external_brands else "cleaned",
            }
            for row in rows
        ]

    def fact_gate_report(self):
        return [row for day in self.days for row in self._build(day, self.files)[0]]

    def daily_fact_build(self):
        return self._published(self.files)

    stream_fact_ingest = daily_fact_build

    def fact_history_refresh(self):
        rebuilt_rows = [{**row, "origin": "rebuilt"} for row in self.daily_fact_build()]
        rebuilt_dwids = {row["dwid"] for row in rebuilt_rows}
        return rebuilt_rows + [
            {**row, "origin": "kept"}
            for row in self.history
            if row["dwid"] not in rebuilt_dwids
        ]

    def _checks(self, *profiles):
        return [
            row
            for file in self.files
            if file["profile"] in profiles
            for row in _build_quality_report(
                _count_violations(file["profile"], file["header"], file["records"]),
                object_key=file["key"],
                row_count=len(file["records"]),
            )
        ]

    def _published(self, files):
        for day in self.days:
            report, records = self._build(day, files)
            for record in records if report[0]["overall"] else []:
                fields = {
                    name.lower(): record.get(
                        name, None if name in PRICE_COLUMNS else ""
                    )
                    for name in STANDARD_COLUMNS
                }
                yield {
                    "dwid": f"{day:%Y%m%d}",
                    "year": day.year,
                    "month": day.month,
                    "day": day.day,
                    **fields,
                }

    def _build(self, day, files):
        files = [file for file in files if file["day"] == day]
        records_with_brand = [
            {**_cast_prices(record), "brand": file["brand"]}
            for file in files
            for record in file["records"]
        ]
        distinct_records = {
            frozenset(item for item in record.items() if item[1] is not None)
            for record in records_with_brand
        }
        records = [dict(record) for record in distinct_records]
        populated_columns = {name for record in records for name in record}
        all_null_columns = sorted(
            {name for file in files for name in file["header"]} - populated_columns
        )
        violations = {
            "no_records": int(not records),
            "duplicate_keys": len(records)
            - len({(record["brand"], record.get("id")) for record in records}),
            "missing_id": sum("id" not in record for record in records),
            "missing_price_sale": sum("price_sale" not in record for record in records),
            "missing_brand": sum(record["brand"] == "" for record in records),
            "all_null_columns": len(all_null_columns),
        }
        report = _build_quality_report(
            violations, dwid=f"{day:%Y%m%d}", row_count=len(records), detail=""
        )
        report[-1]["detail"] = ",".join(all_null_columns)
        return report, records
