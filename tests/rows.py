"""Helpers for building small input tables. All shops, books and URLs in the tests are fictional."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelflake.schemas import INPUT_SCHEMAS, RAW_FIELDS

START = datetime(2025, 1, 6, tzinfo=UTC)
BASE_URL = "https://shop.example/catalogue"


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def to_iso_utc(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).replace(tzinfo=None).isoformat() + "Z"


def make_book(**values) -> dict:
    defaults = {
        "run_id": 1,
        "shop_id": 1,
        "title": "Salt and Stone",
        "price_raw": "£18.25",
        "rating": 4,
        "availability": "In stock",
        "detail_url": f"{BASE_URL}/salt.html",
        "page": 1,
        "scraped_at": to_iso_utc(START),
        "year": "2025",
        "month": "01",
        "day": "06",
    }
    return defaults | values


def make_json_line(**values) -> str:
    """Return a raw record serialised as a single JSON line."""
    return json.dumps(
        {name: make_book()[name] for name in RAW_FIELDS} | values, ensure_ascii=False
    )


def make_upload(file_id: int, *lines: str, **values) -> dict:
    defaults = {"run_id": 1, "uploaded_at": START, "body": "\n".join(lines)}
    return {"file_id": file_id, **defaults} | values


def run(run_id: int, **values) -> dict:
    defaults = {"shop_id": 1, "base_url": BASE_URL, "max_pages": None, "delay_s": None}
    timestamps = {"started_at": START, "ended_at": at(minutes=1)}
    return {"run_id": run_id, **defaults, "dry_run": False, **timestamps} | values


def card(
    title: str = "Salt and Stone", price: str = "£18.25", stars: str = "Four"
) -> str:
    return (
        f'<article class="product_pod"><p class="star-rating {stars}"></p>'
        f'<h3><a href="../salt.html" title="{title}">...</a></h3>'
        f'<p class="price_color">{price}</p><p class="availability"> In stock </p></article>'
    )


def make_response(run_id: int, page: int, status: int | None = 200, **values) -> dict:
    defaults = {"status": status, "html": card(), "fetched_at": at(seconds=page)}
    return {"run_id": run_id, "page": page, **defaults} | values


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_raw_lines(raw_zone: Path | str, date: str, *lines: str) -> Path:
    """Write the lines to a new file in the given date partition of the raw zone."""
    year, month, day = date.split("-")
    path = Path(
        raw_zone, f"year={year}", f"month={month}", f"day={day}", f"{uuid4().hex}.json"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())
    return path


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def data_files(folder: Path | str) -> list[Path]:
    """List the data files Spark reads under `folder`, skipping hidden and metadata paths."""
    return sorted(
        path
        for path in Path(folder).rglob("*")
        if path.is_file()
        and not any(p[0] in "._" for p in path.relative_to(folder).parts)
    )
