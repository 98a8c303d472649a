"""Helpers for building small source tables in tests."""

import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.sources.schemas import SCHEMAS
from blotter.sources.tables import table_path


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame through Arrow, so that no Python workers are needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_sources(source_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write each source table round-robin across `files` files. Omitted tables are empty; omitted columns are null."""
    for name in SCHEMAS:
        for part in range(files):
            add_file(source_dir, name, tables.get(name, [])[part::files])
    return str(source_dir)


def add_file(source_dir: Path | str, name: str, rows: list[dict]) -> None:
    folder = Path(table_path(source_dir, name))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])),
        folder / f"{uuid.uuid4().hex}.parquet",
    )


def homicide(
    key: int,
    utc_time: str | None = "2016-06-01 12:00",
    point: tuple = (0.5, 0.5),
    **fields,
) -> dict:
    date = utc_time and datetime.fromisoformat(utc_time)
    coords = dict(zip(("longitude", "latitude"), point))
    return (
        {
            "unique_key": key,
            "date": date,
            "year": date and date.year,
            "primary_type": "HOMICIDE",
        }
        | coords
        | fields
    )


def square(west: float, south: float, side: float = 1) -> list[tuple]:
    return [
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
        (west, south),
    ]


def polygon(*rings: list[tuple]) -> str:
    return (
        "POLYGON("
        + ", ".join(
            "(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings
        )
        + ")"
    )


def multipolygon(*polygons: str) -> str:
    return (
        "MULTIPOLYGON("
        + ", ".join(wkt.removeprefix("POLYGON") for wkt in polygons)
        + ")"
    )


def block_groups(shapes: dict[str, str | None]) -> list[dict]:
    return [
        {"geo_id": geo_id, "blockgroup_geom": wkt} for geo_id, wkt in shapes.items()
    ]
