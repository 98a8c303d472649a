"""Readers for the source tables at `<source_dir>/<name>.parquet`, each a single file or a folder of files."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

from blotter.functions.localtime import to_utc_ntz
from blotter.sinks.table import TableFolder
from blotter.sources.schemas import SCHEMAS

# Points to the output folder of `prepare_shapes`. When set, jobs load the geometries from there instead of reparsing them.
SHAPES_DIR_SETTING = "spark.blotter.shapesDir"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source table or has an incompatible type."""


class Sources(NamedTuple):
    """The three tables that the dashboard is built from."""

    incidents: DataFrame
    block_groups: DataFrame
    area_profiles: DataFrame

    @classmethod
    def of(
        cls, incidents: DataFrame, block_groups: DataFrame, area_profiles: DataFrame
    ) -> "Sources":
        """Conform DataFrames from any reader, such as a catalog or JDBC, to their declared schemas."""
        return cls(*map(conform, (incidents, block_groups, area_profiles), cls._fields))


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(
        *(
            reader(spark, source_dir)
            for reader in (read_incidents, read_block_groups, read_area_profiles)
        )
    )


def table_path(source_dir: str, name: str) -> str:
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, raising SchemaMismatch if the stored schema is incompatible.

    Without the check, Spark would fill a renamed column with nulls and every count would be zero.
    """
    path = table_path(source_dir, name)
    expected_schema = SCHEMAS[name]
    df = spark.read.parquet(path)
    check_schema(name, df.schema, expected_schema)
    # Reuse the DataFrame when the schemas match to avoid a second file listing.
    return (
        df
        if df.schema == expected_schema
        else spark.read.schema(expected_schema).parquet(path)
    )


def read_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "incidents")


def read_block_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the block groups. Prepared shapes also include `polygons`, which is null for unparseable geometries."""
    if not (shapes_dir := spark.conf.get(SHAPES_DIR_SETTING, None)):
        return read_table(spark, source_dir, "block_groups")
    valid_df, invalid_df = (
        TableFolder(spark, shapes_dir).table(name).read()
        for name in ("shapes", "unreadable_shapes")
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).select(
        "geo_id", "blockgroup_geom", "polygons"
    )


def read_area_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "area_profiles")


def read_incident_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "incident_changes")


def read_incident_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "incident_lines")


def conform(rows: DataFrame, name: str) -> DataFrame:
    """Validate and select a table's declared columns, normalizing name case and converting timestamps to UTC NTZ."""
    check_schema(name, rows.schema, SCHEMAS[name])
    fields_by_name = {field.name.lower(): field for field in rows.schema}

    def conform_column(column: str) -> Column:
        value = rows[fields_by_name[column].name]
        return (
            to_utc_ntz(value)
            if fields_by_name[column].dataType == TimestampType()
            else value
        ).alias(column)

    return rows.select(*map(conform_column, SCHEMAS[name].fieldNames()))


def check_schema(
    name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise SchemaMismatch listing any expected columns that are missing or mistyped. Extra columns are allowed."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_type, field.dataType):
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatch(f"{name}: {'; '.join(errors)}")


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    # Parquet stores TimestampType in UTC, which matches the UTC values in the declared TimestampNTZType columns.
    return actual == expected or (
        actual == TimestampType() and expected == TimestampNTZType()
    )
