"""Declared schemas of the source tables. Timestamps are timezone-naive and hold UTC values."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Census measures for a block group, in the column order of the profile table.
MEASURES = (
    "total_pop",
    "male_pop",
    "female_pop",
    "median_age",
    "white_pop",
    "black_pop",
    "asian_pop",
    "hispanic_pop",
    "amerindian_pop",
    "commuters_by_public_transportation",
    "households",
    "income_per_capita",
    "housing_units",
    "median_rent",
    "million_dollar_housing_units",
    "mortgaged_housing_units",
    "income_less_10000",
    "income_10000_14999",
    "income_15000_19999",
    "income_20000_24999",
    "income_25000_29999",
    "income_30000_34999",
    "income_35000_39999",
    "income_40000_44999",
    "income_45000_49999",
    "income_50000_59999",
    "income_60000_74999",
    "income_75000_99999",
    "income_100000_124999",
    "income_125000_149999",
    "income_150000_199999",
    "income_200000_or_more",
    "civilian_labor_force",
    "employed_pop",
    "unemployed_pop",
    "associates_degree",
    "bachelors_degree",
    "high_school_diploma",
    "masters_degree",
    "less_one_year_college",
    "one_year_more_college",
)

INCIDENTS_SCHEMA = StructType(
    [
        StructField("unique_key", LongType()),
        StructField("case_number", StringType()),
        StructField("date", TimestampNTZType()),
        StructField("block", StringType()),
        StructField("iucr", StringType()),
        StructField("primary_type", StringType()),
        StructField("description", StringType()),
        StructField("location_description", StringType()),
        StructField("arrest", BooleanType()),
        StructField("domestic", BooleanType()),
        StructField("beat", IntegerType()),
        StructField("district", IntegerType()),
        StructField("ward", IntegerType()),
        StructField("community_area", IntegerType()),
        StructField("fbi_code", StringType()),
        StructField("x_coordinate", DoubleType()),
        StructField("y_coordinate", DoubleType()),
        StructField("year", IntegerType()),
        StructField("updated_on", TimestampNTZType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("location", StringType()),
    ]
)
INCIDENT_COLUMNS = tuple(INCIDENTS_SCHEMA.fieldNames())

BLOCK_GROUPS_SCHEMA = StructType(
    [StructField("geo_id", StringType()), StructField("blockgroup_geom", StringType())]
)

AREA_PROFILES_SCHEMA = StructType(
    [
        StructField("geo_id", StringType()),
        *(StructField(measure, DoubleType()) for measure in MEASURES),
    ]
)

INCIDENT_CHANGES_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("published_at", TimestampNTZType()),
        StructField("is_deleted", BooleanType()),
        *INCIDENTS_SCHEMA.fields,
    ]
)

INCIDENT_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line", StringType()),
    ]
)

SCHEMAS = {
    "incidents": INCIDENTS_SCHEMA,
    "block_groups": BLOCK_GROUPS_SCHEMA,
    "area_profiles": AREA_PROFILES_SCHEMA,
    "incident_changes": INCIDENT_CHANGES_SCHEMA,
    "incident_lines": INCIDENT_LINES_SCHEMA,
}
