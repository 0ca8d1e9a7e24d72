"""Jobs over the raw JSON business dump: leaf paths, path lookups, the flat CSV, text cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.operators.nested import (discover_columns as discover_op, extract_paths as extract_op,
                                        flat_cells, flatten, leaf_paths, object_value, stringify)
from placerank.session import new_run_dir
from placerank.sources.csv import write_csv
from placerank.sources.tables import read_table

# Paths looked up in every dump line, and the column each one fills.
DUMP_LOOKUPS = {
    "business_id": "business_id",
    "stars": "stars",
    "attributes.Price Range": "price_range",
    "attributes.Good For.dinner": "good_for_dinner",
    "hours.Monday.open": "monday_open",
}

# Business columns rendered as text cells, in output order ("color" does not exist).
CELL_COLUMNS = ["name", "city", "stars", "review_count", "categories", "is_open",
                "attributes.wifi", "attributes.good_for.dinner", "color"]


def discover_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every dotted leaf path of the dump with the number of lines that hold it."""
    return discover_op(read_table(spark, folder, "dump_lines"))


def extract_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The looked-up paths of every dump line as text (null where missing)."""
    lines = read_table(spark, folder, "dump_lines")
    return extract_op(lines, list(DUMP_LOOKUPS), list(DUMP_LOOKUPS.values()))


def flatten_to_csv(spark: SparkSession, lines: DataFrame, out: str) -> tuple[list[str], DataFrame]:
    """Write object lines as a flat CSV with a header of all leaf paths; return (paths, cells).

    Also writes the cells to ``out/cells`` and the number of rejected lines (not one JSON object) to
    ``out/rejected``.  Without any path there are no columns, and ``out/csv`` holds no records.
    """
    paths = leaf_paths(lines)
    flat_cells(lines, list(paths.values())).write.parquet(f"{out}/cells")
    cells = spark.read.parquet(f"{out}/cells")
    if paths:
        write_csv(cells.select(*[F.col("cells")[i].alias(p) for i, p in enumerate(paths)]), f"{out}/csv")
    else:
        spark.createDataFrame([], "value string").write.text(f"{out}/csv")
    rejected = lines.where(object_value(F.col("line")).isNull())
    rejected.agg(F.count("*").alias("rejected_lines")).write.parquet(f"{out}/rejected")
    return list(paths), cells


def json_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the dump into one CSV; return one row per accepted line and path with its cell."""
    lines = read_table(spark, folder, "dump_lines")
    paths, cells = flatten_to_csv(spark, lines, new_run_dir(spark, "json-to-csv"))
    names = F.array(*[F.lit(p) for p in paths]).cast("array<string>")
    return cells.select("line_no", F.posexplode("cells").alias("i", "cell")) \
        .select("line_no", F.element_at(names, F.col("i") + 1).alias("path"), "cell")


def flatten_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses with a typed column for every leaf of their nested columns."""
    return flatten(read_table(spark, folder, "businesses"), "_")


def stringify_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Business columns rendered as text cells; null or missing gives ''."""
    return stringify(read_table(spark, folder, "businesses"), CELL_COLUMNS)


STRINGIFY_CELLS_SQL = """
SELECT business_id, coalesce(name, '') AS name, coalesce(city, '') AS city,
       coalesce(CAST(stars AS VARCHAR), '') AS stars, coalesce(CAST(review_count AS VARCHAR), '') AS review_count,
       coalesce(CAST(to_json(categories) AS VARCHAR), '') AS categories,
       coalesce(CAST(is_open AS VARCHAR), '') AS is_open,
       coalesce(attributes.wifi, '') AS attributes_wifi,
       coalesce(CAST(attributes.good_for.dinner AS VARCHAR), '') AS attributes_good_for_dinner,
       '' AS color
FROM businesses
"""
