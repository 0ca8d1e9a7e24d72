"""Nested JSON records: leaf paths, path lookups and flat text cells.

To find all paths, each line that is exactly one JSON object is walked level by level until no
objects are left.  To look known paths up, the same walk happens inside the row, as deep as the
longest path, on two parallel views of each object: a VARIANT, which says exactly which members are
objects, and Jackson's text rendering, which keeps strings unescaped and arrays and objects as
compact JSON.  Numbers are turned into marked strings before parsing, so they stay as written.
Keys are kept verbatim: case, spaces and dots included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placerank.functions.json import is_one_object, mark_numbers, unmark_numbers
from placerank.session import shared_dir

PATH_SEPARATOR = "."
# Stands before each key of a chain, so that chains don't clash with dots inside keys.
CHAIN_SEPARATOR = "\u0001"


def _is_object(var: Column) -> Column:
    return F.coalesce(F.schema_of_variant(var).startswith("OBJECT"), F.lit(False))


def object_value(line: Column) -> Column:
    """The VARIANT of text that is exactly one JSON object, numbers as marked strings; else null."""
    var = F.try_parse_json(mark_numbers(line))
    return F.when(is_one_object(line) & _is_object(var), var)


def json_nodes(lines: DataFrame, line: str = "line", key: str = "line_no") -> DataFrame:
    """Every member at every depth of every object line.

    Columns: ``key``, chain (array of keys), path (keys joined by '.') and is_object.
    """
    shared_dir(lines.sparkSession)
    frontier = lines.select(key, F.array().cast("array<string>").alias("chain"), object_value(F.col(line)).alias("_var"))
    levels = []
    while True:
        children = (frontier.select(key, "chain", F.explode(F.col("_var").try_cast("map<string,variant>")).alias("k", "_var"))
                    .select(key, F.concat("chain", F.array("k")).alias("chain"), "_var")
                    .withColumn("is_object", _is_object(F.col("_var")))
                    .checkpoint())  # keeps the plan of the deepest level as small as the first one's
        levels.append(children)
        frontier = children.where("is_object").select(key, "chain", "_var")
        if frontier.limit(1).count() == 0:
            break
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    return nodes.select(key, "chain", F.array_join("chain", PATH_SEPARATOR).alias("path"), "is_object")


def discover_columns(lines: DataFrame, line: str = "line", key: str = "line_no") -> DataFrame:
    """Distinct leaf paths over all object lines, with the number of lines holding each.

    Strings, numbers, booleans, nulls and arrays are leaves; an empty object adds no path.
    """
    leaves = json_nodes(lines, line, key).where(~F.col("is_object"))
    return leaves.groupBy("path").agg(F.count_distinct(key).cast("bigint").alias("lines"))


def leaf_paths(lines: DataFrame, line: str = "line", key: str = "line_no") -> dict[str, list[str]]:
    """The flat column list: distinct leaf paths in code-point order, each with its chain of keys.

    Raises ``ValueError`` when two different key chains give the same path
    (for example a key ``"a.b"`` next to ``"a": {"b": ...}``).  The list is a
    schema, bounded by the variety of keys, not by the number of lines; where
    keys are themselves data, such as ids, it does not fit a flat table.
    """
    leaves = json_nodes(lines, line, key).where(~F.col("is_object"))
    chains = leaves.select("path", "chain").distinct()
    clashes = chains.groupBy("path").agg(F.count("*").alias("n")).where("n > 1").limit(5).collect()
    if clashes:
        raise ValueError(f"different key chains give the same path: {[r['path'] for r in clashes]}")
    return {r["path"]: r["chain"] for r in sorted(chains.collect())}


def _members(objects: Column) -> Column:
    """All members of all objects in an array of (chain, text, var) nodes, as such nodes."""
    def members(node: Column) -> Column:
        both = F.map_zip_with(F.from_json(node["text"], "map<string,string>"), node["var"].try_cast("map<string,variant>"),
                              lambda k, t, v: F.struct(t.alias("t"), v.alias("v")))
        return F.transform(F.map_entries(both), lambda e: F.struct(
            F.concat(node["chain"], F.lit(CHAIN_SEPARATOR), e["key"]).alias("chain"),
            e["value"]["t"].alias("text"), e["value"]["v"].alias("var")))
    return F.flatten(F.transform(F.filter(objects, lambda n: _is_object(n["var"])), members))


def _look_up(lines: DataFrame, paths: Sequence[str | list[str]], line: str, key: str) -> tuple[DataFrame, list[Column]]:
    """Lines with ``_top`` (null if not one JSON object), and a text column over them for every path."""
    chains = [p.split(PATH_SEPARATOR) if isinstance(p, str) else p for p in paths]
    depth = max(map(len, chains), default=0)
    found = lines.select(key, mark_numbers(F.col(line)).alias("_text"), object_value(F.col(line)).alias("_top"))
    found = found.withColumn("_level0", F.array(F.struct(
        F.lit("").alias("chain"), F.col("_text").alias("text"), F.col("_top").alias("var"))))
    for i in range(depth):
        found = found.withColumn(f"_level{i + 1}", _members(F.col(f"_level{i}")))
    nodes = F.flatten(F.array(*[F.transform(f"_level{i}", lambda n: F.struct(n["chain"], n["text"])) for i in range(depth + 1)]))
    found = found.select(key, "_top", F.map_from_entries(nodes).alias("_nodes"))
    return found, [unmark_numbers(F.col("_nodes")["".join(CHAIN_SEPARATOR + k for k in chain)]) for chain in chains]


def extract_paths(lines: DataFrame, paths: list[str], names: list[str] | None = None,
                  line: str = "line", key: str = "line_no") -> DataFrame:
    """Project dotted paths from every line as text; null where a path is missing.

    A path splits on '.', and each key must match exactly.  Lines that are
    not one JSON object give all nulls; so does a path that is absent,
    crosses a null or a non-object, or ends in null.
    """
    found, texts = _look_up(lines, paths, line, key)
    return found.select(key, *[text.alias(name) for text, name in zip(texts, names or paths)])


def flat_cells(lines: DataFrame, paths: Sequence[str | list[str]], line: str = "line", key: str = "line_no") -> DataFrame:
    """One row per object line: ``key`` and ``cells``, an array of texts aligned with ``paths``.

    A path is dotted text or, for keys that hold dots, a list of keys.  A cell
    is the member's text at that path ('' when the path is absent, null, or
    crosses a non-object).  An object at the path is rendered as compact JSON.
    """
    found, texts = _look_up(lines, paths, line, key)
    cells = F.array(*[F.coalesce(text, F.lit("")) for text in texts]).cast("array<string>")
    return found.where("_top is not null").select(key, cells.alias("cells"))


def flatten(df: DataFrame, sep: str = PATH_SEPARATOR) -> DataFrame:
    """Turn struct columns at any depth into top-level ``a.b.c`` columns in one projection.

    Arrays and maps are leaves, so the row count never changes.  Field
    names are kept verbatim; two different field chains giving the same
    flat name raise ``ValueError``.
    """
    cols: list[Column] = []
    seen: dict[str, tuple[str, ...]] = {}

    def walk(dtype: T.DataType, chain: tuple[str, ...], col: Column) -> None:
        if isinstance(dtype, T.StructType) and dtype.fields:
            for f in dtype.fields:
                walk(f.dataType, chain + (f.name,), col.getField(f.name))
            return
        if isinstance(dtype, T.StructType):
            return
        name = sep.join(chain)
        if name in seen and seen[name] != chain:
            raise ValueError(f"fields {seen[name]} and {chain} both flatten to {name!r}")
        seen[name] = chain
        cols.append(col.alias(name))

    for f in df.schema.fields:
        walk(f.dataType, (f.name,), F.col(f"`{f.name}`"))
    return df.select(*cols)


def stringify(df: DataFrame, columns: list[str], key: str = "business_id") -> DataFrame:
    """Render columns as text cells aligned to ``columns``; null or missing gives ''.

    Dotted names reach into structs.  Strings stay unchanged, booleans are
    'true'/'false', integers decimal, doubles the shortest text that reads
    back to the same value, arrays and structs compact JSON.  Output
    columns are named as listed with '.' replaced by '_'.
    """
    cells = []
    for name in columns:
        dtype = _field_type(df.schema, name.split("."))
        out = name.replace(".", "_")
        if dtype is None:
            cells.append(F.lit("").alias(out))
            continue
        col = F.col(name)
        if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
            text = F.to_json(col)
        else:
            text = col.cast("string")
        cells.append(F.coalesce(text, F.lit("")).alias(out))
    return df.select(key, *cells)


def _field_type(schema: T.StructType, parts: list[str]) -> T.DataType | None:
    dtype: T.DataType = schema
    for part in parts:
        if not isinstance(dtype, T.StructType) or part not in dtype.fieldNames():
            return None
        dtype = dtype[part].dataType
    return dtype
