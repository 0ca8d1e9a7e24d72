"""The dump jobs over the smallest tables, against a plain JSON walk of the same lines."""

import json

import pandas as pd

from placerank.jobs import nested


def _objects(tiny):
    lines = pd.read_parquet(f"{tiny}/dump_lines.parquet")
    out = {}
    for line_no, line in zip(lines.line_no, lines.line):
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if isinstance(obj, dict):
            out[int(line_no)] = obj
    return out, [int(x) for x in lines.line_no]


def _walk(obj, chain, out):
    for key, value in obj.items():
        path = chain + [key]
        if isinstance(value, dict):
            _walk(value, path, out)
        else:
            out.add(".".join(path))


def _text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, (int, float)):
        return repr(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _at(obj, path):
    value = obj
    for key in path.split("."):
        if not isinstance(value, dict) or key not in value:
            return False, None
        value = value[key]
    return True, value


def test_discover_columns(spark, tiny):
    objects, _ = _objects(tiny)
    want = {}
    for obj in objects.values():
        paths = set()
        _walk(obj, [], paths)
        for p in paths:
            want[p] = want.get(p, 0) + 1
    got = {r["path"]: r["lines"] for r in nested.discover_columns(spark, tiny).collect()}
    assert got == want


def test_extract_paths(spark, tiny):
    objects, line_nos = _objects(tiny)
    rows = {r["line_no"]: r for r in nested.extract_paths(spark, tiny).collect()}
    assert sorted(rows) == sorted(line_nos)
    for line_no in line_nos:
        for path, column in nested.DUMP_LOOKUPS.items():
            found, value = _at(objects[line_no], path) if line_no in objects else (False, None)
            assert rows[line_no][column] == (_text(value) if found else None)


def test_json_to_csv_cells(spark, tiny):
    objects, _ = _objects(tiny)
    cells = nested.json_to_csv(spark, tiny).collect()
    paths = sorted({r["path"] for r in cells})
    assert len(cells) == len(objects) * len(paths)
    for r in cells:
        found, value = _at(objects[r["line_no"]], r["path"])
        assert r["cell"] == ("" if not found or value is None else _text(value))


def test_flat_csv_has_sorted_header_and_one_record_per_object_line(spark, tiny):
    import uuid

    from placerank.session import shared_dir
    from placerank.sources.tables import read_table

    objects, line_nos = _objects(tiny)
    out = f"{shared_dir(spark)}/flat-{uuid.uuid4().hex[:8]}"
    paths, _ = nested.flatten_to_csv(spark, read_table(spark, tiny, "dump_lines"), out)
    assert paths == sorted(paths)
    back = spark.read.options(header="true", multiLine="true", escape='"').csv(f"{out}/csv")
    assert back.columns == paths
    assert back.count() == len(objects)
    rejected = spark.read.parquet(f"{out}/rejected").first()["rejected_lines"]
    assert rejected == len(line_nos) - len(objects)
