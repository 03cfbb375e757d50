"""Text exports against the rows that they were written from, also when files are read in many small parts."""

import random
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import types as T

from braise.sources.exports import read_export, with_inferred_types

SCHEMA = T.StructType([T.StructField("code", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("x", T.DoubleType()),
                       T.StructField("note", T.StringType())])


def _line(row):
    quoted = ('"' + v.replace('"', '""') + '"' if isinstance(v, str) and (not v or set(v) & set(';"\n\r')) else v for v in row)
    return ";".join("" if v is None else str(v) for v in quoted)


def _write(folder, files, top, end="\n"):
    for i, rows in enumerate(files):
        (folder / f"part-{i}.csv").write_text(end.join([*top, *map(_line, rows)]) + end, newline="")


def _folder():
    return Path(tempfile.mkdtemp(prefix="braise-exports-", dir="/tmp"))


@pytest.fixture
def small_parts(spark):
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "10"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_records_that_cross_parts_are_whole(spark, small_parts):
    """Made-up notes with separators, quotes and line breaks, some of them longer than several parts."""
    rng = random.Random(3)
    notes = [None, "", " ", "\t a ", 'say "so"', ";;", "a\nb", "\n", '"', '\n";"\n', "Numéro", "x" * 3000, "l\n" * 1500, "é\r\nü", "NA"]
    rows = [(rng.choice(["01", " 2A", "", None, "007"]), rng.choice([None, i]), rng.choice([None, i / 7, float("inf")]), rng.choice(notes))
            for i in range(900)]
    folder = _folder()
    _write(folder, [rows[:500], rows[500:501], [], rows[501:]], ['banner with one "', "", "code;n;x;note"])
    found = read_export(spark, str(folder), SCHEMA, banner=2)
    assert found.dtypes == [("code", "string"), ("n", "int"), ("x", "double"), ("note", "string")]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, rows))


def test_only_lines_at_the_top_of_a_file_are_skipped(spark):
    folder = _folder()
    for name, rows in (("a", ["1;x", "export;", "code;name"]), ("b", ["2;y", "", "other;"])):
        top = [chr(0xFEFF) + "export;" if name == "a" else "other;", "", "code;name"]
        (folder / f"{name}.csv").write_text("\r\n".join(top + rows) + "\r\n", newline="")
    found = read_export(spark, str(folder), banner=2)
    assert found.columns == ["code", "name"]
    assert sorted((r["code"], r["name"]) for r in found.collect()) == [
        ("1", "x"), ("2", "y"), ("code", "name"), ("export", None), ("other", None)]


def test_columns_are_found_by_their_header(spark):
    folder = _folder()
    _write(folder, [[(1, "a", "NA"), (2, "", "3.5")]], [chr(0xFEFF) + "Numéro;Nom;Valeur"])
    schema = T.StructType([T.StructField("value", T.DoubleType()), T.StructField("id", T.LongType())])
    found = read_export(spark, str(folder), schema, names=["Valeur", "Numéro"], null_tokens=["NA"])
    assert sorted(map(tuple, found.collect()), key=str) == [(3.5, 2), (None, 1)]
    inferred = with_inferred_types(read_export(spark, str(folder), null_tokens=["NA"]))
    assert inferred.dtypes == [("Numéro", "bigint"), ("Nom", "string"), ("Valeur", "double")]


@pytest.mark.parametrize("files, error", [
    ({}, FileNotFoundError), ({"a": "code;n;x;note\n", "b": "code;n\n"}, ValueError), ({"a": "code;note\n1;2\n"}, ValueError),
    ({"a": "code;n;x;note\n1;two;3;4\n"}, Exception), ({"a": "code;n;x;note\n1;2\n"}, Exception)])
def test_broken_exports_fail(spark, files, error):
    folder = _folder()
    for name, text in files.items():
        (folder / name).write_text(text)
    with pytest.raises(error):
        read_export(spark, str(folder if files else folder / "missing"), SCHEMA).collect()
