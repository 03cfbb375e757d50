"""Delimited text exports, read in parallel although a quoted field may hold separators and line breaks.

A large file is read in parts, and a part may start in the middle of a quoted
field.  So a first pass counts the quotes of every part.  Their running sum
tells which parts start within a field.  The second pass then joins lines to
records, part by part.  Only a record that crosses into another part, at most
one for each part, is put together afterwards.

The parsed records are written once as Parquet, so the jobs that follow read
typed columns and never the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from braise.runtime import shared_folder

#: Stands for a null field while a record is parsed.  Text exports hold no such character.
NULL = chr(0)
BYTE_ORDER_MARK = chr(0xFEFF)
SPLITS = "spark.sql.files.minPartitionNum"


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Every line with the file and the part of it that it comes from, in file order within a part."""
    place = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    return spark.read.option("lineSep", "\n").text(list(paths)).select("value", *place)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.Array]]:
    """The lines of a task in slices that each lie within one part, named by its file and start."""
    for batch in batches:
        files, starts = (batch.column(c).to_numpy() for c in ("file", "start"))
        cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
            if high > low:
                yield (int(files[low]), int(starts[low])), batch.column("value").slice(low, high - low)


def _quote_counts(lines: DataFrame, banner: int) -> DataFrame:
    """Whether each part holds an odd number of quotes below its file's banner, and the header of each first part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd, headers, seen = {}, {}, {}
        for part, values in _parts(batches):
            below = values
            if part[1] == 0 and seen.get(part, 0) <= banner:
                skipped = max(0, banner - seen.get(part, 0))
                below = values.slice(skipped)
                if len(below):
                    headers[part] = below[0].as_py()
                seen[part] = seen.get(part, 0) + len(values)
            odd[part] = (odd.get(part, 0) + (pc.sum(pc.count_substring(below, '"')).as_py() or 0)) % 2
        files, starts = zip(*odd) if odd else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(files, pa.int64()), pa.array(starts, pa.int64()), pa.array([bool(o) for o in odd.values()], pa.bool_()),
             pa.array([headers.get(part) for part in odd], pa.string())], names=["file", "start", "odd", "header"])

    return lines.mapInArrow(count, "file long, start long, odd boolean, header string")


def _records(lines: DataFrame, inside: dict[tuple[int, int], bool], banner: int) -> DataFrame:
    """Whole records, and the pieces of those that cross into another part.

    ``piece`` is null for a whole record, 0 for what a part's start still owes
    to an earlier record, and 1 for a record that is open at a part's end.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, quoted, left, pending, piece = None, False, 0, [], None

        def out(values: list[str] | pa.Array, kind: int | None) -> pa.RecordBatch:
            n = len(values)
            return pa.RecordBatch.from_arrays(
                [pa.array(values, pa.string()) if isinstance(values, list) else values.cast(pa.string()), pa.array([current[0]] * n, pa.int64()),
                 pa.array([current[1]] * n, pa.int64()), pa.array([kind] * n, pa.int32())], names=["value", "file", "start", "piece"])

        for part, values in _parts(batches):
            if part != current:
                if pending:
                    yield out(["\n".join(pending)], 1 if piece is None else piece)
                if part not in inside:
                    raise RuntimeError("the export's files changed while they were read")
                current, quoted, pending = part, inside[part], []
                left, piece = banner + 1 if part[1] == 0 else 0, 0 if quoted else None
            skipped = min(left, len(values))
            left, values = left - skipped, values.slice(skipped)
            odd = pc.count_substring(values, '"').to_numpy(zero_copy_only=False) % 2
            after = (np.cumsum(odd) + quoted) % 2
            before = after ^ odd
            whole = (before == 0) & (after == 0)
            yield out(values.filter(pa.array(whole)), None)
            joined = []
            for at in np.flatnonzero(~whole):
                pending.append(values[at].as_py())
                if not after[at]:
                    if piece == 0:
                        yield out(["\n".join(pending)], 0)
                    else:
                        joined.append("\n".join(pending))
                    pending, piece = [], None
            yield out(joined, None)
            quoted = bool(after[-1]) if len(after) else quoted
        if pending:
            yield out(["\n".join(pending)], 1 if piece is None else piece)

    return lines.mapInArrow(join, "value string, file long, start long, piece int")


def read_export(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None = None, banner: int = 0,
                names: Sequence[str] | None = None, sep: str = ";", null_tokens: Sequence[str] = ()) -> DataFrame:
    """The records of a text export as a table, read once and kept as Parquet in the shared folder.

    Every file starts with ``banner`` lines of its own and a header.  Lines
    that look like them further down are records.  ``names`` are the headers
    of the columns in ``schema``, if they differ from its names; other columns
    are left out.  Without a schema, every column is text.

    An empty field is null and a quoted empty field is empty text; fields that
    equal one of ``null_tokens`` are null too.  Separators, line breaks and
    doubled quotes within quotes, and white space around a field, are part of
    the text.  A byte-order mark and blank lines are skipped.  A value that is
    not of its column's type, or a record with too many or too few fields,
    fails the read, as do missing files and files with different headers.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    try:
        lines = _lines(spark, paths)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"there is no export at {', '.join(paths)}") from error
        raise
    # Both passes have to see the same parts, whatever number of executors is there at the time.
    splits = spark.conf.get(SPLITS, None)
    spark.conf.set(SPLITS, splits or str(spark.sparkContext.defaultParallelism))
    try:
        # One row for each part of a file: no more than the driver holds anyway to plan the scan.
        parts = _quote_counts(lines, banner).collect()
        headers = {(p["header"] or "").lstrip(BYTE_ORDER_MARK).rstrip("\r") for p in parts if p["start"] == 0}
        if len(headers) != 1 or headers == {""}:
            raise ValueError(f"the files at {', '.join(paths)} need one common header, not {sorted(headers)}")
        options = {"sep": sep, "escape": '"', "nullValue": NULL, "mode": "FAILFAST", "multiLine": "true", "maxCharsPerColumn": "-1"}
        header, inside, quoted, file = headers.pop(), {}, False, None
        for p in sorted(parts, key=lambda p: (p["file"], p["start"])):
            quoted = quoted and p["file"] == file
            inside[p["file"], p["start"]], file = quoted, p["file"]
            quoted ^= p["odd"]
        width = len(header.split(sep))
        fields = spark.range(1).select(F.from_csv(F.lit(header), ", ".join(f"c{i} string" for i in range(width)), options)).first()[0]
        schema = schema or T.StructType([T.StructField(name, T.StringType()) for name in fields])
        missing = set(names or schema.names) - set(fields)
        if missing:
            raise ValueError(f"the export at {', '.join(paths)} has no column {', '.join(sorted(missing))}")
        place = {name: f"c{i}" for i, name in enumerate(fields)}
        text = ", ".join(f"c{i} string" for i in range(width))

        def parsed(value: Column) -> list[Column]:
            record = F.from_csv(F.rtrim(value, F.lit("\r")), text, options)
            columns = []
            for field, name in zip(schema.fields, names or schema.names):
                column = record.getField(place[name])
                if null_tokens:
                    column = F.when(~column.isin(*null_tokens), column)
                columns.append(column.cast(field.dataType).alias(field.name))
            return columns

        whole = F.when(F.col("piece").isNull(), F.col("value"))
        rows = _records(lines, inside, banner).where("piece is not null or rtrim('\r', value) != ''")
        folder = shared_folder(spark, "export")
        rows.select(*parsed(whole), F.when(F.col("piece").isNotNull(), F.struct("file", "start", "piece", "value")).alias("_piece")
                    ).write.parquet(folder)
    finally:
        spark.conf.set(SPLITS, splits) if splits else spark.conf.unset(SPLITS)
    stored = spark.read.parquet(folder)
    order = Window.partitionBy("file").orderBy("start", "piece")
    crossing = (stored.where(F.col("_piece").isNotNull()).select("_piece.*")
                .withColumn("record", F.sum("piece").over(order)).groupBy("file", "record")
                .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "piece", "value"))), lambda p: p["value"]), "\n")
                     .alias("value")))
    return stored.where(F.col("_piece").isNull()).drop("_piece").unionByName(crossing.select(*parsed(F.col("value"))))


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Text columns as whole numbers or decimals where every value is one; a column without values stays text."""
    kinds = ("bigint", "double")
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    fits = df.agg(*(F.every(F.col(f"`{c}`").try_cast(kind).isNotNull() | F.col(f"`{c}`").isNull()) & (F.count(f"`{c}`") > 0)
                    for c in texts for kind in kinds)).first() if texts else []
    found = {c: next((kind for kind, fit in zip(kinds, fits[2 * i:2 * i + 2]) if fit), "string") for i, c in enumerate(texts)}
    return df.select(*(F.col(f"`{c}`").cast(found[c]).alias(c) if c in found else F.col(f"`{c}`") for c in df.columns))
