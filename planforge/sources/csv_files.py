"""CSV files on a file system, each read by its own header and by many tasks.

Spark's CSV reader binds columns by position across files, so files whose
columns come in different orders would be mixed up silently.  It also gives a
file with line breaks in quoted cells to a single task.  Here a file is read
as lines, in byte ranges.  A line begins a record if an even number of quotes
comes before it in the file.  Counts per range, summed up over the ranges
before, tell which ranges begin within quotes; from there on each task can
put its own records together.  The first pass, which counts, also finds each
file's header, so that the second one can bind columns as it reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from planforge.session import shared_dir
from planforge.sources.csv_lines import header_names, split_csv_line

_PIECE = "FILE long, BLOCK long, PLACE long, TEXT string, BEGINS boolean, ENDS boolean"
_RANGE = "FILE long, BLOCK long, PATH string, QUOTES long, PLACE long, TEXT string"
_RANGE_TYPES = pa.schema(
    {"FILE": pa.int64(), "BLOCK": pa.int64(), "PATH": pa.string(), "QUOTES": pa.int64(), "PLACE": pa.int64(), "TEXT": pa.string()}
)


class _Assembler:
    """Puts the lines of one byte range together to records; those cut by its ends stay pieces."""

    def __init__(self, file: int, block: int, inside: bool) -> None:
        self.range, self._inside = (file, block), inside
        self._begins, self._place, self._rest = not inside, 0, []

    def add(self, lines: list[str], odd: np.ndarray) -> pa.RecordBatch:
        """Records that end before the last one of ``lines`` begins; ``odd`` marks lines with an odd number of quotes."""
        passed = np.cumsum(odd) + self._inside
        starts = np.flatnonzero((passed - odd) % 2 == 0).tolist()
        self._inside = bool(passed[-1] % 2)
        if not starts:
            self._rest += lines
            return self._pieces([])
        texts = ["\n".join(self._rest + lines[: starts[0]])] if self._rest or starts[0] else []
        texts += ["\n".join(lines[a:b]) for a, b in zip(starts, starts[1:])]
        self._rest = lines[starts[-1] :]
        return self._pieces(texts)

    def finish(self) -> pa.RecordBatch:
        return self._pieces(["\n".join(self._rest)], ends=not self._inside)

    def _pieces(self, texts: list[str], ends: bool = True) -> pa.RecordBatch:
        n = len(texts)
        begins = np.ones(n, bool)
        begins[:1] = self._begins
        self._begins |= n > 0
        places = np.arange(self._place, self._place + n)
        self._place += n
        file, block = (np.full(n, x) for x in self.range)
        columns = [pa.array(file, pa.int64()), pa.array(block, pa.int64()), pa.array(places, pa.int64()), pa.array(texts, pa.string())]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(begins), pa.array(np.full(n, ends))], names=["FILE", "BLOCK", "PLACE", "TEXT", "BEGINS", "ENDS"]
        )


def _by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], Iterator[pa.RecordBatch]]]:
    """The lines of each byte range (FILE, BLOCK), from lines in file order."""

    def parts() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            files, blocks = batch.column("FILE").to_numpy(), batch.column("BLOCK").to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(files).astype(bool) | np.diff(blocks).astype(bool)) + 1).tolist(), len(batch)]
            for a, b in zip(bounds, bounds[1:]):
                yield (int(files[a]), int(blocks[a])), batch.slice(a, b - a)

    for key, found in groupby(parts(), key=itemgetter(0)):
        yield key, map(itemgetter(1), found)


def _quotes(lines: pa.RecordBatch) -> np.ndarray:
    return pc.count_substring(lines.column("LINE"), '"').to_numpy()


def _first_filled(records: pa.RecordBatch) -> dict:
    """PLACE and TEXT of the first record that isn't an empty line, if there is one."""
    found = records.select(["PLACE", "TEXT"]).to_pylist()
    return next((r for r in found if r["TEXT"].lstrip("\ufeff").rstrip("\r")), {})


def _surveyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each byte range: its number of QUOTES and, where a file begins, the file's first record."""
    for (file, block), parts in _by_range(batches):
        row, header, quotes = {"FILE": file, "BLOCK": block}, {}, 0
        opening = _Assembler(file, block, inside=False)
        for part in parts:
            counts = _quotes(part)
            quotes += int(counts.sum())
            if block == 0 and not header:
                header = _first_filled(opening.add(part.column("LINE").to_pylist(), counts % 2))
            row["PATH"] = part.column("PATH")[0].as_py()
        header = header or _first_filled(opening.finish())
        row |= {"QUOTES": quotes, "PLACE": header.get("PLACE"), "TEXT": header.get("TEXT")}
        yield pa.RecordBatch.from_pylist([row], schema=_RANGE_TYPES)


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from lines in file order: columns FILE, BLOCK, INSIDE and LINE."""
    for (file, block), parts in _by_range(batches):
        first = next(parts)
        now = _Assembler(file, block, first.column("INSIDE")[0].as_py())
        for part in chain([first], parts):
            yield now.add(part.column("LINE").to_pylist(), _quotes(part) % 2)
        yield now.finish()


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """LINE with its file's path and number, and where its byte range begins."""
    return spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("FILE"), F.col("_metadata.file_path").alias("PATH"),
        F.col("_metadata.file_block_start").alias("BLOCK"), F.col("value").alias("LINE"),
    )


def _records(lines: DataFrame, within_quotes: DataFrame) -> DataFrame:
    """TEXT of every record with its file and its place there (BLOCK, PLACE)."""

    def pieces(how: str) -> DataFrame:
        # There is a row at most for each byte range that begins or ends within quotes.
        marked = lines.join(F.broadcast(within_quotes), ["FILE", "BLOCK"], how)
        return marked.select("FILE", "BLOCK", F.coalesce("INSIDE", F.lit(False)).alias("INSIDE"), "LINE").mapInArrow(_assembled, _PIECE)

    whole = pieces("left").where("BEGINS and ENDS").select("FILE", "BLOCK", "PLACE", "TEXT")
    # Only those ranges have records that go beyond them, with two pieces at most in each.
    in_order = Window.partitionBy("FILE").orderBy("BLOCK", "PLACE")
    cut = pieces("inner").where("not (BEGINS and ENDS)").withColumn("_RECORD", F.sum(F.col("BEGINS").cast("int")).over(in_order))
    joined = cut.groupBy("FILE", "_RECORD").agg(F.sort_array(F.collect_list(F.struct("BLOCK", "PLACE", "TEXT"))).alias("_PIECES"))
    return whole.unionByName(
        joined.select("FILE", "_PIECES.BLOCK", "_PIECES.PLACE", F.array_join("_PIECES.TEXT", "\n").alias("TEXT"))
        .withColumns({"BLOCK": F.col("BLOCK")[0], "PLACE": F.col("PLACE")[0]})
    )


def read_csv_files(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The text of ``columns`` from every record of the CSV files under ``path``.

    Records end in LF or CR LF.  Double quotes quote a whole cell and are
    doubled inside; cells that aren't quoted have none.  Quoted cells keep
    their line breaks.  Header names are trimmed and matched without regard to
    case, whatever their order and number; other columns are left out.  Empty
    and missing cells are NULL, other text stays as written, and empty lines
    are passed over.  A file that lacks a column or names one twice stops the job.
    """
    shared_dir(spark)
    lines = _lines(spark, path)
    ranges = lines.mapInArrow(_surveyed, _RANGE).checkpoint()
    until = F.sum("QUOTES").over(Window.partitionBy("FILE").orderBy("BLOCK"))
    within_quotes = ranges.select(
        "FILE", "BLOCK", ((until - F.col("QUOTES")) % 2 == 1).alias("INSIDE"), (until % 2 == 1).alias("_OPEN")
    ).where("INSIDE or _OPEN").drop("_OPEN")

    def filled(records: DataFrame) -> DataFrame:
        text = F.rtrim(F.ltrim("TEXT", F.lit("﻿")), F.lit("\r"))
        return records.withColumn("TEXT", text).where("TEXT != ''").withColumn("RECORD", F.struct("BLOCK", "PLACE"))

    named = filled(ranges.where("BLOCK = 0")).withColumn("_HEADER", header_names(split_csv_line(F.col("TEXT"))))
    times = [F.size("_HEADER") - F.size(F.array_remove("_HEADER", c)) for c in columns]
    complaint = F.concat(F.lit(f"each of {', '.join(columns)} must be in the header once: "), F.col("PATH"))
    places = F.array(*[F.array_position("_HEADER", c).cast("int") - 1 for c in columns])
    headers = named.select(
        "FILE", F.col("RECORD").alias("_FIRST"),
        F.when(F.forall(F.array(*times), lambda n: n == 1), places).otherwise(F.raise_error(complaint)).alias("_PLACES"),
    )
    # There is a row for each file, as in the list of files that the scan itself keeps.
    records = filled(_records(lines, within_quotes)).join(F.broadcast(headers), "FILE").where(F.col("RECORD") > F.col("_FIRST"))
    cells = records.select("_PLACES", split_csv_line(F.col("TEXT")).alias("CELLS"))
    found = [F.get("CELLS", F.col("_PLACES")[i]) for i in range(len(columns))]
    return cells.select(*[F.when(cell != "", cell).alias(c) for c, cell in zip(columns, found)])
