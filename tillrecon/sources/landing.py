"""From a folder of landed raw files to the feed tables, reading each file once.

The folder holds ``<feed>/<yyyy-MM-dd>/<file>`` and the master workbook under ``master/``.
:func:`refresh` lists the files, reads those that are new or changed by their own headers, and
replaces their landing dates in one lasting table per feed, which every job reads like any
other table. ``loaded_files`` records what was read.

A run that stops half-way costs nothing but time. The files of every date about to be replaced
are first marked in the record as not loaded, so that the next run reads them again; replacing
a date twice gives the same table.
"""

from __future__ import annotations

import csv
import os
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tillrecon.plans.audit import landing_findings
from tillrecon.rules import REQUIRED_HEADERS
from tillrecon.session import fresh_path, path_exists
from tillrecon.sources.files import HEADER_NAMES, LATIN_1, landing_date, relative_path, source_path
from tillrecon.sources.sinks import write_table
from tillrecon.sources.tables import FEED_TABLES, Tables
from tillrecon.sources.workbook import ROWS_DDL, master_sheets, scan_workbook_rows

#: Separator and encoding of the feeds that land as delimited text.
DELIMITED = {"card_a": (",", "UTF-8"), "card_b": ("\t", "UTF-8"), "wallet": (",", LATIN_1), "ledger": (",", LATIN_1)}
WORKBOOKS = ("finance", "pos_export")
BYTE_ORDER_MARK = "\ufeff"


def _filled(cells: Column) -> Column:
    return F.size(F.filter(cells, lambda c: F.coalesce(c != "", F.lit(False))))


@F.pandas_udf(ArrayType(StringType()))
def _header_cells(lines: pd.Series, separators: pd.Series) -> pd.Series:
    """The cells of one header line per file."""
    parsed = [next(csv.reader([line.lstrip(BYTE_ORDER_MARK)], delimiter=sep)) for line, sep in zip(lines, separators)]
    return pd.Series([[cell or None for cell in cells] for cells in parsed], dtype=object)


def _read(spark: SparkSession, files: list[str] | str, kind: str) -> DataFrame:
    return spark.read.format(kind).option("recursiveFileLookup", True).load(files)


def _names(files: list[str]) -> list[str]:
    """File names as Spark's readers take them: they would read brackets and stars as patterns."""
    return [re.sub(r"([\\{}\[\]*?])", r"\\\1", f) for f in files]


def _plain(path: str | Column) -> Column:
    """A local path in one form; Spark writes ``file:/x`` or ``file:///x``."""
    return F.regexp_replace(path, r"^file:/+", "/")


def _text_headers(spark: SparkSession, files: list[str], feed: str) -> DataFrame:
    """(file, header_cells, checksum) of a feed's text files.

    The header is the first line with more than one filled cell, which passes over a title line.
    The checksum adds up the lines' hashes, so that a file of any size is hashed in parallel.
    """
    separator, encoding = DELIMITED[feed]
    lines = _read(spark, _names(files), "text").select(
        _plain(source_path()).alias("file"), "value", F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
    )
    bare = F.regexp_replace(F.regexp_replace("value", '"[^"]*"', "q"), r"[\s,]+$", "")
    hashed = F.xxhash64("value").cast("decimal(38,0)")
    found = lines.groupBy("file").agg(
        F.min_by(F.when(bare.contains(separator), F.col("value")), F.when(bare.contains(separator), F.col("place"))).alias("line"),
        F.concat_ws("-", F.count("*"), F.sum(hashed)).alias("checksum"),
    )
    # Spark reads the bytes of a text file as they are.
    line = F.make_valid_utf8("line") if encoding == "UTF-8" else F.decode(F.col("line").cast("binary"), encoding)
    cells = F.when(F.col("line").isNotNull(), _header_cells(F.coalesce(line, F.lit("")), F.lit(separator)))
    return found.select("file", cells.alias("header_cells"), "checksum", F.lit(None).cast("int").alias("header_row"))


def _sheet_headers(rows: DataFrame) -> DataFrame:
    """(file, header_cells, checksum, header_row) of workbooks; the header is the first row of the first sheet with more than one filled cell."""
    header = (F.col("sheet_index") == 0) & (_filled(F.col("cells")) > 1)
    hashed = F.xxhash64("sheet_index", "row_number", "cells").cast("decimal(38,0)")
    return rows.groupBy(_plain("path").alias("file")).agg(
        F.min_by(F.when(header, F.col("cells")), F.when(header, F.col("row_number"))).alias("header_cells"),
        F.concat_ws("-", F.count("*"), F.sum(hashed)).alias("checksum"),
        F.min(F.when(header, F.col("row_number"))).alias("header_row"),
    )


def list_files(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """(file, path, feed, load_date, file_name, size_bytes, modified_at) of every landed file, without opening any."""
    scan = _read(spark, landing, "binaryFile")
    sizes = scan.select(_plain("path").alias("file"), "length", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
    # A scan passes over empty files; Spark's own file listing names them.
    names = spark.createDataFrame([(f,) for f in scan.inputFiles()], "uri string")
    decoded = F.url_decode(F.regexp_replace("uri", r"\+", "%2B"))
    files = names.select(_plain(decoded).alias("file")).join(sizes, "file", "left")
    return files.select(
        "file", relative_path(F.col("file"), root).alias("path"),
        F.split_part(relative_path(F.col("file"), landing), F.lit("/"), F.lit(1)).alias("feed"), landing_date(F.col("file")).alias("load_date"),
        F.element_at(F.split("file", "/"), -1).alias("file_name"), F.coalesce("length", F.lit(0)).alias("size_bytes"), "modified_at",
    )


def _columns(files: DataFrame, feed: str) -> dict[str, str]:
    """Header text → column name of all that the feed's files hold; the headers differ in a few names at most."""
    names = files.select(F.explode("header_cells").alias("name")).where("name is not null").distinct()
    known = HEADER_NAMES[feed]
    extra = sorted({r["name"] for r in names.collect()} - set(known))
    taken = {c.lower() for c in (*known.values(), "src_file", "load_date")}
    columns = dict(known)
    for name in extra:
        column = name
        while column.lower() in taken:
            column += "_"
        taken.add(column.lower())
        columns[name] = column
    return columns


def _places(columns: dict[str, str]) -> Column:
    """Where each of ``columns`` stands in a file, found once per file; of a repeated name the first column counts."""
    return F.array(*[F.nullif(F.array_position("header_cells", F.lit(name)), F.lit(0)).cast("int") for name in columns])


def _by_header(lines: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Name each line's ``cells`` by their ``places``."""
    return lines.select(
        F.col("path").alias("src_file"), "load_date",
        *[F.nullif(F.try_element_at("cells", F.col("places")[i]), F.lit("")).alias(column) for i, column in enumerate(columns.values())],
    )


def _text_lines(spark: SparkSession, names: list[str], feed: str, files: DataFrame) -> DataFrame:
    """(path, load_date, places, cells) of every data line of the accepted ``files``."""
    separator, encoding = DELIMITED[feed]
    width = files.agg(F.max(F.size("header_cells"))).first()[0] or 1
    columns = [f"_c{i}" for i in range(max(width, 2))]
    raw = (
        spark.read.schema(", ".join(f"{n} string" for n in columns)).option("recursiveFileLookup", True)
        .option("sep", separator).option("encoding", encoding).option("quote", '"').option("escape", '"').csv(_names(names))
    )
    first = F.ltrim(F.col("_c0"), F.lit(BYTE_ORDER_MARK))
    cells = F.array(*[F.nullif(c, F.lit("")) for c in (first, *map(F.col, columns[1:]))])
    lines = raw.select(_plain(source_path()).alias("file"), cells.alias("cells")).join(
        files.select("file", "path", "load_date", "header_cells", "places"), "file"
    )
    kept = F.slice("cells", F.lit(1), F.size("header_cells")) != F.col("header_cells")
    if feed == "ledger":  # its title line fills the first cell alone
        kept &= _filled(F.slice("cells", 2, len(columns))) > 0
    return lines.where(kept)


RECORD_DDL = (
    "run int, path string, feed string, load_date date, file_name string, size_bytes bigint, modified_at timestamp_ntz, checksum string, "
    "header_cells array<string>, status string, lines_loaded bigint, lines_replaced bigint"
)
_RECORD = [c.split()[0] for c in RECORD_DDL.split(", ")]
#: A file about to be replaced, one that is no longer there, and one whose content is the same as before.
NOT_LOADED, GONE, SAME = "not loaded", "gone", "same"


def loaded_files(spark: SparkSession, out: str) -> DataFrame:
    """The last entry of every file in the record of the tables under ``out``."""
    path = os.path.join(out, "loaded_files.parquet")
    if not path_exists(spark, path):
        return spark.createDataFrame([], RECORD_DDL)
    order = F.struct("run", F.col("status") != NOT_LOADED)
    last = spark.read.schema(RECORD_DDL).parquet(path).groupBy("path").agg(F.max_by(F.struct(*_RECORD), order).alias("last"))
    return last.select("last.*")


def _log(entries: DataFrame, out: str) -> None:
    entries.select(*_RECORD).coalesce(1).write.mode("append").parquet(os.path.join(out, "loaded_files.parquet"))


def _replace(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _replace_lines(spark: SparkSession, out: str, feed: str, lines: DataFrame, changed: DataFrame, before: DataFrame, run: int) -> None:
    """Put ``lines`` in the place of all that the ``changed`` files (path, load_date) gave before.

    Only their landing dates are written again, unless a date is left without lines or a column is new.
    """
    path = os.path.join(out, f"{FEED_TABLES[feed]}.parquet")
    known = before.where((F.col("feed") == feed) & (F.col("status") != GONE))
    whole = not path_exists(spark, path) or known.where((F.col("lines_loaded") > 0) & (F.col("status") != NOT_LOADED)).isEmpty()
    if not whole:
        table = spark.read.parquet(path)
        dates = changed.select(F.col("load_date").alias("_date")).distinct()
        same_date = F.col("load_date").eqNullSafe(F.col("_date"))
        kept = table.join(changed.select(F.col("path").alias("src_file")), "src_file", "left_anti")
        written = table.join(dates, same_date, "left_semi").select("load_date").distinct()
        left = kept.select("load_date").unionByName(lines.select("load_date")).distinct().withColumnRenamed("load_date", "_date")
        whole = bool(set(lines.columns) - set(table.columns)) or not written.join(left, same_date, "left_anti").isEmpty()
        if not whole:
            kept, known = kept.join(dates, same_date, "left_semi"), known.join(dates, same_date, "left_semi")
        lines = write_table(kept, fresh_path(spark, "landing", feed)).unionByName(lines, allowMissingColumns=True)
        _log(known.withColumns({"run": F.lit(run), "status": F.lit(NOT_LOADED)}), out)
    mode = "static" if whole else "dynamic"
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", mode)
    # Without any line there is no date to name a folder after.
    (writer if lines.isEmpty() else writer.partitionBy("load_date")).parquet(path)


def refresh(spark: SparkSession, landing: str, out: str, root: str | None = None) -> DataFrame:
    """Bring the tables under ``out`` up to date with the files of ``landing``; returns what this run did to which file.

    Files are told apart by size and time of change, and those that differ by their content.
    The result has ``run, path, feed, load_date, status, lines_loaded, lines_replaced`` for every
    file that is ``new``, ``changed``, ``gone`` or ``rejected``, the last for a wrong ending or
    for lack of a column that its feed's job needs; rejected files give no lines. A run that
    finds nothing to do returns no rows and leaves all tables alone.

    ``landing_files`` lists every file with its header, ``rejected_files`` those rejected, and why;
    each feed's table has all columns of its files, by name. Paths are relative to ``root``. A
    mapping sheet without its id or store column fails the job.
    """
    before = write_table(loaded_files(spark, out), fresh_path(spark, "landing", "before"))
    files = write_table(list_files(spark, landing, root or landing), fresh_path(spark, "landing", "files"))
    run = (before.agg(F.max("run")).first()[0] or 0) + 1
    first_run = run == 1
    old = before.select(
        "path", F.col("size_bytes").alias("_size"), F.col("modified_at").alias("_time"), F.col("checksum").alias("_checksum"),
        F.col("status").alias("_status"), F.col("lines_loaded").alias("_lines"),
    )
    untouched = F.col("_size").eqNullSafe(F.col("size_bytes")) & F.col("_time").eqNullSafe(F.col("modified_at")) & ~F.col("_status").isin(NOT_LOADED, GONE)
    fresh = files.join(old, "path", "left").where(~F.coalesce(untouched, F.lit(False)))
    gone = before.where(F.col("status") != GONE).join(files, "path", "left_anti")
    to_read: dict[str, list[str]] = {}
    for row in fresh.select("feed", "file").collect():  # names alone, as Spark's own file listing holds them
        to_read.setdefault(row["feed"], []).append(row["file"])
    if not to_read and gone.isEmpty() and not first_run:
        return before.limit(0).select("run", "path", "feed", "load_date", "status", "lines_loaded", "lines_replaced")

    books = [f for feed in (*WORKBOOKS, "master") for f in to_read.get(feed, [])]
    rows = scan_workbook_rows(spark, _names(books), "*", skip_unreadable=True) if books else spark.createDataFrame([], ROWS_DDL)
    rows = write_table(rows, fresh_path(spark, "landing", "workbook-rows"))
    headers = _sheet_headers(rows)
    for feed in DELIMITED:
        if to_read.get(feed):
            headers = headers.unionByName(_text_headers(spark, to_read[feed], feed))
    # A file without a header lacks all columns; the mapping workbook's sheets are checked when they are read.
    cells = F.when(F.col("feed") != "master", F.coalesce("header_cells", F.array().cast("array<string>")))
    found = fresh.join(headers, "file", "left").withColumn("header_cells", cells)
    same = (F.col("checksum") == F.col("_checksum")) & ~F.col("_status").isin(NOT_LOADED, GONE)
    found = write_table(found.withColumn("same", F.coalesce(same, F.lit(False))), fresh_path(spark, "landing", "found"))
    rejected = landing_findings(found).select("path").distinct()
    accepted = found.where("not same").join(rejected, "path", "left_anti")

    counts = []
    for feed in FEED_TABLES:
        changed = found.where("not same").unionByName(gone, allowMissingColumns=True).where(F.col("feed") == feed).select("path", "load_date")
        if not first_run and changed.isEmpty():
            continue
        mine = accepted.where(F.col("feed") == feed)
        columns = _columns(mine, feed)
        mine = mine.withColumn("places", _places(columns))
        if feed in WORKBOOKS:
            sheet = rows.where("sheet_index = 0").select(_plain("path").alias("file"), "row_number", "cells")
            lines = sheet.join(mine.select("file", "path", "load_date", "places", "header_row"), "file").where("row_number > header_row")
        elif to_read.get(feed):
            lines = _text_lines(spark, to_read[feed], feed, mine)
        else:
            lines = spark.createDataFrame([], "path string, load_date date, places array<int>, cells array<string>")
        lines = write_table(_by_header(lines, columns), fresh_path(spark, "landing", feed))
        counts.append(lines.groupBy(F.col("src_file").alias("path")).agg(F.count("*").alias("lines")))
        _replace_lines(spark, out, feed, lines, changed, before, run)
    if to_read.get("master"):
        every = [r["file"] for r in files.where("feed = 'master'").select("file").collect()]
        sheets = master_sheets(scan_workbook_rows(spark, _names(every), "*", skip_unreadable=True))
        _replace(write_table(sheets, fresh_path(spark, "landing", "master")), os.path.join(out, "master_map.parquet"))

    loaded = counts[0]
    for more in counts[1:]:
        loaded = loaded.unionByName(more)
    status = (
        F.when(F.col("same"), F.lit(SAME)).when(F.col("bad"), F.lit("rejected"))
        .when(F.coalesce(F.col("_status") == GONE, F.col("_status").isNull()), F.lit("new")).otherwise(F.lit("changed"))
    )
    entries = found.join(loaded, "path", "left").join(rejected.withColumn("bad", F.lit(True)), "path", "left").withColumns({
        "run": F.lit(run), "status": status, "lines_loaded": F.when(F.col("same"), F.col("_lines")).otherwise(F.coalesce("lines", F.lit(0))),
        "lines_replaced": F.when(F.col("same") | F.col("bad").isNotNull(), F.lit(0)).otherwise(F.coalesce("_lines", F.lit(0))),
    })
    lost = gone.withColumns({"run": F.lit(run), "status": F.lit(GONE), "lines_replaced": F.col("lines_loaded"), "lines_loaded": F.lit(0).cast("bigint")})
    entries = write_table(entries.select(*_RECORD).unionByName(lost.select(*_RECORD)), fresh_path(spark, "landing", "entries"))
    rest = before.join(entries, "path", "left_anti")
    current = write_table(entries.unionByName(rest).where(F.col("status") != GONE), fresh_path(spark, "landing", "listing"))
    listing = current.select("path", "feed", "load_date", "file_name", "size_bytes", "modified_at", "checksum", "header_cells")
    _replace(listing, os.path.join(out, "landing_files.parquet"))
    _replace(landing_findings(listing), os.path.join(out, "rejected_files.parquet"))
    # The entries of this run close it; files beside changed ones, on the same dates, are loaded again.
    marked = loaded_files(spark, out).where(F.col("status") == NOT_LOADED)
    _log(entries.unionByName(rest.join(marked, "path", "left_semi").withColumn("run", F.lit(run))), out)
    done = entries.where(F.col("status") != SAME)
    return done.select("run", "path", "feed", "load_date", "status", "lines_loaded", "lines_replaced")


def ingest(spark: SparkSession, landing: str, out: str, root: str | None = None) -> Tables:
    """Load all files of ``landing`` into the tables of the new folder ``out``; see :func:`refresh`."""
    refresh(spark, landing, out, root)
    return Tables(spark, out)


def required_cells(tables: Tables) -> DataFrame:
    """(feed, path, load_date, cells): of every line the columns that its feed's job needs."""
    out = None
    for feed, names in REQUIRED_HEADERS.items():
        cells = F.array(*[F.col(HEADER_NAMES[feed][n]) for n in names])
        part = tables.feed(feed).select(F.lit(feed).alias("feed"), F.col("src_file").alias("path"), "load_date", cells.alias("cells"))
        out = part if out is None else out.unionByName(part)
    return out
