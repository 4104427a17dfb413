"""Read sheet exports (CSV) and catalogue dumps (tab-separated, usually gzip) by header name.

Spark applies an explicit schema by position and assumes all files match the first one. Exports from
different people do not, so each file's header is read first, and files with the same header are
scanned together. This also reports a missing file or column before any other work starts.
"""

import csv
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelbook.functions.cells import sheet_text, truncated_number
from reelbook.operators.ordering import number_rows
from reelbook.operators.skew import repartition_to_cores
from reelbook.schemas import SHEETS, Field, Layout
from reelbook.sources.folders import Folder
from reelbook.sources.headers import Header, InputError, group_files_by_header
from reelbook.sources.scratch import Staged, stage

# A plain cast would accept "2024" as a date, and "4d" or "0x1p2" as a number.
_FULL_ISO_DATE_PATTERN = r"\A\s*[+-]?\d{4,}-\d\d?-\d"
_JAVA_NUMBER_PATTERN = r"[\d.][dDfF]|[xX]"
_POSITION_COLUMNS = ("_file", "_split", "_row")


@dataclass(frozen=True)
class SheetStyle:
    """Options for reading the two sheet exports.

    If ``viewer_id`` is set, the sheets belong to that viewer and need no id columns.
    ``date_format`` is a Spark datetime pattern such as ``dd/MM/yyyy``; ISO dates are always parsed.
    """

    viewer_id: int | None = None
    date_format: str | None = None


def _cast_field(field: Field, date_format: str | None) -> Column:
    cell = F.col(field.name)
    match field.type:
        case "int":
            return truncated_number(field.name)
        case "double":
            return F.when(~cell.rlike(_JAVA_NUMBER_PATTERN), cell.try_cast("double"))
        case "date" if date_format:
            return F.coalesce(
                F.try_to_date(F.trim(cell), date_format), _cast_field(field, None)
            )
        case "date" | "timestamp_ntz":
            return F.when(cell.rlike(_FULL_ISO_DATE_PATTERN), cell.try_cast(field.type))
    return cell.try_cast(field.type)


def _build_select_exprs(
    schema: Layout, header: Header, cell_template: str, path: str
) -> list[str]:
    """Build a string expression per schema field; ``cell_template`` takes the column index."""
    names = [name.strip() for name in header.names]
    missing = [
        f.file_header for f in schema.fields if f.needed and f.file_header not in names
    ]
    if missing:
        raise InputError(f"{path} lacks the needed column(s) {', '.join(missing)}")
    cell_exprs = {name: cell_template.format(names.index(name)) for name in names}
    return [
        f"{cell_exprs.get(f.file_header, 'string(NULL)')} AS {f.name}"
        for f in schema.fields
    ]


def _add_position_columns(df: DataFrame) -> DataFrame:
    position = (
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    return df.withColumns(dict(zip(_POSITION_COLUMNS, position)))


def _read_raw_csv(spark: SparkSession, paths: list[str], header: Header) -> DataFrame:
    """Read CSV files that share a header into string columns named by index."""
    cell_cols = [f"cell_{index}" for index in range(len(header.names))]
    # Spark warns for each file whose header differs from the schema, but rejects duplicate names.
    has_unique_names = len({name.lower() for name in header.names}) == len(cell_cols)
    names = header.names if has_unique_names else cell_cols
    schema = StructType([StructField(name, StringType()) for name in names])

    def read_csv(**options) -> DataFrame:
        options |= {"header": True, "multiLine": True, "escape": '"', "lineSep": "\n"}
        return _add_position_columns(
            spark.read.csv(paths, schema, **options).toDF(*cell_cols)
        )

    if not header.returns:
        return read_csv()
    trimmed_df = read_csv(ignoreTrailingWhiteSpace=True)
    return _strip_trailing_cr(read_csv(), trimmed_df, cell_cols[0], cell_cols[-1])


def _strip_trailing_cr(
    raw_df: DataFrame, trimmed_df: DataFrame, first_col: str, last_col: str
) -> DataFrame:
    """Strip the trailing CR from the rows of a CRLF file that was split on LF.

    With CRLF as the line separator, Spark would also convert every CRLF inside a cell to LF.
    Splitting on LF instead leaves the row's CR on an unquoted last cell. A quoted cell whose value
    really ends in CR is detected because it still has the CR in ``trimmed_df``, a second read that
    ignores trailing whitespace.
    """
    quoted_df = trimmed_df.filter(F.col(last_col).endswith("\r")).select(
        _row_hash(trimmed_df).alias("_quoted")
    )
    non_blank_df = raw_df.filter(
        ~F.col(first_col).eqNullSafe("\r") | F.col(last_col).isNotNull()
    )
    without_cr = F.nullif(F.regexp_replace(last_col, r"\r\z", ""), F.lit(""))
    quoted_hashes = Staged(quoted_df.distinct(), rows=F.count("*"))
    if not quoted_hashes.measures["rows"]:
        quoted_hashes.discard()
        return non_blank_df.withColumn(last_col, without_cr)
    flagged_df = non_blank_df.join(
        quoted_hashes.rows, _row_hash(non_blank_df) == F.col("_quoted"), "left"
    )
    return flagged_df.withColumn(last_col, F.nvl2("_quoted", last_col, without_cr))


def _row_hash(df: DataFrame) -> Column:
    """Hash a row's file name and text, giving the same result for trimmed and untrimmed cells."""
    row_text = F.concat_ws(",", *df.drop(*_POSITION_COLUMNS).columns)
    return F.xxhash64("_file", F.regexp_replace(row_text, r"[\x00-\x20,]", ""))


def _read_sheet_as_strings(
    spark: SparkSession, path: str, schema: Layout, options: SheetStyle
) -> DataFrame:
    """Read a sheet's expected columns as strings under their schema names, with row positions."""
    if options.viewer_id is not None:
        non_id_fields = (
            f for f in schema.fields if f.name not in ("entry_id", "viewer_id")
        )
        schema = replace(schema, fields=tuple(non_id_fields))
    dfs = []
    for header, paths in group_files_by_header(spark, path).items():
        select_exprs = _build_select_exprs(schema, header, "cell_{}", paths[0])
        dfs.append(
            _read_raw_csv(spark, paths, header).selectExpr(
                *select_exprs, *_POSITION_COLUMNS
            )
        )
    return reduce(DataFrame.unionByName, dfs)


def _add_file_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number, ordered by file and then by position within the file."""
    return number_rows(stage(df), _POSITION_COLUMNS, output_col).drop(
        *_POSITION_COLUMNS
    )


def read_sheet(
    spark: SparkSession, path: str, schema: Layout, options: SheetStyle = SheetStyle()
) -> DataFrame:
    """Read a CSV file or a folder of them. Cells may contain doubled quotes and line breaks.

    A cell that cannot be cast to its declared type becomes null, and its row is kept. Entries in a
    single-viewer sheet are numbered in file order.
    """
    raw_df = _read_sheet_as_strings(spark, path, schema, options)
    if options.viewer_id is not None:
        raw_df = _add_file_row_number(raw_df, "entry_id")
        raw_df = raw_df.withColumn("viewer_id", F.lit(options.viewer_id))
    return raw_df.select(
        [_cast_field(f, options.date_format).alias(f.name) for f in schema.fields]
    )


def count_unparseable_cells(
    spark: SparkSession, path: str, schema: Layout, options: SheetStyle = SheetStyle()
) -> dict[str, int]:
    """Count the non-empty cells that ``read_sheet`` converts to null, keyed by column header."""
    raw_df = _read_sheet_as_strings(spark, path, schema, options)
    fields = [
        f for f in schema.fields if f.type != "string" and f.name in raw_df.columns
    ]
    cast_failures = [
        sheet_text(f.name).isNotNull() & _cast_field(f, options.date_format).isNull()
        for f in fields
    ]
    counts = raw_df.agg(*map(F.count_if, cast_failures)).first()
    return {field.file_header: count for field, count in zip(fields, counts) if count}


def read_dump(spark: SparkSession, path: str, schema: Layout) -> DataFrame:
    """Read a TSV file or a folder of them, treating quotes and backslashes as literal text."""
    dfs = []
    paths_by_header = group_files_by_header(
        spark, path, delimiter="\t", quoting=csv.QUOTE_NONE
    )
    for header, paths in paths_by_header.items():
        select_exprs = _build_select_exprs(schema, header, "get(cells, {})", paths[0])
        # Gzip is not splittable, so repartition before parsing; the read task only decompresses.
        lines_df = repartition_to_cores(spark.read.text(paths))
        lines_df = lines_df.filter(~F.col("value").isin("", "\t".join(header.names)))
        dfs.append(
            lines_df.select(F.split("value", "\t").alias("cells")).selectExpr(
                *select_exprs
            )
        )
    return reduce(DataFrame.unionByName, dfs)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an untrusted dump as ``line_no`` and ``raw_line``, for line-by-line parsing."""
    lines_df = _add_file_row_number(
        _add_position_columns(spark.read.text(path)), "line_no"
    )
    return lines_df.select("line_no", F.col("value").alias("raw_line"))


def locate_input(spark: SparkSession, input_dir: str, schema: Layout) -> str:
    """Return an input's path: a folder or file named after the table, or its download name."""
    extension = "csv" if schema in SHEETS else "tsv.gz"
    candidates = (schema.name, f"{schema.name}.{extension}", schema.download_name)
    folder = Folder(spark, input_dir)
    for name in candidates:
        if folder.has(name):
            return folder.child(name)
    raise InputError(f"{input_dir} holds none of {', '.join(candidates)}")


def read_input(
    spark: SparkSession, path: str, schema: Layout, options: SheetStyle
) -> DataFrame:
    """Read one of the eight input tables."""
    if schema in SHEETS:
        return read_sheet(spark, path, schema, options)
    return read_dump(spark, path, schema)


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Hash the paths, sizes and modification times of files without reading their contents."""
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(digest)).first()[0]
