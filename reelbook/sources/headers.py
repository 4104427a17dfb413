"""Detect each input file's header by reading only its first record."""

import csv
import re
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import islice, tee
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_MAX_CONCURRENT_FILES = 32
_BYTES_PER_READ = 4096


class InputError(ValueError):
    """An input file, column or setting is missing or invalid."""


class Header(NamedTuple):
    """A file's column names, and whether it uses CRLF line endings."""

    names: tuple[str, ...]
    returns: bool


def group_files_by_header(
    spark: SparkSession, path: str, **dialect
) -> dict[Header, list[str]]:
    """Map each distinct header of the files under ``path`` to the paths that have it.

    ``dialect`` is passed to Python's ``csv`` reader. Empty files are skipped. This adds one small
    read per file on top of Spark's listing, because a Spark job cannot stop after the first record.
    """
    try:
        uris = spark.read.text(path).inputFiles()
    except AnalysisException as error:
        raise InputError(f"cannot read {path}") from error
    uris_by_header = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        for uri, header in zip(
            uris, pool.map(lambda uri: _read_header(spark, uri, dialect), uris)
        ):
            if header:
                uris_by_header[header].append(uri)
    if not uris_by_header:
        raise InputError(f"{path} holds no file with a header row")
    if len(uris_by_header) == 1:
        return {header: [path] for header in uris_by_header}
    return {
        header: sorted(map(_escape_glob_path, group))
        for header, group in uris_by_header.items()
    }


def _read_header(spark: SparkSession, uri: str, dialect: dict) -> Header | None:
    with closing(_iter_lines(spark, uri)) as lines:
        csv_lines, raw_lines = tee(lines)
        reader = csv.reader((f"{line}\n" for line in csv_lines), **dialect)
        if (names := next(reader, None)) is None:
            return None
        *_, last_line = islice(raw_lines, reader.line_num)
        return Header(tuple(names), last_line.endswith("\r"))


def _iter_lines(spark: SparkSession, uri: str) -> Iterator[str]:
    """Yield a file's lines lazily, decompressing only as much as needed."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(unquote(uri))
    codec = hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(path)
    raw_stream = path.getFileSystem(hadoop_conf).open(path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        remainder = b""
        while chunk := bytes(stream.readNBytes(_BYTES_PER_READ)):
            *lines, remainder = (remainder + chunk).split(b"\n")
            yield from (line.decode("utf-8-sig", "replace") for line in lines)
        if remainder:
            yield remainder.decode("utf-8-sig", "replace")


def _escape_glob_path(file_uri: str) -> str:
    """Decode a file URI and escape its glob characters so Spark matches only that file."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(file_uri))
