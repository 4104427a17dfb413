"""Versioned tables with atomic commits.

Spark's ``overwrite`` mode deletes a folder before writing, so a failed job leaves nothing to read.
Here every change is a regular Spark write to a new folder under ``data/``, followed by a small
commit record under ``_versions/`` that lists the active folders. Until that record exists, readers
see the previous version. Updates are merge-on-read: they write only the changed rows and the keys
those rows replace.
"""

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbook.operators.skew import skew_safe_join
from reelbook.sources.folders import Folder, Journal

FORMATS = ("parquet", "csv", "csv.gz")

# Pending updates are merged on read, so the table is compacted once it exceeds this many.
MAX_PENDING_UPDATES = 16
# Tiered compaction: this many appended folders are merged into one, and likewise at each higher
# tier. A long-running stream therefore keeps few folders and rewrites each row only a few times.
APPENDS_PER_MERGE = 32
# Each CSV file is read by a single task, and spreadsheets are limited to about a million rows.
CSV_ROWS_PER_FILE = 500_000

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PARQUET_OPTIONS = {"format": "parquet"}
# When consecutive rows are nearly identical, zstd is smaller and faster without dictionaries.
_REPETITIVE_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": False,
}
# CSV stores null as an empty cell and an empty string as "". The reader can only distinguish them
# if its nullValue is a sentinel that never appears in the data.
_CSV_OPTIONS = {
    "format": "csv",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"multiLine": True, "nullValue": "\0null\0"}
_CSV_WRITE_OPTIONS = _CSV_OPTIONS | {"maxRecordsPerFile": CSV_ROWS_PER_FILE}
_WRITE_OPTIONS = {
    "parquet": _PARQUET_OPTIONS,
    "csv": _CSV_WRITE_OPTIONS,
    "csv.gz": _CSV_WRITE_OPTIONS | {"compression": "gzip"},
}
_READ_OPTIONS = {
    "parquet": _PARQUET_OPTIONS,
    "csv": _CSV_READ_OPTIONS,
    "csv.gz": _CSV_READ_OPTIONS,
}


def export(rows: DataFrame, path: str, file_format: str, **options) -> None:
    """Write rows in parallel to an unversioned folder, which must not exist yet."""
    rows.write.save(path, **_WRITE_OPTIONS[file_format], **options)


class StoredTable:
    """A versioned table whose properties are committed atomically with its rows.

    An instance reads the latest version at construction time (or the given ``version``) and sees
    its own commits. Only one writer at a time is supported; a writer with a stale version fails.
    ``file_format`` takes effect at the next full overwrite. ``repetitive`` tunes the Parquet
    encoding for near-duplicate rows produced by join fan-out.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str | None = None,
        version: int | None = None,
        repetitive: bool = False,
    ):
        if file_format not in (None, *FORMATS):
            raise ValueError(
                f"file_format must be one of {FORMATS}, not {file_format!r}"
            )
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, self._folder.child("_versions"))
        self.version = self._journal.last_number() if version is None else version
        self._record = self._journal.read(self.version) if self.version else {}
        self._file_format = file_format or self._record.get("format", "parquet")
        self._repetitive = repetitive

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def properties(self) -> dict:
        return dict(self._record.get("properties", {}))

    @property
    def schema(self) -> StructType:
        return self._schema()

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later commits."""
        if not self.exists:
            raise FileNotFoundError(f"no complete table in {self._folder.path}")
        layer_dfs, deletes_by_key = [], defaultdict(list)
        for index, layer in enumerate(self._record["layers"]):
            layer_dfs.append(
                self._scan(layer["rows"]).withColumn("_written", F.lit(index))
            )
            if index:
                keys_df = self._replaced_keys(layer).withColumn(
                    "_replaced", F.lit(index)
                )
                deletes_by_key[tuple(layer["key"])].append(keys_df)
        df = reduce(DataFrame.union, layer_dfs)
        for key, delete_dfs in deletes_by_key.items():
            keys_df = reduce(DataFrame.union, delete_dfs)
            df = skew_safe_join(
                df, keys_df, key, "left_anti", also="_replaced > _written"
            )
        return df.drop("_written")

    def replace(self, rows: DataFrame, **properties) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self._rewrite(rows, self.version + 1, properties)
        return self.read()

    def append(self, rows: DataFrame, **properties) -> None:
        """Append rows to the table."""
        if not self.exists:
            self.replace(rows, **properties)
            return
        *earlier_layers, last_layer = self._record["layers"]
        names = [*last_layer["rows"], self._write_like_stored(rows)]
        append_count = last_layer.get("appends", 0) + 1
        tier_count = append_count
        while tier_count % APPENDS_PER_MERGE == 0:
            merged_name = self._write_like_stored(
                self._scan(names[-APPENDS_PER_MERGE:])
            )
            names[-APPENDS_PER_MERGE:] = [merged_name]
            tier_count //= APPENDS_PER_MERGE
        last_layer = last_layer | {"rows": names, "appends": append_count}
        self._commit(
            {"layers": [*earlier_layers, last_layer]}, self.properties | properties
        )

    def upsert(self, rows: DataFrame, key: Sequence[str], **properties) -> None:
        """Insert rows, replacing existing rows that have the same non-null ``key``."""
        self._update(rows, list(key), None, properties)

    def replace_groups(
        self, keys: DataFrame, rows: DataFrame, **properties
    ) -> DataFrame:
        """Delete existing rows that match ``keys``, insert ``rows`` and return the new rows."""
        return self._update(rows, keys.columns, keys, properties)

    def replace_partitions(
        self, partition_ids: Iterable[int], rows: DataFrame, part: Column, **properties
    ) -> None:
        """Drop ``partition_ids`` and write ``rows`` as Parquet, partitioned by ``part``.

        A partitioned table must only be modified through this method.
        """
        retained_names = sorted(set(self._names()) - set(self._names(partition_ids)))
        name = uuid4().hex
        output_folder = Folder(self._folder.spark, self._data_path(name))
        rebalanced_df = rows.withColumn("part", part).hint("rebalance", "part")
        rebalanced_df.write.parquet(output_folder.path, partitionBy="part")
        new_names = [
            f"{name}/{child}"
            for child in output_folder.names()
            if child.startswith("part=")
        ]
        layers = [{"rows": retained_names + new_names}]
        metadata = {
            "format": "parquet",
            "schema": rows.schema.jsonValue(),
            "layers": layers,
        }
        self._commit(metadata, self.properties | properties)

    def compact(self) -> None:
        """Rewrite the table into a single data folder with no pending updates."""
        self._rewrite(self.read(), self._record.get("origin", 0), self.properties)

    def as_updated(self) -> "StoredTable":
        """Return the table with all later updates applied, up to the next full overwrite."""
        later_versions = range(self.version + 1, self._journal.last_number() + 1)
        update_count = bisect(
            later_versions,
            self.version,
            key=lambda v: self._journal.read(v).get("origin", v),
        )
        return StoredTable(
            self._folder.spark, self._folder.path, version=self.version + update_count
        )

    def folders(self, partition_ids: Iterable[int] | None = None) -> list[str]:
        """List the active data folders, optionally limited to the given partitions.

        After ``replace`` or ``compact`` there is exactly one.
        """
        return [self._data_path(name) for name in self._names(partition_ids)]

    def unused_folders(self) -> list[str]:
        """List folders from other versions and failed writes. Cleanup is left to the owner."""
        names = Folder(self._folder.spark, self._data_path("")).names()
        active_names = {name.partition("/")[0] for name in self._names()}
        return [self._data_path(name) for name in names if name not in active_names]

    def _names(self, partition_ids: Iterable[int] | None = None) -> list[str]:
        layers = self._record["layers"] if self.exists else []
        names = [
            name for layer in layers for name in (*layer["rows"], layer.get("replaces"))
        ]
        if partition_ids is None:
            return [name for name in names if name]
        partition_dirs = {
            f"part={_NULL_PARTITION if part is None else part}"
            for part in partition_ids
        }
        return [
            name for name in names if name and name.partition("/")[2] in partition_dirs
        ]

    def _rewrite(self, rows: DataFrame, base_version: int, properties: dict) -> None:
        """Rewrite the table. ``base_version`` is the full overwrite that the rows derive from."""
        layers = [{"rows": [self._write(rows, self._file_format)]}]
        metadata = {
            "format": self._file_format,
            "schema": rows.schema.jsonValue(),
            "layers": layers,
        }
        self._commit(metadata | {"origin": base_version}, properties)

    def _update(
        self,
        rows: DataFrame,
        key: list[str],
        delete_keys: DataFrame | None,
        properties: dict,
    ) -> DataFrame:
        if not self.exists:
            return self.replace(rows, **properties)
        layer = {"rows": [self._write_like_stored(rows)], "key": key, "replaces": None}
        if delete_keys is not None:
            layer["replaces"] = self._write_like_stored(delete_keys, key)
        self._commit(
            {"layers": [*self._record["layers"], layer]}, self.properties | properties
        )
        if len(self._record["layers"]) - 1 > MAX_PENDING_UPDATES:
            self.compact()
        return self._scan(layer["rows"])

    def _schema(self, columns: Sequence[str] = ()) -> StructType:
        schema = StructType.fromJson(self._record["schema"])
        return StructType([schema[name] for name in columns]) if columns else schema

    def _data_path(self, name: str) -> str:
        return self._folder.child(f"data/{name}")

    def _write(self, rows: DataFrame, file_format: str) -> str:
        name = uuid4().hex
        options = (
            _REPETITIVE_PARQUET_OPTIONS
            if self._repetitive and file_format == "parquet"
            else {}
        )
        export(rows, self._data_path(name), file_format, **options)
        return name

    def _write_like_stored(self, rows: DataFrame, columns: Sequence[str] = ()) -> str:
        expected = [
            (field.name, field.dataType.simpleString())
            for field in self._schema(columns)
        ]
        if sorted(rows.dtypes) != sorted(expected):
            raise ValueError(f"{self._folder.path} takes {expected}, not {rows.dtypes}")
        return self._write(
            rows.select([name for name, _ in expected]), self._record["format"]
        )

    def _replaced_keys(self, layer: dict) -> DataFrame:
        if layer["replaces"]:
            return self._scan([layer["replaces"]], layer["key"])
        return self._scan(layer["rows"][:1]).select(layer["key"])

    def _scan(self, names: list[str], columns: Sequence[str] = ()) -> DataFrame:
        file_format = self._record["format"]
        paths = [self._data_path(name) for name in names]
        reader = self._folder.spark.read
        return reader.load(
            paths, schema=self._schema(columns), **_READ_OPTIONS[file_format]
        )

    def _commit(self, changes: dict, properties: dict) -> None:
        record = self._record | changes | {"properties": properties}
        self._journal.write(self.version + 1, record)
        self.version, self._record = self.version + 1, record
