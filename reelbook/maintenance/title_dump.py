"""Parse a newer titles dump line by line and merge it into the stored titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.operators.catalog import typed_titles
from reelbook.schemas import TITLE_BASICS
from reelbook.sources.scratch import stage
from reelbook.sources.store import StoredTable

TITLE_ATTRIBUTES = (
    "imdb_name",
    "title_start_year",
    "title_end_year",
    "runtime",
    "genres",
    "title_type",
)
CORRUPT_STATUSES = ("field_count", "bad_id")
CHANGE_OUTCOMES = ("inserted", "updated", "deleted")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Split each raw line into ``fields`` and set ``fault`` if it is not a valid title record."""
    fields = F.col("fields")
    fault = (
        F.when(F.coalesce("raw_line", F.lit("")) == "", "blank")
        .when(fields[0] == TITLE_BASICS.fields[0].file_header, "header")
        .when(F.size(fields) != len(TITLE_BASICS.fields), "field_count")
        .when(~fields[0].rlike(r"\Att[0-9]+\z"), "bad_id")
    )
    return lines.withColumn("fields", F.split("raw_line", "\t")).withColumn(
        "fault", fault
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return each line's ``status`` and, if it is ``ok``, the typed title columns.

    The status is the line's fault, or ``superseded`` if a later valid line has the same id. Each
    id's last line is joined back on its unique line number, so duplicate ids cannot skew the join.
    """
    validated = validate_lines(lines)
    last_lines = (
        validated.filter(F.col("fault").isNull())
        .groupBy(F.col("fields")[0])
        .agg(F.max("line_no").alias("line_no"))
        .select("line_no", F.lit(True).alias("is_last"))
    )
    is_last = F.col("is_last")
    status = F.coalesce("fault", F.when(is_last, "ok").otherwise("superseded"))
    field_cols = [
        F.when(is_last, F.get("fields", index)).alias(name)
        for index, name in enumerate(TITLE_BASICS.columns)
    ]
    flagged = validated.join(last_lines, "line_no", "left")
    raw_titles = flagged.select("line_no", status.alias("status"), *field_cols)
    return typed_titles(raw_titles, "line_no", "status")


def get_valid_titles(parsed: DataFrame) -> DataFrame:
    """Return the titles from parsed lines whose status is ``ok``."""
    return parsed.filter(F.col("status") == "ok").select(
        "imdb_title_id", *TITLE_ATTRIBUTES
    )


def get_corrupt_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with a ``reason``, excluding blank lines and headers."""
    corrupt = validate_lines(lines).filter(F.col("fault").isin(*CORRUPT_STATUSES))
    return corrupt.select("line_no", "raw_line", F.col("fault").alias("reason"))


def store_dump(
    lines: DataFrame, titles: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Store the valid titles, quarantine the corrupt lines and return all parsed lines."""
    parsed = stage(parse_lines(lines))
    quarantine.replace(get_corrupt_lines(lines))
    titles.replace(get_valid_titles(parsed))
    return parsed


def compare_with_dump(titles: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every title in either input with its latest attributes and merge ``outcome``.

    A title missing from the dump is ``deleted``, or ``held`` if a corrupt line starts with its id.
    """
    old = titles.select("imdb_title_id", F.struct(*TITLE_ATTRIBUTES).alias("old"))
    fields, fault = F.col("fields"), F.col("fault")
    latest_by_id = (
        validate_lines(lines)
        .filter(fault.isNull() | (fault == "field_count"))
        .groupBy(fields[0].alias("tconst"))
        .agg(F.max_by(fields, F.when(fault.isNull(), F.col("line_no"))).alias("fields"))
    )
    field_cols = {
        name: fields[i]
        for i, name in enumerate(TITLE_BASICS.columns)
        if name != "tconst"
    }
    new = typed_titles(latest_by_id.withColumns(field_cols), "fields").select(
        "imdb_title_id",
        F.when(fields.isNotNull(), F.struct(*TITLE_ATTRIBUTES)).alias("new"),
        F.lit(True).alias("mentioned"),
    )
    outcome = (
        F.when(
            F.col("new").isNull(),
            F.when(F.col("mentioned"), "held").otherwise("deleted"),
        )
        .when(F.col("old").isNull(), "inserted")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged")
        .otherwise("updated")
    )
    return (
        old.join(new, "imdb_title_id", "full")
        .withColumn("facts", F.coalesce("new", "old"))
        .filter(F.col("facts").isNotNull())
        .select("imdb_title_id", "facts.*", outcome.alias("outcome"))
    )


def get_changed_title_ids(outcomes: DataFrame) -> DataFrame:
    """Return the ids that a merge inserted, updated or deleted."""
    return outcomes.filter(F.col("outcome").isin(*CHANGE_OUTCOMES)).select(
        "imdb_title_id"
    )


def merge_dump(titles: StoredTable, lines: DataFrame) -> DataFrame:
    """Apply a dump's changes to the stored titles and return each title's merge outcome."""
    outcomes = stage(compare_with_dump(titles.read(), lines))
    upserts = outcomes.filter(F.col("outcome").isin("inserted", "updated")).drop(
        "outcome"
    )
    titles.replace_groups(get_changed_title_ids(outcomes), upserts)
    return outcomes
