"""Input table schemas and the column order of the Watchlist and Crewlist outputs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """An input table column. ``header`` is its CSV/TSV header, if different from ``name``."""

    name: str
    type: str = "string"
    header: str | None = None
    needed: bool = True

    @property
    def file_header(self) -> str:
        return self.header or self.name


@dataclass(frozen=True)
class Layout:
    """An input table schema. ``download_name`` is the name of the exported or downloaded file."""

    name: str
    fields: tuple[Field, ...]
    download_name: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


FILM_LOG = Layout(
    "film_log",
    (
        Field("entry_id", "bigint"),
        Field("viewer_id", "bigint"),
        Field("watch_date", "date", "Date"),
        Field("film_name", header="Name"),
        Field("rating", "double", "Rating"),
        Field("cinema", header="Cinema"),
        Field("first_watch", header="First Watch"),
        Field("imdb", header="IMDb"),
        Field("watched_with", header="With", needed=False),
        Field("logged_at", "timestamp_ntz", needed=False),
    ),
    "Films.csv",
)

SERIES_LOG = Layout(
    "series_log",
    (
        Field("entry_id", "bigint"),
        Field("viewer_id", "bigint"),
        Field("show_name", header="Show"),
        Field("season", "int", "Season"),
        Field("start_date", "date", "Start Date"),
        Field("end_date", "date", "End Date"),
        Field("imdb", header="IMDb"),
        Field("watched_with", header="With", needed=False),
        Field("latest_episode", "int", "Latest Episode"),
        Field("logged_at", "timestamp_ntz", needed=False),
    ),
    "Series.csv",
)

SERIES_EDITS = Layout(
    "series_edits",
    (
        Field("edit_id", "bigint"),
        Field("entry_id", "bigint"),
        Field("viewer_id", "bigint"),
        Field("edit_kind"),
        Field("show_name"),
        Field("season", "int"),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("imdb"),
        Field("watched_with"),
        Field("latest_episode", "int"),
        Field("edited_at", "timestamp_ntz"),
        Field("received_at", "timestamp_ntz"),
    ),
)

TITLE_BASICS = Layout(
    "title_basics",
    (
        Field("tconst"),
        Field("title_type", header="titleType"),
        Field("primary_title", header="primaryTitle"),
        Field("original_title", header="originalTitle", needed=False),
        Field("is_adult", header="isAdult", needed=False),
        Field("start_year", header="startYear"),
        Field("end_year", header="endYear"),
        Field("runtime_minutes", header="runtimeMinutes"),
        Field("genres"),
    ),
    "title.basics.tsv.gz",
)

TITLE_EPISODES = Layout(
    "title_episodes",
    (
        Field("tconst"),
        Field("parent_tconst", header="parentTconst"),
        Field("season_number", header="seasonNumber"),
        Field("episode_number", header="episodeNumber"),
    ),
    "title.episode.tsv.gz",
)

TITLE_RATINGS = Layout(
    "title_ratings",
    (
        Field("tconst"),
        Field("average_rating", header="averageRating"),
        Field("num_votes", header="numVotes", needed=False),
    ),
    "title.ratings.tsv.gz",
)

TITLE_CREW = Layout(
    "title_crew",
    (Field("tconst"), Field("directors"), Field("writers")),
    "title.crew.tsv.gz",
)

TITLE_PRINCIPALS = Layout(
    "title_principals",
    (
        Field("tconst"),
        Field("credit_order", header="ordering", needed=False),
        Field("nconst"),
        Field("category"),
        Field("job_title", header="job", needed=False),
        Field("character_names", header="characters", needed=False),
    ),
    "title.principals.tsv.gz",
)

NAME_BASICS = Layout(
    "name_basics",
    (
        Field("nconst"),
        Field("primary_name", header="primaryName"),
        Field("birth_year", header="birthYear", needed=False),
        Field("death_year", header="deathYear", needed=False),
        Field("primary_profession", header="primaryProfession", needed=False),
    ),
    "name.basics.tsv.gz",
)

TITLE_DUMP_LINES = Layout(
    "title_dump_lines", (Field("line_no", "bigint"), Field("raw_line"))
)

RATING_SNAPSHOTS = Layout(
    "rating_snapshots",
    (
        Field("tconst"),
        Field("dump_date", "date"),
        Field("average_rating"),
        Field("num_votes"),
    ),
)

SHEETS = (FILM_LOG, SERIES_LOG)
DUMPS = (
    TITLE_BASICS,
    TITLE_EPISODES,
    TITLE_RATINGS,
    TITLE_CREW,
    TITLE_PRINCIPALS,
    NAME_BASICS,
)
JOB_INPUTS = (*SHEETS, *DUMPS)

# Schemas of the IMDb dumps after type casting and column pruning.
CATALOG_SCHEMAS = {
    "titles": (
        "imdb_title_id string, imdb_name string, title_start_year int, title_end_year int, "
        "runtime int, genres string, title_type string"
    ),
    "episodes": (
        "imdb_episode_id string, imdb_title_id string, imdb_season int, imdb_episode_number int"
    ),
    "ratings": "imdb_id string, imdb_rating double",
    "crew": "imdb_id string, director_ids string, writer_ids string",
    "cast": "imdb_id string, cast_id string",
    "names": "crew_id string, crew_name string",
}

# Values of the ``type`` and ``crew_type`` columns.
FILM, SERIES = "Film", "Series"
DIRECTOR = "Director"
WRITER = "Writer"
CAST = "Cast"

WATCHLIST_COLUMNS = (
    "type",
    "watch_date",
    "name",
    "my_rating",
    "cinema_flag",
    "first_watch_flag",
    "release_year",
    "runtime",
    "genres",
    "imdb_rating",
    "imdb_title_id",
    "season",
    "episode_number",
    "imdb_episode_id",
    "imdb_title_url",
    "imdb_id",
    "viewer_id",
    "entry_id",
)

CREWLIST_COLUMNS = (
    "type",
    "crew_type",
    "crew_name",
    "crew_id",
    "name",
    "my_rating",
    "cinema_flag",
    "first_watch_flag",
    "runtime",
    "season",
    "episode_number",
    "imdb_title_id",
    "imdb_episode_id",
    "imdb_title_url",
    "imdb_id",
    "viewer_id",
    "entry_id",
)
