"""Check that the job report counts distinct viewers and items without expanding stored rows."""

from reelbook.plans.history_job import History, summarise_outputs
from reelbook.settings import LOG_CUTOFF_SETTINGS
from tests.comparison import assert_rows, get_physical_plan
from tests.tables import frame


def test_report_plan_has_no_expand_node(spark):
    ddl = "type string, viewer_id bigint, imdb_id string, runtime int"
    viewings = [
        ("Film", 1, "a", 90),
        ("Film", 2, None, None),
        ("Series", None, "b", 20),
    ]
    credits = [(*viewings[0], "Cast"), (*viewings[0], "Cast"), (*viewings[0], "Writer")]
    watchlist = frame(spark, ddl, viewings)
    crewlist = frame(spark, f"{ddl}, crew_type string", credits)
    report = summarise_outputs(
        History(watchlist, watchlist, crewlist, LOG_CUTOFF_SETTINGS)
    )
    assert "Expand" not in get_physical_plan(report)
    expected = [
        ("Watchlist", "Film", "All", 2, 2, 1, 90),
        ("Watchlist", "Series", "All", 1, 0, 1, 20),
        ("Crewlist", "Film", "Cast", 2, 1, 1, 180),
        ("Crewlist", "Film", "Writer", 1, 1, 1, 90),
    ]
    assert_rows(report, expected)
