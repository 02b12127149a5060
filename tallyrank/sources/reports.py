"""Write each ranking report as a single UTF-8 text file with one line per ranked page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.errors import OutputExistsError
from tallyrank.sources.filesystem import Location

# Separator between the title and the rank for each report kind.
REPORT_LABELS = {
    "links": " has rank: ",
    "graph": " has pagerank score: ",
    "listed": " has rank : ",
}


def write_ranking(top_pages: DataFrame, kind: str, path: str) -> None:
    """Write the few ``(place, title, rank)`` rows of a top list in order of place.

    An earlier report is replaced in one step, or left untouched if it already says the same.
    """
    report = Location(top_pages.sparkSession, path)
    if report.is_folder():
        raise OutputExistsError(f"{path} is a folder, but a report is a single file")
    line = F.concat(
        "title", F.lit(REPORT_LABELS[kind]), F.col("rank").cast("string"), F.lit("\n")
    )
    text = "".join(
        line for _, line in sorted(top_pages.select("place", line).collect())
    )
    if not report.exists() or report.read_text() != text:
        report.write_text(text, replace=True)
