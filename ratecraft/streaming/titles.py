"""Keep a stored catalogue current as catalogue lines arrive.

An item's latest delivered line counts, and of a line delivered again its earliest copy, so
an old file that is sent once more never replaces a newer version. Both depend on lines from
any batch. Each batch therefore looks up the few items that its lines touch in the log of all
lines, and replaces just their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import ingest
from ratecraft.operators.joins import join_dimension
from ratecraft.sources.snapshots import Snapshot
from ratecraft.streaming.log import BatchLog
from ratecraft.streaming.ratings import arriving, follow

LINES = "source_file string, line_no bigint, value string, received_at timestamp, item_id bigint"
LINE = ["source_file", "line_no"]


def touched_titles(titles: DataFrame, log: DataFrame, batch: int) -> tuple[DataFrame, DataFrame]:
    """The items that lines of ``batch`` name, and their catalogue rows after it.

    ``titles`` is the catalogue before any line, and ``log`` has all lines so far. An item whose
    only line turns out to be another item's, by an earlier copy, gets its first row back.
    """
    def same(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
        return join_dimension(rows, keys.select(*on).distinct(), on, "left_semi")

    # Any copy of a line may have named an item that the earliest copy no longer does.
    items = same(log, log.filter(F.col("batch") == batch), LINE).filter("item_id IS NOT NULL").select("item_id").distinct()
    lines = same(log, same(log, items, ["item_id"]), LINE)
    counted = ingest.parse_title_lines(ingest.earliest_copies(lines)).filter("item_id IS NOT NULL")
    return items, same(ingest.upsert_titles(same(titles, items, ["item_id"]), counted), items, ["item_id"])


def follow_titles(spark: SparkSession, source: str, titles: DataFrame, folder: str, files: int | None = None) -> Snapshot:
    """Merge newly arrived catalogue lines of ``source`` into the catalogue stored in ``folder``.

    The catalogue starts as ``titles``. Stopped at any point and started again, the job repeats
    at most its last batch, which then gives the same rows.
    """
    log, first, catalogue = BatchLog(spark, f"{folder}/lines", LINES), Snapshot(spark, f"{folder}/first"), \
        Snapshot(spark, f"{folder}/catalogue")
    columns = ["item_id", "title", "genres"]
    if not first.versions():
        first.replace(titles.select(*columns))
    if not catalogue.versions():
        catalogue.replace(first.read())

    def merge(lines: DataFrame, number: int) -> None:
        log.append(ingest.parse_title_lines(lines).select(*[c.split()[0] for c in LINES.split(", ")]), number)
        items, rows = touched_titles(first.read(), log.read(), number)
        kept = join_dimension(catalogue.read(), items, "item_id", "left_anti")
        catalogue.replace(kept.select(*columns).unionByName(rows.select(*columns)))

    follow(arriving(spark, source, files), f"{folder}/checkpoint", merge)
    return catalogue
