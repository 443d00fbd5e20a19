"""Build street lists from stored name service responses."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    split,
    struct,
    substring_index,
    transform,
)

from flatworth.functions.text import strip_white_space
from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.sizing import pin

log = logging.getLogger(__name__)

_HTTP_OK = 200
_NAMES_PER_PAGE = 10_000


def extract_fetched_streets(responses: DataFrame) -> DataFrame:
    """Extract ``street`` from successful responses: the first comma-separated field of each line after the header."""
    return responses.where(_is_successful_response()).select(
        "fetch_id", explode(_parse_streets_from_body()).alias("street")
    )


def build_street_lists(responses: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the streets and their ``weight`` for each fetch, falling back to the archive for failed fetches.

    ``archive`` must have ``name`` and ``weight`` columns. Fallback rows are flagged with ``from_archive``.
    """
    street_counts = (
        extract_fetched_streets(responses)
        .groupBy("fetch_id", "street")
        .agg(count("*").alias("weight"))
    )
    fetched_streets = street_counts.withColumn("from_archive", lit(False))
    failed_fetches = responses.where(~_is_successful_response()).select("fetch_id")
    log.info("%d calls failed and fall back to the archive", failed_fetches.count())

    # Every failed fetch gets the full archive. Join it in pages so array sizes stay bounded as the archive grows.
    archived_streets = pin(archive.select(col("name").alias("street"), "weight"))
    n_pages = archived_streets.n_rows // _NAMES_PER_PAGE + 1
    page = pmod(F.hash("street"), lit(n_pages)).alias("page")
    archive_pages = archived_streets.frame.groupBy(page).agg(
        collect_list(struct("street", "weight")).alias("streets")
    )
    required_pages = failed_fetches.withColumn(
        "page", explode(sequence(lit(0), lit(n_pages - 1)))
    )
    fallback_streets = join_lookup(
        required_pages, archived_streets.derive(archive_pages), ["page"]
    ).select("fetch_id", inline("streets"))
    return fetched_streets.unionByName(
        fallback_streets.withColumn("from_archive", lit(True))
    )


def _is_successful_response() -> Column:
    return col("http_status").eqNullSafe(_HTTP_OK)


def _parse_streets_from_body() -> Column:
    names = transform(
        split("body", "\n"),
        lambda line: substring_index(strip_white_space(line), ",", 1),
    )
    return F.filter(names, lambda name, line_no: (line_no > 0) & (name != ""))
