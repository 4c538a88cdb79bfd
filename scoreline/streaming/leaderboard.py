"""Leaderboard stream: cleaned rounds of each tournament request from its latest fetch.

The latest document per request (season, expected name) is kept in keyed state
(a streaming ``max_by`` on fetch time, then doc id). Each micro-batch receives the
requests whose latest document changed, cleans their rounds exactly as the batch
cleaning does, and replaces those requests' rounds in a versioned rounds table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline import schemas
from scoreline.operators import ingest
from scoreline.sources.streams import document_stream, table_stream
from scoreline.streaming.versioned import VersionedTable, default_base, run_available

REQUEST = ["season", "expected_name"]
ROUND_COLUMNS = ["season", "expected_name", "tournament_id", "player_name", "round_number", "strokes", "score_to_par"]


def latest_documents(docs: DataFrame) -> DataFrame:
    """Per request, the latest-fetched document (ties: larger doc_id)."""
    best = docs.groupBy(*REQUEST).agg(
        F.max_by(F.struct("doc_id", "fetched_at", "events"), F.struct("fetched_at", "doc_id")).alias("_d")
    )
    return best.select(*REQUEST, "_d.doc_id", "_d.fetched_at", "_d.events")


def request_rounds(latest_docs: DataFrame) -> DataFrame:
    """Kept rounds of each request's latest document, with the request columns."""
    rows = ingest.entries(ingest.chosen_event(latest_docs))
    return ingest.clean_rounds(rows, extra=REQUEST).select(*ROUND_COLUMNS)


def replace_requests(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    previous = table.latest(before=batch_id)
    fresh = request_rounds(batch)
    merged = fresh if previous is None else previous.join(
        batch.select(*REQUEST), REQUEST, "left_anti"
    ).unionByName(fresh)
    table.commit(merged, batch_id)


def run_leaderboard_rounds(spark: SparkSession, folder: str, out: str, documents: DataFrame | None = None) -> DataFrame:
    table = VersionedTable(spark, f"{out}/rounds")
    stream = latest_documents(documents or document_stream(spark, folder, "leaderboard"))
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: replace_requests(table, batch, batch_id)
    )
    run_available(writer, f"{out}/_checkpoints/rounds")
    latest = table.latest()
    if latest is None:  # no document yet: the columns without rows
        return request_rounds(spark.createDataFrame([], schemas.DOCUMENT_TABLES["leaderboard_docs"]))
    return latest.select(*ROUND_COLUMNS)


def stream_leaderboard_rounds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleaned rounds per tournament request from the leaderboard documents under ``root``."""
    base = (out or default_base(spark, "leaderboard_rounds", root)).rstrip("/")
    return run_leaderboard_rounds(spark, root, base, table_stream(spark, root, "leaderboard"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their raw names.

def _reference_sql() -> str:
    from scoreline.plans.ingest import _CHOSEN, _KEPT, _to_par

    latest = """
    latest AS (
        SELECT * FROM leaderboard_docs
        QUALIFY row_number() OVER (PARTITION BY season, expected_name ORDER BY fetched_at DESC, doc_id DESC) = 1
    ), """
    chosen = _CHOSEN.replace("{docs}", "latest").replace(
        "SELECT doc_id, CAST(ev.id AS BIGINT) AS tournament_id,", "SELECT doc_id, season, expected_name, CAST(ev.id AS BIGINT) AS tournament_id,"
    ).replace("FROM (SELECT doc_id, ev, unnest(", "FROM (SELECT doc_id, season, expected_name, ev, unnest(")
    return "WITH " + latest + chosen + """
SELECT season, expected_name, tournament_id, player_name, CAST(trim(l.period) AS INTEGER) AS round_number,
       CAST(trunc(l.value) AS INTEGER) AS strokes, """ + _to_par("l.displayValue") + """ AS score_to_par
FROM (SELECT season, expected_name, tournament_id, player_name, unnest(ls) AS l FROM named)
WHERE """ + _KEPT


STREAM_LEADERBOARD_ROUNDS_SQL = _reference_sql()
