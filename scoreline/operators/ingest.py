"""Flattening and cleaning of landed source documents.

Every step is a column expression over a table of documents: choices that depend
on array position (first final competition, first home side, the expected event)
are made inside the arrays with higher-order functions before anything is
exploded, so ingestion needs no shuffle except where ids are assigned or the
latest fetch of a request is picked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions.expressions import (
    date_prefix,
    nonempty,
    parse_int_strict,
    parse_to_par,
)
from scoreline.functions.ranking import sequence_number

FINAL = "STATUS_FINAL"

# Plausibility limits for a kept round: truncated strokes and implied course par.
STROKES_RANGE = (55, 100)
PAR_RANGE = (69, 73)


def latest_fetch(docs: DataFrame, request: list[str]) -> DataFrame:
    """Keep each request's latest-fetched document (ties: the larger doc_id)."""
    order = Window.partitionBy(*request).orderBy(F.col("fetched_at").desc(), F.col("doc_id").desc())
    return docs.withColumn("_fetch_rank", F.row_number().over(order)).where(F.col("_fetch_rank") == 1).drop(
        "_fetch_rank"
    )


# ---------------------------------------------------------------------------
# League documents.

def team_entries(docs: DataFrame) -> DataFrame:
    """One row per team entry (conference, division, entry), with its document context.

    Positions of each level are kept so that "first in document order" can be used
    as a final tie-break.
    """
    confs = docs.select(
        "doc_id", "season", "fetched_at",
        F.posexplode(F.col("content.standings.groups")).alias("_conf_pos", "_conf"),
    )
    divs = confs.select(
        "doc_id", "season", "fetched_at", "_conf_pos", F.col("_conf.name").alias("conference"),
        F.posexplode(F.col("_conf.groups")).alias("_div_pos", "_div"),
    )
    entries = divs.select(
        "doc_id", "season", "fetched_at", "_conf_pos", "conference", "_div_pos",
        F.col("_div.name").alias("division"),
        F.posexplode(F.col("_div.standings.entries")).alias("_entry_pos", "_entry"),
    )
    team = F.col("_entry.team")
    return entries.select(
        "doc_id", "season", "fetched_at", "_conf_pos", "_div_pos", "_entry_pos",
        team["id"].cast("bigint").alias("team_id"),
        team["abbreviation"].alias("abbreviation"),
        team["displayName"].alias("display_name"),
        team["location"].alias("location"),
        F.when(nonempty(team["nickname"]), team["nickname"]).otherwise(team["name"]).alias("nickname"),
        "conference", "division",
    )


TEAM_COLUMNS = ["team_id", "abbreviation", "display_name", "location", "nickname", "conference", "division"]


def flatten_teams(docs: DataFrame) -> DataFrame:
    """One raw team row per entry of every standings document."""
    return team_entries(docs).select(*TEAM_COLUMNS)


def newest_teams(entries: DataFrame) -> DataFrame:
    """One row per team id: the entry of the greatest season, then latest fetch, larger doc, first in order."""
    rank_key = F.struct(
        F.col("season"), F.col("fetched_at"), F.col("doc_id"),
        -F.col("_conf_pos"), -F.col("_div_pos"), -F.col("_entry_pos"),
    )
    best = entries.groupBy("team_id").agg(F.max_by(F.struct(*TEAM_COLUMNS[1:]), rank_key).alias("_t"))
    return best.select("team_id", *[F.col(f"_t.{c}").alias(c) for c in TEAM_COLUMNS[1:]])


def final_game_candidates(docs: DataFrame) -> DataFrame:
    """Final events of scoreboard documents, home and away on one row, with fetch context.

    A final event lacking a side, a team id or a score stops the job.
    """
    events = docs.select(
        "doc_id", "league_id", "season", "week", "fetched_at",
        F.posexplode(F.col("events")).alias("_event_pos", "_event"),
    )
    comp = F.get(F.col("_event.competitions"), 0)
    finals = events.where(comp["status"]["type"]["name"] == F.lit(FINAL))

    def side(label: str) -> Column:
        return F.get(F.filter(comp["competitors"], lambda c: c["homeAway"] == F.lit(label)), 0)

    home, away = side("home"), side("away")
    return finals.select(
        "doc_id", "fetched_at", "_event_pos",
        F.col("_event.id").cast("bigint").alias("game_id"),
        "season", "week",
        date_prefix(F.col("_event.date")).alias("game_date"),
        parse_int_strict(home["team"]["id"], "home team id").alias("home_team_id"),
        parse_int_strict(away["team"]["id"], "away team id").alias("away_team_id"),
        parse_int_strict(home["score"], "home score", "int").alias("home_score"),
        parse_int_strict(away["score"], "away score", "int").alias("away_score"),
    )


GAME_COLUMNS = [
    "game_id", "season", "week", "game_date", "home_team_id", "away_team_id", "home_score", "away_score",
]


def flatten_games(docs: DataFrame) -> DataFrame:
    """One raw game row per final event of every scoreboard document."""
    return final_game_candidates(docs).select(*GAME_COLUMNS)


# ---------------------------------------------------------------------------
# Leaderboard documents.

def _competitor_counts(events: Column) -> Column:
    return F.transform(
        events, lambda e: F.coalesce(F.size(F.get(e["competitions"], 0)["competitors"]), F.lit(0))
    )


def chosen_event(docs: DataFrame) -> DataFrame:
    """Adds ``_event``: the expected event by exact name, else the one with the largest field.

    The name match takes the first event whose name equals ``expected_name``
    (case-sensitive). Otherwise the first event whose first competition lists the
    most competitors wins. NULL or empty event lists choose nothing (NULL).
    """
    matches = F.transform(F.col("events"), lambda e: F.coalesce(e["name"] == F.col("expected_name"), F.lit(False)))
    match_pos = F.array_position(matches, True).cast("int")
    counts = _competitor_counts(F.col("events"))
    largest_pos = F.array_position(counts, F.array_max(counts)).cast("int")
    pos = F.when(match_pos > 0, match_pos).otherwise(largest_pos)
    return docs.withColumn(
        "_event", F.when(F.coalesce(F.size("events"), F.lit(0)) > 0, F.get(F.col("events"), pos - 1))
    ).where(F.col("_event").isNotNull())


def select_event(docs: DataFrame) -> DataFrame:
    """One row per document with a chosen event: its id, name, date and field size."""
    chosen = chosen_event(docs)
    return chosen.select(
        "doc_id", "season", "expected_name",
        F.col("_event.id").cast("bigint").alias("event_id"),
        F.col("_event.name").alias("event_name"),
        F.col("_event.date").alias("event_date"),
        F.coalesce(F.size(F.get(F.col("_event.competitions"), 0)["competitors"]), F.lit(0))
        .cast("int").alias("n_competitors"),
    )


def flatten_tournaments(chosen: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One raw tournament row per chosen event; ``end_date`` holds the event's own date."""
    return chosen.select(
        *(extra or []),
        F.col("_event.id").cast("bigint").alias("tournament_id"),
        F.col("_event.name").alias("tournament_name"),
        "season",
        date_prefix(F.col("_event.date")).alias("end_date"),
    )


def entries(chosen: DataFrame) -> DataFrame:
    """One row per named competitor of each chosen event, with parsed to-par values."""
    comps = chosen.select(
        "doc_id", "season", "expected_name",
        F.col("_event.id").cast("bigint").alias("tournament_id"),
        F.explode(F.get(F.col("_event.competitions"), 0)["competitors"]).alias("_c"),
    )
    named = comps.where(nonempty(F.col("_c.athlete.displayName")))
    return named.select(
        "doc_id", "season", "expected_name", "tournament_id",
        F.col("_c.athlete.displayName").alias("player_name"),
        F.col("_c.order").alias("finish_position"),
        parse_to_par(F.col("_c.score")).alias("total_to_par"),
        F.transform(
            F.col("_c.linescores"),
            lambda ls: F.struct(
                ls["period"].alias("period"),
                ls["value"].alias("value"),
                parse_to_par(ls["displayValue"]).alias("to_par"),
            ),
        ).alias("linescores"),
    )


ENTRY_COLUMNS = ["tournament_id", "player_name", "finish_position", "total_to_par", "linescores"]


def _strokes(value: Column) -> Column:
    """Strokes as the value truncated toward zero; values far outside any score are NULL."""
    return F.when(F.abs(value) < F.lit(1e6), value.cast("int"))


def _kept(ls: Column) -> Column:
    strokes = _strokes(ls["value"])
    return (
        ls["value"].isNotNull() & ls["to_par"].isNotNull()
        & strokes.between(*STROKES_RANGE)
        & (strokes - ls["to_par"]).between(*PAR_RANGE)
    )


def clean_rounds(entry_rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per kept round of each entry; a kept round without an integer period stops the job."""
    extra = extra or []
    kept = entry_rows.select(
        *extra, "tournament_id", "player_name",
        F.explode(F.filter(F.col("linescores"), _kept)).alias("_ls"),
    )
    return kept.select(
        *extra, "tournament_id", "player_name",
        parse_int_strict(F.col("_ls.period"), "round period", "int").alias("round_number"),
        _strokes(F.col("_ls.value")).alias("strokes"),
        F.col("_ls.to_par").alias("score_to_par"),
    )


def entry_results(entry_rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One result row per entry: source order, strokes over kept rounds (NULL if none), reported to-par."""
    kept = F.filter(F.col("linescores"), _kept)
    total = F.aggregate(kept, F.lit(0), lambda acc, ls: acc + _strokes(ls["value"]))
    return entry_rows.select(
        *(extra or []), "tournament_id", "player_name", "finish_position",
        F.when(F.coalesce(F.size(kept), F.lit(0)) > 0, total).alias("total_strokes"),
        "total_to_par",
    )


def assign_player_ids(entry_rows: DataFrame) -> DataFrame:
    """Distinct competitor names numbered 1..N in code-point order (namesakes share an id)."""
    names = entry_rows.select("player_name").distinct()
    numbered = sequence_number(names, [F.col("player_name").asc()], "player_id")
    return numbered.select("player_id", "player_name")


def attach_player_ids(df: DataFrame, players: DataFrame) -> DataFrame:
    """Replace ``player_name`` by the assigned ``player_id`` (exact name match).

    Neither side is broadcast: Spark judges rows taken out of documents by the size of the
    compressed files, which is far below their own.
    """
    cols = ["player_id" if c == "player_name" else c for c in df.columns]
    return df.join(players.hint("merge"), "player_name", "inner").select(*cols)
