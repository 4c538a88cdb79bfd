"""Streams over landed documents: final results, late landings and restarts."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, duck, spark_rows
from scoreline import schemas
from scoreline.sources.tables import read_table
from scoreline.streaming import leaderboard, scoreboard


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_stream_jobs_match_sql(spark, scratch, dataset):
    root = data_root(dataset)
    con = duck(root)
    out = os.path.join(scratch, f"streams-{dataset}")
    assert_same_rows(scoreboard.stream_final_games_upsert(spark, root, out + "/games"), con,
                     scoreboard.STREAM_FINAL_GAMES_UPSERT_SQL)
    assert_same_rows(scoreboard.stream_standings(spark, root, out + "/standings"), con,
                     scoreboard.STREAM_STANDINGS_SQL)
    assert_same_rows(leaderboard.stream_leaderboard_rounds(spark, root, out + "/rounds"), con,
                     leaderboard.STREAM_LEADERBOARD_ROUNDS_SQL)


def _land(spark, docs, folder, name):
    docs.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_late_landings_and_restart(spark, scratch):
    root = data_root("sf0.01")
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "restart")
    docs = read_table(spark, root, "scoreboard_docs")
    cut = docs.selectExpr("percentile_approx(fetched_at, 0.5)").first()[0]
    # The later fetches land first; the earlier ones arrive in a second wave.
    _land(spark, docs.where(docs.fetched_at >= cut), landing, "wave1")
    first = scoreboard.run_final_games_upsert(spark, landing, out)
    assert first.count() > 0
    _land(spark, docs.where(docs.fetched_at < cut), landing, "wave2")
    final = scoreboard.run_final_games_upsert(spark, landing, out)
    assert_same_rows(final, duck(root), scoreboard.STREAM_FINAL_GAMES_UPSERT_SQL)
    final_rows = spark_rows(final)
    # A restart with nothing new changes nothing and counts nothing twice.
    again = scoreboard.run_final_games_upsert(spark, landing, out)
    assert spark_rows(again) == final_rows


def test_leaderboard_refetch_replaces_rounds(spark, scratch):
    root = data_root("odd")
    landing = os.path.join(scratch, "landing-golf")
    out = os.path.join(scratch, "restart-golf")
    docs = read_table(spark, root, "leaderboard_docs")
    cut = docs.selectExpr("percentile_approx(fetched_at, 0.5)").first()[0]
    _land(spark, docs.where(docs.fetched_at < cut), landing, "wave1")
    leaderboard.run_leaderboard_rounds(spark, landing, out)
    _land(spark, docs.where(docs.fetched_at >= cut), landing, "wave2")
    final = leaderboard.run_leaderboard_rounds(spark, landing, out)
    assert_same_rows(final, duck(root), leaderboard.STREAM_LEADERBOARD_ROUNDS_SQL)


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    from pyspark.sql import functions as F

    from scoreline.operators import ingest
    from scoreline.streaming.versioned import VersionedTable

    root = data_root("sf0.01")
    landing = os.path.join(scratch, "landing-buckets")
    out = os.path.join(scratch, "buckets")
    docs = read_table(spark, root, "scoreboard_docs")
    last = docs.orderBy(F.col("fetched_at").desc(), F.col("doc_id").desc()).select("doc_id").first()[0]
    _land(spark, docs.where(docs.doc_id != last), landing, "wave1")
    scoreboard.run_final_games_upsert(spark, landing, out)
    _land(spark, docs.where(docs.doc_id == last), landing, "wave2")
    final = scoreboard.run_final_games_upsert(spark, landing, out)
    assert_same_rows(final, duck(root), scoreboard.STREAM_FINAL_GAMES_UPSERT_SQL)

    games = VersionedTable(spark, os.path.join(out, "games"), bucket_key="game_id")
    late = ingest.final_game_candidates(docs.where(docs.doc_id == last))
    want = {r[0] for r in late.select(games.bucket_of(F.col("game_id"))).distinct().collect()}
    log = spark.read.parquet(games.log_path)
    newest_batch = log.agg(F.max("batch_id")).first()[0]
    written = {r.bucket for r in log.where(F.col("batch_id") == newest_batch).collect()}
    assert written == want
    assert len(written) < games.buckets


def test_streams_read_a_table_of_part_files(spark, scratch):
    root, split = data_root("sf0.001"), os.path.join(scratch, "part-files")
    for name in ("standings_docs", "scoreboard_docs", "leaderboard_docs"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(f"{split}/{name}.parquet")
    for job in (scoreboard.stream_final_games_upsert, scoreboard.stream_standings, leaderboard.stream_leaderboard_rounds):
        whole, parts = (job(spark, r, f"{scratch}/{job.__name__}-{i}") for i, r in enumerate((root, split)))
        assert whole.count() and spark_rows(whole) == spark_rows(parts)


def test_streams_without_documents_give_no_rows(spark, scratch):
    empty = os.path.join(scratch, "no-documents")
    spark.createDataFrame([], schemas.DOCUMENT_TABLES["scoreboard_docs"]).write.parquet(f"{empty}/scoreboard_docs.parquet")
    assert scoreboard.stream_final_games_upsert(spark, empty, f"{scratch}/no-games").count() == 0
