"""CSV reading, the file sink's options, modes and formats, and the configured job."""

from __future__ import annotations

import os
import tempfile

import pytest

from statboard.plans.job import parse_config, run_job
from statboard.plans.lines import QUARANTINE_REASON, quarantine_split, write_quarantine
from statboard.plans.seasons import write_seasons
from statboard.sources.scratch import shared_folder


def _write_text(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_job_config_fails_before_reading(spark):
    missing = {"source": {"scoring_path": "/nonexistent/a.csv"}, "product": {"final_df": "out/"}}
    with pytest.raises(ValueError):
        run_job(spark, missing)
    good_sources = {k: "/nonexistent/x.csv" for k in
                    ("scoring_path", "master_path", "awards_players_path", "team_path")}
    with pytest.raises(ValueError):
        run_job(spark, {"source": good_sources, "product": {"final_df": "out/"}}, route="rdd")
    with pytest.raises(ValueError):
        run_job(spark, {"source": good_sources, "product": {"final_df": {"path": "o", "format": "avro"}}})
    with pytest.raises(ValueError):
        run_job(spark, {"source": good_sources})


def test_job_config_defaults(spark):
    sources = {k: f"{k}.csv" for k in ("scoring_path", "master_path", "awards_players_path", "team_path")}
    bare = parse_config({"source": sources, "product": {"final_df": "out/"}})
    assert (bare.product.format, bare.product.options) == ("csv", {"header": True})
    upper = parse_config({"source": sources, "product": {"final_df": {"path": "o", "format": "CSV"}}}, "SQL")
    assert (upper.product.format, upper.product.options, upper.route) == ("csv", {}, "sql")


def test_a_season_without_lines_any_more_is_emptied(spark):
    lines = spark.createDataFrame([("p", 2001, "2"), ("q", 2001, "3"), ("p", 2002, "4")], "playerID string, year int, G string")
    path = shared_folder(spark, "seasons")
    write_seasons(lines, path)
    write_seasons(lines.where("year = 2001 AND playerID = 'q'"), path, [2001])
    read = lambda: sorted(tuple(r) for r in spark.read.parquet(path).select("year", "playerID", "lines", "goals").collect())
    assert read() == [(2001, "q", 1, 3.0), (2002, "p", 1, 4.0)]
    write_seasons(lines.where("year = 1900"), path, [2002])
    assert read() == [(2001, "q", 1, 3.0)]


def test_quarantine_holds_bad_lines_with_a_reason_or_none(spark):
    for goals, bad in ((["3", None, "x", "3\n"], ["3\n", "x"]), (["3", None], [])):
        lines = spark.createDataFrame([(g,) for g in goals], "G string")
        clean, quarantine = write_quarantine(quarantine_split(lines), shared_folder(spark, "quarantine"))
        assert spark.read.parquet(clean).count() == len(goals) - len(bad)
        found = spark.read.parquet(quarantine).select("G", "reason").collect()
        assert sorted(r.G for r in found) == bad and all(r.reason == QUARANTINE_REASON for r in found)
