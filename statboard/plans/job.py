"""The configured whole job: four CSV sources in, one leaderboard file out.

A config has the shape::

    source:
      scoring_path: ...        # stat lines
      master_path: ...         # people
      awards_players_path: ... # awards won
      team_path: ...           # team seasons
    product:
      final_df:                # or a bare path: headered CSV
        path: out/
        format: csv            # any built-in format, any case
        mode: overwrite
        options: {header: true}

The whole config is checked before any source is read.  Sources are read
as headered CSV with every column as text; the result is written as one
data file, with array columns flattened to text for CSV only.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from statboard.plans.leaderboard import leaderboard
from statboard.plans.sql import leaderboard_sql
from statboard.sources.files import FORMATS, SAVE_MODES, read_csv_text, write_table

SOURCE_KEYS = ("scoring_path", "master_path", "awards_players_path", "team_path")
# The product's columns, in the order they are written.
OUTPUT_COLUMNS = ("Name", "Awards", "Goals", "Teams")
# Routes to the same answer: the DataFrame operators or the SQL steps.
ROUTES = {"dataframe": "dataframe", "df": "dataframe", "1": "dataframe", "sql": "sql", "2": "sql"}


@dataclass(frozen=True)
class Product:
    path: str
    format: str = "csv"
    mode: str = "overwrite"
    options: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class JobConfig:
    sources: Mapping[str, str]
    product: Product
    route: str


def parse_config(config: Mapping[str, object], route: str | int = "dataframe") -> JobConfig:
    """Check a loaded config and normalize it; raise ``ValueError`` if bad."""
    if not isinstance(config, Mapping):
        raise ValueError("config must be a mapping")
    chosen = ROUTES.get(str(route).lower())
    if chosen is None:
        raise ValueError(f"unknown route {route!r}; expected one of {sorted(set(ROUTES.values()))}")
    source = config.get("source")
    if not isinstance(source, Mapping):
        raise ValueError("config lacks a 'source' mapping")
    missing = [k for k in SOURCE_KEYS if not isinstance(source.get(k), str) or not source.get(k)]
    if missing:
        raise ValueError(f"config source lacks {missing}")
    product = config.get("product")
    if not isinstance(product, Mapping) or "final_df" not in product:
        raise ValueError("config lacks 'product.final_df'")
    final = product["final_df"]
    if isinstance(final, str):
        out = Product(path=final, options={"header": True})
    elif isinstance(final, Mapping):
        if not isinstance(final.get("path"), str) or not final.get("path"):
            raise ValueError("config product.final_df lacks a path")
        options = final.get("options") or {}
        if not isinstance(options, Mapping):
            raise ValueError("config product.final_df.options must be a mapping")
        out = Product(
            path=final["path"],
            format=str(final.get("format") or "csv").lower(),
            mode=str(final.get("mode") or "overwrite").lower(),
            options=dict(options),
        )
    else:
        raise ValueError("config product.final_df must be a path or a mapping")
    if out.format not in FORMATS:
        raise ValueError(f"unknown format {out.format!r}; expected one of {FORMATS}")
    if out.mode not in SAVE_MODES:
        raise ValueError(f"unknown mode {out.mode!r}; expected one of {SAVE_MODES}")
    return JobConfig(sources={k: source[k] for k in SOURCE_KEYS}, product=out, route=chosen)


def build_result(spark: SparkSession, job: JobConfig) -> DataFrame:
    """Read the four sources as text and build the leaderboard, lazily."""
    scoring = read_csv_text(spark, job.sources["scoring_path"])
    persons = read_csv_text(spark, job.sources["master_path"])
    awards = read_csv_text(spark, job.sources["awards_players_path"])
    teams = read_csv_text(spark, job.sources["team_path"])
    if job.route == "sql":
        return leaderboard_sql(spark, persons, scoring, teams, awards)
    return leaderboard(persons, scoring, teams, awards)


def run_job(spark: SparkSession, config: Mapping[str, object], route: str | int = "dataframe") -> str:
    """Validate ``config``, compute the leaderboard and write the product.

    Returns the output folder, which holds exactly one data file.
    """
    job = parse_config(config, route)
    result = build_result(spark, job)
    product = job.product
    write_table(
        result,
        product.path,
        format=product.format,
        mode=product.mode,
        options=product.options,
        columns=OUTPUT_COLUMNS,
        single_file=True,
        ordered=True,
    )
    return product.path
