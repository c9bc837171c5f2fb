"""Column roles of the hockey tables, and how to read them.

The operators are schema-agnostic; a :class:`LeaderboardSpec` says which
column plays which role.  :data:`HOCKEY` is the career-goal preset and
:data:`ASSISTS` ranks by assists instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.functions.columns import to_number

# The landing zone's tables, one Parquet file (or folder) each.
PERSONS = "persons"
TEAM_SEASONS = "team_seasons"
SCORING = "scoring"
AWARDS = "awards_players"
REVISIONS = "scoring_revisions"

# The stat-line columns and their types.
SCORING_TYPES = {
    "playerID": "string",
    "year": "int",
    "stint": "int",
    "tmID": "string",
    "lgID": "string",
    "pos": "string",
    "GP": "int",
    "G": "string",
    "A": "int",
    "Pts": "int",
    "PIM": "int",
    "PPG": "int",
    "SHG": "int",
    "GWG": "int",
    "SOG": "int",
    "loaded_at": "timestamp",
}

# The columns that identify one stat line.
LINE_KEY = ("playerID", "year", "stint", "tmID")


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing-zone table, ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LeaderboardSpec:
    """Which columns of the four inputs play which role in a leaderboard.

    * entities: ``entity_ids`` (first present wins) and ``entity_names``.
    * facts: ``fact_key`` points at an entity id, ``fact_value`` is summed
      (read from text when ``value_is_text``), ``fact_label_key`` points at
      the dimension.
    * dimension: ``dim_key`` to ``dim_label``, one label per key chosen by
      the lowest ``dim_order`` (read as an integer), then the lowest label.
    * occurrences: rows counted per ``occurrence_key``.
    """

    entity_ids: tuple[str, ...] = ("playerID", "coachID", "hofID")
    entity_names: tuple[str, ...] = ("firstName", "lastName")
    fact_key: str = "playerID"
    fact_value: str = "G"
    value_is_text: bool = True
    fact_label_key: str = "tmID"
    dim_key: str = "tmID"
    dim_label: str = "name"
    dim_order: str | None = "year"
    occurrence_key: str = "playerID"
    name_col: str = "Name"
    count_col: str = "Awards"
    total_col: str = "Goals"
    labels_col: str = "Teams"
    total_type: str = "int"

    def value(self) -> Column:
        """The summed quantity of one fact row."""
        if self.value_is_text:
            return to_number(F.col(self.fact_value).cast("string"))
        return F.col(self.fact_value).try_cast("double")

    def dim_order_value(self) -> list[Column]:
        if self.dim_order is None:
            return []
        return [F.col(self.dim_order).cast("string").try_cast("bigint")]


HOCKEY = LeaderboardSpec()
ASSISTS = LeaderboardSpec(
    fact_value="A", value_is_text=False, total_col="Assists", total_type="bigint"
)


# Check statements in DuckDB's SQL dialect over views named like the
# tables.  They state independently what the jobs compute and are used by
# the tests as oracles; they are not used to compute anything.
PEOPLE_SQL = (
    "SELECT coalesce(playerID, coachID, hofID) AS masterId, "
    "trim(concat_ws(' ', firstName, lastName), ' ') AS userName FROM persons"
)
TEAM_NAMES_SQL = (
    "SELECT tmID, name FROM team_seasons QUALIFY row_number() OVER "
    "(PARTITION BY tmID ORDER BY year ASC NULLS FIRST, name ASC NULLS FIRST) = 1"
)
GOAL_VALUE_SQL = (
    "CASE WHEN regexp_full_match(trim(G, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "THEN CAST(trim(G, ' ') AS DOUBLE) END"
)
CAREER_SQL = f"""
WITH people AS ({PEOPLE_SQL}),
team_names AS ({TEAM_NAMES_SQL}),
goal_lines AS (SELECT playerID, tmID, {GOAL_VALUE_SQL} AS g FROM scoring),
award_counts AS (SELECT playerID, count(*) AS Awards FROM awards_players GROUP BY playerID),
groups AS (SELECT masterId, min(userName) AS Name, count(*) AS n FROM people GROUP BY masterId),
totals AS (
  SELECT l.playerID, sum(g) AS total,
         list_sort(list(DISTINCT t.name) FILTER (WHERE t.name IS NOT NULL)) AS Teams
  FROM goal_lines l LEFT JOIN team_names t USING (tmID) GROUP BY l.playerID),
career AS (
  SELECT g.masterId, g.Name, coalesce(a.Awards, 0) AS Awards,
         CAST(trunc(coalesce(t.total * g.n, 0)) AS BIGINT) AS Goals,
         coalesce(t.Teams, []) AS Teams
  FROM groups g
  LEFT JOIN totals t ON t.playerID = g.masterId
  LEFT JOIN award_counts a ON a.playerID = g.masterId)
"""
