"""Small tables written for these tests: five invented people and three invented teams.

One person never played though known by all three ids, one has a single name,
and one has a name of three words.  A team is renamed, and a team season is
listed twice.
"""

from __future__ import annotations

PERSONS_SCHEMA = "playerID string, coachID string, hofID string, firstName string, lastName string"
TEAMS_SCHEMA = "tmID string, name string, year int"
SCORING_SCHEMA = "playerID string, year int, tmID string, G string"
AWARDS_SCHEMA = "playerID string, award string, year int"

PERSONS = [
    ("hallbe01", None, "hallbe1h", "Berit", "Halloran"),
    ("idlepa01", "idlepa1c", "idlepa1h", "Pax", "Idle  "),
    (None, None, "zemami1h", "Mirka", "de Zema"),
    ("sandri02", None, None, None, "Sandoval"),
    (None, "quisol1c", "quisol1h", "Olav", "Quist"),
]
TEAMS = [
    ("NOR", "Northgate Owls", 1988),
    ("NOR", "Gate City Owls", 1991),
    ("PIK", "Pike Harbor", 1988),
    ("PIK", "Pike Harbor", 1988),
    ("LUM", "Lumen", 1990),
]
SCORING = [
    ("zemami1h", 1990, "LUM", "12"),
    ("hallbe01", 1988, "NOR", "11"),
    ("quisol1c", 1988, "PIK", "9"),
    ("zemami1h", 1991, "LUM", "8"),
    ("hallbe01", 1990, "LUM", "6"),
    ("zemami1h", 1991, "NOR", "5"),
    ("sandri02", 1991, "PIK", "2"),
    ("hallbe01", 1991, "NOR", "0"),
]
AWARDS = [
    ("quisol1c", "Golden Stick", 1988),
    ("quisol1c", "Iron Glove", 1989),
    ("sandri02", "Golden Stick", 1991),
    ("hallbe01", "Iron Glove", 1988),
    ("nobody00", "Iron Glove", 1990),
]

BOARD = [
    ("Mirka de Zema", 0, 25, ["Lumen", "Northgate Owls"]),
    ("Berit Halloran", 1, 17, ["Lumen", "Northgate Owls"]),
    ("Olav Quist", 2, 9, ["Pike Harbor"]),
    ("Sandoval", 1, 2, ["Pike Harbor"]),
    ("Pax Idle", 0, 0, []),
]


def frames(spark, persons=None, teams=None, scoring=None, awards=None):
    """The four tables as DataFrames, each replaceable by other rows."""
    return (
        spark.createDataFrame(PERSONS if persons is None else persons, PERSONS_SCHEMA),
        spark.createDataFrame(SCORING if scoring is None else scoring, SCORING_SCHEMA),
        spark.createDataFrame(TEAMS if teams is None else teams, TEAMS_SCHEMA),
        spark.createDataFrame(AWARDS if awards is None else awards, AWARDS_SCHEMA),
    )
