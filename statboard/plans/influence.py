"""How central players are in the network of players and the team seasons they played in."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.plans.hockey import SCORING, read_source

#: Share of a node's score that comes from its neighbours.
DAMPING = 0.85
#: How far a score may be from the exact solution, as a share of it.
TOLERANCE = 0.005


def player_influence(scoring: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(playerID, score): PageRank over players and team seasons, linked by games played.

    Players are never linked to each other, so a team season with thousands
    of players has thousands of links, not millions.  A node passes its score
    on in proportion to the games of its links.

    Scores start in proportion to a node's games, with the right total on
    either side, which is close to the solution.  A round gives the team
    seasons their scores from the players and the players theirs from these.
    Links work both ways, so this is a symmetric problem, and Chebyshev's
    steps between the rounds need about a third as many as passing on the
    scores alone.

    Passing scores on shrinks errors relative to a player's games by
    ``damping`` squared or more.  So what a round changes bounds how far its
    scores are from the solution, and the rounds end when that is within
    ``tolerance``.
    """
    links = (
        scoring.where(F.col("playerID").isNotNull() & F.col("tmID").isNotNull())
        .groupBy("playerID", F.struct("tmID", "year").alias("season"))
        .agg(F.sum("GP").alias("games"))
        .where(F.col("games") > 0)
        .checkpoint()
    )
    players = links.groupBy("playerID").agg(F.sum("games").alias("player_games")).checkpoint()
    seasons = links.groupBy("season").agg(F.sum("games").alias("season_games")).checkpoint()
    n_players, total = players.agg(F.count(F.lit(1)), F.sum("player_games")).first()
    nodes = n_players + seasons.count()
    if not nodes:
        return players.select("playerID", F.lit(0.0).alias("score"))
    # The players' scores add up to this much of the whole, whatever the links are.
    base = (1 - damping) / nodes
    share = base * (n_players + damping * (nodes - n_players)) / (1 - damping**2)

    # Of a score, the part that each link carries to the other side.
    shares = links.join(players, "playerID").join(seasons, "season").select(
        "playerID",
        "season",
        (F.col("games") / F.col("player_games")).alias("to_season"),
        (F.col("games") / F.col("season_games")).alias("to_player"),
    )
    shares = shares.checkpoint()
    # Kept once by player and once by season, so no round shuffles the links themselves.
    tasks = int(scoring.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_player = shares.select("playerID", "season", "to_season").repartition(tasks, "playerID").persist(StorageLevel.DISK_ONLY)
    by_season = shares.select("playerID", "season", "to_player").repartition(tasks, "season").persist(StorageLevel.DISK_ONLY)
    scores = players.select(
        "playerID", "player_games", (F.col("player_games") * F.lit(share / total)).alias("score"), F.lit(0.0).alias("step")
    )
    # The middle and half the width of the range that holds all eigenvalues, and the weights of the first step.
    middle, half = 1 - damping**2 / 2, damping**2 / 2
    ratio, kept, gain = half / middle, 0.0, 1 / middle
    while True:
        given = by_player.join(scores.select("playerID", "score"), "playerID").groupBy("season")
        given = given.agg((base + damping * F.sum(F.col("score") * F.col("to_season"))).alias("season_score"))
        got = by_season.join(given, "season").groupBy("playerID")
        got = got.agg((base + damping * F.sum(F.col("season_score") * F.col("to_player"))).alias("passed"))
        change = F.col("passed") - F.col("score")
        step = F.lit(kept) * F.col("step") + F.lit(gain) * change
        scores = scores.select("playerID", "player_games", "score", "step").join(got, "playerID").select(
            "playerID", "player_games", "passed", change.alias("change"), (F.col("score") + step).alias("score"), step.alias("step")
        )
        scores = scores.checkpoint()
        # No passed score is further from the solution than the largest change per game, times the player's games, times this.
        further = damping**2 / (1 - damping**2)
        per_game = F.max(F.abs("change") / F.col("player_games")), F.min(F.col("passed") / F.col("player_games"))
        largest, least = scores.agg(*per_game).first()
        if largest * further <= tolerance * least:
            by_player.unpersist()
            by_season.unpersist()
            return scores.select("playerID", F.col("passed").alias("score"))
        following = 1 / (2 * middle / half - ratio)
        ratio, kept, gain = following, following * ratio, 2 * following / half


def player_influence_at(spark: SparkSession, folder: str) -> DataFrame:
    """The influence of every player of the folder."""
    return player_influence(read_source(spark, folder, SCORING))
