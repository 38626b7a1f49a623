"""Which teams and seasons the collector follows.

The watchlist names teams by full name. A name resolves to the teams rows
with exactly that full name (case, spaces and Unicode form matter); when
several ids share a name the largest id wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolved_names(teams: DataFrame, watchlist: DataFrame) -> DataFrame:
    """(full_name, team_id) for every watchlist name that matches a team."""
    names = watchlist.select("full_name").distinct()
    return (teams.select("id", "full_name")
            .join(names, "full_name")
            .groupBy("full_name")
            .agg(F.max("id").alias("team_id")))


def tracked_teams(teams: DataFrame, watchlist: DataFrame) -> DataFrame:
    """(team_id, full_name) of the tracked teams."""
    return resolved_names(teams, watchlist).select("team_id", "full_name")


def resolve_team_ids(teams: DataFrame, watchlist: DataFrame) -> DataFrame:
    """(position, full_name, team_id) per distinct watchlist name.

    position is the smallest position given for the name; sorting by it gives
    the caller's order. A name with no team fails the job with an error that
    names it, so no partial output is produced.
    """
    names = watchlist.groupBy("full_name").agg(F.min("position").alias("position"))
    ids = teams.groupBy("full_name").agg(F.max("id").alias("team_id"))
    # A filter runs even where only some columns, or a count, are asked for.
    unknown = F.raise_error(F.concat(F.lit("unknown team name: "), F.col("full_name")))
    return (names.join(ids, "full_name", "left")
            .filter(F.when(F.col("team_id").isNotNull(), True).otherwise(unknown.cast("boolean")))
            .select("position", "full_name", "team_id"))


def team_requests(teams: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One request per distinct (resolved team_id, season) of the watchlist.

    full_name is the watchlist name as given.
    """
    resolved = resolved_names(teams, watchlist)
    return (watchlist.select("full_name", "season")
            .join(resolved, "full_name")
            .groupBy("team_id", "season")
            .agg(F.min("full_name").alias("full_name"))
            .select("team_id", "full_name", "season"))


@dataclass
class Tracked:
    """The tracked teams, joined with whatever is asked about them.

    They are few, so they are sent to the rows. Rows dealt by team would leave each team's in one task.
    """

    table: DataFrame                # (team_id, full_name)

    def keep(self, df: DataFrame, id_col: str) -> DataFrame:
        """Rows of ``df`` whose ``id_col`` is tracked."""
        ids = self.table.select(F.col("team_id").alias(id_col))
        return df.join(F.broadcast(ids), id_col, "left_semi")

    def named(self, df: DataFrame, id_col: str, out: str = "team_name") -> DataFrame:
        """Rows of ``df`` whose ``id_col`` is tracked, with the team's full name as ``out``."""
        names = self.table.select(F.col("team_id").alias(id_col), F.col("full_name").alias(out))
        return df.join(F.broadcast(names), id_col)

    def with_name(self, df: DataFrame, id_col: str, out: str = "team_name") -> DataFrame:
        """Add the tracked team's full name of ``id_col`` as ``out``."""
        names = self.table.select(F.col("team_id").alias(id_col), F.col("full_name").alias(out))
        return df.join(F.broadcast(names), id_col, "left")


def tracked(teams: DataFrame, watchlist: DataFrame) -> Tracked:
    """The teams that the watchlist names."""
    return Tracked(tracked_teams(teams, watchlist))
