"""Declared schemas of the raw league files and the keyed tables built from them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L, D, S, TS, DT = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType(), T.DateType()


def _struct(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "teams": _struct(
        ("team_id", L), ("league_id", S), ("min_year", L), ("max_year", L),
        ("abbreviation", S), ("nickname", S), ("yearfounded", L), ("city", S),
        ("arena", S), ("arenacapacity", D), ("owner", S), ("generalmanager", S),
        ("headcoach", S), ("ingested_at", TS),
    ),
    "players": _struct(
        ("player_id", L), ("player_name", S), ("team_id", L), ("season", L),
        ("ingested_at", TS),
    ),
    "games": _struct(
        ("game_id", L), ("game_date_est", S), ("game_status_text", S),
        ("home_team_id", L), ("visitor_team_id", L), ("season", L),
        ("team_id_home", L), ("pts_home", D), ("fg_pct_home", D), ("ft_pct_home", D),
        ("fg3_pct_home", D), ("ast_home", D), ("reb_home", D),
        ("team_id_away", L), ("pts_away", D), ("fg_pct_away", D), ("ft_pct_away", D),
        ("fg3_pct_away", D), ("ast_away", D), ("reb_away", D),
        ("home_team_wins", L), ("ingested_at", TS),
    ),
    "games_details": _struct(
        ("game_id", L), ("team_id", L), ("team_abbreviation", S), ("team_city", S),
        ("player_id", L), ("player_name", S), ("start_position", S), ("comment", S),
        ("min", S), ("fgm", D), ("fga", D), ("fg_pct", D), ("fg3m", D), ("ftm", D),
        ("fta", D), ("reb", D), ("ast", D), ("stl", D), ("blk", D), ("tov", D),
        ("pf", D), ("pts", D), ("plus_minus", D), ("ingested_at", TS),
    ),
    "ranking": _struct(
        ("team_id", L), ("league_id", S), ("season_id", L), ("standingsdate", DT),
        ("conference", S), ("team", S), ("g", L), ("w", L), ("l", L), ("w_pct", D),
        ("home_record", S), ("road_record", S), ("returntoplay", D),
    ),
    "matchups": _struct(
        ("request_id", L), ("home_season", L), ("home_team", S), ("away_season", L),
        ("away_team", S),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Columns the load needs, with their Spark SQL type names.
REQUIRED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "teams": [("team_id", "bigint"), ("abbreviation", "string"), ("ingested_at", "timestamp")],
    "players": [
        ("player_id", "bigint"), ("player_name", "string"), ("team_id", "bigint"),
        ("season", "bigint"), ("ingested_at", "timestamp"),
    ],
    "games": [
        ("game_id", "bigint"), ("game_date_est", "string"), ("season", "bigint"),
        ("home_team_id", "bigint"), ("visitor_team_id", "bigint"),
        ("team_id_home", "bigint"), ("team_id_away", "bigint"),
        ("pts_home", "double"), ("pts_away", "double"), ("ingested_at", "timestamp"),
    ],
    "games_details": [
        ("game_id", "bigint"), ("team_id", "bigint"), ("player_id", "bigint"),
        ("team_abbreviation", "string"), ("team_city", "string"), ("player_name", "string"),
        ("pts", "double"), ("reb", "double"), ("ast", "double"), ("ingested_at", "timestamp"),
    ],
}


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child must be a stored ``parent_column``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its key and the references it must satisfy."""

    name: str
    key: tuple[str, ...]
    references: tuple[Reference, ...] = field(default_factory=tuple)
    dropped: tuple[str, ...] = field(default_factory=tuple)


STORED_SPECS: dict[str, TableSpec] = {
    "teams": TableSpec("teams", ("team_id",)),
    "players": TableSpec("players", ("player_id",)),
    "player_seasons": TableSpec(
        "player_seasons",
        ("player_id", "team_id", "season"),
        (Reference("player_id", "players", "player_id"), Reference("team_id", "teams", "team_id")),
    ),
    "games": TableSpec(
        "games",
        ("game_id",),
        (Reference("team_id_home", "teams", "team_id"), Reference("team_id_away", "teams", "team_id")),
        dropped=("home_team_id", "visitor_team_id"),
    ),
    "games_details": TableSpec(
        "games_details",
        ("game_id", "player_id"),
        (
            Reference("game_id", "games", "game_id"),
            Reference("player_id", "players", "player_id"),
            Reference("team_id", "teams", "team_id"),
        ),
        dropped=("team_abbreviation", "team_city", "player_name"),
    ),
}

# Tables in the order a load writes them: parents before children.
LOAD_ORDER = ("teams", "players", "player_seasons", "games", "games_details")


def _stored_schema(table: str) -> T.StructType:
    spec = STORED_SPECS[table]
    fields = [f for f in RAW_SCHEMAS[table].fields if f.name not in spec.dropped and f.name != "ingested_at"]
    if table == "games":
        fields = [T.StructField(f.name, DT if f.name == "game_date_est" else f.dataType, True) for f in fields]
    return T.StructType(fields)


# Layout of the stored keyed tables written by the load.
STORED_SCHEMAS: dict[str, T.StructType] = {
    "teams": _stored_schema("teams"),
    "players": _struct(("player_id", L), ("player_name", S)),
    "player_seasons": _struct(("player_id", L), ("team_id", L), ("season", L)),
    "games": _stored_schema("games"),
    "games_details": _stored_schema("games_details"),
}

# Stored tables written in one folder per value of these columns.
STORED_PARTITIONS: dict[str, tuple[str, ...]] = {"games": ("season",)}
