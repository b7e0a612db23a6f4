"""Normalising load: raw teams, roster, games and box scores into five keyed tables.

Rules, applied in this order for every table:

1. Nulls are filled by type (numbers 0, text '') before any key is checked.
2. Rows whose referenced ids are not stored are rejected (``missing_parent``);
   a rejected row never claims its key.
3. Among the remaining rows, the earliest-ingested row of a key wins; later
   deliveries never replace it (``duplicate_key``).
4. Rows whose key is already stored are skipped, so running the load again,
   or on further raw rows, only inserts.

Parents are written before children (teams, players, player_seasons, games,
games_details), and each child is checked against what is stored.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.dates import exact_date
from courtside.functions.fill import fill_nulls_by_type
from courtside.operators.dedupe import first_per_key
from courtside.operators.integrity import all_true, has_parent, keep_with_parents, rows_with_absent_key
from courtside.schema import LOAD_ORDER, RAW_SCHEMAS, STORED_PARTITIONS, STORED_SCHEMAS, STORED_SPECS
from courtside.sources.raw import RawTables
from courtside.sources.tables import ParquetStore


# Columns that a load leaves out of its rows, unless it stores their arrival time with them.
ARRIVAL = ("ingested_at",)


# ---------------------------------------------------------------- teams
def load_teams(raw_teams: DataFrame, left_out: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """One row per team id: the earliest-delivered row, nulls filled, values untouched."""
    filled = fill_nulls_by_type(raw_teams)
    return first_per_key(filled, ["team_id"], ["ingested_at"]).drop(*left_out)


# ---------------------------------------------------------------- players
def roster_names(raw_players: DataFrame) -> DataFrame:
    """Name of every roster player id, from its earliest-ingested roster row."""
    roster = fill_nulls_by_type(raw_players.select("player_id", "player_name", "ingested_at"))
    return first_per_key(roster, ["player_id"], ["ingested_at"]).select("player_id", "player_name")


def first_box_score_name(raw_details: DataFrame) -> DataFrame:
    """First delivered box-score name of each player id (ties: smaller game id)."""
    rows = fill_nulls_by_type(raw_details.select("player_id", "player_name", "ingested_at", "game_id"))
    return first_per_key(rows, ["player_id"], ["ingested_at", "game_id"]).select("player_id", "player_name")


def player_backfill(raw_players: DataFrame, raw_details: DataFrame) -> DataFrame:
    """Players seen in box scores but on no roster row, with their first box-score name.

    Every box-score row counts, including rows the box-score load rejects.
    """
    on_roster = raw_players.select("player_id")
    return first_box_score_name(raw_details).join(on_roster, "player_id", "left_anti")


def load_players(raw_players: DataFrame, raw_details: DataFrame) -> DataFrame:
    """One name per player id: roster names first, then box-score-only players."""
    return roster_names(raw_players).unionByName(player_backfill(raw_players, raw_details))


# ---------------------------------------------------------------- player seasons
def load_player_seasons(raw_players: DataFrame, teams: DataFrame, left_out: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """Distinct (player, team, season) roster triples whose team is stored."""
    triples = fill_nulls_by_type(raw_players.select("player_id", "team_id", "season", "ingested_at"))
    kept = keep_with_parents(triples, [("team_id", teams, "team_id", True)])
    return kept.groupBy("player_id", "team_id", "season").agg(F.min("ingested_at").alias("ingested_at")).drop(*left_out)


# ---------------------------------------------------------------- games
def game_candidates(raw_games: DataFrame) -> DataFrame:
    """Filled raw game rows without the two repeated team-id columns."""
    return fill_nulls_by_type(raw_games).drop(*STORED_SPECS["games"].dropped)


def valid_games(raw_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Filled game rows whose home and away teams are stored."""
    return keep_with_parents(
        game_candidates(raw_games),
        [("team_id_home", teams, "team_id", True), ("team_id_away", teams, "team_id", True)],
    )


def shape_games(first_rows: DataFrame, left_out: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """Stored layout: the date parsed from exact yyyy-MM-dd text."""
    return first_rows.withColumn("game_date_est", exact_date("game_date_est")).drop(*left_out)


def load_games(raw_games: DataFrame, teams: DataFrame, left_out: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """One row per game id: its earliest valid row, with a parsed date."""
    return shape_games(first_per_key(valid_games(raw_games, teams), ["game_id"], ["ingested_at"]), left_out)


# ---------------------------------------------------------------- box scores
def detail_candidates(raw_details: DataFrame) -> DataFrame:
    return fill_nulls_by_type(raw_details)


def foreign_key_filter(
    raw_details: DataFrame, games: DataFrame, players: DataFrame | None, teams: DataFrame
) -> DataFrame:
    """Filled box-score rows whose game, player and team are stored (no deduplication).

    Without ``players`` their check is left out: players derived from these
    very box scores hold every id in them.

    The team check is a broadcast of the bounded franchise list; the game
    and player checks are shuffled semi joins that hash the parents' keys.
    """
    parents = [("team_id", teams, "team_id", True), ("game_id", games, "game_id", False)]
    if players is not None:
        parents.insert(1, ("player_id", players, "player_id", False))
    return keep_with_parents(detail_candidates(raw_details), parents).select(*raw_details.columns)


def load_games_details(
    raw_details: DataFrame,
    games: DataFrame,
    players: DataFrame | None,
    teams: DataFrame,
    left_out: tuple[str, ...] = ARRIVAL,
) -> DataFrame:
    """One row per (game, player): the earliest valid delivery, nulls filled."""
    kept = foreign_key_filter(raw_details, games, players, teams).drop(*STORED_SPECS["games_details"].dropped)
    return first_per_key(kept, ["game_id", "player_id"], ["ingested_at"]).drop(*left_out)


# ---------------------------------------------------------------- insert if absent
def insert_if_absent(stored_games: DataFrame, new_raw_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Rows of a new game batch to append: parents present, key absent, first per key."""
    fresh = rows_with_absent_key(valid_games(new_raw_games, teams), stored_games, ["game_id"])
    return shape_games(first_per_key(fresh, ["game_id"], ["ingested_at"]))


# ---------------------------------------------------------------- all tables, lazily
class StoredTables:
    """The five keyed tables, derived lazily from raw files or read from a store.

    A table is only planned when a job asks for it, so a job that needs the
    stored games alone never plans the box-score load.
    """

    NAMES = LOAD_ORDER

    def __init__(self, raw: RawTables | None = None, store: ParquetStore | None = None, **tables: DataFrame):
        self._raw = raw
        self._store = store
        self._tables: dict[str, DataFrame] = dict(tables)

    @classmethod
    def from_raw(cls, raw: RawTables) -> "StoredTables":
        return cls(raw=raw)

    @classmethod
    def from_store(cls, store: ParquetStore) -> "StoredTables":
        return cls(store=store)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._derive(name)
        return self._tables[name]

    def key_set(self, name: str) -> DataFrame:
        """The distinct key values of a stored parent table, for parent checks.

        Derived from raw files without choosing the first row per key (which
        cannot change the set of keys), so a parent check costs one
        map-side-combined distinct instead of a full deduplication.
        """
        raw = self._raw
        if raw is None:
            return self.table(name).select(*STORED_SPECS[name].key)
        if name == "teams":
            return fill_nulls_by_type(raw.teams.select("team_id")).distinct()
        if name == "players":
            ids = raw.players.select("player_id").unionByName(raw.games_details.select("player_id"))
            return fill_nulls_by_type(ids).distinct()
        if name == "games":
            return valid_games(raw.games, self.key_set("teams")).select("game_id").distinct()
        return self.table(name).select(*STORED_SPECS[name].key)

    def arrivals(self, name: str) -> DataFrame | None:
        """Keys in a store with the arrival time of the row that holds them; none without a store."""
        if self._store is None:
            return None
        columns = [*STORED_SPECS[name].key, *ARRIVAL]
        return self._store.read(name, T.StructType([RAW_SCHEMAS["players" if name == "player_seasons" else name][c] for c in columns]))

    def _derive(self, name: str) -> DataFrame:
        if self._store is not None:
            return self._store.read(name, STORED_SCHEMAS[name])
        raw = self._raw
        if raw is None:
            raise KeyError(name)
        if name == "teams":
            return load_teams(raw.teams)
        if name == "players":
            return load_players(raw.players, raw.games_details)
        if name == "player_seasons":
            return load_player_seasons(raw.players, self.key_set("teams"))
        if name == "games":
            return load_games(raw.games, self.key_set("teams"))
        if name == "games_details":
            return load_games_details(raw.games_details, self.key_set("games"), None, self.key_set("teams"))
        raise KeyError(name)

    teams = property(lambda self: self.table("teams"))
    players = property(lambda self: self.table("players"))
    player_seasons = property(lambda self: self.table("player_seasons"))
    games = property(lambda self: self.table("games"))
    games_details = property(lambda self: self.table("games_details"))


def league_store(spark: SparkSession, target: str) -> ParquetStore:
    """The folder of stored league tables, with games in one folder per season."""
    return ParquetStore(spark, target, STORED_PARTITIONS)


def stored_from_dir(spark: SparkSession, data_dir: str) -> StoredTables:
    return StoredTables.from_raw(RawTables.read(spark, data_dir))


# ---------------------------------------------------------------- rejects
def _row_key(cols: list[str]):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


# Copies re-expanded per task when listing rejected duplicates.
REJECT_EXPANSION_CHUNK = 100_000


def _rejected_duplicates(valid: DataFrame, key: list[str], holders: DataFrame | None = None) -> DataFrame:
    """Valid rows that lose their key to an earlier (or identical) row, one row each.

    ``holders`` has the arrival time of the row that holds each key, which an
    earlier load may have stored.  Without it, the first of ``valid`` does.

    Copies are first collapsed to a count per (key, ingested_at), which is
    combined on the map side.  The losers are re-expanded from those counts
    in chunks of at most ``REJECT_EXPANSION_CHUNK`` rows; the chunk rows (one
    per chunk) are spread over tasks first, so even a key delivered a huge
    number of times is listed by many tasks in parallel.
    """
    counts = valid.groupBy(*key, "ingested_at").agg(F.count(F.lit(1)).alias("_n"))
    if holders is None:
        holders = counts.groupBy(*key).agg(F.min("ingested_at").alias("ingested_at"))
    holds = F.col("ingested_at").eqNullSafe(F.col("_held_at"))
    losers = counts.join(holders.withColumnRenamed("ingested_at", "_held_at"), key).withColumn(
        "_lost", F.col("_n") - holds.cast("int")
    ).filter(F.col("_lost") > 0)
    chunk = F.lit(REJECT_EXPANSION_CHUNK)
    chunks = losers.select(
        _row_key(key).alias("row_key"),
        "ingested_at",
        "_lost",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_lost") - 1) / chunk).cast("int"))).alias("_chunk"),
    ).withColumn("_size", F.least(chunk, F.col("_lost") - F.col("_chunk") * chunk))
    spread = chunks.repartition("row_key", "ingested_at", "_chunk")
    return spread.select(
        "row_key", "ingested_at", F.explode(F.sequence(F.lit(1), F.col("_size").cast("int"))).alias("_copy")
    ).drop("_copy")


def _rejects(stored: StoredTables, table: str, flagged: DataFrame, flags: list[str]) -> DataFrame:
    key, ok = list(STORED_SPECS[table].key), all_true(flags)
    missing = flagged.filter(~ok).select(_row_key(key).alias("row_key"), "ingested_at")
    dupes = _rejected_duplicates(flagged.filter(ok).select(*key, "ingested_at"), key, stored.arrivals(table))
    return (
        missing.withColumn("reason", F.lit("missing_parent"))
        .unionByName(dupes.withColumn("reason", F.lit("duplicate_key")))
        .select(F.lit(table).alias("table_name"), "row_key", "ingested_at", "reason")
    )


def load_rejects(raw: RawTables, stored: StoredTables) -> DataFrame:
    """Every raw row the load does not store, with its key, arrival time and reason."""
    teams = fill_nulls_by_type(raw.teams.select("team_id", "ingested_at"))
    roster = has_parent(
        fill_nulls_by_type(raw.players.select("player_id", "team_id", "season", "ingested_at")),
        "team_id", stored.teams, "team_id", "_team_ok", small=True,
    )
    games = fill_nulls_by_type(raw.games.select("game_id", "team_id_home", "team_id_away", "ingested_at"))
    games = has_parent(games, "team_id_home", stored.teams, "team_id", "_home_ok", small=True)
    games = has_parent(games, "team_id_away", stored.teams, "team_id", "_away_ok", small=True)
    details = fill_nulls_by_type(raw.games_details.select("game_id", "player_id", "team_id", "ingested_at"))
    details = has_parent(details, "team_id", stored.teams, "team_id", "_team_ok", small=True)
    details = has_parent(details, "player_id", stored.players, "player_id", "_player_ok")
    details = has_parent(details, "game_id", stored.games, "game_id", "_game_ok")
    return (
        _rejects(stored, "teams", teams, [])
        .unionByName(_rejects(stored, "player_seasons", roster, ["_team_ok"]))
        .unionByName(_rejects(stored, "games", games, ["_home_ok", "_away_ok"]))
        .unionByName(_rejects(stored, "games_details", details, ["_team_ok", "_player_ok", "_game_ok"]))
    )


def quarantine_rejects(store: ParquetStore, rejects: DataFrame) -> None:
    """Add rejected rows to the ``load_rejects`` table, except those that it lists already.

    The table only grows.  A row that is offered again and stored once its
    parent has come stays listed as rejected at first.
    """
    if store.exists("load_rejects"):
        listed = store.read("load_rejects", rejects.schema).select("table_name", "row_key", "ingested_at").distinct()
        same = [rejects[c].eqNullSafe(listed[c]) for c in listed.columns]
        rejects = rejects.join(listed, same, "left_anti")
    store.append("load_rejects", rejects)


# ---------------------------------------------------------------- the load job
@dataclass(frozen=True)
class ArrivalWindow:
    """Restricts the fact tables (games, box scores) to rows ingested in [start, end)."""

    start: _dt.datetime | None = None
    end: _dt.datetime | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        if self.start is not None:
            df = df.filter(F.col("ingested_at") >= F.lit(self.start))
        if self.end is not None:
            df = df.filter(F.col("ingested_at") < F.lit(self.end))
        return df


def check_raw_schemas_or_raise(raw: RawTables) -> None:
    from courtside.plans.quality import raw_schema_problems

    problems = raw_schema_problems(raw)
    if problems:
        raise ValueError("raw tables do not fit the load: " + "; ".join(problems))


def normalising_load(
    spark: SparkSession,
    raw: RawTables,
    target: str,
    window: ArrivalWindow | None = None,
    quarantine: bool = False,
) -> DataFrame:
    """Load ``raw`` into the stored tables under ``target`` and report the result.

    Creates the target and its five tables when absent, writes them parents
    first, inserts only absent keys and never updates a stored row.  Teams
    and roster rows are offered whole each time (inserting nothing already
    stored); ``window`` limits which game and box-score deliveries are
    offered, for incremental loads.  With ``quarantine`` the offered rows that
    are not stored are added to the ``load_rejects`` table beside the others.
    Stored rows keep their arrival time, which tells them from such rows.

    Returns one row per table: ``table_name``, ``stored_rows`` after the run
    and ``added_rows`` inserted by this run.
    """
    check_raw_schemas_or_raise(raw)
    window = window or ArrivalWindow()
    raw = RawTables(
        raw.teams, raw.players, window.apply(raw.games), window.apply(raw.games_details), data_dir=raw.data_dir
    )
    store = league_store(spark, target)
    added: dict[str, int] = {}

    def keys(name: str) -> DataFrame:
        return store.read(name, STORED_SCHEMAS[name]).select(*STORED_SPECS[name].key)

    added["teams"] = store.insert_absent("teams", load_teams(raw.teams, ()), ["team_id"])
    added["players"] = store.insert_absent("players", load_players(raw.players, raw.games_details), ["player_id"])
    added["player_seasons"] = store.insert_absent(
        "player_seasons", load_player_seasons(raw.players, keys("teams"), ()), list(STORED_SPECS["player_seasons"].key)
    )
    added["games"] = store.insert_absent("games", load_games(raw.games, keys("teams"), ()), ["game_id"])
    # Players are looked up by their distinct ids; whole box scores only meet them if some id is not stored.
    ids = fill_nulls_by_type(raw.games_details.select("player_id")).distinct()
    all_stored = rows_with_absent_key(ids, keys("players"), ["player_id"]).isEmpty()
    added["games_details"] = store.insert_absent(
        "games_details",
        load_games_details(raw.games_details, keys("games"), None if all_stored else keys("players"), keys("teams"), ()),
        ["game_id", "player_id"],
    )
    if quarantine:
        quarantine_rejects(store, load_rejects(raw, StoredTables.from_store(store)))

    counts = [(t, store.count(t), added[t]) for t in LOAD_ORDER]
    return spark.createDataFrame(counts, "table_name string, stored_rows long, added_rows long")


# ---------------------------------------------------------------- standings
def keyless_standings_load(spark: SparkSession, raw_ranking: DataFrame, target: str) -> DataFrame:
    """Append filled standings snapshots to the keyless ``ranking`` table under ``target``.

    No key and no deduplication: a second run appends every row again.
    """
    store = ParquetStore(spark, target)
    rows = fill_nulls_by_type(raw_ranking)
    store.create_if_absent("ranking", rows.schema)
    store.append("ranking", rows)
    return store.read("ranking", rows.schema)


# ---------------------------------------------------------------- jobs
# Deliveries before this instant form the first arrival of the incremental examples.
ARRIVAL_CUT = _dt.datetime(2017, 7, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)


def run_load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_from_dir(spark, data_dir).teams


def run_load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_from_dir(spark, data_dir).players


def run_load_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_from_dir(spark, data_dir).player_seasons


def run_load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_from_dir(spark, data_dir).games


def run_load_games_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_from_dir(spark, data_dir).games_details


def run_foreign_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.read(spark, data_dir)
    stored = StoredTables.from_raw(raw)
    return foreign_key_filter(raw.games_details, stored.games, stored.players, stored.teams)


def run_player_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.read(spark, data_dir)
    return player_backfill(raw.players, raw.games_details)


def run_first_box_score_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_box_score_name(RawTables.read(spark, data_dir).games_details)


def run_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.read(spark, data_dir)
    teams = load_teams(raw.teams)
    stored_games = load_games(ArrivalWindow(end=ARRIVAL_CUT).apply(raw.games), teams)
    return insert_if_absent(stored_games, ArrivalWindow(start=ARRIVAL_CUT).apply(raw.games), teams)


def run_normalising_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.session import new_run_dir

    report = normalising_load(spark, RawTables.read(spark, data_dir, extra_columns=True), new_run_dir(spark, "league"))
    return report.select("table_name", "stored_rows")


def run_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.session import new_run_dir

    target = new_run_dir(spark, "league")
    normalising_load(spark, RawTables.read(spark, data_dir), target, quarantine=True)
    return league_store(spark, target).read("load_rejects")


def run_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.session import new_run_dir

    raw = RawTables.read(spark, data_dir)
    target = new_run_dir(spark, "league")
    normalising_load(spark, raw, target, ArrivalWindow(end=ARRIVAL_CUT))
    return normalising_load(spark, raw, target, ArrivalWindow(start=ARRIVAL_CUT))


def run_keyless_standings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.session import new_run_dir
    from courtside.sources.raw import read_raw

    return keyless_standings_load(spark, read_raw(spark, data_dir, "ranking"), new_run_dir(spark, "standings"))
