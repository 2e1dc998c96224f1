"""The lake's vocabulary: team codes, file names, and the columns and keys of each dataset."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Gold starts with this season. A season is named by the year it ends in.
FIRST_SEASON = 2016

# The thirty current team codes. Only their stints are published.
TEAM_CODES = tuple("""
    ATL BOS BRK CHI CHO CLE DAL DEN DET GSW HOU IND LAC LAL MEM
    MIA MIL MIN NOP NYK OKC ORL PHI PHO POR SAC SAS TOR UTA WAS
    """.split())

# The team values of the row that adds up a traded player's stints.
COMBINED_MARKERS = ("2TM", "3TM", "4TM")

POSITIONS = ("PG", "SG", "SF", "PF", "C")

# Archive members that no job uses and that are not landed.
EXCLUDED_FILES = (
    "All-Star Selections.csv",
    "Draft Pick History.csv",
    "End of Season Teams (Voting).csv",
    "End of Season Teams.csv",
    "Player Award Shares.csv",
    "Team Abbrev.csv",
)

# The statistics that the feeds deliver, in the order of the tables' columns.
PLAYER_STATS = tuple("""
    age g gs mp fg fga fg_percent x3p x3pa x3p_percent x2p x2pa x2p_percent e_fg_percent
    ft fta ft_percent orb drb trb ast stl blk tov pts
    """.split())
RATING_STATS = tuple("""
    playoffs age w l o_rtg d_rtg n_rtg pace f_tr x3p_ar ts_percent
    e_fg_percent tov_percent orb_percent ft_fga
    opp_e_fg_percent opp_tov_percent drb_percent opp_ft_fga
    """.split())
PER_GAME_STATS = tuple("""
    g mp_per_game fg_per_game fga_per_game fg_percent x3p_per_game x3pa_per_game x3p_percent
    x2p_per_game x2pa_per_game x2p_percent ft_per_game fta_per_game ft_percent
    orb_per_game drb_per_game trb_per_game ast_per_game stl_per_game blk_per_game
    tov_per_game pf_per_game pts_per_game
    """.split())

_STAT_TYPE_OVERRIDES = {
    "g": IntegerType(),
    "gs": IntegerType(),
    "w": IntegerType(),
    "l": IntegerType(),
    "playoffs": BooleanType(),
}


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


def _stat_fields(names: Iterable[str]) -> list[StructField]:
    return [
        StructField(name, _STAT_TYPE_OVERRIDES.get(name, DoubleType()))
        for name in names
    ]


@dataclass(frozen=True)
class Dataset:
    """A typed table of the lake: its folder name, columns, key and folder partitioning."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...]
    stats: tuple[str, ...] = ()

    def subset(self, *names: str) -> StructType:
        return StructType([self.schema[name] for name in names])

    @property
    def stat_schema(self) -> StructType:
        return self.subset(*self.stats)


@dataclass(frozen=True)
class CsvFileSpec:
    """One kind of raw CSV file, recognised by its exact name."""

    file_name: str
    schema: StructType


_TEAM_KEY_FIELDS = _fields(team=StringType(), season=IntegerType(), lg=StringType())
_RATING_FIELDS = _fields(abbreviation=StringType(), arena=StringType()) + _stat_fields(
    RATING_STATS
)
_PER_GAME_FIELDS = _stat_fields(PER_GAME_STATS)

PLAYERS = Dataset(
    name="playerdata",
    schema=StructType(
        _fields(
            player_id=StringType(),
            season=IntegerType(),
            team=StringType(),
            lg=StringType(),
            player=StringType(),
            pos=StringType(),
        )
        + _stat_fields(PLAYER_STATS)
    ),
    key=("player_id", "season", "team"),
    partition_by=("season", "team"),
    stats=PLAYER_STATS,
)
TEAMS = Dataset(
    name="teamdata",
    schema=StructType(_TEAM_KEY_FIELDS + _RATING_FIELDS + _PER_GAME_FIELDS),
    key=("lg", "season", "team"),
    partition_by=("season",),
    stats=RATING_STATS + PER_GAME_STATS,
)
GAMES = Dataset(
    name="gamedata",
    schema=StructType(
        _fields(
            game_id=LongType(),
            revision=IntegerType(),
            lg=StringType(),
            season=IntegerType(),
            game_date=DateType(),
            home_team=StringType(),
            away_team=StringType(),
            home_pts=IntegerType(),
            away_pts=IntegerType(),
            possessions=IntegerType(),
        )
    ),
    key=("game_id",),
    partition_by=("season",),
)


def _define_report(
    name: str, key: str, partition_by: str = "", **columns_by_type: str
) -> Dataset:
    types = {
        "text": StringType(),
        "int": IntegerType(),
        "long": LongType(),
        "double": DoubleType(),
    }
    fields = [
        StructField(column, types[kind])
        for kind, columns in columns_by_type.items()
        for column in columns.split()
    ]
    return Dataset(
        name, StructType(fields), tuple(key.split()), tuple(partition_by.split())
    )


# The aggregated Gold tables that dashboards read, with the columns that they rely on by type.
PLAYER_DIMENSION = _define_report(
    "player_dimension",
    key="player_id",
    text="player_id player main_pos teams",
    int="last_season",
    long="name_variants leagues",
)
SEASON_AVERAGES = _define_report(
    "player_season_averages",
    key="player_id season",
    text="player_id",
    int="season",
    long="stints g",
    double="""pts_per_game trb_per_game ast_per_game stl_per_game blk_per_game tov_per_game
        mp_per_game""",
)
CAREER_STATS = _define_report(
    "player_career_stats",
    key="player_id",
    text="player_id",
    int="first_season last_season",
    long="seasons g",
    double="""pts trb ast pts_per_season trb_per_season ast_per_season
        pts_per_game trb_per_game ast_per_game""",
)
SHOOTING_PERCENTAGES = _define_report(
    "shooting_percentages",
    key="player_id span season",
    text="player_id span",
    int="season",
    double="fg_percent x2p_percent x3p_percent ft_percent e_fg_percent",
)
TEAM_PERFORMANCE = _define_report(
    "team_performance_table",
    key="lg season team",
    partition_by="season",
    text="lg team",
    int="season place",
    long="wins losses longest_win_streak longest_loss_streak",
    double="o_rtg d_rtg",
)
REPORTS = (
    PLAYER_DIMENSION,
    SEASON_AVERAGES,
    CAREER_STATS,
    SHOOTING_PERCENTAGES,
    TEAM_PERFORMANCE,
)

# The raw files from which each monthly Silver dataset is made.
CSV_FILE_SPECS = {
    PLAYERS.name: (CsvFileSpec("Player Totals.csv", PLAYERS.schema),),
    TEAMS.name: (
        CsvFileSpec("Team Ratings.csv", StructType(_TEAM_KEY_FIELDS + _RATING_FIELDS)),
        CsvFileSpec(
            "Team Per Game.csv", StructType(_TEAM_KEY_FIELDS + _PER_GAME_FIELDS)
        ),
    ),
}
GAME_LOG_FILE = "Game Log.json"

# The feeds as they arrive. A stream has to declare its schema.
ARCHIVE_FEED_SCHEMA = StructType(
    _fields(
        archive_id=LongType(),
        feed=StringType(),
        downloaded_at=TimestampType(),
        zip_bytes=BinaryType(),
    )
)
FILE_FEED_SCHEMA = StructType(
    _fields(
        file_id=LongType(),
        feed=StringType(),
        ingest_date=StringType(),
        file_name=StringType(),
        body=StringType(),
    )
)
POINTS_FEED_SCHEMA = StructType(
    PLAYERS.subset(*PLAYERS.key).fields
    + _fields(ingest_date=StringType(), pts=StringType())
)
REPORT_FEED_SCHEMA = StructType(
    GAMES.schema.fields + _fields(reported_at=TimestampType())
)
