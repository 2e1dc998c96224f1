"""Compute per-game Elo ratings.

Each rating depends on all earlier games in the league, so the data is partitioned by league. One
task streams a league's games in order and holds only the current ratings in memory.

A league too large for one task is split into consecutive blocks, which are replayed in parallel
from estimated starting ratings. Each iteration corrects the estimates using the final ratings of
the preceding blocks (the parareal method of Lions, Maday and Turinici, 2001). Errors in starting
ratings decay quickly, so this converges in a few iterations regardless of the number of blocks.
In the worst case, one more block converges per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StructField, StructType

from hooplake.analytics.games import GAME_ORDER, played_games
from hooplake.operators.joins import join_lookup
from hooplake.operators.sequences import BLOCK, SPLITTING, SplitConfig, cut_into_blocks
from hooplake.sources.storage import StagedDataFrame, materialize, create_local_relation

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
SCALE = 400.0

_PREGAME_COLUMNS = ("home_elo", "away_elo", "home_expected")
# Block boundaries have converged once no starting rating changes by more than this.
_CONVERGENCE_TOLERANCE = 1e-8
# Fraction of a club's rating error that remains after one evenly matched game.
_DECAY_FACTOR = 1 - K_FACTOR * math.log(10) / (4 * SCALE)
_BOUNDARY_SCHEMA = f"lg STRING, {BLOCK} BIGINT, team STRING, start DOUBLE"


def elo_ratings(reports: DataFrame, split_config: SplitConfig = SPLITTING) -> DataFrame:
    """Return both clubs' pre- and post-game ratings and home win probability per played game."""
    games = played_games(reports).selectExpr(
        "lg",
        *GAME_ORDER,
        "home_team",
        "away_team",
        "int(home_pts > away_pts) AS home_won",
    )
    schema = StructType(
        games.schema.fields + [StructField(n, DoubleType()) for n in _PREGAME_COLUMNS]
    )
    large_leagues = (
        reports.groupBy("lg").count().filter(col("count") > split_config.above)
    )
    if large_leagues.isEmpty():
        result = _rate_by_league(games, schema)
    else:
        games, large_leagues = materialize(games, "games"), materialize(
            large_leagues, "leagues"
        )
        small_df, large_df = (
            join_lookup(games, large_leagues, ["lg"], how) for how in ("anti", "semi")
        )
        blocks = cut_into_blocks(large_df, ["lg", *GAME_ORDER], split_config.block_rows)
        result = _rate_by_league(small_df, schema).union(_rate_by_block(blocks, schema))
    delta = K_FACTOR * (col("home_won") - col("home_expected"))
    return result.select(
        *("game_id", "lg", "home_team", "away_team", *_PREGAME_COLUMNS),
        (col("home_elo") + delta).alias("home_elo_after"),
        (col("away_elo") - delta).alias("away_elo_after"),
    )


def _replay_games(
    games: pa.Table | pa.RecordBatch, ratings: dict[str, float]
) -> pa.Table | pa.RecordBatch:
    """Append the pre-game columns to one league's sorted games, updating ``ratings`` in place."""
    pregame = []
    columns = (
        np.asarray(games[name]).tolist()
        for name in ("home_team", "away_team", "home_won")
    )
    for home, away, home_won in zip(*columns):
        home_elo = ratings.get(home, INITIAL_RATING)
        away_elo = ratings.get(away, INITIAL_RATING)
        expected = 1 / (1 + 10 ** ((away_elo - home_elo) / SCALE))
        delta = K_FACTOR * (home_won - expected)
        ratings[home], ratings[away] = home_elo + delta, away_elo - delta
        pregame += home_elo, away_elo, expected
    for name, values in zip(
        _PREGAME_COLUMNS, np.reshape(pregame, (-1, len(_PREGAME_COLUMNS))).T
    ):
        games = games.append_column(name, pa.array(values))
    return games


def _rate_by_league(games: DataFrame, schema: StructType) -> DataFrame:
    def replay_leagues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_league, ratings = None, {}
        for batch in filter(len, batches):
            runs = pc.run_end_encode(batch["lg"])
            start = 0
            rated_batches = []
            for lg, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if lg != current_league:
                    current_league, ratings = lg, {}
                rated_batches.append(_replay_games(batch[start:end], ratings))
                start = end
            yield pa.concat_batches(rated_batches)

    sorted_df = games.repartition("lg").sortWithinPartitions("lg", *GAME_ORDER)
    return sorted_df.mapInArrow(replay_leagues, schema)


def _rate_by_block(games: DataFrame, schema: StructType) -> DataFrame:
    def replay_block(block, border):
        return _replay_games(_sort_games(block), _boundary_ratings(border)).select(
            schema.names
        )

    blocks = games.groupBy("lg", BLOCK)
    start_ratings = create_local_relation(games.sparkSession, [], _BOUNDARY_SCHEMA)
    max_delta, previous_staged = math.inf, None
    while max_delta > _CONVERGENCE_TOLERANCE:
        summaries = blocks.cogroup(start_ratings.groupBy("lg", BLOCK)).applyInArrow(
            _summarise_block, f"{_BOUNDARY_SCHEMA}, end DOUBLE, games BIGINT"
        )
        sorted_df = summaries.repartition("lg").sortWithinPartitions("lg", BLOCK)
        staged = StagedDataFrame(
            sorted_df.mapInArrow(
                _propagate_block_starts, f"{_BOUNDARY_SCHEMA}, moved DOUBLE"
            ),
            "starts",
        )
        if previous_staged:
            previous_staged.release()
        start_ratings = staged.rows
        previous_staged = staged
        max_delta = start_ratings.agg(F.max("moved")).first()[0] or 0.0
    return blocks.cogroup(start_ratings.groupBy("lg", BLOCK)).applyInArrow(
        replay_block, schema
    )


def _sort_games(block: pa.Table) -> pa.Table:
    return block.sort_by([(name, "ascending") for name in GAME_ORDER])


def _boundary_ratings(border: pa.Table) -> dict[str, float]:
    return dict(zip(border["team"].to_pylist(), border["start"].to_pylist()))


def _summarise_block(block, border):
    """Replay a block from estimated ratings; return start/end ratings and game count per club."""
    start_ratings = _boundary_ratings(border)
    end_ratings = dict(start_ratings)
    _replay_games(_sort_games(block), end_ratings)
    appearances = pa.chunked_array(
        block["home_team"].chunks + block["away_team"].chunks
    )
    game_counts = pc.value_counts(appearances)
    teams = game_counts.field("values").to_pylist()
    return pa.table(
        {
            "lg": pa.repeat(block["lg"][0], len(teams)),
            BLOCK: pa.repeat(block[BLOCK][0], len(teams)),
            "team": teams,
            "start": [start_ratings.get(team, INITIAL_RATING) for team in teams],
            "end": [end_ratings[team] for team in teams],
            "games": game_counts.field("counts"),
        }
    )


def _propagate_block_starts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Update each block's starting ratings from the summaries of the preceding blocks.

    Changes to starting ratings are propagated to the end of the block without replaying its games.
    Each club retains the undecayed part of its change. Since Elo is zero-sum, the remainder is
    redistributed among the clubs in the block.
    """
    summaries = (row for batch in batches for row in batch.to_pylist())
    for lg, league_rows in groupby(summaries, itemgetter("lg")):
        ratings = {}
        for block, rows in groupby(league_rows, itemgetter(BLOCK)):
            by_team = {row["team"]: row for row in rows}
            start = {team: ratings.get(team, INITIAL_RATING) for team in by_team}
            deltas = {team: start[team] - row["start"] for team, row in by_team.items()}
            decay = {
                team: 1 - _DECAY_FACTOR ** row["games"] for team, row in by_team.items()
            }
            mean_delta = sum(decay[team] * deltas[team] for team in by_team) / sum(
                decay.values()
            )
            for team, row in by_team.items():
                ratings[team] = (
                    row["end"]
                    + deltas[team]
                    + decay[team] * (mean_delta - deltas[team])
                )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "lg": lg,
                        BLOCK: block,
                        "team": team,
                        "start": start[team],
                        "moved": abs(delta),
                    }
                    for team, delta in deltas.items()
                ]
            )
