"""Brute-force Python reference implementations used to verify the library's results."""

import csv
import io
import math
import re
import zipfile
import zlib
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq

from hooplake.schemas import EXCLUDED_FILES

_NUMBER_PATTERN = r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_value(text, sql_type):
    if text is None or sql_type == "string":
        return text
    text = text.strip(" ")
    if sql_type == "boolean":
        true_values = ("true", "t", "yes", "y", "1")
        false_values = ("false", "f", "no", "n", "0")
        return (
            text.lower() in true_values
            if text.lower() in true_values + false_values
            else None
        )
    if sql_type == "int":
        number = int(Decimal(text)) if re.fullmatch(_NUMBER_PATTERN, text) else math.inf
        return number if -(2**31) <= number < 2**31 else None
    number = (
        float(text)
        if re.fullmatch(_NUMBER_PATTERN + "([eE][-+]?[0-9]+)?", text)
        else math.inf
    )
    return number if math.isfinite(number) else None


def csv_fields(line):
    """Parse a CSV line into fields, or return None if it has an unterminated quote."""
    records = list(csv.reader([line, "next"]))
    return records[0] if len(records) == 2 else None


def clean_csv(file_contents, schema, key_columns):
    """Parse CSV files into typed rows by key, keeping the last row in file and line order."""
    rows = {}
    for content in file_contents:
        header, *records = map(
            csv_fields, re.split(r"\r?\n", content.removeprefix("﻿"))
        )
        if not set(schema.names) <= set(header or []):
            continue
        for fields in records:
            if fields and len(fields) == len(header):
                raw_row = {
                    name: None if v in ("", "NA") else v
                    for name, v in zip(header, fields)
                }
                row = {
                    f.name: parse_value(raw_row[f.name], f.dataType.simpleString())
                    for f in schema
                }
                if all(row[name] is not None for name in key_columns):
                    rows[tuple(row[name] for name in key_columns)] = row
    return rows


def read_archive_members(zip_bytes):
    """Return ``(path, content)`` for every file in a ZIP archive, or None if it is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes or b"")) as archive:
            return [
                (e.filename, archive.read(e))
                for e in archive.infolist()
                if not e.is_dir()
            ]
    except (zipfile.BadZipFile, zlib.error):
        return None


def land(downloads, excluded_files=EXCLUDED_FILES):
    """Return the latest ``(archive_id, content)`` for each feed, month and file name."""
    landed = {}
    for row in sorted(
        downloads, key=lambda row: (row["downloaded_at"], row["archive_id"])
    ):
        for path, content in read_archive_members(row["zip_bytes"]) or []:
            name = path.split("/")[-1]
            if name not in excluded_files:
                landed[row["feed"], f"{row['downloaded_at']:%Y-%m}", name] = (
                    row["archive_id"],
                    content,
                )
    return landed


def played_games(reports):
    """Return the latest revision of each played game, sorted by date and ID."""
    latest = {
        row["game_id"]: row for row in sorted(reports, key=lambda row: row["revision"])
    }
    required_columns = (
        "lg",
        "season",
        "game_date",
        "home_team",
        "away_team",
        "home_pts",
        "away_pts",
    )
    games = [
        game
        for game in latest.values()
        if all(game[name] is not None for name in required_columns)
        and game["home_team"] != game["away_team"]
        and game["home_pts"] != game["away_pts"]
    ]
    return sorted(games, key=lambda game: (game["game_date"], game["game_id"]))


def elo(reports):
    ratings = defaultdict(lambda: 1500.0)
    for game in played_games(reports):
        home = (game["lg"], game["home_team"])
        away = (game["lg"], game["away_team"])
        pregame_ratings = ratings[home], ratings[away]
        expected = 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400))
        delta = 20 * ((game["home_pts"] > game["away_pts"]) - expected)
        ratings[home] += delta
        ratings[away] -= delta
        yield game["game_id"], *home, away[1], *pregame_ratings, expected, ratings[
            home
        ], ratings[away]


def adjusted_ratings(reports):
    """Yield schedule-adjusted ratings, solved by least squares with one equation per game.

    The minimum-norm solution has mean 0 in each connected component.
    """
    games_by_season = defaultdict(list)
    for game in played_games(reports):
        games_by_season[game["lg"], game["season"]].append(game)
    for key, games in games_by_season.items():
        teams = sorted(
            {game[side] for game in games for side in ("home_team", "away_team")}
        )
        design_matrix = np.array(
            [
                [(g["home_team"] == t) - (g["away_team"] == t) for t in teams]
                for g in games
            ]
        )
        margins = np.array([game["home_pts"] - game["away_pts"] for game in games])
        ratings = 100 + np.linalg.lstsq(design_matrix, margins, rcond=1e-10)[0]
        for team, column, rating in zip(teams, design_matrix.T, ratings.tolist()):
            games_played = int(np.abs(column).sum())
            avg_margin = int(column @ margins) / games_played
            yield *key, team, games_played, avg_margin, rating - avg_margin, rating


def connected_components(edges):
    """Yield the set of nodes in each connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        yield frozenset(component)
