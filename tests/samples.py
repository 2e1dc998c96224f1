"""Small input tables for tests. All names, values and data quality issues are synthetic."""

import csv
import io
import json
import random
import warnings
import zipfile
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hooplake import schemas


def _raw_schema(*names):
    return pa.schema(
        (name, pa.int32() if name == "season" else pa.string()) for name in names
    )


PLAYER_TOTALS_SCHEMA = _raw_schema(
    *schemas.PLAYERS.schema.names, "notes", "ingest_date"
)
TEAM_SEASONS_SCHEMA = _raw_schema(*schemas.TEAMS.schema.names, "ingest_date")
GAME_REPORTS_SCHEMA = to_arrow_schema(schemas.REPORT_FEED_SCHEMA)
BRONZE_FILES_SCHEMA = to_arrow_schema(schemas.FILE_FEED_SCHEMA)
SOURCE_ARCHIVES_SCHEMA = to_arrow_schema(schemas.ARCHIVE_FEED_SCHEMA)
LAKE_OBJECTS_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "last_modified": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)
(PLAYER_CSV,), (RATINGS_CSV, PER_GAME_CSV) = schemas.CSV_FILE_SPECS.values()


def frame(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def make_stint(player_id, season, team, **overrides):
    row = {"player_id": player_id, "season": season, "team": team}
    return row | {"lg": "L", "ingest_date": "2026-02"} | overrides


def make_team_season(abbreviation, season, **overrides):
    row = {
        "abbreviation": abbreviation,
        "team": f"The {abbreviation}",
        "season": season,
    }
    return row | {"lg": "L", "ingest_date": "2026-02"} | overrides


def make_game_report(game_id, home, away, home_pts, away_pts, day=None, **overrides):
    day = date(2025, 1, 1) + timedelta(game_id if day is None else day)
    return {
        "game_id": game_id,
        "revision": 1,
        "lg": "L",
        "season": 2025,
        "game_date": day,
        "home_team": home,
        "away_team": away,
        "home_pts": home_pts,
        "away_pts": away_pts,
        "possessions": 70,
        "reported_at": utc(day.year, day.month, day.day, 23),
    } | overrides


def make_raw_file(file_id, file_name, body, month="2026-02"):
    return {
        "file_id": file_id,
        "feed": f"f{file_id}",
        "ingest_date": month,
        "file_name": file_name,
        "body": body,
    }


def make_download(archive_id, downloaded_at, zip_bytes, feed="f"):
    return {
        "archive_id": archive_id,
        "feed": feed,
        "downloaded_at": downloaded_at,
        "zip_bytes": zip_bytes,
    }


def make_csv(columns, rows, line_ending="\n"):
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns, extrasaction="ignore", lineterminator=line_ending
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from ``(path, content)`` pairs, allowing duplicate paths."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for path, content in members:
            archive.writestr(path, content)
    return buffer.getvalue()


def random_reports(
    seed, num_games, teams="ABCDE", leagues=("L", "L", "M"), seasons=(2024, 2025)
):
    """Generate out-of-order game reports whose revisions can change any attribute or void a game."""
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.02 else rng.choice(values)

    rows = []
    for game_id in rng.sample(range(-num_games, num_games), num_games):
        for revision in rng.sample(range(1, 5), rng.choice([1, 1, 1, 2, 3])):
            scores = [choice_or_null(range(70, 85)) for _ in "ha"]
            row = make_game_report(
                game_id,
                choice_or_null(teams),
                choice_or_null(teams),
                *scores,
                day=rng.randrange(0, 1500, 25),
            )
            row |= {
                "revision": revision,
                "lg": choice_or_null(leagues),
                "season": choice_or_null(seasons),
            }
            row |= {
                "game_date": choice_or_null([row["game_date"]]),
                "possessions": choice_or_null([-1, 0, 70, 80]),
            }
            row["reported_at"] += timedelta(hours=rng.choice([0, 1, 30, 5000]))
            rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NA",
    " NA ",
    "0",
    "-0",
    "-4",
    " 7 ",
    "8.5",
    "-.5",
    "1e1",
    "1,204",
]
EDGE_CASE_NUMBERS += [
    "45%",
    "3000000000",
    "1e999",
    "NaN",
    "Infinity",
    "1f",
    "0x1p3",
    "\t5",
    "٣",
]
_NAMES = [None, "", "Al", "AL", "Éa", "éa", 'Bo "B", Jr.', "Zed ", "\U0001d49c", "～"]
_TEAMS = (
    ["BOS"] * 6
    + ["LAL", "MIA", "DEN"] * 2
    + ["2TM", "3TM", "5TM", "bos", "BOS ", "", None]
)
_SEASONS = [*range(2015, 2027), 216, None]
_LEAGUES = ["L", "L", "L", "M", "", None]
_MONTHS = ["2025-10", "2025-12", "2026-01", "2026-02", "2026-02"]


def write_dirty_tables(output_dir, seed=7):
    """Write all six source tables with low-cardinality keys, a hot key and dirty data in every column."""
    rng = random.Random(seed)

    def make_stats(names):
        edge_cases = {
            name: rng.choice(EDGE_CASE_NUMBERS) for name in names if rng.random() < 0.15
        }
        return {
            name: str(rng.randrange(1, 400 if name == "mp" else 40)) for name in names
        } | edge_cases

    def make_common_fields():
        return {"lg": rng.choice(_LEAGUES), "ingest_date": rng.choice(_MONTHS)}

    def make_player_row():
        player_id = (
            "hot"
            if rng.random() < 1 / 3
            else rng.choice([*_NAMES, *map(str, range(25))])
        )
        row = make_stint(
            player_id, rng.choice(_SEASONS), rng.choice(_TEAMS), **make_common_fields()
        )
        row |= {
            "player": rng.choice(_NAMES),
            "notes": rng.choice([None, None, "", "a\nb"]),
        }
        return (
            row
            | {"pos": rng.choice(["PG", "C", "SF", "pg", "", None])}
            | make_stats(schemas.PLAYER_STATS)
        )

    def make_team_row():
        row = make_team_season(
            rng.choice(_TEAMS),
            rng.choice(_SEASONS),
            team=rng.choice(_NAMES),
            **make_common_fields(),
        )
        playoffs = rng.choice(["TRUE", " y ", "0", "No", "tbd", "NA", None])
        return row | make_stats(schemas.TEAMS.stats) | {"playoffs": playoffs}

    def make_csv_body(spec, make_row):
        columns = rng.sample([*spec.schema.names, "extra"], len(spec.schema) + 1)
        line_ending = rng.choice(["\n", "\r\n"])
        lines = make_csv(columns, [make_row() for _ in range(60)], line_ending).split(
            line_ending
        )
        lines[10:10] = ["", " ", lines[0], lines[1] + ",1", "1,2", '"' + lines[0]]
        return rng.choice(["", "﻿"]) + line_ending.join(lines).removesuffix(
            rng.choice(["", line_ending])
        )

    def make_game_log():
        lines = [
            "",
            "[1]",
            "null",
            '{"game_id": 1, "revi',
            '{"game_id": 2, "revision": 9} x',
        ]
        for row in random_reports(rng.random(), 15):
            sides = {
                s: {"team": row[f"{s}_team"], "pts": row[f"{s}_pts"]}
                for s in ("home", "away")
            }
            corrupt_field = rng.choice(
                ["game_id", "revision", "season", "game_date", "home", "unknown"]
            )
            corrupt_value = rng.choice(
                [None, "7", 1.5, 1 << 40, [1], "2025-02-30", "2025-1-1"]
            )
            lines.append(
                json.dumps(row | sides | {corrupt_field: corrupt_value}, default=str)
            )
        return "\n".join(lines)

    def make_archive_members():
        return [
            (PLAYER_CSV.file_name, make_csv_body(PLAYER_CSV, make_player_row)),
            (RATINGS_CSV.file_name, make_csv_body(RATINGS_CSV, make_team_row)),
            (PER_GAME_CSV.file_name, make_csv_body(PER_GAME_CSV, make_team_row)),
            (schemas.GAME_LOG_FILE, make_game_log()),
            ("Team Abbrev.csv", "a,b"),
        ]

    players, teams = [make_player_row() for _ in range(1500)], [
        make_team_row() for _ in range(500)
    ]
    players += [
        row | {"ingest_date": rng.choice(_MONTHS)}
        for row in rng.choices(players, k=900)
    ]
    invalid_files = [
        (PLAYER_CSV.file_name, ""),
        (RATINGS_CSV.file_name, "season,lg,team\n2020,L,Al\n"),
    ]
    files = [
        member for _ in range(4) for member in make_archive_members()
    ] + invalid_files
    timestamps = [
        utc(2026, 1, 31, 23, 59, 59, 999_999),
        utc(2026, 2, 1),
        utc(2026, 2, 1),
        utc(2026, 2, 28, 23),
    ]
    archives = [
        make_download(
            10 - index,
            timestamp,
            make_zip(
                make_archive_members() + [("old/", "")] + make_archive_members()[:1]
            ),
            feed,
        )
        for index, (timestamp, feed) in enumerate(zip(timestamps, "fffg"))
    ]
    archives += [
        make_download(1, timestamps[-1], None),
        make_download(2, timestamps[-1], b"<html>", "g"),
    ]
    object_keys = {
        f"{feed}/{layer}/ingest_date={month}/{dataset}/{name}"
        for feed in ("a", "b/c", "")
        for layer in ("silver", "gold")
        for month in ("2026-01", "2026-1")
        for dataset in ("playerdata", "teamdata", "teamdata_old")
        for name in rng.sample(
            ["", "x.parquet", "é/y.parquet", "z.PARQUET", "a\n.parquet"], 3
        )
    }
    objects = [
        {
            "object_key": key,
            "last_modified": rng.choice(timestamps),
            "size_bytes": rng.randrange(3),
        }
        for key in sorted(object_keys)
    ]
    tables = {
        "player_totals": (PLAYER_TOTALS_SCHEMA, players),
        "team_seasons": (TEAM_SEASONS_SCHEMA, teams + teams[:50]),
        "game_reports": (
            GAME_REPORTS_SCHEMA,
            random_reports(seed, 600, _TEAMS, _LEAGUES, _SEASONS[::3]),
        ),
        "bronze_files": (
            BRONZE_FILES_SCHEMA,
            [
                make_raw_file(n, *file, _MONTHS[2 + n % 2])
                for n, file in enumerate(files)
            ],
        ),
        "source_archives": (SOURCE_ARCHIVES_SCHEMA, archives),
        "lake_objects": (LAKE_OBJECTS_SCHEMA, objects),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
