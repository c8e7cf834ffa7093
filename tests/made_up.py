"""Edge-case test tables. All data here, including the malformed lines, is synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ratefold.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EDGE_CASE_TITLES = [
    None,
    "",
    "1984",
    "No Year",
    "Route (66) (2001)",
    "Cut (1999) Redux",
    "Series (1999-2001)",
    "Padded (1995) \t",
    '"Quoted" \\ Tale 🎬 (1989)',
    "Wide Digits (１９９９)",
    "Too Long (99999999999)",
    "Not Yet Out (2031)",
]
GENRE_STRINGS = [
    None,
    "",
    "(no genres listed)",
    "Horror",
    "horror",
    "Folk-Horror|Drama",
    "Drama|Drama|",
    "Film-Noir|Horror",
    "Film-Noir| Comedy",
    "Comedy|Musical|Music",
    "Sci.Fi|SciXFi|Ünïcode",
    "A very long name that two genres share|A very long name that two genres share, almost",
]
EDGE_CASE_RATING_LINES = [
    *[""] * 30,
    *["1::1::4::1000"] * 90,
    *(f"1::1::{tenths / 10}::1000" for tenths in range(60)),
    "1::1::::1000",
    "user::movie::rating::time",
    " 7 :: +2 ::3.5 ::-5 ",
    "7::2::3,5::5",
    "7::2::NaN::6",
    "7::2::1e999::7",
    "7::2::.5e1::8::surplus",
    "7::2::4.::1700000000000",
    "7:::2::4::9",
    "7::3.7::4::10",
    '"7"::2::4::11',
    "7\t::2::4d::12",
    "99999999999999999999::2::4::13",
    "7,2,4,14",
    "7::2",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "70",
    "m71::Bad Id (2000)::Drama",
    " +72 ::Padded Id (2000)::Drama",
    "73::Part :: Two (2001)::Drama",
    "2::Another Name (1977)::Comedy",
    "002::Zeros First (1978)::Horror",
    *["74::Twice (2002)::"] * 2,
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate skewed edge-case tables that contain both zero and null IDs.

    One user and one movie each account for about a third of the ratings.
    """
    rng = random.Random(7)
    movie_ids = [1, 2, 3, 4, 0, -5, 2**63 - 1, -(2**63), *range(10, 62)]
    user_ids = [0, -3, 5_000_000_000, *range(2, 125)]
    titles = [f"Film {i} ({1950 + 7 * i % 61})" for i in range(len(movie_ids))]
    titles[-len(EDGE_CASE_TITLES) :] = EDGE_CASE_TITLES
    movies = [
        (m, title, rng.choice(GENRE_STRINGS)) for m, title in zip(movie_ids, titles)
    ]

    def maybe_null(value):
        return None if rng.random() < 0.03 else value

    def make_rating(first_year: int, n_years: int) -> tuple:
        user = rng.choices(
            [1, rng.choice(user_ids), rng.randrange(900, 999)], [33, 66, 1]
        )[0]
        candidates = [
            1,
            rng.choice(movie_ids[1:4]),
            rng.choice(movie_ids[:-1]),
            rng.randrange(700, 799),
        ]
        movie = rng.choices(candidates, [30, 35, 33, 2])[0]
        rating = round(2 * rng.gauss(3.4 + movie % 3 / 4 + user % 4 / 6, 0.8)) / 2
        ts = (first_year - 1970) * 31_557_600 + rng.randrange(n_years * 12) * 2_629_800
        boundary_ts = rng.choice([0, -1, 2**31 - 1, -(2**31), 1_262_303_999])
        rating, ts = (3.3, boundary_ts) if rng.random() < 0.01 else (rating, ts)
        return maybe_null(user), maybe_null(movie), maybe_null(rating), maybe_null(ts)

    def format_line(*fields) -> str:
        return "::".join("" if field is None else str(field) for field in fields)

    base_time = datetime(2024, 1, 1, tzinfo=UTC)
    ratings = [(3 * i - 10, *make_rating(2008, 5)) for i in range(4000)]
    feed = [
        (i, *make_rating(2024, 1), base_time + timedelta(hours=rng.uniform(0, 2000)))
        for i in range(500)
    ]
    # Add events at the late-arrival boundary, and updates whose timestamps tie with existing ratings.
    feed += [
        (500, 2, 2, 4.0, 1_704_067_200, base_time + timedelta(days=1)),
        (501, 2, 2, 3.0, 1_704_067_200, base_time + timedelta(days=1, microseconds=1)),
        *(
            (600 + i, u, m, 0.5, ts, base_time)
            for i, (_, u, m, _, ts) in enumerate(ratings[:60])
        ),
    ]
    edits = [
        (
            i,
            maybe_null(rng.choice([1, 0, 800, 801, 11])),
            maybe_null(f"Edit {i}"),
            maybe_null("Drama"),
            edited_at,
        )
        for i, edited_at in enumerate(
            base_time + timedelta(days=rng.randrange(4)) for _ in range(40)
        )
    ]
    rng.shuffle(ratings)
    return {
        "ratings": ratings,
        "movies": movies,
        "rating_feed": feed + feed[:40] + feed[:1] * 200,
        "movie_edits": edits + edits[:5],
        "score_requests": [
            (
                i,
                *make_rating(2024, 1)[:2],
                maybe_null(rng.choice([2024, 2026, 1900, -(2**31)])),
            )
            for i in range(300)
        ],
        "rating_lines": list(
            zip(
                [format_line(*row[1:]) for row in ratings[:1500]]
                + EDGE_CASE_RATING_LINES
            )
        ),
        "movie_lines": list(
            zip([format_line(*row) for row in movies] + EDGE_CASE_MOVIE_LINES)
        ),
    }


def make_latent_factor_tables() -> dict[str, list[tuple]]:
    """Generate ratings from two latent factors, with nulls, duplicates and unmatched movie IDs."""
    rng = np.random.default_rng(11)
    movies = make_edge_case_tables()["movies"]
    movie_ids = [None, 700, *(movie[0] for movie in movies)]
    user_ids = [None, *range(2**40, 2**40 + 150)]
    users, items = (rng.normal(0, 0.6, (len(ids), 3)) for ids in (user_ids, movie_ids))
    scores = 3.2 + users[:, :2] @ items[:, :2].T + (users[:, 2:] + items[:, 2]) / 2
    ratings = []
    for rating_id in range(6000):
        user_idx = rng.integers(len(user_ids))
        movie_idx = rng.integers(len(movie_ids))
        rating = (
            round(2 * rng.normal(scores[user_idx, movie_idx], 0.4)) / 2
            if rating_id % 99
            else None
        )
        ts = int(rng.integers(1.2e9, 1.4e9)) if rating_id % 97 else None
        ratings.append(
            (rating_id, user_ids[user_idx], movie_ids[movie_idx], rating, ts)
        )
    return {"ratings": ratings, "movies": movies}


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table as Parquet, using an empty table for any missing from `tables`."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_lines(path: Path, lines: Sequence[str]) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()
