"""Small synthetic tables covering the edge cases that the jobs must handle."""

from __future__ import annotations

import io
import random
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

RATING_FIELDS = {
    "user_id": pa.int64(),
    "movie_id": pa.int64(),
    "rating": pa.float64(),
    "rated_at": pa.int64(),
}
MOVIE_FIELDS = {"movie_id": pa.int64(), "title": pa.string(), "genres": pa.string()}
FEED_FIELDS = {
    "feed_id": pa.int64(),
    **RATING_FIELDS,
    "arrived_at": pa.timestamp("us", "UTC"),
}
REQUEST_FIELDS = dict.fromkeys(
    ["request_id", "user_id", "movie_id", "requested_at"], pa.int64()
)
LINE_FIELDS = {"line_id": pa.int64(), "file_name": pa.string(), "raw_line": pa.string()}

TITLES = [
    "Paper Harbor (1995)",
    '"Quoted" Café, The (1999)',
    "Spaced (1990) ",
    "Line break (1991)\n",
    "No Year",
    "300",
    "Ulba 3092",
    "Before (-012)",
    "Padded ( 12 )",
    "Tabbed (\t123)",
    "Wide (１９９５)",
    "Popcorn 🍿 (2001)",
    "(2001🍿",
    "",
    None,
]
GENRES = [
    "Drama",
    "drama",
    "Comedy|Drama",
    "Drama|Comedy",
    " Drama |Drama||",
    "Mélo|Road",
    "",
    None,
]
RATING_LINES = [
    "1::2::3.5::100",
    " +007 :: -2 :: 4 :: 0 ",
    "1\t2::3\t4",
    "1::2::::",
    "1::2:: NA ::NA",
    "1::2::99::100",
    f"{LARGEST}::{SMALLEST}::0.5::-1",
    f"{LARGEST + 1}::2::3::4",
    "NA::2::3::4",
    "1::2::3.::4",
    "1::2::.5::4",
    "1::2::3e0::4",
    "1::2::NaN::4",
    "1::2::3,5::4",
    "1::2::3::4.0",
    "１::2::3::4",
    '"1"::"2"::"3"::"4"',
    "1:::2::3::4",
    "1::2::3::4\r",
    "1::2::3",
    "1::2::3::4::",
    "1,2,3,4",
    "\t",
    "   ",
    "",
]
MOVIE_LINES = [
    "1::Paper Harbor (1995)::Drama",
    "2::First Cut (1980)::Drama",
    " +2 ::Second Cut (1981)::",
    '3::"Open quote (1991)::Drama',
    "7::Odd::Name (2000)::Drama",
    "8::No Genres (2003)",
    "9:::Colon (2004)::\tRoad ",
    "900::Newcomer (2020)::Road",
    "900::::Road",
    "m5::Bad Id (1999)::Drama",
    "901",
    "",
]


def table(fields: Mapping[str, pa.DataType], rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def write(folder: Path, tables_by_name: Mapping[str, pa.Table]) -> str:
    for name, arrow_table in tables_by_name.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def build_zip(
    *members: tuple[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def tables() -> dict[str, pa.Table]:
    """Generate the test tables. Ratings are heavily skewed towards one user, one movie and one duplicated row."""
    rng = random.Random(7)
    user_ids = [SMALLEST, -5, 0, LARGEST, *range(1, 40)]
    movie_ids = [SMALLEST, 0, LARGEST, *range(1, 28)]
    start_ts = 1_600_000_000

    def generate_rating(n_unseen_ids: int = 0) -> tuple:
        user_id = (
            1
            if rng.random() < 0.25
            else rng.choice([*user_ids, *range(100, 100 + n_unseen_ids)])
        )
        movie_id = (
            1
            if rng.random() < 0.25
            else rng.choice([*movie_ids, 77, *range(100, 100 + n_unseen_ids)])
        )
        rating = min(
            5,
            max(
                0.5,
                round(2 * rng.gauss(3 + movie_id % 3 / 2 - user_id % 4 / 3, 0.8)) / 2,
            ),
        )
        if rng.random() < 0.08:
            rating = rng.choice(
                [None, float("nan"), float("inf"), -1, 0, 5.5, 3.7, 4.25]
            )
        rated_at = start_ts + rng.randrange(20) * 86_400
        if rng.random() < 0.08:
            rated_at = rng.choice([None, 0, -1, start_ts * 1000, LARGEST, SMALLEST])
        return user_id, movie_id, rating, rated_at

    ratings = [generate_rating() for _ in range(1000)] + [(2, 3, 4.0, start_ts)] * 500
    ratings += [(500 + n, 500 + n // 2, 3.0, start_ts) for n in range(12)]
    rng.shuffle(ratings)
    feed_rows = (
        [generate_rating(3) for _ in range(200)]
        + ratings[:30]
        + [(2, 3, 4.5, start_ts + 604_800)] * 60
    )
    feed_ids = rng.sample(range(-50, 1000), len(feed_rows))
    arrival_times = [
        datetime(2021, 1, 1, tzinfo=UTC) + timedelta(hours=rng.randrange(40))
        for _ in feed_rows
    ]
    requests = [
        (user_id, movie_id, ts)
        for user_id, movie_id, _, ts in (generate_rating(3) for _ in range(150))
    ]
    requests += [
        (None, 1, start_ts),
        (1, None, start_ts),
        (2, 3, None),
        (2, 3, start_ts - 1),
        *[(2, 3, start_ts)] * 5,
    ]
    quantities = [None, float("nan"), float("-inf"), *range(1, 30)]
    return {
        "ratings": table(RATING_FIELDS, ratings),
        "movies": table(
            MOVIE_FIELDS,
            [
                (movie_id, TITLES[i % len(TITLES)], GENRES[i % len(GENRES)])
                for i, movie_id in enumerate(movie_ids)
            ]
            + [(100, "Unrated (1950)", "Essay"), (500, "Lonely (1960)", "Road")],
        ),
        "probe_ratings": table(
            {"probe_id": pa.int64(), **RATING_FIELDS},
            [(i, *generate_rating(3)) for i in range(300)],
        ),
        "score_requests": table(
            REQUEST_FIELDS, [(i, *request) for i, request in enumerate(requests)]
        ),
        "rating_feed": table(
            FEED_FIELDS,
            [(i, *row, ts) for i, row, ts in zip(feed_ids, feed_rows, arrival_times)],
        ),
        "rating_lines": table(
            LINE_FIELDS,
            [
                (i, ["a.dat", "_b é/+.dat", ""][i % 3], x)
                for i, x in enumerate(RATING_LINES * 2)
            ],
        ),
        "movie_lines": table(
            LINE_FIELDS, [(i, "movies.dat", line) for i, line in enumerate(MOVIE_LINES)]
        ),
        "rating_archives": table(
            {
                "archive_id": pa.int64(),
                "file_name": pa.string(),
                "zip_bytes": pa.binary(),
            },
            [
                (i - 3, "export.zip", content)
                for i, content in enumerate(_build_archives(ratings))
            ],
        ),
        "lineitem": table(
            {
                "l_quantity": pa.float64(),
                "l_partkey": pa.int64(),
                "l_suppkey": pa.int64(),
                "l_returnflag": pa.string(),
            },
            [
                (
                    rng.choice(quantities),
                    rng.choice([None, 0, 1, 2]),
                    rng.choice([None, 0, 5]),
                    rng.choice(GENRES),
                )
                for _ in range(200)
            ],
        ),
    }


def _build_archives(ratings: Sequence[tuple]) -> list[bytes | None]:
    lines = [
        "::".join("" if value is None else str(value) for value in row)
        for row in ratings
    ]
    uncompressed_zip = build_zip(
        ("ratings.dat", b"1::1::5::1\n"),
        ("movies.dat", b"1::Lost (1900)::Ghost\n"),
        compression=zipfile.ZIP_STORED,
    )
    return [
        build_zip(
            ("export/ratings.dat", "\n".join(lines[:900]).encode()),
            ("export/movies.dat", b"2::Oldest (1970)::Road\n"),
        ),
        build_zip(
            ("ratings.dat", "\r\n".join([*lines[900:], *RATING_LINES]).encode()),
            ("old_ratings.dat", b"9::9::1::1"),
        ),
        build_zip(
            ("b/movies.dat", "\r".join(MOVIE_LINES).encode()),
            ("a/movies.dat", b"1::Earlier (1901)::Road"),
        ),
        build_zip(
            ("movies.dat", b"4::Replaced (1984)::Spy"),
            ("movies.dat", b"4::Latin \xe9 (1985)::Spy\n"),
            ("ratings.dat", b""),
        ),
        build_zip(("Ratings.dat", b"1::1::1::1")),
        uncompressed_zip.replace(b"Lost", b"Lust"),
        uncompressed_zip[:-30],
        b"not a zip file",
        b"",
        None,
    ]
