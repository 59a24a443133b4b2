"""Small input tables covering edge cases. All data is synthetic, and the malformed lines are intentional."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

WIDE_USER, WIDE_ITEM = 2**40 + 1, 2**62 + 3
BLOCKBUSTER, COLLECTOR = 7, 3

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_REAL = pa.float64()
_TIME = pa.timestamp("us", "UTC")
SCHEMAS = {
    "ratings": {"user_id": _ID, "item_id": _ID, "rating": _INT},
    "rating_lines": {"file_name": _TEXT, "line_no": _ID, "raw_line": _TEXT},
    "rating_events": {
        "event_id": _ID,
        "user_id": _ID,
        "item_id": _ID,
        "event_kind": _TEXT,
        "rating": _INT,
        "event_time": _TIME,
        "received_at": _TIME,
    },
    "item_pages": {
        "fetch_id": _ID,
        "item_id": _ID,
        "url": _TEXT,
        "fetched_at": _TIME,
        "http_status": _INT,
        "html": _TEXT,
    },
    "recommend_requests": {
        "request_id": _ID,
        "user_id": _ID,
        "threshold": _REAL,
        "result_limit": _INT,
        "similarity_ceil": _REAL,
        "requested_at": _TIME,
    },
    "candidate_pairs": {"user_id": _ID, "item_id": _ID},
    "job_submissions": {
        "submission_id": _ID,
        "submitted_at": _TIME,
        "args": pa.list_(_TEXT),
    },
}


def at(hours: float) -> datetime:
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(hours=hours)


def ratings() -> list[tuple]:
    """Return ratings from two user groups with opposite preferences for odd and even item IDs, plus edge cases."""
    rng = random.Random(1)

    def make_rating(user: int, item: int) -> tuple:
        return (
            user,
            item,
            (8 if (user + item) % 2 == 0 else 3) + item % 3 - rng.randrange(2),
        )

    rows = [
        make_rating(user, item)
        for user in range(-1, 70)
        for item in rng.sample(range(1, 31), 1 + user % 22)
    ]
    rows += [make_rating(user, BLOCKBUSTER) for user in range(100, 130)]
    rows += [make_rating(COLLECTOR, item) for item in range(31, 90)]
    rows += [
        make_rating(user, item)
        for user in (WIDE_USER, 11, 12)
        for item in (WIDE_ITEM, -4, 5, 6)
    ]
    rows += [
        (None, 1, 5),
        (1, None, 5),
        (1, 2, None),
        (None, None, None),
        (400, 400, None),
    ]
    # Duplicate rows, one user-item pair with three conflicting ratings, and out-of-range ratings.
    rows += [(5, BLOCKBUSTER, 9)] * 40 + [
        (6, 8, 9),
        (6, 8, 7),
        (6, 8, 10),
        (8, 1, -1),
        (8, 3, 0),
        (8, 2, 11),
    ]
    # Zero-norm items, an item with no co-rated items, and an item whose similarities cancel out.
    rows += [(200, 201, 6), (200, 202, 6), (200, 4, 6), (210, 211, 8)]
    rows += [(220, 221, 9), (220, 222, 9), (220, 223, 3)]
    rng.shuffle(rows)
    return rows


def get_non_null_ratings() -> list[tuple]:
    return [row for row in ratings() if None not in row]


def rating_lines() -> list[tuple]:
    files = {
        "a.csv": [
            "\ufeffheader\r",
            "1,2,3\r",
            '"300","4","+5"\r',
            "007,-8,011",
            "300,4,6",
            "1,2,3\r\r",
        ],
        "b.csv": [
            "header",
            "",
            "   ",
            "\r",
            "1,2",
            "1,2,3,",
            "1;2;3",
            "1,,3",
            '1,"",3',
            ",,",
            "1, 2,3",
        ],
        "c.csv": [
            "9,9,9",
            "1,2,3.0",
            "1,2,x",
            "١,2,3",
            '"1,2,3',
            '"1,2",3',
            '""1"",2,3',
            "1,2,--3",
            "300,2,9",
        ],
        "d.csv": [
            "header",
            f"{2**63},1,1",
            f"1,1,{2**31}",
            f"{2**63 - 1},{-(2**63)},1",
            "user_id,item_id,rating",
        ],
        "Z.csv": ["header", "300,4,1", "301,4,9", "301,6,2", "+301,8,9"],
        "é.csv": ["header", "301,4,10"],
        "header only.csv": ["user_id,item_id,rating"],
    }
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def rating_events() -> list[tuple]:
    rng = random.Random(2)
    events = []
    for _ in range(150):
        user = rng.choice([*range(12), 500, 501, 502])
        item = rng.choice([*range(1, 13), 600])
        kind = rng.choice(["rate", "rate", "rate", "remove"])
        events.append(
            (user, item, kind, (9 if (user + item) % 2 == 0 else 3), rng.randrange(72))
        )
    events += [
        (20, 1, "rate", 2, 5),
        (20, 1, "rate", 9, 5),
        (21, 1, "remove", None, 30),
        (21, 1, "rate", 9, 29),
    ]
    events += [
        (210, 211, "remove", None, 1),
        (220, 223, "remove", None, 1),
        (700, 700, "remove", None, 1),
    ]
    events += [
        (22, 1, "rate", 0, 23.99),
        (22, 2, "rate", 7, 24),
        (23, 221, "rate", 9, -600_000),
    ]
    events += [(24, 1, kind, 5, 3) for kind in ("RATE", "rate ", "bookmark", None)]
    events += [
        (None, 1, "rate", 5, 3),
        (24, None, "rate", 5, 3),
        (24, 1, "rate", None, 3),
        (24, 1, "rate", 5, None),
    ]
    rows = [
        (
            event_id,
            *event,
            None if hours is None else at(hours),
            at((hours or 0) + rng.choice([-1, 0, 1, 1.01, 100])),
        )
        for event_id, (*event, hours) in enumerate(events)
    ]
    rows += rows[::9] + rows[:1] * 20
    rng.shuffle(rows)
    return rows


def page(
    title: str,
    score: str = "7.5",
    genres: tuple[str, ...] = ("Drama",),
    label: str = "Genres:",
) -> str:
    links = ", ".join(f'<a href="/genre">{genre}</a>' for genre in genres)
    return (
        '<html><body><a href="/">Home</a><div class="h1-title-bar"></div><div class="wide h1-title">'
        f'<h1 class="title-name h1_bold_none">{title}</h1><p class="title-english title-inherit">The {title}</p></div>'
        f'<div class="score-label-help">1 to 10</div><div class="score-label big">{score}</div>'
        f'<div><span>{label}</span> {links}</div><div class="score-label">1.0</div></body></html>'
    )


def item_pages() -> list[tuple]:
    fetches = [
        (item, 1, 200, page(f"Show {item}", genres=("Drama", f"Kind {item % 3}")))
        for item in range(1, 26)
    ]
    fetches += [
        (1, 2, 200, page("Newer")),
        (1, 0, 200, page("Stale")),
        (2, 1, 200, page("Same time, later fetch", "N/A", ("Drama", "drama", "Drama"))),
        (3, 2, 200, "<h1>Not found</h1><style>.h1-title{}</style>"),
        (4, 2, None, None),
        (
            5,
            2,
            404,
            page(
                " <b>Café</b> &amp; &lt;Tea&gt; ",
                " 8.25\n",
                ("<i>Slice</i> of Life",),
                "Genre:",
            ),
        ),
        (6, 2, 200, '<div class="h1-title"></div>'),
        (26, 1, 503, ""),
        (WIDE_ITEM, 1, 200, page("Wide", genres=())),
        (900, 1, 200, page("Never rated")),
    ]
    return [
        (index, item, f"/item/{item}", at(hours), *rest)
        for index, (item, hours, *rest) in enumerate(fetches)
    ]


def recommend_requests() -> list[tuple]:
    requests = [
        (user, None, None, None)
        for user in (None, -1, 0, 1, 20, 100, 200, 210, 220, 400, 999, WIDE_USER)
    ]
    options = [
        (0.0, 0, -1.0),
        (math.nan, 8, math.nan),
        (-2.0, -1, 0.0),
        (7.5, 100, 0.2),
        (4.0, 1, 0.2),
        (6.0, 0, 2.0),
    ]
    options += [(math.inf, 2**31 - 1, -math.inf)]
    requests += [(user, *option) for user in (COLLECTOR, 9, 200) for option in options]
    return [
        (request_id, *request, at(-request_id))
        for request_id, request in enumerate(requests)
    ]


def candidate_pairs() -> list[tuple]:
    users = (None, -1, 0, COLLECTOR, 5, 6, 20, 100, 200, 220, 400, 999, WIDE_USER)
    items = (None, *range(1, 15), 40, 201, 211, 221, 400, 999, WIDE_ITEM)
    return [(user, item) for user in users for item in items] + [(5, 1)] * 10


def job_submissions() -> list[tuple]:
    flags = ("true", "false")
    arg_lists = [
        ["false", a, b, c, "root", user]
        for a in flags
        for b in flags
        for c in flags
        for user in ("0", "+5")
    ]
    arg_lists += [
        [],
        ["true"],
        ["nostop"],
        ["TRUE"],
        ["true ", "yes"],
        [None] * 4 + ["root", None],
        ["false"] * 4 + [""],
    ]
    numbers = [
        "",
        " 1",
        "1\n",
        "1.5",
        "-.5e3",
        "5.",
        ".",
        "1e",
        "NaN",
        "1d",
        "١",
        "007",
        str(2**31),
        str(2**63),
    ]
    arg_lists += [
        ["true"] * 4 + ["root"] + ["1"] * offset + [number]
        for offset in range(5)
        for number in numbers
    ]
    return [
        (submission_id, at(0), args) for submission_id, args in enumerate(arg_lists)
    ]


def write(path: Path, name: str, rows: list[tuple]) -> None:
    """Write the rows of an input table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(SCHEMAS[name])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_all(folder: Path, empty: bool = False) -> str:
    builders = (
        ratings,
        rating_lines,
        rating_events,
        item_pages,
        recommend_requests,
        candidate_pairs,
        job_submissions,
    )
    for builder in builders:
        write(
            folder / f"{builder.__name__}.parquet",
            builder.__name__,
            [] if empty else builder(),
        )
    return str(folder)
