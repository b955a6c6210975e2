"""Generate a small synthetic archive of edge-case and deliberately malformed lines."""

import random
from datetime import date, timedelta

DELIVERIES = [date(2023, month, 1) for month in range(8, 13)]
FIRST_OF_AUGUST = 1_690_848_000

INVALID_INTEGERS = [
    "x",
    "4.0",
    "1e1",
    "+",
    "- 1",
    "1 2",
    "2147483648",
    "٣",
    "\x7f3",
    "\u00a03",
    "3L",
]
EDGE_CASE_INTEGERS = [
    "+4",
    "04",
    " 3\t",
    "\x002",
    "-0",
    "-3",
    "2147483647",
    "-2147483648",
]
COMMON_EDGE_CASE_LINES = [
    None,
    "",
    " ",
    "\t",
    "::",
    ":::",
    "::::",
    ",,,",
    "|||",
    "\ufeff",
    "a::b,c|d",
    "\u2028",
]

GENRES = ["Fantasy"] * 5 + ["Drama", "Drama", "Comedy", "War"]
EDGE_CASE_GENRES = [
    "fantasy",
    " Fantasy",
    "Dark Fantasy",
    "",
    " ",
    "Café",
    "Cafe\u0301",
    "😀",
    "～",
]
TITLES = [
    "Glass Forest, The (1992)",
    "The Glass Forest (1992)",
    "Glas Forest (1992)",
    "Glass Forest (1993)",
    "Gl😀ss Forest (1992)",
    "Me@Home|Again (2001) \t",
    "Tab\there: Two (2010)",
    "Other (20011)",
    "(0007)",
    "The",
    "...",
    "Élan",
    "élan",
    "Echo (1999)\u2028",
]
EDGE_CASE_TIMESTAMPS = [
    "0",
    " 1690848000 ",
    "+1690848000",
    "-5",
    "1690848000000",
    "2023-08-01",
    " ",
    "9" * 10,
]
EDGE_CASE_DATES = [
    "2/30/2023",
    "13/1/2022",
    "0/0/2023",
    "99/99/2022",
    " \t01/08/2023 0:00",
    "1/8/2023/7",
    "10/10/1582",
    "1/8/23",
    "1/8/20233",
    "001/8/2023",
    "1 /8/2023",
    "2023-01-08",
    "",
    " ",
]
CATEGORIES = [
    "Music",
    "Music",
    "Sports",
    " Sports ",
    "music",
    " ",
    "A & B",
    "😀",
    "～",
    *"abcd",
]
EDGE_CASE_DECIMALS = [".5", "4.", "+4.5e0", " 3 ", "-0.0", "-1.5", "1E-400", "0", "0"]
INVALID_DECIMALS = ["4,5", "4.5f", "NaN", "Infinity", "1e999", ".", "1e", "0x1p1", " "]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return generated rows for all five tables, keyed by table name."""
    rng = random.Random(seed)
    unrouted_file_names = [
        "users.dat",
        "Ratings.dat",
        "movies.dat.bak",
        "a b+c%20=é/d",
        "_x",
        ".y",
        "",
    ]
    unrouted_lines = ["1::A::Fantasy", "1::7::5::0", "\ufeff1::7::5::0", None, ""]
    return {
        "movie_lines": _table(rng, 160, "::", _random_movie_fields),
        "rating_lines": _table(rng, 1800, "::", _random_rating_fields),
        "trip_lines": _table(rng, 900, ",", _random_trip_fields),
        "video_lines": _table(rng, 400, "|", _random_video_fields),
        "other_lines": [
            (
                n,
                rng.choice(DELIVERIES),
                rng.choice(unrouted_file_names),
                rng.choice(unrouted_lines),
            )
            for n in range(30)
        ],
    }


def _table(rng, n_lines, separator, make_fields) -> list[tuple]:
    texts = ["\ufeff" + separator.join(make_fields(rng)), *COMMON_EDGE_CASE_LINES]
    while len(texts) < n_lines:
        fields = make_fields(rng)
        corruption_case = rng.randrange(40)
        if corruption_case == 0:
            fields.pop()
        elif corruption_case <= 4:
            fields.insert(
                rng.randrange(len(fields) + 1), rng.choice(["", "", "note", ":"])
            )
        texts.append(
            rng.choice(texts) if corruption_case > 36 else separator.join(fields)
        )
    # Line IDs may be negative, non-contiguous and out of delivery order.
    line_ids = rng.sample(range(-5 * n_lines, 5 * n_lines), n_lines)
    return [
        (line_id, rng.choice(DELIVERIES), text)
        for line_id, text in zip(line_ids, texts)
    ]


def _maybe_edge_case(rng, normal_value, edge_cases, probability=0.08) -> str:
    return rng.choice(edge_cases) if rng.random() < probability else str(normal_value)


def _random_movie_fields(rng) -> list[str]:
    genres = [
        _maybe_edge_case(rng, rng.choice(GENRES), EDGE_CASE_GENRES, 0.25)
        for _ in range(rng.randint(1, 3))
    ]
    return [
        _maybe_edge_case(
            rng, rng.randrange(1, 90), EDGE_CASE_INTEGERS + INVALID_INTEGERS, 0.15
        ),
        _maybe_edge_case(
            rng,
            f"Film {rng.choice('abcdef')} ({rng.randrange(1988, 1993)})",
            TITLES,
            0.5,
        ),
        _maybe_edge_case(rng, "|".join(genres), ["|", "A||B|", "|A"]),
    ]


def _random_rating_fields(rng) -> list[str]:
    movie_id = 7 if rng.random() < 0.3 else rng.randrange(1, 70)
    epoch_seconds = (
        FIRST_OF_AUGUST
        + 86_400 * rng.choice([0, 30, 31, 60, 61])
        + 900 * rng.randint(-6, 6)
    )
    return [
        _maybe_edge_case(
            rng, min(rng.randrange(60), 40), EDGE_CASE_INTEGERS + INVALID_INTEGERS
        ),
        _maybe_edge_case(rng, movie_id, ["07", " 7 ", " ", "none", "+4", "-3"]),
        _maybe_edge_case(
            rng,
            rng.randint(1, 5),
            EDGE_CASE_INTEGERS + INVALID_INTEGERS + [" ", "\t", " ", "10"],
        ),
        _maybe_edge_case(rng, epoch_seconds + rng.randrange(2), EDGE_CASE_TIMESTAMPS),
    ]


def _random_trip_fields(rng) -> list[str]:
    day = date(2023, 10, 1) + timedelta(days=rng.randrange(92))
    return [
        _maybe_edge_case(
            rng,
            f"B{min(rng.randrange(7), 4)}",
            ["b1", " B1", "B1 ", "B1!", "", " ", "😀"],
        ),
        _maybe_edge_case(rng, f"{day.month}/{day.day}/{day.year}", EDGE_CASE_DATES),
        _maybe_edge_case(rng, rng.randrange(3), EDGE_CASE_INTEGERS + INVALID_INTEGERS),
        _maybe_edge_case(
            rng, rng.randrange(5, 30), EDGE_CASE_INTEGERS + INVALID_INTEGERS
        ),
    ]


def _random_video_fields(rng) -> list[str]:
    def random_video_id() -> str:
        return _maybe_edge_case(
            rng, f"v{rng.randrange(220)}", [" v1 ", "v1", "V1", " ", "😀", "～"]
        )

    edge_case_counts = [
        "-1",
        "+1",
        " 12 ",
        "1.0",
        "12345678901",
        "9999999999",
        "1\x7f",
        " ",
        "007",
    ]
    fields = [
        random_video_id(),
        _maybe_edge_case(rng, f"u{rng.randrange(25)}", [" u1", " "]),
        "10",
        rng.choice(CATEGORIES),
        _maybe_edge_case(rng, rng.randrange(600), edge_case_counts),
        _maybe_edge_case(rng, rng.randrange(5), edge_case_counts, 0.2),
        *(random_video_id() for _ in range(rng.choice([0, 0, 1, 1, 1, 2, 3, 4]))),
    ]
    n_fields = rng.randint(3, 5) if rng.random() < 0.05 else len(fields)
    return [
        *fields[:n_fields],
        _maybe_edge_case(
            rng, rng.randint(4, 20) / 4, EDGE_CASE_DECIMALS + INVALID_DECIMALS, 0.2
        ),
    ]
