"""Small edge-case input tables with nulls, duplicates, skewed keys and unusual text.

All IDs, names, reviews and intentionally malformed files are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP = pa.timestamp("us", "UTC")

EDGE_CASE_IDS = [
    "007",
    "7",
    "a",
    "A",
    " a ",
    "",
    "a,b",
    'q"q',
    "ｚ",
    "😀",
    "two\nlines",
    "#1",
    "null",
]
USERS = EDGE_CASE_IDS + [f"u{n:02d}" for n in range(47)]
ITEMS = EDGE_CASE_IDS + [f"i{n:03d}" for n in range(107)]
HOT_USER, HOT_ITEM = "u00", "i000"

LEXICON = [
    ("good", "word", 0.7, 0.6, None),
    ("great", "word", 0.9, 0.9, None),
    ("bad", "word", -0.7, 0.7, None),
    ("awful", "word", -1.0, 1.0, None),
    ("naïve", "word", -0.3, None, None),
    ("plain", "word", None, 0.2, None),
    ("very", "intensifier", None, None, 1.5),
    ("slightly", "intensifier", None, None, 0.5),
    ("rather", "intensifier", None, None, None),
    ("not", "negator", None, None, None),
    ("isn't", "negator", None, None, None),
]
WORDS = [term for term, *_ in LEXICON] + [
    *"lamp kettle box strap cover fits works broke gift price size colour x a_b 42 ½½".split(),
    *[
        "GOOD",
        "NAÏVE",
        "Café",
        "箱蓝",
        "isn’t",
        "good's",
        "👍",
        "<br>",
        "\\",
        '"',
        "\t",
        "\n",
        ".",
    ],
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "!!!",
    "a",
    "not. Very, GOOD",
    "very not good",
    "not not bad",
]
RATINGS = [
    1.0,
    2.0,
    3.0,
    3.0,
    4.0,
    4.0,
    4.0,
    5.0,
    5.0,
    5.0,
    5.0,
    4.5,
    0.0,
    6.0,
    -1.0,
    None,
]

HEADER = "reviewerID,reviewerName,asin,overall,summary,reviewText"
FILES = [
    f'{HEADER}\nu01,Al,i001,5,"good, ""great"" lamp","line\nfeed \\"\n007,,7,4.5,,""\n',
    f"\ufeff{HEADER}\r\n\r\nnew1, padded ,i001,-2,unheard kettle, x \r\n"
    "new1,,i002,3,,\r\n,,i003,,,",
    'overall,helpful,asin,reviewerID\n4,"[1, 2]",fresh,new2\n4,"[1, 2]",fresh,new2\n2,,i000,new2\n',
    "reviewerID,overall\nu01,5\nu02,five,extra\n",
    f'{HEADER}\nu01,,i1,five,,\nu01,,i1,"4,5",,\nu01,,i1,4.,,\nu01,,i1, 4,,\nu01,,i1,"4\n",,\n',
    f'{HEADER}\nu01,i1\nu01,,i1,4,,,\n \n""\nnew3,,i000,0,"a\r\nb",\n',
    '"asin","reviewerID","overall"\n"i005","new3","1"\n"i006","u03","٤"',
    HEADER,
    "",
]


def _make_table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def _make_reviews(rng: random.Random) -> pa.Table:
    def sample_text(max_words: int) -> str | None:
        if rng.random() < 0.15:
            return rng.choice(EDGE_CASE_TEXTS)
        return " ".join(rng.choices(WORDS, k=rng.randint(1, max_words)))

    def sample_skewed_key(keys: list, hot_key: str) -> str | None:
        return rng.choices([hot_key, None, rng.choice(keys)], [33, 4, 63])[0]

    def sample_timestamp() -> datetime | None:
        month_start = datetime(
            rng.choice([1969, 2023]), rng.randint(1, 4), 1, tzinfo=UTC
        )
        offset = rng.choice([0, -1, 3_600_000_000, -3_600_000_000, None])
        return None if offset is None else month_start + timedelta(microseconds=offset)

    rows = [
        (
            sample_skewed_key(USERS[:-4], HOT_USER),
            rng.choice([None, "Al", " Bo ", "Zoë", ""]),
            sample_skewed_key(ITEMS[:-4], HOT_ITEM),
            rng.choice(RATINGS),
            sample_text(5),
            sample_text(25),
            rng.choice([None, 0, 3]),
            rng.choice([None, 3, 8]),
            sample_timestamp(),
        )
        for _ in range(900)
    ]
    rows += rng.choices(rows, k=30)
    rows += [(None,) * 9] * 2
    rows.append(("silent", None, "i001", None, None, None, None, None, None))
    rows.append(("blank", None, "i002", 0.0, None, None, None, None, None))
    rows.append(("itemless", "Cy", None, 4.0, "good", "good", 0, 0, None))
    long_texts = ("lamp " * 400 + "last", "box " * 9000 + "awful")
    rows.append(("u01", None, "i001", 1.0, *long_texts, 0, 0, None))
    review_ids = rng.sample(range(-50, 10**6), len(rows))
    return _make_table(
        [(review_id, *row) for review_id, row in zip(review_ids, rows)],
        review_id=pa.int64(),
        user_id=pa.string(),
        user_name=pa.string(),
        item_id=pa.string(),
        rating=pa.float64(),
        summary=pa.string(),
        review_text=pa.string(),
        helpful_votes=pa.int32(),
        total_votes=pa.int32(),
        reviewed_at=TIMESTAMP,
    )


def _make_factors() -> pa.Table:
    """Build factors: a third perfectly correlated, plus drifting, negated and constant vectors."""
    users = USERS[:5] + USERS[5:][::-1]
    vectors = np.random.default_rng(1).normal(size=(len(users), 6))
    vectors[10:30] = (
        vectors[10] * np.arange(1, 21)[:, None] + np.arange(20)[:, None] % 3
    )
    vectors[30:38] = vectors[30] + 0.02 * np.arange(8)[:, None] * vectors[31]
    vectors[38], vectors[39], vectors[40] = -vectors[10], 0.25, 0.0
    return pa.table({"user_id": users, **{f"f{i}": vectors[:, i] for i in range(6)}})


def build_tables() -> dict[str, pa.Table]:
    rng = random.Random(7)
    event_time = datetime(2025, 1, 5, tzinfo=UTC)
    titles = [
        None,
        "",
        " padded ",
        'a "b", c\\',
        "two\nlines",
        "cr\rlf\r\n",
        "Ünï 箱",
        "#x",
        "\\",
    ]
    scores = [
        (
            rng.choice([HOT_USER, rng.choice([None, *USERS]), rng.choice(USERS)]),
            rng.choice([None, *ITEMS]),
            rng.choice([None, 0.0, 4.0, 4.0, 5.3, round(rng.uniform(0, 5), 3)]),
        )
        for _ in range(400)
    ]
    requests = [
        (n, user, event_time)
        for n, user in enumerate([*USERS[:45], None, "U01", "u01", "blank"])
    ]
    files = [(n, event_time, text) for n, text in enumerate(FILES, -1)]
    return {
        "reviews": _make_reviews(rng),
        "review_files": _make_table(
            files + files[:3],
            file_id=pa.int64(),
            delivered_at=TIMESTAMP,
            csv_text=pa.string(),
        ),
        "product_metadata": _make_table(
            [
                (item, rng.choice(titles))
                for item in [None, *ITEMS[:90], *ITEMS[:30] * 2]
            ],
            item_id=pa.string(),
            title=pa.string(),
        ),
        "sentiment_lexicon": _make_table(
            LEXICON,
            term=pa.string(),
            kind=pa.string(),
            polarity=pa.float64(),
            subjectivity=pa.float64(),
            intensity=pa.float64(),
        ),
        "stored_scores": _make_table(
            scores + scores[:20],
            user_id=pa.string(),
            item_id=pa.string(),
            score=pa.float64(),
        ),
        "stored_factors": _make_factors(),
        "recommendation_requests": _make_table(
            requests + requests[:9],
            request_id=pa.int64(),
            user_id=pa.string(),
            requested_at=TIMESTAMP,
        ),
    }


def write(folder: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
