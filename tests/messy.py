"""Generate small input tables with as many edge cases as their key constraints allow.

All data is synthetic, including the malformed text. Values come from low-cardinality domains so that ties,
duplicates, nulls and conflicts occur in every combination. Keys are skewed: one author, one channel and one
video each account for about a third of their table.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import (
    parse_ts,
    make_channel_item,
    playlist_item,
    make_response,
    make_stats_item,
    make_uploads_item,
)

NAMES = [
    "ana",
    "Ana",
    "ana ",
    "ana.",
    "bo",
    "Çé-ヌ_1",
    "dee",
    "eli",
    "fay",
    "gus",
    "😀",
    "～",
    "",
]
TAGS = [
    "a",
    "A",
    " a ",
    "a\t",
    "",
    " ",
    None,
    "ÉÑ",
    "éñ",
    "жук",
    *(f"t{number}" for number in range(22)),
]
TITLES = ["one", "two", 'say "hi"\nthen go', "😀" * 70, "", None]
COUNTS = [None, 0, 0, 1, 5, 5, 7, 40, 999, 1000, 12_000, 2_000_000, 9_000_000_000]
PAGES = [f"Page_{number}" for number in range(24)] + ["É_(creator)", "page_1"]
CHANNELS = [f"c{number}" for number in range(12)]
PLAYLISTS = [f"p{number}" for number in range(6)]
VIDEOS = [f"v{number}" for number in range(60)]
# Covers month ends on both sides of a six-month cutoff, a time in the DST gap, and a missing month.
TIMES = [
    None,
    *map(
        parse_ts,
        [
            "2025-11-30 23:59:59",
            "2026-02-27 23:00",
            "2026-02-28 00:00",
            "2026-03-01 00:00",
        ],
    ),
    *map(
        parse_ts,
        [
            "2026-03-08 02:30",
            "2026-03-09 00:00",
            "2026-05-31 23:30",
            "2026-08-24 00:00",
            "2026-08-31 10:00",
        ],
    ),
]
PUBLISHED_AT_VALUES = [
    *[
        "2026-01-01T00:00:00Z",
        "2026-01-01T00:00:00.5Z",
        "2025-12-31T23:59:59Z",
        "2026-03-08T02:30:00Z",
    ],
    *[
        "2026-05-31T23:59:59.25Z",
        "2026-07-01T00:00:00Z",
        "2026-02-30T00:00:00Z",
        "unknown",
        "",
        None,
    ],
]


class MessyDataGenerator(random.Random):
    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def or_null(self, value):
        return None if self.random() < 0.1 else value

    def tags(self):
        return self.or_null(self.choices(TAGS, k=self.choice([0, 1, 2, 3, 6])))

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows)
        return rows

    def json_text(self, fields):
        """Serialize `fields` to JSON with random omissions; occasionally truncate, append data or emit a non-object."""
        text = json.dumps(
            {name: value for name, value in fields.items() if self.random() > 0.05}
        )
        invalid_variants = [
            text[: len(text) // 2],
            text + "}",
            text + text,
            f"[{text}]",
            "null",
            "7",
            "",
            " \t",
        ]
        return self.choice(invalid_variants) if self.random() < 0.12 else text


def make_messy_tables(seed):
    rng = MessyDataGenerator(seed)
    load_times = [
        None,
        *map(
            parse_ts,
            [
                "2026-07-31 08:00",
                "2026-07-30 08:00",
                "2026-07-30 07:59",
                "2026-09-09 00:00",
            ],
        ),
    ]
    handles = [prefix + name for name in NAMES for prefix in ("", "@", "@@")]

    def make_video(video_id, channel_id):
        counts = rng.choices(COUNTS, k=2)
        return (
            video_id,
            channel_id,
            rng.choice(TITLES),
            rng.choice(TIMES),
            *counts,
            rng.tags(),
        )

    tables = {
        "posts_creator": rng.with_copies(
            [make_video(None, rng.or_null(rng.skewed(NAMES)))[1:] for _ in range(220)]
        ),
        "users_yt": [
            (rng.or_null(rng.choice(NAMES)), rng.or_null(rng.choice(PAGES)))
            for _ in range(16)
        ],
        "post_lines": _make_line_rows(rng, [_make_post_line(rng) for _ in range(150)]),
        "wiki_lines": _make_line_rows(
            rng,
            [rng.json_text({"wiki_page": rng.or_null(page), "n": 1}) for page in PAGES],
        ),
        "wiki_responses": rng.with_copies(
            [_make_page_response(rng, response_id) for response_id in range(60)]
        ),
        "watchlist": [
            (
                handle,
                rng.choice(TITLES),
                rng.choice([True, True, True, False, None]),
                rng.choice(TIMES),
            )
            for handle in rng.sample(handles, 18)
        ],
        "watchlist_lines": _make_line_rows(
            rng, ["handle,name", "", *(_make_csv_line(rng, handles) for _ in range(30))]
        ),
        "raw_creators": [
            (handle, channel_id, rng.choice(TITLES), rng.choice(load_times[:4]))
            for handle, channel_id in zip(rng.sample(NAMES, 6), CHANNELS, strict=False)
        ],
        "raw_posts": [
            (*make_video(video_id, rng.skewed(CHANNELS)), rng.choice(load_times))
            for video_id in VIDEOS[15:]
        ],
        "post_readings": rng.with_copies(
            [_make_reading(rng, reading_id) for reading_id in range(240)]
        ),
        "api_responses": rng.with_copies(
            [_make_api_response(rng, response_id) for response_id in range(260)]
        ),
    }
    tables["users_yt"] += [("unfollowed", None)] * 2
    tables["posts_creator"] += [make_video(None, "unfollowed")[1:] for _ in range(3)]
    return tables


def _make_line_rows(rng, lines):
    return [
        (line_id, f"file-{rng.randrange(3)}", line)
        for line_id, line in enumerate(rng.with_copies(lines))
    ]


def _make_post_line(rng):
    def fuzz_number(value):
        return rng.choice(
            [
                value,
                value,
                value,
                str(value),
                "n/a",
                "",
                1.5,
                True,
                [value],
                {"views": 1},
            ]
        )

    epoch_seconds = int((rng.choice(TIMES[1:]) - datetime(1970, 1, 1)).total_seconds())
    return rng.json_text(
        {
            "tags": rng.choice(
                [rng.tags(), rng.tags(), "a,b", "", 3, {"title": "inner"}]
            ),
            "yt_user": rng.or_null(rng.skewed(NAMES)),
            "title": rng.choice(TITLES),
            "published_at": rng.choice(
                [
                    fuzz_number(epoch_seconds),
                    epoch_seconds + 0.75,
                    f"{epoch_seconds}.75",
                    None,
                ]
            ),
            "likes": fuzz_number(rng.choice(COUNTS)),
            "views": fuzz_number(rng.choice(COUNTS)),
        }
    )


def _make_csv_line(rng, handles):
    handle = rng.choice(
        [
            *handles,
            *(f'"{handle}"' for handle in handles[:6]),
            "@" + "é" * 99,
            "@" + "é" * 100,
        ]
    )
    return handle + rng.choice(
        [
            "",
            ",",
            ",Name",
            ',"Last, ""First"""',
            ", padded ,extra",
            ',""',
            "," + "n" * 256,
        ]
    )


def _make_page_response(rng, response_id):
    links = [
        f'<a href="/wiki/{rng.choice([*PAGES, "Nowhere"])}">'
        for _ in range(rng.randrange(4))
    ]
    url_prefixes = [
        "videos.example/@",
        "videos.example/user/",
        "videos-example/@",
        "VIDEOS.EXAMPLE/@",
    ]
    channel_urls = [
        f'"{rng.choice(url_prefixes)}{rng.choice(NAMES)}"'
        for _ in range(rng.randrange(4))
    ]
    opening_tag = rng.choice(['<div class="redirect">', '<div class="article">'])
    body = {"parse": {"text": {"*": " ".join([opening_tag, *links, *channel_urls])}}}
    if rng.random() < 0.1:
        body["error"] = rng.choice([{"code": "busy"}, None])
    fetched_at = parse_ts("2026-08-20") + timedelta(hours=rng.randrange(3))
    return response_id, rng.choice(PAGES), fetched_at, rng.or_null(rng.json_text(body))


def _make_reading(rng, reading_id):
    start = parse_ts("2026-08-01 06:00")
    read_at = start + timedelta(
        days=rng.choice([0, 1, 2, 6, 7, 7, 9]), minutes=rng.choice([0, 0, 1])
    )
    ids = rng.or_null(rng.skewed(VIDEOS[:30])), rng.or_null(rng.skewed(CHANNELS))
    published_at = rng.or_null(start - timedelta(days=rng.randrange(2)))
    tags = rng.skewed(
        [["a", "b"], ["a", "b"], ["b", "a"], ["a", None], [], None, rng.tags()]
    )
    title = rng.choice(["one", "one", "one", None])
    return (
        reading_id,
        *ids,
        title,
        published_at,
        *rng.choices(COUNTS, k=2),
        tags,
        read_at,
    )


def _make_api_response(rng, response_id):
    def skewed_or_null(values):
        return rng.or_null(rng.skewed(values))

    def random_count():
        return rng.or_null(rng.choice([str(rng.choice(COUNTS)), "12", "1.5"]))

    endpoint, keys, max_items, make_item = rng.choice(
        [
            (
                "channel",
                NAMES,
                2,
                lambda: make_channel_item(
                    rng.or_null(rng.choice(CHANNELS)), rng.choice(TITLES)
                ),
            ),
            (
                "uploads",
                CHANNELS,
                2,
                lambda: make_uploads_item(skewed_or_null(PLAYLISTS)),
            ),
            (
                "playlist",
                PLAYLISTS,
                50,
                lambda: playlist_item(
                    *map(
                        skewed_or_null, [VIDEOS, CHANNELS, TITLES, PUBLISHED_AT_VALUES]
                    )
                ),
            ),
            (
                "stats",
                PLAYLISTS,
                9,
                lambda: make_stats_item(
                    skewed_or_null(VIDEOS), random_count(), random_count(), rng.tags()
                ),
            ),
        ]
    )
    tokens = [None, "", "t1", "t2", "t3", "t4"] if endpoint == "playlist" else [None]
    items = [make_item() for _ in range(rng.choice([0, 1, 1, 1, max_items, max_items]))]
    body = rng.json_text({"nextPageToken": rng.choice(tokens), "items": items})
    base_row = make_response(
        response_id,
        endpoint,
        rng.skewed(keys),
        day=rng.choice([1, 2, 4]),
        token=rng.choice(tokens),
    )
    fetched_at = parse_ts("2026-09-04 06:00") + timedelta(
        seconds=rng.choice([0, 0, 1, 299, 300, 4000])
    )
    return (
        *base_row[:5],
        fetched_at,
        rng.choice([200] * 14 + [503, None]),
        rng.choice([body] * 20 + [None]),
    )
