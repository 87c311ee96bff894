"""A small shop dataset dense with edge cases. All rows, valid or malformed, are synthetic.

Timestamps lie on a coarse grid with at most one microsecond of jitter, so that ties and exact
window boundaries occur often.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from random import Random

from liftframe.design import ARMS, FUNNEL_STEPS
from liftframe.sources import schemas
from tests.building import at

# The last two IDs sort differently by code point than by UTF-16 code unit.
USER_IDS = [
    "busy",
    *(f"u{number}" for number in range(110)),
    "",
    "U1",
    "u1 ",
    "ｕ",
    "😀",
]
EXPERIMENTS = ["large"] * 5 + ["medium"] * 2 + ["", "a/b=</c>"]
DEVICES = (
    ["mobile"] * 6
    + ["desktop"] * 3
    + ["", "NA", " smart_tv", "line\r\nbreak", "</script>"]
)
CHANNELS = (
    ["organic"] * 5 + ["paid_search"] * 3 + ["", "réseau_social", 'say "hi", ok', "\\N"]
)
COUNTRIES = ["US", "NA"]
EVENT_NAMES = [*FUNNEL_STEPS.values()] * 4 + [
    "search",
    "error",
    "",
    "Purchase",
    "purchase ",
    "a>b",
]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "-0.50", "-7.25", "0.01", "19.99", "19.99", "4751.50")
]
MALFORMED_LINES = [
    None,
    "",
    ",,,",
    ",,,,",
    '"open,a,b,c',
    'a"b,c,d,e',
    '"a"b,c,d,e',
    "a,b,c,d,e,f",
]
MALFORMED_VALUES = [
    "2025-02-30T00:00:00Z",
    "2025-03-03 00:00:00Z",
    "2025-03-03T24:00:00Z",
    "1.234",
    " 1",
]


class _RandomSampler(Random):
    def maybe(self, value: object) -> object:
        return None if self.random() < 0.04 else value

    def among(self, values: list) -> object:
        return self.maybe(self.choice(values))

    def user(self) -> str | None:
        return self.maybe("busy" if self.random() < 0.3 else self.choice(USER_IDS))

    def moment(self) -> datetime:
        return at(
            days=self.choice([0, 0, 0, 1, 1, 7, 7, 8, 14, 21, 42, 49, 55, 56]),
            minutes=self.choice([0, 0, 0, 5, 30, 60, 720, 1435]),
            microseconds=self.choice([0, 0, 0, 0, 1, -1]),
        )

    def clock(self) -> datetime | None:
        clock_skew_days = self.choice([0] * 40 + [-25_000, 4_000])
        return self.maybe(self.moment() + timedelta(days=clock_skew_days))

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 15
        return self.sample(with_duplicates, len(with_duplicates))


@cache
def odd_tables(seed: int = 0) -> dict[schemas.TableSpec, list[tuple]]:
    """Generate edge-case rows for every input table."""
    rng = _RandomSampler(seed)
    order_ids = [f"o{i}" for i in range(260)]
    feeds = {
        schemas.USERS: [
            (
                user_id,
                rng.clock(),
                rng.among(CHANNELS),
                rng.among(DEVICES),
                rng.among(COUNTRIES),
            )
            for user_id in ["silent", "buyer", *USER_IDS]
            if user_id not in ("u5", "u6")
        ],
        schemas.ASSIGNMENTS: _assignments(rng),
        schemas.EVENTS: _generate_events(rng),
        schemas.ORDERS: [
            (order_id, rng.user(), rng.clock(), rng.among(AMOUNTS))
            for order_id in order_ids[:240]
        ],
        schemas.ORDER_CHANGES: [
            (i, rng.choice(order_ids[200:]), rng.choice(["update", "delete", "Delete"]))
            + (rng.user(), rng.clock(), rng.among(AMOUNTS), rng.clock())
            for i in range(-5, 120)
        ],
        schemas.REFUNDS: [
            (i, rng.among(order_ids), rng.clock(), rng.among(AMOUNTS), None)
            for i in range(120)
        ],
        schemas.EXPOSURES: [
            (i, rng.user(), rng.choice([*EXPERIMENTS, "never_assigned"]))
            + (rng.among([*ARMS, *ARMS, "Control"]), rng.clock())
            for i in range(900)
        ],
        schemas.PAGE_LOADS: [
            (i, rng.user(), rng.among(["home", "home", "Home", ""]), rng.clock())
            + (rng.among([-1, 0, 90, 2000, 2001, 2**31 - 1]),)
            + (rng.among(["Browser/1"] * 20 + ["", "RoBOT", "a Crawler"]),)
            for i in range(600)
        ],
    }
    return {
        **{table: rng.with_repeats(rows) for table, rows in feeds.items()},
        schemas.PLANS: [
            ("large", None, None, 0.3, 0.2, 0.3, 0.2, 0.4, None),
            ("medium", None, None, 1.0, 0.0, float("nan"), None, -1.0, None),
            ("", None, None, float("nan"), 0.9, 0.1, 1e-12, 0.999, None),
            ("never_started", None, None, 0.5, None, None, None, None, None),
        ],
        schemas.BOT_LABELS: [
            (user_id, rng.random() < 0.3, None) for user_id in USER_IDS[:40]
        ],
        schemas.LANDING_LINES: _generate_landing_lines(rng, feeds),
    }


def _assignments(rng: _RandomSampler) -> list[tuple]:
    variants = [*ARMS] * 10 + ["holdout", "Control", "treatment ", ""]
    return [
        *(
            (rng.user(), rng.choice(EXPERIMENTS), rng.among(variants), rng.clock())
            for _ in range(700)
        ),
        *((user_id, "one_arm", "control", at()) for user_id in USER_IDS[:20]),
        *(
            (user_id, "no_units", arm, at())
            for user_id in ("silent", "u5", None)
            for arm in ARMS
        ),
        *(("buyer", "all_buy", arm, at(days=day)) for arm in ARMS for day in (0, 1)),
        ("u1", "no_arms", "holdout", None),
    ]


def _generate_events(rng: _RandomSampler) -> list[tuple]:
    delay_seconds = [0, 0, 60, 61, 3600, 86_400, 86_401, -300, -301]
    rows = [(-1, "buyer", None, "purchase", None, at())]
    for event_id in range(2_500):
        user_id, event_at = rng.user(), rng.clock()
        shared_session_id = f"kiosk{rng.randrange(40)}"
        session_id = rng.among(
            [f"{user_id}-{rng.randrange(4)}"] * 30 + ["", shared_session_id]
        )
        received_at = rng.moment()
        if event_at and event_at.year == received_at.year:
            received_at = event_at + timedelta(seconds=rng.choice(delay_seconds))
        rows.append(
            (
                event_id,
                user_id,
                session_id,
                rng.among(EVENT_NAMES),
                event_at,
                received_at,
            )
        )
    return rows


def _generate_landing_lines(
    rng: _RandomSampler, feeds: dict[schemas.TableSpec, list[tuple]]
) -> list[tuple]:
    lines = []
    for feed, schema in schemas.FEED_SCHEMAS.items():
        header, rows = ",".join(schema.names), feeds[schemas.BASE_TABLES[feed]][:500]
        csv_lines = [
            _format_csv_line(rng, row[: len(schema)]) for row in rng.with_repeats(rows)
        ]
        files = {
            "sound": [header, *csv_lines, *MALFORMED_LINES, header],
            "swapped": [",".join(reversed(schema.names)), *csv_lines[:3]],
            "bare": [header],
        }
        for name, content in files.items():
            lines += [
                (f"{feed}-{name}", line_no, feed, text)
                for line_no, text in enumerate(content, 1)
            ]
        lines.append((f"{feed}-headless", 2, feed, csv_lines[0]))
    lines += [("other", 1, "other", "a,b"), ("other", 2, "other", "1,2")]
    return [
        (line_id, *line) for line_id, line in enumerate(rng.sample(lines, len(lines)))
    ]


def _format_csv_line(rng: _RandomSampler, row: tuple) -> str:
    def format_value(value: object) -> object:
        if rng.random() < 0.01:
            return rng.choice([*MALFORMED_VALUES, None])
        if isinstance(value, datetime):
            return value.isoformat().replace(
                "+00:00", rng.choice(["Z", "+05:30", "-00:45"])
            )
        return f"{value:0{rng.choice([1, 6])}}" if isinstance(value, int) else value

    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting).writerow(map(format_value, row))
    return buffer.getvalue().removesuffix("\r\n")
