"""Small input tables with dirty data and many edge cases.

Values are sampled from short lists so that keys collide, counts tie and timestamps fall exactly on
window and allowed-lateness boundaries. All text, including malformed payloads, is synthetic.
"""

import random
from datetime import datetime, timedelta

from tests.builders import (
    ABSENT,
    START,
    after,
    make_event,
    make_feed_line,
    record,
    write,
)

DOMAINS = ["a.example"] * 5 + [
    "b.example",
    "B.example",
    "b.example ",
    "é.example",
    "",
    None,
]
NAMES = ["Ada", "Ada", "Ada", "ada", "Bo", " ", "", None]
TITLES = [
    "Lake",
    "lake",
    "Lake_1",
    "Lake_2",
    "湖",
    "😀",
    "\uff5e",
    'a "b"\t\\c\nd',
    "",
    None,
]
USERS = [0, -3, *[1] * 12, *range(2, 32)]
FLAGS = [True, True, False, False, None]

DELAYS = [
    timedelta(minutes=m) for m in (-5, 0, 0, 0, 1, 60, 61, 120, 360, 420, 421, 3000)
]
OFFSETS = [timedelta(seconds=s) for s in (0, 0, 0.25, 1, 59, 60, 1800, 3599.999999)]
HOURS = [-9000, -26, *range(-2, 9), *range(5), 29, 30, 40, 52, 53, 76, 77]

LOG_START = datetime(2025, 4, 1, 22)
INVALID_PAYLOADS = [
    "",
    " ",
    "null",
    "5",
    '"text"',
    "[1]",
    "{}",
    "{oops",
    make_event()[:-9],
    make_event() + "}",
]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    writes = _generate_writes(rng)
    events = [_generate_event(rng, writes) for _ in range(220)]
    return {
        "page_rows": writes,
        "log_records": _generate_log_records(rng, events),
        "feed_lines": _generate_feed_lines(rng, events),
        "api_requests": _generate_requests(rng),
        "report_triggers": _generate_triggers(rng),
        **_generate_stored_reports(rng),
    }


def _generate_timestamp(rng: random.Random) -> datetime:
    return after(hours=rng.choice(HOURS)) + rng.choice(OFFSETS)


def _generate_writes(rng: random.Random) -> list[dict]:
    writes = []
    for write_id in range(900):
        # Simulate skew: one hot key receives a third of all writes.
        is_hot_key = write_id % 3 == 0
        page_id, created_at = (
            (1, after(hours=2))
            if is_hot_key
            else (rng.randrange(6), _generate_timestamp(rng))
        )
        values = {
            "batch_id": write_id // 40,
            "written_at": created_at + rng.choice(DELAYS),
            "event_id": rng.choice(["e1", "e1", None]),
            "user_id": rng.choice(USERS),
            "domain": rng.choice(DOMAINS),
            "title": rng.choice(TITLES),
            "user_name": rng.choice(NAMES),
            "is_bot": rng.choice(FLAGS),
        }
        if writes and rng.random() < 0.1:
            writes.append(rng.choice(writes) | {"write_id": write_id})
        else:
            writes.append(write(write_id, page_id, created_at, **values))
    # Add a burst of writes from one user, and a replayed batch.
    writes += [
        write(1000 + n, created_at=after(seconds=9 * n), user_id=40) for n in range(9)
    ]
    writes += writes[100:160]
    rng.shuffle(writes)
    return writes


def _generate_event(rng: random.Random, writes: list[dict]) -> str:
    def maybe_corrupt(value, *edge_cases):
        return value if rng.random() < 0.85 else rng.choice([ABSENT, None, *edge_cases])

    if rng.random() < 0.08:
        return rng.choice(INVALID_PAYLOADS)
    source_row = rng.choice(writes)
    event_time = (
        source_row["created_at"] if rng.random() < 0.3 else _generate_timestamp(rng)
    )
    time_with_offset = (
        f"{(event_time + timedelta(hours=5, minutes=30)).isoformat()}+05:30"
    )
    account_age = timedelta(hours=rng.choice([-1, 0, 1, 24, 30 * 24]))
    link_target = rng.choice(["Lake", "lake", "Lake 1", "Lake 2", "湖", "Nowhere"])
    return make_event(
        maybe_corrupt(
            source_row["page_id"], str(source_row["page_id"]), "x9", 2**63, 1.5
        ),
        maybe_corrupt(
            event_time,
            time_with_offset,
            time_with_offset,
            "2025-02-30T10:00:00Z",
            "soon",
        ),
        meta__id=maybe_corrupt(f"id-{rng.randrange(120)}", 17, ""),
        meta__domain=maybe_corrupt(source_row["domain"]),
        page_title=maybe_corrupt(source_row["title"], 1984),
        performer__user_id=maybe_corrupt(source_row["user_id"], "12", "twelve"),
        performer__user_text=maybe_corrupt(source_row["user_name"]),
        performer__user_is_bot=maybe_corrupt(source_row["is_bot"], "yes", 1),
        performer__user_groups=maybe_corrupt(
            rng.choices(["*", "user", "bot"], k=rng.randrange(4)), "*"
        ),
        performer__user_registration_dt=maybe_corrupt(
            f"{(event_time - account_age).isoformat()}Z", "never"
        ),
        page_namespace=maybe_corrupt(rng.choice([0, 6]), "main"),
        page_is_redirect=maybe_corrupt(rng.random() < 0.7, "true"),
        rev_len=maybe_corrupt(rng.randrange(5), "long"),
        comment=maybe_corrupt(
            f"#Tool (#tool_2) a#no #9no #TOOL [[Old]] [[{link_target}]] [[]]", 5, "#x"
        ),
        novelty__deep__deeper=rng.choice([ABSENT, 1.5, [{"hidden": 1}], {}]),
    )


def _generate_log_records(rng: random.Random, events: list[str]) -> list[dict]:
    duplicate_events = [make_event(99, LOG_START, meta__id="flood")] * 150
    payloads = [
        *events,
        *rng.sample(events, 60),
        *duplicate_events,
        None,
        b'{"meta":{"id":"\xff"}}',
    ]
    rng.shuffle(payloads)
    offsets = {0: 0, 1: 500, 5: 0}
    records = []
    for index, payload in enumerate(payloads):
        partition = rng.choice([0, 0, 1, 5])
        offsets[partition] += rng.choice([1] * 12 + [2, 40])
        logged_at = LOG_START + timedelta(minutes=index // 2 - rng.choice([0, 0, 0, 7]))
        metadata = {"log_partition": partition, "logged_at": logged_at}
        records.append(record(offsets[partition], payload, **metadata))
    return records


def _generate_feed_lines(rng: random.Random, events: list[str]) -> list[dict]:
    noise_lines = [
        "",
        "",
        ":ok",
        "event: message",
        f"data:{make_event()}",
        " data: 1",
        "Data: 1",
        "data: ",
    ]
    lines = [
        f"data: {payload}{rng.choice(['', '', ' '])}" for payload in events * 2
    ] + noise_lines * 5
    lines += [f"data: {make_event(99, LOG_START, meta__id='flood')}"] * 100
    rng.shuffle(lines)
    return [
        make_feed_line(
            line_number,
            line,
            connection_id=rng.randrange(25),
            received_at=LOG_START + timedelta(minutes=rng.randrange(-20, 230)),
        )
        for line_number, line in enumerate(lines)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    endpoints = ["hourly_stats", "bot_stats", "top_users", "domains", "pages_by_user"]
    endpoints += [
        "domain_count",
        "domain_count",
        "page_detail",
        "active_users",
        "other",
        None,
    ]
    time_bounds = [
        datetime(1900, 1, 1),
        START,
        after(hours=1),
        after(hours=2),
        after(hours=9000),
        None,
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": _generate_timestamp(rng) + rng.choice(DELAYS),
            "endpoint": rng.choice(endpoints),
            "user_id": rng.choice([0, 1, 1, 2, 40, 404, None]),
            "domain": rng.choice([*DOMAINS, "unknown.example"]),
            "page_id": rng.choice([1, 1, 1, 2, 3, 1000, 404, None]),
            "start_time": rng.choice(time_bounds),
            "end_time": rng.choice(time_bounds),
        }
        for request_id in range(500)
    ]
    return requests + requests[:60]


def _generate_triggers(rng: random.Random) -> list[dict]:
    trigger_times = [
        after(hours=rng.randrange(1, 16)) + rng.choice(OFFSETS) for _ in range(22)
    ]
    return [
        {
            "trigger_id": trigger_id,
            "fired_at": fired_at,
            "cause": rng.choice(["hourly", "startup"]),
        }
        for trigger_id, fired_at in enumerate(
            [*trigger_times, trigger_times[0], after(hours=37)]
        )
    ]


def _generate_stored_reports(rng: random.Random) -> dict[str, list[dict]]:
    domains = sorted({*DOMAINS, "gone.example"} - {None})
    counts = [None, 0, 1, 1, 2, 9]

    def generate_windows() -> list[dict]:
        spans = [
            (0, 6),
            (2, 3),
            *((start, start + 6) for start in rng.sample(range(-7, 0), 4)),
        ]
        return [
            {"time_start": after(hours=start), "time_end": after(hours=end)}
            for start, end in spans
        ]

    return {
        "stored_hourly_stats": [
            {
                "hour_bucket": after(hours=hour),
                "domain": domain,
                "page_count": rng.choice(counts),
            }
            for hour in (-3, -1, 0, 1, 1.5, 4, 5, 6)
            for domain in rng.sample(domains, 4)
        ],
        "stored_bot_stats": [
            window | {"domain": domain, "created_by_bots": rng.choice(counts)}
            for window in generate_windows()
            for domain in rng.sample(domains, 3)
        ],
        "stored_top_users": [
            window
            | {
                "user_id": user_id,
                "user_name": rng.choice(NAMES),
                "page_count": rng.choice(counts),
                "page_titles": rng.choice([None, [], ["b", "a"], [None]]),
            }
            for window in generate_windows()
            for user_id in rng.sample(range(40), rng.choice([1, 20, 26]))
        ],
    }
