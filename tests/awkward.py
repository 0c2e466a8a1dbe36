"""Generates a small chat dataset full of edge cases: collisions, duplicates and invalid records.

All names, texts, passwords, session keys and malformed payloads are synthetic test data.
Timestamps are coarse-grained, so ties and exact boundary values are common.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.support import at

SLUGS = [
    "lobby",
    "Lobby",
    "dev",
    "dev-2",
    "a_b",
    "quiet",
    "tea",
    "not a slug",
    "",
    "s" * 51,
]
USERNAMES = [
    *(
        "helper_bot",
        "ann",
        "Ann",
        "anne",
        "nan",
        "an",
        "bob",
        "b0b",
        "bob!",
        "a",
        "",
        "u" * 151,
    ),
    *("Zoë", "zoe", "Иван", "иван", "ユキ", "ユ😀", "two words", "x@post.example"),
    *(f"member{number}" for number in range(8)),
]
TEXTS = [
    *(
        "",
        " ",
        "0",
        "ok",
        "null",
        "#1",
        " padded\t",
        "a,b",
        '""',
        "\\",
        '\\"',
        "C:\\u00C9",
        "[]",
    ),
    *(
        "one\ntwo",
        "one\r\ntwo\r",
        "\n",
        "\x00",
        'a\x00"b\x7f\x1f\x08\x0c',
        "\ufeffé\u2028😀",
    ),
    *("&lt; <b> \" '", "<ScRiPt>go()</script>", "<ſcript <3", "1 < 2", "<!-- x"),
    *(
        "Release BROKEN tonight",
        "release, release released",
        "@",
        "@ann,",
        "@ann\u00a0hi",
    ),
]
LONG_TEXTS = [f"chain letter number {number} " * 3 for number in range(40)]
MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        "ping",
        "42",
        "null",
        "{}",
        "[GOOD]",
        "GOOD]",
        "GOOD x",
        "GOOD,0] ",
        "GOODGOOD",
    ),
    '{"message":"a","username":"ann","room":"lobby",}',
    '{"message":"a\n","username":"ann","room":"lobby"}',
    '{"message":"a","username":"ann","room":"lobby","n":NaN}',
    "{'message':'a','username':'ann','room':'lobby'}",
    '{"message":7,"username":"ann","room":"lobby"}',
    '{"message":"a","username":null,"room":"lobby"}',
    '{"Message":"a","username":"ann","room":"lobby"}',
    '{"message":"a","username":"ann","room":"lobby","room":["lobby"]}',
    '{"message":{"a":1,"a":2},"room":"dev","username":"bob","message":"[last]"}',
]
PASSWORDS = ["vault-Kiwi-77"] * 14 + [
    *(
        None,
        "",
        "short",
        "12345678",
        "７０８５７５９８",
        " Password\u00a0",
        "newcomer1",
        "😀" * 7,
    ),
    "remocwen",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = (
        _generate_exports(rng) | _generate_traffic_logs(rng) | _generate_form_logs(rng)
    )
    for log in (
        "frames",
        "conn_events",
        "requests",
        "signups",
        "room_changes",
        "delete_requests",
    ):
        tables[log] += rng.choices(tables[log], k=len(tables[log]) // 5)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _skewed_choice(rng: random.Random, values: list):
    """Return the first value with probability 1/3, otherwise a uniformly random value."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_text(rng: random.Random) -> str:
    mentions = rng.choice(" \t\n\x0b").join(
        f"@{name}" for name in rng.choices(USERNAMES, k=2)
    )
    return rng.choices(
        [rng.choice(TEXTS), mentions, rng.choice(LONG_TEXTS)], [18, 6, 1]
    )[0]


def _generate_exports(rng: random.Random) -> dict[str, list[tuple]]:
    first_day = datetime(2025, 2, 16, 23, tzinfo=UTC)
    room_ids = [3 * index - 3 for index in range(len(SLUGS))]
    user_ids = [2 * index - 2 for index in range(len(USERNAMES))]
    # Dangling foreign keys use the IDs that auto-increment would assign to new rooms and users.
    message_room_ids = [room_id for room_id in room_ids if room_id != 12] + [
        max(room_ids) + 1
    ]
    author_ids = user_ids + list(range(max(user_ids) + 1, max(user_ids) + 4))
    day_offsets = [30, 0, 1, 2, 7, 8, 14, 15, 21, 22, 28, 29, 36, 37, 42]
    second_offsets = [0, 0, 5, 10.000001, 1800, 3600, 5400.000001]
    messages = [
        (
            message_id,
            _skewed_choice(rng, message_room_ids) if rng.random() < 0.98 else 12,
            _skewed_choice(rng, author_ids),
            _random_text(rng),
            first_day
            + timedelta(_skewed_choice(rng, day_offsets), rng.choice(second_offsets)),
        )
        for message_id in rng.sample(range(-50, 3000), 900)
    ]
    names = [
        "Lobby",
        "Lobby",
        "<b>Dev</b>",
        "",
        "n" * 255,
        "n" * 256,
        "Tea",
        "Odd",
        "Odd",
        "Odd",
    ]
    return {
        "rooms": list(zip(room_ids, names, SLUGS, strict=True)),
        "users": [
            (
                user_id,
                username,
                user_id % 10 != 4,
                first_day + timedelta(rng.randrange(-14, 21)),
                rng.choice([None, at(0), at(9000)]),
            )
            for user_id, username in zip(user_ids, USERNAMES, strict=True)
        ],
        "messages": messages,
        "sessions": [
            (
                f"key{index}",
                user_id,
                at(rng.choice([-600, 0, 300])),
                at(rng.choice([900, 10**6])),
            )
            for index, user_id in enumerate([0, 0, -2, 2, 4, 6, 10, None, 999])
        ],
        "spam_labels": [
            (rng.randrange(3000), rng.random() < 0.3, at(0)) for _ in range(300)
        ],
        "common_passwords": [("password",), ("12345678",), ("Vault-Kiwi-77",)],
    }


def _generate_traffic_logs(rng: random.Random) -> dict[str, list[tuple]]:
    session_keys = [f"key{index}" for index in range(10)] + [None, None, "", "KEY0"]
    url_rooms = ["lobby", "Lobby", "dev", "quiet", "nowhere", ""]
    sockets = [
        (f"socket{index // 2}", _skewed_choice(rng, url_rooms)) for index in range(160)
    ]

    def random_timestamp() -> datetime:
        return at(rng.choice([0, 0, 0, 3000, 18000, 200000]) + 60 * rng.randrange(21))

    def random_payload(url_room: str) -> str | None:
        fields = {
            "message": _random_text(rng),
            "username": _skewed_choice(
                rng, ["ann", *USERNAMES, "ghost", "newcomer", "fresh1", "ann "]
            ),
            "room": (
                url_room
                if rng.random() < 0.7
                else rng.choice([*SLUGS, "new-0", "new-1"])
            ),
        }
        json_options = rng.choice(
            [{}, {"separators": ",:", "ensure_ascii": False}, {"indent": 1}]
        )
        valid = json.dumps(fields, sort_keys=rng.random() < 0.1, **json_options)
        malformed = rng.choice(MALFORMED_PAYLOADS)
        return (
            valid
            if rng.random() < 0.8
            else malformed and malformed.replace("GOOD", valid)
        )

    conn_events = []
    for channel_id, url_room in sockets:
        opened_at = random_timestamp()
        session_key = _skewed_choice(rng, session_keys)
        events = [
            ("connect", opened_at),
            ("disconnect", opened_at + timedelta(minutes=rng.randrange(4))),
        ]
        if rng.random() < 0.4:
            actions = rng.choices(
                ["connect", "disconnect", "ping"], [3, 3, 1], k=rng.randint(1, 6)
            )
            events = [(action, random_timestamp()) for action in actions]
        for action, ts in events:
            event_session_key = (
                session_key if rng.random() < 0.9 else rng.choice(session_keys)
            )
            conn_events.append(
                (channel_id, url_room, action, ts, event_session_key, ts)
            )

    frames = []
    for frame_id in rng.sample(range(-100, 2000), 450):
        channel_id, url_room = _skewed_choice(rng, sockets)
        is_flood = channel_id == "socket0"
        received_at = at(5 * rng.randrange(100)) if is_flood else random_timestamp()
        logged_at = received_at + timedelta(
            seconds=rng.choice([0, 1, 1, 600, 600.000001])
        )
        frames.append(
            (
                frame_id,
                url_room,
                received_at,
                random_payload(url_room),
                channel_id,
                logged_at,
            )
        )

    paths = [
        "/rooms/lobby/",
        "/",
        "/rooms/",
        "/rooms/",
        "/rooms/dev",
        "/rooms/dev/\n",
        "/Rooms/",
    ]
    paths += [f"/rooms/{slug}/" for slug in [*SLUGS, "nowhere"]]
    requests = [
        (
            request_id,
            _skewed_choice(rng, session_keys),
            random_timestamp(),
            _skewed_choice(rng, paths),
        )
        for request_id in range(300)
    ]
    return {"conn_events": conn_events, "frames": frames, "requests": requests}


def _generate_form_logs(rng: random.Random) -> dict[str, list[tuple]]:
    def random_timestamp() -> datetime:
        return at(60 * rng.randrange(21))

    usernames = [
        "newcomer",
        "NewComer",
        "\u2003newcomer\n",
        None,
        " ",
        "a.newcomer",
        "n" * 150,
        "BOB",
    ]
    usernames += [*USERNAMES[6:20], *(f"fresh{index}" for index in range(6))]
    signups = []
    for signup_id in range(120):
        password = rng.choice(PASSWORDS)
        confirmation = password if rng.random() < 0.9 else rng.choice(PASSWORDS)
        signups.append(
            (
                signup_id,
                _skewed_choice(rng, usernames),
                password,
                confirmation,
                random_timestamp(),
            )
        )

    slugs = [
        "new-0",
        None,
        "\u00a0new-1 ",
        "s" * 50,
        *SLUGS,
        *(f"new-{n}" for n in range(9)),
    ]
    names = ["Name"] * 10 + [" Padded\u3000", None, " ", "n" * 256]
    room_ids = [None, 3, 6, 9, 12, 15, 18, 25]
    return {
        "signups": signups,
        "room_changes": [
            (
                change_id,
                rng.choice(room_ids),
                rng.choice(names),
                _skewed_choice(rng, slugs),
                random_timestamp(),
            )
            for change_id in range(90)
        ],
        "delete_requests": [
            (request_id, room_id, user_id, random_timestamp())
            for request_id, (room_id, user_id) in enumerate(
                [
                    (6, None),
                    (None, 10),
                    (None, 10),
                    (15, -2),
                    (25, 53),
                    (26, 57),
                    (None, None),
                ]
            )
        ],
    }
