"""Random tables drawn from small pools of edge cases, so ties and boundary values are common.

All prompts, identifiers and malformed CSV lines are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from promptaudit.sources import schemas
from tests.building import department, event, finding, log_row, reply, request, user

TEXT_PIECES = [
    *(
        "123-45-6789",
        "987-65-4321",
        "x123-45-6789",
        "é123-45-6789",
        "١٢٣-٤٥-٦٧٨٩",
        "123-45-678",
    ),
    *(
        "ann@mail.test",
        "ANN@Mail.Test",
        "josé@exémple.test",
        "..b-@c.test-d@e.test",
        "@desk",
    ),
    *(
        "(555) 010-0199",
        "555.010.0199",
        "555-010-0199",
        "91555-010-01999",
        "555\xa0010\xa00199",
    ),
    *("0000 1111 2222 3333", "0000-1111-2222-3333", "0000111122223333"),
    *(
        "ROUTING \n Number",
        "rerouting numbers",
        "Account number: 12-3",
        "account number",
    ),
    *(
        "Draft a reply to 17",
        "draft  A reply to ٩",
        "Fix row 4",
        "🙂",
        "none",
        '"',
        ",",
        "\\",
    ),
]
SEPARATORS = [" ", " ", " ", "", "\n", "\u2003", "-", "."]
LABEL_TEXTS = [
    *(
        None,
        "",
        "none",
        "none",
        "none",
        " None\t",
        "NONE",
        "none, SSN",
        "none,",
        ",",
        "SSN",
    ),
    *(
        "SSN, SSN",
        "SSN,, Email ",
        "\tEmail\xa0",
        "EMAIL, Phone",
        "Phone, Bank account",
        "a  b",
    ),
]
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "n/a",
        "2026-02-30 10:00:00",
        "2026-03-01 24:00:00",
        "2026-03-01 10:00:60",
    ),
    *(
        " 2026-03-01 10:00:00",
        "2026-03-01 10:00:00\n",
        "2026-03-01",
        "2026-3-1 10:00:00",
    ),
    *("2026-03-01 10:00:00.1234567", "2026-03-01 10:00:00Z", "0000-01-01 00:00:00"),
    "٢٠٢٦-03-01 10:00:00",
]
USERNAMES = [
    "ann",
    "ann",
    "Ann",
    "ann ",
    "",
    "bob",
    "zoë",
    "ｚ",
    "𝐳",
    "svc",
    "cy",
    "di",
]
DEPARTMENT_NAMES = [
    "Legal",
    "legal",
    'R&D, "West"',
    "Zahlungsprüfung",
    "",
    "Idle",
    "Sales",
]
COSTS = [
    "0",
    "0",
    "0.00005",
    "0.000330",
    "0.000330",
    "0.00066",
    "0.005",
    "-0.00005",
    "1.25",
]
MATCHED_TEXTS = [
    None,
    "",
    "[REDACTED]",
    ' a, "b" ',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
]
# Daylight saving time starts in New York on this day: clocks skip from 02:00 to 03:00.
SPRING_FORWARD = datetime(2026, 3, 8, 1, 30)


def generate_edge_case_text(rng):
    pieces = rng.choices(TEXT_PIECES, k=rng.choice([0, 1, 1, 2, 5]))
    return "".join(piece + rng.choice(SEPARATORS) for piece in pieces)


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    return {
        **_random_feeds(rng),
        **_random_star(rng),
        schemas.REQUEST_LOGS: [
            _random_log_row(rng, row_id) for row_id in _random_ids(rng, 400, start=3000)
        ],
        schemas.CSV_LINES: _random_csv_lines(rng),
    }


def _random_ids(rng, count, start=0):
    """Generate sparse, unordered ids that exceed the 32-bit integer range."""
    return [
        5_000_000_000 + n for n in rng.sample(range(start, start + 3 * count), count)
    ]


def _random_timestamp(rng):
    return SPRING_FORWARD + timedelta(
        days=rng.choice([-70, -30, -28, -7, -7, -1, 0, 0, 0, 1, 7, 23]),
        minutes=rng.choice([-90, 0, 0, 10, 20, 30, 60, 70, 600]),
        microseconds=rng.choice([0, 0, 0, 1, 250_000]),
    )


def _maybe_null(rng, value):
    return None if rng.random() < 0.06 else value


def _random_feeds(rng):
    request_ids = _random_ids(rng, 250)
    requests = [
        request(
            request_id,
            _maybe_null(rng, generate_edge_case_text(rng)),
            received_at=_maybe_null(rng, _random_timestamp(rng)),
            user_id=_maybe_null(rng, rng.choice(USERNAMES)),
            department=_maybe_null(rng, rng.choice(DEPARTMENT_NAMES)),
        )
        for request_id in request_ids
    ]
    delays = [
        timedelta(microseconds=n) for n in (-1, 0, 1_500_000, 600_000_000, 600_000_001)
    ]
    replies = []
    for reply_id in _random_ids(rng, 400):
        request_row = rng.choice(requests)
        replies.append(
            reply(
                reply_id,
                request_row["request_id"] if rng.random() < 0.95 else 7,
                replied_at=_maybe_null(
                    rng,
                    (request_row["received_at"] or _random_timestamp(rng))
                    + rng.choice(delays),
                ),
                ai_response=_maybe_null(rng, generate_edge_case_text(rng)),
                input_tokens=_maybe_null(rng, rng.randrange(500)),
                output_tokens=_maybe_null(rng, rng.randrange(257)),
            )
        )
    reviews = [
        {
            "review_id": review_id,
            "request_id": rng.choice([*request_ids, 7]),
            "has_pii": rng.choice([True, False, None]),
        }
        for review_id in _random_ids(rng, 300)
    ]
    return {
        schemas.PROMPT_REQUESTS: requests + rng.choices(requests[:5], k=60),
        schemas.MODEL_REPLIES: replies + rng.choices(replies, k=40),
        schemas.PROMPT_REVIEWS: reviews,
    }


def _random_star(rng):
    events = []
    for event_id in _random_ids(rng, 1200):
        department_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 7, 99])
        # Department 4 has zero spend, and department 5 has only refunds (negative costs).
        cost = {4: "0", 5: rng.choice(["-0.001", "-0.004"])}.get(
            department_id, rng.choice(COSTS)
        )
        events.append(
            event(
                event_id,
                _random_timestamp(rng),
                rng.choices(
                    ["CLEARED", "BLOCKED", "blocked", "CLEARED "], [14, 6, 1, 1]
                )[0],
                cost,
                user_id=rng.choice([10] * 6 + [*range(1, 12), 99]),
                department_id=department_id,
                pii_detected=rng.choice([0, 0, 0, 1, 1, 2]),
                prompt_tokens=rng.choice([0, 10, 10, -3, 400]),
                response_tokens=rng.choice([0, 20, 20, 256]),
            )
        )
    event_ids = (
        [row["event_id"] for row in events[:200]]
        + [events[0]["event_id"]] * 60
        + [7] * 5
    )
    pii_types = ["SSN", "Email", "EMAIL", "email ", "", "Phone"]
    return {
        schemas.DEPARTMENTS: [
            department(dept_id, name, f"CC{dept_id % 3}")
            for dept_id, name in enumerate(DEPARTMENT_NAMES, 1)
        ],
        schemas.USERS: [
            user(
                user_id,
                name,
                rng.choice([1, 2, 3, 98]),
                rng.choice(["Clerk", "Unknown", ""]),
            )
            for user_id, name in enumerate(USERNAMES, 1)
        ],
        schemas.AUDIT_EVENTS: events,
        schemas.PII_EVENTS: [
            finding(
                finding_id,
                rng.choice(event_ids),
                rng.choice(pii_types),
                rng.choice(MATCHED_TEXTS),
            )
            for finding_id in _random_ids(rng, 400)
        ],
    }


def _random_log_row(rng, row_id):
    valid_timestamp = _random_timestamp(rng).isoformat(rng.choice(" T"))
    prompt_prefix = rng.choice(
        ["", "", "Draft a reply to ", "Fix row 12 of ", "FIX\trow ٧  of "]
    )
    return log_row(
        row_id,
        log_timestamp=(
            valid_timestamp if rng.random() < 0.85 else rng.choice(INVALID_TIMESTAMPS)
        ),
        user_id=_maybe_null(
            rng, rng.choice([*USERNAMES, "new", "Émile", f"n{rng.randrange(30)}"])
        ),
        department=_maybe_null(rng, rng.choice([*DEPARTMENT_NAMES, "Legal ", "Audit"])),
        use_case=rng.choice(
            [None, "", " ", "Résumé", "\xa0RÉSUMÉ\n", "Unspecified", "Code help"]
        ),
        original_input=_maybe_null(rng, prompt_prefix + generate_edge_case_text(rng)),
        pii_detected=rng.choice(LABEL_TEXTS),
        pii_count=_maybe_null(rng, rng.choice([0, 0, 1, 2, -1])),
        log_action=_maybe_null(
            rng, rng.choice(["CLEARED", "CLEARED", "BLOCKED", "blocked", ""])
        ),
        input_tokens=_maybe_null(rng, rng.choice([0, 10])),
        output_tokens=_maybe_null(rng, rng.choice([20, 20, 255, 256])),
        total_tokens=_maybe_null(rng, 30),
        cost_usd=_maybe_null(rng, Decimal(rng.choice(COSTS))),
        ai_response=rng.choice(
            [None, "", "BLOCKED — not sent to AI", generate_edge_case_text(rng)]
        ),
    )


def _random_cell(rng, column, data_type):
    if rng.random() < 0.04:
        return rng.choice(
            ["", '""', " 1", "+1", "1e3", "1.", "٣", "9" * 19, "2026-02-30 00:00:00"]
        )
    if data_type == "string":
        return rng.choice([f"{column} {rng.randrange(12)}", '"a, ""b"""', " ", "é\\"])
    if data_type == "timestamp_ntz":
        return _random_timestamp(rng).isoformat(rng.choice(" T"))
    if data_type.startswith("decimal"):
        return rng.choice(
            ["0", "1.5", "-0.0000005", "0.00000049", "0.1" + "9" * 45, '"0.25"']
        )
    number = rng.randrange({"department_id": 6, "user_id": 15}.get(column, 120))
    return rng.choice([f"{number}", f"{number}", f"0{number}", f'"{number}"'])


def _random_csv_lines(rng):
    lines = [("notes", "notes.csv", 1, "a,b"), ("notes", "notes.csv", 2, "1,2")]
    for table, row_count in zip(schemas.STAR_TABLES, (5, 10, 40, 30)):
        column_names = list(table.columns)
        headers = {
            "plain": column_names,
            "shuffled": rng.sample(column_names, len(column_names)),
            "extra": ["note", *column_names],
            "twice": [*column_names, column_names[0]],
            "short": column_names[1:],
            "headless": column_names,
        }
        for style, header in headers.items():
            file_name = f"{table.name}_{style}.csv"
            if style != "headless":
                header_cells = [rng.choice([name, f'"{name}"']) for name in header]
                lines.append((table.name, file_name, 1, ",".join(header_cells)))
            for line_no in range(2, row_count + 2):
                text = ",".join(
                    _random_cell(rng, n, table.columns.get(n, "string")) for n in header
                )
                if rng.random() < 0.1:
                    text = rng.choice(
                        ["", f"{text},", f'"{text}', f'x"{text}', f'"a"{text}']
                    )
                lines.append((table.name, file_name, line_no, text))
    columns = schemas.CSV_LINES.columns
    return [
        dict(zip(columns, (n, *line)))
        for n, line in zip(_random_ids(rng, len(lines)), lines)
    ]
