"""PII scanning, redaction and exposure reports match reference implementations using `re`.

All prompts and identifiers here are synthetic test data.
"""

import hashlib
import random
import re
import time
from collections import defaultdict

from promptaudit.functions import pii
from promptaudit.intake import scan
from promptaudit.rawlog import redaction
from promptaudit.reports import exposure
from promptaudit.sources.schemas import PROMPT_REQUESTS, REQUEST_LOGS
from tests.building import create_dataframe, log_row, request, read_stored_rows
from tests.comparing import assert_same_rows

KNOWN_LABELS = {
    "": [],
    "123-45-6789": ["SSN"],
    "١٢٣-٤٥-٦٧٨٩": ["SSN"],
    "\u200d123-45-6789": ["SSN"],
    "x123-45-6789 é123-45-6789 𝐳123-45-6789 123-45-678": [],
    "josé@exémple.test and c@d.test": ["Email"],
    "(555) 010-0199": ["Phone"],
    "91555-010-0199": ["Phone"],
    "555\xa0010\xa00199": ["Phone"],
    "555-010-0199": ["Phone", "Bank account"],
    "0000 1111 2222 3333": ["Credit card"],
    "ROUTING \n Number": ["Routing number"],
    "Account number: 12-3": ["Account number"],
}
FUZZ_PIECES = [
    *"aé1٣_.-@ \n(𝐳\u0301",
    "a@b.c",
    "123-45-6789",
    "555-010-0199",
    "account number ",
]


def fuzzed_texts():
    rng = random.Random(3)
    return ["".join(rng.choices(FUZZ_PIECES, k=rng.randrange(25))) for _ in range(5000)]


def match_instances(requests):
    messages = {row["request_id"]: row["message"] or "" for row in requests}
    return [
        (request_id, label, match_no, match.start() + 1, len(match[0]))
        for request_id, message in messages.items()
        for label, pattern in pii.PATTERNS.items()
        for match_no, match in enumerate(re.finditer(pattern, message), 1)
    ]


def redacted_rows(log_rows):
    def redact(text):
        for pattern in pii.PATTERNS.values():
            text = text and re.sub(pattern, pii.REDACTED, text)
        return text

    for row in log_rows:
        texts = [row["original_input"], row["ai_response"]]
        redacted_texts = [redact(text) for text in texts]
        yield row["id"], row["log_action"], *redacted_texts, redacted_texts != texts


def rows_by_value(data_dir):
    grouped_rows = defaultdict(list)
    for row in read_stored_rows(data_dir, REQUEST_LOGS):
        if row["user_id"] is None:
            continue
        for label in pii.IDENTIFYING_LABELS:
            matches = re.findall(pii.PATTERNS[label], row["original_input"] or "")
            for value in set(map(str.lower, matches)):
                grouped_rows[label, hashlib.sha256(value.encode()).hexdigest()].append(
                    row
                )
    return grouped_rows


def test_scan_assigns_expected_labels(spark):
    rows = [
        request(request_id, text)
        for request_id, text in enumerate([*KNOWN_LABELS, None])
    ]
    expected = [
        (request_id, labels, len(labels), "BLOCKED" if labels else "CLEARED")
        for request_id, labels in enumerate(KNOWN_LABELS.values())
    ]
    expected.append((len(KNOWN_LABELS), None, None, "QUARANTINED"))
    assert_same_rows(
        scan.scan_pii(create_dataframe(spark, PROMPT_REQUESTS, rows + rows)), expected
    )


def test_matching_and_redaction_agree_with_python_on_fuzzed_texts(spark):
    requests = [
        request(request_id, text) for request_id, text in enumerate(fuzzed_texts())
    ]
    matches = scan.find_pii_match_instances(
        create_dataframe(spark, PROMPT_REQUESTS, requests)
    )
    assert_same_rows(matches, match_instances(requests))
    log_rows = [
        log_row(log_id, original_input=text)
        for log_id, text in enumerate(fuzzed_texts())
    ]
    assert_same_rows(
        redaction.redact_log(create_dataframe(spark, REQUEST_LOGS, log_rows)),
        redacted_rows(log_rows),
    )


def test_large_message_is_fully_scanned_in_subquadratic_time(spark):
    message = "a." * 1_000_000 + " @ 123-45-6789"
    start = time.monotonic()
    (row,) = scan.scan_pii(
        create_dataframe(spark, PROMPT_REQUESTS, [request(1, message)])
    ).collect()
    assert row.labels == ["SSN"]
    assert time.monotonic() - start < 60


def test_match_instances(spark, any_dir):
    expected = match_instances(read_stored_rows(any_dir, PROMPT_REQUESTS))
    assert_same_rows(scan.query_pii_match_instances(spark, any_dir), expected)


def test_redacted_export(spark, any_dir):
    expected = redacted_rows(read_stored_rows(any_dir, REQUEST_LOGS))
    assert_same_rows(redaction.query_redacted_log_export(spark, any_dir), expected)


def test_shared_values(spark, any_dir):
    expected = [
        (
            *pii_key,
            user_count,
            len(rows),
            sum(row["log_action"] == "CLEARED" for row in rows),
            min(row["id"] for row in rows),
        )
        for pii_key, rows in rows_by_value(any_dir).items()
        if (user_count := len({row["user_id"] for row in rows})) > 1
    ]
    assert_same_rows(exposure.query_shared_pii_values(spark, any_dir), expected)


def test_sharing_groups(spark, any_dir):
    group_by_user, value_counts = {}, defaultdict(int)
    for rows in rows_by_value(any_dir).values():
        user_ids = {row["user_id"] for row in rows}
        merged_group = user_ids.union(
            *(group_by_user.get(user_id, ()) for user_id in user_ids)
        )
        group_by_user.update(dict.fromkeys(merged_group, merged_group))
        for user_id in user_ids:
            value_counts[user_id] += 1
    expected = [
        (user, min(g), len(g), value_counts[user]) for user, g in group_by_user.items()
    ]
    assert_same_rows(exposure.query_pii_sharing_groups(spark, any_dir), expected)
