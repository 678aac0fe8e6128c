import hashlib
import random
import re

import pytest

from hourmart.llm import queries
from hourmart.llm.credentials import find_secrets, redact_secrets
from tests.helpers import assert_same_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, get_physical_plan, read_sample_rows

# All credentials in this file are fake test values.
ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
SECRET_KEY = "MadeUp0Key1" * 3 + "ForTest"
HEX = "0123456789abcdef" * 2

KEYWORDS = "password|passwd|secret|token|api_?key"
PATTERNS = [
    ("assign", rf"""(?ai)({KEYWORDS})["']? *[:=] *["']?([\w+/.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]

KEY_LINKING_CASES = {
    SECRET_KEY: [],
    "user=alice host=db.example.org https://example.org": [],
    f"{ACCESS_KEY_ID} {SECRET_KEY}": ["access", "linked_key"],
    f"{ACCESS_KEY_ID}{' ' * 256}{SECRET_KEY}": ["access", "linked_key"],
    f"{ACCESS_KEY_ID}{' ' * 257}{SECRET_KEY}": ["access"],
    f"{ACCESS_KEY_ID}\n\n{SECRET_KEY}": ["access"],
    f"[one]\n{ACCESS_KEY_ID}\n[two]\n{SECRET_KEY}": ["access"],
    f"{SECRET_KEY} pwd=abc": [],
    f"https://example.org/commit/{HEX}": ["hex"],
    "host=example.org\nuser=alice\npwd=a!c": [
        "linked_host",
        "linked_account",
        "linked_password",
    ],
    "pg://alice:a!c@db.example.org:5432/x": ["linked_userinfo", "linked_endpoint"],
    "https://api.example.org token=madeup": ["linked_endpoint", "assign"],
}


def expected_scan(doc_id: int, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), pattern_idx, f"{kind}:{match.start()}:{match.end()}")
        for pattern_idx, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(span[1] == pattern_idx for span in spans)
        for pattern_idx in range(len(PATTERNS))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_strong_spans_match_reference_regexes(spark, sample_source, tmp_path):
    rng = random.Random(0)
    fragments = ["token", "PassWd", "API_KEY", "toKen", *'=: "😀é', "\n\n", "abcde"]
    fragments += [ACCESS_KEY_ID, ACCESS_KEY_ID[:-1], HEX[:23], "f", "secret="]
    rows = [(-n, "".join(rng.choices(fragments, k=40))) for n in range(3, 600)]
    rows += [(-1, None), (-2, f"é {HEX} " * 20_000)]
    rows += read_sample_rows(sample_source, "documents", "doc_id", "text")
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scan = queries.secret_scan(spark, str(tmp_path))
    assert_same_rows(scan.drop("spans"), [expected_scan(*row) for row in rows])
    assert not re.search("Python|Arrow|Pandas|NestedLoop", get_physical_plan(scan))


def test_weak_matches_require_nearby_counterpart_in_same_scope(spark):
    spans = dict(
        find_secrets(
            spark.createDataFrame(enumerate(KEY_LINKING_CASES), DOCUMENT_SCHEMA)
        ).collect()
    )
    assert {
        text: [span.kind for span in spans[doc_id]]
        for doc_id, text in enumerate(KEY_LINKING_CASES)
    } == KEY_LINKING_CASES
    assert [span.is_linked for span in spans[3] + spans[4]] == [True, True, False]


@pytest.mark.parametrize("doc_id", [1, None])
def test_redaction_masks_only_detected_spans(spark, doc_id):
    redaction_cases = {
        f'😀 token = "{HEX}" é': '😀 #" é',
        f"{ACCESS_KEY_ID}\ufeff and {SECRET_KEY}": "#\ufeff and #",
        f"{HEX}{ACCESS_KEY_ID}": "##",
        f"only {SECRET_KEY}": f"only {SECRET_KEY}",
        f"{HEX} x " * 5000: "# x " * 5000,
        "": "",
        None: None,
    }
    rows = [(doc_id, text, "clash", 7) for text in redaction_cases] * 2
    documents = spark.createDataFrame(
        rows, f"{DOCUMENT_SCHEMA}, text_key string, row int"
    )
    expected = [(doc_id, text, "clash", 7) for text in redaction_cases.values()] * 2
    assert_same_rows(redact_secrets(documents, mask="#"), expected)


def test_detects_minimum_length_hex_secret_at_any_offset(spark):
    prefixes = [
        *("x " * n for n in range(26)),
        *("x" * n for n in range(26)),
        "😀 \n" * 500_000,
    ]
    rows = [
        (n, f"{prefix}{'a1' * 12}{' z' * (n % 2)}") for n, prefix in enumerate(prefixes)
    ]
    results = find_secrets(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).collect()
    spans = {
        row.doc_id: [(span.start, span.end) for span in row.spans] for row in results
    }
    assert spans == {
        n: [(len(prefix), len(prefix) + 24)] for n, prefix in enumerate(prefixes)
    }
