"""Tests for exact pattern spans and novelty-based detection of generated keys. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import re
import string
from random import Random
from uuid import UUID

import pytest

from linehouse.llm import queries
from linehouse.llm.secret_scan import find_common_identifiers, scan_secrets
from tests.building import collect_dicts
from tests.llm.corpus import collect_by_doc_id, make_numbered_documents, generate_prose

SAMPLE_CODE = """import os
def connect(config):
    session_timeout_seconds = config.get("timeout", 30)
    client = StorageClient(region=config.region, retries=3)
    {}
    return client.open(config.bucket_name)
"""


def spans(spark, texts, identifiers=()) -> list[list[tuple]]:
    secrets_by_doc = collect_by_doc_id(
        scan_secrets(make_numbered_documents(spark, texts), identifiers), "secrets"
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in doc_spans]
        for text, doc_spans in zip(texts, secrets_by_doc)
    ]


def test_pattern_boundary_cases(spark):
    access_key = "AKIA" + "Z" * 16
    hex_digits = "0123456789abcdef01234567"
    expected = {
        "\U0001f3c0é PassWd' : 'aaaaaa'": [("assign", "PassWd' : 'aaaaaa")],
        "token=abcde": [],
        "token: token: aaaaaaa": [],
        "to\u212aen=aaaaaa ſecret=aaaaaa": [],
        f"{access_key[:-1]} x{access_key}": [("access", access_key)],
        f"{hex_digits[1:]} g{hex_digits}A": [("hex", hex_digits)],
        f"apikey={hex_digits}": [
            ("assign", f"apikey={hex_digits}"),
            ("hex", hex_digits),
        ],
    }
    assert spans(spark, list(expected)) == list(expected.values())


def test_detects_generated_keys_that_match_no_pattern(spark):
    rng = Random(0)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 48))
        )
        for _ in range(60)
    ]
    templates = [
        SAMPLE_CODE.format('signing_key = "{0}"'),
        "Authorization: Bearer {0}",
        generate_prose(rng, 90) + " pwd {0} and {0}",
    ]
    texts = [templates[i % 3].format(key) for i, key in enumerate(keys)]
    assert [doc_spans[:1] for doc_spans in spans(spark, texts)] == [
        [("novel", key)] for key in keys
    ]


@pytest.mark.parametrize(
    "letters",
    [string.ascii_letters + "+/", string.ascii_lowercase],
    ids=["base64", "base36"],
)
def test_detects_keys_surrounded_by_other_keys(spark, letters):
    rng = Random(2)
    keys = ["".join(rng.choices(letters + string.digits, k=32)) for _ in range(40)]
    assert spans(spark, ["\n".join(f"SIGNING_KEY = {key}" for key in keys)]) == [
        [("novel", key) for key in keys]
    ]


@pytest.mark.parametrize("kind", ["uuid", "hex32", "hex64", "base32"])
def test_detects_small_alphabet_keys_in_env_files_and_logs(spark, kind):
    # The keys, environment variables and log lines are synthetic.
    rng = Random(3)
    generate_key = {
        "uuid": lambda: str(UUID(int=rng.getrandbits(128), version=4)),
        "hex32": lambda: rng.randbytes(16).hex().upper(),
        "hex64": lambda: rng.randbytes(32).hex().upper(),
        "base32": lambda: "".join(rng.choices(string.ascii_uppercase + "234567", k=32)),
    }[kind]
    names = "DB_PORT CACHE_TTL MAX_BODY_SIZE QUEUE_DEPTH WORKER_COUNT BUILD_ID JOB_LIMIT BACKOFF_MS".split()
    env = "".join(
        f"{prefix}_{name}={rng.randrange(10**5)}\n"
        for prefix in ("WEB", "FEED")
        for name in names
    )
    request_ids = (UUID(int=rng.getrandbits(128), version=4) for _ in range(6))
    log = "".join(
        f"2026-03-14T09:2{n}:57Z INFO GET /cart/{request_id} 200 38ms\n"
        for n, request_id in enumerate(request_ids)
    )
    templates = [f"{env}ENCRYPTION_KEY={{}}\n{env}", f"{log}Bearer {{}}\n{log}"]
    keys = [generate_key() for _ in range(200)]
    actual = spans(
        spark, [template.format(key) for template in templates for key in keys]
    )
    assert (
        sum(doc_spans == [("novel", key)] for doc_spans, key in zip(actual, keys * 2))
        == 400
    )
    non_secrets = [
        template.format(placeholder)
        for template in templates
        for placeholder in (UUID(int=0), "0A" * 16, "A2B3" * 8)
    ]
    non_secrets += [
        templates[1].format(name)
        for name in ("oauth2clientsecret", "s3bucketname", "base64encoded")
    ]
    assert not any(
        spans(spark, [*non_secrets, templates[0].format("FEED_WORKER_COUNT")])
    )


def test_detects_all_parts_of_multipart_and_multiline_credentials(spark):
    rng = Random(1)
    parts = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=64))
        for _ in range(12)
    ]
    pem_lines = ["-----BEGIN MADE-UP KEY-----", *parts, "-----END MADE-UP KEY-----"]
    expected = {
        "\n".join(pem_lines): parts,
        "\r\n  ".join(pem_lines) + "\r\n": parts,
        "\\n".join(pem_lines): [f"n{part}" for part in parts],
        f"Authorization: Bearer {'.'.join(parts[:3])}.": parts[:3],
        f"passphrase: |\n  {parts[0]}\npicture: {parts[1]}": parts[:1],
        SAMPLE_CODE.format(f'signing_key = (\n        "{parts[0]}"\n    )'): parts[:1],
        f"They lost the key.\n{parts[0]}": [],
        f"key:\n\n{parts[0]}": [],
        "key:\n": [],
    }
    assert spans(spark, list(expected)) == [
        [("novel", part) for part in expected_parts]
        for expected_parts in expected.values()
    ]


def test_ignores_identifiers_placeholders_and_strings_outside_sensitive_contexts(spark):
    lines = [
        "auth = load_default_credentials_provider()",
        "key = session_timeout_seconds",
        'key = os.environ["DATABASE_CONNECTION_STRING"]',
        "credential = createAuthorizationHeader(request)",
        'key = "xxxxxxxxxxxxxxxxxxxxxxx1"',
        "# the key to internationalisation",
        'picture = "Zq8LmT4vXw2Rk9NbY7cHs3Jd"',
    ]
    assert spans(spark, [SAMPLE_CODE.format(line) for line in lines]) == [[]] * len(
        lines
    )


def test_common_identifiers_include_corpus_names_but_not_keys(spark):
    name = "quixoticZebraVortexJumble"
    key = "Zq8LmT4vXw2Rk9NbY7cHs3Jd"
    texts = [f"key = {name}", f"key = {key}", f"{name} {key} rare_name"]
    identifiers = find_common_identifiers(make_numbered_documents(spark, texts))
    assert identifiers == [name, "rare_name"]
    assert spans(spark, texts[:2]) == [[("novel", name)], [("novel", key)]]
    assert spans(spark, texts[:2], identifiers) == [[], [("novel", key)]]


def test_secret_spans_query_matches_reference_regexes(spark, sample_tables):
    patterns = {
        "assign": (
            r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    docs_df = queries.read_table(spark, sample_tables, "documents")
    rows = collect_dicts(
        queries.secret_spans(spark, sample_tables).join(docs_df, "doc_id")
    )
    assert len(rows) == docs_df.count() and any(row["spans"] for row in rows)
    for row in rows:
        regex_spans = []
        for kind, (pattern, min_length) in patterns.items():
            matches = [
                match
                for match in re.finditer(pattern, row["text"])
                if len(match[1]) >= min_length
            ]
            assert row[f"n_{kind}"] == len(matches)
            regex_spans += [
                (match.start(), f"{kind}:{match.start()}:{match.end()}")
                for match in matches
            ]
        expected_spans = [
            span for _, span in sorted(regex_spans, key=lambda entry: entry[0])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("novel")
        ] == expected_spans
