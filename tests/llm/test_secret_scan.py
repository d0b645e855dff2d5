"""Tests for secret detection and redaction. All credentials in this file are fake and grant no access."""

import time
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pytest

from landloom import MissingInputError
from landloom.llm.inputs import read_table
from landloom.llm.kernels.findings import find_candidates
from landloom.llm.secret_scan import (
    MASK,
    fit_secret_model,
    list_candidates,
    redact_secrets,
    scan_for_secrets,
)
from landloom.llm.starter_findings import generate_synthetic_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import get_query_plan, collect_dicts, collect_sorted_tuples


def random_string(length, alphabet=ascii_letters + digits, seed=0):
    return "".join(Random(seed + length).choices(alphabet, k=length))


def make_pem_block(label, *headers, line_end="\n"):
    return line_end.join(
        [
            f"-----BEGIN {label}-----",
            *headers,
            random_string(64),
            random_string(63),
            "Ab==",
            f"-----END {label}-----",
        ]
    )


HEX_TOKEN = random_string(40, "0123456789abcdef")
SECRETS = {
    'token = "{}" and so on': HEX_TOKEN,
    "é password={}": random_string(14),
    "the key {} was rotated": "AKIA" + random_string(16, ascii_uppercase + digits),
    "mysql://root:{}@db.example.com/app": random_string(15),
    "Authorization: Bearer {}": random_string(44),
    "redis://:{}@cache.example.com:6379": random_string(16),
    "db_password = '{}'; next": f"{random_string(7)},{random_string(4)};{random_string(6)}",
    "{}\nafter": make_pem_block("PRIVATE KEY"),
    "encrypted\n{}": make_pem_block(
        "RSA PRIVATE KEY",
        "Proc-Type: 4,ENCRYPTED",
        f"DEK-Info: AES-128-CBC,{HEX_TOKEN[:32]}",
        "",
    ),
    "exported\r\n{}": make_pem_block(
        "PGP PRIVATE KEY BLOCK", "Version: 2", "", line_end="\r\n"
    ),
    '"private_key": "{}\\n"': make_pem_block("PRIVATE KEY", line_end="\\n"),
}
NON_SECRETS = [
    f"fixed in commit {HEX_TOKEN} today",
    f'"sha256": "{random_string(64, "0123456789abcdef")}"',
    'api_key = "your_api_key_here"',
    "password: ${DATABASE_PASSWORD}",
    "token = xxxxxxxxxxxxxxxxxxxxxxxx",
    "secret = settings.client_secret",
    "class DefaultConnectionFactoryV2 is new",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(generate_synthetic_findings(spark))


def test_model_accuracy_on_held_out_findings(spark, model):
    *input_columns, labels = zip(
        *collect_sorted_tuples(generate_synthetic_findings(spark, 1000, seed=7))
    )
    votes = model.trees.count_votes(
        np.array([model.describe(*finding) for finding in zip(*input_columns)], float)
    )[:, 0]
    assert np.mean(votes.argmax(axis=1) == labels) >= 0.98


def test_flags_secrets_and_rejects_false_positives(spark, model):
    texts = [template.format(secret) for template, secret in SECRETS.items()]
    scanned_df = scan_for_secrets(
        make_documents_df(spark, texts + NON_SECRETS), model, path="source"
    )
    actual = [
        [
            (row.text[finding.start : finding.end], finding.is_secret)
            for finding in row.findings
        ]
        for row in scanned_df.collect()
    ]
    assert actual[: len(texts)] == [[(secret, True)] for secret in SECRETS.values()]
    assert [[is_secret for _, is_secret in row] for row in actual[len(texts) :]] == [
        [False]
    ] * len(NON_SECRETS)
    assert "Exchange" not in get_query_plan(scanned_df)


def test_redacts_only_secrets_in_edge_case_and_long_texts(spark, model):
    secret_template = (
        f"{prose(1, 60_000)} é token={{0}} between {NON_SECRETS[0]} secret: {{0}}"
    )
    clean_texts = [*EDGE_CASE_TEXTS, *NON_SECRETS, "a" * 200_000 + " 1a"]
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [*clean_texts, *[secret_template.format(HEX_TOKEN)] * 2]
        ),
        "changed",
        "path",
        "findings",
    )
    redacted_df = redact_secrets(docs_df, model, path="source")
    assert redacted_df.columns == docs_df.columns
    assert [(row["text"], row["path"]) for row in collect_dicts(redacted_df)] == [
        (text, "extra") for text in [*clean_texts, *[secret_template.format(MASK)] * 2]
    ]
    assert collect_dicts(scan_for_secrets(make_documents_df(spark, []), model)) == []


@pytest.mark.parametrize(
    "unit",
    [
        "eyJ-",
        "eyJabcdefgh.",
        "://a:",
        "key='",
        'key="a,',
        "a1-",
        "-----BEGIN PRIVATE KEY-----\nComment: ",
        "\\n",
    ],
)
def test_fully_scans_large_adversarial_input_within_time_limit(unit):
    key = "AKIA" + random_string(16, ascii_uppercase + digits)
    start_time = time.process_time()
    [findings] = find_candidates(
        pa.array([f"-----BEGIN PRIVATE KEY-----{unit * (10**6 // len(unit))}@ {key}"])
    )
    assert findings[-1].candidate == key
    assert time.process_time() - start_time < 10


def test_flags_exactly_the_sample_documents_with_credentials(spark, model, sample_dir):
    scanned_df = scan_for_secrets(
        read_table(spark, sample_dir, "documents"), model, path="source"
    ).selectExpr(
        "exists(findings, it -> it.is_secret) AS flagged",
        r"""text RLIKE '(?i)AKIA[0-9a-z]{16}|password=[0-9a-f]{8}|token = "[0-9a-f]{8}' AS leaks""",
    )
    assert set(collect_sorted_tuples(scanned_df)) == {(False, False), (True, True)}


def test_model_learns_path_features_from_labeled_findings(spark):
    def make_corpus(seeds):
        sources = ["config/prod.env", "tests/fixtures/keys.txt"] * (len(seeds) // 2)
        return make_documents_df(
            spark,
            [f"token={random_string(30, seed=seed)}" for seed in seeds],
            sources=sources,
        )

    labeled_df = list_candidates(make_corpus(range(200)), path="source").selectExpr(
        "*", "doc_id % 2 = 0 AS is_secret"
    )
    scanned_df = scan_for_secrets(
        make_corpus(range(500, 510)),
        fit_secret_model(labeled_df, tree_count=15),
        path="source",
    )
    assert [row["findings"][0]["is_secret"] for row in collect_dicts(scanned_df)] == [
        True,
        False,
    ] * 5
    with pytest.raises(MissingInputError):
        fit_secret_model(labeled_df.filter("doc_id < 0"))
