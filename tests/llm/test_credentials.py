import random
from itertools import permutations, product

from starsift.llm.credentials import BASE_KINDS, find_credentials, redact_credentials
from tests.llm.brute_force import telling_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_dicts, get_physical_plan

# All keys, passwords and addresses in this file are fake test data.
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP01" * 2
FAKE_SECRET = "MadeUpKey7/" * 3 + "MadeUp7"
HEX_TOKEN = "0123456789abcdef" * 2


def detect_credential_spans(spark, texts, **options):
    rows = sorted(
        collect_dicts(find_credentials(documents(spark, texts), **options)),
        key=lambda row: row["doc_id"],
    )
    return [[tuple(span.values()) for span in row["spans"]] for row in rows]


def test_base_credential_spans_match_reference_regexes(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        *"=: \"'\n😀é",
        "abc",
        "AKIA",
        FAKE_AWS_ACCESS_KEY,
        HEX_TOKEN[:12],
    ]
    rng = random.Random(0)
    texts = [
        *("".join(rng.choices(fragments, k=60)) for _ in range(400)),
        "secret=token : abcdefgh",
        "token==12345",
        f"{FAKE_AWS_ACCESS_KEY[:-1]} {HEX_TOKEN[:23]} {HEX_TOKEN[:24]}",
        "é token=abcdef " * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    actual = [
        [span for span in spans if span[0] in BASE_KINDS]
        for spans in detect_credential_spans(spark, texts)
    ]
    assert actual == list(map(telling_secrets, texts))


def test_weak_matches_require_nearby_supporting_match_in_same_paragraph(spark):
    expected = {
        FAKE_SECRET: [],
        "user=alice host=db.example.org https://example.org": [],
        f"pwd=abc {FAKE_SECRET}": [],
        f"{FAKE_AWS_ACCESS_KEY}\n{FAKE_SECRET}": ["access", "opaque"],
        f"{FAKE_AWS_ACCESS_KEY}\n \n{FAKE_SECRET}": ["access"],
        "user=alice password=abcdefg": ["account", "assign"],
        "user: alice, password: a!c": ["account", "passcode"],
        "pwd=abc server=db.example.org\n\nlogin=bob": ["passcode", "server"],
        "postgres://alice:abc@db.example.org/x": ["url", "userinfo"],
    }
    assert [
        [kind for kind, _, _ in spans]
        for spans in detect_credential_spans(spark, list(expected))
    ] == list(expected.values())


def test_proximity_limit_is_exact_for_any_offset_and_order(spark):
    cases = list(
        product(
            range(12), (1, 10, 11, 25), permutations([FAKE_AWS_ACCESS_KEY, FAKE_SECRET])
        )
    )
    actual = detect_credential_spans(
        spark,
        ["😀" * offset + (" " * gap).join(pair) for offset, gap, pair in cases],
        reach=10,
    )
    assert [len(spans) for spans in actual] == [
        2 if gap <= 10 else 1 for _, gap, _ in cases
    ]


def test_redaction_replaces_each_merged_span(spark, nothing_is_small):
    expected = {
        None: None,
        "clean": "clean",
        f"\ufeff😀 token={HEX_TOKEN}\ufeffé {FAKE_AWS_ACCESS_KEY}": "\ufeff😀 #\ufeffé #",
        f"{FAKE_AWS_ACCESS_KEY} {FAKE_SECRET}.": "# #.",
    }
    docs_df = documents(spark, list(expected))
    redacted_df = redact_credentials(docs_df, "#")
    assert redacted_df.columns == docs_df.columns
    assert [
        row["text"]
        for row in sorted(collect_dicts(redacted_df), key=lambda row: row["doc_id"])
    ] == list(expected.values())
    assert "Python" not in get_physical_plan(
        redacted_df
    ) and "InArrow" not in get_physical_plan(redacted_df)
