import random

import numpy as np
import pytest

from starsift.llm.repeats import find_equal_suffixes, remove_repeats
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_dicts


def assert_matches_brute_force(spark, texts, min_bytes, **options):
    rows = sorted(
        collect_dicts(remove_repeats(documents(spark, texts), min_bytes, **options)),
        key=lambda row: row["doc_id"],
    )
    assert [row["n_bytes"] for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    actual = [
        ([(span["start"], span["end"]) for span in row["spans"]], row["kept"])
        for row in rows
    ]
    assert actual == remove_repeated_spans(texts, min_bytes)


def generate_ascii_text(length, seed):
    return generate_text(length, seed).replace("é", "e")[:length]


def test_removes_only_repeated_spans_of_at_least_400_bytes(spark):
    passage = generate_ascii_text(1000, 1)
    long_text = generate_ascii_text(150_000, 2)
    texts = [
        f"1{passage[:400]}1",
        f"2{passage[:400]}2",
        f"3{passage[500:899]}3",
        f"4{passage[500:899]}4",
        generate_ascii_text(400, 3)[:200],
        generate_ascii_text(400, 3)[200:],
        generate_ascii_text(400, 3),
        generate_ascii_text(450, 4) + "|" + generate_ascii_text(450, 4),
        passage[:400] + long_text[:400],
        "x" * 400,
        "yz" * 201,
        f"é{generate_ascii_text(399, 5)}é",
        f"ĩ{generate_ascii_text(399, 5)}è",
        long_text,
        long_text[65_000:66_500] + long_text[-400:],
        *EDGE_CASE_TEXTS,
        generate_text(200, 6),
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_span_repeated_in_many_contexts_matches_brute_force_with_small_buckets(
    spark, nothing_is_small
):
    texts = [
        f"{generate_text(70, n // 2)} {generate_text(40 + n % 3 * 20, 999)} {generate_text(70, 100 + n // 3)}"
        for n in range(60)
    ]
    assert_matches_brute_force(spark, texts + texts[:5], 400, max_bucket_segments=2)


@pytest.mark.parametrize("size", [3, 13, 21])
def test_random_binary_alphabet_texts_match_brute_force(spark, size):
    rng = random.Random(size)
    texts = [
        "".join(rng.choices("ab", k=rng.randrange(size * size)))
        for _ in range(2 * size)
    ]
    assert_matches_brute_force(spark, texts, size, max_bucket_segments=20)


def test_suffix_sort_stops_at_depth_limit():
    data = np.frombuffer(b"0123456789ab-0123456789aX-0123456789ab+", np.uint8)
    starts = np.array([0, 13, 26])
    matches_by_depth = {
        depth: sorted(find_equal_suffixes(data, starts, np.zeros(3), depth))
        for depth in (11, 12, 13)
    }
    assert matches_by_depth == {11: [0, 13, 26], 12: [0, 26], 13: []}
