"""Tests for text cleaning, stemming, sentiment and strict JSON parsing. Malformed inputs are synthetic."""

import random
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from starsift.bounded import create_small_dataframe
from starsift.functions import text
from starsift.functions.expressions import dictionary
from starsift.functions.json_values import parse_json_fields, json_number
from starsift.functions.stemming import english_stem
from starsift.operators.reviews import with_clean_text, with_style_features
from starsift.operators.sentiment import Lexicon
from starsift.plans.reviews import lexicon_sentiment, rule_based_sentiment
from starsift.sources.tables import load
from tests import plain_stemmer
from tests.awkward_tables import EDGE_CASE_TOKENS
from tests.support import assert_same_table, by, frame


def make_text_df(spark, texts):
    return create_small_dataframe(
        spark, enumerate(texts), "row_id bigint, review_text string"
    )


def apply(spark, column_fn, texts):
    return (
        make_text_df(spark, texts)
        .select(column_fn(col("review_text")).alias("out"))
        .toArrow()[0]
        .to_pylist()
    )


def test_clean_text(spark):
    expected = {
        "It's a CAFÉ, 5 stars!": "it s a caf stars",
        "see http://x.test/a?b=c now": "see now",
        "xHTTPs y": "x y",
        "http alone http": "http alone http",
        "http:a\N{NO-BREAK SPACE}kept": "kept",
        "http:a\N{ZERO WIDTH SPACE}lost": "",
        "\N{GRINNING FACE}" * 4998 + "abc": "ab",
        None: "",
    }
    assert apply(spark, text.clean_text, expected) == list(expected.values())


def test_has_clean_text_is_consistent_with_clean_text(spark):
    rng = random.Random(0)
    tokens = [*EDGE_CASE_TOKENS, "h", "t", "p", "HTTP", ":", " "]
    texts = [None, " " * 4996 + "https", " " * 5000 + "a"]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(20_000)]
    assert apply(spark, text.has_clean_text, texts) == [
        bool(t) for t in apply(spark, text.clean_text, texts)
    ]


def test_style_features_use_untruncated_text(spark):
    raw_text = (
        "a " * 60_000
        + "\N{CYRILLIC CAPITAL LETTER ZHE}\N{GRINNING FACE}\N{NO-BREAK SPACE}eBook?!"
    )
    row = with_style_features(make_text_df(spark, [raw_text])).first()
    assert (row.text_len, row.word_count, row.keyword_freq) == (
        len(raw_text),
        60_002,
        1,
    )
    assert (row.exclamation_count, row.question_count, row.caps_ratio) == (
        1,
        1,
        2 / len(raw_text),
    )


def test_preview_truncates_long_text(spark):
    assert apply(spark, text.preview, [None, "é" * 200, "é" * 201]) == [
        "",
        "é" * 200,
        "é" * 200 + "...",
    ]


def test_known_stems(spark):
    pairs = """stories:stori running:run generously:generous dying:die skies:sky news:news ties:tie cries:cri
        gas:gas gaps:gap kiwis:kiwi agreed:agre feed:feed hoping:hope hopping:hop luxuriated:luxuri say:say by:by
        consolingly:consol conspicuously:conspicu conspiracy:conspiraci constable:constabl knackeries:knackeri
        knightly:knight knives:knive fluently:fluentli communism:communism succeeds:succeed controlling:control"""
    words, stems = zip(*(pair.split(":") for pair in pairs.split()))
    assert apply(spark, english_stem, words) == list(stems)


def test_stemmer_matches_reference_on_synthetic_words(spark):
    rng = random.Random(0)
    suffixes = [
        *plain_stemmer.STEP_2_SUFFIXES,
        *plain_stemmer.STEP_3_SUFFIXES,
        *plain_stemmer.STEP_4_SUFFIXES,
    ]
    suffixes += (
        "s es ies ied sses us ed eed ing ly y e l ll tt at bl iz ci tli".split() * 3
    )
    words = [
        rng.choice(["", "", "", "", "gener", "gen", "commun", "arsen", "ars"])
        + "".join(rng.choices("aeiouyybcdlnrstwx", k=rng.randrange(6)))
        + "".join(rng.choices(suffixes, k=rng.randint(1, 3)))
        for _ in range(40_000)
    ]
    words += ["ab" * 50_000 + "ations", "b" * 100_000 + "s", "a" * 100_000 + "ing"]
    mismatches = {
        w: s
        for w, s in zip(words, apply(spark, english_stem, words))
        if s != plain_stemmer.stem(w)
    }
    assert not mismatches


@pytest.fixture
def lexicon(spark):
    polarities = {
        "good": "0.60",
        "bad": "-0.01",
        "plain": "0.00",
        "ok": "0.50",
        "wow": "1.50",
    }
    return Lexicon(
        frame(
            spark,
            "lexicon",
            [{"term": t, "polarity": Decimal(p)} for t, p in polarities.items()],
        )
    )


def test_sentiment_rounds_half_away_from_zero_and_is_clamped(spark, lexicon):
    expected = {
        "bad" + " plain" * 7: -0.0013,
        "wow wow": 1.0,
        "ok": 0.0,
        "ok ok": 0.5,
        "other": 0.0,
        None: 0.0,
    }
    scored_df = lexicon.with_sentiment(
        with_clean_text(make_text_df(spark, expected)), ["row_id"]
    )
    assert [row.sentiment for row in scored_df.collect()] == list(expected.values())


def test_contextual_sentiment(spark, lexicon):
    expected = {
        "good": 0.6,
        "very good": 0.78,
        "not good": -0.3,
        "It isn't at all a good book": -0.3,
        "not very good": -0.2308,
        "never not good": 0.6,
        "not long but good": 0.6,
        "extremely extremely good, slightly good": 0.65,
        "very": 0.0,
    }
    scored_df = lexicon.with_contextual_sentiment(
        with_clean_text(make_text_df(spark, expected)), ["row_id"]
    )
    assert [row.sentiment for row in scored_df.collect()] == list(expected.values())


def test_contextual_sentiment_matches_lexicon_sentiment_without_modifiers(
    spark, data_dir
):
    baseline = by("row_id", lexicon_sentiment(spark, data_dir))
    contextual = by("row_id", rule_based_sentiment(spark, data_dir))
    unmodified_ids = [
        key
        for key, row in contextual.items()
        if not row["n_negated"] + row["n_intensified"]
    ]
    assert 0 < len(unmodified_ids) < len(contextual) == len(baseline)
    assert all(
        abs(contextual[key]["sentiment"] - baseline[key]["sentiment"]) < 1.1e-4
        for key in unmodified_ids
    )


@pytest.mark.parametrize(
    "method", [Lexicon.with_sentiment, Lexicon.with_contextual_sentiment]
)
def test_large_lexicon_join_matches_inlined_lookup(
    spark, awkward_dir, wide_shuffles, method
):
    df = with_clean_text(load(spark, awkward_dir, "reviews"))
    inlined_df, joined_df = (
        method(Lexicon(load(spark, awkward_dir, "lexicon"), limit), df, ["row_id"])
        for limit in (100, 2)
    )
    assert_same_table(joined_df.toArrow(), inlined_df.toArrow())


def test_content_tokens(spark):
    tokens = apply(
        spark,
        lambda t: text.content_tokens(t, ["the"]),
        ["The e-book's http://a.io THE end end", None],
    )
    assert tokens == [["book", "http", "io", "end", "end"], []]


def test_dictionary_supports_empty_long_and_unicode_keys(spark):
    entries = {"": 0, "a": 1, 'é"\\': 2, "x" * 100_000: 3}
    assert apply(spark, dictionary(entries, "int"), [*entries, "A", None]) == [
        0,
        1,
        2,
        3,
        None,
        None,
    ]


def test_json_parser_accepts_only_a_single_valid_object(spark):
    valid = [
        '{"a": 1}',
        ' {"a": 1}\n',
        '{"a": 2, "a": 1}',
        '{"_seal": [1], "a": 1.0, "b": {"c": 1, "c": 2}}',
    ]
    invalid = [
        *(
            None,
            "",
            "null",
            "1",
            '[{"a": 1}]',
            '{"a": 1',
            '{"a": 1,}',
            '{"a": 1}}',
            '{"a": 1} x',
            '{"a": 1},{}',
        ),
        *(
            "{'a': 1}",
            '{"a": 1, "b": NaN}',
            '{"a": 01}',
            '{"a": 1, "b": "\t"}',
            '{"a": 1, "b": "\\x"}',
        ),
        *(
            '{"a": 1},{"_seal": "0"}]}',
            '{}],"parts":[{},{"a": 1}',
            '{"a": 1} // note',
            '{"b": [1 2], "a": 1}',
        ),
    ]
    actual = apply(
        spark, lambda t: json_number(parse_json_fields(t, "a")["a"]), valid + invalid
    )
    assert actual == [1.0] * len(valid) + [None] * len(invalid)
    assert not any(apply(spark, lambda t: parse_json_fields(t).isNotNull(), invalid))


def test_long_repetitive_text_is_processed_in_linear_time(spark):
    texts = ["!" * 200_000, " " * 200_000, "http" * 50_000]
    assert apply(spark, lambda t: text.has_clean_text(t, 10**6), texts) == [False] * 3
    assert apply(spark, text.spaced_words, texts) == [
        re.findall(r"\S+", t) for t in texts
    ]
