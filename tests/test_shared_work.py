"""Tests that intermediate results shared across model fits are computed only once."""

import random

import pytest
from pyspark.sql.functions import udf
from starsift.ml.features import FeatureLearner, FeatureSettings
from starsift.operators.terms import Analyzer, make_terms_transform
from starsift.sources.tables import table_path
from tests.support import frame, write_table


@pytest.fixture
def tables(tmp_path):
    """Write synthetic reviews (60 train, 20 val, 20 test) and stop words, and return both table paths."""
    rng = random.Random(0)
    splits = ["train"] * 60 + ["val"] * 20 + ["test"] * 20
    texts = [
        f"the {rng.choice(['plots', 'endings'])} {['bored', 'pleased'][i % 2]}"
        for i in range(100)
    ]
    rows = [
        {
            "example_id": i,
            "split": splits[i],
            "overall": 1 + i % 2,
            "review_text": texts[i],
        }
        for i in range(100)
    ]
    write_table(tmp_path, "split_rows", rows)
    write_table(tmp_path, "stop_words", [{"word": "the"}])
    return table_path(str(tmp_path), "split_rows"), table_path(
        str(tmp_path), "stop_words"
    )


@pytest.fixture
def texts_split(spark, monkeypatch):
    """Count text reads for tokenization. Producing stemmed and unstemmed terms in one pass counts once."""
    counter = spark.sparkContext.accumulator(0)
    original_terms = Analyzer.terms
    counting_udf = udf(lambda text: counter.add(1) or text)
    monkeypatch.setattr(
        Analyzer,
        "terms",
        lambda analyzer, text: original_terms(analyzer, counting_udf(text)),
    )
    return counter


@pytest.mark.parametrize("stemming", [False, True])
def test_precomputed_terms_match_direct_tokenization_for_any_stop_words(
    spark, stemming
):
    texts = [None, "", "the", ",", "Loved, loved the endings,", "één boek"]
    df = frame(spark, "split_rows", [{"review_text": text} for text in texts])
    precomputed_df = make_terms_transform(df, ["the"], [stemming])(df)
    for analyzer in (Analyzer(["the"], stemming), Analyzer(["loved"], stemming)):
        actual, expected = (
            analyzer.with_terms(source).select("terms").collect()
            for source in (precomputed_df, df)
        )
        assert actual == expected


def test_svd_components_are_cached_for_equivalent_settings(spark, tables):
    learner = FeatureLearner(spark.read.parquet(tables[0]), [])
    components = learner.components(FeatureSettings(svd_components=2))
    assert (
        learner.components(FeatureSettings(svd_components=2, text_weight=0.5))
        is components
    )
    assert len(learner.components(FeatureSettings(svd_components=1))) == 1
