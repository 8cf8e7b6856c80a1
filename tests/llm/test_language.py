import random
import unicodedata

import numpy as np
import pytest

from starsift.llm import language
from starsift.llm.language import (
    KernelSettings,
    Landmarks,
    fit_language_model,
    identify_languages,
    keep_languages,
    hash_distinct_ngrams,
)
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import by, collect_dicts, get_physical_plan

# Synthetic languages. The first two share an alphabet, so only longer n-grams distinguish them.
SYLLABLES = {
    "ka": ["ka", "ti", "mo", "ru", "ne"],
    "ak": ["akk", "itt", "omr", "urn", "emt"],
    "ру": ["до", "ми", "ра", "жу"],
}


def speech(lang, n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"ka": 300, "ak": 40, "ру": 8}
    rows = [
        (0, speech(lang, 50, seed), lang)
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    edge_case_rows = [
        (None, None, "xx"),
        (1, "123 !", "yy"),
        (2, "unlabelled", None),
        *[rows[0]] * 200,
    ]
    return fit_language_model(
        create_documents_df(spark, rows + edge_case_rows),
        KernelSettings(landmarks=40, max_examples=90),
    )


def test_kernel_equals_cosine_similarity_of_ngram_sets():
    texts = ["Abc, abd!", "xbc ab", "ünï 日本"]
    padded = [
        "   " + "".join(c if c.isalpha() else " " for c in text.lower()) + "   "
        for text in texts
    ]
    ngram_sets = [
        {
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        }
        for text in padded
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    hashes, offsets = hash_distinct_ngrams(texts, 3)
    landmarks = Landmarks(np.split(hashes, offsets[1:-1]))
    assert np.allclose(landmarks.kernel(hashes, offsets), expected) and np.allclose(
        landmarks.own_kernel(), expected
    )


def test_long_text_is_not_truncated():
    suffix = generate_text(50, 1)
    assert np.array_equal(
        hash_distinct_ngrams(["ab " * 400_000 + suffix], 4)[0],
        hash_distinct_ngrams(["ab " * 3 + suffix], 4)[0],
    )


def reference_ngram_hashes(text, max_n):
    """Return the sorted, distinct n-gram hashes of a text, computed without vectorization."""
    padded = " " * max_n + text + " " * max_n
    code_points = [
        ord(c.lower()[0] if unicodedata.category(c)[0] in "LM" else " ") for c in padded
    ]
    hashes = set()
    for start in range(len(code_points)):
        hash_value = 0
        for code_point in code_points[start : start + max_n]:
            hash_value = (
                ((hash_value ^ hash_value >> 15) + code_point) * 0x9E3779B1 % 2**32
            )
            hashes.add(hash_value >> 12)
    return sorted(hashes)


@pytest.mark.parametrize("max_n", [1, 4, 7, 13])
@pytest.mark.parametrize("alphabet", [2, 3000])
@pytest.mark.parametrize("batch_bytes", [20, 1 << 18])
def test_ngram_hashes_match_reference_for_any_alphabet_size(
    monkeypatch, max_n, alphabet, batch_bytes
):
    monkeypatch.setattr(language, "_BATCH_BYTES", batch_bytes)
    cjk_text = "".join(
        chr(0x4E00 + i) for i in random.Random(0).choices(range(alphabet), k=2000)
    )
    texts = [
        "",
        cjk_text,
        "İi ẞß e\u0301 \0 😀 𐐀",
        *[speech("ka", 50, 0)] * 2,
        "12 !",
        "",
        "z",
    ]
    hashes, offsets = hash_distinct_ngrams(texts, max_n)
    assert [
        text_hashes.tolist() for text_hashes in np.split(hashes, offsets[1:-1])
    ] == [reference_ngram_hashes(text, max_n) for text in texts]


def test_ngrams_are_deduplicated_before_hashing(monkeypatch):
    hash_counts = []
    monkeypatch.setattr(
        language,
        "sorted_distinct",
        lambda keys: hash_counts.append(len(keys)) or np.unique(keys),
    )
    hashes, _ = hash_distinct_ngrams([speech(lang, 1000, 0) for lang in SYLLABLES], 4)
    assert len(hashes) <= sum(hash_counts) < 1.1 * len(hashes)


def test_classifies_unseen_texts_of_any_length(spark, model):
    assert model.languages == ("ak", "ka", "ру")
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (3, 10, 100, 100_000)]
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, speech(*case, 1000 + doc_id), "wrong")
            for doc_id, case in enumerate(cases)
        ],
    )
    rows = by("doc_id", identify_languages(docs_df, model))
    assert [rows[doc_id]["lang_pred"] for doc_id in range(len(cases))] == [
        lang for lang, _ in cases
    ]
    assert all(0.6 < row["score"] <= 1 for row in rows.values())


def test_filters_out_texts_without_a_known_language(spark, model):
    known_lang_doc = (None, speech("ka", 9, 1))
    unknown_lang_doc = (3, "Ελληνικό κείμενο χωρίς παραδείγματα")
    docs_df = create_documents_df(
        spark,
        [
            (0, None),
            (1, ""),
            (2, "12 + 😀"),
            unknown_lang_doc,
            known_lang_doc,
            known_lang_doc,
        ],
    )
    rows = by("doc_id", identify_languages(docs_df, model))
    assert [
        (rows[doc_id]["lang_pred"], rows[doc_id]["score"]) for doc_id in range(3)
    ] == [("und", 0.0)] * 3
    assert rows[3]["lang_pred"] in model.languages
    filtered_df = keep_languages(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and [row["text"] for row in collect_dicts(filtered_df)]
        == [known_lang_doc[1]] * 2
    )
    assert keep_languages(docs_df, model, wanted=["ak"]).isEmpty()


def test_letter_detection_checks_prefix_then_full_text(spark, model):
    non_letters = "12 + 😀 " * 50
    texts = ["kati " + non_letters, non_letters + "kati", non_letters, "", None]
    docs_df = create_documents_df(
        spark, [(doc_id, text, f"l{doc_id}") for doc_id, text in enumerate(texts)]
    )
    predictions_df = identify_languages(docs_df, model)
    rows = by("doc_id", predictions_df)
    assert [rows[doc_id]["lang_pred"] for doc_id in range(len(texts))] == [
        "ka",
        "ka",
        "und",
        "und",
        "und",
    ]
    assert fit_language_model(docs_df).languages == ("l0", "l1")
    assert "RLIKE(substring(" in get_physical_plan(predictions_df)


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs_df = create_documents_df(spark, [(0, "some text")])
    assert identify_languages(docs_df, fit_language_model(docs_df)).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
