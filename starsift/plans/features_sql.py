"""The results of :mod:`starsift.plans.features`, stated in DuckDB's SQL."""

from starsift.plans.reviews_sql import lowercase_sql
from starsift.schema import NUMERIC_FEATURES


def unpivot_features_sql(table: str, id_columns: str) -> str:
    """Build SQL that unpivots the numeric features, with the original value ``raw`` and the imputed value ``x``."""
    names = ", ".join(f"'{name}'" for name in NUMERIC_FEATURES)
    values = ", ".join(f"{name}::DOUBLE" for name in NUMERIC_FEATURES)
    return f"""
        SELECT *, CASE WHEN isfinite(raw) THEN raw ELSE 0 END AS x
        FROM (SELECT {id_columns}, unnest(range({len(NUMERIC_FEATURES)})) AS feature_no,
                     unnest([{names}]) AS feature, unnest([{values}]) AS raw FROM {table})"""


def _tokens_sql(table: str, key: str) -> str:
    return f"""
        FROM (SELECT {key}, unnest(runs) AS token, generate_subscripts(runs, 1) AS place
              FROM (SELECT *, regexp_extract_all({lowercase_sql('review_text')}, '[a-z]+') AS runs FROM {table}))
        WHERE length(token) > 1 AND token NOT IN (SELECT word FROM stop_words)"""


_N_TRAIN_TEXTS = "(SELECT count(review_text) FROM split_rows WHERE split = 'train')"
_TERM_NO = (
    "(row_number() OVER (ORDER BY sum(term_count) DESC, term) - 1)::INT AS term_no"
)

_WORDS_CTE = rf"""
    WITH counts AS (
        SELECT example_id, split, term, count(*)::INT AS term_count
        FROM (SELECT example_id, split,
                     unnest(regexp_extract_all({lowercase_sql('review_text')}, '[^\t-\r ]+')) AS term
              FROM split_rows)
        GROUP BY ALL),
    vocabulary AS (
        SELECT term, {_TERM_NO}, sum(term_count)::BIGINT AS total_count, count(*) AS doc_freq,
               count(*) FILTER (term_count > 1) AS repeat_freq,
               ln(({_N_TRAIN_TEXTS} + 1) / (repeat_freq + 1)) AS idf
        FROM counts WHERE split = 'train' GROUP BY term HAVING doc_freq >= 3 QUALIFY term_no < 6144)"""

_TERMS_CTE = f"""
    WITH tokens AS ({_tokens_sql('split_rows', 'example_id, split')}),
    counts AS (
        SELECT example_id, split, term, count(*)::INT AS term_count
        FROM (SELECT example_id, split, token AS term FROM tokens
              UNION ALL
              SELECT example_id, split, token || ' ' || lead(token) OVER (PARTITION BY example_id ORDER BY place)
              FROM tokens)
        WHERE term IS NOT NULL GROUP BY ALL),
    vocabulary AS (
        SELECT term, {_TERM_NO}, sum(term_count)::BIGINT AS total_count, count(*) AS doc_freq,
               ln((1 + {_N_TRAIN_TEXTS}) / (1 + doc_freq)) + 1 AS idf
        FROM counts WHERE split = 'train' GROUP BY term QUALIFY term_no < 5000),
    weights AS (
        SELECT example_id, term, term_no, term_count,
               term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY example_id)) AS weight
        FROM counts JOIN vocabulary USING (term))"""

_STANDARDIZED_CTE = f"""
    long AS ({unpivot_features_sql('split_rows', 'example_id, split')}),
    standardized AS (
        SELECT example_id, split, feature_no, feature, (x - coalesce(mean, 0)) / coalesce(deviation, 1) AS z
        FROM long LEFT JOIN (
            SELECT feature, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_pop(x) END AS deviation
            FROM long WHERE split = 'train' GROUP BY feature) USING (feature))"""

TOKENS_WITHOUT_STOP_WORDS = f"""
    SELECT row_id, coalesce(kept, []) AS tokens, coalesce(len(kept), 0)::INT AS n_tokens
    FROM reviews LEFT JOIN (
        SELECT row_id, list(token ORDER BY place) AS kept FROM ({_tokens_sql('reviews', 'row_id')}) GROUP BY row_id
    ) USING (row_id)"""

COUNT_VOCABULARY = f"{_WORDS_CTE} FROM vocabulary"

COUNT_TFIDF_ROWS = f"""{_WORDS_CTE}
    SELECT example_id, term, term_no, term_count, term_count * idf AS tfidf
    FROM counts JOIN vocabulary USING (term) WHERE term_count > 1"""

NGRAM_VOCABULARY = f"{_TERMS_CTE} FROM vocabulary"

NORMALIZED_TFIDF_ROWS = f"{_TERMS_CTE} FROM weights"

STANDARDIZE_NUMERIC_FEATURES = f"""
    WITH {_STANDARDIZED_CTE}
    SELECT example_id, split,
           {', '.join(f"max(z) FILTER (feature = '{name}') AS {name}" for name in NUMERIC_FEATURES)}
    FROM standardized GROUP BY ALL"""

WEIGHTED_FEATURE_VECTORS = f"""{_TERMS_CTE}, {_STANDARDIZED_CTE}
    SELECT example_id, (SELECT count(*) + 12 FROM vocabulary)::INT AS dim,
           list(place::INT ORDER BY place) AS positions, list(entry ORDER BY place) AS entries,
           sqrt(sum(entry * entry)) AS vector_length
    FROM (SELECT example_id, term_no AS place, weight * 0.75 AS entry FROM weights
          UNION ALL
          SELECT example_id, (SELECT count(*) FROM vocabulary) + feature_no, z * 4 FROM standardized)
    GROUP BY example_id"""
