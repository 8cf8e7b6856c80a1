"""The results of :mod:`starsift.plans.reviews`, stated in DuckDB's SQL."""

# The characters with Unicode's White_Space property.
WHITE_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def lowercase_sql(text_expr: str) -> str:
    """Build SQL for full Unicode lowercasing, which maps the dotted capital I to two characters."""
    return f"lower(replace({text_expr}, chr(304), 'i' || chr(775)))"


def cleaned(text_expr: str) -> str:
    lowercase_prefix = lowercase_sql(f"substr(coalesce({text_expr}, ''), 1, 5000)")
    without_urls = (
        f"regexp_replace({lowercase_prefix}, 'http[^{WHITE_SPACE}]+', ' ', 'g')"
    )
    return f"trim(regexp_replace({without_urls}, '[^a-z]+', ' ', 'g'))"


def text_features_sql(table: str, join_key: str) -> str:
    """Build SQL that adds text features and sentiment to a table with a ``clean_text`` column."""
    return f"""
        SELECT t.*,
               length(clean_text)::DOUBLE AS text_len,
               len(regexp_extract_all(clean_text, '[a-z]+'))::DOUBLE AS word_count,
               len(regexp_extract_all(clean_text, 'ebook'))::DOUBLE AS keyword_freq,
               0::DOUBLE AS exclamation_count, 0::DOUBLE AS caps_ratio, 0::DOUBLE AS question_count,
               text_len / greatest(word_count, 1) AS avg_word_length,
               coalesce(n, 0)::INT AS n_matches,
               CASE WHEN n IS NULL OR text_len < 3 THEN 0
                    ELSE greatest(-1, least(1, round(cents * 100 / n) / 10000)) END::DOUBLE AS sentiment
        FROM {table} t LEFT JOIN (
            SELECT {join_key}, count(*) AS n, sum(polarity * 100)::BIGINT AS cents
            FROM (SELECT {join_key}, unnest(string_split(clean_text, ' ')) AS word FROM {table})
            JOIN lexicon ON word = term AND word <> ''
            GROUP BY ALL) USING ({join_key})"""


REVIEW_FEATURES_CTE = f"""
    WITH cleaned AS (SELECT *, {cleaned('review_text')} AS clean_text FROM reviews),
    measured AS ({text_features_sql('cleaned', 'row_id')}),
    usable AS (FROM measured WHERE overall IS NOT NULL AND clean_text <> '')"""

CLEAN_REVIEW_TEXT = f"{REVIEW_FEATURES_CTE} SELECT row_id, clean_text FROM cleaned"

REVIEW_TEXT_FEATURES = f"""{REVIEW_FEATURES_CTE}
    SELECT row_id, text_len, word_count, keyword_freq, exclamation_count, caps_ratio,
           question_count, avg_word_length
    FROM measured"""

RAW_TEXT_STYLE_FEATURES = rf"""
    SELECT row_id,
           length(t)::DOUBLE AS text_len,
           len(regexp_extract_all(t, '[^{WHITE_SPACE}]+'))::DOUBLE AS word_count,
           len(regexp_extract_all(lower(t), 'ebook'))::DOUBLE AS keyword_freq,
           len(regexp_extract_all(t, '!'))::DOUBLE AS exclamation_count,
           len(regexp_extract_all(t, '[\p{{Lu}}\x{{2160}}-\x{{216F}}\x{{24B6}}-\x{{24CF}}]'))
               / greatest(text_len, 1) AS caps_ratio,
           len(regexp_extract_all(t, '[?]'))::DOUBLE AS question_count,
           text_len / greatest(word_count, 1) AS avg_word_length
    FROM (SELECT row_id, coalesce(review_text, '') AS t FROM reviews)"""

LEXICON_SENTIMENT = f"""{REVIEW_FEATURES_CTE}
    SELECT row_id, n_matches, sentiment,
           CASE WHEN sentiment > 0.1 THEN 'positive' WHEN sentiment < -0.1 THEN 'negative'
                ELSE 'neutral' END AS sentiment_category,
           CASE WHEN abs(sentiment) > 0.5 THEN 'strong' WHEN abs(sentiment) > 0.2 THEN 'moderate'
                ELSE 'weak' END AS sentiment_strength
    FROM measured"""

REVIEW_FILTER_FUNNEL = f"""{REVIEW_FEATURES_CTE}
    SELECT *, least(n_valid, 35000) AS n_balanced, n_valid / nullif(sum(n_valid) OVER (), 0) AS valid_share
    FROM (
        SELECT overall, count(*) AS n_raw,
               count(*) FILTER (review_text IS NULL) AS n_null_text,
               count(*) FILTER (review_text IS NOT NULL AND clean_text = '') AS n_empty_text,
               count(overall) FILTER (clean_text <> '') AS n_valid
        FROM cleaned GROUP BY overall)"""

REVIEWER_AND_ITEM_STATS = f"""{REVIEW_FEATURES_CTE}
    SELECT 'reviewer' AS entity, reviewer_id AS entity_id, count(*) AS review_count, avg(text_len) AS avg_len
    FROM usable WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id
    UNION ALL
    SELECT 'item', asin, count(*), avg(text_len) FROM usable WHERE asin IS NOT NULL GROUP BY asin"""

ENRICH_WITHOUT_LEAKAGE = f"""{REVIEW_FEATURES_CTE},
    dated AS (SELECT *, coalesce(unix_review_time < 1704067200, false) AS is_train FROM usable)
    SELECT row_id, is_train, text_len, user_avg_len, user_review_count, item_avg_len, item_review_count
    FROM dated
    LEFT JOIN (SELECT reviewer_id, avg(text_len) AS user_avg_len, count(*) AS user_review_count
               FROM dated WHERE is_train GROUP BY ALL) USING (reviewer_id)
    LEFT JOIN (SELECT asin, avg(text_len) AS item_avg_len, count(*) AS item_review_count
               FROM dated WHERE is_train GROUP BY ALL) USING (asin)"""
