"""The results of :mod:`starsift.plans.quality`, stated in DuckDB's SQL."""

from starsift.plans.features_sql import unpivot_features_sql
from starsift.plans.reviews_sql import WHITE_SPACE


def json_object_sql(text_expr: str) -> str:
    """Build SQL that parses text as a JSON object, yielding null for anything else."""
    json_expr = f"try_cast({text_expr} AS JSON)"
    return f"CASE WHEN json_type({json_expr}) = 'OBJECT' THEN {json_expr} END"


def _range_checks_sql(
    column: str, value_expr: str, min_value: int, max_value: int
) -> str:
    return f"""
        ('{column}', 'below_min', 'warning', {value_expr} < {min_value}),
        ('{column}', 'above_max', 'warning', {value_expr} > {max_value} AND NOT isnan({value_expr}))"""


def _duplicate_counts_sql(dataset: str, source_query: str) -> str:
    return f"""
        SELECT '{dataset}' AS dataset, coalesce(sum(n), 0)::BIGINT AS n_rows,
               coalesce(sum(n - 1), 0)::BIGINT AS n_duplicates, count(*) FILTER (n > 1) AS n_groups,
               coalesce(max(n), 0) AS largest_group
        FROM (SELECT *, count(*) AS n FROM ({source_query}) GROUP BY ALL)"""


DATA_QUALITY_FINDINGS = rf"""
    WITH parsed AS (
        SELECT *, CASE WHEN regexp_full_match(sentiment_score, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                       THEN try_cast(sentiment_score AS DOUBLE) END AS score,
               length(review_text) AS n_chars, review_text IN ('', 'nan') AS is_empty,
               regexp_full_match(review_text, '[{WHITE_SPACE}]*') AS is_blank
        FROM split_rows WHERE split IN ('train', 'val', 'test'))
    SELECT split, column_name, finding, severity, count(*) AS n
    FROM parsed, LATERAL (VALUES
        ('review_text', 'null_value', 'error', n_chars IS NULL),
        ('overall', 'null_value', 'error', overall IS NULL),
        ('review_text', 'empty_text', 'error', coalesce(is_empty, true)),
        ('review_text', 'blank_text', 'error', is_blank),
        ('review_text', 'too_short', 'warning', n_chars = 0),
        ('review_text', 'too_long', 'warning', n_chars > 100000),
        ('sentiment_score', 'non_numeric', 'warning', sentiment_score IS NOT NULL AND score IS NULL),
        {_range_checks_sql('overall', 'overall', 1, 5)},
        {_range_checks_sql('text_len', 'text_len', 0, 50000)},
        {_range_checks_sql('word_count', 'word_count', 0, 10000)},
        {_range_checks_sql('keyword_freq', 'keyword_freq', 0, 50)},
        {_range_checks_sql('avg_word_length', 'avg_word_length', 0, 50)},
        {_range_checks_sql('sentiment_score', 'score', -1, 1)}) checks(column_name, finding, severity, offends)
    WHERE offends GROUP BY ALL
    UNION ALL
    SELECT name, '*', 'no_rows', 'error', 0 FROM unnest(['train', 'val', 'test']) names(name)
    WHERE name NOT IN (SELECT split FROM split_rows)"""

DUPLICATE_REVIEW_ROWS = " UNION ALL ".join(
    [
        _duplicate_counts_sql("reviews", "SELECT * EXCLUDE (row_id) FROM reviews"),
        _duplicate_counts_sql(
            "test_scores", "SELECT * EXCLUDE (score_id) FROM test_scores"
        ),
        *(
            _duplicate_counts_sql(
                split,
                f"SELECT * EXCLUDE (example_id) FROM split_rows WHERE split = '{split}'",
            )
            for split in ("train", "val", "test")
        ),
    ]
)

SPLIT_LABEL_CONSISTENCY = """
    WITH counts AS (
        SELECT split, overall, count(*) AS n, sum(count(*)) OVER (PARTITION BY split) AS total
        FROM split_rows WHERE split IN ('train', 'val', 'test') AND overall IS NOT NULL
        GROUP BY split, overall)
    SELECT c.split, c.overall, c.n, c.n / c.total AS share, t.n / t.total AS train_share,
           abs(share - train_share) AS difference,
           coalesce(abs(c.n * t.total - t.n * c.total) * 10 > c.total * t.total, false) AS flagged
    FROM counts c LEFT JOIN counts t ON t.overall = c.overall AND t.split = 'train'"""

DATASET_PROFILE = """
    SELECT split, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE split_rows))::INT AS n_columns,
           coalesce(map_keys(histogram(overall)), []) AS ratings,
           coalesce(map_values(histogram(overall)), [])::BIGINT[] AS rating_counts,
           count(*) - count(review_text) AS n_null_texts, avg(length(review_text)) AS avg_text_length,
           min(length(review_text))::INT AS min_text_length, max(length(review_text))::INT AS max_text_length
    FROM split_rows GROUP BY split"""

FEATURE_CONTRACT_FROM_ARTIFACTS = f"""
    WITH parsed AS (
        SELECT run_id, coalesce(json_keys({json_object_sql('baseline_json')}), []) AS names,
               json_extract({json_object_sql('schema_json')}, '$.input.numeric_features[*]') AS listed
        FROM training_runs),
    chosen AS (
        SELECT run_id, list_filter(names, lambda n, i: list_position(names, n) = i) AS baseline_features,
               CASE WHEN list_bool_and([json_type(n) = 'VARCHAR' FOR n IN listed]) THEN 'schema'
                    WHEN len(names) > 0 THEN 'baseline' ELSE 'none' END AS source,
               [n ->> '$' FOR n IN listed] AS schema_features
        FROM parsed)
    SELECT run_id, source, numeric_features, (len(numeric_features) + 1)::INT AS total_features,
           len(baseline_features) > 0 AS baseline_available, baseline_features,
           len([n FOR n IN numeric_features IF NOT list_contains(baseline_features, n)])::INT
               AS n_without_baseline
    FROM (SELECT *, CASE source WHEN 'schema' THEN schema_features
                                WHEN 'baseline' THEN baseline_features END AS numeric_features FROM chosen)"""

FEATURE_OUTLIERS = f"""
    SELECT example_id, feature, split, raw AS feature_value, (raw - mean) / std AS z_score
    FROM ({unpivot_features_sql('split_rows', 'example_id, split')}) JOIN model_weights USING (feature)
    WHERE kind = 'numeric' AND isfinite(mean) AND isfinite(std) AND std > 0
      AND NOT isnan(raw) AND abs(raw - mean) > 3 * std"""
