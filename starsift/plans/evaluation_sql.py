"""The results of :mod:`starsift.plans.evaluation`, stated in DuckDB's SQL."""

_SCORES_CTE = """
    WITH counted AS (FROM test_scores WHERE overall IS NOT NULL AND predicted IS NOT NULL),
    classes AS (SELECT DISTINCT model_name, unnest([overall, predicted]) AS rating FROM counted),
    per_class AS (
        SELECT model_name, rating, count(*) FILTER (overall = rating AND predicted = rating) AS hits,
               count(*) FILTER (overall = rating) AS support, count(*) FILTER (predicted = rating) AS claims,
               hits / greatest(claims, 1) AS precision, hits / greatest(support, 1) AS recall,
               2 * hits / (support + claims) AS f1
        FROM classes JOIN counted USING (model_name) GROUP BY model_name, rating),
    pairs AS (
        SELECT score_id, rating, model_name, if(isfinite(given), given, 0) AS prob, rating = overall AS is_true
        FROM (SELECT *, [e.prob FOR e IN probs IF e.rating = rating][1] AS given
              FROM counted JOIN (SELECT DISTINCT model_name, overall AS rating FROM counted
                                 WHERE probs IS NOT NULL) USING (model_name)
              WHERE probs IS NOT NULL)),
    points AS (
        SELECT *, row_number() OVER down AS point_no, sum(pos) OVER down::BIGINT AS tp,
               sum(neg) OVER down::BIGINT AS fp, sum(pos) OVER model AS all_pos, sum(neg) OVER model AS all_neg
        FROM (SELECT model_name, prob AS threshold, count(*) FILTER (is_true) AS pos,
                     count(*) FILTER (NOT is_true) AS neg FROM pairs GROUP BY ALL)
        WINDOW model AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY threshold DESC))"""

CONFUSION_MATRIX = f"""{_SCORES_CTE}
    SELECT model_name, t.rating AS true_rating, p.rating AS predicted_rating,
           (SELECT count(*) FROM counted c
            WHERE c.model_name = t.model_name AND overall = t.rating AND predicted = p.rating) AS n
    FROM classes t JOIN classes p USING (model_name)"""

CLASSIFICATION_REPORT = f"""{_SCORES_CTE}
    SELECT model_name, rating::VARCHAR AS line, precision, recall, f1, support FROM per_class
    UNION ALL
    SELECT model_name, 'accuracy', NULL, NULL, avg((overall = predicted)::INT), count(*) FROM counted GROUP BY ALL
    UNION ALL
    SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
    FROM per_class GROUP BY ALL
    UNION ALL
    SELECT model_name, 'weighted avg', wavg(precision, support), wavg(recall, support), wavg(f1, support),
           sum(support)::BIGINT
    FROM per_class GROUP BY model_name"""

ALIGN_CLASS_PROBABILITIES = f"{_SCORES_CTE} FROM pairs"

MICRO_ROC_CURVE = f"""{_SCORES_CTE}
    SELECT model_name, point_no, threshold, tp, fp, tp / all_pos AS tpr, fp / nullif(all_neg, 0) AS fpr FROM points
    UNION ALL
    SELECT DISTINCT model_name, 0, NULL, 0, 0, 0, 0 / nullif(all_neg, 0) FROM points"""

MICRO_PR_CURVE = f"""{_SCORES_CTE}
    SELECT model_name, point_no, threshold, tp / (tp + fp) AS precision, tp / all_pos AS recall,
           sum(pos / all_pos * tp / (tp + fp)) OVER (PARTITION BY model_name ORDER BY point_no) AS running_ap
    FROM points
    UNION ALL
    SELECT DISTINCT model_name, 0, NULL, 1, 0, 0 FROM points"""

BUILD_EVALUATION_BUNDLE = f"""{_SCORES_CTE}
    FROM (SELECT model_name, sum(support)::BIGINT AS n_rows, sum(hits) / sum(support) AS accuracy,
                 avg(f1) AS f1_macro, wavg(f1, support) AS f1_weighted,
                 list(rating ORDER BY rating) FILTER (support > 0) AS classes
          FROM per_class GROUP BY model_name)
    LEFT JOIN (SELECT model_name, sum(pos / all_pos * (all_neg - fp + neg / 2) / nullif(all_neg, 0)) AS roc_auc,
                      sum(pos / all_pos * tp / (tp + fp)) AS average_precision
               FROM points GROUP BY model_name) USING (model_name)"""

MISCLASSIFIED_EXAMPLES = """
    SELECT model_name, error_no, score_id, example_id, e.overall AS true_rating, predicted AS predicted_rating,
           review_text, text_len, sentiment, n_errors
    FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score_id)::INT AS error_no,
                 count(*) OVER (PARTITION BY model_name) AS n_errors
          FROM test_scores WHERE overall <> predicted QUALIFY error_no <= 200) e
    LEFT JOIN split_rows USING (example_id)"""

TOP_FEATURE_IMPORTANCES = """
    SELECT row_number() OVER (ORDER BY importance DESC, feature)::INT AS place, *
    FROM (SELECT feature, kind, (abs(w1) + abs(w2) + abs(w3) + abs(w4) + abs(w5)) / 5 AS importance
          FROM model_weights WHERE kind IN ('term', 'numeric') AND isfinite(importance))
    QUALIFY place <= 50"""
