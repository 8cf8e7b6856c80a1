"""Constants, column names and table schemas shared by all jobs."""

SEED = 42
RATINGS = (1, 2, 3, 4, 5)
PROBABILITY_COLUMNS = tuple(f"p{rating}" for rating in RATINGS)
SPLITS = ("train", "val", "test")

# Numeric input features, in the order the rating models expect.
NUMERIC_FEATURES = (
    "text_len",
    "word_count",
    "keyword_freq",
    "sentiment",
    "user_avg_len",
    "user_review_count",
    "item_avg_len",
    "item_review_count",
    "exclamation_count",
    "caps_ratio",
    "question_count",
    "avg_word_length",
)

TABLE_SCHEMAS = {
    "reviews": """
        row_id bigint, asin string, helpful string, overall int, review_text string,
        review_time string, reviewer_id string, reviewer_name string, summary string,
        unix_review_time bigint""",
    "split_rows": """
        example_id bigint, split string, review_text string, overall int, unix_review_time bigint,
        text_len double, word_count double, keyword_freq double, sentiment double,
        user_avg_len double, user_review_count bigint, item_avg_len double,
        item_review_count bigint, exclamation_count double, caps_ratio double,
        question_count double, avg_word_length double, sentiment_score string""",
    "review_vectors": "example_id bigint, embedding array<float>",
    "test_scores": """
        score_id bigint, model_name string, example_id bigint, overall int, predicted int,
        probs array<struct<rating: int, prob: double>>""",
    "score_requests": "request_id bigint, received_at timestamp_ntz, endpoint string, body string",
    "api_calls": """
        call_id bigint, called_at timestamp_ntz, logged_at timestamp_ntz, http_method string,
        endpoint string, status int, duration_sec double, error_type string, request_bytes bigint,
        response_bytes bigint, model_name string, handler_sec double,
        probs array<array<double>>""",
    "search_trials": """
        trial_id bigint, study_id bigint, model_kind string, trial_no int, trial_state string,
        objective double, params array<struct<name: string, setting: string>>""",
    "training_runs": """
        run_id bigint, dag_id string, execution_date timestamp_ntz, meta_json string,
        baseline_json string, schema_json string""",
    "task_events": """
        event_id bigint, dag_id string, task_id string, execution_date timestamp_ntz,
        duration_sec decimal(10,3), status string, logged_at timestamp_ntz""",
    "lexicon": "term string, polarity decimal(3,2)",
    "stop_words": "word string",
    "model_weights": """
        feature string, kind string, idf double, mean double, std double,
        w1 double, w2 double, w3 double, w4 double, w5 double""",
}
