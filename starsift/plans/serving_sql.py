"""The results of :mod:`starsift.plans.serving`, stated in DuckDB's SQL."""

from starsift.operators.reviews import HISTORY_FEATURES
from starsift.plans.features_sql import unpivot_features_sql
from starsift.plans.quality_sql import json_object_sql
from starsift.plans.reviews_sql import REVIEW_FEATURES_CTE, cleaned, text_features_sql
from starsift.schema import NUMERIC_FEATURES

JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_ZERO_HISTORY_FEATURES = ", ".join(f"0::DOUBLE AS {name}" for name in HISTORY_FEATURES)
_FEATURES_WITH_OVERRIDES = ", ".join(
    f"coalesce(overrides['{name}'], {name}) AS {name}" for name in NUMERIC_FEATURES
)

_VALIDATED_REQUESTS_CTE = f"""
    WITH requests AS (SELECT *, {json_object_sql('body')} AS doc FROM (SELECT DISTINCT * FROM score_requests)),
    items AS (
        SELECT request_id, endpoint, generate_subscripts(items, 1) - 1 AS text_no, unnest(items) AS item
        FROM (SELECT *, if(endpoint = '/predict', doc -> '$.texts[*]', doc -> '$.data[*]') AS items
              FROM requests)),
    texts AS (
        SELECT request_id, text_no::INT AS text_no,
               CASE WHEN endpoint = '/predict' THEN if(json_type(item) = 'VARCHAR', item ->> '$', NULL)
                    WHEN json_type(item, '$.reviewText') = 'VARCHAR' THEN item ->> '$.reviewText'
                    WHEN json_exists(item, '$.reviewText') THEN '' END AS text
        FROM items),
    lists AS (
        SELECT request_id, unnest(json_keys(doc, '$.numeric_features')) AS name,
               unnest(doc -> '$.numeric_features.*') AS entries
        FROM requests WHERE endpoint = '/predict'),
    sent AS (
        SELECT *, coalesce(json_type(entry), 'NULL') AS entry_type,
               CASE WHEN entry_type IN {JSON_NUMBER_TYPES} THEN try_cast(entry AS DOUBLE)
                    WHEN entry_type = 'BOOLEAN' THEN (entry = 'true')::DOUBLE END AS number
        FROM (SELECT request_id, name, generate_subscripts(entries -> '$[*]', 1) - 1 AS text_no,
                     unnest(entries -> '$[*]') AS entry FROM lists
              UNION ALL
              FROM (SELECT request_id, unnest(json_keys(item)) AS name, text_no, unnest(item -> '$.*')
                    FROM items WHERE endpoint = '/batch_predict') WHERE name <> 'reviewText')),
    names AS (SELECT request_id, name FROM lists UNION SELECT request_id, name FROM sent),
    screened AS (
        SELECT request_id, received_at, endpoint,
               CASE WHEN NOT coalesce(coalesce(all_texts, true) AND CASE endpoint
                        WHEN '/batch_predict' THEN json_type(doc, '$.data') = 'ARRAY'
                        WHEN '/predict' THEN json_type(doc, '$.texts') = 'ARRAY'
                            AND coalesce(json_type(doc, '$.numeric_features'), 'NULL') IN ('NULL', 'OBJECT')
                            AND request_id NOT IN (
                                SELECT request_id FROM lists WHERE json_type(entries) IS DISTINCT FROM 'ARRAY'
                                UNION SELECT request_id FROM sent WHERE entry_type NOT IN {JSON_NUMBER_TYPES})
                        END, false) THEN 'malformed'
                    WHEN n IS NULL THEN 'empty'
                    WHEN n > 100 AND endpoint = '/predict' THEN 'too_many'
                    WHEN longest > 10000 THEN 'too_long' ELSE 'accepted' END AS verdict,
               coalesce(n, 0)::INT AS n_texts
        FROM requests LEFT JOIN (
            SELECT request_id, count(*) AS n, count(text) = n AS all_texts, max(length(text)) AS longest
            FROM texts GROUP BY request_id) USING (request_id)),
    accepted AS (SELECT request_id, n_texts FROM screened WHERE verdict = 'accepted')"""

ALIGNED_REQUESTS_CTE = f"""{_VALIDATED_REQUESTS_CTE},
    cleaned AS (SELECT request_id, text_no, {cleaned('text')} AS clean_text, {_ZERO_HISTORY_FEATURES}
                FROM texts JOIN accepted USING (request_id)),
    measured AS ({text_features_sql('cleaned', 'request_id, text_no')}),
    supplied AS (
        SELECT request_id, name,
               CASE WHEN name NOT IN {NUMERIC_FEATURES} THEN name || ':unknown'
                    WHEN count(text_no) <> n_texts THEN name || ':length' END AS complaint
        FROM names JOIN accepted USING (request_id) LEFT JOIN sent USING (request_id, name)
        GROUP BY request_id, name, n_texts),
    aligned AS (
        SELECT request_id, text_no, clean_text, {_FEATURES_WITH_OVERRIDES}, coalesce(complaints, []) AS ignored
        FROM measured
        LEFT JOIN (SELECT request_id, text_no, map_from_entries(list((name, coalesce(number, 0)))) AS overrides
                   FROM sent JOIN supplied USING (request_id, name) WHERE complaint IS NULL GROUP BY ALL
                  ) USING (request_id, text_no)
        LEFT JOIN (SELECT request_id, list(complaint ORDER BY complaint) AS complaints
                   FROM supplied WHERE complaint IS NOT NULL GROUP BY ALL) USING (request_id))"""


def _scoring_sql(table: str, join_key: str) -> str:
    return f"""
    weights AS (FROM model_weights WHERE list_bool_and([isfinite(v) FOR v IN [idf, mean, std, w1, w2, w3, w4, w5]])),
    term_inputs AS (
        SELECT {join_key}, feature, sum(idf) AS x
        FROM (SELECT {join_key}, unnest(regexp_extract_all(clean_text, '[a-z]+')) AS feature FROM {table})
        JOIN weights USING (feature) WHERE kind = 'term' GROUP BY ALL),
    inputs AS (
        SELECT {join_key}, feature, x / nullif(sqrt(sum(x * x) OVER (PARTITION BY {join_key})), 0) AS x FROM term_inputs
        UNION ALL
        SELECT {join_key}, feature, if(kind = 'bias', 1, (coalesce(raw, 0) - mean) / if(std > 0, std, 1))
        FROM (SELECT {join_key}, unnest((SELECT list(feature) FROM weights WHERE kind IN ('numeric', 'bias'))) AS feature
              FROM {table})
        JOIN weights USING (feature) LEFT JOIN ({unpivot_features_sql(table, join_key)}) USING ({join_key}, feature)),
    scores AS (
        SELECT {join_key}, [{', '.join(f'coalesce(sum(x * w{rating}), 0)' for rating in range(1, 6))}] AS s
        FROM {table} LEFT JOIN inputs USING ({join_key}) LEFT JOIN weights USING (feature) GROUP BY ALL),
    scored AS (
        SELECT {join_key}, list_position(e, list_max(e)) AS predicted, list_max(e) / list_sum(e) AS confidence,
               {', '.join(f'e[{rating}] / list_sum(e) AS p{rating}' for rating in range(1, 6))}
        FROM (SELECT *, [exp(v - list_max(s)) FOR v IN s] AS e FROM scores))"""


SCORED_REQUESTS_CTE = (
    f"{ALIGNED_REQUESTS_CTE}, {_scoring_sql('aligned', 'request_id, text_no')}"
)

SCREEN_SCORE_REQUESTS = f"""{_VALIDATED_REQUESTS_CTE}
    SELECT request_id, endpoint, verdict, if(verdict = 'malformed', NULL, n_texts) AS n_texts FROM screened"""

ALIGN_REQUEST_FEATURES = f"{ALIGNED_REQUESTS_CTE} FROM aligned"

REQUEST_CONTRACT_ISSUES = f"""{_VALIDATED_REQUESTS_CTE},
    expected AS (SELECT feature AS name, mean, std FROM model_weights WHERE kind = 'numeric'),
    checked AS (SELECT *, name || '[' || text_no || ']' AS label FROM sent JOIN expected USING (name))
    SELECT request_id,
           coalesce((SELECT list(name ORDER BY name) FROM expected e WHERE NOT EXISTS (
               FROM names n WHERE n.request_id = a.request_id AND n.name = e.name)), []) AS missing,
           coalesce((SELECT list(label ORDER BY name, text_no) FROM checked c
                     WHERE c.request_id = a.request_id AND number IS NULL), []) AS invalid,
           coalesce((SELECT list(label ORDER BY name, text_no) FROM checked c
                     WHERE c.request_id = a.request_id AND isfinite(mean) AND isfinite(std) AND std > 0
                       AND abs(number - mean) > 3 * std), []) AS outliers
    FROM accepted a"""

SCORE_REQUEST_BATCHES = f"""{SCORED_REQUESTS_CTE}
    SELECT scored.* EXCLUDE (confidence), len(ignored) > 0 AS has_warnings
    FROM scored JOIN aligned USING (request_id, text_no)"""

SCORE_REVIEWS_SAVED_MODEL = f"""{REVIEW_FEATURES_CTE},
    without_history AS (SELECT *, {_ZERO_HISTORY_FEATURES} FROM measured), {_scoring_sql('without_history', 'row_id')}
    FROM scored"""
