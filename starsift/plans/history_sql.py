"""The results of :mod:`starsift.plans.history`, stated in DuckDB's SQL."""

from starsift.plans.quality_sql import json_object_sql
from starsift.plans.serving_sql import JSON_NUMBER_TYPES


def metric(path: str, data_type: str = "DOUBLE") -> str:
    """Build SQL that extracts a finite number at a JSON path in ``meta``, or null if there is none."""
    raw_value = f"meta ->> '$.{path}'"
    is_number = f"json_type(meta, '$.{path}') IN {JSON_NUMBER_TYPES} AND isfinite(try_cast({raw_value} AS DOUBLE))"
    return f"CASE WHEN {is_number} THEN try_cast({raw_value} AS {data_type}) END"


PARSED_RUNS_CTE = f"""
    WITH runs AS (
        SELECT *, if(json_type(meta, '$.best_model') = 'VARCHAR', meta ->> '$.best_model', 'unknown') AS model_name
        FROM (SELECT run_id, dag_id, execution_date, {json_object_sql('meta_json')} AS meta FROM training_runs))"""

_DECISIONS_CTE = f"""{PARSED_RUNS_CTE},
    decided AS (
        SELECT *, max(val_f1_macro) OVER (PARTITION BY dag_id ORDER BY execution_date, run_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best,
               CASE WHEN val_f1_macro IS NULL THEN 'unscored'
                    WHEN previous_best IS NULL OR val_f1_macro > previous_best THEN 'replaced'
                    ELSE 'kept' END AS decision
        FROM (SELECT *, {metric('best_val_f1_macro')} AS val_f1_macro FROM runs))"""

CHAMPION_CHALLENGER = f"""{_DECISIONS_CTE}
    SELECT run_id, dag_id, val_f1_macro, previous_best, decision,
           last_value(if(decision = 'replaced', run_id, NULL) IGNORE NULLS)
               OVER (PARTITION BY dag_id ORDER BY execution_date, run_id) AS champion_run_id
    FROM decided"""

REGISTER_MODEL_VERSIONS = f"""{_DECISIONS_CTE}
    SELECT *, CASE WHEN test_f1_macro < 0.75 THEN 'Staging'
                   WHEN row_number() OVER (PARTITION BY dag_id, test_f1_macro < 0.75 ORDER BY version DESC) <= 3
                   THEN 'Production' ELSE 'Archived' END AS stage
    FROM (SELECT dag_id, row_number() OVER (PARTITION BY dag_id ORDER BY execution_date, run_id)::INT AS version,
                 run_id, model_name, coalesce({metric('test_metrics.f1_macro')}, 0) AS test_f1_macro
          FROM decided WHERE decision = 'replaced')"""

TOP_SEARCH_TRIALS = """
    WITH kept AS (
        SELECT *, row_number() OVER (PARTITION BY study_id, model_kind
                                     ORDER BY objective DESC, trial_no, trial_id)::INT AS place
        FROM search_trials WHERE isfinite(objective) QUALIFY place <= 20),
    found AS (
        SELECT study_id, model_kind, list(DISTINCT p.name ORDER BY p.name) AS names
        FROM (SELECT study_id, model_kind, unnest(params) AS p FROM kept) WHERE p.name IS NOT NULL GROUP BY ALL)
    SELECT study_id, model_kind, place, trial_id, trial_no, objective,
           [concat(n, '=', [p.setting FOR p IN params IF p.name = n][1]) FOR n IN coalesce(names, [])] AS settings
    FROM kept LEFT JOIN found USING (study_id, model_kind)"""

BEST_MODEL_PER_STUDY = """
    WITH successful AS (FROM search_trials WHERE trial_state = 'COMPLETE' AND isfinite(objective))
    SELECT study_id, n_trials,
           (SELECT count(*) FROM successful s WHERE s.study_id = t.study_id) AS n_successful,
           (SELECT count(DISTINCT model_kind) FROM successful s WHERE s.study_id = t.study_id)::INT AS n_kinds,
           model_kind, trial_id, objective,
           (SELECT max(objective) FROM successful s
            WHERE s.study_id = t.study_id AND s.model_kind <> w.model_kind) AS runner_up_objective
    FROM (SELECT study_id, count(*) AS n_trials FROM search_trials GROUP BY ALL) t
    LEFT JOIN (FROM successful
               QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY objective DESC, trial_id) = 1
              ) w USING (study_id)"""
