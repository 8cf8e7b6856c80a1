"""The results of :mod:`starsift.plans.drift`, stated in DuckDB's SQL."""

from starsift.plans.features_sql import unpivot_features_sql
from starsift.plans.serving_sql import ALIGNED_REQUESTS_CTE
from starsift.schema import NUMERIC_FEATURES

TRAIN_BINS_CTE = f"""
    features AS (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature),
    long AS ({unpivot_features_sql('split_rows', 'split, unix_review_time')}),
    train AS (
        SELECT feature, list(x ORDER BY x) AS xs, count(*) AS n, min(x) AS lowest, max(x) AS highest
        FROM long WHERE split = 'train' GROUP BY feature),
    cuts AS (
        SELECT DISTINCT feature, xs[p // 10 + 1] + (xs[(p + 9) // 10 + 1] - xs[p // 10 + 1]) * (p % 10 / 10) AS cut
        FROM (SELECT *, unnest(range(11)) * (n - 1) AS p FROM train)),
    bins AS (
        SELECT feature, (row_number() OVER w - 1)::INT AS bin_no, cut AS lower_cut,
               lead(cut) OVER w AS upper_cut, lead(cut, 2) OVER w IS NULL AS is_last
        FROM cuts WINDOW w AS (PARTITION BY feature ORDER BY cut) QUALIFY upper_cut IS NOT NULL)"""

_IN_BIN_CONDITION = """v.feature = b.feature AND x >= lower_cut - 1e-9
             AND if(is_last, x <= upper_cut + 1e-9, x < upper_cut - 1e-9)"""
_IS_SHIFTED_FEATURE = (
    "feature IN ('text_len', 'word_count', 'keyword_freq', 'sentiment')"
)


def _psi_sql(counts_table: str, key: str) -> str:
    """Build SQL for the population stability index per key from expected (``e``) and actual (``a``) bin counts."""
    return f"""
        SELECT {key}, count(*) AS n_bins, sum((a_share - e_share) * ln(a_share / e_share)) AS raw_psi
        FROM (SELECT *, (e + 1e-6) / sum(e + 1e-6) OVER w AS e_share, (a + 1e-6) / sum(a + 1e-6) OVER w AS a_share
              FROM {counts_table} WINDOW w AS (PARTITION BY {key}))
        GROUP BY ALL"""


def drift_scores(
    actual: str, groups: str = "SELECT 0 AS grp", bins: str = "FROM bins"
) -> str:
    """Build CTEs defining ``drift_scores`` per group and feature from a query of ``(grp, feature, x)`` rows."""
    return f"""{TRAIN_BINS_CTE},
    actual AS ({actual}),
    wanted AS (SELECT grp, unnest((SELECT list(feature) FROM features)) AS feature FROM ({groups})),
    counts AS (
        SELECT grp, b.feature, (SELECT count(*) FROM long v WHERE split = 'train' AND {_IN_BIN_CONDITION}) AS e,
               (SELECT count(*) FROM actual v WHERE v.grp = w.grp AND {_IN_BIN_CONDITION}) AS a
        FROM wanted w JOIN ({bins}) b USING (feature)),
    drift_scores AS (
        SELECT grp, feature, coalesce(train.n, 0) AS n_expected, coalesce(n_new, 0) AS n_actual,
               if(n_expected >= 10 AND n_actual >= 10 AND n_bins > 1, raw_psi, 0) AS psi,
               psi > 0.2 AS drift, coalesce(n_beyond, 0) AS n_outside
        FROM wanted LEFT JOIN train USING (feature)
        LEFT JOIN ({_psi_sql('counts', 'grp, feature')}) USING (grp, feature)
        LEFT JOIN (SELECT grp, feature, count(*) AS n_new, count(*) FILTER (x < lowest OR x > highest) AS n_beyond
                   FROM actual LEFT JOIN train USING (feature) GROUP BY ALL) USING (grp, feature))"""


BASELINE_FEATURE_STATS = f"""
    WITH {TRAIN_BINS_CTE},
    trainable AS (FROM split_rows WHERE split = 'train' AND review_text IS NOT NULL AND overall IS NOT NULL)
    SELECT feature, count(raw) AS n, avg(raw) AS mean, stddev_samp(raw) AS std, min(raw) AS min, max(raw) AS max
    FROM features LEFT JOIN (FROM ({unpivot_features_sql('trainable', 'split')}) WHERE isfinite(raw)) USING (feature)
    GROUP BY feature"""

MONITOR_FEATURE_DRIFT = f"""
    WITH {drift_scores("SELECT 0 AS grp, feature, x FROM long WHERE split = 'test'")}
    SELECT feature, psi, drift FROM drift_scores"""

DRIFT_BIN_COUNTS = f"""
    WITH {TRAIN_BINS_CTE}
    SELECT b.feature, bin_no, lower_cut, upper_cut,
           (SELECT count(*) FROM long v WHERE split = 'train' AND {_IN_BIN_CONDITION}) AS expected_count,
           (SELECT count(*) FROM long v WHERE split = 'test' AND {_IN_BIN_CONDITION}) AS actual_count,
           (SELECT count(*) FROM long v WHERE split = 'test' AND v.feature = b.feature
                                          AND (x < lowest - 1e-9 OR x > highest + 1e-9)) AS n_outside
    FROM bins b JOIN train USING (feature)"""

DENSITY_HISTOGRAMS = f"""
    WITH {TRAIN_BINS_CTE},
    ranges AS (
        SELECT feature, split, count(*) AS n_rows, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
               max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM long WHERE split IN ('train', 'test') GROUP BY ALL)
    SELECT feature, split, bin_no::INT AS bin_no, lo, hi, (hi - lo) / 30 AS bin_width,
           coalesce(found, 0) AS n, n / (n_rows * bin_width) AS density
    FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranges)
    LEFT JOIN (SELECT feature, split, least(floor((30 * (x - lo)) / (hi - lo)), 29) AS bin_no, count(*) AS found
               FROM long JOIN ranges USING (feature, split) GROUP BY ALL) USING (feature, split, bin_no)"""

DRIFT_WITH_FIXED_CUTS = f"""
    WITH lengths AS (
        SELECT overall, unix_review_time < 1672531200 AS early, length(review_text) AS x FROM reviews
        WHERE overall IS NOT NULL AND review_text IS NOT NULL AND unix_review_time IS NOT NULL),
    counts AS (
        SELECT overall, low, count(*) FILTER (early AND x BETWEEN low AND high) AS e,
               count(*) FILTER (NOT early AND x BETWEEN low AND high) AS a
        FROM (SELECT *, unnest([0, 50, 100, 200, 400, 800, 1600]) AS low,
                     unnest([49, 99, 199, 399, 799, 1599, 5000]) AS high FROM lengths)
        GROUP BY ALL)
    SELECT overall, n_expected, n_actual, if(least(n_expected, n_actual) >= 10, raw_psi, 0) AS psi,
           psi > 0.2 AS drift
    FROM (SELECT overall, count(*) FILTER (early) AS n_expected, count(*) FILTER (NOT early) AS n_actual
          FROM lengths GROUP BY ALL)
    JOIN ({_psi_sql('counts', 'overall')}) USING (overall)"""

_OPEN_BINS = """
    SELECT feature, if(bin_no = 0, '-inf'::DOUBLE, lower_cut) AS lower_cut,
           if(is_last, 'inf'::DOUBLE, upper_cut) AS upper_cut, is_last
    FROM bins WHERE bin_no > 0 OR NOT is_last
    UNION ALL
    SELECT feature, unnest(['-inf'::DOUBLE, lowest, highest + 3e-9]), unnest([lowest, highest, 'inf'::DOUBLE]),
           unnest([false, true, true])
    FROM train WHERE feature NOT IN (SELECT feature FROM bins WHERE bin_no > 0)"""

DRIFT_WITH_OPEN_BINS = f"""
    WITH {drift_scores("SELECT 0 AS grp, feature, x FROM long WHERE split = 'test'", bins=_OPEN_BINS)}
    SELECT feature, psi, drift FROM drift_scores"""

_BEFORE_AND_AFTER = f"""
    SELECT unnest([0, 1]) AS grp, feature, unnest([x, if({_IS_SHIFTED_FEATURE} AND isfinite(raw), x * 1.5 + 10, x)]) AS x
    FROM long WHERE split = 'test'"""

DRIFT_AFTER_INJECTION = f"""
    WITH {drift_scores(_BEFORE_AND_AFTER, 'SELECT unnest([0, 1]) AS grp')}
    SELECT feature, {_IS_SHIFTED_FEATURE} AS injected, b.psi AS psi_before, a.psi AS psi_after,
           a.drift AS drift_after, a.n_outside AS n_outside_after
    FROM drift_scores b JOIN drift_scores a USING (feature) WHERE b.grp = 0 AND a.grp = 1"""

_QUARTERS = """
    SELECT year(day) || '-Q' || quarter(day) AS grp, feature, x
    FROM (SELECT *, make_timestamp(unix_review_time * 1000000) AS day FROM long
          WHERE split IN ('val', 'test') AND unix_review_time BETWEEN 0 AND 253402300799)"""

DRIFT_BY_QUARTER = f"""
    WITH {drift_scores(_QUARTERS, 'SELECT DISTINCT grp FROM actual')}
    SELECT grp AS quarter, feature, n_actual, psi, drift FROM drift_scores"""

SERVING_FEATURE_DRIFT = f"""{ALIGNED_REQUESTS_CTE}, {drift_scores(unpivot_features_sql('aligned', '0 AS grp'))}
    SELECT * EXCLUDE (grp) FROM drift_scores"""
