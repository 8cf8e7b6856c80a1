"""Data quality checks for schemas, values, duplicate rows and rating distributions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    map_entries,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    unhex,
    unwrap_udt,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from starsift.bounded import create_small_dataframe
from starsift.functions.expressions import double_sql, quote_identifier, compare_ratio
from starsift.functions.text import NOT_WHITE_SPACE, longer_than_sql
from starsift.schema import NUMERIC_FEATURES, SPLITS

ERROR, WARNING = "error", "warning"
MAX_SHARE_DIFFERENCE = 0.1

_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


@dataclass(frozen=True)
class ValidationRules:
    """Schema and value constraints for a dataset. Rules for missing optional columns are skipped.

    The ``derived`` columns are computed from the others, so duplicate detection ignores them.
    """

    required: Sequence[str]
    optional: Sequence[str]
    types: Mapping[str, Sequence[str]]
    ranges: Mapping[str, tuple[float, float]]
    text_lengths: Mapping[str, tuple[int, int]]
    derived: Sequence[str] = ()


# Expected columns, types, value ranges and text lengths of a review dataset.
REVIEW_RULES = ValidationRules(
    required=("review_text", "overall"),
    optional=(
        *NUMERIC_FEATURES,
        *("sentiment_score", "sentiment_category", "sentiment_strength"),
        *("asin", "reviewer_id", "reviewer_name", "helpful", "summary"),
        *("review_time", "unix_review_time"),
    ),
    types={
        "review_text": ("string",),
        "overall": ("int", "bigint"),
        "text_len": ("float", "double"),
        "word_count": ("float", "double"),
        "keyword_freq": ("float", "double"),
        "avg_word_length": ("double", "int"),
        "sentiment_score": ("double", "int"),
    },
    ranges={
        "overall": (1, 5),
        "text_len": (0, 50_000),
        "word_count": (0, 10_000),
        "keyword_freq": (0, 50),
        "avg_word_length": (0, 50),
        "sentiment_score": (-1, 1),
    },
    text_lengths={"review_text": (1, 100_000)},
)

# Prepared splits may also contain the row ID, tokenized text, text vectors and ratios in [0, 1].
_TEXT_DERIVED_COLUMNS = ("words", "term_counts", "tfidf")
_RATIO_COLUMNS = ("has_punctuation", "upper_ratio", "digit_ratio")
PREPARED_RULES = replace(
    REVIEW_RULES,
    optional=(
        *REVIEW_RULES.optional,
        "row_id",
        *_TEXT_DERIVED_COLUMNS,
        *_RATIO_COLUMNS,
    ),
    types={**REVIEW_RULES.types, **dict.fromkeys(_RATIO_COLUMNS, ("double", "int"))},
    ranges={**REVIEW_RULES.ranges, **dict.fromkeys(_RATIO_COLUMNS, (0, 1))},
    derived=_TEXT_DERIVED_COLUMNS,
)


class Finding(NamedTuple):
    dataset: str
    column_name: str
    finding: str
    severity: str
    n: int | None = None


FINDING_SCHEMA = (
    "dataset string, column_name string, finding string, severity string, n bigint"
)


def validate_schema(
    dataset: str, df: DataFrame, rules: ValidationRules = REVIEW_RULES
) -> Iterator[Finding]:
    """Yield findings for missing required columns, type mismatches and unexpected columns."""
    dtypes = dict(df.dtypes)
    for name in rules.required:
        if name not in dtypes:
            yield Finding(dataset, name, "missing_required", ERROR)
    for name, data_type in dtypes.items():
        if data_type not in rules.types.get(name, [data_type]):
            yield Finding(dataset, name, "wrong_type", WARNING)
        if name not in (*rules.required, *rules.optional):
            yield Finding(dataset, name, "unexpected_column", WARNING)


def compare_schemas(datasets: Mapping[str, DataFrame]) -> Iterator[Finding]:
    """Yield findings for columns that are missing or extra relative to the first dataset."""
    columns_by_dataset = {name: set(df.columns) for name, df in datasets.items()}
    expected = next(iter(columns_by_dataset.values()), set())
    for dataset, actual in columns_by_dataset.items():
        yield from (
            Finding(dataset, name, "absent_column", WARNING)
            for name in sorted(expected - actual)
        )
        yield from (
            Finding(dataset, name, "extra_column", WARNING)
            for name in sorted(actual - expected)
        )


def _row_checks(
    dtypes: Mapping[str, str], rules: ValidationRules
) -> Iterator[tuple[str, str, str, str]]:
    """Yield the column, finding, severity and SQL violation predicate for each applicable check."""
    for name, data_type in dtypes.items():
        column = quote_identifier(name)
        if name in rules.required:
            yield name, "null_value", ERROR, f"{column} IS NULL"
        if name in rules.text_lengths and data_type == "string":
            min_length, max_length = rules.text_lengths[name]
            yield name, "empty_text", ERROR, f"coalesce({column}, '') IN ('', 'nan')"
            yield name, "blank_text", ERROR, f"{column} NOT RLIKE r'{NOT_WHITE_SPACE}'"
            yield name, "too_short", WARNING, f"length(left({column}, {min_length})) < {min_length}"
            yield name, "too_long", WARNING, longer_than_sql(column, max_length)
        if name in rules.ranges:
            if data_type.endswith("int") or data_type.startswith(
                ("float", "double", "decimal")
            ):
                as_double = f"nanvl(double({column}), NULL)"
            else:
                as_string = f"string({column})"
                as_double = f"if({as_string} RLIKE r'{_NUMBER_PATTERN}', try_cast({as_string} AS double), NULL)"
                yield name, "non_numeric", WARNING, f"{column} IS NOT NULL AND {as_double} IS NULL"
            min_value, max_value = rules.ranges[name]
            yield name, "below_min", WARNING, f"{as_double} < {double_sql(min_value)}"
            yield name, "above_max", WARNING, f"{as_double} > {double_sql(max_value)}"


def _fill_missing_groups(
    counts: DataFrame, key: str, groups: Sequence[str]
) -> DataFrame:
    """Return the counts for the given groups, filling in zeros for groups with no rows."""
    groups_df = create_small_dataframe(
        counts.sparkSession, [(group,) for group in groups], f"{key} string"
    )
    return groups_df.join(counts, key, "left").fillna(0)


def count_violations(
    df: DataFrame, rules: ValidationRules = REVIEW_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n``) and violations of each check in a single scan, grouped by split and ``by``."""
    checks = enumerate(_row_checks(dict(df.dtypes), rules))
    violation_counts = [
        expr(f"count_if({predicate}) offenders{i}") for i, (*_, predicate) in checks
    ]
    return df.groupBy("split", *by).agg(expr("count(*) n"), *violation_counts)


def quality_findings(
    df: DataFrame,
    splits: Sequence[str] = SPLITS,
    rules: ValidationRules = REVIEW_RULES,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Count violations per split and check. Pass ``counts`` from :func:`count_violations` to avoid scanning ``df``."""
    checks = [
        f"if(sum(offenders{i}) > 0, named_struct('column_name', '{name}', 'finding', '{finding}', "
        f"'severity', '{severity}', 'n', sum(offenders{i})), NULL)"
        for i, (name, finding, severity, _) in enumerate(
            _row_checks(dict(df.dtypes), rules)
        )
    ]
    counts = count_violations(df, rules) if counts is None else counts
    findings_by_split = (
        counts.filter(col("split").isin(*splits))
        .groupBy("split")
        .agg(expr(f"array({', '.join(checks)}) findings"))
    )
    no_rows = f"named_struct('column_name', '*', 'finding', 'no_rows', 'severity', '{ERROR}', 'n', 0L)"
    findings = f"inline(array_compact(coalesce(findings, array({no_rows}))))"
    return _fill_missing_groups(findings_by_split, "split", splits).selectExpr(
        "split", findings
    )


def _canonicalize(value: Column, data_type: DataType) -> Column:
    """Normalize a column so that values serialize to the same JSON if and only if they are equal."""
    if isinstance(data_type, UserDefinedType):
        return _canonicalize(unwrap_udt(value), data_type.sqlType())
    if isinstance(data_type, (FloatType, DoubleType)):
        return value + 0.0
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, (StringType, IntegralType)
    ):
        return transform(
            value, lambda element: _canonicalize(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        values = transform_values(
            value, lambda _, map_value: _canonicalize(map_value, data_type.valueType)
        )
        return sort_array(map_entries(values))
    if isinstance(data_type, StructType):
        fields = [
            _canonicalize(value[f.name], f.dataType).alias(str(i))
            for i, f in enumerate(data_type)
        ]
        return when(value.isNotNull(), struct(*fields))
    return value


def row_digests(
    df: DataFrame, dataset: Column, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return ``(dataset, digest)`` per row, so that a 32-byte hash is shuffled instead of the full text."""
    columns = [
        _canonicalize(col(quote_identifier(field.name)), field.dataType).alias(str(i))
        for i, field in enumerate(df.schema)
        if field.name not in ignore
    ]
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    json_options = {
        "timestampFormat": f"{timestamp_format}XXX",
        "timestampNTZFormat": timestamp_format,
    }
    digest = unhex(sha2(to_json(struct(*columns), json_options), 256))
    return df.select(dataset.alias("dataset"), digest.alias("digest"))


def duplicate_counts(digests: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Count duplicate rows in each given dataset from the output of :func:`row_digests`."""
    counts = (
        digests.filter(col("dataset").isin(*datasets))
        .groupBy("dataset", "digest")
        .count()
        .groupBy("dataset")
        .agg(
            expr("sum(count) n_rows"),
            expr("sum(count - 1) n_duplicates"),
            expr("count_if(count > 1) n_groups"),
            expr("max(count) largest_group"),
        )
    )
    return _fill_missing_groups(counts, "dataset", datasets)


def rating_shares(
    df: DataFrame, splits: Sequence[str] = SPLITS, weight: str | None = None
) -> DataFrame:
    """Compare each rating's share of each split with its share of the first split (``first_share``).

    For pre-aggregated input, ``weight`` names the column holding the row counts.
    """
    baseline_sql = f"max(if(split = '{splits[0]}', struct(n, total), NULL)) OVER (PARTITION BY overall)"
    shares = (
        df.filter(col("split").isin(*splits) & col("overall").isNotNull())
        .groupBy("split", "overall")
        .agg((F.sum(weight) if weight else count("*")).alias("n"))
        .selectExpr("*", "sum(n) OVER (PARTITION BY split) total")
        .selectExpr("*", f"{baseline_sql} base")
    )
    # Cross-multiply as decimals because products of row counts can overflow 64-bit integers.
    scaled_diff = expr(
        "abs(n::decimal(18, 0) * base.total - base.n::decimal(18, 0) * total)"
    )
    excess = compare_ratio(
        scaled_diff, expr("total::decimal(18, 0) * base.total"), MAX_SHARE_DIFFERENCE
    )
    return shares.withColumn("excess", excess).selectExpr(
        "split",
        "overall",
        "n",
        "n / total share",
        "base.n / base.total first_share",
        "abs(share - first_share) difference",
        "coalesce(excess > 0, false) flagged",
    )


def profile(df: DataFrame) -> DataFrame:
    """Compute the size, rating counts and text length statistics of each split."""
    per_rating = (
        df.selectExpr("split", "overall", "length(review_text) length")
        .groupBy("split", "overall")
        .agg(
            expr("count(*) n"),
            expr("count(length) n_texts"),
            expr("sum(length) total_length"),
            expr("min(length) shortest"),
            expr("max(length) longest"),
        )
    )
    rating_counts_sql = (
        "sort_array(collect_list(if(overall IS NULL, NULL, struct(overall, n))))"
    )
    return per_rating.groupBy("split").agg(
        expr("sum(n) n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        expr(f"{rating_counts_sql}.overall ratings"),
        expr(f"{rating_counts_sql}.n rating_counts"),
        expr("sum(n - n_texts) n_null_texts"),
        expr("try_divide(sum(total_length), sum(n_texts)) avg_text_length"),
        expr("min(shortest) min_text_length"),
        expr("max(longest) max_text_length"),
    )
