"""Validate the splits of a stored dataset and report whether downstream stages can proceed."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.bounded import create_small_dataframe
from starsift.operators import validation
from starsift.operators.validation import (
    ERROR,
    REVIEW_RULES,
    WARNING,
    Finding,
    ValidationRules,
)
from starsift.runtime import checkpoint, run_concurrently
from starsift.schema import SPLITS
from starsift.sources import files
from starsift.sources.splits import read_splits, tag_splits

log = logging.getLogger(__name__)

CONSISTENCY = "consistency"
# Surrogate keys, which are ignored when detecting duplicate rows.
_ID_COLUMNS = ("row_id", "example_id")
_READ_FAILURES = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class ValidationResult:
    """Row counts and findings for the splits. Schema warnings are stored separately in ``notes``."""

    sizes: dict[str, int]
    findings: list[Finding]
    notes: list[Finding]

    @property
    def errors(self) -> list[Finding]:
        return [finding for finding in self.findings if finding.severity == ERROR]

    @property
    def all_valid(self) -> bool:
        return not self.errors

    @property
    def valid_splits(self) -> list[str]:
        return [
            split
            for split in SPLITS
            if all(error.dataset != split for error in self.errors)
        ]

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one summary row per split, plus a consistency row if at least two splits are valid."""
        rows = []
        for dataset in [*SPLITS, CONSISTENCY] if len(self.valid_splits) > 1 else SPLITS:
            severities = [
                finding.severity
                for finding in self.findings
                if finding.dataset == dataset
            ]
            counts = (severities.count(ERROR), severities.count(WARNING))
            rows.append(
                (
                    dataset,
                    self.sizes.get(dataset),
                    *counts,
                    ERROR not in severities,
                    self.all_valid,
                )
            )
        schema = """dataset string, n_rows bigint, n_errors int, n_warnings int,
                    is_valid boolean, all_valid boolean"""
        return create_small_dataframe(spark, rows, schema)

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return one row per finding with its split's validity, excluding cross-split comparisons."""
        cross_split_checks = ("absent_column", "extra_column")
        rows = [
            (*finding, finding.dataset in self.valid_splits)
            for finding in (*self.findings, *self.notes)
            if finding.dataset in SPLITS and finding.finding not in cross_split_checks
        ]
        schema = f"{validation.FINDING_SCHEMA}, is_valid boolean"
        return create_small_dataframe(spark, rows, schema).withColumnRenamed(
            "dataset", "split"
        )

    def report(self) -> dict[str, Any]:
        findings = [finding._asdict() for finding in (*self.findings, *self.notes)]
        return {"all_valid": self.all_valid, "sizes": self.sizes, "findings": findings}


def validate_dataset(
    spark: SparkSession,
    dataset: str,
    report: str | None = None,
    rules: ValidationRules = REVIEW_RULES,
) -> ValidationResult:
    """Validate each split, then compare the valid ones. Write all findings as JSON to ``report``, if given."""
    result = ValidationResult(dict.fromkeys(SPLITS, 0), [], [])
    splits = _read_splits(spark, dataset, result)
    splits_by_schema: dict[str, dict[str, DataFrame]] = defaultdict(dict)
    for name, df in splits.items():
        splits_by_schema[df.schema.simpleString()][name] = df
        for finding in validation.validate_schema(name, df, rules):
            (result.findings if finding.severity == ERROR else result.notes).append(
                finding
            )
    rating_counts: dict[str, DataFrame] = {}
    for group in splits_by_schema.values():
        rating_counts |= _check_rows(group, rules, result)

    valid_splits = {name: splits[name] for name in result.valid_splits}
    if len(valid_splits) > 1:
        result.notes.extend(validation.compare_schemas(valid_splits))
        result.findings.extend(
            _check_rating_distribution(
                {name: rating_counts[name] for name in valid_splits}
            )
        )
    for finding in result.findings:
        log.log(
            logging.WARNING if finding.severity == ERROR else logging.INFO,
            "%s",
            finding,
        )
    if report:
        files.write_json(spark, report, result.report())
    return result


def _read_splits(
    spark: SparkSession, dataset: str, result: ValidationResult
) -> dict[str, DataFrame]:
    splits: dict[str, DataFrame] = {}
    for name in SPLITS:
        try:
            splits |= read_splits(spark, dataset, name)
            error_code = "missing_split"
        except _READ_FAILURES as exc:
            log.warning("Split %s can't be opened: %s", name, exc)
            error_code = "unreadable_split"
        if name not in splits:
            result.findings.append(Finding(name, "*", error_code, ERROR))
    return splits


def _check_rows(
    splits: Mapping[str, DataFrame], rules: ValidationRules, result: ValidationResult
) -> dict[str, DataFrame]:
    """Check splits that share a schema together. On a read failure, retry each to isolate the corrupt split.

    Returns each readable split's row count ``n`` per rating, computed as a by-product of the checks.
    """
    df, names = tag_splits(splits), list(splits)
    violation_counts_df = validation.count_violations(
        df, rules, by=[name for name in df.columns if name.lower() == "overall"]
    )
    digests_df = validation.row_digests(
        df, col("split"), ignore=(*_ID_COLUMNS, *rules.derived)
    )
    duplicate_counts_df = validation.duplicate_counts(digests_df, names)
    try:
        rating_counts_df, duplicate_counts = run_concurrently(
            df.sparkSession,
            [lambda: checkpoint(violation_counts_df), duplicate_counts_df.collect],
        )
    except _READ_FAILURES as exc:
        if "FAILED_READ_FILE" not in str(exc):
            raise
        counts_by_split: dict[str, DataFrame] = {}
        if len(names) == 1:
            result.findings.append(Finding(names[0], "*", "unreadable_split", ERROR))
        else:
            for name in names:
                counts_by_split |= _check_rows({name: splits[name]}, rules, result)
        return counts_by_split
    violations = validation.quality_findings(
        df, names, rules, rating_counts_df
    ).collect()
    result.findings.extend(sorted(Finding(*violation) for violation in violations))
    for row in sorted(duplicate_counts):
        result.sizes[row.dataset] = row.n_rows
        if row.n_duplicates:
            result.findings.append(
                Finding(row.dataset, "*", "duplicate_rows", WARNING, row.n_duplicates)
            )
    return {name: rating_counts_df.filter(col("split") == name) for name in names}


def _check_rating_distribution(rating_counts: Mapping[str, DataFrame]) -> list[Finding]:
    rating_sql = "try_cast(overall AS double) overall"
    ratings_df = tag_splits(
        {
            name: counts_df.selectExpr(rating_sql, "n")
            for name, counts_df in rating_counts.items()
        }
    )
    # Safe to collect: a flagged rating exceeds 10% of one of two splits, so there are fewer than 20 per split.
    flagged_df = validation.rating_shares(
        ratings_df, list(rating_counts), weight="n"
    ).filter("flagged")
    return sorted(
        Finding(
            CONSISTENCY,
            "overall",
            f"share_of_{row['overall']:g}_in_{row['split']}",
            WARNING,
            row["n"],
        )
        for row in flagged_df.collect()
    )
