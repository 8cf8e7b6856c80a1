"""Tests for versioned storage, CSV ingestion and content IDs."""

import csv
import random
from collections import Counter
from contextlib import suppress
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id
from starsift.jobs.ingest import ingest_reviews
from starsift.operators.sampling import random_split
from starsift.runtime import run_concurrently, shared_dir
from starsift.sources import files
from starsift.sources.store import VersionedStore
from starsift.sources.tables import read_reviews, with_content_id
from tests.awkward_tables import EDGE_CASE_TOKENS
from tests.support import frame, get_physical_plan


def write_csv_export(path, header, rows, **dialect):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, **{"lineterminator": "\n", **dialect}).writerows(
            [header, *rows]
        )


def read_ingested_table(spark, tmp_path):
    ingest_reviews(spark, str(tmp_path / "export"), str(tmp_path / "table"))
    return VersionedStore(spark, str(tmp_path / "table")).read().drop("row_id")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    store.replace(spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) id")
        )
    assert store.read().count() == 3
    snapshot_df = store.read()
    store.replace(snapshot_df.filter("id > 0"))
    assert (store.read().count(), snapshot_df.count()) == (2, 3)
    current_dir = Path(store.entries()["rows"]).parent
    assert (
        set(map(Path, store.superseded()))
        == set(tmp_path.glob("v*")) - {current_dir}
        != set()
    )


def test_conflicting_commit_fails(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.publish() as version_dir:
        spark.range(5).write.parquet(f"{version_dir}/rows")
        store.replace(spark.range(1))
    assert store.read().count() == 1


def test_store_resolves_latest_version(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    for version in range(20):
        assert store.version() == version
        with store.publish():
            pass


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    assert [store.append(spark.range(2), load_id) for load_id in ("a", "b", "a")] == [
        True,
        True,
        False,
    ]
    assert store.read().count() == 4


def test_write_json_overwrites_without_leaving_temp_files(spark, tmp_path):
    path = str(tmp_path / "report.json")
    assert files.read_json(spark, path) is None
    files.write_json(spark, path, {"é": 1})
    files.write_json(spark, path, {"é": 2})
    assert files.read_json(spark, path) == {"é": 2} and list(tmp_path.iterdir()) == [
        Path(path)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
@pytest.mark.parametrize(
    "quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL], ids=["all", "minimal"]
)
def test_ingest_preserves_special_characters(spark, tmp_path, quoting, line_end):
    # Generate synthetic text from characters that CSV parsers often mishandle.
    rng = random.Random(0)
    tokens = [*EDGE_CASE_TOKENS, " ", '"', "a", "\0"]
    rows = [
        (i, *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in "ab"))
        for i in range(5000)
    ]
    header = ["", "overall", "reviewText", "reviewerID"]
    write_csv_export(
        tmp_path / "export/a.csv",
        header,
        [(0, *r) for r in rows],
        quoting=quoting,
        lineterminator=line_end,
    )
    df = read_ingested_table(spark, tmp_path)
    assert df.dtypes == [
        ("overall", "int"),
        ("review_text", "string"),
        ("reviewer_id", "string"),
    ]
    actual = set(map(tuple, df.collect()))
    assert actual == {(i, *(text or None for text in texts)) for i, *texts in rows}


@pytest.mark.parametrize(
    ("first", "kept"), [("Unnamed: 0", []), ("_c0", []), ("asin", ["asin"])]
)
def test_ingest_drops_first_column_only_if_unnamed(spark, tmp_path, first, kept):
    write_csv_export(
        tmp_path / "export/a.csv", [first, "overall"], [(0, 5), (1, "many")]
    )
    df = read_ingested_table(spark, tmp_path)
    assert df.columns == [*kept, "overall"] and [
        row.overall for row in df.collect()
    ] == [5, None]


def test_ingest_parses_integers_formatted_as_decimals(spark, tmp_path):
    write_csv_export(
        tmp_path / "export/a.csv",
        ["overall", "unixReviewTime"],
        [(4.0, 1656460800.0), (4.5, 100), (-1, "")],
    )
    assert read_ingested_table(spark, tmp_path).collect() == [
        (4, 1656460800),
        (None, 100),
        (-1, None),
    ]


def test_ingest_rejects_mismatched_headers(spark, tmp_path):
    write_csv_export(tmp_path / "export/a.csv", ["asin", "summary"], [("a", "s")])
    write_csv_export(tmp_path / "export/b.csv", ["summary", "asin"], [("s", "a")])
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_ingested_table(spark, tmp_path)


def test_ingest_reruns_only_if_forced(spark, tmp_path):
    write_csv_export(tmp_path / "export/a.csv", ["overall"], [(1,)])
    assert read_ingested_table(spark, tmp_path).count() == 1
    write_csv_export(tmp_path / "export/b.csv", ["overall"], [(2,)])
    assert read_ingested_table(spark, tmp_path).count() == 1
    assert ingest_reviews(
        spark, str(tmp_path / "export"), str(tmp_path / "table"), force=True
    )
    assert read_ingested_table(spark, tmp_path).count() == 2


def test_splits_are_independent_of_input_file_count(spark, tmp_path):
    rows = [(i % 5, f"text {i % 700}" if i % 3 else "copy") for i in range(3000)]
    splits = []
    for n_files in (1, 3):
        export_dir = tmp_path / f"export{n_files}"
        table_dir = str(tmp_path / f"table{n_files}")
        for part in range(n_files):
            write_csv_export(
                export_dir / f"{part}.csv",
                ["overall", "reviewText"],
                rows[part::n_files][::-1],
            )
        ingest_reviews(spark, str(export_dir), table_dir)
        split_df = read_reviews(spark, table_dir).withColumn(
            "split", random_split("row_id")
        )
        assert "Exchange" not in get_physical_plan(split_df)
        splits.append(sorted(split_df.collect()))
    assert splits[0] == splits[1] and len({row.row_id for row in splits[0]}) == 3000


def test_duplicate_rows_get_unique_ids_across_partitions(spark, wide_shuffles):
    values = [("a", None)] * 1005 + [(None, "a"), (None, None)]
    df = with_content_id(
        spark.createDataFrame(values, "`x.y` string, z string"),
        "id",
        copies_per_task=10,
    )
    actual = df.withColumn("task", spark_partition_id()).collect()
    assert len({row.id for row in actual}) == len(values) and Counter(
        row[1:3] for row in actual
    ) == Counter(values)
    assert max(Counter(row.task for row in actual).values()) < 300


def test_only_one_concurrent_writer_creates_file(spark, tmp_path):
    def try_create_file(writer_id):
        with suppress(FileExistsError):
            files.write_json(
                spark, str(tmp_path / "first.json"), writer_id, replace=False
            )
            return writer_id

    successful_ids = list(
        filter(
            None,
            run_concurrently(spark, [partial(try_create_file, i) for i in range(1, 9)]),
        )
    )
    assert (
        successful_ids == [files.read_json(spark, str(tmp_path / "first.json"))]
        and len(list(tmp_path.iterdir())) == 1
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context, conf={}))
