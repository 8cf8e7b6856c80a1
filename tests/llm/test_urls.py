import pyarrow as pa
from pyspark.sql.functions import col, lit

from starsift.llm.queries import URL_RULES
from starsift.llm.urls import TreeSettings, classify_urls
from tests.llm.corpus import with_conflicting_columns, words
from tests.support import collect_dicts


def get_url_verdicts(spark, rows, *args):
    """Classify synthetic ``(url, label)`` rows and return the results in input order."""
    urls, labels = zip(*rows)
    table = pa.table(
        {"page_id": range(len(rows)), "url": urls, "spam": pa.array(labels, pa.bool_())}
    )
    pages_df = with_conflicting_columns(spark, table)
    return sorted(
        collect_dicts(classify_urls(pages_df, col("spam"), *args)),
        key=lambda row: row["page_id"],
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net?x=/": ("example.net", "", None, "allow"),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://É.org/fr/\nhttp://a.net/": (
            "É.org",
            "/fr/\nhttp://a.net/",
            "org/fr/",
            "allow",
        ),
        "://example.com/de/"
        + "a/"
        * 50_000: ("example.com", "/de/" + "a/" * 50_000, "example.com/de/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = get_url_verdicts(
        spark, [(url, None) for url in expected], URL_RULES, TreeSettings(max_depth=2)
    )
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(expected.values())


def test_classifies_unlabelled_pages_by_url_template(spark, nothing_is_small):
    label_by_section = {"ads": True, "promo": True, "news": False, "help": False}
    labelled_rows = [
        *(
            (f"http://a.example.org/{section}/{n}.html", is_spam)
            for section, is_spam in label_by_section.items()
            for n in range(30)
        ),
        *((f"http://b.example.org/fr/{word}", True) for word in words(30, 1)),
        *((f"http://c.example.org/{word}/{'ab12' * 5}", True) for word in words(30, 2)),
        ("http://d.example.org/ads/1.html", True),
    ]
    expected = {
        "http://a.example.org/ads/777.html": ("/{ads..promo}/{n}.html", "block"),
        "http://a.example.org/news/777.html": ("/{help..news}/{n}.html", "allow"),
        "http://a.example.org/ads": ("/{ads..promo}", "allow"),
        "http://b.example.org/fr/unseen": ("/fr/*", "allow"),
        "http://c.example.org/unseen/0123456789abcdef": ("/*/{id}", "block"),
        "http://d.example.org/ads/2.html": ("/*/*", "allow"),
        "http://e.example.org/ads/2.html": ("/*/*", "allow"),
    }
    rows = get_url_verdicts(
        spark, [*((url, None) for url in expected), *labelled_rows], URL_RULES
    )
    assert [(row["template"], row["verdict"]) for row in rows[: len(expected)]] == list(
        expected.values()
    )
    assert rows[3]["purity"] > 0.9 and len(rows) == len(expected) + len(labelled_rows)


def test_preserves_duplicate_rows_and_null_ids(spark):
    pages_df = spark.createDataFrame(
        [(1, "a://b"), (1, "a://b"), (None, None)], "page_id long, url string"
    )
    assert classify_urls(pages_df, lit(False)).count() == 3
