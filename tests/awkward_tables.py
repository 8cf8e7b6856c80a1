"""Small edge-case tables with nulls, duplicates, ties and unusual text.

All data, including the malformed JSON, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from starsift.schema import NUMERIC_FEATURES, RATINGS, TABLE_SCHEMAS
from tests.support import INF, NAN, write_table

WORDS = "good bad book story the not very ebook Ebooks e-book GREAT dull a ok plot it's nan".split()
EDGE_CASE_TOKENS = [
    *("http", "http://x.test/good", "xHTTPs:bad", "http\u00a0good", "http:\u200bgood"),
    *(
        "\u0130t",
        "\u212aind",
        "caf\u00e9",
        "\u00df",
        "\u2167",
        "\u0416\u0443\u043a",
        "\u4e66",
        "\U0001f600",
    ),
    *(
        "!",
        "??",
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        "#",
        "null",
        "42",
        "\n",
        "\r\n",
        "\r",
        "\t",
    ),
    *("\x0b", "\x1c", "\x85", "\u00a0", "\u2028", "\u200b", "\ufeff", "\u3000"),
]
# The hour from 2:00 on this date falls in the daylight saving gap of the test session's time zone.
START_TIME = datetime(2025, 3, 9, 1, 58)


class RowGenerator(random.Random):
    def pick(self, *choices):
        return self.choice(choices)

    def text(self):
        if self.random() < 0.12:
            return self.pick(
                None, "", " ", "\u00a0\n", "nan", "ok", "12", "x" * 4998 + " good bad"
            )
        tokens = self.choices(WORDS * 4 + EDGE_CASE_TOKENS, k=self.randint(1, 25))
        return "".join(token + self.pick(" ", " ", " ", "") for token in tokens)

    def number(self, low, high, decimals=2):
        if self.random() < 0.1:
            return self.pick(None, NAN, INF, -INF, -0.0, 0.0)
        return round(self.uniform(low, high), decimals)

    def rating(self):
        return self.choice([*RATINGS * 4, None, 0, 6])

    def time(self):
        return START_TIME + timedelta(
            seconds=self.pick(0, 60, self.uniform(0, 900)), days=self.pick(0, 0, 0, 31)
        )

    def damaged(self, value):
        text = json.dumps(value, ensure_ascii=self.random() < 0.5)
        if self.random() > 0.15:
            return text
        return self.pick(
            None,
            "",
            "null",
            "[]",
            "{}",
            text[:-1],
            text + " x",
            text + "," + text,
            f"[{text}]",
        )

    def reviews(self):
        return {
            "asin": self.pick(
                "hot", "hot", "Hot", "", None, f"item {self.randrange(40)}"
            ),
            "reviewer_id": self.pick("r", "r ", None, f"reviewer {self.randrange(90)}"),
            "overall": self.rating(),
            "review_text": self.text(),
            "summary": self.text(),
            "unix_review_time": self.pick(
                None, 1672531200, 1704067200, *range(1600000000, 1730000000, 10**7)
            ),
        }

    def split_rows(self):
        return {
            name: self.number(-2, 60, self.pick(0, 3)) for name in NUMERIC_FEATURES
        } | {
            "split": self.pick(
                "train", "train", "train", "val", "test", "test", "Train"
            ),
            "review_text": self.text(),
            "overall": self.rating(),
            "unix_review_time": self.pick(
                None, -1, 0, 2**62, 253402300799, *[1704067199, 1704067200] * 3
            ),
            "user_review_count": self.pick(None, 1, 1, 2, 400),
            "item_review_count": self.pick(3, 4),
            "question_count": 0.1,
            "sentiment_score": self.pick(
                None, "", " .5 ", "1.", "-7", "1e999", "0,35", "NaN", "1\n", "1d"
            ),
        }

    def test_scores(self):
        probs = [
            {"rating": self.rating(), "prob": self.number(-0.1, 1.1, self.pick(1, 6))}
            for _ in range(self.randrange(8))
        ]
        row = {
            "model_name": self.pick("a", "a", "a", "A", ""),
            "example_id": self.randrange(900),
            "overall": self.rating(),
            "predicted": self.rating(),
            "probs": self.pick(probs, probs, [None, *probs], None),
        }
        edge_case_overrides = [
            {"model_name": "one class", "overall": 3},
            {"model_name": "no probs", "probs": None},
            {"model_name": "no rows", "predicted": None},
        ]
        return row | self.choice(edge_case_overrides + [{}] * 20)

    def score_requests(self):
        n = (
            self.pick(0, 1, 1, 1, 2, 2, 3, 12)
            if self.random() < 0.98
            else self.pick(100, 101)
        )
        texts = [self.text() or "" for _ in range(n)]
        if texts and self.random() < 0.12:
            texts[0] = self.pick(None, 7, ["x"], "\U0001f600" * 10_000, "y" * 10_001)
        names = self.sample(
            [*NUMERIC_FEATURES, "Text_len", "text", "a.b", ""], self.randrange(4)
        )

        def random_value(invalid_rate):
            invalid = self.pick(None, True, False, "3", [1], {})
            return (
                invalid
                if self.random() < invalid_rate
                else self.pick(self.randrange(90), self.uniform(-9, 9), 1e-7)
            )

        if self.random() < 0.5:
            features = {
                name: [random_value(0.02) for _ in range(self.pick(n, n, n, 0, n + 1))]
                for name in names
            }
            features_payload = self.choice(
                [features] * 12 + [None, [], 3, {"sentiment": 1}, {"sentiment": None}]
            )
            endpoint = "/predict"
            body = {"texts": texts, "numeric_features": features_payload, "extra": 1}
        else:
            rows = [
                {"reviewText": t}
                | {name: random_value(0.2) for name in names if self.random() < 0.9}
                for t in texts
            ]
            endpoint = "/batch_predict"
            body = {"data": rows + self.choice([[]] * 20 + [[{}], [None], ["x"]])}
        endpoint = self.choice(
            [endpoint] * 30 + ["/Predict", "/predict", "/batch_predict"]
        )
        return {
            "received_at": self.time(),
            "endpoint": endpoint,
            "body": self.damaged(body),
        }

    def api_calls(self):
        probs = [
            [self.number(0, 1, 1) for _ in range(self.pick(5, 5, 5, 4))]
            for _ in range(self.randrange(4))
        ]
        return {
            "called_at": self.time(),
            "logged_at": self.time(),
            "http_method": self.pick("GET", "POST"),
            "endpoint": self.pick(
                "/predict", "/predict", "/predict", "/Predict", "*", ""
            ),
            "status": self.pick(200, 500, None),
            "duration_sec": self.pick(
                0.005,
                0.5,
                1.0,
                self.number(-0.1, 1, 3),
                self.number(0, self.pick(1, 7)),
            ),
            "error_type": self.choice([None] * 50 + ["", "empty_input", "Empty_input"]),
            "request_bytes": self.pick(None, 0, self.randrange(999)),
            "model_name": self.pick(None, "unknown", "rf"),
            "handler_sec": self.number(0, 1.2),
            "probs": self.pick(None, probs, [None, *probs]),
        }

    def search_trials(self):
        names = ["lr", "LR", "place", "a.b", "`", "", None]
        params = [
            {"name": self.choice(names), "setting": self.pick("1", "", None, 'a,"b')}
            for _ in range(3)
        ]
        return {
            "study_id": self.pick(1, 1, self.randrange(150)),
            "model_kind": self.pick("rf", "mlp", "logreg"),
            "trial_no": self.randrange(9),
            "trial_state": self.pick("COMPLETE", "COMPLETE", "complete", "FAIL"),
            "objective": self.number(0, 1, 1),
            "params": self.pick(None, [], params, [None, *params]),
        }

    def training_runs(self):
        def random_score():
            return self.pick(
                None,
                "0.9",
                True,
                0.75,
                1,
                -0.1234565,
                1e-7,
                *[round(self.random(), 2)] * 20,
            )

        metrics = {
            "f1_macro": self.pick(0.8, random_score()),
            "accuracy": self.pick(12345.6, random_score()),
        }
        meta = {
            "best_model": self.pick("rf", "", 3, None),
            "best_val_f1_macro": random_score(),
            "test_metrics": self.choice([metrics] * 9 + [None, "x", [1]]),
        }
        names = self.sample(NUMERIC_FEATURES, self.randrange(4))
        schema_features = self.pick(
            [], ["sentiment", "x", "x"], names, [1], ["a", None], "a", None
        )
        return {
            "dag_id": self.pick("hot", "Hot", f"workflow {self.randrange(12)}"),
            "execution_date": self.time(),
            "meta_json": self.damaged(meta),
            "baseline_json": self.damaged({name: {"mean": 1} for name in names}),
            "schema_json": self.damaged(
                {
                    "input": self.choice(
                        [{"numeric_features": schema_features}] * 9 + [7]
                    )
                }
            ),
        }

    def task_events(self):
        return {
            "dag_id": self.pick("a", "A", "a "),
            "task_id": self.pick("train", ""),
            "execution_date": self.pick(None, START_TIME, self.time(), self.time()),
            "duration_sec": self.pick(
                None, *map(Decimal, ["1.005", "-1.005", "0.004", "9999999.999"])
            ),
            "status": self.pick(None, "", "failed", " "),
            "logged_at": self.time(),
        }

    def weight(self, feature, kind):
        params = {name: self.uniform(-1, 1) for name in ("w1", "w2", "w3", "w4", "w5")}
        params |= {
            "idf": self.uniform(1, 3),
            "mean": self.uniform(0, 30),
            "std": self.uniform(5, 15),
        }
        return {"feature": feature, "kind": kind, **params}


def write_edge_case_tables(folder, n_rows=600, seed=1):
    generator = RowGenerator(seed)
    duplicate_id_tables = ("score_requests", "api_calls", "task_events")
    for name in (
        *duplicate_id_tables,
        "reviews",
        "split_rows",
        "test_scores",
        "search_trials",
        "training_runs",
    ):
        id_col = TABLE_SCHEMAS[name].split()[0]
        rows = [
            getattr(generator, name)() | {id_col: row_id} for row_id in range(n_rows)
        ]
        for row_id, row in enumerate(
            generator.choices(rows[:12], k=n_rows // 4), start=n_rows
        ):
            rows.append(row if name in duplicate_id_tables else row | {id_col: row_id})
        generator.shuffle(rows)
        write_table(folder, name, rows)

    polarities = {
        "good": "0.70",
        "bad": "-0.65",
        "great": "1.50",
        "dull": "-0.01",
        "ok": "0.10",
        "Plot": "1.00",
    }
    write_table(
        folder,
        "lexicon",
        [{"term": t, "polarity": Decimal(p)} for t, p in polarities.items()],
    )
    write_table(
        folder, "stop_words", [{"word": word} for word in ("the", "not", "Book", "")]
    )
    write_table(folder, "review_vectors", [])
    weights = [
        *(
            generator.weight(term, "term")
            for term in ("good", "book", "story", "the", "Plot")
        ),
        *(
            generator.weight(name, "numeric")
            for name in (*NUMERIC_FEATURES[2:], "retired")
        ),
        generator.weight("text_len", "numeric") | {"std": NAN},
        generator.weight("word_count", "numeric") | {"std": 0.0},
        generator.weight("bad", "term") | {"w2": INF},
        generator.weight("ok", "term") | {"idf": 0.0},
        generator.weight("bias", "bias"),
        generator.weight("dull", "other"),
    ]
    write_table(folder, "model_weights", weights)


def write_empty_tables(folder):
    for name in TABLE_SCHEMAS:
        write_table(folder, name, [])
