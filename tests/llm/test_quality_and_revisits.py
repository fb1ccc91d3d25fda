"""The co-trained classifier on held-out documents, and revisits of made-up captures."""

import datetime as dt
import random

import numpy as np
import pyarrow as pa

from barline.llm import cotraining, revisits


def test_cotraining_on_held_out_documents(spark):
    """Invented texts: bad ones shout or hold one of two marker words."""
    draw = random.Random(4)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(40)]
        good = draw.random() < 0.7
        if not good:
            words[draw.randrange(40)] = draw.choice(["zonk", "quux"])
        rows.append((i, " ".join(words), draw.choice(["x", None]), "en", "extra"))
        labels.append((i, good if i % 10 else None))
    rows += [(900, None, None, None, None), (901, "", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, lang string, score string")
    known = spark.createDataFrame([x for x in labels if x[0] < 600], "doc_id int, good boolean")
    model = cotraining.train(spark, docs, known)
    got = {r.doc_id: r.p for r in docs.select(
        "doc_id", cotraining.score_documents(docs, model).alias("p")).collect()}
    truth = dict(labels)
    held = [i for i in range(600, 900) if truth[i] is not None]
    assert sum((got[i] >= 0.5) == truth[i] for i in held) >= 0.95 * len(held)
    assert 0 <= got[900] <= 1 and got[900] == got[901]
    assert cotraining.train(spark, docs, known.where("good")) is None


def test_short_features_hold_both_views(spark):
    """They are shuffled in place of the texts, so they must be small and lose nothing."""
    rows = [(1, "Some Text, with 3 words", "x", "en"), (2, None, None, None), (3, "words " * 900, "y", "de")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, lang string")
    texts = pa.array([r[1] or "" for r in rows])
    telling = np.unique(np.concatenate(cotraining._present(texts)))
    short = cotraining._short_features(docs, telling).orderBy("doc_id").select(*cotraining._SHORT).toArrow()
    assert short.nbytes < 500
    text, page = cotraining._views(short.combine_chunks().to_batches()[0], len(telling))
    np.testing.assert_allclose(text, cotraining.text_view(texts, telling), rtol=1e-6)
    assert (page == cotraining._metadata(*(pa.array([r[i] for r in rows]) for i in (2, 3)), texts)).all()


def test_revisits(spark):
    """Made-up captures of two pages, one of them captured on several days."""
    t = dt.datetime(2024, 5, 1, 12)
    day = dt.timedelta(days=1)
    rows = [
        (1, "HTTP://Ex.org:80/a?b=2&a=1#x", t, 200, {"etag": "v1", "content-length": "9"}),
        (2, "http://ex.org/a?a=1&b=2", t + day, 304, {"etag": 'W/v1', "content-length": "0", "date": "d"}),
        (3, "http://ex.org/a?a=1&b=2", t + 2 * day, 200, {"etag": "v2"}),
        (4, "http://ex.org/a?a=1&b=2", t + 2 * day, 304, {"etag": "v1"}),
        (5, "http://ex.org/a?a=1&b=2", t + 9 * day, 304, None),
        (6, "http://ex.org/other", t, 304, {"etag": "v1"}),
        (7, None, None, 304, None),
    ]
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(
        rows, "record_id int, url string, captured_at timestamp, status int, "
              "headers map<string,string>")).collect()}
    assert {i: (r.outcome, r.source_id) for i, r in got.items()} == {
        2: ("matched", 1), 4: ("changed", None), 5: ("unverified", 3), 6: ("missing", None),
        7: ("missing", None)}
    assert got[2].headers == {"etag": "W/v1", "content-length": "9", "date": "d"}
