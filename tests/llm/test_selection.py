"""Resampling, quality scores and the filter audit on small rows made up for the tests, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import permutations
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitwall.llm import filter_audit, importance, text_quality
from pitwall.llm.textbytes import slices

DOCS = "doc_id long, text string, lang string, rank string, digest string, mask string, labelled string"
LABELS = "doc_id long, quality int, toxic int"
WORDS = "the of and river Stone LIGHT morning paper window garden green silver éa 日本 x1 a-b under over".split()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    plain = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 150))) for _ in range(60)]
    unique = [" ".join(f"w{rng.random()}" for _ in range(120)) for _ in range(10)]
    return [*plain, *unique, *plain[:9], unique[0], None, "", " \n", "!?", "SHOUTING " * 200, "z" * 5000, "z" * 48 + " " + "z" * 49,
            "\x00 \x07", "river " * 9000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k * 7 % 101, t, [None, "", "en", "de"][k % 4], *["clash"] * 4) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(k, [None, 0, 1][k % 3], k % 2) for k in range(0, 120, 2)] + [(4, 1, 1), (None, 1, 1)]
    return spark.createDataFrame(rows, LABELS)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_drawn_documents_equal_a_plain_count(spark, docs, texts):
    target = ["river stone river", None, "green GREEN window"]
    buckets = [[zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))]
               for t in [*texts, *target]]
    s, t = (Counter(b for own in part for b in own) for part in (buckets[: len(texts)], buckets[len(texts) :]))
    n_s, n_t = s.total() + 10_000, t.total() + 10_000
    want = {}
    for k, own in enumerate(buckets[: len(texts)]):
        weight = sum(floor(1000 * log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in own)
        h = int(hashlib.sha256(f"2024:{k * 7 % 101}".encode()).hexdigest()[:8], 16)
        want[k * 7 % 101] = [len(own), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), None]
    enough = sorted((d for d in want if want[d][0] >= 20), key=lambda d: (-want[d][2], d))
    for place, d in enumerate(enough[: len(enough) * 30 // 100], 1):
        want[d][3] = place
    found = importance.importance_sample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=30)
    assert found.columns == ["doc_id", "lang", "digest", "mask", "labelled", "n_features", "weight", "score", "rank"]
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found.collect()} == want


def test_draw_of_odd_rows(spark, docs):
    assert importance.importance_sample(docs.limit(0), docs).collect() == []
    rows = [(d, "a b c " * 10) for d in (5, 5, None, None, 2)]
    same = importance.importance_sample(spark.createDataFrame(rows, "doc_id long, text string"), docs, percent=100)
    assert sorted(r["rank"] for r in same.collect()) == [1, 2, 3, 4, 5]


def failed(texts: dict[int, str]) -> dict[int, set[str]]:
    first: dict[str, int] = {}
    for d in sorted(texts):
        first.setdefault(texts[d], d)
    out = {}
    for d, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[d] = {name for name, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text) is not None,
            "E": first[text] != d}.items() if fails}
    return out


def test_every_step_of_every_order_equals_applying_the_filters(docs, labels):
    rows = {r["doc_id"]: (r["text"] or "", r["lang"] or "") for r in docs.collect()}
    marks = {name: {r["doc_id"] for r in labels.collect() if r[name] == 1} for name in ("quality", "toxic")}
    fails = failed({d: text for d, (text, _) in rows.items()})
    want, shapley = {}, Counter()
    for part in {p for _, p in rows.values()}:
        for order in permutations("ABCDE"):
            left = {d for d, (_, p) in rows.items() if p == part}
            everyone = set(left)
            for step, name in enumerate(order, 1):
                lost = {d for d in left if name in fails[d]}
                left -= lost
                shapley[part, name] += len(lost)
                want[part, "".join(order), step] = [
                    len(left), len(lost), sum(name in fails[d] for d in everyone - left - lost),
                    sum(fails[d] == {name} for d in everyone), len(lost & marks["quality"]), len(lost & marks["toxic"])]
    found = filter_audit.audit_filters(docs, labels).collect()
    assert {tuple(r[:3]): list(r[3:9]) for r in found} == want
    assert all(r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]] for r in found)


def test_audit_of_odd_rows(spark, docs, labels):
    assert filter_audit.audit_filters(docs.limit(0), labels).collect() == []
    rows = [(1, "a", "en"), (1, "a", "en"), (None, "b", None), (3, "b", None)]
    cells = filter_audit.failure_cells(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels.limit(0))
    short, copy = 1, 1 + 16
    assert {(r["part"], r["mask"]): r["n"] for r in cells.collect()} == {("en", short): 1, ("en", copy): 1, ("", short): 1, ("", copy): 1}


def test_quality_of_held_out_texts(spark, docs):
    """Made-up prose is good; listings, shouting and repetition are poor."""
    rng = random.Random(8)

    def prose() -> str:
        return " ".join(rng.choice(WORDS).lower() + rng.choice(["", "", "", ",", "."]) for _ in range(rng.randint(5, 90)))

    poor = [lambda: " | ".join(prose().split()), lambda: prose().upper() + "!!", lambda: "more " * rng.randint(9, 99)]
    rows = [(k, rng.choice(poor)() if k % 4 == 0 else prose(), int(k % 4 > 0)) for k in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = text_quality.learn(table.select("doc_id", "text").where("doc_id < 600"), table.select("doc_id", "quality"))
    held_out = text_quality.score_texts(table.where("doc_id >= 600"), model).collect()
    assert np.mean([r["predicted"] == r["quality"] for r in held_out]) > 0.97
    odd = text_quality.score_texts(docs.select("text", "rank"), model).collect()
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    unlabelled = text_quality.learn(table, table.select("doc_id", F.lit(None).cast("int").alias("quality")))
    assert {r["score"] for r in text_quality.score_texts(table, unlabelled).collect()} == {0.5}


def test_features_and_ratios_equal_a_plain_count():
    texts = ["aab 12", "", "x y x", "aab"]
    (part,) = slices(pa.array(texts))
    own, features = text_quality.text_features(part)
    grams = [{t.replace("1", "0").replace("2", "0")[k : k + 3] for k in range(len(t) - 2)} for t in texts]
    assert np.bincount(own[features < text_quality.BUCKETS], minlength=4).tolist() == [len(g) for g in grams]
    assert features[(own == 2) & (features >= text_quality.BUCKETS)].tolist() == [text_quality.BUCKETS + 2]  # first and third word agree
    ratios = text_quality.log_count_ratios(own, features, np.array([True, False, False, True]))
    shared = set(features[own == 0]) & set(features[own == 3])
    n_good, n_poor = sum(own == 0) + sum(own == 3), sum(own == 2)
    want = log((2 + 1) / (n_good + text_quality.FEATURES)) - log(1 / (n_poor + text_quality.FEATURES))
    assert len(shared) == 1 and ratios[shared.pop()] == pytest.approx(want)


def test_coordinate_descent_reaches_the_best_plane():
    """No small step from the weights found lowers the hinge loss with its squared length."""
    rng = np.random.default_rng(1)
    n, texts = 60, np.repeat(np.arange(60), 4)
    features, values, good = rng.integers(0, 12, 240), rng.normal(size=240), rng.random(60) < 0.4
    dense = np.zeros((n, text_quality.FEATURES + 1))
    np.add.at(dense, (texts, features), values)
    dense[:, -1] = 1
    at = np.nonzero(dense[:, :-1])
    weights = text_quality.hinge_fit(at[0], at[1], dense[at], good, epochs=2000)
    penalty = text_quality.PENALTY * n / 2 / np.where(good, good.sum(), (~good).sum())

    def loss(w: np.ndarray) -> float:
        return w @ w / 2 + penalty @ np.maximum(0, 1 - np.where(good, 1, -1) * (dense @ w))

    steps = rng.normal(size=(200, 13)) * 0.01
    used = np.append(np.arange(12), text_quality.FEATURES)
    for step in steps:
        moved = weights.copy()
        moved[used] += step
        assert loss(weights) <= loss(moved) + 1e-6
