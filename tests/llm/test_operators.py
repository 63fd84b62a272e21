"""Corpus operators on small rows made up for the tests, against brute force, the tokenizer libraries or exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import (
    byte_bpe,
    components,
    embedding_dedup,
    exact_dedup,
    language_id,
    mixing,
    repeated_spans,
    simhash,
    token_counts,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, run int, digest string"

WORDS = "the of and river stone light morning paper window garden green silver walked under over slowly".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts with copies, near copies, nulls, empty, very long and odd ones."""
    rng = random.Random(5)
    plain = [sentence(rng, rng.randint(1, 120)) for _ in range(40)]
    long = sentence(rng, 30_000)
    near = [long.replace("river", "RIVER", k) for k in range(3)]
    odd = [None, None, "", "   \n\t", "É", "éa" * 500, "x" * 3000, "!!! 123 ???", "<|endoftext|> a", "日本語 のテキスト", "a\x00b", "🎈 🎈"]
    return [*plain, plain[0], plain[0].upper(), plain[1], *near, *odd, plain[3] + " " + plain[4] + " " + plain[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, [None, "en", "de"][k % 3], f"src{k % 5}" if k % 7 else None, None, k, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def folded(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def by_id(df, key="doc_id"):
    return sorted(df.collect(), key=lambda r: r[key])


def test_exact_copies_keep_the_largest_id(docs, texts):
    groups: dict[str, list[int]] = {}
    for k, text in enumerate(texts):
        groups.setdefault(folded(text), []).append(k)
    for row in by_id(exact_dedup.mark_copies(docs)):
        own = groups[folded(texts[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), row.doc_id == max(own))
        assert row.text_sha256 == hashlib.sha256(folded(texts[row.doc_id]).encode()).hexdigest()
    assert exact_dedup.without_copies(docs).count() == len(groups)


def test_exact_copies_with_null_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (1, "A"), (1, "a"), (None, "b")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_copies(rows).collect()), key=str)
    assert found == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)]


@pytest.mark.parametrize(("stay", "kept_id"), [(exact_dedup.without_copies, 2), (simhash.without_near_duplicates, 1)])
def test_one_row_of_each_text_stays_whatever_the_ids(spark, stay, kept_id):
    a, b, c, d, e = (sentence(random.Random(k), 60) for k in range(5))
    rows = [(1, a), (1, b), (2, a), (3, c), (3, c), (None, d), (None, d), (None, e)]
    found = stay(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in found if r.doc_id) == sorted([(a, kept_id), (b, 1), (c, 3)])
    assert sorted(r.text for r in found if not r.doc_id) == sorted([d, e])


def test_language_of_held_out_texts(spark, empty):
    rng = random.Random(1)
    german = "der die und nicht fenster morgen straße über grün langsam".split()
    rows = [(k, " ".join(rng.choice(german if k % 2 else WORDS) for _ in range(30)), "de" if k % 2 else "en") for k in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.LanguageModel.learn(df.where("doc_id < 60"))
    more = spark.createDataFrame([(100, None, None), (101, "", None), (102, "12 !?", None)], df.schema)
    found = {r.doc_id: r for r in language_id.predict(df.where("doc_id >= 60").unionAll(more), model).collect()}
    assert all(found[k].lang_pred == ("de" if k % 2 else "en") and 0 <= found[k].score <= 1 for k in range(60, 80))
    assert all(found[k].lang_pred == "und" for k in (100, 101, 102))
    nothing = language_id.LanguageModel.learn(empty)
    assert {r.lang_pred for r in language_id.predict(df, nothing).collect()} == {"und"}
    assert language_id.predict(empty, model).count() == 0


def test_language_odds_equal_a_plain_count_of_characters(spark):
    """One language has only empty texts; some characters take several bytes."""
    rows = [("añb日", "x"), ("日ab", "x"), ("", "x"), ("baña", "y"), ("", "none"), (None, "y"), ("ab", None)]
    model = language_id.LanguageModel.learn(spark.createDataFrame(rows, "text string, lang string").coalesce(1))
    assert model.languages == ["none", "x", "y"]

    def grams(text: str) -> Counter:
        return Counter((n, (text + "\0" * n)[k : k + n]) for n in language_id.ORDERS for k in range(len(text)))

    odds = {}
    for lang in model.languages:
        texts = [t for t, own in rows if own == lang and t is not None]
        seen = sum(map(grams, texts), Counter())
        size = {n: sum(c for (m, _), c in seen.items() if m == n) for n in language_id.ORDERS}
        odds[lang] = np.log(len(texts) / 5) + sum(
            c * np.log((seen[g] + language_id.SMOOTHING) / (size[g[0]] + language_id.SMOOTHING * language_id.BUCKETS))
            for g, c in grams("ña日b").items())
    share = np.exp(np.array(list(odds.values())) - max(odds.values()))
    got = language_id.predict(spark.createDataFrame([("ÑA日B".replace("Ñ", "ñ"),)], "text string"), model).first()
    assert got["lang_pred"] == max(odds, key=odds.get)
    assert got["score"] == pytest.approx(max(share / share.sum()), rel=1e-4)


def test_rejected_texts_leave_and_others_are_scored_once(spark, docs):
    model = language_id.LanguageModel.learn(docs)
    kept = language_id.identified(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert kept.count() == sum(any(c.isalpha() for c in r["text"] or "") for r in docs.collect())


def test_toxicity_of_held_out_texts(spark, empty):
    rng = random.Random(2)
    rows = [(k, sentence(rng, 40) + (" grumblefrotz " if k % 4 == 0 else " ") + sentence(rng, 5)) for k in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = df.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 300")
    model = toxicity.learn(df.where("doc_id < 300"), labels)
    found = toxicity.score_texts(df.where("doc_id >= 300").unionAll(spark.createDataFrame([(4001, None), (4002, "")], df.schema)), model).collect()
    assert all(r.predicted == (r.doc_id % 4 == 0 and r.doc_id < 4000) for r in found if r.doc_id != 4001)
    untrained = toxicity.learn(empty.select("doc_id", "text"), labels.limit(0))
    assert toxicity.score_texts(df, untrained).agg(F.max("predicted")).first()[0] == 0


def test_token_counts_match_the_library(docs, texts, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    found = by_id(token_counts.count_tokens(docs, file))
    assert [r.n_tokens for r in found] == [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
    assert token_counts.count_tokens(empty, file).count() == 0


def test_spliced_counts_of_tiny_chunks():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def encode(piece):
        return tokenizer.encode(piece, add_special_tokens=False)

    def offsets_of(piece):
        return np.array(encode(piece).offsets, np.int64).reshape(-1, 2)

    rng, parts = random.Random(3), ["a", "the", " ", "\n", "  ", "é", "1", "!", "<|endoftext|>", "'s", "　", "🎈"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 150)))
        assert token_counts.count_spliced(offsets_of, text, rng.choice([5, 16, 40]), rng.choice([1, 3, 8])) == len(encode(text))


def test_bpe_round_trip_and_library_ids(docs, texts, empty, ranks):
    import tiktoken

    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks))
    assert [r.tokens for r in found] == [encoding.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded).decode() for r in found] == [t or "" for t in texts]
    assert byte_bpe.encode(empty, ranks).count() == 0


def test_golay_keys_miss_no_link():
    errors, rng = simhash.error_patterns(), np.random.default_rng(1)
    one = rng.integers(0, 1 << 64, 3000, np.uint64, endpoint=False)
    other = one.copy()
    for _ in range(3):
        other ^= np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64)
    keys = [set(zip(*(x.tolist() for x in simhash.codeword_keys(v, errors)), strict=True)) for v in (one, other)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(3000))


def test_near_duplicate_components(spark, docs, texts, empty):
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            smallest[i] = min(smallest[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    found = by_id(simhash.near_duplicates(docs))
    assert [(int(r.fingerprint, 16), r.component_id) for r in found] == list(zip(prints, smallest, strict=True))
    assert simhash.near_duplicates(empty).count() == 0


def test_a_crowd_of_fingerprints_is_one_component(spark):
    """More similar fingerprints than a small group holds, linked only through each other."""
    rng = np.random.default_rng(4)
    values = np.unique(np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 8, (3, 500)).astype(np.uint64), axis=0))
    pairs = simhash.close_pairs(values, np.zeros(len(values), np.int64), np.array([0, len(values)]), 3)
    links = spark.createDataFrame(pairs.tolist(), "a long, b long")
    assert components.components(links).agg(F.max("component"), F.count("*")).first() == (0, len(values))
    assert len(pairs) < len(values) * 4  # of about a thousand links


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (300, 299), (299, 300)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(21)}, **{k: 100 for k in range(100, 140)}, 299: 299, 300: 299}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_mixture_redistributes_among_siblings_first(spark):
    """Three sources of 100 documents with 10 words, one with 10: its shortage goes to its sibling."""
    rows = [(1000 * s + k, "w " * 10, lang, src) for s, (lang, src, n) in enumerate(
        [("en", "a", 100), ("en", "b", 10), ("de", "c", 100), ("de", "d", 100)]) for k in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    levels = [F.col("lang"), F.col("source")]
    share = 800 / 3100
    got = {r.source: r.n for r in mixing.mix(df, levels, {}, share, 1).groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert got == {"a": 300, "b": 100, "c": 200, "d": 200}
    more = mixing.mix(df, levels, {("en",): 3.0, ("en", "a"): 0.0}, 1.0, 2)
    assert {r.source: (r.n, r.e) for r in more.groupBy("source").agg(F.sum("n_tokens").alias("n"), F.max("epoch").alias("e")).collect()} == {
        "b": (200, 1), "c": (1450, 1), "d": (1450, 1)}


def test_mixture_of_odd_rows(docs, empty):
    mixed = mixing.mix(docs, mixing.corpus_levels(), mixing.WEIGHTS)
    assert mixed.columns == [*docs.columns, "n_tokens", "epoch"]
    assert mixed.count() > 0 and mixing.mix(empty, mixing.corpus_levels(), mixing.WEIGHTS).count() == 0


def test_embedding_links_against_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(scale=0.02, size=(20, 16)), base[:5], 3 * base[:3]])
    labels = [int(k % 3) if k < 60 else int((k - 60) % 20 % 3) for k in range(len(vectors))]
    rows = [(k, v.tolist(), label) for k, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3, base[0].tolist()]
    rows += [(900 + k, v, None if k == 6 else 0) for k, v in enumerate(odd)]
    found = by_id(embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    true, got = linked.sum() - len(vectors), sum(r.n_links for r in found)
    assert 0.9 * true <= got <= true
    assert all(r.n_links == 0 and r.kept for r in found if r.vec_id >= 900)
    short = [(k, [1.0, 2.0, 0.01 * (k % 2)], 1) for k in range(4)] + [(9, [-1.0, 2.0, 0.0], 1)]
    mixed = [*[(100 + k, v.tolist(), 1) for k, v in enumerate(np.repeat(base[:2], 2, axis=0))], *short]
    both = by_id(embedding_dedup.near_duplicate_vectors(spark.createDataFrame(mixed, "vec_id long, embedding array<double>, label int")), "vec_id")
    assert [(r.vec_id, r.n_links, r.component_id) for r in both] == [
        *[(k, 3, 0) for k in range(4)], (9, 0, 9), (100, 1, 100), (101, 1, 100), (102, 1, 102), (103, 1, 102)]
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicate_vectors(none).count() == 0


def removed_by_brute_force(texts: list[bytes], span: int = repeated_spans.SPAN) -> list[bytes]:
    """What should remain of a few small texts, found by counting all strings."""
    counts: dict[bytes, int] = {}
    for text in texts:
        for k in range(len(text) - span + 1):
            digest = hashlib.blake2b(text[k : k + span], digest_size=12).digest()
            counts[digest] = counts.get(digest, 0) + 1
    left = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - span + 1):
            if counts[hashlib.blake2b(text[k : k + span], digest_size=12).digest()] > 1:
                gone[k : k + span] = True
        left.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
    return left


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh é"])
def test_repeats_against_brute_force(spark, empty, alphabet):
    rng = random.Random(alphabet)
    passage = "".join(rng.choice(alphabet) for _ in range(420))
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 700))) for _ in range(12)]
    texts += [texts[0][:k] + passage[k : k + 260] + texts[1][k:] for k in (0, 40, 90, 150)]
    texts += [passage + passage, passage[:199], passage[:200], "x" * 450, "xy" * 300, texts[2], texts[2], None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    left = removed_by_brute_force([(t or "").encode() for t in texts])
    found = by_id(repeated_spans.remove_repeats(df))
    assert [bytes(r.kept) for r in found] == left
    assert all(r.n_removed == len((t or "").encode()) - len(x) for r, t, x in zip(found, texts, left, strict=True))
    assert repeated_spans.remove_repeats(empty).count() == 0


def test_repeats_at_equal_places_of_distant_partitions(spark):
    rng = random.Random(6)
    noise = ["".join(rng.choice("abcdefgh") for _ in range(500)) for _ in range(9)]
    passage = "".join(rng.choice("abcdefgh") for _ in range(200))
    texts = [t[:150] + passage + t[150:] if k in (0, 8) else t for k, t in enumerate(noise)]
    rows = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), 9), "doc_id long, text string")
    assert [bytes(r.kept).decode() for r in by_id(repeated_spans.remove_repeats(rows))] == noise


def test_merged_transforms_equal_a_full_sort():
    windows = [b"banana", b"bandana", b"anagram", b"nab"]
    made = [repeated_spans.transform([w]) for w in windows]
    row, interval = repeated_spans.merge([t for t, _ in made], 3)
    starts = np.cumsum([0, *(len(w) + 1 for w in windows)])
    places = np.concatenate([p + s for (_, p), s in zip(made, starts[:-1], strict=True)])[row]
    joined = b"".join(w + bytes([repeated_spans.END]) for w in windows)
    heads = [joined[p : p + 3].split(bytes([repeated_spans.END]))[0] for p in places]
    assert heads == sorted(heads, key=lambda h: h + bytes([repeated_spans.END]))
    together = {i: {h for h, k in zip(heads, interval, strict=True) if k == i} for i in interval}
    assert all(len(group) == 1 for group in together.values())


def test_ranks_file_with_blank_line(tmp_path):
    file = tmp_path / "ranks"
    file.write_bytes(base64.b64encode(b"ab") + b" 7\n\n")
    assert byte_bpe.read_ranks(str(file)) == {b"ab": 7}


def test_a_large_group_of_vectors_is_compared_block_by_block(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(3, 16))
    vectors = centres[rng.integers(0, 3, 400)] + rng.normal(size=(400, 16)) * 0.09
    vectors[:5] = vectors[5]  # copies of one vector
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    whole = by_id(embedding_dedup.near_duplicate_vectors(rows), "vec_id")
    blocks = by_id(embedding_dedup.near_duplicate_vectors(rows, block=16), "vec_id")
    assert blocks == whole
    found = np.array([r.n_links for r in blocks])
    assert (found <= wanted).all() and found.sum() >= 0.9 * wanted.sum() > 1000


def test_runs_of_digests_are_merged_in_order(docs):
    runs = exact_dedup.digest_runs(docs, "doc_id", "text").withColumnRenamed("id", "keep_id").withColumn("group_size", F.lit(1))
    plan = exact_dedup.merge_runs(runs)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "HashAggregate" not in plan
