"""The text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from planlines.llm import (exact_duplicates, language_model, mixing, near_duplicates, neighbours, packing, quality,
                           repeated_lines, repeated_passages, urls)

SPACE = r"[\x20\x09-\x0D]+"
# Extra columns carry names that the operators use for their own work.
SCHEMA = "doc_id long, text string, source string, score double, row string, size int"


def words(text):
    return [w for w in re.split(SPACE, text or "") if w]


def invented(n, seed=1, vocabulary=300):
    rng = random.Random(seed)
    names = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(vocabulary)]
    return [" ".join(rng.choices(names, k=rng.randint(8, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = invented(40)
    long = " ".join(invented(60, 2))
    edited = long.replace(long.split()[50], "changed", 1)
    return [*base, base[3], base[3].replace(" ", "\n\t"), base[4] + "\n" + base[5], long, edited, "", " \n", None, "é",
            "one two", "one two", base[7] + " end"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3}", 0.5, "r", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark, texts):
    """A whole row twice, one id for two texts, and two rows without an id."""
    rows = [(1, texts[0], "a"), (1, texts[0], "a"), (2, texts[1], None), (2, texts[2], "a"), (None, texts[0], "b"), (None, None, None)]
    return spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, texts, odd, empty):
    rows = {r["doc_id"]: r for r in exact_duplicates.exact_duplicates(docs, block_bytes=16).collect()}
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(SPACE, "", t or ""), []).append(i)
    for text, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            assert rows[i]["keep_id"] == keep and rows[i]["group_size"] == len(members) and rows[i]["kept"] == (i == keep)
            assert rows[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert len(exact_duplicates.exact_duplicates(odd).collect()) == 5
    assert exact_duplicates.exact_duplicates(empty).collect() == []


def test_near_duplicates(docs, texts, odd, empty):
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := words((t or "").lower())) else frozenset()
            for t in texts]
    part = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    part[i] = part[j] = min(part[i], part[j])
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), part[i]) for i, s in enumerate(sets)}
    assert sum(r["kept"] for r in near_duplicates.near_duplicates(odd).collect()) == 5
    assert near_duplicates.near_duplicates(empty).collect() == []


def test_near_duplicates_of_an_id_with_several_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "HUB_ROUNDS", 0)
    first, other = " ".join(invented(4, 5)), " ".join(invented(30, 6))
    docs = spark.createDataFrame([(1, first), (2, other), (2, first + " end")], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()} == {1}


def test_near_duplicates_of_lower_similarity(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "HUB_ROUNDS", 0)
    rows = []
    for i in range(20):
        own = [f"w{i}x{k}" for k in range(300)]
        # 14 changes in 296 shingles of five words leave a similarity of 226 / 366.
        rows += [(2 * i, " ".join(own)), (2 * i + 1, " ".join("changed" if k % 20 == 10 and k < 280 else w for k, w in enumerate(own)))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), similarity=0.6).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(40)}
    assert near_duplicates.bands_for(0.8) == 32 and near_duplicates.most_unlike(128, 1, 0.8) == 32


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in near_duplicates.connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 101: 100}


def test_repeated_lines(docs, texts, odd, empty):
    seen, want = [], {}
    for i, t in enumerate(texts):
        want[i] = []
        for k, line in enumerate((t or "").split("\n")):
            own = set(words(line))
            if own and any(100 * len(own & s) >= 80 * len(own | s) for s in seen):
                want[i].append(k)
            if own:
                seen.append(own)
    rows = repeated_lines.remove_repeated_lines(docs).collect()
    assert {r["row"]["doc_id"]: r["removed"] for r in rows} == want
    for r in rows:
        lines = (texts[r["row"]["doc_id"]] or "").split("\n")
        assert r["text"] == "\n".join(x for k, x in enumerate(lines) if k not in r["removed"])
    assert repeated_lines.remove_repeated_lines(odd).count() == 6
    assert repeated_lines.remove_repeated_lines(empty).collect() == []


@pytest.mark.parametrize("together", [20_000, 0])
def test_repeated_passages(docs, texts, odd, empty, together, monkeypatch):
    monkeypatch.setattr(repeated_passages, "TOGETHER", together)
    length, raw = 80, [(t or "").encode() for t in texts]
    places = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    for r in repeated_passages.remove_repeated_passages(docs, length, 24).collect():
        own = raw[r["doc_id"]]
        gone = np.zeros(len(own), bool)
        for i in range(len(own) - length + 1):
            if places[own[i:i + length]] > 1:
                gone[i:i + length] = True
        assert bytes(r["kept"]) == bytes(b for b, g in zip(own, gone) if not g) and r["n_bytes"] == len(own)
        assert sum(s["stop"] - s["start"] for s in r["spans"]) == gone.sum()
    if together:
        assert repeated_passages.remove_repeated_passages(odd).count() == 6
        assert repeated_passages.remove_repeated_passages(empty).collect() == []


def test_packing_is_an_exact_round_trip(docs, texts, odd, empty):
    from tokenizers import Tokenizer

    path = packing.vocabulary_file()
    plain = Tokenizer.from_file(path)
    pieces = sorted(packing.pack(docs, path, window=64).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    found, fill = {}, Counter()
    for r in pieces:
        assert r["offset"] == fill[r["sequence_id"]] and r["start"] == len(found.get(r["doc_id"], []))
        fill[r["sequence_id"]] += r["length"]
        found.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert all(n == 64 for k, n in fill.items() if k != max(fill))
    assert found == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    assert packing.pack(odd, path).count() == 6 and packing.pack(empty, path).collect() == []


def test_an_encoder_that_keeps_few_words_gives_the_same_ids():
    path = packing.vocabulary_file()
    encode, few = packing.WordEncoder(path), packing.WordEncoder(path, cached_words=200)
    for text in invented(60, 3, vocabulary=2000):
        assert few(text) == encode(text)
        assert len(few.known) <= 200
    assert len(encode.known) > 200


def test_packing_keeps_the_stored_order_over_files_of_uneven_size(spark, scratch):
    texts = [" ".join(invented(1 + i // 40, i)) for i in range(400)]
    stored = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(12, "doc_id")
    (stored.sortWithinPartitions("doc_id").write.option("parquet.block.size", 4096)
     .option("parquet.page.size.row.check.min", 5).option("parquet.block.size.row.check.min", 5).parquet(f"{scratch}/docs"))
    settings = {"spark.sql.files.maxPartitionBytes": "9000", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        docs = spark.read.parquet(f"{scratch}/docs")
        assert docs.rdd.getNumPartitions() > 12
        pieces = packing.pack_documents(spark, docs, scratch).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    pieces.sort(key=lambda r: (r["sequence_id"], r["offset"]))
    assert [r["doc_id"] for r in pieces if r["start"] == 0] == list(range(400))


def test_words_encode_like_whole_texts():
    from tokenizers import Tokenizer

    path = packing.vocabulary_file()
    encode, plain = packing.WordEncoder(path), Tokenizer.from_file(path)
    for text in ("It's 42\x0b\x0cdogs'll\tRUN!!", "é ́x y z\x85q\x1fr", "<|endoftext|> 你好 🙂🙂", "don' t"):
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_mix_reaches_its_targets_along_the_schedule(docs, texts, odd, empty):
    rows = mixing.mix(docs, mixing.word_count(docs["text"]), buckets=4).collect()
    assert len(rows) == len(texts)
    sources = {}
    for r in rows:
        assert r["taken"] <= 2 * (r["size"] or 0) and all(0 <= p <= 1 for p in r["positions"])
        sources.setdefault(r["row"]["source"], []).append(r)
    total = sum(len(words(t)) for t in texts)
    assert sum(own[0]["target"] for own in sources.values()) == pytest.approx(1.5 * total)
    for own in sources.values():
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=1)
    assert mixing.mix(odd, mixing.word_count(odd["text"])).count() == 6
    assert mixing.mix(empty, mixing.word_count(empty["text"])).collect() == []


def test_lattice_sums_all_splits():
    weights = {"▁a": 0.2, "b": 0.3, "▁ab": 0.1, "▁": 0.05, "a": 0.1}
    lattice = language_model.Lattice(weights, [0.001] * 256)
    assert 10 ** lattice.log10("ab") == pytest.approx(0.2 * 0.3 + 0.1 + 0.05 * 0.1 * 0.3)
    assert 10 ** lattice.log10("aé") == pytest.approx((0.2 + 0.05 * 0.1) * 1e-6)
    assert lattice.log10("b" * 5000) == pytest.approx(np.log10(0.05) + 5000 * np.log10(0.3))


def test_language_model(docs, texts, odd, empty):
    learns = docs["doc_id"] % 4 != 0
    rows = {r["doc_id"]: r for r in language_model.score_documents(docs, learns, language_model.vocabulary_file()).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 4 for w in language_model.tokens(t or ""))
    n, kinds = counts.total(), len(counts)
    for i, t in enumerate(texts):
        own = language_model.tokens(t or "")
        assert rows[i]["n_tokens"] == len(own) and rows[i]["n_known"] == sum(w in counts for w in own)
        assert rows[i]["base_score"] == pytest.approx(sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (kinds + 1))) for w in own))
        assert rows[i]["score"] < 0
    assert len(language_model.score_documents(odd, odd["doc_id"] > 0, language_model.vocabulary_file()).collect()) == 5
    assert language_model.score_documents(empty, empty["doc_id"] > 0, language_model.vocabulary_file()).collect() == []


def test_chances_of_all_texts_sum_to_one():
    scores = {b"a": np.log10(0.5), b"b": np.log10(0.3), language_model.END: np.log10(0.2)}
    for length in (1, 2, 4):
        total = sum(10 ** language_model.log10_text(Counter(t), scores, 7.0) for t in itertools.product(scores, repeat=length))
        assert total == pytest.approx(1)


def test_repeats_are_drawn_from_the_text_or_anew(spark, monkeypatch):
    # "x" is learned, "zq" is not.
    rows = [(0, "x y y w"), (1, ""), (2, "x"), (3, "x x x"), (4, "zq"), (5, "zq zq zq")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    s = 5.0
    monkeypatch.setattr(language_model, "fitted_strength", lambda *_: s)
    found = {r["doc_id"]: 10 ** r["score"] for r in language_model.score_documents(
        docs, docs["doc_id"] == 0, language_model.vocabulary_file()).collect()}
    end = found[1]
    for once, thrice in ((2, 3), (4, 5)):
        word = found[once] * (s + 1) / (s * end)
        assert found[thrice] == pytest.approx(
            word * (s * word + 1) * (s * word + 2) * s * end / ((s + 1) * (s + 2) * (s + 3)), rel=1e-6)


def test_strength_fits_the_training_documents(spark, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(rng.sample("abcdefghijklmnopqrst", 6), k=rng.randint(0, 30))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    fit, seen = language_model.fitted_strength, []

    def watched(uses, scores, first_uses):
        seen.append((fit(uses, scores, first_uses), {bytes(r["word"]): r["score"] for r in scores.collect()}))
        return seen[-1][0]

    monkeypatch.setattr(language_model, "fitted_strength", watched)
    language_model.score_documents(docs, docs["doc_id"] >= 0, language_model.vocabulary_file())
    (strength, scores), = seen
    total = lambda s: sum(language_model.log10_text(Counter(language_model.tokens(t)), scores, s) for t in texts)
    assert total(strength) > max(total(strength * 1.1), total(strength / 1.1))


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.normal(size=12).astype(np.float32).tolist() for _ in range(300)]
    vectors[5], vectors[6], vectors[7], vectors[8] = None, [0.0] * 12, [float("nan")] * 12, [None, *vectors[8][1:]]
    vectors[10] = vectors[11]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(df, df["vec_id"] % 5 == 0, 7, query_tile=20, candidate_tile=60).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    usable = {i: np.array(v, float) for i, v in enumerate(vectors) if i not in (5, 6, 7, 8)}
    assert set(found) == {i for i in usable if i % 5 == 0}
    for q, rows in found.items():
        best = sorted((-float(v @ usable[q]), i) for i, v in usable.items() if i != q)[:7]
        assert [i for _, i, _ in sorted(rows)] == [i for _, i in best]
        assert [s for *_, s in sorted(rows)] == pytest.approx([-s for s, _ in best])
    assert neighbours.nearest_neighbours(df.limit(0), df["vec_id"] % 5 == 0).collect() == []


def test_url_rules_and_model(spark):
    pages = [(i, f"https://a{i}.{end}/x{i}?q#f") for i in range(60) for end in ("good.org", "bad.com/de", "bad.net/de", "good.net")]
    odd = [(900, None), (901, "nothing"), (902, "HTTP://WWW.Example.ORG/es/A?b"), (903, "http://x.example.org/en/17"), (904, "http://org")]
    rows = {(r["page_id"], r["host"]): r for r in urls.judge_urls(spark.createDataFrame([*pages, *odd], "page_id long, url string")).collect()}
    assert rows[(900, "")]["path"] == "" and (901, "") in rows
    assert (rows[(902, "www.example.org")]["rule"], rows[(902, "www.example.org")]["verdict"]) == ("example.org/es/", "block")
    assert rows[(903, "x.example.org")]["rule"] == "example.org/en/1" and rows[(904, "org")]["rule"] is None
    judged = [(r["host"], r["verdict"]) for r in rows.values() if r["host"].endswith(".net")]
    right = sum((v == "allow") == ("good" in h) for h, v in judged)
    assert right >= 0.9 * len(judged) > 0
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []


def test_quality_on_held_out_documents(spark, data_dir, odd, empty):
    folder = os.path.join(data_dir, "sf0.01")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in quality.document_quality(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in rows) >= 0.95 * len(rows)
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train_quality_model(odd, no_labels)
    assert [r["score"] for r in quality.score_quality(odd, model).collect()] == [0.5] * 6
    assert quality.score_quality(empty, quality.train_quality_model(empty, no_labels)).collect() == []


def test_quality_tells_texts_from_their_shuffled_copies(spark):
    rng = random.Random(5)
    # A made-up language in which few words may follow each other.
    names = [f"w{i}" for i in range(60)]
    follow = {w: rng.sample(names, 3) for w in names}

    def sentence():
        words = [rng.choice(names)]
        while len(words) < 120:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    texts = [sentence() for _ in range(600)]
    mixed = [t if i % 2 else " ".join(rng.sample(t.split(), 120)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(mixed)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(600) if i < 300], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    scores = {r["row"]["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    right = [(scores[i] >= 0.5) == bool(i % 2) for i in range(300, 600)]
    assert sum(right) >= 0.95 * len(right)


def test_near_copies_of_one_text_are_compared_in_proportion(spark, monkeypatch):
    """Copies with edits of their own, many too far from the original, in place of all pairs of them."""
    rng = random.Random(6)
    original, pairs = [f"w{i}" for i in range(120)], []
    texts = [original]
    for i in range(400):
        copy = list(original)
        for at in rng.sample(range(0, 120, 6), rng.randint(1, 8)):
            copy[at] = f"edit{rng.randrange(300)}"
        texts.append(copy)
    confirm = near_duplicates.confirmed_links
    monkeypatch.setattr(near_duplicates, "confirmed_links",
                        lambda found, *rest: pairs.append(found.count()) or confirm(found, *rest))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    assert got == {i: root(i) for i in range(len(texts))}
    assert len(set(got.values())) > 100 and sum(pairs) < 10 * len(texts)


def test_pipeline_stages_keep_columns_and_odd_rows(spark, data_dir, odd, empty):
    from corpus_pipeline import STAGES

    folder = os.path.join(data_dir, "sf0.001")
    for docs in (odd, empty):
        for _, stage in STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns
        assert STAGES[-1][1](spark, docs, folder).count() == docs.count()
