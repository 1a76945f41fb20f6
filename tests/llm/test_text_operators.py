"""Operators on texts: against brute force, exact round trips and held-out accuracy, with odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from orderlake.llm import (language_mixture, mixing, pieces, quality_rules, simhash, subword_classifier,
                           toxicity_chain)
from orderlake.llm.flat_text import flat_runs, fold
from orderlake.llm.shared_tables import bounded_sample

ODD_TEXTS = [None, "", " \t\n", "a", "The cat ▁ sat\r\non  the mat\n", "\u00e9\u00e0 \U0001f600 \x00", "word " * 5000, "x" * 30_000]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the of and house river stone light under green".split(), "fr": "le la des maison fleuve pierre verte sous".split()}


def _text(rnd, lang, n):
    return " ".join(rnd.choice(WORDS[lang]) + rnd.choice(["", "s", ",", "er", "ly"]) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, None) for i, t, lang, source in rows], DOCS)


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: two languages, every fifth one junk, plus odd rows and a repeated one."""
    rnd = random.Random(4)
    rows = []
    for i in range(400):
        lang = "en" if i % 2 else "fr"
        text = _text(rnd, lang, rnd.randrange(60, 200))
        rows.append((i, text.replace(" ", "%%% ") if i % 5 == 0 else text, lang, f"s{i % 3}"))
    rows += [(1000 + i, t, None, None) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "en", "s1"), rows[7]]
    return _docs(spark, rows).cache()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, int(i % 5 > 0), int(i % 7 == 0)) for i in range(400)] + [(1, None, None), (None, 1, 0), (7, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_quality_classifier_on_held_out_documents(spark, corpus, labels):
    model = subword_classifier.fit(corpus, labels, "quality", fold("doc_id", 3) != 1)
    scored = corpus.select("doc_id", subword_classifier.score(corpus, model).alias("score")).collect()
    assert len(scored) == corpus.count() and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in corpus.where((fold("doc_id", 3) == 1) & (F.col("doc_id") < 400)).select("doc_id").collect()]
    score = {r.doc_id: r.score for r in scored}
    assert sum((score[r.doc_id] >= 0.5) == (r.doc_id % 5 > 0) for r in held) >= 0.95 * len(held)


def test_quality_classifier_without_labels(spark, corpus, labels):
    model = subword_classifier.fit(corpus, labels.limit(0), "quality", F.lit(True))
    assert {r[0] for r in corpus.select(subword_classifier.score(corpus, model)).collect()} == {0.5}


def test_language_of_held_out_and_mixed_documents(spark, corpus):
    model = language_mixture.fit(corpus, fold("doc_id", 4) != 2)
    found = corpus.select("doc_id", "lang", "text", language_mixture.detect(corpus, model).alias("p")).select("*", "p.*").collect()
    known = [r for r in found if r.doc_id is not None and r.doc_id < 400]
    assert sum(r.lang == r.language for r in known) >= 0.98 * len(known)
    assert all(r.language == "und" and r.share == 0 for r in found if not any(c.isalpha() for c in r.text or ""))
    rnd = random.Random(1)
    mixed = pa.array([_text(rnd, "en", 200) + " " + _text(rnd, "fr", 100)])
    best, share = model.predict(mixed)
    assert model.languages[best[0]] == "en" and 0.55 < share[0] < 0.8


def test_toxicity_chain_finds_abuse(spark, corpus, labels):
    # the insult is made up for the test
    docs = corpus.withColumn("text", F.when(F.col("doc_id") % 7 == 0, F.concat(F.col("text"), F.lit(" you Grobnik!"))).otherwise(F.col("text")))
    categories = {"strong": F.col("text").contains("Grobnik"), "toxic": F.col("toxic")}
    chain = toxicity_chain.fit(docs, labels.where("doc_id <> 7"), categories)
    rows = docs.select("doc_id", toxicity_chain.score(docs, chain, list(categories)).alias("p")).select("doc_id", "p.*").collect()
    known = [r for r in rows if r.doc_id is not None and r.doc_id < 400]
    assert all((r.toxic > 0.5) == (r.doc_id % 7 == 0) for r in known)
    assert len(rows) == docs.count()


def test_toxicity_of_documents_not_trained_on(spark, corpus, labels):
    # the insults are made up for the test
    rnd = random.Random(9)
    rows = [(i, f"{_text(rnd, 'en', 80)} {'you %s!' % rnd.choice(['Grobnik', 'Flarn']) if i % 5 == 0 else ''}", None, None) for i in range(900)]
    docs = _docs(spark, rows)
    marks = spark.createDataFrame([(i, int(i % 10 > 0), int(i % 5 == 0), "clashing") for i in range(600)],
                                  "doc_id long, quality int, toxic int, text string")
    categories = {"low_quality": F.col("quality") == 0, "toxic": F.col("toxic")}
    chain = toxicity_chain.fit(docs, marks, categories)
    unseen = docs.where("doc_id >= 600")
    found = unseen.select("doc_id", toxicity_chain.score(unseen, chain, list(categories)).alias("p")).select("doc_id", "p.toxic").collect()
    assert sum((r.toxic > 0.5) == (r.doc_id % 5 == 0) for r in found) >= 0.98 * len(found)


def test_characters_of_a_run():
    run = next(flat_runs(pa.array(["aé", None, "漢😀 a"])))
    chars = run.characters()
    want = [int.from_bytes(c.encode(), "little") for c in "aé漢😀 a"]
    assert chars.data.tolist() == want and chars.bounds.tolist() == [0, 2, 2, 6]
    assert run.character_starts.tolist() == [0, 1, 3, 6, 10, 11]


def _slow_measure(text):
    words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\v", " ").replace("\f", " ").split(" ") if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\v\f")]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)]


def test_quality_counts_equal_plain_python(spark, corpus):
    rnd = random.Random(2)
    texts = ODD_TEXTS + ["a b\na b\n c\n\n\n c", "a b c a b c d", "a a a a"] + [
        "".join(rnd.choice("ab é\n#") for _ in range(rnd.randrange(60))) for _ in range(200)]
    for t in texts:
        assert quality_rules.measure((t or "").encode(), {})[0] == _slow_measure(t), repr(t)[:80]


def test_quality_rules_drop_junk_and_keep_prose(spark, corpus):
    rows = {r.doc_id: r for r in quality_rules.judge(corpus).collect()}
    plain = [i for i in range(400) if i % 5]
    assert sum(rows[i].kept for i in plain) >= 0.99 * len(plain)
    assert not any(rows[i].kept for i in range(0, 400, 5))
    assert not any(rows[1000 + i].kept for i in range(len(ODD_TEXTS)))
    assert quality_rules.judge(corpus.limit(0)).count() == 0


def test_quality_rules_keep_a_small_language_beside_a_uniform_one(spark):
    # both languages are made up for the test
    rnd = random.Random(8)
    greek = ["".join(rnd.choice("αβγδεζηθικλμνξοπρστυφχψω") for _ in range(rnd.randrange(2, 9))) for _ in range(300)]
    uniform = " ".join(f"{a}{b}" for a in WORDS["en"] for b in WORDS["fr"])
    rows = [(i, uniform, "en", "s0") for i in range(300)]
    rows += [(1000 + i, " ".join(rnd.choice(greek) for _ in range(rnd.randrange(60, 400))), "el", "s1") for i in range(20)]
    rows += [(2000 + i, " ".join(rnd.choice(greek) + "%%%%" for _ in range(100)), "el", "s1") for i in range(4)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(_docs(spark, rows)).collect()}
    assert all(kept[i] == (i < 2000) for i in kept)


def _slow_print(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_plain_python(spark, corpus):
    for r in corpus.select("text", simhash.fingerprint().alias("print")).collect():
        assert r.print % 2 ** 64 == _slow_print(r.text)


def _slow_groups(prints, distance):
    groups = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if bin(a ^ b).count("1") <= distance and groups[a] != groups[b]:
                low, high = sorted((groups[a], groups[b]))
                groups = {p: low if g == high else g for p, g in groups.items()}
    return groups


@pytest.mark.parametrize("most, distance", [(50_000, 4), (3, 4), (50_000, 3), (3, 3)])
def test_fingerprint_groups_equal_brute_force(spark, most, distance):
    rnd = random.Random(9)
    seeds = [rnd.getrandbits(64) for _ in range(25)]
    prints = {0, 15, 2 ** 64 - 1}
    for s in seeds:
        for _ in range(8):
            s ^= sum(1 << rnd.randrange(64) for _ in range(rnd.randrange(5))) % 2 ** 64
            prints.add(s)
    signed = [(p - 2 ** 64 if p >> 63 else p,) for p in prints]
    found = simhash.group_prints(spark.createDataFrame(signed, "print long"), distance, most).collect()
    want = _slow_groups(sorted(prints), distance)
    pairs = {(r.print % 2 ** 64, r.root) for r in found}
    assert len(pairs) == len(prints) == len({p for p, _ in pairs})
    assert len({r for _, r in pairs}) == len(set(want.values())) == len({(want[p], r) for p, r in pairs})


def test_one_document_of_each_group_stays(spark, corpus):
    grouped = simhash.near_duplicates(corpus).collect()
    kept = simhash.drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns and len(grouped) == corpus.count()
    assert kept.count() == len({r.component_id for r in grouped})
    assert simhash.near_duplicates(corpus.limit(0)).count() == 0 == simhash.drop_near_duplicates(corpus.limit(0)).count()


def test_mix_comes_near_its_targets(spark, corpus):
    rows = mixing.mix_report(corpus, [3, 1, 2]).collect()
    sources = {}
    for r in rows:
        size, target, taken, largest = sources.get(r.source, (0, 0, 0, 0))
        sources[r.source] = (size + r.size, r.target, taken + r.size * r.copies, max(largest, r.size))
        assert 0 <= r.copies <= 2
    assert len(rows) == corpus.count() and set(sources) == {"s0", "s1", "s2", None}
    assert abs(sum(s[1] for s in sources.values()) - 1.5 * sum(s[0] for s in sources.values())) < 1e-6
    assert all(abs(taken - target) <= largest for _, target, taken, largest in sources.values())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_report(corpus, [3, 1, 2]).collect()))
    assert mixing.mix(corpus, [3, 1, 2]).count() == sum(r.copies for r in rows)
    assert mixing.mix_report(corpus.limit(0), [3, 1, 2]).count() == 0


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_round_trip(spark, corpus, model):
    encoded = corpus.select("text", pieces.encoder(spark, model)(F.col("text")).alias("ids"))
    for r in encoded.withColumn("back", pieces.decoder(spark, model)(F.col("ids"))).collect():
        assert r.back == r.text and (r.ids is None) == (r.text is None)


def test_pieces_have_the_best_score(model):
    byte_ids = set(model.byte_ids.tolist())
    known = {t: i for i, t in enumerate(model.texts) if t and i not in byte_ids}
    rnd = random.Random(3)
    units = [(" " * rnd.randrange(3) + "".join(rnd.choice("aehinrst\u00e9\u4e2d\U0001f600") for _ in range(rnd.randrange(1, 14)))) for _ in range(300)]
    for unit, packed in zip(units, model.search([u.encode() for u in units])):
        best = [0.0] + [-np.inf] * len(unit)
        for i in range(len(unit)):
            for j in range(i + 1, len(unit) + 1):
                piece = known.get(unit[i:j].encode())
                if piece is not None or j == i + 1:
                    best[j] = max(best[j], best[i] + (model.unknown if piece is None else model.scores[piece]))
        ids = np.frombuffer(packed, np.int32).tolist()
        leads = [i for i in ids if i not in byte_ids or model.texts[i][0] & 0xC0 != 0x80]
        score = sum(model.unknown if i in byte_ids else model.scores[i] for i in leads)
        assert abs(score - best[-1]) < 1e-6 and b"".join(model.texts[i] for i in ids) == unit.encode()


def test_bounded_sample_takes_the_smallest_hashes(spark):
    rows = spark.range(5000).selectExpr("id AS key", "CAST(id % 10 = 0 AS INT) AS mark")
    found = bounded_sample(rows.unionByName(rows), "key", F.col("mark"), 20)
    ranked = rows.selectExpr("key", "mark AS label", "row_number() OVER (PARTITION BY mark ORDER BY xxhash64(key), key) AS n")
    assert sorted(found.collect()) == sorted(ranked.where("n <= 20").drop("n").collect())
    assert bounded_sample(rows.limit(0), "key", F.col("mark"), 20).count() == 0
