"""Toxicity, language-model scores and the secret scan: held-out accuracy and direct counts."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from auditlens.llm import class_ngrams
from auditlens.llm.class_ngrams import exchange_classes, score_texts
from auditlens.llm.secret_scan import find_candidates, fit_secret_filter, scan_secrets
from auditlens.llm.toxicity import label_model, score_toxicity

LABEL = "doc_id long, quality int, toxic int"


def test_toxic_documents_are_found_among_held_out_ones(spark, documents):
    pick = random.Random(5)
    plain = [f"{a}{b}" for a in ("bal", "tor", "min", "sel", "ku") for b in ("a", "en", "ori", "um", "est", "ix")]
    bad = [f"grub{end}" for end in ("a", "en", "ori", "um", "est", "ix")]  # an invented insult's stem
    rows, toxic = [], {}
    for k in range(600):
        words = [pick.choice(plain) for _ in range(pick.randrange(20, 60))]
        toxic[k] = int(pick.random() < 0.2)
        if toxic[k]:
            words[3:3] = pick.sample(bad, 2)
        rows.append((k, " ".join(words)))
    docs = documents(*rows, (900, None), (901, ""), (1, rows[1][1]))
    labels = spark.createDataFrame([(k, None, v) for k, v in toxic.items()] + [(None, 1, 1), (3, 1, None)], LABEL)
    scores = score_toxicity(docs, labels, learns=F.col("doc_id") % 3 != 0).collect()
    assert len(scores) == 603 and all(0 <= r["score"] <= 1 for r in scores)
    wrong = [r["doc_id"] for r in scores if r["doc_id"] < 600 and (r["score"] >= 0.5) != bool(toxic[r["doc_id"]])]
    assert len(wrong) <= 3
    assert all(r["score"] < 0.5 for r in scores if r["doc_id"] >= 900)
    assert score_toxicity(documents(), labels.limit(0)).count() == 0


def test_the_label_model_trusts_accurate_voters():
    draw = np.random.default_rng(3)
    truth = draw.random(4000) < 0.3
    votes = np.stack([np.where(draw.random(4000) < p, truth, ~truth) for p in (0.9, 0.85, 0.8, 0.55)], axis=1).astype(float)
    posterior = label_model(votes, votes[:, :3].mean(axis=1))
    assert ((posterior > 0.5) == truth).mean() > 0.92


def test_text_scores_follow_the_counts_and_gain_from_classes(documents):
    pick = random.Random(7)
    tongues = [[f"{t}{k}" for k in range(40)] for t in "pqr"]
    rows = [(k, " ".join(pick.choice(tongues[k % 3]) for _ in range(50)).upper()) for k in range(300)]
    rows += [(300, None), (301, " "), (302, "never seen words"), (5, rows[5][1])]
    scored = score_texts(documents(*rows), F.col("doc_id") % 7 != 2).collect()
    counts, ends = Counter(), 0
    for k, text in rows:
        if k % 7 != 2:
            counts.update((text or "").lower().split())
            ends += 1
    total, types = sum(counts.values()) + ends, len(counts) + 1
    texts = dict(rows)
    for r in scored:
        words = (texts[r["doc_id"]] or "").lower().split()
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words) + math.log10((ends + 1) / (total + types + 1))
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words) + 1, 1 + sum(w in counts for w in words), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
    held = [r for r in scored if r["doc_id"] % 7 == 2 and r["doc_id"] < 300]
    assert sum(r["score"] - r["base_score"] for r in held) > 0.3 * sum(r["n_tokens"] for r in held)
    assert score_texts(documents(), F.lit(True)).count() == 0


def test_text_scores_do_not_depend_on_the_size_of_blocks(documents, monkeypatch):
    pick = random.Random(11)
    tongues = [[f"{t}{k}" for k in range(500)] for t in "pqr"]
    often = [1 / (k + 5) for k in range(500)]
    docs = documents(*((k, " ".join(pick.choices(tongues[pick.randrange(3)], often, k=60))) for k in range(600)))
    scores = []
    for size in (1_000, 10_000_000):
        monkeypatch.setattr(class_ngrams, "BLOCK_BYTES", size)
        scores.append({r["doc_id"]: r["score"] for r in score_texts(docs.coalesce(1), F.lit(True)).collect()})
    assert all(math.isclose(score, scores[1][k], rel_tol=1e-9) for k, score in scores[0].items())


def test_exchange_separates_words_that_do_not_mix():
    pairs = np.zeros((9, 9))
    pairs[:4, :4] = pairs[4:8, 4:8] = 50
    pairs[8, :8] = pairs[:8, 8] = 5
    classes = exchange_classes(pairs, 2)
    assert len(set(classes[:4])) == len(set(classes[4:8])) == 1 and classes[0] != classes[4]


def test_secrets_stay_and_look_alikes_go(documents):
    # All keys and checksums here are made up for the test.
    pick = random.Random(9)
    hexed = lambda n: "".join(pick.choice("0123456789abcdef") for _ in range(n))
    texts = [(k, f'some text api_key = "{hexed(40)}" and more' if k % 2 else f"the checksum {hexed(40)} of a file") for k in range(400)]
    labelled = find_candidates(documents(*texts)).withColumn("is_secret", F.col("doc_id") % 2 == 1)
    forest = fit_secret_filter(labelled.filter("doc_id < 300"))
    docs = documents(*texts[300:], (900, None), (901, "no key here"), (902, "two " + hexed(20) + "1 keys " + hexed(30) + "2"))
    found = scan_secrets(docs, forest).collect()
    assert all(r["is_secret"] == (r["doc_id"] % 2 == 1) for r in found if r["doc_id"] < 900)
    text = dict(texts)
    assert all(text[r["doc_id"]][r["start"] :].startswith(r["shown"]) for r in found if r["doc_id"] < 900)
    assert [(r["start"], r["length"]) for r in found if r["doc_id"] == 902] == [(4, 21), (31, 31)]
    assert fit_secret_filter(labelled.filter("is_secret")) is None
    assert all(r["is_secret"] for r in scan_secrets(docs, None).collect())
    assert scan_secrets(documents(), forest).count() == 0
    clashing = ("features", "hashed", "prediction", "probability", "value", "words", "length", "skipped", "_row", "_text")
    wide = docs.withColumns({name: F.lit("clash") for name in clashing})
    assert scan_secrets(wide, forest).count() == len(found)
    assert {*clashing} - {"value"} < {*find_candidates(wide).columns}


def test_short_passwords_and_keys_in_addresses_are_candidates(documents):
    # All credentials here are made up for the test.
    texts = {
        "DB_PASSWORD=hunter2!x": ["hunter2!x"],
        'say "password": "p@ss,w0rd", then': ["p@ss,w0rd"],
        "api_token: abcdefgh.": ["abcdefgh"],
        "password=0123456789abcdefXYZ and": ["0123456789abcdefXYZ"],
        "https://hooks.example.com/services/T01/B02/a1B2c3D4e5F6g7H8i9J0k1L2": ["a1B2c3D4e5F6g7H8i9J0k1L2"],
        "sum QUJDREVGR0hJSktMTU5PUA1== of": ["QUJDREVGR0hJSktMTU5PUA1=="],
        "postgres://app:s3cr!t_x@db.example.com/main": ["s3cr!t_x"],
        "see http://example.com:8080/page@home": [],
        "the password is short: no more of it": [],
    }
    found = find_candidates(documents(*enumerate(texts))).collect()
    assert [[r["value"] for r in found if r["doc_id"] == k] for k in range(len(texts))] == list(texts.values())
    assert all(list(texts)[r["doc_id"]][r["start"] :].startswith(r["value"]) for r in found)
