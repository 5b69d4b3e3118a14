"""The ready-made jobs on a small folder, column by column, against plain versions."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash

from auditlens.llm import jobs

WORDS = "the of to and in harbour market winter letter signal garden river window copper violin".split()


def sentence(k, n=40):
    return " ".join(WORDS[(k * 7 + j * j * (k % 5 + 1)) % len(WORDS)] for j in range(n))


TEXTS = [
    None, "", " \t", "one", "One", sentence(1), sentence(1).replace(" ", "\n\t"), sentence(2) + " " + sentence(3, 60),
    "start " + sentence(3, 60) + " é end", sentence(2) + " " + sentence(3, 60), "x" * 250, sentence(4, 3000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(10 * k + 3, t, "en", [None, "web", "book"][k % 3], len(t or "")) for k, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path, {row[0]: row[1] or "" for row in rows}, {row[0]: row[3] for row in rows}


def table(df, *columns):
    return {row[0]: tuple(row[1:]) for row in df.select("doc_id", *columns).collect()}


def test_exact_duplicates(spark, folder):
    path, texts, _ = folder
    plain = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t) for k, t in texts.items()}
    groups = {k: sorted(j for j, other in plain.items() if other == t) for k, t in plain.items()}
    expected = {k: (g[0], len(g), k == g[0], hashlib.sha256(plain[k].encode()).hexdigest()) for k, g in groups.items()}
    assert table(jobs.exact_duplicates_job(spark, path), "keep_id", "group_size", "kept", "text_sha256") == expected


def test_repeated_passages(spark, folder):
    path, texts, _ = folder
    seen, expected = set(), {}
    for k in sorted(texts):
        data = texts[k].encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[k] = len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()
    assert any(n for _, n, _, _ in expected.values())
    assert table(jobs.repeated_passages_job(spark, path), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_simhash_duplicates(spark, folder):
    path, texts, _ = folder
    prints = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[k] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    root = {k: k for k in prints}
    for _ in prints:
        root = {k: min(root[j] for j in prints if (prints[k] ^ prints[j]).bit_count() <= 2) for k in prints}
    expected = {k: (f"{p:016x}", root[k]) for k, p in prints.items()}
    assert table(jobs.simhash_duplicates_job(spark, path), "fingerprint", "component_id") == expected


def test_source_mix(spark, folder):
    path, texts, sources = folder
    size = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for k, t in texts.items()}
    total = {s: sum(n for k, n in size.items() if sources[k] == s) for s in set(sources.values())}
    weight = {"book": 3, "web": 1, None: 2}
    target, left, open_sources = {}, 1.5 * sum(total.values()), set(total)
    while open_sources:
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * total[s]}
        target |= {s: 2.0 * total[s] for s in full} if full else share
        left -= sum(2 * total[s] for s in full)
        open_sources = open_sources - full if full else set()
    found = table(jobs.source_mix_job(spark, path), "size", "source_size", "target", "taken")
    for k, (n, of_source, aim, taken) in found.items():
        assert (n, of_source) == (size[k], total[sources[k]]) and aim == pytest.approx(target[sources[k]])
        assert 0 <= taken <= 2 * n
    for s in total:
        largest = max(size[k] for k in size if sources[k] == s)
        assert abs(sum(found[k][3] for k in found if sources[k] == s) - target[s]) <= largest


def test_sequence_packing(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path, texts, _ = folder
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    pieces = jobs.sequence_packing_job(spark, path).collect()
    for k, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in pieces if r["doc_id"] == k), key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own))) and sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == 1024 for r in own[1:])
        for r in own:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    for sequence in {r["sequence_id"] for r in pieces}:
        end = 0
        for r in sorted((r for r in pieces if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 1024
