import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from auditlens.llm.byte_pairs import SPLIT_PATTERN, PrefixEncoding, Vocabulary, decode_ids, encode_texts
from auditlens.llm.jobs import RANKS_FILE, token_round_trip_job


@pytest.fixture(scope="module")
def ranks_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="module")
def vocabulary(ranks_path):
    return Vocabulary.read(ranks_path)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


TEXTS = [
    None, "", " ", "a", "The cat's tail, isn't it?  \n\n", "naïve café 数据 😀😀  x", "<|endoftext|> is plain text here",
    "x" * 5000, "ab" * 3000 + " end", " \t\n" * 50, "https://example.org/a?b=1&c=2 1234567 ٣٤", "word " * 2000,
]


def test_same_ids_as_the_library_and_back_to_the_same_bytes(spark, documents, ranks_path, library):
    docs = documents(*enumerate(TEXTS), *((100 + i, t) for i, t in enumerate(TEXTS))).withColumnRenamed("source", "decoded")
    rows = decode_ids(encode_texts(docs, ranks_path), ranks_path).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_empty_table(spark, documents, ranks_path):
    assert decode_ids(encode_texts(documents((1, "a")).filter("false"), ranks_path), ranks_path).count() == 0


@given(st.binary(max_size=60), st.binary(max_size=20), st.data())
@settings(max_examples=150, deadline=None)
def test_appends_and_edits_equal_encoding_anew(vocabulary, data, more, draw):
    kept = PrefixEncoding(vocabulary, data)
    kept.append(more)
    whole = data + more
    assert kept.ids() == vocabulary.merged(whole)
    start = draw.draw(st.integers(0, len(whole)))
    stop = draw.draw(st.integers(start, len(whole)))
    kept.replace(start, stop, more)
    changed = whole[:start] + more + whole[stop:]
    assert kept.data == changed and kept.ids() == vocabulary.merged(changed)
    assert kept.ids(len(changed) // 2) == vocabulary.merged(changed[: len(changed) // 2])


def test_an_edit_in_a_long_text_is_local(vocabulary):
    text = b" ".join(hashlib.sha256(bytes([i % 251, i // 251])).hexdigest()[:7].encode() for i in range(2000))
    kept = PrefixEncoding(vocabulary, text)
    assert kept.replace(5000, 5003, b"changed") < 600
    assert kept.last == PrefixEncoding(vocabulary, kept.data).last


def test_round_trip_of_a_table(spark, documents, ranks_path, library, work_dir):
    documents(*enumerate(TEXTS)).write.parquet(f"{work_dir}/documents.parquet")
    rows = {r["doc_id"]: r for r in token_round_trip_job(spark, work_dir).collect()}
    for doc_id, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        assert rows[doc_id]["n_tokens"] == len(ids)
        assert rows[doc_id]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert rows[doc_id]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
