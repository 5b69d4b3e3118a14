"""Packing: exact token round trip, no gaps, few sequences."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from auditlens.llm.packing import END_ID, best_fit, best_fit_plan, token_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_the_tokens_and_sequences_have_no_gaps(documents):
    pick = random.Random(1)
    texts = [" ".join(pick.choice(["token", "Über", "naïve", "x1", "\n", "日本"]) for _ in range(pick.randrange(60))) for _ in range(80)]
    texts += [None, "", "a<|endoftext|>b", "z" * 3000, "same", "same"]
    packed = best_fit(token_pieces(documents(*enumerate(texts)), FILE, 64), 64).collect()
    exact = Tokenizer.from_file(FILE)
    for doc, text in enumerate(texts):
        pieces = sorted((r for r in packed if r["doc_id"] == doc), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == exact.encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert all(r["length"] == 64 for r in pieces[1:])
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r["length"] for r in packed)
    assert len(sequences) <= -(-total // 64) + 2


def test_the_plan_is_best_fit_decreasing():
    # 6 opens a sequence each; 4s fill them; the 3s share one new sequence.
    plan = best_fit_plan({6: 2, 4: 2, 3: 3, 1: 1}, 10)
    assert plan[:, :3].tolist() == [[1, 0, 1], [3, 0, 1], [3, 1, 1], [3, 2, 1], [4, 0, 2], [6, 0, 2]]
    assert len(set(plan[plan[:, 0] == 3][:, 3])) == 1


def test_an_empty_table_gives_an_empty_result(documents):
    assert best_fit(token_pieces(documents(), FILE)).count() == 0
