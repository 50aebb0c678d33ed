import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from texts import documents, prose
from tokenizers import Tokenizer

from riskbook.llm import packing
from riskbook.llm.packing import RoomTree, WordEncoder, packed, plan_group

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_room_tree_takes_the_first_bin_with_room():
    rng, tree, free = random.Random(1), RoomTree(50, 100), [100] * 50
    for _ in range(50):
        size = rng.randint(1, 100)
        want = next(i for i, room in enumerate(free) if room >= size)
        free[want] -= size
        assert tree.take(size) == want


@pytest.mark.parametrize("seed", range(20))
def test_group_plan_covers_every_token_without_padding(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 2, 100, 4095, 4096, 4097, rng.randint(1, 20_000)]) for _ in range(rng.randint(0, 60))]
    spans = defaultdict(list)
    for pieces in plan_group(lengths):
        size = sum(p[2] for p in pieces)
        assert size == 4096 or (size < 4096 and size & (size - 1) == 0 and size)
        for doc, start, length in pieces:
            spans[doc].append((start, length))
    for doc, n in enumerate(lengths):
        at = 0
        for start, length in sorted(spans[doc]):
            assert start == at and length > 0
            at += length
        assert at == n


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_pieces_hold_the_ids_of_whole_texts(spark):
    rows = [(i, " ".join(prose(i, 300))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "It's É\u00a0x\x1cy\u2003ok\u0085 <|endoftext|> e\u0301 \u0301a 12's\tΣΑΣ."), (53, "b"), (53, "b"),
             (None, "no id"), (54, "long " * 30_000)]
    got = packed(documents(spark, rows), TOKENIZER).collect()
    encode = Tokenizer.from_file(TOKENIZER).encode
    ids = {d: np.array([*encode(t or "", add_special_tokens=False).ids, 2], "<u4") for d, t in rows}
    total = defaultdict(int)
    for r in got:
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(own[r["start"]:r["start"] + r["length"]].tobytes())
        total[r["doc_id"]] += r["length"]
    assert total == {d: len(x) * (2 if d == 53 else 1) for d, x in ids.items()}
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_empty_table(spark):
    assert packed(documents(spark, []), TOKENIZER).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_words_forgotten_and_learned_again_give_the_same_ids(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 50)
    texts = [" ".join(prose(i % 7, 30 + i)) + " common words stay" for i in range(400)]
    with open(TOKENIZER, encoding="utf-8") as f:
        encode = WordEncoder(f.read(), 2, True)
    whole = Tokenizer.from_file(TOKENIZER).encode
    assert list(encode(texts)) == [np.array([*whole(t, add_special_tokens=False).ids, 2], "<u4").tobytes() for t in texts]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_new_words_are_encoded_in_few_calls_with_the_ids_of_the_tokenizer():
    with open(TOKENIZER, encoding="utf-8") as f:
        encode = WordEncoder(f.read(), 2, True)
    calls, pieces = [], encode.piece_tokenizer

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return pieces.encode_batch_fast(texts, **options)

    encode.piece_tokenizer = Counted()
    texts = [" ".join(prose(i, 300)) + " \u0130x \u023a \u00c9t\u00c9 e\u0301 don't </w> a</w>b 12\u00bd <|endoftext|>" for i in range(20)]
    whole = Tokenizer.from_file(TOKENIZER).encode
    assert list(encode(texts)) == [np.array([*whole(t, add_special_tokens=False).ids, 2], "<u4").tobytes() for t in texts]
    assert calls == [1]
