import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from texts import documents, prose

from riskbook.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
needs_files = pytest.mark.skipif(not os.path.exists(A), reason="TOKENIZER_DIR names no tokenizer files")


def test_runs_add_up_in_order(monkeypatch):
    monkeypatch.setattr(alignment, "MERGE_ROWS", 7)
    rng, want, runs = np.random.default_rng(1), Counter(), []
    for n in (0, 1, 5, 40, 200, 200):
        keys = np.unique(rng.integers(0, 300, n))
        counts = rng.integers(1, 9, len(keys))
        runs.append((keys, counts))
        want.update(dict(zip(keys.tolist(), counts.tolist())))
    parts = list(alignment.merged_runs(runs))
    keys, counts = (np.concatenate(x).tolist() for x in zip(*parts))
    assert keys == sorted(want) and dict(zip(keys, counts)) == want


def brute(rows):
    """Groups, links and counts, from whole texts encoded at once."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    spell_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    values = alignment._byte_values()
    assert ByteLevel().decode(["".join(c for c, v in values.items() if v == x)[:1] for x in b"a b"]) == "a b"
    found, pairs = [], Counter()
    for doc_id, text in rows:
        whole, groups = (" " + (text or "")).encode(), []
        ids_a = a.encode(whole.decode(), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(values[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [spell_b(i) for i in ids_b]
        if text and b"".join(bytes_a) == whole == b"".join(bytes_b):
            ends = [dict(zip(np.cumsum([len(x) for x in side]).tolist(), range(1, len(side) + 1))) for side in (bytes_a, bytes_b)]
            at = (0, 0)
            for end in sorted(ends[0].keys() & ends[1].keys()):
                to = (ends[0][end], ends[1][end])
                groups.append((ids_a[at[0]:to[0]], ids_b[at[1]:to[1]]))
                at = to
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        pairs.update(set(links))
        found.append((doc_id, groups, links))
    best = defaultdict(int)
    for (x, _), n in pairs.items():
        best[x] = max(best[x], n)
    shown = lambda ids: ",".join(map(str, ids))
    return [(d, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
             sum(pairs[x] == best[x[0]] for x in links), sum(pairs[x] for x in links),
             sha256(";".join(f"{shown(x)}|{shown(y)}" for x, y in groups).encode()).hexdigest() if groups else "")
            for d, groups, links in found], pairs, best


ROWS = [(i, " ".join(prose(i, 50, 300)) + f".\n\nIt's {i}  done, \tsee\r\n x") for i in range(60)] + [
    (100, None), (101, ""), (102, " "), (103, "\n"), (104, "a▁b"), (105, "<|endoftext|> <s> </s> <0x41>"),
    (106, "Übergrößenträger über alle\x1c x 　 y\u0085z q"), (107, "汉字和假名ひらがな 한국어 🙂👍🏽 é"), (108, "  lead and trail  "),
    (109, "x" * 5000), (110, "the same"), (110, "the same"), (None, "no id"), (111, "word " * 20_000), (112, "tab\tend\n "), (113, "\x00 nul ﻿")]


@needs_files
def test_report_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "RUN_LINKS", 2000)
    docs = documents(spark, ROWS).selectExpr("*", "1 AS run", "2 AS radix", "3 AS pairs").repartition(3)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = [tuple(r) for r in alignment.alignment_report(docs, A, B).select(*columns).collect()]
    assert sorted(got, key=repr) == sorted(brute(ROWS)[0], key=repr)


@needs_files
def test_every_pair_of_ids_is_counted_once(spark):
    got = {(r["a_id"], r["b_id"]): (r["documents"], r["is_best"]) for r in alignment.aligned_ids(documents(spark, ROWS), A, B).collect()}
    _, pairs, best = brute(ROWS)
    assert got == {p: (n, n == best[p[0]]) for p, n in pairs.items()}


@needs_files
def test_empty_table(spark):
    assert alignment.alignment_report(documents(spark, []), A, B).count() == 0
    assert alignment.aligned_ids(documents(spark, []), A, B).count() == 0
