"""Repeated strings, near-duplicates and components against brute force on small rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from gridspark.llm import near_duplicates, repeats
from gridspark.llm.components import connected_components
from gridspark.llm.shingles import shingle_hashes, simhash

SCHEMA = "doc_id long, text string, fp string, size string, digest string"   # extra columns clash on purpose


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


def made_up_texts(seed=3):
    """Invented texts: copies, shared passages at odd offsets, periodic and non-ASCII text."""
    rng = random.Random(seed)
    words = [bytes(rng.choices(b"aeioustrnl", k=rng.randint(2, 8))).decode() for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(60)
    texts = [prose(rng.randint(5, 120)) for _ in range(20)]
    texts += [prose(9) + passage + prose(k) for k in (3, 30, 31)] + [passage[40:330], passage[:199], passage[:200]]
    texts += [texts[0], texts[1], texts[1] + "x", "ab " * 150, "ab " * 90, "é" * 230, None, "", "", "one", "One"]
    return texts


def removed_by_definition(texts):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for p in range(len(d) - 199):
            seen[d[p:p + 200]] = seen.get(d[p:p + 200], 0) + 1
    for d in data:
        gone = np.zeros(len(d), bool)
        for p in range(len(d) - 199):
            if seen[d[p:p + 200]] > 1:
                gone[p:p + 200] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        yield len(d), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("piece", [1 << 16, 250])
def test_repeats_match_their_definition(spark, monkeypatch, piece):
    monkeypatch.setattr(repeats, "PIECE", piece)
    texts = made_up_texts()
    got = repeats.remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in got] == list(removed_by_definition(texts))


def test_long_texts_are_cut_into_pieces_without_losing_windows():
    data = bytes(random.Random(1).choices(b"abcdef ", k=3 * repeats.PIECE + 77))
    starts = [start + p for start, piece in repeats.pieces(data) for p in range(len(piece) - 199)]
    assert starts == list(range(len(data) - 199))


def test_no_documents(spark):
    none = documents(spark, []).limit(0)
    assert repeats.remove_repeats(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0


def test_simhash_by_definition():
    text = "The cat\tsat on\n the CAT sat on it É"
    words = [w for w in text.encode().lower().split()]
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    assert shingle_hashes(text, 3).tolist() == hashes
    bits = [sum(h >> b & 1 for h in hashes) * 2 > len(hashes) for b in range(64)]
    assert simhash(shingle_hashes(text, 3)) == sum(1 << b for b, on in enumerate(bits) if on)
    assert simhash(shingle_hashes("", 3)) == 0 and len(shingle_hashes("two words", 3)) == 1


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 5])
def test_links_find_every_component(spark, monkeypatch, block):
    """Chains, dense groups and strangers; small blocks force large cells to be split."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, 1, (1 << 64) - 1}
    for centre in list(prints)[:6]:
        at = centre
        for _ in range(25):
            at ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
            prints |= {at, centre ^ 1 << rng.randrange(64)}
    prints = sorted(prints)
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)],
                                  "fp long, node long")
    found = {r.node: r.component for r in connected_components(near_duplicates.links(frame, 3)).collect()}
    want = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and want[i] != want[j]:
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    assert [found.get(i, i) for i in range(len(prints))] == want


def test_near_duplicates_link_copies_and_empty_texts(spark):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates.near_duplicates(
        documents(spark, ["a b c d", "something else entirely here", "A  b c\nd", None, ""])).collect()}
    assert got[0] == got[2] and got[0][1] == 0 and got[1][1] == 1
    assert got[3] == got[4] == ("0" * 16, 3)


def test_rows_without_or_with_repeated_ids(spark):
    """Equal rows, several texts under one id, and rows without an id."""
    long = made_up_texts()[20] * 3
    rows = [(1, long), (1, long), (1, "some short text"), (None, long), (None, None), (None, "only here"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeats.remove_repeats(docs).collect()
    assert (sorted((r.n_bytes, r.n_removed) for r in got)
            == sorted((len(t or ""), len(t) if t == long else 0) for _, t in rows))
    kept = {(r.doc_id, r.text) for r in near_duplicates.one_of_each_group(docs).collect()}
    assert kept == {(1, long), (1, "some short text"), (None, "only here"), (4, None)}
    named = near_duplicates.near_duplicates(docs).where("doc_id is null").collect()
    assert {r.component_id for r in named} >= {1, 4} and all(r.component_id is not None for r in named)
