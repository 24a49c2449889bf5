"""Exact, near and passage deduplication against brute force. All texts are made up."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from staysort.llm.components import connected_components
from staysort.llm.exact_duplicates import golomb_decode, golomb_encode, mark_exact_duplicates
from staysort.llm.near_duplicates import add_fingerprints, covering_masks, group_near_duplicates
from staysort.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, kept string, part int"


def made_up_docs() -> list[tuple]:
    """Copies, near copies, shared passages, odd white space, nulls, empty and long texts."""
    rng = random.Random(3)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    passage = [rng.choice(words) for _ in range(70)]
    texts: list[str | None] = [None, "", " ", "a  b\tc", "a b c", " a b c", "one", "one", None, "x " * 120, "x " * 119]
    for i in range(60):
        own = [rng.choice(words) for _ in range(rng.choice([5, 49, 50, 51, 120, 300]))]
        if i % 4 == 0:
            at = rng.randrange(len(own))
            own[at:at] = passage[rng.randrange(15) : 70 - rng.randrange(15)]
        texts.append(" ".join(own))
        if i % 5 == 0:
            texts.append("\n".join(own))
        if i % 6 == 0:
            own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
    texts.append(" ".join(rng.choice(words) for _ in range(70_000)))
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, "clash", 1) for i, t in zip(ids, texts, strict=True)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA).repartition(5)


def test_exact_groups_match_brute_force(docs):
    found = {r["doc_id"]: r for r in mark_exact_duplicates(docs).collect()}
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in made_up_docs()}
    sizes, firsts = Counter(plain.values()), {}
    for i in sorted(plain, reverse=True):
        firsts[plain[i]] = i
    assert len(found) == len(plain)
    for i, text in plain.items():
        row = found[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (firsts[text], sizes[text], firsts[text] == i)
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert row["part"] == 1


def test_exact_keeps_one_row_of_repeated_and_missing_keys(spark):
    rows = [(None, "a"), (None, "a"), (5, "a"), (5, "a"), (None, "b"), (None, "b")]
    found = mark_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"], r["keep_id"] or 0) for r in found if r["kept"]) == [("a", 5), ("b", 0)]
    assert mark_exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 7, 1000])
def test_golomb_round_trip(size):
    values = np.sort(np.random.default_rng(size).choice(1 << 40, size, replace=False))
    code = golomb_encode(values)
    assert golomb_decode(code).tolist() == values.tolist()
    assert size < 1000 or len(code) < 5 * size


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(nodes: list[int], linked) -> dict[int, int]:
    root = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and root[a] != root[b] and linked(a, b):
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_near_duplicate_groups_match_brute_force(docs):
    found = {r["doc_id"]: r for r in group_near_duplicates(add_fingerprints(docs)).collect()}
    prints = {i: brute_fingerprint(t) for i, t, *_ in made_up_docs()}
    roots = brute_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r["fingerprint"] % (1 << 64) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == roots
    assert {i for i, r in found.items() if r["kept"]} == set(roots.values())


def test_large_buckets_lose_no_link(spark):
    """Chains and clusters of fingerprints that share most bits, in buckets of several chunks."""
    rng = random.Random(5)
    base = rng.getrandbits(62)
    prints = {base ^ sum(1 << b for b in rng.sample(range(20), 9)) for _ in range(700)}
    rows = list(enumerate(sorted(prints)))
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, fingerprint long"), radius=2).collect()
    value = dict(rows)
    roots = brute_components([i for i, _ in rows], lambda a, b: (value[a] ^ value[b]).bit_count() <= 2)
    assert {r["doc_id"]: r["component_id"] for r in found} == roots


def test_masks_cover_every_difference():
    rng = random.Random(1)
    for radius in (1, 4):
        masks = covering_masks(radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        for _ in range(2000):
            difference = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(difference & mask == 0 for mask in masks)


def test_components_of_chain_star_and_loop(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (8, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    roots = {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 40)}
    assert {r["node"]: r["root"] for r in found.collect()} == roots


def brute_passages(rows: list[tuple], width: int) -> dict[int, list[str]]:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for s in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][s : s + width]), i)
    kept = {}
    for i, own in words.items():
        gone = set()
        for s in range(len(own) - width + 1):
            if first[tuple(own[s : s + width])] < i:
                gone.update(range(s, s + width))
        kept[i] = [w for k, w in enumerate(own) if k not in gone]
    return kept


@pytest.mark.parametrize("width", [50, 4])
def test_passages_match_brute_force(docs, width):
    found = {r["doc_id"]: r for r in remove_repeated_passages(docs, width=width).collect()}
    kept = brute_passages(made_up_docs(), width)
    assert {i: r["kept_text"] for i, r in found.items()} == {i: " ".join(w) for i, w in kept.items()}
    assert all(r["n_removed"] == r["n_words"] - len(kept[i]) for i, r in found.items())
    assert sum(r["n_removed"] for r in found.values()) > 500
