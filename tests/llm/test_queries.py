"""The text queries on whole small tables, against their definitions written out plainly.

All texts are made up. The tables hold nulls, repeated texts and columns named like results.
"""

import random
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from staysort.llm import queries
from staysort.llm.exact_duplicates import _hash_table
from staysort.llm.passages import _BASE, window_checks, window_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
digest = lambda text: sha256(text.encode()).hexdigest()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts():
    rng = random.Random(9)
    words = ["the", "Of", "MIT", "License", "été", "x1", "日本", "a", "b-c", "\n", "cc", "by", "house", "Tree"]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, item = prose(70), prose(30)
    texts = [None, "", " ", "...", "Apache  License", prose(3), prose(2500)]
    texts += [prose(rng.randrange(5, 90)) for _ in range(60)]
    texts += [prose(20) + " " + passage + " " + prose(9) for _ in range(4)] + [passage.replace(" ", "\t"), passage]
    texts += [f"{prose(5)} {item} {prose(n)}" for n in (4, 300, 900)] + [texts[9]] * 3 + [prose(120) + " end"] * 2
    return texts, [("1", item), ("2", "été x1 house"), ("3", None), ("4", ""), ("5", prose(200)), (None, item)]


TEXTS, ITEMS = made_up_texts()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    langs = ["en", "fr", None]
    rows = [(i, t, langs[i % 3], "s", "mine") for i, t in enumerate(TEXTS)]
    clash = "doc_id long, text string, lang string, source string, kept string"
    documents = spark.createDataFrame(rows, clash).selectExpr("*", "'x' as n_words", "1 as score", "'y' as fingerprint")
    documents.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, i % 2, int("house" in (t or ""))) for i, t in enumerate(TEXTS) if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = spark.createDataFrame([(i, f"http://example.org/{i} x", t) for i, t in enumerate(TEXTS)], "page_id long, url string, html string")
    pages.repartition(3).write.parquet(f"{path}/pages.parquet")
    for name in ("documents", "pages", "labels", "benchmark"):
        spark.read.parquet(f"{path}/{name}.parquet").limit(0).write.parquet(f"{path}/empty/{name}.parquet")
    return path


def by_key(df, *columns, key="doc_id"):
    rows = df.collect()
    found = {r[key]: tuple(r[c] for c in columns) for r in rows}
    assert sorted(found) == sorted(r[key] for r in rows) == list(range(len(TEXTS)))
    return found


def test_archived_pages(spark, folder):
    first = {}
    for i, text in enumerate(TEXTS):
        first.setdefault(text or "", i)
    expected = {}
    for i, text in enumerate(TEXTS):
        size, again = len((text or "").encode()), first[text or ""]
        again = again if size >= 100 and again != i else None
        expected[i] = (size, digest(text or ""), "response" if again is None else "revisit", again)
    found = queries.archived_pages(spark, folder)
    assert by_key(found, "payload_bytes", "payload_digest", "record_type", "refers_to", key="page_id") == expected


def test_license_scan(spark, folder):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    expected = {}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(lowered(text))
        hits = [(at, label) for phrase, label in phrases.items() for at in range(len(words))
                if words[at : at + len(phrase.split())] == phrase.split()]
        places = [at for at, _ in hits] or [None]
        expected[i] = (len(words), len(hits), min(places), max(places), ",".join(sorted({label for _, label in hits})))
    assert any(e[1] > 1 for e in expected.values())
    assert by_key(queries.license_scan(spark, folder), "n_words", "n_base", "first_word", "last_word", "base_labels") == expected


def test_benchmark_contamination(spark, folder):
    expected = {}
    for i, text in enumerate(TEXTS):
        words, hit, items = WORD.findall(lowered(text)), set(), set()
        for name, item in ITEMS:
            own = WORD.findall(lowered(item))
            size = min(13, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    items.add(name or "")
        expected[i] = (len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words))
    assert {e[4] for e in expected.values() if e[1]} == {True, False}
    found = queries.benchmark_contamination(spark, folder)
    assert by_key(found, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_token_counts(spark, folder):
    tokenizer = Tokenizer.from_file(queries.vocabulary("word_bpe_49k.json"))
    sizes = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    expected = {i: (len((t or "").encode()), n, n > 2048) for i, (t, n) in enumerate(zip(TEXTS, sizes))}
    assert by_key(queries.token_counts(spark, folder), "n_bytes", "n_tokens", "over_limit") == expected


def test_exact_duplicate_groups(spark, folder):
    groups = defaultdict(list)
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for i, text in enumerate(plain):
        groups[text].append(i)
    expected = {i: (groups[t][0], len(groups[t]), groups[t][0] == i, digest(t)) for i, t in enumerate(plain)}
    assert by_key(queries.exact_duplicate_groups(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == expected
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("exact_duplicates")]


def test_near_duplicate_groups(spark, folder):
    prints = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = list(range(len(prints)))
    for _ in root:
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    expected = {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, root))}
    assert by_key(queries.near_duplicate_groups(spark, folder), "fingerprint", "component_id") == expected


def test_repeated_passages(spark, folder):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    seen, expected = {}, {}
    for i, words in enumerate(split):
        gone = set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(words), len(gone), digest(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sum(e[1] > 0 for e in expected.values()) > 5
    assert by_key(queries.repeated_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == expected


def test_packed_documents(spark, folder):
    tokenizer = Tokenizer.from_file(queries.vocabulary("byte_bpe_50k.json"))
    pieces, fill = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        fill[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        assert sorted(pieces[i]) == [
            (n, a, b - a, crc32(np.array(ids[a:b], "<u4").tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))
        ]
    for parts in fill.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_learned_queries_hold_a_quarter_back(spark, folder):
    held = {i: crc32(str(i).encode()) % 4 == 2 for i in range(len(TEXTS))}
    toxic = by_key(queries.toxicity_scores(spark, folder), "held_out", "score", "predicted")
    assert all(h == held[i] and 0 <= s <= 1 and p == (s >= 0.3) for i, (h, s, p) in toxic.items())
    langs = by_key(queries.document_languages(spark, folder), "held_out", "lang_pred", "score")
    assert all(h == held[i] and 0 <= s <= 1 for i, (h, _, s) in langs.items())
    for i, (_, lang, _) in langs.items():
        assert lang in ({"en", "fr"} if any(map(str.isalpha, TEXTS[i] or "")) else {"und"})


@pytest.mark.parametrize(
    "query",
    [queries.archived_pages, queries.license_scan, queries.benchmark_contamination, queries.token_counts,
     queries.exact_duplicate_groups, queries.near_duplicate_groups, queries.repeated_passages, queries.toxicity_scores,
     queries.packed_documents, queries.document_languages, queries.source_divergence, queries.encoded_documents],
)
def test_empty_tables_give_empty_results(spark, folder, query):
    assert query(spark, f"{folder}/empty").count() == 0


def test_windows_with_equal_first_hashes_differ_in_their_checks():
    words = np.random.default_rng(2).integers(0, 1 << 63, 60).astype(np.uint64)
    other = words.copy()
    # These two changes cancel out in the first hash of every window that has both words.
    other[20] += np.uint64(5 * _BASE % (1 << 64))
    other[21] -= np.uint64(5)
    other[20:22] = other[20:22]
    same = [(words, other), (words[::-1].copy(), other[::-1].copy())]
    clash = [window_hashes(a, 50)[0] == window_hashes(b, 50)[0] for a, b in same]
    assert any(clash)
    a, b = same[clash.index(True)]
    assert window_checks(a, 50)[0] != window_checks(b, 50)[0]


@pytest.mark.parametrize("size", [0, 1, 5, 100_000])
def test_suspects_are_found_in_one_short_list(size):
    values = np.random.default_rng(size).integers(0, 1 << 44, size)
    table = _hash_table(values)
    assert len(table).bit_count() == 1 and max(map(len, table)) < 30
    assert all(v in table[v & (len(table) - 1)] for v in values[:1000]) and sum(map(len, table)) == size
