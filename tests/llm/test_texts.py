"""Licenses, contamination, tokens, packing, languages, toxicity and archives on made-up rows."""

import hashlib
import os
import pickle
import random
import re
from zlib import crc32

import numpy as np
import pytest
import zstandard
from pyspark.sql import Row
from tokenizers import Tokenizer

from staysort.llm.decontamination import BenchmarkGrams, find_contamination, remove_contamination
from staysort.llm.languages import identify_languages, learn_dictionaries
from staysort.llm.licenses import WordAutomaton, scan_licenses
from staysort.llm.packing import pack_documents, plan_sequences
from staysort.llm.queries import vocabulary
from staysort.llm.texts import folded_words
from staysort.llm.token_counts import count_tokens
from staysort.llm.toxicity import score_toxicity, train_toxicity
from staysort.llm.warc import mark_revisits, read_archives, write_archives

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [
    None, "", " ", "\n\n", "ΑΣ İstanbul ﬀ é é", "a <|endoftext|>b<|startoftext|>", "  two  spaces ", "tab\t\tend\n ",
    "it's we'll DON'T 1234 !?!?  x y", "\x1c\x1d a\x85b", "日本語のテキスト 한국어", "a" * 5000, "word " * 3000, "🙂🙃" * 50,
]


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def lowered(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_folded_words():
    for text in ODD_TEXTS:
        assert [w.decode() for w in folded_words((text or "").encode())] == lowered(text)


def test_token_counts_equal_the_tokenizer(spark):
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in count_tokens(docs_of(spark, ODD_TEXTS), path).collect():
        text = row["text"] or ""
        expected = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), expected, expected > 2048)


def test_packing_is_complete_and_tight(spark):
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = ODD_TEXTS + [" ".join(rng.choice(["the", "of", "xyz", "\n"]) for _ in range(rng.randrange(2500))) for _ in range(60)]
    rows = pack_documents(docs_of(spark, texts), path).collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row["doc_id"], []).append(row)
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [p["piece"] for p in pieces] == list(range(-(-len(ids) // 2048)))
        assert sum(p["length"] for p in pieces) == len(ids) and all(p["length"] == 2048 for p in pieces[1:])
        for p in pieces:
            own = np.array(ids[p["start"] : p["start"] + p["length"]], "<u4").tobytes()
            assert (len(own), crc32(own)) == (4 * p["length"], p["ids_crc32"])
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(r["length"] for r in rows)
    assert len(by_sequence) <= 1.1 * total / 2048 + 1
    assert pack_documents(docs_of(spark, ["x"]).limit(0), path).count() == 0


def test_plan_equals_sequential_best_fit_decreasing():
    rng = random.Random(4)
    for _ in range(50):
        counts = {rng.randrange(1, 101): rng.randrange(1, 30) for _ in range(rng.randrange(1, 20))}
        gaps: list[int] = []
        for size in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
            fitting = [g for g in gaps if g >= size]
            gap = min(fitting) if fitting else 100
            if fitting:
                gaps.remove(gap)
            gaps.append(gap - size)
        plan, total = plan_sequences(counts, 100), sum(counts.values())
        ends = [*plan[1:, 0], total]
        used = {first + k // each for (rank, each, first, _), end in zip(plan, ends, strict=True) for k in range(end - rank)}
        assert used == set(range(len(gaps)))


def test_contamination_matches_brute_force(spark):
    rng = random.Random(6)
    vocabulary_ = [f"w{i}" for i in range(30)]
    items = [(i, " ".join(rng.choice(vocabulary_) for _ in range(rng.choice([3, 12, 13, 14, 40])))) for i in range(12)]
    items += [(12, None), (13, "..."), (14, items[3][1]), (14, "Ein ganz NEUER satz")]
    texts = [*ODD_TEXTS, items[0][1].upper(), "ein, ganz; neuer: Satz."]
    for _ in range(40):
        words = [rng.choice(vocabulary_) for _ in range(rng.randrange(60))]
        own = (items[rng.randrange(12)][1] or "").split()
        at = rng.randrange(len(own))
        texts.append(" ".join([*words[:20], *own[at:], *own[:at], *words[20:]]) + " filler" * rng.choice([0, 400]))
    docs, benchmark = docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for i, text in items:
        words = lowered(text)
        for s in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[s : s + 13]), set()).add(str(i))
    for options in ({}, {"broadcast_bytes": 200}):
        for row in find_contamination(docs, benchmark, **options).collect():
            words, hit, found = lowered(row["text"]), set(), set()
            for size in {len(w) for w in windows}:
                for s in range(len(words) - size + 1):
                    if owners := windows.get(tuple(words[s : s + size])):
                        hit.update(range(s, s + size))
                        found |= owners
            digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
            assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"]) == (len(words), len(hit), len(found), digest)
            assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))
    clean = find_contamination(docs, benchmark).where("not contaminated").select("doc_id", "text")
    assert sorted(remove_contamination(docs, benchmark).collect()) == sorted(clean.collect())
    cut = remove_contamination(docs, benchmark, spans=True)
    assert cut.count() == len(texts) and cut.columns == docs.columns
    assert cut.where("text like '%neuer%'").count() == 0
    assert find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_shared_benchmark_takes_little_more_than_its_text():
    rng = np.random.default_rng(3)
    texts = [" ".join(f"word{i}" for i in rng.zipf(1.2, 200) % 50_000) for _ in range(1_000)]
    grams = BenchmarkGrams([Row(item=str(i), text=text.encode()) for i, text in enumerate(texts)], 13)
    assert len(pickle.dumps(grams)) < 6 * sum(map(len, texts))
    words = f"before {texts[7]} after".encode().split()
    spans, names = grams.find(words)
    assert names == {"7"} and (min(spans)[0], max(spans)[1]) == (1, 201)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the “Software”), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_3 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
   disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
   derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_license_texts_match_as_a_whole(spark):
    """The altered licenses are made up for the test, but for the condition on good and evil."""
    third, advertising = BSD_3[BSD_3.index("3. ") : BSD_3.index("THIS SOFTWARE IS")], (
        "3. All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement: This product includes software developed by the organization.\n4."
    )
    texts = {
        MIT: "mit-text",
        MIT.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil.\n\nTHE SOFTWARE IS"): "",
        MIT.replace("OTHER DEALINGS IN", "ANY DEALINGS WITH"): "",
        MIT[: MIT.index(", including")]: "",
        BSD_3: "bsd-3-clause",
        BSD_3.replace(third, ""): "bsd-2-clause",
        BSD_3.replace("3.", advertising): "bsd-4-clause",
        BSD_3.replace(third, "3. The name of the author may not" + third[third.index(" be used") :]): "bsd-3-clause",
        BSD_3.replace(third, "3. Redistributions must not be sold.\n"): "",
        BSD_3.replace("SUCH DAMAGE", "SUCH LOSS"): "",
    }
    for row in scan_licenses(docs_of(spark, list(texts))).collect():
        assert (row["labels"], row["score"]) == (texts[row["text"]], float(texts[row["text"]] != "")), row["text"]


def test_file_notices_of_the_gpl_name_its_version(spark):
    notice = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
        "option) any later version."
    )
    texts = {notice.format(2): "gpl,gpl-2.0", notice.format(3).replace(";", ","): "gpl,gpl-3.0"}
    for row in scan_licenses(docs_of(spark, list(texts))).collect():
        assert (row["labels"], row["score"]) == (texts[row["text"]], 1.0)


def test_license_mentions_and_templates(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0.": (1, 3, "apache", "apache,apache-2.0", 1.0),
        "licensed under apache license 2.0": (1, 2, "apache", "apache", 0.5),
        "Released under the MIT License. CC BY; mit-license": (3, 3, "cc-by,mit", "cc-by,mit,mit-notice", 1.0),
        "GNU General Public Licenses": (0, None, "", "", 0.0),
        MIT.replace("this software and associated documentation files (the “Software”)", "this fine work"): (
            0, None, "", "mit-text", 1.0,
        ),
    }
    for row in scan_licenses(docs_of(spark, [*texts, *ODD_TEXTS])).collect():
        expected = texts.get(row["text"], (0, None, "", "", 0.0))
        assert (row["n_base"], row["first_word"], row["base_labels"], row["labels"], row["score"]) == expected
        assert row["n_words"] == len(lowered(row["text"]))


def test_template_regions():
    template = WordAutomaton.compile('a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> d <<var;words="1,2">> e')
    accepted = ["a d x e", "a b d x e", "a b c d x y e", "a d e e"]
    for text in [*accepted, "a c d x e", "a d e", "a d x y z e", "a b", "a x d x e"]:
        assert template.accepts(text.encode().split(), 0) == (text in accepted), text
    for wrong in ("<<endOptional>> a", "<<beginOptional>> a", "<<beginOptional>>a<<endOptional>>"):
        with pytest.raises(ValueError):
            WordAutomaton.compile(wrong)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    sounds = {"aa": ["lo", "mi", "ka", "tu"], "bb": ["sch", "ein", "ung", "ber"], "cc": ["eau", "ré", "oi", "que"]}

    def text(name):
        return " ".join("".join(rng.choice(sounds[name]) for _ in range(3)) for _ in range(40))

    learned = [(text(name), name) for name in sounds for _ in range(30)] + [(None, "aa"), ("x", None)]
    dictionaries = learn_dictionaries(spark.createDataFrame(learned, "text string, lang string"))
    assert sorted(dictionaries) == sorted(sounds)
    asked = [(text(name), name) for name in sounds for _ in range(30)] + [(None, "und"), ("", "und"), ("12 !?", "und")]
    found = identify_languages(spark.createDataFrame(asked, "text string, truth string"), dictionaries).collect()
    assert sum(r["truth"] == r["lang_pred"] for r in found) >= 92
    assert all(0 <= r["score"] <= 1 for r in found)
    assert identify_languages(spark.createDataFrame(asked, "text string, truth string"), {}).where("lang_pred != 'und'").count() == 0


def test_copies_leave_a_dictionary_its_examples(spark):
    texts = [(f"text {i} of many", "many") for i in range(300)] + [("copied", "many")] * 30_000
    texts += [(f"text {i} of few", "few") for i in range(3) for _ in range(10_000)]
    dictionaries = learn_dictionaries(spark.createDataFrame(texts, "text string, lang string"))
    many, few = (dictionaries[name].decode().split("\n") for name in ("many", "few"))
    assert len(many) == len(set(many)) == 100
    assert sorted(few) == [f"text {i} of few" for i in range(3)]


def test_dictionaries_learn_more_than_a_shared_header(spark):
    texts = [("header " * 300 + f"body{i} " * 3000, "aa") for i in range(50)] + [("short text", "bb")]
    dictionaries = learn_dictionaries(spark.createDataFrame(texts, "text string, lang string"))
    learned = dictionaries["aa"].decode().split("\n")
    assert [len(part) for part in learned] == [1500] * 50
    assert sum("body" in part for part in learned) >= 40
    assert dictionaries["bb"] == b"short text"


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)

    def row(i):
        words = [f"plain{rng.randrange(200)}" for _ in range(60)]
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(60)] = f"rude{rng.randrange(3)}"
        return " ".join(words), int(toxic)

    train = spark.createDataFrame([row(i) for i in range(600)] + [("x", None), (None, 0)], "text string, toxic int")
    places, weights = model = train_toxicity(train)
    assert 0 < len(places) < 20_000 and np.all(weights != 0)
    asked = spark.createDataFrame([row(i) for i in range(200)] + [(None, 0), ("", 0)], "text string, toxic int")
    scored = score_toxicity(asked, model).collect()
    assert len(scored) == 202 and all(0 <= r["score"] <= 1 for r in scored)
    assert sum(r["predicted"] == r["toxic"] for r in scored) >= 196
    few = train_toxicity(train, coordinates=5_000)
    assert 0 < len(few[0]) < len(places)


PAGES = [(i, f"http://host/{i} \r\n", html) for i, html in enumerate(["é" * 80, "é" * 80, "short", "short", None, "x" * 100, "x" * 100])]


def archived(spark, folder, pages=PAGES):
    records = mark_revisits(spark.createDataFrame(pages, "record_id long, target_uri string, payload string"), "record_id", "payload")
    return write_archives(records.coalesce(1), folder, "2025-01-01T00:00:00Z")


def test_archive_round_trip(spark, scratch_dir):
    many = PAGES + [(i, None, f"<p>page {i} of a site</p>" * (i % 40)) for i in range(10, 300)]
    assert archived(spark, scratch_dir, many) == len(many)
    found = {int(r["record_id"]): r for r in read_archives(spark, scratch_dir).collect()}
    first: dict[str, int] = {}
    for i, _, html in many:
        data = (html or "").encode()
        keeper = first.setdefault(html, i) if len(data) >= 100 else i
        row = found[i]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        expected = ("response", None, data) if keeper == i else ("revisit", str(keeper), None)
        assert (row["record_type"], row["refers_to"], row["payload"] and bytes(row["payload"]) or row["payload"]) == expected
        assert row["error"] is None


def test_damaged_archives_give_errors(spark, scratch_dir):
    """The damage is made on purpose."""
    archived(spark, scratch_dir)
    (name,) = [n for n in os.listdir(scratch_dir) if n.endswith(".zst")]
    with open(f"{scratch_dir}/{name}", "rb") as file:
        data = file.read()
    head = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2025\r\nContent-Length: "
    records = [head + b"2\r\n\r\nab\r\n\r\n", head + b"3\r\n\r\nab\r\n\r\n", b"nonsense", head + b"2\r\n\r\nab\r\n\r\n"]
    pack = zstandard.ZstdCompressor().compress
    with open(f"{scratch_dir}/a.warc.zst", "wb") as file:
        file.write(b"".join(map(pack, records)))
    with open(f"{scratch_dir}/b.warc.zst", "wb") as file:
        file.write(data[:-20])
    rows = read_archives(spark, scratch_dir).collect()
    errors = {n: [bool(r["error"]) for r in rows if (r["archive"] or "").endswith(n)] for n in ("a.warc.zst", "b.warc.zst", name)}
    assert errors == {"a.warc.zst": [False, True, True, False], "b.warc.zst": [False] * 6 + [True], name: [False] * 7}
