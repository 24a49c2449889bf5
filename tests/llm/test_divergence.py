"""Source divergence against a direct sum over all terms, on made-up rows and on given tables."""

import random
import re
from collections import Counter, defaultdict

import pytest
from support import duck

from staysort.llm import divergence
from staysort.llm.queries import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string"


def expected(rows, least, top):
    """The definition, term by term and pair by pair."""
    texts = defaultdict(list)
    for _, text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        texts[lang or "", source or ""].append(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered))
    out = []
    for lang in {lang for lang, _ in texts}:
        own = {source: docs for (l, source), docs in texts.items() if l == lang}
        spread = Counter(t for docs in own.values() for words in docs for t in set(words))
        kept = [t for t, n in spread.items() if n >= least]

        def shares(docs):
            uses = Counter(t for words in docs for t in words)
            total = sum(uses[t] for t in kept)
            return uses, {t: 1 + 10**9 * (uses[t] + 5) // (total + 5 * len(kept)) for t in kept}

        found = {source: shares(docs) for source, docs in own.items()}
        _, whole = shares([words for docs in own.values() for words in docs])
        for source, (uses, p) in found.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), o) for o, (_, q) in found.items() if o != source]
            terms = [(p[t] - whole[t], t) for t in kept if uses[t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items = sorted(items, key=lambda x: (-x[0], x[1].encode()))[: top if part == "term" else None]
                out += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(4)
    words = ["the", "The", "été", "x1y", "日本", "🙂", "_a_", "of", "THE", *(f"w{chr(97 + i)}" for i in range(20))]
    sources = ["s0"] * 5 + ["s1", "s2", None, ""]
    rows = [
        (i, rng.choice([None, ""]) if i % 17 == 0 else " ".join(rng.choices(words, k=rng.randrange(1, 40))),
         rng.choice(["en", "en", "fr", None]), rng.choice(sources))
        for i in range(300)
    ]
    return rows + [(900, "lonely", "xx", "a"), (901, None, "xx", "b"), (902, "the " * 20000, "en", "long")] + rows[:5]


@pytest.mark.parametrize("postings", [40, 100_000])
def test_divergence_equals_the_sum_over_all_terms(spark, monkeypatch, postings):
    monkeypatch.setattr(divergence, "POSTINGS_PER_BLOCK", postings)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    # Columns named like the result's are the input's own and don't get in the way.
    clashing = docs.selectExpr("*", "'x' as term", "1 as value", "'y' as part")
    found = divergence.source_divergence(clashing, least_documents=5, top_terms=7)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 7)


def test_divergence_without_terms_or_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", "p"), (2, None, "en", "q")], SCHEMA)
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == [
        ("en", "p", "pair", "q", 0, 1), ("en", "q", "pair", "p", 0, 1),
    ]
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_registered_query_equals_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    con = duck(folder)
    con.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    expected_rows = sorted(con.sql(divergence.SOURCE_DIVERGENCE_SQL).fetchall())
    assert expected_rows and sorted(map(tuple, source_divergence(spark, folder).collect())) == expected_rows
