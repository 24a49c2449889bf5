"""How far the sources of a language differ in wording: a divergence for each pair of sources.

Each source (within a language) is a sparse row of term counts. Comparing two rows takes a sum
over all terms, also over those that a source lacks. Row by row, Gustavson's method needs no pair
of postings outside a task: a source looks up each of its terms in a term-major index and adds
what it finds there to one dense array with a place for every other source. Terms that one or
both sources lack have the same share throughout, so they are added as a product.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysort.llm.texts import utf8
from staysort.session import stored

#: A share of 1 as an integer, so that all sums are exact.
WHOLE = 1_000_000_000
#: Added to each count, so that no term has a share of 0.
SMOOTHING = 5
#: About as many term counts go into one task's index, some 20 MB at work.
POSTINGS_PER_BLOCK = 100_000
#: The most distinct terms that a task counts before it hands them on.
_COUNTED_TERMS = 400_000
_LETTERS = {*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
_FOLD = bytes((b + 32 if b <= 0x5A else b) if b in _LETTERS else 0x20 for b in range(256))

#: The same comparison of the table `documents` in plain SQL, for small tables.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS uses FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30
), vocabularies AS (
    SELECT lang, count(*) AS terms, sum(uses) AS total FROM kept GROUP BY lang
), uses AS (
    SELECT lang, source, term, count(*) AS uses FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), sources AS (
    SELECT lang, source, coalesce(sum(uses), 0) AS total
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN uses USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT s.lang, s.source, k.term, coalesce(u.uses, 0) AS uses,
        1 + (1000000000::HUGEINT * (coalesce(u.uses, 0) + 5)) // (s.total + 5 * v.terms)::HUGEINT AS share,
        1 + (1000000000::HUGEINT * (k.uses + 5)) // (v.total + 5 * v.terms)::HUGEINT AS lang_share
    FROM sources s JOIN vocabularies v USING (lang) JOIN kept k USING (lang) LEFT JOIN uses u USING (lang, source, term)
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN (
        SELECT x.lang, x.source, y.source AS other, sum(abs(x.share - y.share)) AS value
        FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL
    ) d ON d.lang = a.lang AND d.source = a.source AND d.other = b.source
    UNION ALL
    SELECT lang, source, 'term', term, share - lang_share FROM shares WHERE uses > 0 AND share > lang_share
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_FOLD).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, combined within a task.

    Each source also gets a row for the empty term, which stands for the source itself.
    """
    uses: dict[tuple[str, str], Counter] = {}
    documents: dict[tuple[str, str], Counter] = {}

    def rows() -> pa.RecordBatch:
        found = [
            (lang, source, term.decode("utf-8", "replace"), count, documents[lang, source][term])
            for (lang, source), counts in uses.items()
            for term, count in counts.items()
        ]
        uses.clear()
        documents.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(column) for column in zip(*found, strict=True)], ["lang", "source", "term", "uses", "documents"]
        )

    waiting = 0
    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            words, own = terms(text.as_py()), (lang.as_py(), source.as_py())
            counts = uses.setdefault(own, Counter({b"": 0}))
            waiting -= len(counts)
            counts.update(words)
            waiting += len(counts)
            documents.setdefault(own, Counter()).update(set(words))
            if waiting > _COUNTED_TERMS:
                yield rows()
                waiting = 0
    if uses:
        yield rows()


def pair_sums(term: np.ndarray, group: np.ndarray, share: np.ndarray, base: np.ndarray) -> Iterator[np.ndarray]:
    """For each group g in turn, an array with a number for every group h.

    The numbers of (g, h) and (h, g) together are the sum of |share of g - share of h| over the
    terms that either has, less |base of g - base of h| for each of them; `base` is a group's
    share of a term that it lacks. `term`, `group` and `share` are the postings, one for each
    term that a group has.
    """
    order = np.lexsort((group, term))
    term, group, share = term[order], group[order], share[order]
    stop = np.searchsorted(term, term, "right")
    by_group = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[by_group], np.arange(len(base) + 1))
    for g in range(len(base)):
        own = by_group[bounds[g] : bounds[g + 1]]
        # Against each h as if it had none of the terms of g: shares below and above h's base.
        rising = np.sort(share[own])
        up_to = np.concatenate([[0], np.cumsum(rising)])
        below = np.searchsorted(rising, base)
        sums = below * base - up_to[below] + (up_to[-1] - up_to[below]) - (len(own) - below) * base
        sums -= len(own) * np.abs(base[g] - base)
        # The index lists the later groups that do have the term: their true difference instead.
        sizes = stop[own] - own - 1
        at = np.repeat(own + 1 - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        mine, peer, theirs = np.repeat(share[own], sizes), group[at], share[at]
        true = np.abs(mine - theirs) - np.abs(mine - base[peer]) - np.abs(theirs - base[g]) + np.abs(base[g] - base[peer])
        np.add.at(sums, peer, true)
        yield sums


def _compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part of all pairwise sums that one block of a language's terms brings.

    Rows without a term list the sources of the language with their base; `extra` is the size of
    the vocabulary in one block of the language and 0 in the others.
    """
    rows = pa.Table.from_batches(batches)
    is_source = np.array(rows["term"].is_null())
    place, share = rows["place"].to_numpy(), rows["share"].to_numpy()
    base = np.zeros(int(is_source.sum()), np.int64)
    base[place[is_source]] = share[is_source]
    lang = rows["lang"][0].as_py()
    extra = rows["extra"].to_numpy()[is_source][0]
    codes = rows["term"].combine_chunks().dictionary_encode().indices.drop_null().to_numpy()
    others = np.arange(len(base))
    for g, sums in enumerate(pair_sums(codes, place[~is_source], share[~is_source], base)):
        # All terms of the language at their base: counted once for a pair, from its first source.
        sums[g + 1 :] += extra * np.abs(base[g] - base[g + 1 :])
        peers = others != g
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * int(peers.sum()), pa.string()), pa.array(np.full(peers.sum(), g)),
             pa.array(others[peers]), pa.array(sums[peers])],
            ["lang", "a", "b", "value"],
        )


def _share(count: str, total: str) -> F.Column:
    """1 + floor(WHOLE * (count + SMOOTHING) / (total + SMOOTHING * vocabulary)), exactly."""
    exact = f"(cast({count} as decimal(20,0)) + {SMOOTHING}) * {WHOLE}"
    return F.expr(f"1 + ({exact}) div (cast({total} as decimal(20,0)) + {SMOOTHING} * vocabulary)")


def source_divergence(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    least_documents: int = 30,
    top_terms: int = 50,
) -> DataFrame:
    """Compare the wording of every source with each other source of its language.

    A language's vocabulary are the terms in at least `least_documents` of its documents. A term's
    share in a source is 1 + floor(10^9 * (uses + 5) / (all uses + 5 * vocabulary)).

    Returns lang, source, part, item, value and rank. In the part `pair`, item is another source
    and value the sum of the differences of all shares: 2 * 10^9 for sources with nothing in
    common, 0 for equal ones. In the part `term`, item is one of the `top_terms` terms that stand
    out most against the whole language, and value by how much. Ranks run from 1 by falling value,
    then by item.

    Null texts, languages and sources count as empty strings. A source without any term of the
    vocabulary still has its pairs; a table without rows gives none. Other columns are ignored.
    A language's sources have to fit into a task as one number each; the result has a row for
    each pair of them.
    """
    spark = docs.sparkSession
    name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    read = docs.select(name(lang).alias("lang"), name(source).alias("source"), utf8(text).alias("text"))
    counted = read.mapInArrow(_count_terms, "lang string, source string, term string, uses long, documents long")
    by_term = Window.partitionBy("lang", "term")
    counts = (
        counted.repartition("lang", "term")
        .groupBy("lang", "source", "term")
        .agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
        .select(
            "lang", "source", "term", "uses",
            F.sum("documents").over(by_term).alias("documents"),
            F.sum("uses").over(by_term).alias("lang_uses"),
            (F.row_number().over(by_term.orderBy("source")) == 1).cast("long").alias("first"),
        )
        .where((F.col("documents") >= least_documents) | (F.col("term") == ""))
    )
    counts = stored(counts.drop("documents"), "source_terms")
    is_term = F.col("term") != ""
    languages = counts.groupBy("lang").agg(
        F.coalesce(F.sum(F.when(is_term, F.col("first"))), F.lit(0)).alias("vocabulary"), F.sum("uses").alias("lang_total")
    )
    sources = (
        counts.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1)
        .join(languages, "lang")
    )
    sources = stored(sources, "sources")
    shares = counts.where(is_term).join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "place", _share("uses", "total").alias("share"),
        _share("lang_uses", "lang_total").alias("lang_share"),
    )
    shares = stored(shares, "source_shares")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    standing_out = (
        shares.where("share > lang_share")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("share - lang_share").alias("value"))
        .withColumn("rank", F.row_number().over(by_value))
        .where(F.col("rank") <= top_terms)
    )

    blocks = 1 + shares.count() // POSTINGS_PER_BLOCK
    base = F.when(F.col("vocabulary") > 0, _share("0", "total")).otherwise(0)
    listed = sources.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")).select(
        "lang", F.col("block").cast("long"), F.lit(None).cast("string").alias("term"),
        "place", base.alias("share"), F.when(F.col("block") == 0, F.col("vocabulary")).otherwise(0).alias("extra"),
    )
    postings = shares.select(
        "lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "term", "place", "share", F.lit(0).cast("long").alias("extra")
    )
    compared = listed.union(postings).groupBy("lang", "block").applyInArrow(
        _compare_sources, "lang string, a long, b long, value long"
    )
    directions = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = compared.select("lang", "value", F.explode(directions).alias("pair")).select("lang", "pair.*", "value")
    sums = both.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    own = sources.select("lang", F.col("place").alias("a"), "source")
    other = sources.select("lang", F.col("place").alias("b"), F.col("source").alias("item"))
    pairs = (
        sums.join(own, ["lang", "a"]).join(other, ["lang", "b"])
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
        .withColumn("rank", F.row_number().over(by_value))
    )
    return pairs.union(standing_out)
