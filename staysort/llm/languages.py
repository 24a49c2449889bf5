"""Language identification by compression against per-language dictionaries."""

from __future__ import annotations

import re

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysort.llm.texts import per_text, utf8, with_fields

UNDETERMINED = "und"
_ASCII_LETTER = re.compile(rb"[A-Za-z]")
_LEVEL = 1


def learn_dictionaries(
    labelled: DataFrame, text: str = "text", lang: str = "lang", examples: int = 100, excerpt: int = 1500
) -> dict[str, bytes]:
    """Raw dictionary content for each language in `labelled`.

    A dictionary holds one stretch of `excerpt` characters of each of at most `examples`
    different texts. Texts and stretches are chosen by hash, so a header that many texts share
    does not fill the dictionary; nothing else is learned, so the result is bounded by the
    number of languages. Copies of a text count once. Rows without a text or a language teach
    nothing.
    """
    known = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text != ''")
    different = known.select("lang", F.xxhash64("text").alias("place")).distinct()
    sizes = {row["lang"]: row["count"] for row in different.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    # A hash threshold leaves a few times `examples` texts a language for the exact choice.
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 4 * examples / n))])
    ticket = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    start = F.pmod(F.xxhash64("text", F.lit("start")), F.greatest(F.length("text") - excerpt, F.lit(0)) + 1) + 1
    few = known.where(ticket < shares[F.col("lang")] * 1_000_000).select(
        "lang", F.xxhash64("text").alias("place"), F.substring("text", start.cast("int"), F.lit(excerpt)).alias("text")
    )
    once = few.groupBy("lang", "place").agg(F.min("text").alias("text"))
    chosen = once.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
    found: dict[str, list[str]] = {}
    for row in chosen.where(F.col("n") <= examples).orderBy("lang", "n").collect():
        found.setdefault(row["lang"], []).append(row["text"])
    return {name: "\n".join(texts).encode() for name, texts in sorted(found.items())}


def has_letter(data: bytes) -> bool:
    return bool(_ASCII_LETTER.search(data)) or any(map(str.isalpha, data.decode("utf-8", "replace")))


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", least_margin: float = 0.01
) -> DataFrame:
    """Add the language under whose dictionary each whole text compresses best.

    Adds lang_pred, score (the chosen language's share of likelihood if every byte saved
    counts as eight bits of evidence) and uncertain: true where the runner-up is within
    `least_margin` of the smallest size, so that a caller can reject the choice. A null text
    or one without a letter is `und` with score 0. Equal sizes go to the first name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)
    compressors: dict[str, zstandard.ZstdCompressor] = {}

    def classify(data: bytes) -> tuple[str, float, bool]:
        if not shared.value or not has_letter(data):
            return UNDETERMINED, 0.0, True
        if not compressors:
            for name, content in shared.value.items():
                words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(level=_LEVEL)
                compressors[name] = zstandard.ZstdCompressor(level=_LEVEL, dict_data=words)
        sizes = sorted((len(c.compress(data)), name) for name, c in compressors.items())
        best, name = sizes[0]
        likelihood = sum(2.0 ** (8 * max(best - size, -100)) for size, _ in sizes)
        return name, 1 / likelihood, len(sizes) > 1 and sizes[1][0] - best < least_margin * best

    return with_fields(docs, per_text(classify, "lang_pred string, score double, uncertain boolean")(utf8(F.col(text))))
