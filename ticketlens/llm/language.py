"""Language identification by compression with per-language dictionaries."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.hashing import uniform_hash
from ticketlens.llm.labelled import held_out
from ticketlens.llm.tables import table

#: Texts sampled for each language (about), and characters taken from each.  Half
#: of them make the first dictionary, about 30 KB; each of the four has a quarter.
SAMPLE_TEXTS, EXCERPT_CHARS = 128, 500
#: The first dictionary is used at this level on every text; all four at the
#: finer level where the first two languages are within NARROW of each other.
FAST_LEVEL, FINE_LEVEL, DICTIONARIES, NARROW = 6, 19, 4, 0.03
#: Smallest lead over the second language for an accepted answer.
MIN_MARGIN = 0.01

#: Anything between letters but a single space, which may stay as it is.
_NOT_LETTERS = re.compile(r"(?! [^\W\d_])[\W\d_]+")


def _letters(text: str | None) -> str:
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    # Signs like "½" count as word characters, but are no letters.
    return words if any(map(str.isalpha, words)) else ""


def fit_dictionaries(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[bytes]]:
    """Raw-content dictionaries from a bounded sample of each language's texts,
    languages with most texts first.  Rows without a language are passed over.

    A text that repeats is one text of the sample.  Its excerpt starts where a
    hash of the text says, so that openings weigh no more than the rest.
    """
    docs = docs.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = docs.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("text").alias("texts")).collect()
    if not sizes:
        return {}
    counts = {r["lang"]: r["n"] for r in sizes}
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], SAMPLE_TEXTS / max(1, r["texts"]))])
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))) + 1
    picked = (docs.where(uniform_hash(3, "text") < share[F.col("lang")])
              .groupBy("lang", F.xxhash64("text").alias("h"))
              .agg(F.min(F.substr("text", start.cast("int"), F.lit(EXCERPT_CHARS))).alias("text")).orderBy("lang", "h").collect())
    found: dict[str, list[bytes]] = {k: [] for k in sorted(counts, key=lambda k: (-counts[k], k))}
    for k, made in found.items():
        own = [f" {_letters(r['text'])} ".encode() for r in picked if r["lang"] == k]
        made += [b"".join(own[i::DICTIONARIES]) for i in range(DICTIONARIES)]
        made[0] = b"".join(own[::2])
    return found


def _compressor(content: bytes, level: int) -> zstandard.ZstdCompressor | None:
    if len(content) < 8:
        return zstandard.ZstdCompressor(level=level, write_content_size=False)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=words, write_content_size=False, write_dict_id=False)


def identify_language(docs: DataFrame, dictionaries: dict[str, list[bytes]], text: str = "text") -> DataFrame:
    """Add `language`: struct of `best`, `margin` and `accepted`.

    Each whole text (letters only, lower case) is compressed with the
    dictionary of every language; the smallest result wins.  `margin` is how
    much smaller it is than the second, from 0 to 1; `accepted` is false where
    that is under MIN_MARGIN.  Ties go to the language with most training
    texts.  A text that is null or has no letter is 'und', margin 0, not
    accepted, as is every text when there are no dictionaries.
    """
    names = list(dictionaries)

    @F.pandas_udf("struct<best:string,margin:double,accepted:boolean>")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fast = [_compressor(dictionaries[k][0], FAST_LEVEL) for k in names]
        fine = [[_compressor(d, FINE_LEVEL) for d in dictionaries[k]] for k in names]

        def one(value: str | None) -> tuple[str, float, bool]:
            letters = _letters(value)
            if not letters or not names:
                return "und", 0.0, False
            data = f" {letters} ".encode()
            sizes = [len(c.compress(data)) for c in fast]
            if len(names) > 1 and sorted(sizes)[1] * (1 - NARROW) < min(sizes):
                near = min(sizes) / (1 - NARROW)  # languages further off stay out
                sizes = [sum(len(c.compress(data)) for c in own) if size < near else math.inf
                         for own, size in zip(fine, sizes)]
            best = sizes.index(min(sizes))
            margin = 1 - sizes[best] / min(sizes[:best] + sizes[best + 1:], default=2 * sizes[best])
            return names[best], margin, margin >= MIN_MARGIN

        for batch in batches:
            yield pd.DataFrame([one(v) for v in batch], columns=["best", "margin", "accepted"])

    return docs.withColumn("language", classify(F.col(text)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, data_dir, "documents")
    held = held_out("doc_id", 4, 2)
    dictionaries = fit_dictionaries(docs.where(F.col("doc_id").isNotNull() & ~held))
    found = identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held.alias("held_out"), F.col("language.best").alias("lang_pred"),
                        F.col("language.margin").alias("score"), F.col("language.accepted").alias("accepted"))
