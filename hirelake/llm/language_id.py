"""Language identification by combining several kinds of evidence.

The evidence for each language is added up as log probabilities:

* the text, by its character trigrams, under a model fitted to labelled rows;
* the language that the page's markup declares;
* the suffix of the page's address, such as .de;
* how often the host's other pages are in that language. A host with few pages
  leans on its domain, and that on all pages. These counts are grouped sums of
  what the first three say about each page.

A text that looks like none of the languages is undetermined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import ensure_checkpoint_dir

UNDETERMINED = "und"
# Country suffixes that speak for a language.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "ie": "en",
            "au": "en", "it": "it", "pt": "pt", "br": "pt", "nl": "nl", "pl": "pl", "ru": "ru", "se": "sv", "cz": "cs"}
# How often declarations and suffixes are right.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.7
# Trigrams depend on each other: each counts as this share of its evidence.
TEXT_WEIGHT = 0.3
# Pages by which a host leans on its domain, and a domain on all pages.
HOST_WEIGHT = 20.0
SAMPLE = 1000
_BUCKETS = 1 << 14


def _trigrams(text: str | None) -> np.ndarray:
    """Counts of the hashed letter trigrams of a text, in UTF-8."""
    letters = "".join(c if c.isalpha() else " " for c in (text or "").lower())
    codes = np.frombuffer(f" {' '.join(letters.split())} ".encode(), np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(_BUCKETS)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    return np.bincount((mixed ^ (mixed >> np.uint32(15))) % _BUCKETS, minlength=_BUCKETS)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Log probability of every trigram bucket by language, from at most
    ``sample`` labelled texts a language: those with the smallest hashes, copies
    counting once. Rows with a NULL label or text are left out. The undetermined
    language knows no trigram from another."""
    rows = labelled.select(F.lower(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    rows = rows.withColumn("hash", F.xxhash64("text"))
    # Hashes are ranked first: each language's limit, one row, then picks the
    # texts where they are read, and only those are shuffled.
    by_hash = Window.partitionBy("lang").orderBy("hash")
    ranked = rows.select("lang", "hash").distinct().withColumn("_n", F.row_number().over(by_hash)).filter(F.col("_n") <= F.lit(sample))
    limits = ranked.groupBy("lang").agg(F.max("hash").alias("limit"))
    rows = rows.join(F.broadcast(limits), "lang").filter("hash <= limit").dropDuplicates(["lang", "hash"])

    def count(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(map(_trigrams, group["text"]), np.zeros(_BUCKETS))
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "counts": [total]})

    model = {UNDETERMINED: np.full(_BUCKETS, -np.log(_BUCKETS))}
    for row in rows.select("lang", "text").groupBy("lang").applyInPandas(count, "lang string, counts array<double>").collect():
        counts = np.array(row["counts"]) + 0.1
        model[row["lang"]] = np.log(counts / counts.sum())
    return dict(sorted(model.items()))


def _total(values: str) -> str:
    return f"aggregate({values}, 0D, (a, x) -> a + x)"


def _normal(scores: str) -> Column:
    """Probabilities from log scores."""
    likely = f"transform({scores}, x -> exp(x - array_max({scores})))"
    return F.expr(f"transform({likely}, x -> x / {_total(likely)})")


def identify(
    docs: DataFrame, model: dict[str, np.ndarray], text_col: str = "text", declared: Column | None = None, host: Column | None = None,
) -> DataFrame:
    """``docs`` with ``language`` and ``confidence`` (its probability); columns of
    these names are replaced.

    ``declared`` is a language code, possibly with a region ('de-AT'); ``host`` is
    a host name or any name of the document's origin. What is NULL or unknown says
    nothing. A text without letters rests on the other evidence alone, and is
    undetermined when there is none.
    """
    languages = list(model)
    weights = np.stack([model[name] for name in languages], 1)
    nothing = -np.log(len(languages))

    @F.pandas_udf("array<double>")
    def by_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([TEXT_WEIGHT * (_trigrams(t) @ weights) for t in batch], dtype=object)

    def speaks(for_language: Column, right: float) -> Column:
        known = for_language.isin([x for x in languages if x != UNDETERMINED])
        wrong = (1 - right) / max(1, len(languages) - 1)
        said = [F.when(known, F.when(for_language == x, np.log(right)).otherwise(float(np.log(wrong)))).otherwise(nothing)
                for x in languages]
        return F.array(*(F.coalesce(s, F.lit(nothing)) for s in said))

    ensure_checkpoint_dir(docs.sparkSession)
    host = F.lower(host) if host is not None else F.lit(None).cast("string")
    suffix = F.substring_index(host, ".", -1)
    by_suffix = F.create_map(*(F.lit(x) for pair in SUFFIXES.items() for x in pair))
    code = F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]+)", 1)) if declared is not None else F.lit(None).cast("string")
    seen = docs.withColumns({
        "_host": host, "_domain": F.substring_index(host, ".", -2), "_text": by_text(F.col(text_col)),
        "_said": speaks(code, DECLARED_RIGHT), "_suffix": speaks(F.try_element_at(by_suffix, suffix), SUFFIX_RIGHT),
    })
    seen = seen.withColumn("_own", F.expr("transform(_text, (x, i) -> x + _said[i] + _suffix[i])")).drop("_text", "_said", "_suffix")

    # What the pages of each host say, by language.
    shares = [F.sum(F.col("_p")[i]).alias(f"p{i}") for i in range(len(languages))]
    each = [f"p{i}" for i in range(len(languages))]
    hosts = seen.select("_host", "_domain", _normal("_own").alias("_p")).groupBy("_host", "_domain").agg(*shares).checkpoint()
    everywhere = hosts.agg(*(F.sum(p) for p in each)).head()
    total = sum(x or 0 for x in everywhere)
    prior = [((x or 0) + 1) / (total + len(languages)) for x in everywhere]

    def lean(counts: str, on: str) -> str:
        return f"transform({counts}, (x, i) -> (x + {HOST_WEIGHT}D * {on}[i]) / ({_total(counts)} + {HOST_WEIGHT}D))"

    domains = hosts.groupBy("_domain").agg(F.array(*(F.sum(p) for p in each)).alias("_d")).withColumn("_all", F.array(*map(F.lit, prior)))
    domains = domains.select(F.col("_domain").alias("_of"), F.expr(lean("_d", "_all")).alias("_near"))
    hosts = hosts.join(domains, F.col("_domain") == F.col("_of")).select(
        F.col("_host").alias("_at"), F.array(*each).alias("_h"), "_near"
    ).select("_at", F.expr(lean("_h", "_near")).alias("_prior"))

    # A page of unknown origin expects what all pages show.
    fused = seen.join(hosts, F.col("_host") == F.col("_at"), "left").withColumn("_prior", F.coalesce("_prior", F.array(*map(F.lit, prior))))
    fused = fused.withColumn("_all", F.expr("transform(_own, (x, i) -> x + ln(_prior[i]))")).withColumn("_p", _normal("_all"))
    names = F.array(*map(F.lit, languages))
    best = F.expr("array_position(_p, array_max(_p))").cast("int")
    kept = [c for c in docs.columns if c not in ("language", "confidence")]
    return fused.select(*kept, F.get(names, best - 1).alias("language"), F.array_max("_p").alias("confidence"))
