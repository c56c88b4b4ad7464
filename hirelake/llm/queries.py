"""Named jobs over the crawl and document tables of a folder.

Each takes a session and the folder, applies one operator to a whole table and
returns its result in a narrow form that is easy to compare and to join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import code_search, hard_negatives, html_text, language_id, mixing, periodic_runs, repeated_passages
from hirelake.llm import sentence_pieces, simhash, token_store, toxicity, vector_search, warc
from hirelake.llm.common import BLANKS, read_table
from hirelake.session import work_dir

PIECE_MODEL, BYTE_TOKENIZER, END_ID = "piece_bpe_32k.model", "byte_bpe_50k.json", 2


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page: page_id, url, text."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors found for each vec_id divisible by 50, by cosine."""
    return vector_search.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text they decode to."""
    model = tokenizer_file(PIECE_MODEL)
    return sentence_pieces.decode(sentence_pieces.encode(read_table(spark, folder, "documents"), model), model)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page from its text, markup, address and host; the text
    model is fitted to a bounded sample of the labelled documents."""
    pages = read_table(spark, folder, "pages")
    pages = html_text.extract_text(
        pages.select("page_id", "html", F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z-]+)", 1).alias("declared"),
                     F.regexp_extract("url", r"^[a-z]+://(?:[^/@]*@)?([^/:?#]+)", 1).alias("host"))
    )
    model = language_id.fit(read_table(spark, folder, "documents"))
    found = language_id.identify(pages, model, declared=F.nullif("declared", F.lit("")), host=F.nullif("host", F.lit("")))
    return found.select("page_id", "language", "confidence", "declared", "host")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as part of a repeated passage, with a
    digest of what is left."""
    left = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def nearest_sign_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest sign codes for each vec_id divisible by 100, exactly."""
    codes = read_table(spark, folder, "embeddings").select("vec_id", code_search.sign_code("embedding").alias("code"))
    return code_search.nearest_codes(codes, F.col("vec_id") % 100 == 0)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document by the mix of sources."""
    mixed = mixing.mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and report every record as read back."""
    pages = read_table(spark, folder, "pages")
    found = warc.read_records(warc.write_archives(pages, work_dir(spark, "archives")))
    page = pages.schema["page_id"].dataType
    return found.select(
        F.col("record_id").cast(page).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(page).alias("refers_to"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report every document as read back."""
    docs = read_table(spark, folder, "documents")
    index = token_store.write_tokens(docs, work_dir(spark, "tokens"), tokenizer_file(BYTE_TOKENIZER), END_ID)
    found = token_store.read_tokens(index)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """The 3 hardest negatives for each of the 5 best positives of every vec_id
    divisible by 50."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest one (the first
    of equals), and digests of all runs and of the text without repeats."""
    found = docs.select("doc_id", periodic_runs.periodic_runs("text").alias("found")).select("doc_id", "found.runs", "found.collapsed")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of the documents, picked by their id,
    teach the classifier nothing, so that its accuracy can be measured on them."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
