"""The corpus operators applied to the tables of an input folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import learning, quality, toxicity
from shelfcast.llm.alignment import align
from shelfcast.llm.filter_audit import audit, with_earlier_copy
from shelfcast.llm.mixing import mix
from shelfcast.llm.near_copies import group_near_copies
from shelfcast.llm.nearest import integer_vectors, top_inner_products
from shelfcast.llm.packing import pack, tokenized_pieces
from shelfcast.llm.sketches import group_by_sketches
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.llm.suffix_dedup import remove_repeated_strings
from shelfcast.storage import stored


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select(*columns)


def vocabulary_file(path: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Content of a vocabulary file, by default the one called ``name`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def remove_repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats 13-word passages of earlier documents, and a digest of the rest."""
    out = remove_repeated_passages(_documents(spark, folder, "doc_id", "text"), window=13)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def remove_repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats 50-byte strings of earlier documents, and a digest of the rest."""
    out = remove_repeated_strings(_documents(spark, folder, "doc_id", "text"), window=50, whole_characters=False)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document under links of 90 percent similarity over three-word shingles."""
    return group_near_copies(_documents(spark, folder, "doc_id", "text"), ngram=3, percent=90,
                             columns=["doc_id"])


def packed_sequences(spark: SparkSession, folder: str, length: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into training sequences; one row per piece with its place and a checksum of its ids.

    ``vocabulary`` is the path of a rank file on the driver, by default
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = _documents(spark, folder, "doc_id", "text")
    pieces = tokenized_pieces(docs, vocabulary_file(vocabulary), length)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, length, rows=docs.count())


def _scored(spark: SparkSession, folder: str, label: str, operator, threshold: float) -> DataFrame:
    """Fit on the labelled documents outside the held-out fold, then score all documents."""
    docs = _documents(spark, folder, "doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(learning.fold(F.col("doc_id")) != 0)
    model = operator.fit(learning.labelled(docs, labels, label), label=label)
    out = operator.score(docs, model)
    return out.select("doc_id", (learning.fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                      (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document, learnt from the labelled ones."""
    return _scored(spark, folder, "quality", quality, threshold=0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of toxicity for every document, learnt from the labelled ones."""
    return _scored(spark, folder, "toxic", toxicity, threshold=0.5)


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` vectors closest to each query by inner product; queries are the ids divisible by ``every``."""
    vectors = stored(integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))
    return top_inner_products(vectors, vectors.where(F.col("id") % every == 0), k)


#: Target weights of the training mix, each among its siblings: domain, then language.
MIX_WEIGHTS = {("crawl",): 1, ("collections",): 3, ("crawl", "en"): 2, ("collections", "en"): 2}


def domain(source: str = "source", crawled: str = "src0") -> Column:
    """The top level of the source tree: the web crawl or the collected sources."""
    return F.when(F.col(source) == crawled, "crawl").otherwise("collections")


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents mixed to the target weights over domain, language and source, with the epoch of each copy."""
    docs = _documents(spark, folder, "*")
    return mix(docs, [domain(), "lang", "source"], MIX_WEIGHTS, max_epochs=2)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language in every order: short, repetitive, loud and marked-up texts, and copies.

    A: under 200 words.  B: fewer distinct words than half of all.  C: over 3
    percent capitals A-Z.  D: any of the marks ``#$%&*|``.  E: a document with a
    smaller id has the same text.  A null text is empty.  ``good_lost`` and
    ``toxic_lost`` count removed documents that are labelled so.
    """
    text, words = F.coalesce("text", F.lit("")), F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    docs = _documents(spark, folder, "doc_id", text.alias("text"), "lang").withColumn("words", words)
    facts = stored(docs.select(
        "doc_id", "lang", F.unhex(F.md5("text")).alias("content"), (F.size("words") < 200).alias("short"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("repetitive"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.char_length("text")).alias("loud"),
        F.col("text").rlike("[#$%&*|]").alias("marked_up")))
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return audit(with_earlier_copy(facts).join(labels, "doc_id", "left"), F.col("lang"),
                 {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("loud"), "D": F.col("marked_up"), "E": F.col("earlier_copy")},
                 {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})


def aligned_vocabularies(spark: SparkSession, folder: str, ranks: str | None = None, model: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary match in every document, and how common the matches are.

    ``ranks`` and ``model`` are paths on the driver, by default files in the folder that ``TOKENIZER_DIR`` names.
    """
    out = align(_documents(spark, folder, "doc_id", "text"), vocabulary_file(ranks), vocabulary_file(model, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return out.withColumn("groups_sha256", digest).drop("groups")


def sketched_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document under links of 80 percent similarity over four-word shingles; ``kept`` marks the first of each."""
    groups = group_by_sketches(_documents(spark, folder, "doc_id", "text"), ngram=4, percent=80, columns=["doc_id"])
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
