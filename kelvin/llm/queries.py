"""The named corpus jobs: each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm import (benchmark_leaks, languages, main_text, near_copies, near_dedup, nearest,
                        ngram_scores, packing, pseudonyms, ranked_search, shards, url_filter)
from kelvin.llm.url_filter import Rule
from kelvin.sources.tables import read_table


def _remainder(key: str, n: int) -> Column:
    """A fixed split of rows into ``n`` folds by the CRC-32 of their key's text."""
    return F.crc32(F.col(key).cast("string")) % n


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 40 shards of nearly equal bytes, copies side by side."""
    documents = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"),
                            F.xxhash64(text).alias("text_hash"))
    placed = shards.shard_by_bytes(rows, 40, F.col("size"), F.col("text_hash"),
                                   F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


# The longest rule that fits a host (or a parent of it) and the start of a path decides.
URL_RULES = (
    Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"), Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's address, by rules first and by its words otherwise."""
    pages = read_table(spark, folder, "pages", ["page_id", "url"])
    words = url_filter.read_words(url_filter.default_words_path())
    judged = url_filter.judge(pages, URL_RULES, url_filter.train(pages, words))
    return judged.select("page_id", "host", "path", "rule", "verdict", "odds")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, without menus, notices, comments and other furniture."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    texts = main_text.extract(pages, main_text.train(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in training sequences of at most 1024 tokens."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    return packing.pack(documents, packing.read_ranks(packing.default_ranks_path()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = _remainder("doc_id", 5) == 0
    model = languages.train(documents.where(~held_out))
    return languages.identify(documents.select("doc_id", held_out.alias("held_out"), "text"),
                              model).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth embedding."""
    vectors = (read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
               .select("vec_id", nearest.integer_vectors(F.col("embedding")).alias("vector"))
               .where(F.col("vector").isNotNull()))
    return nearest.top_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


PSEUDONYM_KEY = "spark.kelvin.pseudonym.key"


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by keyed pseudonyms.

    The secret key is the session setting ``spark.kelvin.pseudonym.key``.  The
    default suits trials only: whoever knows the key can undo the pseudonyms.
    """
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    return pseudonyms.pseudonymise(documents, spark.conf.get(PSEUDONYM_KEY, "trial"),
                                   count="n_replaced")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, learned from nine tenths of them."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    held_out = _remainder("doc_id", 10) == 0
    model = ngram_scores.train(documents.where(~held_out))
    return ngram_scores.score(documents.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the passage's place."""
    return benchmark_leaks.find_leaks(read_table(spark, folder, "documents", ["doc_id", "text"]),
                                      read_table(spark, folder, "benchmark"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of similar documents."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    copies = near_copies.find_copies(documents)
    found = near_copies.classes(copies).join(near_copies.link_counts(copies), "doc_id")
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate component and whether it is the one kept."""
    return near_dedup.deduplicate(read_table(spark, folder, "documents", ["doc_id", "text"]))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item's terms best."""
    return ranked_search.rank(read_table(spark, folder, "documents", ["doc_id", "text"]),
                              read_table(spark, folder, "benchmark", ["item_id", "text"]), k=50)
