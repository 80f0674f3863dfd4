"""Ready-made jobs: each reads tables below ``root`` and applies one operator to all rows.

The result columns are digests (checksums, counts, identifiers) of what the operators
return, small enough to keep and compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.network import url_host
from wayfarer.llm import (clusters, codebooks, decontamination, fingerprints, language_id, language_model, line_dedup, mixing,
                          near_duplicates, packing, repeats, sharding, vector_search)
from wayfarer.llm.staging import stage
from wayfarer.operators.joins import broadcast_if_bounded
from wayfarer.operators.sequence import global_rank
from wayfarer.sources.tables import read_table


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece of a document."""
    docs = read_table(spark, root, "documents")
    return packing.pack(packing.document_pieces(docs, tokenizer or default_tokenizer()))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = language_id.fold("doc_id", 4) == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under word frequencies and under the language model.

    A seventh of the documents is held out from training.
    """
    docs = read_table(spark, root, "documents")
    return language_model.score_texts(docs.select("doc_id", "text", (language_id.fold("doc_id", 7) == 2).alias("held_out")))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove every run of 35 words that also stands elsewhere; returns counts and a checksum of what is kept."""
    docs = repeats.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def pages_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """The text of all web pages without the lines that many pages of their site share."""
    pages = read_table(spark, root, "pages").select("page_id", "url", url_host("url").alias("host"), line_dedup.page_text(F.col("html")).alias("text"))
    return line_dedup.drop_boilerplate(stage(pages, "page-text"), "host")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding, among all others, in 256ths."""
    vectors = vector_search.whole_numbers(read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("v")), "v")
    return vector_search.highest_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents on eight shards by their id, and on nine to show what a new shard takes."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.with_shards(docs, "doc_id", 8)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose sets of three-word shingles are at least 85 percent alike."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), size=3, percent=85)


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document before and after an edit, and compare it with its neighbour's.

    The edit replaces the last quarter of a text by the beginning of the next document's (the
    first document follows the last). ``changed`` lists the paragraphs in which the comparison
    of the two trees locates the edit. doc_id is unique.
    """
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranked = global_rank(docs.select("doc_id", F.char_length("text").cast("long").alias("n_chars")), [F.col("doc_id")], "rank")
    follower = F.when(F.col("rank") == 1, ranked.count()).otherwise(F.col("rank") - 1)
    after = ranked.select(F.col("doc_id").alias("next_id"), follower.alias("rank"))
    pairs = ranked.join(after, "rank").select(F.col("doc_id").alias("for_id"), F.col("next_id").alias("doc_id"), F.floor(F.col("n_chars") / 4).alias("cut"))
    heads = docs.join(pairs, "doc_id").select(
        F.col("for_id").alias("doc_id"), "cut", F.expr("left(text, int(cut))").alias("head"), fingerprints.fingerprint(F.col("text")).alias("next"))
    edited = docs.join(heads, "doc_id").withColumn("edited", F.expr("concat(left(text, int(char_length(text) - cut)), head)"))
    marked = edited.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                           fingerprints.fingerprint(F.col("text")).alias("fingerprint"), fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"), "next")
    own = F.col("fingerprint")
    return marked.withColumns({"near_edited": fingerprints.likeness(own, F.col("edited_fingerprint")), "near_next": fingerprints.likeness(own, F.col("next")),
                               "changed": fingerprints.changed_paragraphs(own, F.col("edited_fingerprint"))}).drop("next")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mixed stream of all documents: which are read, how often, and in what place."""
    return mixing.mix(read_table(spark, root, "documents")).select("doc_id", "source", "pass", "position")


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Code every embedding in 16 bytes; with the error of each code and of all embeddings of a label."""
    coded, books = codebooks.compress(read_table(spark, root, "embeddings").select("vec_id", "label", F.col("embedding").alias("v")))
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(broadcast_if_bounded(errors), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Cluster the embeddings of 64 components around 16 centroids, with the squared distances in each cluster."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("v"))
    found, centroids = clusters.cluster(vectors, size=64)
    sums = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).collect()  # one row a centroid
    marks = [(r.cluster, r.cluster_inertia, clusters.centroid_sha256(centroids[r.cluster])) for r in sums]
    whole = sum(r.cluster_inertia or 0 for r in sums)
    marks = spark.createDataFrame(marks, "cluster int, cluster_inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(marks), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(whole).cast("bigint").alias("inertia"), "centroid_sha256")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Find the words of all documents that repeat ten words of a benchmark item in a row."""
    found = decontamination.find_leaks(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    n_hit = decontamination.leaked_words(F.col("leaks"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("leaked_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaked_items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
