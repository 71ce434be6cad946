"""Corpus jobs over the tables of one folder: each applies one operator to a whole table.

Every job takes the session and the folder that holds ``documents``,
``benchmark`` and the other tables, and returns ids, figures and checksums
that can be compared between runs; the operators return the texts and spans.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.llm import (centroids, chat, contamination, credentials, language, licenses, packing, repeats, scoring,
                        sharding, simhash, steps, vectors, whitening)
from muster.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
BASE_KINDS = [kind for kind, _, _ in credentials.KINDS]


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    return contamination.contaminated(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard of eight and its slot there; row counts differ by at most one."""
    rows = sharding.balanced_shards(read(spark, base_dir, "documents"), 8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; one fold of four is held out of training."""
    docs = read(spark, base_dir, "documents").withColumn(
        "held_out", F.coalesce(language.bucket(F.col("doc_id"), 4) == 2, F.lit(False)))
    model = language.train_language_model(docs.where("not held_out").select("text", "lang"))
    return language.with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10-probability of every whole document; one fold of seven is held out of training."""
    held_out = F.coalesce(language.bucket(F.col("doc_id"), 7) == 2, F.lit(False))
    return scoring.document_scores(read(spark, base_dir, "documents").withColumn("held_out", held_out))


def chat_checksums(conversations: DataFrame) -> DataFrame:
    """Format ``conversations (conv_id, turn, role, text)`` and check what the output says.

    Turns, roles and texts are parsed back from the formatted string, and the
    text under the loss mask from its segments.
    """
    events = conversations.select("conv_id", "turn", "role", "text", F.lit(0).alias("seq"), F.lit("message").alias("kind"))
    done = chat.formatted_chats(events)
    turns = chat.parsed_turns(F.col("formatted"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = chat.unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], ""))
    return (done.withColumn("turns", turns).withColumn("loss", loss)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    return simhash.simhash_duplicates(read(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and sentences that an earlier document already has, with offsets of both places."""
    return repeats.repeated_units(read(spark, base_dir, "documents")).drop("text_hash")


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's number of near duplicates with its label, and its group of them."""
    return vectors.near_duplicate_vectors(read(spark, base_dir, "embeddings"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: secrets of each known form, and all spans as ``kind:start:end``."""
    spans = credentials.secret_spans(read(spark, base_dir, "documents"))
    rank = F.array_position(F.array(*map(F.lit, [*BASE_KINDS, credentials.STRINGS[0]])), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    base = F.col("kind").isin(*BASE_KINDS)
    return (spans.groupBy("row", "doc_id")
            .agg(*[F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in BASE_KINDS],
                 F.array_sort(F.collect_list(F.when(base, span))).alias("base"),
                 F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("every"))
            .select("doc_id", *[f"n_{k}" for k in BASE_KINDS],
                    F.sha2(F.array_join("base.span", ","), 256).alias("base_sha256"),
                    F.array_join("every.span", ",").alias("spans")))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens.

    The vocabulary file is read from ``tokenizer_dir``, by default the
    environment variable ``TOKENIZER_DIR``.
    """
    return packing.packed_sequences(read(spark, base_dir, "documents"), vocabulary(tokenizer_dir))


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's cluster of eight, its squared distance, and the spread of the clusters."""
    rows = steps.saved(centroids.clustered_vectors(read(spark, base_dir, "embeddings")), "clusters")
    spread = rows.groupBy("cluster", "centroid").agg(F.sum("distance").alias("cluster_inertia")).collect()
    # One row for each of the eight clusters.
    clusters = spark.createDataFrame(
        [(c["cluster"], c["cluster_inertia"], sum(other["cluster_inertia"] for other in spread),
          hashlib.sha256(",".join(map(str, c["centroid"])).encode()).hexdigest()) for c in spread],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.drop("centroid").join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: licences that it names or states, and where plain names stand."""
    return licenses.licensed_documents(read(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's place along each of 16 uncorrelated components of unit variance."""
    rows = whitening.whitened_vectors(read(spark, base_dir, "embeddings"))
    return (rows.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "each"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "each.whitened", "each.explained",
                    "identity_error"))


def vocabulary(tokenizer_dir: str | None = None) -> str:
    """The text of the vocabulary file in ``tokenizer_dir``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()
