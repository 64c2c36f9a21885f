"""Jobs over the training-data tables, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import chat, collocations, credentials, embedding_duplicates, exact_copies, minhash, mixing, packing, privacy, token_counts, topk, toxicity
from ratecraft.llm.spans import count_kind, joined
from ratecraft.sources.store import materialize

MIX_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
SEQUENCE_TOKENS = 1024
END_ID = 2
TOKEN_LIMIT = 4096
TOXIC_FROM = 0.3
QUERY_EVERY = 20
VECTOR_SCALE = 64
BEST = 20
SAME_VECTOR = 0.98
BEST_PHRASES = 2000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per strong kind, their digest, and all spans as text."""
    found = credentials.scan_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id",
        count_kind(F.col("strong"), "assign").alias("n_assign"),
        count_kind(F.col("strong"), "access").alias("n_access"),
        count_kind(F.col("strong"), "hex").alias("n_hex"),
        F.sha2(joined(F.col("strong")), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat("strong", "linked"))).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the training mix takes of each document, with its source's size and target."""
    docs = read(spark, data_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", F.xxhash64("text").alias("text"), mixing.word_count(F.col("text")).alias("words")))
    shares = mixing.source_targets(sized, F.col("words"), MIX_WEIGHTS, MAX_COPIES)
    targets = {source: target for source, (_, target) in shares.items()}
    mixed = mixing.mix_documents(sized, F.col("words"), F.array("source"), targets, MAX_COPIES, seed=0)
    per_source = spark.createDataFrame(
        [(source, words, target) for source, (words, target) in shares.items()], "source string, source_size long, target double"
    )
    taken = (F.col("size") * F.col("copies")).alias("taken")
    rows = mixed.select("row.doc_id", F.col("row.source").alias("of"), "size", taken)
    return rows.join(per_source, F.col("of").eqNullSafe(F.col("source"))).select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tokenised document piece with its place in a training sequence."""
    docs = read(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, END_ID)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(digests, SEQUENCE_TOKENS)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    counts = token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of a data folder's labels, held-out documents aside."""
    labels = read(docs.sparkSession, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit_toxicity(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read(spark, data_dir, "documents")
    score = toxicity.toxicity(F.col("text"), toxicity_model(docs, data_dir))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-identical texts of every document, and the one that each group keeps."""
    groups = minhash.near_duplicate_groups(read(spark, data_dir, "documents").select("doc_id", "text"), words=2)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, their digest, and all spans, disclosing terms included."""
    found = privacy.find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in privacy.KINDS]
    digest = F.sha2(joined(F.col("base")), 256).alias("base_sha256")
    return found.select("row.doc_id", *counts, digest, joined(F.concat("base", "terms")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches of every twentieth embedding among all others."""
    return topk.top_k(read(spark, data_dir, "embeddings"), QUERY_EVERY, VECTOR_SCALE, BEST)


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-identical embeddings of every vector, and the one that each group keeps."""
    groups = embedding_duplicates.near_duplicate_vectors(read(spark, data_dir, "embeddings"), SAME_VECTOR)
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation turn with its repaired role and its part of the rendered conversation."""
    return chat.repair_and_render(read(spark, data_dir, "conversations"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language, with the counts behind their scores."""
    return collocations.find_collocations(read(spark, data_dir, "documents"), BEST_PHRASES)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of documents with the same text of every document, and the one that each group keeps."""
    return exact_copies.find_copies(read(spark, data_dir, "documents"))
