"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)``,
with ``docs`` what the stage before it kept, and all but the last return the
columns of ``docs``.  ``run`` writes each stage's result and reads it back, so
a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import credentials, minhash, mixing, packing, queries, toxicity
from ratecraft.sources.store import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; documents without text stay."""
    model = queries.toxicity_model(docs, data_dir)
    return docs.where(toxicity.toxicity(F.col("text"), model) < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return credentials.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    words = mixing.word_count(F.col("text"))
    targets = {
        source: target for source, (_, target) in mixing.source_targets(docs, words, queries.MIX_WEIGHTS, queries.MAX_COPIES).items()
    }
    mixed = mixing.mix_documents(docs, words, F.array("source"), targets, queries.MAX_COPIES, seed=0)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the mix and place every piece, ids included, in a training sequence."""
    tokenizer = queries.tokenizer_file("byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, tokenizer, queries.SEQUENCE_TOKENS, queries.END_ID)
    return packing.pack_pieces(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir``; returns the packed pieces."""
    docs = queries.read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
