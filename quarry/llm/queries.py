"""The corpus operators applied to the tables of a data folder, one function each."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (chat, conversation_repair, curve_packing, language, licenses, line_quality, mixing, neighbours, packing,
                        ranked_search, sharding, simhash, token_files)
from quarry.session import fresh_dir

VOCABULARY = "word_bpe_49k.json"


def tokenizer_file() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return sharding.shard_by_bytes(read_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("bigint"),
        F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token runs packed into sequences of 2048."""
    return packing.pack_documents(read_documents(spark, folder), tokenizer_file())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model fitted on three quarters of the labels."""
    docs = read_documents(spark, folder).withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2)
    model = language.fit_language_model(docs.where(~F.col("held_out")))
    return language.identify_languages(docs, model, ["doc_id", "held_out"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return neighbours.nearest(vectors, queries)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(read_documents(spark, folder))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token id files and reads them back."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_documents(spark, folder), path, tokenizer_file())
    return token_files.read_token_files(spark, path)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The figures and verdict of the quality rules for every document."""
    return line_quality.check_quality(read_documents(spark, folder))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of weighted sources takes."""
    return mixing.mix_sources(read_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Figures of every formatted conversation, read back from its text."""
    chats = chat.format_chats(chat.reply_chain(conversations))
    text, learned = F.col("formatted"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return (chats.withColumn("turns", chat.read_turns(text)).withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("bigint").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.length(text).cast("bigint").alias("formatted_chars")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence statements found in every document."""
    return licenses.scan_licenses(read_documents(spark, folder))


def pack_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token runs in full sequences of 2048, like documents side by side."""
    return curve_packing.pack_along_curve(read_documents(spark, folder), tokenizer_file())


def _repair_digests(edits: DataFrame) -> DataFrame:
    """(conv_id, audit, repaired_sha256): each conversation's edits, and a digest of its repaired `role:text` lines.

    A digest needs its text in one stream, so each conversation passes through one task,
    message by message.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, kept, sha = None, [], False, hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, edit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if audit and conv_id != current:
                    done.append((current, "".join(audit), sha.hexdigest()))
                    audit, kept, sha = [], False, hashlib.sha256()
                current = conv_id
                audit.append(edit)
                if edit != "D":
                    sha.update(("\n" * kept + f"{role}:{text}").encode())
                    kept = True
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema=schema)
        if audit:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (current, "".join(audit), sha.hexdigest())))], schema=schema)

    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "row", "step").select("conv_id", "edit", "role", "text")
            .mapInArrow(digest, "conv_id bigint, audit string, repaired_sha256 string"))


def repaired_conversations(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of conversations(conv_id), and a digest of its repair; all zeros where it has no messages."""
    edits, report = conversation_repair.repair_conversations(messages)
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = conversation_repair.by_conversation(
        [conversations, report, _repair_digests(edits)], [*figures, "audit", "repaired_sha256"])
    return found.select("conv_id", *[F.coalesce(f, F.lit(0)).cast("bigint").alias(f) for f in figures],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that suit each benchmark item best."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return ranked_search.rank_documents(read_documents(spark, folder), items)
