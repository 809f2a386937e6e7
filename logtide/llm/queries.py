"""The operators of this package over a folder of tables, with production parameters.

Every function takes a session and a folder and returns one row per document, piece or vector.
Digests stand for ids and texts that would be too large to list.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.attribution import section_tokens
from logtide.llm.byte_pairs import decode_bytes, encode_bytes
from logtide.llm.language import predict, train
from logtide.llm.near_duplicates import near_duplicates
from logtide.llm.packing import pack_documents
from logtide.llm.personal_data import find_personal_data
from logtide.llm.quality import score_quality
from logtide.llm.secrets import find_secrets
from logtide.llm.token_files import read_token_files, write_token_files
from logtide.llm.top_k import top_k
from logtide.llm.vector_duplicates import near_duplicate_vectors
from logtide.session import read_table, scratch_path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by certain kind, and all spans as text."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents as token files and describe what is read back."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth id."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("id") % 50 == 0, k=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's language."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all vectors at a cosine of 0.9."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.filter(~held_out), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = decode_bytes(encode_bytes(read_table(spark, folder, "documents"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokens_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded once."""
    return section_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and the words that reveal it in every document: counts and spans as text."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id", count("email"), count("ip"), count("card"), count("phone"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
