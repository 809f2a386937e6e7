"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it keeps itself, with
the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.language import train, understood
from logtide.llm.near_duplicates import near_duplicates
from logtide.llm.packing import pack_documents
from logtide.llm.quality import score_quality
from logtide.llm.queries import tokenizer_file
from logtide.llm.secrets import find_secrets, redact
from logtide.llm.storage import stored
from logtide.session import read_table


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows of ``docs`` with a number each, as ids can be null or repeat, and that column's name."""
    name = "row"
    while name in docs.columns:
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def _kept(numbered: DataFrame, row: str, rows: DataFrame) -> DataFrame:
    """The documents whose number is in the first column of ``rows``."""
    return numbered.join(rows.toDF(row), row, "left_semi").drop(row)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no known language explains."""
    held_out = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    model = train(docs.filter(~held_out), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs, row = _numbered(docs)
    return _kept(docs, row, understood(docs, model, held_out, row))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    docs, row = _numbered(docs)
    return _kept(docs, row, score_quality(docs, read_table(spark, sf_dir, "labels"), carried=(row,)).filter("kept").select(row))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near-duplicates.

    Repeated rows are such a group.  Texts without words are alike only if their whole rows are.
    """
    numbered, row = _numbered(docs)
    blank = F.col("n_shingles") == 0
    whole = numbered.select(F.col(row).alias("row"), "doc_id", F.xxhash64(*docs.columns).alias("whole"))
    groups = near_duplicates(numbered, id_col=row).withColumnRenamed("doc_id", "row").join(whole, "row")
    groups = groups.groupBy(blank.alias("blank"), F.when(blank, F.col("whole")).otherwise(F.col("component_id")).alias("group"))
    first = groups.agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    return _kept(numbered, row, first.select("first.row"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; all documents stay, with their length brought up to date."""
    docs, row = _numbered(docs)
    clean = redact(docs, find_secrets(docs, id_col=row), id_col=row).drop(row)
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left and pack it into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``, each one's result stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
