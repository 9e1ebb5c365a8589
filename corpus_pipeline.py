"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the one before kept.  A stage takes the session, the
documents and the folder of the other tables and returns a DataFrame; all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpstar.llm.decontaminate import without_leaks
from erpstar.llm.jobs import tokenizer_path
from erpstar.llm.lines import without_repeated_lines
from erpstar.llm.packing import pack_documents
from erpstar.llm.quality import quality_verdicts, train_quality, train_toxicity
from erpstar.llm.simhash import near_duplicate_groups
from erpstar.llm.tables import stored, table, without_ids


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = table(spark, sf_dir, "labels")
    model, toxicity = train_quality(docs, labels), train_toxicity(docs, labels)
    rest = [c for c in docs.columns if c != "text"]
    judged = quality_verdicts(docs.select(F.struct(*rest).alias("rest"), "text"), model, toxicity).where("kept")
    return judged.select("rest.*", "text").select(*docs.columns)


def without_line_copies(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Documents without lines that match an earlier line."""
    return without_repeated_lines(docs)


def one_of_each_group(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows with the same id and text count as one.  Rows without an id stay, as no group
    is named after them.
    """
    groups = near_duplicate_groups(docs, shingle_words=4, max_bits=4).where("doc_id is not null")
    own = stored(groups.groupBy("doc_id").agg(F.max(F.col("component_id") == F.col("doc_id")).alias("first"), F.count("*").alias("rows")), "groups")
    kept = without_ids(docs, own.where("not first").select("doc_id"))
    again = own.where("first and rows > 1").select("doc_id")
    if again.isEmpty():
        return kept
    repeated = kept.join(again.withColumnRenamed("doc_id", "repeated"), F.col("doc_id") == F.col("repeated"), "left_semi")
    return without_ids(kept, again).union(repeated.dropDuplicates(["doc_id", "text"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_leaks(docs, table(spark, sf_dir, "benchmark"))


def packed(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_line_copies),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
