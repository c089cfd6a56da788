"""From raw documents to a training mix, in five stages.

Low-quality documents go, then passages of lines seen before, near-duplicate
documents and documents that hold benchmark passages; what is left is mixed
by source. Each stage's result is stored as Parquet before the next one reads
it, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.common import read_table
from feedlens.llm.common import id_fold, stored
from feedlens.llm.decontaminate import drop_contaminated
from feedlens.llm.line_dedup import drop_repeated_lines
from feedlens.llm.mixing import mixed_documents
from feedlens.llm.near_dedup import drop_near_duplicates
from feedlens.llm.quality import keep_good


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return keep_good(docs, read_table(spark, data_dir, "labels"), id_fold("doc_id", 4) != 2)


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of three lines that appeared before; `n_chars` follows the text."""
    cut = drop_repeated_lines(docs)
    n_chars = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).alias("n_chars")
    return cut.select(*[n_chars if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return drop_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def training_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of sources, one row for each time a document is taken."""
    return mixed_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("lines", new_lines),
    ("near duplicates", distinct_documents),
    ("decontamination", clean_of_benchmarks),
    ("mix", training_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
