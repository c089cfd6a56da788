"""Ready-made text jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.common import read_table
from feedlens.llm.common import id_fold
from feedlens.llm.chat_format import format_chats, masked_text, read_turns
from feedlens.llm.decontaminate import contamination
from feedlens.llm.fill_in_middle import fill_in_middle, original_text
from feedlens.llm.line_dedup import drop_repeated_lines
from feedlens.llm.mixing import mix_sources
from feedlens.llm.near_dedup import near_duplicates
from feedlens.llm.quality import score_quality
from feedlens.llm.repeated_text import drop_repeated_text
from feedlens.llm.token_counts import count_tokens
from feedlens.llm.toxicity import score_toxicity
from feedlens.llm.vector_search import top_matches

DOCUMENTS, BENCHMARK, LABELS, EMBEDDINGS = "documents", "benchmark", "labels", "embeddings"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many of their words, and of which items (as a digest)."""
    found = contamination(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    digest = F.sha2(names.cast("binary"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, "contaminated")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labelled ones is held out from learning."""
    held_out = id_fold("doc_id", 4) == 2
    scored = score_quality(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, LABELS), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles, and the one of each group to keep."""
    return near_duplicates(read_table(spark, data_dir, DOCUMENTS), width=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with sources weighing 3, 1 and 2 in turn."""
    return mix_sources(read_table(spark, data_dir, DOCUMENTS))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of three or more lines that appeared in an earlier place."""
    return drop_repeated_lines(read_table(spark, data_dir, DOCUMENTS)).select("doc_id", "n_lines", "n_removed", "text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labelled ones is held out from learning."""
    held_out = id_fold("doc_id", 5) == 0
    scored = score_toxicity(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, LABELS), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_matches(read_table(spark, data_dir, EMBEDDINGS), F.col("vec_id") % 50 == 0)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document; the tokenizer's folder is by default what TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, DOCUMENTS), os.path.join(folder, "byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes that occur more than once, as a digest."""
    cut = drop_repeated_text(read_table(spark, data_dir, DOCUMENTS))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def gap_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document reordered for filling gaps, as a digest, with the digest of the text rebuilt from it."""
    cut = fill_in_middle(read_table(spark, data_dir, DOCUMENTS))
    digests = [F.sha2(t.cast("binary"), 256).alias(name) for name, t in (("output_sha256", F.col("output")), ("restored_sha256", original_text(F.col("output"), F.col("form"))))]
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def formatted_conversations(records: DataFrame) -> DataFrame:
    """For chat records of any known layout, what can be read back from their formatted texts: turns and loss, as digests."""
    texts = format_chats(records, "conv_id").withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", masked_text(F.col("formatted"), F.col("loss_mask")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return texts.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"), F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
