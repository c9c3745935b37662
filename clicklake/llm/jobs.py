"""Entry points over a folder of text tables, each taking ``(spark, data_dir)`` and returning a DataFrame.

The tables are ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, toxic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm import benchmark_overlap, main_text, near_duplicates, packing, repeated_passages, repeated_strings, toxicity, url_rules, warc
from clicklake.llm.scratch import Scratch
from clicklake.sources.tables import read_table


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without the page's furniture."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def find_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, to keep test questions out of training data."""
    return benchmark_overlap.benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long passages that a document repeats from an earlier one."""
    return repeated_passages.repeated_passages(read_table(spark, data_dir, "documents"))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps if strings of 100 bytes that came before are removed."""
    left = repeated_strings.remove_repeated_strings(read_table(spark, data_dir, "documents"))
    removed = F.col("n_bytes") - F.length("kept")
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page may be used, by the standing policy and the page's aliases."""
    return url_rules.judge_pages(read_table(spark, data_dir, "pages"), url_rules.policy_table(spark))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in a training batch with others of similar length."""
    return packing.pack_batches(read_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives in the shared folder, and what reading those gives back."""
    scratch = Scratch(spark, "archives")
    archives = scratch.keep(warc.write_warc(read_table(spark, data_dir, "pages"), f"{scratch.folder}/warc"), "archives")
    records = warc.read_warc(archives, payloads=False)

    def page(column: str):
        return F.expr(f"try_cast(regexp_extract({column}, '<urn:x-page:(-?[0-9]+)>', 1) as long)")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
