"""The corpus pipeline: from raw documents to clean, tokenized text.

Each stage takes the documents that the one before kept, as ``(spark, docs, data_dir)``,
and its result is written before the next one reads it. All but the last return
documents with their usual columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import byte_bpe, contamination, language, near_duplicates, secrets
from basketry.llm.rows import numbered
from basketry.operators.joins import bounded
from basketry.sources.storage import cut_lineage, new_work_dir
from basketry.sources.tables import read_table

#: Stands in texts where a secret was.
SECRET_MARK = "[secret]"


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers are in ``dropped``."""
    return numbered(docs).join(bounded(cut_lineage(dropped.select("_row"))), "_row", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be determined: those without any letter.

    If no document has a language to learn from, all are kept.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs
    found = language.identify(numbered(docs), model, ["_row"])
    return _without(docs, found.filter(F.col("lang_pred") == language.UNDETERMINED))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    keyed = numbered(docs).select(F.struct("doc_id", "_row").alias("key"), "text")
    groups = near_duplicates.near_duplicate_groups(keyed, "key", shingle_words=3, max_bits=3)
    return _without(docs, groups.filter("key != component_id").select("key._row"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    hits = contamination.benchmark_hits(numbered(docs), read_table(spark, data_dir, "benchmark"), "_row")
    return _without(docs, hits.filter(contamination.contaminated()))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay."""
    found = secrets.find_secrets(docs.withColumn("_text", F.col("text")), "_text", docs.columns, mark=SECRET_MARK)
    changed = {"text": F.coalesce("redacted", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("redacted").isNull(), F.col("n_chars")).otherwise(F.length("redacted"))
    return found.withColumns(changed).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``tokens``, the ids of each text."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"pipeline-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
