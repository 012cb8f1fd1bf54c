"""Jobs over the corpus tables of a data folder, each running one operator over all documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    byte_bpe,
    contamination,
    fill_in_middle,
    language,
    licenses,
    near_duplicates,
    quality,
    secrets,
    sharding,
    surrogates,
    toxicity,
    warc,
)
from basketry.operators.joins import bounded
from basketry.sources.storage import cut_lineage, new_work_dir
from basketry.sources.tables import read_table

TOXIC_FROM = 0.3


def _held_out() -> Column:
    """A quarter of the documents, kept from every model so that its answers can be judged; none without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~_held_out())
    scored = toxicity.score(docs, toxicity.fit(docs, labels), ["doc_id"])
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", predicted.alias("predicted"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that also stand in the benchmark, and whether they are too many."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return contamination.benchmark_hits(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.filter(~_held_out()))
    found = language.identify(docs, model, ["doc_id"])
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "lang_shares")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of what they decode to."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks, ["doc_id"])
    return byte_bpe.decode(encoded, ranks, digests=True)


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets by kind, as counts and as lists of their places."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"), keep=["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *(count(kind) for kind in ("assign", "access", "hex")),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


#: Shards that the documents lie in, by id, and shards that they are moved to.
OLD_SHARDS, NEW_SHARDS = 16, 24


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the documents from 16 shards to 24 of nearly equal bytes, and tell every document's place.

    The changed shards are written to a new work folder, and their rows are read from there.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 8).cast("long")
    old_shard = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(OLD_SHARDS)).cast("int")
    docs = read_table(spark, data_dir, "documents").withColumns({"size": size, "old_shard": old_shard})
    moved = sharding.reshard(docs, "doc_id", "size", "old_shard", NEW_SHARDS)
    folder = new_work_dir(spark, "shards")
    changed = sharding.rewrite_shards(moved, "old_shard", folder)
    placed = spark.read.schema(moved.schema).parquet(folder)
    if len(changed) < NEW_SHARDS:
        placed = placed.unionByName(moved.filter(~F.col("new_shard").isin(changed)))
    return placed.select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("new_shard").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"), ["doc_id"])
    names = F.array_sort(F.array_distinct(F.transform("licenses", lambda found: found["license"])))
    return found.select("doc_id", F.size("licenses").alias("n_notices"), names.alias("names"), "licenses")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality counts, and whether it is kept."""
    judged = quality.judge(read_table(spark, data_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "lang", "source")


def pseudonymized_documents(spark: SparkSession, data_dir: str, secret_key: str = "documents") -> DataFrame:
    """Every document with surrogates in place of personal data. Pass a ``secret_key`` of your own."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.pseudonymize(docs, secret_key)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text got back from it."""
    docs = read_table(spark, data_dir, "documents")
    cut = fill_in_middle.fill_in_middle(docs, keep=["doc_id"])
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, and tell what stands there of each: its payload, or the page that has the same."""
    pages = read_table(spark, data_dir, "pages")
    folder = new_work_dir(spark, "archives")
    warc.write_archives(pages, folder)
    size = F.octet_length("payload").cast("long").alias("payload_bytes")
    page = F.col("key").cast(pages.schema["page_id"].dataType).alias("page_id")
    records = cut_lineage(warc.read_archives(spark, folder).select(page, "record_id", "record_type", "refers_to", "payload_digest", size))
    origins = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("origin"), F.col("payload_bytes").alias("origin_bytes")
    )
    return records.join(bounded(origins), "refers_to", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "origin_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("origin").alias("refers_to"),
    )
