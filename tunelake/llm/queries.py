"""Queries that run the text operators on a directory of Parquet tables, one row per document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm import warc
from tunelake.llm.corpus import read_table
from tunelake.llm.credentials import find_secrets
from tunelake.llm.decontamination import find_contamination
from tunelake.llm.exact_dedup import exact_duplicates
from tunelake.llm.mixing import cyclic_weights, plan_mix, word_count
from tunelake.llm.near_dedup import near_duplicates
from tunelake.llm.pii import find_personal_data
from tunelake.llm.repeats import remove_repeats
from tunelake.llm.rows import bytes_or_empty, total_span_length
from tunelake.llm.toxicity import fit_toxicity, score_toxicity
from tunelake.workspace import materialize, new_folder, tidy


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and summarize the result for each document."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        F.length(bytes_or_empty("text")).cast("long").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigram Jaccard similarity of at least 0.8."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle=2, threshold=0.8
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on labeled documents and predict each document's expected severity."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", "severity", "grade", "toxic")


@tidy
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document in a mix with weights 5, 2, 1 and at most 3 epochs."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    plan = plan_mix(
        doc_sizes, cyclic_weights(doc_sizes, (5, 2, 1)), F.col("size"), max_epochs=3
    )
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", sampled_words)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts for the four most common kinds."""
    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(detections, ("email", "ip", "card", "phone"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata."""
    archives = warc.write_pages(
        read_table(spark, data_dir, "pages"), new_folder(spark, "warc")
    )
    return warc.index_records(warc.read_chunks(archives)).select(
        F.col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page_id").cast("long").alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts for the standalone kinds."""
    detections = find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(detections, ("assign", "access", "hex"))


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the `base_kinds` spans, plus all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
