"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Retained
rows keep all their columns. Filters apply to whole documents and treat null text as empty, so all
null and empty texts deduplicate to a single row, as do duplicate rows. A null source counts as its
own source, null ids sort last, and empty input produces an empty mix.

To write the mix for a corpus: `spark-submit corpus_pipeline.py <corpus dir> <new output dir>`.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tunelake.llm.corpus import read_table
from tunelake.llm.decontamination import drop_contaminated
from tunelake.llm.exact_dedup import drop_exact_duplicates
from tunelake.llm.mixing import cyclic_weights, mix_documents, word_count
from tunelake.llm.near_dedup import drop_near_duplicates
from tunelake.llm.toxicity import drop_toxic, fit_toxicity
from tunelake.workspace import materialize, tidy


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus's labelled documents."""
    train_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(train_docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, shingle=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and `epoch`, cycling source weights through 5, 2, 1."""
    return mix_documents(
        docs, cyclic_weights(docs, (5, 2, 1)), word_count(), max_epochs=3
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    corpus, output = sys.argv[1:]
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), corpus
    ).write.parquet(output)
