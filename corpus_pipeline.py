"""Build shuffled training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output, and the corpus directory, which also contains the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns. Null and empty texts
pass the three filters but are dropped during mixing because they contain no words. Long texts are not truncated,
duplicate rows are removed, extra columns are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.llm.corpus import Corpus
from platbook.llm.decontamination import drop_leaks
from platbook.llm.mixing import assign_cyclic_weights, apply_mix, plan_mix
from platbook.llm.near_duplicates import drop_near_duplicates
from platbook.llm.sharding import shuffle_into_shards
from platbook.llm.toxicity import drop_toxic, fit_toxicity
from platbook.sources.outputs import Output
from platbook.sources.workspace import resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a compression-based toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, Corpus(spark, sf_dir).read("labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, Corpus(spark, sf_dir).read("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 1.5x the total word count, cycling source weights 3, 1, 2 and using each document at most twice."""
    mixed = apply_mix(
        docs,
        plan_mix(
            docs, assign_cyclic_weights(docs, (3, 1, 2)), volume=1.5, max_epochs=2
        ),
    )
    return (
        mixed.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Randomly assign each row to one of eight shards, adding its ``shard`` and its ``slot`` within that shard."""
    return shuffle_into_shards(docs, shards=8).sortWithinPartitions("shard", "slot")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, write each stage's output as Parquet, and return the final output.

    The final output is partitioned by shard. Rerunning with the same ``output_dir`` resumes the pipeline after
    the last completed stage.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = Corpus(spark, sf_dir).spread("documents")
    for name, stage in STAGES:
        output = Output(
            spark,
            f"{output_root}/{name}",
            partition_by=["shard"] if stage is shard else [],
        )
        docs = (
            output.read_newest()
            if output.parts()
            else output.write(stage(spark, docs, sf_dir))
        )
    return docs
