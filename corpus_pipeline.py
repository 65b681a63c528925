"""Turn raw documents into a training mix: drop toxic ones, near duplicates and benchmark leaks, redact, and mix.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. Its result is
checkpointed as Parquet in the shared ``spark.checkpoint.dir``, so losing an executor only requires recomputing some
tasks of a single stage.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.queries import read_corpus_table, toxicity_model
from tillhouse.llm.secrets import redact_secrets
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.session import build_session
from tillhouse.sources.scratch import materialize, scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept, and rows are not deduplicated.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest ID in each cluster of near duplicates.

    Texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. No rows are dropped if the benchmark is empty.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``.

    No rows are dropped, and rows without secrets are unchanged.
    """
    return redact_secrets(docs, length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to rebalance sources, using the input word count as the budget and at most four epochs per source.

    Adds ``epoch``, ``block`` and ``position``, replacing any existing columns with those names. A null source is
    treated as a separate source.
    """
    return mix_sources(docs).rows


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``.

    Empty input produces an empty mix. Consumers should order the result by ``position``.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_folder(spark) as scratch_dir:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
