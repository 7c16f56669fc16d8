"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four preserve the document
columns; the last returns sequences of token IDs.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm import recipe
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.secrets import redact_secrets
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity
from tallyhouse.plans.workspace import store
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.files import Folder
from tallyhouse.sources.run import Run


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on labels in ``sf_dir``. No-op without labels."""
    return drop_toxic(
        docs, fit_toxicity(docs, recipe.read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicates.

    Clustering uses five-word shingles and a similarity threshold of 0.8. Null and empty texts never
    match other documents, so they are kept, once per ID.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard data mix, excluding those with no words."""
    return recipe.build_standard_mix(docs).whole_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row exactly once, duplicates included, into sequences of 1,024 token IDs."""
    return pack_documents(docs, recipe.get_tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, source: str, output: str) -> dict[str, str]:
    """Run all stages, publish their results to ``output`` and return the Parquet path of each.

    Each stage commits atomically. A rerun with the same directories resumes after the last
    completed stage; a different source recomputes every stage.
    """
    pipeline_run = Run(spark, None, output)
    source_uri = Folder(spark, source).uri
    docs = read_table(spark, source, "documents")
    paths = {}
    for name, stage in STAGES:
        snapshot = pipeline_run.step(
            name, partial(_run_stage, name, stage, docs, source), source_uri
        )
        (paths[name],) = snapshot.paths(name)
        docs = spark.read.parquet(paths[name])
    return paths


def _run_stage(
    name: str, stage: Callable, docs: DataFrame, source: str, snapshot: Bank
) -> Changes:
    return Changes(replace={name: stage(snapshot.spark, docs, source)})


def main(argv: Sequence[str] | None = None) -> None:
    """Publish a corpus from the command line and print each stage's row count and path."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--source", required=True, help="holds documents and labels as Parquet"
    )
    parser.add_argument(
        "--output", required=True, help="takes the result of every stage"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    for name, path in publish(spark, args.source, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
