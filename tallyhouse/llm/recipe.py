"""Production settings shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.mixing import Mix, assign_cyclic_weights, mix_sources

# Hold out 20% of the labels from training for model evaluation.
IS_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")


def build_standard_mix(documents: DataFrame) -> Mix:
    """Mix sources to 1.5x the corpus word count, with cyclic weights 3, 1, 2 and up to 2 epochs."""
    return mix_sources(
        documents, assign_cyclic_weights(documents, (3, 1, 2)), budget=1.5, max_epochs=2
    )


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level BPE tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
