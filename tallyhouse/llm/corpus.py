"""Projections and SQL fragments shared by the corpus operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import quoted
from tallyhouse.plans.relations import top_n_per_group

# A word is a sequence of characters other than ASCII whitespace.
WORD = quoted(r"[^\x20\x09-\x0D]+")

# Composite key that distinguishes documents with duplicate or null ids. Sorts by id, nulls last.
DOCUMENT_KEY = (
    "named_struct('anonymous', doc_id IS NULL, 'doc_id', CAST(doc_id AS long),"
    " 'text_hash', xxhash64(text))"
)

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``directory``."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a size.

    With Spark's default, each task's Arrow buffers use over 100 MB of off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4000000")


def select_texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra expressions for processing in Python workers.

    Null text becomes an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    limit_arrow_batch_size(documents.sparkSession)
    return documents.selectExpr(
        "CAST(doc_id AS long) AS doc_id",
        "make_valid_utf8(coalesce(text, '')) AS text",
        *extra_exprs,
    )


def deduplicate_by_key(documents: DataFrame, key: str) -> DataFrame:
    """Return each distinct ``key`` with one deterministically chosen record as a ``row`` struct."""
    keyed_df = documents.selectExpr(
        f"{key} AS key",
        "struct(*) AS row",
        "xxhash64(string(struct(* EXCEPT (text)))) AS rest",
    )
    return top_n_per_group(keyed_df, 1, "key", "rest").select("key", "row")


def repeated(df: DataFrame, times: str, index_col: str) -> DataFrame:
    """Replicate each row ``times`` times, with a zero-based index in ``index_col``.

    Indices are generated in chunks to avoid building one large array.
    """
    chunk_size = 1 << 16
    chunks_df = df.filter(f"{times} > 0").selectExpr(
        "*", f"explode(sequence(0L, {times} - 1, {chunk_size}L)) AS _from"
    )
    indices = f"sequence(_from, least(_from + {chunk_size}, {times}) - 1)"
    return chunks_df.selectExpr(
        "* EXCEPT (_from)", f"explode({indices}) AS {index_col}"
    )


def let(body: str, /, **bindings: str) -> str:
    """Return SQL that evaluates each binding once, in order, then ``body`` with them in scope.

    An intermediate column is not enough: the optimizer may inline it into a lambda, where it would
    be re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its code, so each worker loads and caches it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, model: object) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
