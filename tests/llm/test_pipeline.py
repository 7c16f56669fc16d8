"""Test that each stage's output feeds the next stage. The secret and all texts are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.packing import explode_sequence_pieces
from tallyhouse.llm.recipe import get_tokenizer_path
from tallyhouse.llm.tokens import TOKEN_DTYPE
from tallyhouse.plans.workspace import store
from tests.llm.support import make_corpus, make_edge_case_rows, generate_text, words
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_secrets import reference_base_spans
from tests.support.tables import to_multiset, collect_records


def count_packed_documents(sequences) -> Counter:
    """Count the occurrences of each ``(doc_id, text)`` in the packed sequences."""
    pieces_by_doc = defaultdict(dict)
    copies = Counter()
    for piece in collect_records(explode_sequence_pieces(sequences)):
        doc_key = piece["doc_id"], piece["doc_tokens"]
        pieces_by_doc[doc_key][piece["start"]] = np.frombuffer(
            piece["token_ids"], TOKEN_DTYPE
        )
        copies[doc_key] += piece["start"] == 0
    decode = Tokenizer.from_file(get_tokenizer_path()).decode
    counts = Counter()
    for doc_key, pieces in pieces_by_doc.items():
        ids = np.concatenate([pieces[start] for start in sorted(pieces)])
        counts[doc_key[0], decode(ids[:-1])] = copies[doc_key]
    return counts


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_corpus, sample_labels
):
    stage_df = documents = read_table(spark, sample_corpus, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = store(stage(spark, stage_df, sample_corpus))
        assert stage_df.dtypes == documents.dtypes
        stage_outputs.append(collect_records(stage_df))
    non_toxic, deduplicated, redacted, mixed = stage_outputs

    retained_ids = {row["doc_id"] for row in non_toxic}
    # Low-quality documents can be labeled toxic even when no insults remain in the text.
    confusion_matrix = Counter(
        (label["toxic"], doc_id in retained_ids)
        for doc_id, label in sample_labels.items()
        if label["quality"] or not label["toxic"]
    )
    assert confusion_matrix[0, False] < 0.02 * confusion_matrix[0, True]
    assert confusion_matrix[1, True] < 0.2 * confusion_matrix[1, False]

    clusters = brute_force_near_duplicates(
        [(row["doc_id"], row["text"]) for row in non_toxic], 5
    )
    assert to_multiset(deduplicated, "doc_id") == {
        (doc_id,): 1 for doc_id, _, _, is_kept in clusters if is_kept
    }

    assert to_multiset(redacted, "doc_id") == to_multiset(deduplicated, "doc_id")
    secret_free = [row for row in deduplicated if not reference_base_spans(row["text"])]
    assert len(secret_free) < len(deduplicated) and to_multiset(
        secret_free
    ) <= to_multiset(redacted)
    assert not any(reference_base_spans(row["text"]) for row in redacted)
    assert all(row["n_chars"] == len(row["text"]) for row in redacted)

    assert to_multiset(mixed).keys() <= to_multiset(redacted).keys()
    input_words, sampled_words = (
        sum(len(words(row["text"])) for row in rows) for rows in (redacted, mixed)
    )
    assert sampled_words == pytest.approx(1.5 * input_words, rel=0.02)
    sequences = corpus_pipeline.pack(spark, stage_df, sample_corpus)
    assert count_packed_documents(sequences) == to_multiset(mixed, "doc_id", "text")


@pytest.mark.parametrize(
    "rows", [[], [*make_edge_case_rows(), (1, "token=abcdefg"), (2, "TOKEN=ABCDEFG")]]
)
def test_pipeline_handles_empty_and_edge_case_corpora(spark, tmp_path, rows):
    documents = make_corpus(spark, rows).selectExpr("*", "bigint(NULL) AS n_chars")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed = count_packed_documents(corpus_pipeline.run(spark, str(tmp_path)))
    non_blank_docs = {row[:2] for row in rows[:-2] if words(row[1])}
    assert packed.keys() == (
        non_blank_docs | {(1, "token=[REDACTED]")} if rows else set()
    )
    assert packed[9007, generate_text(9007, 30)] == (2 if rows else 0)


def test_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def instrument_stage(name, stage):
        def record_and_run(*args):
            started_stages.append(name)
            if started_stages == ["secrets", "packing"]:
                raise RuntimeError("stopped on purpose")
            return stage(*args)

        return name, record_and_run

    started_stages = []
    stages = dict(corpus_pipeline.STAGES)
    instrumented_stages = [
        instrument_stage(name, stages[name]) for name in ("secrets", "packing")
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", instrumented_stages)
    source = f"{tmp_path}/raw"
    output = f"{tmp_path}/published"
    make_corpus(spark, [(1, "token=abcdefg"), (2, None)]).write.parquet(
        f"{source}/documents.parquet"
    )
    with pytest.raises(RuntimeError, match="on purpose"):
        corpus_pipeline.publish(spark, source, output)
    paths = corpus_pipeline.publish(spark, source, output)
    corpus_pipeline.main(["--source", source, "--output", output])
    assert started_stages == ["secrets", "packing", "packing"]
    assert capsys.readouterr().out.splitlines()[-1] == f"packing\t1\t{paths['packing']}"
    packed = count_packed_documents(spark.read.parquet(paths["packing"]))
    assert packed == {(1, "token=[REDACTED]"): 1, (2, ""): 1}
