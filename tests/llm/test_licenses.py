"""Test license detection against a brute-force search and on deliberately reworded notices."""

import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.license_texts import (
    BASE_PHRASES,
    NOTICES,
    TEMPLATES,
    LicenseTemplate,
)
from tallyhouse.llm.licenses import find_licenses
from tests.llm.support import (
    make_corpus,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
)
from tests.support.tables import (
    to_multiset,
    collect_by_key,
    get_physical_plan,
    collect_records,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_phrase_search(text: str | None) -> tuple[int, list[int], list[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    return len(words), [start for start, _ in matches], [label for _, label in matches]


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(4)
    fragments = (
        "CC-|by |cc BY\n|ALL rights_|reserved.|General Public |license |é".split("|")
    )
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
    rows += make_edge_case_rows() + [(500, "cc by " * 3000)]
    matches_df = find_licenses(make_corpus(spark, rows), BASE_PHRASES).select(
        "doc_id", "n_words", "licenses.start", "licenses.label"
    )
    expected = (
        dict(enumerate((row[0], *reference_phrase_search(row[1])))) for row in set(rows)
    )
    assert to_multiset(matches_df) == to_multiset(expected)
    assert collect_records(find_licenses(make_corpus(spark, []))) == []


def test_matches_shifted_by_small_edits_merge_into_one_span(spark):
    notice = [f"term{i}" for i in range(40)]
    texts = {
        0: notice * 2,
        1: [
            *notice[:10],
            "a",
            "b",
            "c",
            *notice[10:20],
            *notice[22:30],
            "other",
            *notice[31:],
        ],
        2: notice[:20],
        3: notice[20:] + notice[:20],
        4: notice[:20] + ["far"] * 30 + notice[20:],
    }
    rows = [
        (doc_id, f"{generate_text(0, 7)} {' '.join(words)} end")
        for doc_id, words in texts.items()
    ]
    matches_df = find_licenses(
        make_corpus(spark, rows), [LicenseTemplate("own", " ".join(notice), 0.7)]
    )
    spans_df = matches_df.selectExpr("doc_id", "inline(licenses)")
    assert to_multiset(spans_df, "doc_id", "start", "end", "similarity") == {
        (0, 7, 47, 1.0): 1,
        (0, 47, 87, 1.0): 1,
        (1, 7, 48, 37 / 41): 1,
    }


def test_detects_standard_notices_in_comments_with_one_word_changed(spark):
    rows = [
        (
            doc_id,
            "/* " + re.sub(r" \w+ ", " changed\n * ", notice.text.upper(), count=1),
        )
        for doc_id, notice in enumerate(NOTICES)
    ]
    matches_df = find_licenses(make_corpus(spark, rows), NOTICES).select(
        "doc_id", "licenses.label"
    )
    assert collect_by_key(matches_df, "doc_id", "label") == {
        n: [notice.label] for n, notice in enumerate(NOTICES)
    }


def test_later_clauses_match_only_their_own_license(spark):
    warranty = (
        'The software is provided "as is", without warranty of any kind, express or implied,'
        " including but not limited to the warranties of merchantability, fitness for a particular"
        " purpose and noninfringement."
    )
    disclaimer = warranty + (
        " In no event shall the {} be liable for any claim, damages or other liability, whether in"
        " an action of contract, tort or otherwise, arising from, out of or in connection with the"
        " software or the use or other dealings in the software."
    )
    # The copyright holder is fictional.
    bsd = (
        "This software is provided by Nobody Ltd ``as is'' and any express or implied warranties,"
        " including, but not limited to, the implied warranties of merchantability and fitness for"
        " a particular purpose are disclaimed."
    )
    isc = (
        'The software is provided "as is" and Nobody Ltd disclaims all warranties with regard to'
        " this software including all implied warranties of merchantability and fitness."
    )
    waiver = (
        "Affirmer makes the Waiver for the benefit of each member of the public at large and to the"
        " detriment of Affirmer's heirs and successors"
    )
    dedication = (
        "We make this dedication for the benefit of the public at large and to the detriment of our"
        " heirs and successors."
    )
    notice_texts = {notice.label: notice.text for notice in NOTICES}
    cases = [
        ("bsd", bsd),
        ("cc0", waiver),
        ("isc", isc),
        ("mit", warranty),
        ("mit", disclaimer.format("authors or copyright holders")),
        ("mit", f"{notice_texts['mit']} {disclaimer.format('authors')}"),
        ("unlicense", dedication),
        ("unlicense", disclaimer.format("authors")),
        ("unlicense", f"{notice_texts['unlicense']} {warranty}"),
    ]
    rows = [
        (n, f"{generate_text(n, 9)} {text} end") for n, (_, text) in enumerate(cases)
    ]
    matches_df = find_licenses(make_corpus(spark, rows + make_edge_case_rows()[:3]))
    labels_df = matches_df.selectExpr(
        "doc_id", "explode(array_distinct(licenses.label)) AS label"
    )
    assert to_multiset(labels_df, "doc_id", "label") == {
        (n, label): 1 for n, (label, _) in enumerate(cases)
    }


def test_detects_individual_notice_sentences_with_one_word_changed(spark):
    unshared_templates = [
        template
        for template in TEMPLATES
        if template.min_similarity < 1 and not template.is_shared
    ]
    # The license wording is deliberately altered for this test.
    rows = [
        (n, re.sub(r" \w+ ", " changed ", template.text, count=1))
        for n, template in enumerate(unshared_templates)
    ]
    matches_df = find_licenses(make_corpus(spark, rows))
    labels_df = matches_df.selectExpr(
        "doc_id", "array_distinct(licenses.label) AS labels"
    )
    assert collect_by_key(labels_df, "doc_id", "labels") == {
        n: [template.label] for n, template in enumerate(unshared_templates)
    }


def test_license_query_reports_base_phrases_and_additional_labels(
    spark, sample_corpus, sample_texts
):
    labels_df = queries.license_labels(spark, sample_corpus)
    plan = get_physical_plan(labels_df)
    assert not re.search("Python|Arrow", plan) and plan.count("FileScan") == 1
    rows_by_id = {row["doc_id"]: row for row in collect_records(labels_df)}
    assert rows_by_id.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        row, (n_words, starts, labels) = rows_by_id[doc_id], reference_phrase_search(
            text
        )
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert list(row.values())[1:6] == [
            n_words,
            len(starts),
            *start_bounds,
            ",".join(sorted({*labels})),
        ]
        assert {*labels} <= {*row["labels"].split(",")}
        assert ("mit" in row["labels"]) >= ("MIT License" in text)
        assert row["score"] == bool(row["labels"])
