"""Quality rules whose cutoffs adapt to each language and source. Built-in SQL functions only.

Texts are measured, the signals are sketched per language and source, and the sketches' quartiles
give fences, which are joined back. Fences lie beyond the bulk of a group rather than at a fixed
percentile, so a clean group loses nothing.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.text import quoted
from tallyhouse.llm.corpus import WORD, let
from tallyhouse.llm.quantiles import estimate_quantiles, build_quantile_sketch
from tallyhouse.plans.relations import aggregate, broadcast_if_small, skew_join
from tallyhouse.plans.workspace import counted, store

_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualitySignal:
    """The ratio of two measures of a text. Values too high, or too low if ``two_sided``, fail.

    ``least_spread`` stands in for a smaller interquartile range. Without it, one symbol would fail
    a text in a group where most have none.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> str:
        """SQL for the ratio."""
        return f"try_divide({self.part}, {self.whole})"


@dataclass(frozen=True)
class QualityRules:
    """Two fixed base rules, and fences ``reach`` interquartile ranges beyond the quartiles.

    A group of fewer than ``min_group_size`` texts takes the fences of its whole language, or
    failing that of the whole corpus.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    reach: float = 3.0
    min_group_size: int = 50
    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars", "n_words", 1.0, two_sided=True),
        QualitySignal("symbols", "n_symbols", "word_chars", 0.01),
        QualitySignal("punctuation", "n_punctuation", "word_chars", 0.04),
        QualitySignal("capitals", "n_capitals", "word_chars", 0.08),
        QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.125),
    )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Each row's ``doc_id``, measures, ``base_failed``, failed signals (``outliers``) and ``kept``.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``, and every text once and whole. A null or
    empty text has no words and fails the base rules. A null language or source is a group like any
    other. Repeated rows each count and each get a verdict; a value on a fence passes.
    """
    measured = store(compute_quality_metrics(documents, rules, "doc_id"))
    return apply_quality_rules(
        measured, fences(build_signal_sketches(measured, rules), rules), rules
    ).drop("origin")


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`assess_quality` keeps, with all their columns.

    Texts are measured a second time rather than shuffled to meet their verdicts.
    """
    limits = fences(
        build_signal_sketches(compute_quality_metrics(documents, rules), rules), rules
    )
    judged = apply_quality_rules(
        compute_quality_metrics(documents, rules, "struct(*) AS row"), limits, rules
    )
    return judged.filter("kept").select("row.*")


def compute_quality_metrics(
    documents: DataFrame, rules: QualityRules, *carried: str
) -> DataFrame:
    """The carried expressions, each text's ``origin`` (language and source) and its measures."""
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": _char_count_sql(r"[#*$%&|<>]"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql("words"),
        "n_lines": "size(lines)",
        "n_capitals": _char_count_sql(r"\p{Lu}"),
        "n_punctuation": _char_count_sql(r"\p{P}"),
    }
    measures = let(
        f"struct({', '.join(f'bigint({count}) AS {name}' for name, count in counts.items())})",
        body="coalesce(text, '')",
        words=f"regexp_extract_all(body, {WORD}, 0)",
        lines=f"filter(split(body, '\\n'), line -> line RLIKE {WORD})",
    )
    # Behind a generator, the measures are not computed again for each filter on them.
    measured = documents.selectExpr(
        *carried, "struct(lang, source) AS origin", f"inline_outer(array({measures}))"
    )
    repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return measured.selectExpr(
        "*", f"n_words < {rules.min_words} OR {repetitive} AS base_failed"
    )


def build_signal_sketches(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """A quantile sketch per ``origin`` and ``signal``, over the texts that pass the base rules."""
    values = ", ".join(
        f"{quoted(signal.name)}, {signal.value}" for signal in rules.signals
    )
    signals = measured.filter("NOT base_failed").selectExpr(
        "origin", f"stack({len(rules.signals)}, {values}) AS (signal, value)"
    )
    return build_quantile_sketch(signals, ["origin", "signal"], "value")


def fences(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Per ``origin``, a map ``fences`` from each signal to its ``low`` and ``high`` limit.

    ``sketches`` may be a union of the sketches of several deliveries.
    """
    scopes = (
        "struct(0 AS breadth, origin.lang AS lang, origin.source AS source),"
        " struct(1 AS breadth, origin.lang AS lang, NULL AS source),"
        " struct(2 AS breadth, NULL AS lang, NULL AS source)"
    )
    scoped = store(sketches).selectExpr("*", f"explode(array({scopes})) AS scope")
    quartiles = estimate_quantiles(scoped, ["scope", "signal"], lower=0.25, upper=0.75)
    floors = ", ".join(
        f"{quoted(signal.name)}, {signal.least_spread}D" for signal in rules.signals
    )
    margin = f"{rules.reach}D * greatest(upper - lower, map({floors})[signal])"
    limits = f"struct(lower - {margin} AS low, upper + {margin} AS high)"
    per_scope = aggregate(
        quartiles.filter(f"weight >= {rules.min_group_size} OR scope.breadth = 2"),
        ["scope"],
        f"map_from_entries(collect_list(struct(signal, {limits}))) AS fences",
    )
    offered = skew_join(
        scoped.select("origin", "scope").distinct(), per_scope, "scope", "inner"
    )
    return aggregate(offered, ["origin"], "min_by(fences, scope.breadth) AS fences")


def apply_quality_rules(
    measured: DataFrame, limits: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add ``outliers`` and ``kept``. An origin without fences is held to the base rules alone."""
    verdicts = []
    for signal in rules.signals:
        name = quoted(signal.name)
        too_low = f" OR {signal.value} < fences[{name}].low" if signal.two_sided else ""
        verdicts.append(
            f"IF({signal.value} > fences[{name}].high{too_low}, {name}, NULL)"
        )
    return (
        skew_join(measured, broadcast_if_small(*counted(limits)), "origin")
        .selectExpr(
            "* EXCEPT (fences)",
            f"array_compact(array({', '.join(verdicts)})) AS outliers",
        )
        .selectExpr("*", "NOT base_failed AND size(outliers) = 0 AS kept")
    )


def _char_count_sql(kind: str) -> str:
    return f"length(array_join(regexp_extract_all(body, {quoted(kind + '+')}, 0), ''))"


def _repeated_word_count_sql(words: str) -> str:
    """How many words lie in a window that occurs twice. Sorting brings equal windows together."""
    window = ", ".join(f"{words}[at + {step}]" for step in range(_WINDOW_WORDS))
    firsts = f"slice({words}, 1, greatest(size({words}) - {_WINDOW_WORDS - 1}, 0))"
    twinned = "one.gram IN (get(sorted, at - 1).gram, get(sorted, at + 1).gram)"
    uncovered = f"least({_WINDOW_WORDS}, get(starts, at + 1) - start)"
    covered = let(
        f"aggregate(transform(starts, (start, at) -> {uncovered}), 0, (sum, more) -> sum + more)",
        sorted="sort_array(transform(grams, (gram, at) -> struct(gram AS gram, at AS start)))",
        starts=f"sort_array(filter(sorted, (one, at) -> {twinned}).start)",
    )
    return let(
        f"IF(size(array_distinct(grams)) = size(grams), 0, {covered})",
        grams=f"transform({firsts}, (word, at) -> concat_ws(' ', {window}))",
    )
