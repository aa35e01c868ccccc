"""Filter documents with a short-circuiting cascade of quality rules.

A sample is profiled to estimate the cost of each measure and the selectivity of each rule. Rules
then run in descending order of rejections per unit cost, each on only the texts that passed the
earlier rules. The order affects performance but never changes which documents are kept.
"""

import math
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.llm.tasks import (
    make_sliced_udf,
    ship_package,
    iter_slices,
    to_struct_array,
    sanitize_text,
)
from monthfold.llm.words import (
    Words,
    distinct,
    arrow_to_numpy,
    run_sums,
    binary_to_runs,
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _count_symbols(texts: pa.Array) -> np.ndarray:
    content, lengths = binary_to_runs(texts, np.uint8)
    symbol_offsets = np.flatnonzero(_IS_SYMBOL[content])
    return np.diff(np.searchsorted(symbol_offsets, np.cumsum(lengths)), prepend=0)


def _non_blank_lines(texts: pa.Array) -> Words:
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    has_word = ~arrow_to_numpy(pc.ascii_is_space(lines.vocabulary))[lines.codes]
    return Words(
        lines.vocabulary, lines.codes[has_word], run_sums(has_word, lines.lengths)
    )


def _count_duplicate_lines(lines: Words) -> np.ndarray:
    distinct_line_text_ids = distinct(lines.owners << 32 | lines.codes) >> 32
    return lines.lengths - np.bincount(
        distinct_line_text_ids, minlength=len(lines.lengths)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    # Group trigrams one word at a time, pruning singleton groups before comparing the next word.
    trigram_ends = np.flatnonzero(words.places >= 2)
    group_ids = words.owners[trigram_ends]
    for offset in range(3):
        group_keys = group_ids << 32 | words.codes[trigram_ends - offset]
        _, group_ids, counts = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        is_repeated = counts[group_ids] > 1
        trigram_ends = trigram_ends[is_repeated]
        group_ids = group_ids[is_repeated]
    covered = np.zeros(len(words.codes), bool)
    covered[trigram_ends] = covered[trigram_ends - 1] = covered[trigram_ends - 2] = True
    return run_sums(covered, words.lengths)


def _count_words_with_letters(words: Words) -> np.ndarray:
    return words.total(pc.match_substring_regex(words.vocabulary, r"\pL"))


# Maps each measure to its input and the function that computes it.
MEASURES: dict[str, tuple[str, Callable]] = {
    "words": ("text", Words.of),
    "lines": ("text", _non_blank_lines),
    "n_chars": ("text", lambda texts: arrow_to_numpy(pc.utf8_length(texts))),
    "n_symbols": ("text", _count_symbols),
    "n_lines": ("lines", lambda lines: lines.lengths),
    "n_dup_lines": ("lines", _count_duplicate_lines),
    "n_words": ("words", lambda words: words.lengths),
    "word_chars": (
        "words",
        lambda words: words.total(pc.utf8_length(words.vocabulary)),
    ),
    "n_upper_words": (
        "words",
        lambda words: words.total(pc.utf8_is_upper(words.vocabulary)),
    ),
    "n_letter_words": ("words", _count_words_with_letters),
    "n_repeat_words": ("words", _count_repeated_words),
}


class _Measures(dict):
    """Lazily computed, cached measures for a batch of texts."""

    def __missing__(self, name: str):
        source, compute = MEASURES[name]
        self[name] = compute(self[source])
        return self[name]

    def only(self, mask: np.ndarray) -> "_Measures":
        return _Measures(
            (name, value[mask] if isinstance(value, np.ndarray) else value.filter(mask))
            for name, value in self.items()
        )


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose `measure`, or its ratio to `per`, is below `least` or above `most`."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def rejects(
        self, measures: Mapping[str, np.ndarray] | DataFrame
    ) -> np.ndarray | Column:
        value = measures[self.measure]
        denominator = measures[self.per] if self.per else 1
        too_low = value < (self.least or 0) * denominator
        return (
            too_low
            if self.most is None
            else too_low | (value > self.most * denominator)
        )

    @property
    def needs(self) -> set[str]:
        return _with_dependencies([self.measure, self.per])


TOO_SHORT = Rule("too_short", "n_words", least=50)
REPETITIVE = Rule("repetitive", "n_repeat_words", per="n_words", most=0.5)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", "n_symbols", per="n_chars", most=0.03),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    Rule("capitals", "n_upper_words", per="n_words", most=0.5),
    Rule("few_letters", "n_letter_words", per="n_words", least=0.7),
)


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: seconds spent per measure and text counts per set of failed rules."""

    seconds: Mapping[str, float]
    failures: Mapping[frozenset[str], float]

    def order(self, rules: Sequence[Rule], paid: Iterable[str] = ()) -> list[Rule]:
        """Order rules greedily by remaining texts rejected per unit of marginal cost.

        A measure has no marginal cost if an earlier rule requires it or it is listed in `paid`.
        """
        pending, computed, remaining, ordered = (
            [*rules],
            _with_dependencies(paid),
            dict(self.failures),
            [],
        )

        def priority(rule: Rule) -> tuple[float, float]:
            n_rejected = sum(
                count for failed, count in remaining.items() if rule.name in failed
            )
            cost = sum(self.seconds.get(name, 0) for name in rule.needs - computed)
            return (n_rejected / cost if cost else math.inf), -cost

        while pending:
            ordered.append(best := max(pending, key=priority))
            pending.remove(best)
            computed |= best.needs
            remaining = {
                failed: count
                for failed, count in remaining.items()
                if best.name not in failed
            }
        return ordered


def profile_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> RuleProfile:
    """Run every rule on a random sample of about `sample_size` documents, timing each measure."""
    ship_package(documents.sparkSession)
    required_measures = [
        name for name in MEASURES if any(name in rule.needs for rule in rules)
    ]

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = Counter()
        for texts in (
            batch[0][part] for batch in batches for part in iter_slices(batch[0])
        ):
            measures = _Measures(text=texts)
            for name in required_measures:
                start = time.perf_counter()
                measures[name]
                stats["seconds", (name,)] += time.perf_counter() - start
            for rejections in zip(*(rule.rejects(measures) for rule in rules)):
                stats[
                    "failures",
                    tuple(r.name for r, failed in zip(rules, rejections) if failed),
                ] += 1
        rows = [
            {"kind": k, "names": names, "amount": n} for (k, names), n in stats.items()
        ]
        fields = {
            "kind": pa.string(),
            "names": pa.list_(pa.string()),
            "amount": pa.float64(),
        }
        yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    fraction = min(1.0, sample_size / max(documents.count(), 1))
    sample = (
        documents.select("text").sample(fraction, seed=0).select(sanitize_text("text"))
    )
    partition_stats = sample.mapInArrow(
        profile_partition, "kind string, names array<string>, amount double"
    )
    # Collects only one row per measure and per combination of failed rules in the sample.
    totals = partition_stats.groupBy("kind", "names").sum("amount").collect()
    return RuleProfile(
        {names[0]: amount for kind, names, amount in totals if kind == "seconds"},
        {
            frozenset(names): amount
            for kind, names, amount in totals
            if kind == "failures"
        },
    )


def run_cascade(
    texts: pa.Array, rules: Sequence[Rule], report: Sequence[str] = ()
) -> pa.Array:
    """Return the measures in `report` and the first failed rule for each text in a batch."""
    measures = _Measures(text=texts)
    reported = {name: measures[name].astype(np.int64) for name in report}
    rejected_by = np.full(len(texts), None)
    remaining_indices = np.arange(len(texts))
    for rule in rules:
        if len(remaining_indices) and (rejected := rule.rejects(measures)).any():
            rejected_by[remaining_indices[rejected]] = rule.name
            remaining_indices, measures = remaining_indices[~rejected], measures.only(
                ~rejected
            )
    return to_struct_array(**reported, rejected_by=pa.array(rejected_by, pa.string()))


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add a column for each measure in `report`, plus `rejected_by` and `kept`.

    `rejected_by` is the first rule that the text failed. If it would fail several, the reported rule
    depends on the profiling timings. Null text is treated as empty, with 0 for every measure.
    Duplicate rows get the same result, and existing columns with the same names are overwritten.
    Values exactly at a threshold pass. Texts are never truncated, and empty input produces no rows.
    """
    cascade = profile_rules(documents, rules, sample_size).order(rules, paid=report)
    evaluate_batch = partial(run_cascade, rules=cascade, report=report)
    schema = "".join(f"{name} bigint, " for name in report) + "rejected_by string"
    result = make_sliced_udf(documents.sparkSession, evaluate_batch, schema)(
        sanitize_text("text")
    )
    new_columns = {name: result[name] for name in (*report, "rejected_by")}
    return documents.withColumns(new_columns | {"kept": result["rejected_by"].isNull()})


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged. No rows are shuffled."""
    wrapped = documents.select("text", F.struct("*").alias("row"))
    return evaluate_quality(wrapped, rules).filter("kept").select("row.*")


def _with_dependencies(names: Iterable[str | None]) -> set[str]:
    measures = {name for name in names if name}
    return (measures | {MEASURES[name][0] for name in measures}) - {"text"}
