"""Detect the licence each file declares or inherits from the nearest ancestor licence file.

Passages are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and
bigrams, computed as a join on terms. The prefilter drops only passages with too few template terms
to reach the threshold, and passages are deduplicated so that a shared header is matched once.
Inheritance is resolved by joining each distinct directory's ancestors to the licensed directories.

Reporting the wrong licence is worse than reporting none, and one word can change the licence while
barely affecting similarity. A passage therefore only matches templates with the same licence names,
versions and negations, and a declaration that matches none is reported as unrecognised.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_dataframe
from monthfold.llm.license_templates import (
    LICENSE_KEYWORDS,
    PROPRIETARY,
    standard_templates,
)
from monthfold.llm.tasks import checkpoint_to_storage, sanitize_text
from monthfold.operators.skew import join_skewed
from monthfold.operators.statements import holds

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^(\w+[-_])?((un)?licen[sc]e|copying)([-_][\w-]+(\.\d+)?)?"
    r"(\.(txt|md|rst|lesser|lib|apache|bsd|mit))?$"
)
_COPYRIGHT_LINE_PATTERN = (
    r"(?im)^[^\p{L}\n]*copyright +(\(c\)|©|\d{4})[^\n]{0,120}?(\.(?=\s)|$)"
)
# Delimiters for comment blocks, paragraphs, and lines or sentences, respectively.
_PASSAGE_DELIMITERS = [
    r"\n[ \t\r]*\n",
    r"\n[^\p{L}\p{N}\n]*\n",
    r"\n|(?<=[.!?]) +(?=\p{Lu})",
]
# Phrases that indicate a licence declaration, regardless of the licence.
_DECLARATION_PATTERN = (
    r"(?im)licen[sc](ed\s+under|e-identifier:)|^[^\p{L}\n]{0,20}licen[sc]e: *\S"
    r"|(released|distributed) under [^.\n]{0,80}licen[sc]e"
)
# Terms that must be identical in a passage and its template, matched on space-joined tokens.
_KEY_TERMS_PATTERN = (
    r"(?<=spdx license identifier ).+|\b(?:library(?= general)|(?<=version |v )\d[\d.]*|\d+\.\d+"
    r"|\d(?= clause)|(?:not|never|no longer)(?= (?:\w+ )?(?:licensed|released|distributed) under)"
    rf"|{'|'.join(LICENSE_KEYWORDS)})\b"
)
# Licence files mention other licences, so passages in their body need this higher similarity.
_QUOTE_THRESHOLD = 0.9
# Two licences are treated as tied when the ratio of their evidence scores is at least this value.
_NEAR_TIE_RATIO = 0.97
_OUTPUT_COLUMNS = [
    "doc_id",
    "repo",
    "path",
    "license",
    "origin",
    "license_path",
    "similarity",
]


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.65,
) -> DataFrame:
    """Return the effective licence for each input row of `doc_id`, `repo`, `path` and `text`.

    `origin` is "declared" if any passage matches a template with a `similarity` of at least
    `threshold`. Matches are ranked by evidence score, with a standalone "All rights reserved" last.
    Otherwise `origin` is "inherited" if there is a licence file in the same or an ancestor directory
    (`license_path` is the nearest), or "none". Within a directory, recognised licence files take
    precedence, and ties are broken by path.

    A licence file is classified by its full text, its title and any near-verbatim passages. If none
    match, it is reported as NOASSERTION, which blocks inheritance from parent directories. Any file
    with an unknown declaration or a near tie between two licences is also reported as NOASSERTION.

    Null text is treated as empty, and rows without a repo or path are excluded from inheritance.
    Duplicate rows are preserved and extra columns are ignored. Texts are never truncated, and empty
    input returns no rows.
    """
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    parsed_files = files.select(
        *("doc_id", "repo", "path"),
        sanitize_text("text").alias("text"),
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "directory"
        ),
        holds(
            F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN)
        ).alias("governs"),
    )
    templates = templates or standard_templates()
    template_terms = _term_frequencies(
        _build_templates_df(files.sparkSession, templates)
    )
    vocabulary = sorted({row.term for row in template_terms.collect()})
    passages = _candidate_passages(
        F.col("text"), F.col("governs"), vocabulary, threshold
    )
    scan_columns = {
        "file": F.monotonically_increasing_id(),
        "passages": passages,
        "declares": F.col("text").rlike(_DECLARATION_PATTERN),
    }
    scanned = checkpoint_to_storage(parsed_files.withColumns(scan_columns).drop("text"))

    file_passages = scanned.select("file", F.inline("passages")).withColumn(
        "key", F.unhex(F.md5("text"))
    )
    distinct_passages = file_passages.select("key", "text").distinct()
    passage_matches = checkpoint_to_storage(
        match_passages(distinct_passages, templates, threshold)
    )
    file_matches = join_skewed(file_passages.drop("text"), passage_matches, ["key"])
    best_matches = _select_by_evidence(
        file_matches.filter(F.col("similarity") >= F.col("needed")), "file"
    )
    # A declaration is still unrecognised if the only match is "All rights reserved".
    has_unknown_declaration = F.col("declares") & ~holds(
        F.col("license") != PROPRIETARY
    )
    is_unrecognised = has_unknown_declaration | (F.col("governs") & F.isnull("license"))
    classified = checkpoint_to_storage(
        scanned.join(best_matches, "file", "left").select(
            *("doc_id", "repo", "path", "directory", "governs"),
            F.when(~is_unrecognised, F.col("similarity")).alias("similarity"),
            F.when(is_unrecognised, UNRECOGNISED)
            .otherwise(F.col("license"))
            .alias("license"),
        )
    )

    declared = classified.filter(F.col("license").isNotNull())
    undeclared = classified.filter(F.col("license").isNull()).drop(
        "license", "similarity"
    )
    inherited = join_skewed(
        undeclared,
        _resolve_inherited_licenses(undeclared, declared.filter("governs")),
        ["repo", "directory"],
        "left",
    )
    origin = F.when(F.col("license").isNull(), "none").otherwise("inherited")
    declared = declared.withColumns(
        {"origin": F.lit("declared"), "license_path": F.col("path")}
    )
    return declared.select(*_OUTPUT_COLUMNS).union(
        inherited.withColumn("origin", origin).select(*_OUTPUT_COLUMNS)
    )


def match_passages(
    passages: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return `license`, `similarity` and `evidence` for each `key` whose `text` matches a template.

    Term weights are (1 + ln count) * ln(1 + template count / document frequency), with a document
    frequency of 1 for out-of-vocabulary terms. The evidence score is the template's L2 norm times
    the cubed similarity, so a long template outranks a short one unless it matches poorly. A text
    that matches two licences equally well is reported as NOASSERTION.
    """
    templates_df = _build_templates_df(passages.sparkSession, templates)

    def compute_idf(doc_frequency: Column) -> Column:
        return F.log1p(len(templates) / doc_frequency)

    # These broadcasts are safe: they all derive from the template list held on the driver.
    template_terms = _term_frequencies(templates_df)
    term_idf = template_terms.groupBy("term").agg(
        compute_idf(F.count("*")).alias("idf")
    )
    template_vectors = template_terms.join(F.broadcast(term_idf), "term").withColumn(
        "weight", F.expr("tf * idf")
    )
    template_norms = template_vectors.groupBy("key").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    postings = F.collect_list(
        F.struct(F.col("key").alias("template"), "license", "weight", "norm")
    )
    inverted_index = checkpoint_to_storage(
        template_vectors.join(
            F.broadcast(template_norms.join(templates_df.drop("text"), "key")), "key"
        )
        .groupBy("term", "idf")
        .agg(postings.alias("postings"))
    )

    passage_terms = _term_frequencies(passages).join(
        F.broadcast(inverted_index), "term", "left"
    )
    passage_terms = passage_terms.withColumn(
        "own", F.col("tf") * F.coalesce("idf", compute_idf(F.lit(1)))
    )
    passage_norms = passage_terms.groupBy("key").agg(
        F.sqrt(F.sum(F.col("own") ** 2)).alias("length")
    )
    dot_products = (
        passage_terms.select("key", "own", F.inline("postings"))
        .groupBy("key", "template", "license", "norm")
        .agg(F.sum(F.col("own") * F.col("weight")).alias("product"))
    )
    cosine = F.round(F.col("product") / F.col("length") / F.col("norm"), 6)
    scored = dot_products.join(passage_norms, "key").withColumn("similarity", cosine)
    template_key_terms = templates_df.select(
        F.col("key").alias("template"), _extract_key_terms("text")
    )
    matches = (
        scored.filter(F.col("similarity") >= threshold)
        .join(passages.select("key", _extract_key_terms("text")), "key")
        .join(F.broadcast(template_key_terms), ["template", "decisive"])
    )
    evidence = F.round(F.col("similarity") ** 3 * F.col("norm"), 6)
    score = F.struct("similarity", evidence.alias("evidence"))
    return _select_best_license(
        matches, "key", score, lambda best, runner_up: runner_up == best
    )


def _extract_key_terms(text_col: str) -> Column:
    """Extract licence names, versions, negations and any full SPDX expression from a text column."""
    key_terms = F.regexp_extract_all(
        F.array_join(_tokenize(F.col(text_col)), " "), F.lit(_KEY_TERMS_PATTERN), 0
    )
    normalised = F.transform(
        key_terms, lambda term: F.regexp_replace(term, r"\.0$", "")
    )
    return F.array_sort(F.array_distinct(normalised)).alias("decisive")


def _select_by_evidence(matches: DataFrame, key_col: str) -> DataFrame:
    """Select the licence with the highest evidence per key, ranking "All rights reserved" last."""

    def is_near_tie(best: Column, runner_up: Column) -> Column:
        return runner_up["grants"] & (
            runner_up["evidence"] >= _NEAR_TIE_RATIO * best["evidence"]
        )

    score = F.struct(
        (F.col("license") != PROPRIETARY).alias("grants"), "evidence", "similarity"
    )
    return _select_best_license(matches, key_col, score, is_near_tie)


def _select_best_license(
    matches: DataFrame,
    key_col: str,
    score: Column,
    is_tie: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return each key's top-scoring `license` (NOASSERTION on a tie) and the fields of its `score`."""
    # The collected list is bounded by the number of licences in the templates.
    ranked = F.sort_array(
        F.collect_list(F.struct("merit", "license")), asc=False
    ).alias("ranked")
    license_scores = matches.groupBy(key_col, "license").agg(
        F.max(score).alias("merit")
    )
    rankings = license_scores.groupBy(key_col).agg(ranked)
    best = F.get("ranked", 0)
    runner_up = F.get("ranked", 1)
    spdx_id = F.when(is_tie(best["merit"], runner_up["merit"]), UNRECOGNISED).otherwise(
        best["license"]
    )
    best_matches = rankings.select(
        key_col, spdx_id.alias("license"), best["merit"].alias("merit")
    )
    return best_matches.select(key_col, "license", "merit.*")


def _build_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    rows = [
        {"key": i, "license": spdx_id, "text": text}
        for i, (spdx_id, text) in enumerate(templates)
    ]
    return literal_dataframe(spark, rows, "key int, license string, text string")


def _candidate_passages(
    text: Column, is_license_file: Column, vocabulary: list[str], threshold: float
) -> Column:
    """Return candidate blocks, paragraphs and sentences with their minimum similarity (`needed`).

    For licence files, the full text and the title are also included as passages.
    """

    def with_threshold(min_similarity: Column, passages: Column) -> Column:
        return F.transform(
            passages,
            lambda passage: F.struct(
                passage.alias("text"), min_similarity.alias("needed")
            ),
        )

    def strip_copyright(passage: Column) -> Column:
        return F.regexp_replace(passage, _COPYRIGHT_LINE_PATTERN, "")

    def may_match(passage: Column) -> Column:
        return _evaluate_once(
            _tokenize(passage),
            lambda tokens: _may_reach_threshold(tokens, vocabulary, threshold),
        )

    segments = F.array_distinct(
        F.concat(*(F.split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS))
    )
    # The title ends at the first paragraph break or just before the version date.
    title = F.regexp_extract(
        strip_copyright(text), r"(?s)\p{L}.*?(?=\n\s*\n|, [\w ]{0,15}\d{4}|\z)", 0
    )
    full_text_and_title = F.when(
        is_license_file, F.array(strip_copyright(text), title)
    ).otherwise(F.array())
    body_threshold = F.greatest(
        F.when(is_license_file, _QUOTE_THRESHOLD), F.lit(float(threshold))
    )
    body_passages = F.filter(F.transform(segments, strip_copyright), may_match)
    return F.concat(
        with_threshold(F.lit(float(threshold)), full_text_and_title),
        with_threshold(body_threshold, body_passages),
    )


def _may_reach_threshold(
    tokens: Column, vocabulary: list[str], threshold: float
) -> Column:
    """Return false only if similarity is below `threshold` for every template over `vocabulary`.

    The squared cosine similarity is at most the fraction of the passage's squared norm that comes
    from in-vocabulary terms. In units of the maximum squared IDF, an out-of-vocabulary term adds at
    least 1 to the squared norm, and an in-vocabulary term adds at most (1 + ln count)^2, which is
    concave and bounded by count * 4 / e.
    """
    # Allow for similarities being rounded before they are compared with the threshold.
    threshold_sq = max(0.0, threshold - 1e-6) ** 2

    def filter_to_vocabulary(terms: Column) -> Column:
        return F.filter(terms, lambda term: term.isin(vocabulary))

    def meets_threshold(max_known_weight: Column, min_unknown_weight: Column) -> Column:
        return (max_known_weight > 0) & (
            (1 - threshold_sq) * max_known_weight >= threshold_sq * min_unknown_weight
        )

    # Cheaper, looser bound: there are fewer known bigrams than unigrams, and no fewer unknown ones.
    def passes_unigram_bound(known_tokens: Column) -> Column:
        return meets_threshold(
            F.size(known_tokens) * 4 / math.e,
            F.size(F.array_except(tokens, known_tokens)),
        )

    def passes_term_bound(terms: Column) -> Column:
        def check_bound(known_terms: Column) -> Column:
            n_distinct = F.size(F.array_distinct(known_terms))
            tf = 1 + F.log(F.try_divide(F.size(known_terms), n_distinct))
            return meets_threshold(
                n_distinct * tf**2, F.size(F.array_except(terms, known_terms))
            )

        return _evaluate_once(filter_to_vocabulary(terms), check_bound)

    return _evaluate_once(
        filter_to_vocabulary(tokens), passes_unigram_bound
    ) & _evaluate_once(
        F.array_compact(_unigrams_and_bigrams(tokens)), passes_term_bound
    )


def _evaluate_once(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return `predicate(value)`, evaluating `value` once however often it is referenced."""
    return F.exists(F.array(value), predicate)


def _tokenize(text: Column) -> Column:
    normalised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+(\.\d+)?"), 0)


def _unigrams_and_bigrams(tokens: Column) -> Column:
    """Return unigrams and bigrams, with a trailing null because the last token has no successor."""
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    bigrams = F.zip_with(
        tokens,
        next_tokens,
        lambda token, next_token: F.concat(token, F.lit(" "), next_token),
    )
    return F.concat(tokens, bigrams)


def _term_frequencies(texts: DataFrame) -> DataFrame:
    """Return `key`, `term` and log-scaled `tf` for the unigrams and bigrams of each text."""
    # Repartition by key before exploding to avoid shuffling the individual terms.
    terms = (
        texts.repartition("key")
        .select("key", _tokenize(F.col("text")).alias("words"))
        .select(
            "key", F.explode_outer(_unigrams_and_bigrams(F.col("words"))).alias("term")
        )
        .dropna()
    )
    return terms.groupBy("key", "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _resolve_inherited_licenses(
    files: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Find the nearest licence file, if any, in each directory of `files` or its ancestors."""
    precedence = F.struct(
        F.col("license") == UNRECOGNISED,
        F.col("path").alias("license_path"),
        "license",
        "similarity",
    )
    directory_licenses = checkpoint_to_storage(
        license_files.groupBy("repo", F.col("directory").alias("ancestor")).agg(
            F.min(precedence).alias("choice")
        )
    )
    directory = F.col("directory")
    depths = F.sequence(F.lit(0), F.size(directory))
    ancestors = F.transform(depths, lambda depth: F.slice(directory, 1, depth))
    directories = checkpoint_to_storage(
        files.select("repo", "directory").dropna().distinct()
    )
    directory_ancestors = directories.withColumn("ancestor", F.explode(ancestors))
    nearest_licenses = (
        join_skewed(directory_ancestors, directory_licenses, ["repo", "ancestor"])
        .groupBy("repo", "directory")
        .agg(F.max_by("choice", F.size("ancestor")).alias("choice"))
    )
    inherited_columns = ("choice.license", "choice.license_path", "choice.similarity")
    return checkpoint_to_storage(
        nearest_licenses.select("repo", "directory", *inherited_columns)
    )
