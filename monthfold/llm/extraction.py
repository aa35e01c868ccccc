"""Extract the main text of web pages by min-cut labelling of their text blocks.

A logistic classifier gives each block the log-odds of being content, which become its capacity from
the source or to the sink. Adjacent and sibling blocks are connected by edges whose capacity grows
with their proximity in the element tree. Max flow then finds the minimum-cost labelling, so a short
paragraph takes the label of the surrounding article.

Only tags and roles such as `nav` and `form` exclude a block outright. Keywords in a class, id or
heading are ordinary features, so the text of a block and its neighbours can outweigh them.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    BoilerplateSignal,
    parse_page,
)
from monthfold.llm.linear import fit_linear, logistic
from monthfold.llm.min_cut import min_cut_source_side
from monthfold.llm.tasks import make_sliced_udf, sanitize_text
from monthfold.llm.words import arrow_to_numpy

# Classifier features and their prior weights (log-odds per unit), used to initialize training.
PRIOR_WEIGHTS = {
    "bias": -4.5,
    "log_words": 0.7,
    "link_share": -7.0,
    "ends_sentence": 0.5,
    "is_heading": 1.0,
    "is_title": 2.0,
    "in_main_part": 4.0,
    "is_main_paragraph": 1.0,
    "link_share_in_main_sentence": 4.0,
    "reads_like_notice": -3.5,
    "is_slightly_suspect": -1.5,
    "is_strongly_suspect": -10.0,
}
# Log-odds offset by markup label: inside an article, outside one, or in a menu, form or similar.
_MARKUP_LOG_ODDS = {"article": 3.0, "beside": -4.0, "furniture": -30.0, None: 0.0}
_NEIGHBOUR_COST, _SIBLING_COST = 1.5, 0.75
# Edge cost multiplier applied when exactly one of the two blocks has a strong boilerplate signal.
_ACROSS_SUSPICION = 0.25
# Capacities are scaled to integers so that the flow is exact.
_UNITS = 100
# When scoring main content containers, a title counts as this many characters of prose.
_TITLE_PROSE_CHARS = 200
# With fewer characters of prose than this, an element with a title may be a banner and tagline.
_MIN_ARTICLE_PROSE_CHARS = 120
_SENTENCE_ENDS = '.!?…。"”'
_TRAILING_SECTION_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader |user )?(?:comments?|replies|responses)|leave a (?:comment|reply)"
    r"|related(?: articles| posts| stories)?|you m\w+ also like|kommentare?|commentaires?"
    r"|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
# The metadata line above or below a user comment, and its maximum depth in the comment's element.
_COMMENT_DEPTH = 3
_RELATIVE_TIME_PATTERN = r"\b\d+ (?:minute|hour|day|week|month|year)s? ago"
_COMMENT_LINE_PATTERN = re.compile(
    rf"reply|antworten|répondre|responder|.{{0,60}}{_RELATIVE_TIME_PATTERN}",
    re.IGNORECASE,
)
# The subset of these headings and lines that can also appear in an article.
_AMBIGUOUS_LINE_PATTERN = re.compile(
    rf"replies|responses|(?:posted |updated )?{_RELATIVE_TIME_PATTERN}", re.IGNORECASE
)
_NOTICE_PATTERN = re.compile(
    r"©|\b(?:cookies|all rights reserved|privacy policy|terms of (?:use|service)|subscribe"
    r"|newsletter|sign (?:in|up)|log in|advertisement|sponsored|leave a (?:comment|reply))\b",
    re.IGNORECASE,
)


class Page:
    """A parsed page's text blocks, with their markup labels and classifier features."""

    def __init__(self, html: str):
        self.blocks, self._elements = parse_page(html)
        self._titled = self._around_title()
        self._mark_appendices()
        self._mark_threads()
        self._unmark_wrappers()
        self.suspicions = self._read_suspicions()
        self.markup = self._read_markup()

    def features(self) -> list[tuple[float, ...]]:
        """Return one feature vector per block, with features in `PRIOR_WEIGHTS` order."""
        main_mask = self._main_part()
        annotated = zip(self.blocks, main_mask, self._body(main_mask), self.suspicions)
        return [
            (
                1.0,
                math.log(
                    min(100, 1 + max(block.text.count(" "), len(block.text) // 12))
                ),
                block.link_share,
                block.text[-1] in _SENTENCE_ENDS,
                block.box.tag in HEADING_TAGS,
                block.box.tag == "h1",
                in_main_part,
                in_main_part and block.box.tag == "p",
                block.link_share * (in_main_part and _is_sentence(block)),
                not in_body and bool(_NOTICE_PATTERN.search(block.text)),
                signal == BoilerplateSignal.SLIGHT,
                signal == BoilerplateSignal.STRONG,
            )
            for block, in_main_part, in_body, signal in annotated
        ]

    def edges(self) -> Iterator[tuple[int, int, int]]:
        last_child = {}
        for index, block in enumerate(self.blocks):
            if index:
                yield index - 1, index, round(
                    _UNITS * _NEIGHBOUR_COST / max(1, block.steps - 1)
                )
            parent = block.box.parent
            if last_child.get(parent, index) < index - 1:
                yield last_child[parent], index, round(_UNITS * _SIBLING_COST)
            last_child[parent] = index

    def main_text(self, weights: list[float]) -> str:
        terminal_capacities = [
            round(_UNITS * (math.sumprod(weights, row) + _MARKUP_LOG_ODDS[markup]))
            for row, markup in zip(self.features(), self.markup)
        ]
        # A form between two paragraphs is no evidence about them, so drop its edges. A likely ad
        # is only weak evidence, so down-weight its edges.
        excluded = [markup == "furniture" for markup in self.markup]
        flagged = [signal == BoilerplateSignal.STRONG for signal in self.suspicions]
        edges = [
            (
                a,
                b,
                cost if flagged[a] == flagged[b] else round(cost * _ACROSS_SUSPICION),
            )
            for a, b, cost in self.edges()
            if not (excluded[a] or excluded[b])
        ]
        content_mask = min_cut_source_side(terminal_capacities, edges)
        return " ".join(
            block.text
            for block, is_content in zip(self.blocks, content_mask)
            if is_content
        )

    def _read_markup(self) -> list[str | None]:
        lead_article = self._lead_article()
        element_labels = {None: None}
        for element in self._elements:
            parent_label = element_labels[element.parent]
            own_label = element.marked
            # Treat other articles next to or inside the lead article as teasers and comments.
            if lead_article and own_label == "article" and element is not lead_article:
                own_label = "beside" if element.tag == "article" else None
            if own_label == "header" and parent_label not in ("article", "header"):
                own_label = "furniture"
            element_labels[element] = (
                parent_label
                if parent_label == "furniture"
                else own_label or parent_label
            )

        block_labels = [element_labels[block.element] for block in self.blocks]
        trusted_labels = (
            label
            for label, signal in zip(block_labels, self.suspicions)
            if signal < BoilerplateSignal.STRONG
        )
        default_label = "beside" if "article" in trusted_labels else None
        # Within an article's own header, only headings count as content.
        return [
            (
                ("article" if block.box.tag in HEADING_TAGS else "furniture")
                if markup == "header"
                else markup or default_label
            )
            for block, markup in zip(self.blocks, block_labels)
        ]

    def _read_suspicions(self) -> list[BoilerplateSignal]:
        signals = {None: BoilerplateSignal.NONE}
        for element in self._elements:
            signals[element] = max(element.suspicion, signals[element.parent])
        return [signals[block.element] for block in self.blocks]

    def _opening(self) -> set[Element]:
        """Return the first article or heading not strongly flagged as boilerplate, plus ancestors.

        If there is neither, fall back to the heading container with the most prose.
        """
        excluded, flagged, candidates = set(), set(), []
        for element in self._elements:
            if (
                element.suspicion == BoilerplateSignal.STRONG
                or element.parent in flagged
            ):
                flagged.add(element)
            if element.marked in ("furniture", "header") or element.parent in excluded:
                excluded.add(element)
            elif element.tag in HEADING_TAGS and element in flagged:
                candidates.append(element.parent)
            elif element.tag in HEADING_TAGS or element.marked == "article":
                candidates = [element]
                break
        prose_lengths = (
            self._prose_within(_is_boilerplate) if len(candidates) > 1 else Counter()
        )
        ancestors = set()
        element = max(candidates, key=prose_lengths.__getitem__, default=None)
        while element:
            ancestors.add(element)
            element = element.parent
        return ancestors

    def _around_title(self) -> set[Element | None]:
        """Return the elements that contain a title or the page's `main` element."""
        containers = {block.element for block in self.blocks if block.box.tag == "h1"}
        for element in reversed(self._elements):
            if element in containers or element.tag == "main":
                containers.add(element.parent)
        return containers

    def _prose_within(self, is_excluded: Callable[[Element], bool]) -> Counter:
        """Return the prose length of each element's subtree, with the page total under None.

        Subtrees matching `is_excluded` do not count towards their ancestors.
        """
        prose_lengths = Counter()
        for block in self.blocks:
            prose_lengths[block.element] += _prose_length(block)
        for element in reversed(self._elements):
            if not is_excluded(element):
                prose_lengths[element.parent] += prose_lengths[element]
        return prose_lengths

    def _lead_article(self) -> Element | None:
        """On a page with several articles, return the titled one with the most prose of its own."""
        articles = [
            element for element in self._elements if element.marked == "article"
        ]
        if len(articles) < 2:
            return None
        prose_lengths = self._prose_within(
            lambda part: part.tag == "article" or _is_boilerplate(part)
        )
        candidates = (
            article
            for article in articles
            if article.tag == "article" and article in self._titled
        )
        lead = max(candidates, key=prose_lengths.__getitem__, default=None)
        return (
            lead if lead and prose_lengths[lead] >= _MIN_ARTICLE_PROSE_CHARS else None
        )

    def _main_part(self) -> list[bool]:
        """Return a mask of the blocks in the main content container, plus the title above it."""
        scores = Counter()
        annotated = zip(self.blocks, self.markup, self.suspicions)
        eligible = [
            (block, signal)
            for block, label, signal in annotated
            if label in ("article", None)
        ]
        # Blocks with a slight boilerplate signal count only if there is no article without them.
        unflagged_length = sum(
            _prose_length(block) for block, signal in eligible if not signal
        )
        max_signal = (
            BoilerplateSignal.NONE
            if unflagged_length >= _MIN_ARTICLE_PROSE_CHARS
            else BoilerplateSignal.SLIGHT
        )
        for block, signal in eligible:
            if signal <= max_signal:
                is_title = block.box.tag == "h1" and not block.link_share
                weight = _prose_length(block) + _TITLE_PROSE_CHARS * is_title
                # Text directly inside a layout element makes that element a container too.
                is_direct_text = block.box.tag in (
                    "",
                    "article",
                    "body",
                    "div",
                    "main",
                    "section",
                    "td",
                )
                container = block.box if is_direct_text else block.box.parent
                scores[container] += weight
                scores[container.parent or container] += weight * (
                    0.8 if is_direct_text else 0.6
                )
        if not scores:
            return [False] * len(self.blocks)

        best = article = max(scores, key=scores.get)
        while article and article.tag != "article":
            article = article.parent
        main_elements = {article or best}
        include_siblings = best.classes or best.tag == "section"
        for element in self._elements:
            matches_best = element.tag == best.tag and element.classes == best.classes
            is_matching_sibling = matches_best and element.parent is best.parent
            if element.parent in main_elements or (
                is_matching_sibling and include_siblings
            ):
                main_elements.add(element)
        labelled = zip(self.blocks, self.markup)
        mask = [
            block.element in main_elements and markup != "beside"
            for block, markup in labelled
        ]
        first_index = mask.index(True)
        for index in range(first_index, max(-1, first_index - 4), -1):
            if self.blocks[index].box.tag == "h1":
                mask[index] = True
                break
        return mask

    def _body(self, main_mask: list[bool]) -> list[bool]:
        """Trim leading and trailing bare `div` blocks from `main_mask` if it has paragraphs."""
        tags = {i: block.box.tag for i, block in enumerate(self.blocks) if main_mask[i]}
        if "p" not in tags.values():
            return main_mask
        non_div_indices = [index for index, tag in tags.items() if tag != "div"]
        return [
            in_main and non_div_indices[0] <= i <= non_div_indices[-1]
            for i, in_main in enumerate(main_mask)
        ]

    def _mark_appendices(self) -> None:
        """Flag a heading such as "12 comments" and its following siblings as likely boilerplate."""
        headings = (block for block in self.blocks if block.box.tag in HEADING_TAGS)
        signals = {
            block.box: _line_boilerplate_signal(block)
            for block in headings
            if _TRAILING_SECTION_PATTERN.fullmatch(block.text)
        }
        heading_by_parent = {}
        for element in self._elements if signals else ():
            # Only a heading of the same or a higher level ends a trailing section.
            section_heading = heading_by_parent.get(element.parent)
            if element.tag in HEADING_TAGS and (
                not section_heading or element.tag <= section_heading.tag
            ):
                starts_section = element in signals and element.tag != "h1"
                section_heading = heading_by_parent[element.parent] = (
                    element if starts_section else None
                )
            if section_heading:
                element.suspicion = max(element.suspicion, signals[section_heading])

    def _mark_threads(self) -> None:
        """Flag comment threads: siblings with a line such as "Reply" at the same relative path."""
        if not (
            lines := [
                block
                for block in self.blocks
                if _COMMENT_LINE_PATTERN.fullmatch(block.text)
            ]
        ):
            return
        # If the line is a link, it also identifies a single comment when most prose is elsewhere.
        prose_lengths = self._prose_within(lambda part: False)
        for container in {
            line.box for line in lines if line.link_share == 1
        } - self._titled:
            if 2 * prose_lengths[container] < prose_lengths[None]:
                container.suspicion = BoilerplateSignal.STRONG

        pending = [(line.box, (_line_boilerplate_signal(line),)) for line in lines]
        for _ in range(_COMMENT_DEPTH):
            sibling_groups = defaultdict(set)
            for element, subpath in pending:
                if element and element not in self._titled:
                    sibling_groups[
                        element.parent, (element.tag, element.classes, *subpath)
                    ].add(element)
            pending = []
            for (parent, path), siblings in sibling_groups.items():
                if len(siblings) > 1 and path[0] in ("article", "div", "li"):
                    for element in siblings:
                        element.suspicion = max(element.suspicion, path[-1])
                else:
                    pending.append((parent, path))

    def _unmark_wrappers(self) -> None:
        """Clear boilerplate flags on page wrappers, such as a form or a sidebar layout.

        An element is a wrapper if it contains the start of the content and most of the prose.
        """
        flagged = {
            element
            for element in self._elements
            if element.suspicion or _is_boilerplate(element)
        }
        if not (candidates := flagged & (self._titled | self._opening())):
            return
        total_lengths = self._prose_within(lambda part: False)
        # Long comments must not outweigh the wrapped article.
        content_lengths = self._prose_within((flagged - candidates).__contains__)
        for element in candidates:
            is_layout = (
                element.marked != "header"
                and content_lengths[element] >= _MIN_ARTICLE_PROSE_CHARS
            )
            if total_lengths[element] > 0.8 * total_lengths[None] or (
                is_layout and content_lengths[element] > 0.8 * content_lengths[None]
            ):
                element.marked = (
                    "article" if "article" in (element.tag, element.marked) else None
                )
                element.suspicion = BoilerplateSignal.NONE


def train_block_classifier(
    pages: DataFrame, sample_pages: int = 1000, max_blocks: int = 20_000
) -> dict[str, float]:
    """Fit the classifier on blocks that can be labelled from their markup.

    Training uses at most `max_blocks` blocks from about `sample_pages` pages. The weights are
    regularized towards the priors because the classifier matters most on pages without such markup.
    """

    def build_examples(html: pa.Array) -> pa.Array:
        rows = [
            [
                [float(markup == "article"), *map(float, row)]
                for row, markup, signal in zip(
                    page.features(), page.markup, page.suspicions
                )
                if markup and not (markup == "article" and signal)
            ]
            for page in map(Page, arrow_to_numpy(html))
        ]
        return pa.array(rows, pa.list_(pa.list_(pa.float64())))

    # Sample by content hash so that the fitted weights do not depend on partitioning.
    num_buckets = max(1, pages.count() // sample_pages)
    sampled_df = (
        pages.select("html")
        .filter(F.pmod(F.xxhash64("html"), num_buckets) == 0)
        .distinct()
    )
    examples_col = make_sliced_udf(
        pages.sparkSession, build_examples, "array<array<double>>"
    )(sanitize_text("html"))
    examples_df = sampled_df.select(
        F.xxhash64("html").alias("page"), F.posexplode(examples_col)
    )
    sample = (
        examples_df.orderBy(F.xxhash64("page", "pos"))
        .limit(max_blocks)
        .select("col")
        .collect()
    )
    examples = np.array([row[0] for row in sample]).reshape(-1, 1 + len(PRIOR_WEIGHTS))
    prior = np.array([*PRIOR_WEIGHTS.values()])
    weights = fit_linear(
        examples[:, 1:], examples[:, 0] == 1, logistic, 1 + len(examples) / 10, prior
    )
    return dict(zip(PRIOR_WEIGHTS, weights.tolist()))


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Add or replace `text` with the content blocks of each row's `html`, joined by spaces.

    Character references are decoded and whitespace within a block is collapsed. A null, empty or
    all-boilerplate page yields an empty string. Malformed HTML is parsed on a best-effort basis.
    Duplicate rows are preserved and there is no shuffle. Ties between equal-cost labellings go to
    the one that keeps the least text. Pages are never truncated, and empty input yields no rows.
    """
    weight_vector = [weights[name] for name in PRIOR_WEIGHTS]

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(
            [Page(page).main_text(weight_vector) for page in arrow_to_numpy(html)],
            pa.string(),
        )

    main_text_udf = make_sliced_udf(pages.sparkSession, extract_batch, "string")
    return pages.withColumn("text", main_text_udf(sanitize_text("html")))


def _line_boilerplate_signal(line: Block) -> BoilerplateSignal:
    return (
        BoilerplateSignal.SLIGHT
        if _AMBIGUOUS_LINE_PATTERN.fullmatch(line.text)
        else BoilerplateSignal.STRONG
    )


def _is_boilerplate(part: Element) -> bool:
    return (
        part.marked in ("furniture", "header")
        or part.suspicion == BoilerplateSignal.STRONG
    )


def _is_sentence(block: Block) -> bool:
    return (
        block.box.tag == "p"
        and block.link_share < 1
        and block.text[-1] in _SENTENCE_ENDS
    )


def _prose_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)
