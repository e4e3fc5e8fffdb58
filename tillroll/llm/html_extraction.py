"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_valid_utf8, xxhash64

from tillroll.llm.frames import map_batches, text_udf
from tillroll.llm.html_tokens import (
    BLOCK_TAGS,
    INSIDE,
    OUTSIDE,
    UNMARKED,
    Token,
    tokenize,
)

# Maps (zone, token kind) to a per-word score or a per-tag penalty.
Weights = Mapping[tuple[str, str], float]

# Prior probability that a token of each kind belongs to the main text.
TEXT_PRIORS = {"link": 0.0001, "short": 0.4, "medium": 0.8, "long": 0.98}
PROSE_TAGS = (
    "b blockquote br code em h1 h2 h3 h4 h5 h6 i p pre strong sub sup u".split()
)
TAG_PRIORS = dict.fromkeys([*sorted(BLOCK_TAGS), "a", "other"], 0.25) | dict.fromkeys(
    PROSE_TAGS, 0.97
)
ZONE_ODDS = {INSIDE: 200.0, OUTSIDE: 0.002, UNMARKED: 1.0}

# Penalty for a tag that never occurs in main text. For scale, a word that always does scores 1.
TAG_COST = 3.25

# Pseudo-count of the prior, in labelled tokens, and its minimum weight when fitting on self-labelled pages.
# The minimum is needed because those pages are cleaner than the ones that rely most on the weights.
PRIOR_TOKENS = 20
SELF_LABELLED_PRIOR_SHARE = 0.5


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Add a ``text`` column with the article from each page's ``html``, excluding menus, notices and comments.

    Words are rewarded and tags penalized using ``weights`` from ``fit_weights`` (default: fitted on a sample of
    ``pages``). A linear scan finds the highest-scoring span, taking the first on ties, and every block it overlaps
    is kept in full. Boilerplate, such as an ad or form within the article, is excluded. Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined with newlines; ``<br>`` also ends a block.

    A token's weight depends on whether it is inside the article. If no tag or class identifies the article or the
    comments, they are inferred from the DOM structure: see ``html_layout``.

    Null or empty pages, and pages without main text, produce an empty string. Malformed markup is parsed on a
    best-effort basis, and there is no limit on page length or nesting depth.
    """
    weights = fit_weights(pages) if weights is None else weights

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html or "", weights) for html in htmls.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", text_udf(pages.sparkSession, extract, "string")(make_valid_utf8("html"))
    )


def fit_weights(
    pages: DataFrame, label: str | None = None, max_pages: int = 2000
) -> Weights:
    """Fit the weights on at most ``max_pages`` labelled pages, sampled by a hash of their ``html``.

    ``label`` names the column with the ground-truth main text. If omitted, labels are derived from pages that have
    an article or main element. Each page is also counted as unmarked, which trains the weights for pages without
    such markup. If there are no labelled pages, only the priors are used.
    """
    is_labelled = (
        col(label).isNotNull()
        if label
        else col("html").rlike(r"(?i)<(article|main)[\s>]")
    )
    ground_truth = col(label) if label else lit(None).cast("string")
    labelled = pages.filter(is_labelled & col("html").isNotNull()).select(
        make_valid_utf8("html"), ground_truth
    )
    labelled = labelled.toDF("html", "truth").withColumn("draw", xxhash64("html"))
    (hash_cutoff,) = (
        labelled.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()
    )
    sample = labelled.filter(col("draw") <= lit(hash_cutoff)).distinct()
    counts = map_batches(
        sample, _count_tokens, "zone string, kind string, is_content boolean, n long"
    )
    totals = (
        counts.groupBy("zone", "kind")
        .agg(expr("sum(if(is_content, n, 0))"), F.sum("n"))
        .collect()
    )
    observed = {(zone, kind): (n_content, n) for zone, kind, n_content, n in totals}
    estimate_weight = partial(
        _estimate_weight, observed, 0 if label else SELF_LABELLED_PRIOR_SHARE
    )
    return {
        (zone, kind): estimate_weight(zone, kind)
        for zone in ZONE_ODDS
        for kind in TEXT_PRIORS | TAG_PRIORS
    }


def main_text(html: str, weights: Weights) -> str:
    tokens = tokenize(html)
    best = max_sum_slice(_score_tokens(tokens, weights))
    blocks = (
        tokens[block]
        for block in _blocks(tokens)
        if block.start < best.stop and best.start < block.stop
    )
    return "\n".join(filter(None, map(_visible_text, blocks)))


def max_sum_slice(scores: Sequence[float]) -> slice:
    """Return the first and shortest maximum-sum slice, or an empty slice if no score is positive."""
    best = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best = slice(start, position + 1)
            best_sum = running_sum
    return best


def _score_tokens(tokens: Sequence[Token], weights: Weights) -> list[float]:
    """Score each token. In a run of boilerplate, only the first token counts, regardless of the run's length."""
    scores, in_boilerplate = [], False
    for token in tokens:
        scores.append(
            0.0
            if token.is_furniture and in_boilerplate
            else weights[token.zone, _token_kind(token)] * _token_size(token)
        )
        in_boilerplate = token.is_furniture
    return scores


def _estimate_weight(
    observed: Mapping[tuple[str, str], tuple[int, int]],
    least_share: float,
    zone: str,
    kind: str,
) -> float:
    prior = TEXT_PRIORS.get(kind) or TAG_PRIORS[kind]
    odds = ZONE_ODDS[zone] * prior / (1 - prior)
    n_content, n = observed.get((zone, kind), (0, 0))
    prior_share = max(least_share, PRIOR_TOKENS / (PRIOR_TOKENS + n))
    probability = prior_share * odds / (1 + odds) + (1 - prior_share) * n_content / max(
        n, 1
    )
    return probability if kind in TEXT_PRIORS else -TAG_COST * (1 - probability)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for html, ground_truth in zip(
            batch["html"].to_pylist(), batch["truth"].to_pylist()
        ):
            for token, is_content in _label_tokens(tokenize(html), ground_truth):
                for zone in {token.zone, UNMARKED}:
                    counts[zone, _token_kind(token), is_content] += _token_size(token)
    if counts:
        yield pa.record_batch(
            [*zip(*counts), list(counts.values())], ["zone", "kind", "is_content", "n"]
        )


def _label_tokens(
    tokens: Sequence[Token], ground_truth: str | None
) -> Iterator[tuple[Token, bool]]:
    """Label non-boilerplate tokens as main text or not, using ``ground_truth`` if given and the markup otherwise."""
    tokens = [token for token in tokens if not token.is_furniture]
    if ground_truth is None:
        return (
            (token, token.zone == INSIDE) for token in tokens if token.zone != UNMARKED
        )
    content_lines = {" ".join(line.split()) for line in ground_truth.split("\n")} - {""}
    blocks = [tokens[block] for block in _blocks(tokens)]
    matches = [
        index
        for index, block in enumerate(blocks)
        if _visible_text(block) in content_lines
    ]
    content_range = range(matches[0], matches[-1] + 1) if matches else ()
    return (
        (token, index in content_range)
        for index, block in enumerate(blocks)
        for token in block
    )


def _blocks(tokens: Sequence[Token]) -> Iterator[slice]:
    boundaries = [
        position for position, token in enumerate(tokens) if token.kind in BLOCK_TAGS
    ]
    return map(slice, [0, *boundaries], [*boundaries, len(tokens)])


def _visible_text(block: Sequence[Token]) -> str:
    return " ".join(
        "".join(
            [token.text for token in block if token.text and not token.is_furniture]
        ).split()
    )


def _token_kind(token: Token) -> str:
    return token.kind if token.text is not None or token.kind in TAG_PRIORS else "other"


def _token_size(token: Token) -> int:
    return 1 if token.text is None else token.n_words
