"""Quality rules for documents, and verdicts on the hosts that serve them. Built-in functions only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from tillroll.llm.frames import WORD_PATTERN, let, quote_columns, with_struct_fields
from tillroll.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """A document fails beyond any of the first four limits, and a host beyond the last."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    host: Column,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Judge each document by its own text and by how often its ``host`` fails the rules.

    A host's failure rate is shrunk towards that of all hosts by a beta prior, which is fitted to the hosts
    themselves. So a spam farm loses even its passable pages, while two bad pages don't condemn a small site.
    For pages with an address, ``host_of(url)`` gives the host. The texts are measured once and the result is
    stored, so name in ``carry`` the input columns that are needed afterwards (default: all).

    Adds ``host`` and, with words split at ASCII white space:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters of ``SYMBOLS``);
    - ``n_lines`` (lines with a word) and ``n_dup_lines`` (those that equal an earlier line);
    - ``n_repeat_words``: words in eight-word windows that the text has more than once;
    - ``base_failed`` (too short or too repetitive) and ``failed`` (that, or too many symbols or repeated lines);
    - ``host_failure_rate``, ``host_failed``, and ``kept``: neither the document nor its host failed.

    A null or empty text has no words and fails. A document with a null host is judged by its text alone.
    Repeated rows each count towards their host, and a value exactly at a limit passes.
    """
    measured = with_struct_fields(docs, _compute_quality_metrics(col("text"), host))
    words = col("n_words")
    base_failed = (words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * words
    )
    failed = (
        base_failed
        | (100 * col("n_symbols") > rules.max_symbols_per_100_words * words)
        | (100 * col("n_dup_lines") > rules.max_duplicate_line_percent * col("n_lines"))
    )
    if carry is not None:
        added = measured.columns[measured.columns.index("host") :]
        measured = measured.select(
            *quote_columns([name for name in carry if name.lower() not in added]),
            *added
        )
    judged = materialize(
        measured.withColumns({"base_failed": base_failed, "failed": failed}).drop(
            "host_failure_rate"
        )
    )

    rates = host_failure_rates(judged).select("host", "host_failure_rate")
    host_failed = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    return (
        judged.join(rates, "host", "left")
        .select(*quote_columns(judged.columns), "host_failure_rate")
        .withColumns(
            {"host_failed": host_failed, "kept": ~col("failed") & ~host_failed}
        )
    )


def extract_host(url: Column) -> Column:
    """The lower-case host of an address, without a leading ``www.`` or ``m.``; null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """``n_docs``, ``n_failed`` and the posterior mean ``host_failure_rate`` of each ``host``, given ``failed``."""
    tallies = judged.filter(col("host").isNotNull()).groupBy("host")
    hosts = materialize(
        tallies.agg(F.count("*").alias("n_docs"), count_if("failed").alias("n_failed"))
    )
    alpha, beta = fit_beta_prior(hosts)
    return hosts.withColumn(
        "host_failure_rate", (col("n_failed") + alpha) / (col("n_docs") + alpha + beta)
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution of the hosts' true failure rates, by the method of moments.

    The more the observed rates spread beyond what sampling explains, the weaker the prior. It weighs at least as
    much as two documents, and at most as much as the average host. Its mean is that of the hosts, each weighed by
    how well its rate is known, so one huge host doesn't speak for all.
    """
    n_hosts, n_docs, n_failed, squared_sizes, squared_failures = hosts.selectExpr(
        "count(*)",
        "sum(n_docs)",
        "sum(n_failed)",
        "sum(pow(n_docs, 2))",
        "sum(pow(n_failed, 2) / n_docs)",
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    pooled = n_failed / n_docs
    variance = pooled * (1 - pooled)
    excess_spread = squared_failures - n_docs * pooled**2 - variance * (n_hosts - 1)
    greatest_excess = variance * (n_docs - squared_sizes / n_docs - (n_hosts - 1))
    strength = (
        greatest_excess / excess_spread - 1
        if excess_spread > 0 and greatest_excess > 0
        else n_docs
    )
    strength = max(2.0, min(strength, n_docs / n_hosts))
    with_prior = col("n_docs") + strength
    (mean,) = hosts.agg(
        F.sum(col("n_failed") / with_prior) / F.sum(col("n_docs") / with_prior)
    ).first()
    return mean * strength, (1 - mean) * strength


def _compute_quality_metrics(text: Column, host: Column) -> Column:
    text = coalesce(text, lit(""))
    without_symbols = text
    for symbol in SYMBOLS:
        without_symbols = replace(without_symbols, lit(symbol))

    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": octet_length(text) - octet_length(without_symbols),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
        }
        return struct(
            host.alias("host"),
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words, lambda words: let(worded_lines, lambda lines: count(words, lines))
    )


def _repeated_words(words: Column) -> Column:
    """Distinct hashes prove that a text has no repeated window; only the other texts have theirs compared."""
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def window_at(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def repeated_starts(windows: Column) -> Column:
        def has_twin(window: Column, index: Column) -> Column:
            return window["words"].isin(
                get(windows, index - 1)["words"], get(windows, index + 1)["words"]
            )

        return sort_array(F.filter(windows, has_twin)["start"])

    def covered_words(starts: Column) -> Column:
        shares = transform(
            starts,
            lambda at, index: least(get(starts, index + 1) - at, lit(REPEAT_WINDOW)),
        )
        return aggregate(shares, lit(0), lambda total, share: total + share)

    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - (REPEAT_WINDOW - 1), 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, window_at)), repeated_starts),
                covered_words,
            )
        )
    )
