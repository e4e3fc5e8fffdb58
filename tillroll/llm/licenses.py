"""Find licence notices through a positional index of their rarest words. Built-in functions only."""

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from tillroll.llm.frames import let, with_struct_fields
from tillroll.llm.license_templates import DEFAULT_TEMPLATES, Template

LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# One in so many words of a template is indexed, and a notice may drift by one word in so many.
WORDS_PER_ANCHOR = 4
WORDS_PER_DRIFT = 8

_TO_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_score: float = 0.75,
) -> DataFrame:
    """Label each document with the licences whose notices it carries.

    A first pass counts how many documents have each word of the templates. A template's highest-IDF words become
    its anchors, posted with their positions. The second pass looks up a text's anchors; each posting votes for
    the place where its template would start, and two votes make a candidate. A candidate is a match if the words
    there hold all key phrases and at least ``min_score`` of the template's IDF weight. The index is as small as
    the templates and travels in the plan, so no text is shuffled.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. Adds ``n_words``;
    ``matches``, in text order, each with ``start`` (a word, from 0), ``template`` (its position in ``templates``),
    ``label`` and ``score``; ``labels``, distinct and sorted; and the best ``score``. A template of under eight
    words matches only word for word, once at each place. A longer notice with words put in or left out may match
    at two neighbouring starts. A null or empty text has no matches and scores 0; ``doc_id`` is not used.
    """
    wordings = [_split_words(template.text) for template in templates]
    if not wordings or min(map(len, wordings)) < 2:
        raise ValueError("A scan needs templates, each of at least two words.")
    idf = inverse_document_frequencies(
        docs, sorted({word for wording in wordings for word in wording})
    )
    postings = _build_anchor_postings(wordings, idf)
    specifications = array(
        *(_build_template_spec(template, idf) for template in templates)
    )

    def summary(words: Column, matches: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            matches.alias("matches"),
            sort_array(array_distinct(matches["label"])).alias("labels"),
            coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
        )

    def scan(words: Column) -> Column:
        verified = transform(
            _find_candidates(words, postings),
            lambda place: let(
                get(specifications, place["template"]),
                lambda wanted: _score_candidate(words, place, wanted),
            ),
        )
        matches = F.filter(verified, lambda match: match["score"] >= min_score)
        return let(matches, lambda found: summary(words, found))

    return with_struct_fields(docs, let(_words(col("text")), scan))


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """The smoothed, always positive IDF of each word of ``vocabulary`` over all documents."""
    every_document = ""
    present = array_distinct(
        F.filter(_words(col("text")), lambda word: word.isin(list(vocabulary)))
    )
    counts = (
        docs.select(explode(array_append(present, every_document)).alias("word"))
        .groupBy("word")
        .count()
    )
    documents_with = defaultdict(int, counts.collect())
    return {
        word: math.log1p(
            (documents_with[every_document] + 1) / (documents_with[word] + 1)
        )
        for word in vocabulary
    }


def _words(text: Column) -> Column:
    lower_case = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lower_case, lit(LICENSE_WORD), 0)


def _split_words(text: str) -> list[str]:
    return re.findall(LICENSE_WORD, text.translate(_TO_LOWER_CASE))


def _build_anchor_postings(
    wordings: Sequence[list[str]], idf: Mapping[str, float]
) -> dict[str, list[list[int]]]:
    """For each anchor word, the pairs of a template and the word's position in it."""
    postings = defaultdict(list)
    for template, wording in enumerate(wordings):
        rarest_first = sorted(
            range(len(wording)), key=lambda position: -idf[wording[position]]
        )
        for position in rarest_first[: max(2, len(wording) // WORDS_PER_ANCHOR)]:
            postings[wording[position]].append([template, position])
    return postings


def _find_candidates(words: Column, postings: Mapping[str, list[list[int]]]) -> Column:
    """The pairs of ``start`` and ``template`` on which two or more anchors of the text agree."""
    index = map_from_arrays(lit(list(postings)), lit(list(postings.values())))

    def votes_of(at: Column) -> Column:
        return transform(
            element_at(index, get(words, at)),
            lambda posting: struct(
                (at - posting[1]).alias("start"), posting[0].alias("template")
            ),
        )

    def seconded(votes: Column) -> Column:
        return F.filter(
            votes,
            lambda vote, at: (vote == get(votes, at + 1))
            & ~vote.eqNullSafe(get(votes, at - 1)),
        )

    anchors = F.filter(
        sequence(lit(0), size(words)), lambda at: get(words, at).isin(list(postings))
    )
    return let(sort_array(flatten(transform(anchors, votes_of))), seconded)


def _build_template_spec(template: Template, idf: Mapping[str, float]) -> Column:
    wording = _split_words(template.text)
    distinct = list(dict.fromkeys(wording))
    total_weight = sum(idf[word] for word in distinct)
    key_phrases = [
        f" {' '.join(_split_words(phrase))} "
        for phrase in template.key_phrases or [template.text]
    ]
    return struct(
        lit(template.label).alias("label"),
        lit(len(wording)).alias("length"),
        lit(len(wording) // WORDS_PER_DRIFT).alias("drift"),
        lit(key_phrases).alias("key_phrases"),
        lit(distinct).alias("words"),
        lit([idf[word] / total_weight for word in distinct]).alias("weights"),
    )


def _score_candidate(words: Column, place: Column, wanted: Column) -> Column:
    """A candidate with its label and score; the score is null if a key phrase is missing."""
    first = greatest(place["start"] - wanted["drift"], lit(0))
    end = place["start"] + wanted["length"] + wanted["drift"]

    def score(region: Column) -> Column:
        spaced = concat_ws(" ", lit(""), region, lit(""))
        weights = zip_with(
            wanted["words"],
            wanted["weights"],
            lambda word, weight: weight * array_contains(region, word).cast("int"),
        )
        found = aggregate(weights, lit(0.0), lambda total, weight: total + weight)
        return when(
            forall(wanted["key_phrases"], lambda phrase: spaced.contains(phrase)),
            F.round(found, 9),
        )

    return struct(
        greatest(place["start"], lit(0)).cast("long").alias("start"),
        place["template"].alias("template"),
        wanted["label"].alias("label"),
        let(F.slice(words, first + 1, end - first), score).alias("score"),
    )
