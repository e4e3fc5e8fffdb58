"""Run each operator with production settings on a directory of ``NAME.parquet`` tables and return per-row summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    sha2,
    size,
    sort_array,
)

from tillroll.llm.decontamination import find_contamination
from tillroll.llm.encoders import tokenizer_path
from tillroll.llm.frames import read_table
from tillroll.llm.html_extraction import extract_main_text
from tillroll.llm.language_model import score_documents
from tillroll.llm.license_templates import BASE_TEMPLATES
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.mixing import mix_sources, cycle_weights
from tillroll.llm.near_duplicates import find_near_duplicates
from tillroll.llm.quality_rules import apply_quality_rules
from tillroll.llm.substrings import remove_repeated_spans
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.token_store import TokenStore, write_token_store
from tillroll.sources.scratch import create_scratch_dir

STORE_TOKENIZER = "word_bpe_49k.json"
COUNT_TOKENIZER = "byte_bpe_50k.tiktoken"
END_ID = 1


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = extract_main_text(read_table(spark, source, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license labels, plus the match count and positions for the three base templates."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    return scan_licenses(_read_texts(spark, source)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_span_report(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-word spans found in earlier documents, and report word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_spans(
        _read_texts(spark, source), window=50, keep_spacing=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share at least 80% of their two-word shingles."""
    clusters = find_near_duplicates(
        _read_texts(spark, source), shingle_words=2, threshold=0.8
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    mixed = build_standard_mix(
        read_table(spark, source, "documents").select("doc_id", "text", "source")
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "shares[0].source_size AS source_size",
        "shares[0].target AS target",
        "taken",
        "source",
    )


def stored_token_report(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read them back and report each one's offset and checksum."""
    return store_and_verify(_read_texts(spark, source), output_dir)


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using its source as the host."""
    return apply_quality_rules(
        read_table(spark, source, "documents"), col("source"), carry=["doc_id"]
    ).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        *"failed host host_failure_rate host_failed".split(),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under PPM and unigram models, holding out 1/7 of the documents."""
    docs = _read_texts(spark, source).withColumn(
        "held_out", _is_held_out(col("doc_id"))
    )
    return score_documents(docs, training=~col("held_out")).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def paragraph_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's total and per-paragraph token counts."""
    return count_tokens(
        _read_texts(spark, source), tokenizer_path(COUNT_TOKENIZER)
    ).select(
        "doc_id",
        "n_tokens",
        size("sections").cast("long").alias("n_paragraphs"),
        col("sections.n_tokens").alias("paragraph_tokens"),
        "n_crossing",
        "n_unassigned",
    )


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the best alignment for each."""
    flagged = find_contamination(
        _read_texts(spark, source), read_table(spark, source, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "alignment_score",
        "similarity",
        "end_word",
    )


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cycling weights of 5, 2 and 1, a budget of 150% of all words, and at most two epochs."""
    return mix_sources(
        docs, array("source"), cycle_weights(5, 2, 1), budget_ratio=1.5, max_epochs=2
    )


def store_and_verify(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write a token store and read it back in full. Defaults to an application-scoped scratch directory."""
    spark = docs.sparkSession
    store_dir = output_dir or f"{create_scratch_dir(spark)}/tokens"
    write_token_store(docs, store_dir, tokenizer_path(STORE_TOKENIZER), END_ID)
    store = TokenStore.open(spark, store_dir)
    stored_docs = store.read(store.index(spark))
    return stored_docs.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
        "n_bytes",
    )


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _is_held_out(doc_id: Column) -> Column:
    return crc32(doc_id.cast("string")) % 7 == 2
