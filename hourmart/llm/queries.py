"""Queries that run the corpus operators with production settings on a source directory.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality, toxic), `embeddings` (vec_id, embedding, label) and `pages` (page_id,
url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmart.llm.compression_quality import fit_quality, score_quality
from hourmart.llm.credentials import RULES, find_secrets
from hourmart.llm.embedding_duplicates import group_similar_embeddings
from hourmart.llm.labelled import is_held_out
from hourmart.llm.main_text import extract_main_text
from hourmart.llm.mixing import (
    MarginalTarget,
    classify_topic,
    assign_sampling_probabilities,
    word_count,
)
from hourmart.llm.near_duplicates import MinHashConfig, group_near_duplicates
from hourmart.llm.neighbours import find_nearest_neighbours
from hourmart.llm.packing import TokenizerConfig, pack_documents
from hourmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from hourmart.llm.warc.pages import archive_pages, list_archived_pages
from hourmart.storage.scratch import materialize, scratch_path

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
MIXTURE_SAMPLE_FRACTION = 0.6
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
QUERY_SAMPLE_MODULUS = 50
NUM_NEIGHBOURS = 5


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def load_training_labels(spark: SparkSession, source: str, label_col: str) -> DataFrame:
    """Load `label_col` from the labels table as `label`, excluding held-out documents."""
    labels = read_table(spark, source, "labels").filter(~is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def train_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    documents = read_table(spark, source, "documents")
    return fit_toxicity(documents, load_training_labels(spark, source, "toxic"))


def build_mixture_targets(topic_col: Column | str) -> list[MarginalTarget]:
    """Build targets that smooth the source distribution strongly, and language and topic mildly."""
    return [
        MarginalTarget("source", smoothing=0.5),
        MarginalTarget("lang", smoothing=0.8),
        MarginalTarget(topic_col, smoothing=0.95),
    ]


def get_tokenizer_config(tokenizer_dir: str | None = None) -> TokenizerConfig:
    """Return the config for the tokenizer in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TokenizerConfig(os.path.join(directory, TOKENIZER_FILE), EOS_TOKEN_ID)


def mixture_weights(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's topic, sampling probability and whether it was sampled."""
    metadata_df = read_table(spark, source, "documents").select(
        "doc_id",
        "source",
        "lang",
        classify_topic("text").alias("topic"),
        F.coalesce(word_count("text"), F.lit(0)).cast("long").alias("n_tokens"),
    )
    weighted_df = assign_sampling_probabilities(
        materialize(metadata_df),
        build_mixture_targets("topic"),
        F.col("n_tokens"),
        MIXTURE_SAMPLE_FRACTION,
    )
    return weighted_df.select("document.*", "probability", "is_drawn")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    documents = read_table(spark, source, "documents")
    return _to_predictions(
        score_toxicity(documents, train_toxicity_model(spark, source)),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    documents = read_table(spark, source, "documents")
    model = fit_quality(documents, load_training_labels(spark, source, "quality"))
    return _to_predictions(score_quality(documents, model), QUALITY_THRESHOLD)


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of strong-rule matches."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    strong_kinds = [rule.kind for rule in RULES if not rule.is_weak]
    return find_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    documents = read_table(spark, source, "documents")
    return with_checksums(
        pack_documents(documents, get_tokenizer_config(tokenizer_dir))
    ).drop("token_ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    span_cols = ["doc_id", "start", "length"]
    other_cols = [name for name in pieces.columns if name not in span_cols]
    return pieces.select(
        *span_cols, F.crc32("token_ids").alias("ids_crc32"), *other_cols
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, source, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Archive the pages to `target` (a scratch directory by default) and list its contents."""
    target = target or scratch_path(spark, "archive")
    archive_pages(read_table(spark, source, "pages"), target)
    return list_archived_pages(spark, target)


def document_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents by four-word shingles and flag one to keep per group."""
    groups = group_near_duplicates(
        read_table(spark, source, "documents"), MinHashConfig(words=4)
    )
    return groups.drop("n_rows").withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's links, near-duplicate group within its label, and `kept` flag."""
    groups = group_similar_embeddings(read_table(spark, source, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find nearest neighbours for embeddings whose id is divisible by `QUERY_SAMPLE_MODULUS`."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_MODULUS == 0)
    return find_nearest_neighbours(embeddings, queries, NUM_NEIGHBOURS)


def _to_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
