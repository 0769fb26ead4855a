"""Queries that run the corpus operators with their production settings on the tables in a directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.llm.decontamination import Benchmark
from shelfwright.llm.documents import in_fold, read_table, text_or_empty
from shelfwright.llm.extraction import BlockLabeller
from shelfwright.llm.jaccard_join import JaccardJoin
from shelfwright.llm.katz import KatzModel
from shelfwright.llm.language import LanguageModel
from shelfwright.llm.line_dedup import LineIndex
from shelfwright.llm.mixing import Mix, round_robin_weights
from shelfwright.llm.neighbours import NeighbourIndex
from shelfwright.llm.quality import QualityModel
from shelfwright.llm.toxicity import ToxicityModel

SOURCE_WEIGHTS = (1, 2, 3)


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate such as menus, adverts and comments."""
    pages = read_table(spark, sf_dir, "pages")
    return (
        BlockLabeller.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    docs = read_table(spark, sf_dir, "documents")
    cleaned = LineIndex.empty(spark).insert(docs).clean(docs)
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability of being toxic. A fifth of the documents is held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    scored = ToxicityModel.fit(
        docs, _read_training_labels(spark, sf_dir, "toxic")
    ).score(docs, threshold=0.5)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized data mix, capped at three epochs."""
    return Mix.plan(
        read_table(spark, sf_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    ).report()


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each document. A fifth of the documents is held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = LanguageModel.fit(docs.where(~_is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a corpus trigram model. A seventh is held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 7)
    model, scores = KatzModel.fit_and_score(docs, training=~held_out)
    train_tokens = F.lit(model.smoothing.tokens).cast("long").alias("train_tokens")
    columns = [
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return scores.select(*columns)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items and hash the ids of the matched items."""
    benchmark = Benchmark(read_table(spark, sf_dir, "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return benchmark.overlap(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is a multiple of 50, excluding the vector itself."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return NeighbourIndex.build(vectors).search(
        vectors.where("vec_id % 50 = 0"), count=5, skip_own_id=True
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability of being high quality. A fifth of the documents is held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    scored = QualityModel.fit(
        docs, _read_training_labels(spark, sf_dir, "quality")
    ).score(docs, threshold=0.3)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count, at 80% Jaccard similarity of five-word shingles."""
    groups = JaccardJoin().groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def _is_held_out() -> Column:
    return in_fold(0, 5)


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_column: str
) -> DataFrame:
    return (
        read_table(spark, sf_dir, "labels")
        .where(~_is_held_out())
        .select("doc_id", F.col(label_column).alias("label"))
    )
