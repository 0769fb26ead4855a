"""Five-stage pipeline that builds a training data mix from raw documents.

Every stage takes a SparkSession, the previous stage's output, and the input table directory. All but the last
preserve the input columns. Each result is checkpointed to Parquet and read back, so losing an executor requires
recomputing at most the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.llm.decontamination import Benchmark
from shelfwright.llm.documents import read_table
from shelfwright.llm.jaccard_join import JaccardJoin
from shelfwright.llm.language import LanguageModel
from shelfwright.llm.line_dedup import LineIndex
from shelfwright.llm.mixing import Mix, round_robin_weights
from shelfwright.llm.queries import SOURCE_WEIGHTS
from shelfwright.llm.workspace import Stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no language with probability above 0.5.

    The model is trained on the rows labelled with ``lang``. If there are none, all documents are dropped.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate boilerplate lines across documents and recompute ``n_chars``. Rows left empty are retained."""
    cleaned = LineIndex.empty(spark).insert(docs).clean(docs, with_counts=False)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of exact and near duplicates. Texts without words never match."""
    return JaccardJoin().keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Null and empty texts are retained."""
    return Benchmark(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with ``epoch`` and ``position``. Skips texts without words."""
    return Mix.plan(docs, round_robin_weights(SOURCE_WEIGHTS)).documents()


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        checkpoint = checkpoint.replaced_by(result) if checkpoint else Stored(result)
        docs = checkpoint.rows
    return docs
