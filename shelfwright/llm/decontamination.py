"""Detect and remove benchmark passages in training text, using only DataFrame operations.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each benchmark item is split
into sliding windows (n-grams) of ``window`` words; a shorter item forms a single window. The window hashes are
broadcast, documents are scanned without a shuffle, and each hash match is verified word by word. Only matching windows
are shuffled; they are then joined back to their documents. If the benchmark's measured size is too large to
broadcast, a shuffle join is used instead, with the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.documents import (
    ascii_lower,
    join_on_row_key,
    select_keyed_texts,
    text_or_empty,
    unused_column_name,
)
from shelfwright.operators.lookup import MeasuredFrame, lookup, materialize_with_stats

# ASCII characters other than letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Each window's first word is hashed into this many buckets, which bounds the size of the window length table.
_FIRST_WORD_BUCKETS = 1 << 18


class Benchmark:
    """An index of the word windows in a DataFrame with ``item_id`` and ``text`` columns.

    Items with no words, including null texts, produce no windows. Rows that share an ID count as one item. Windows
    from an item with a null ID still match, but the item is omitted from ``item_ids``.
    """

    def __init__(self, items: DataFrame, window: int = 13):
        if window < 1:
            raise ValueError("a window needs at least one word")
        windows = (
            items.select("item_id", _words(text_or_empty()).alias("words"))
            .where("size(words) > 0")
            .withColumn(
                "start",
                F.expr(
                    f"explode(sequence(1, greatest(1, size(words) - {window:d} + 1)))"
                ),
            )
            .groupBy(F.slice("words", "start", window).alias("expected"))
            .agg(F.collect_set("item_id").alias("item_ids"))
        )
        self._windows: MeasuredFrame = materialize_with_stats(
            windows.withColumn("hash", F.xxhash64("expected"))
        )

    def overlap(self, docs: DataFrame, min_percent: float = 5) -> DataFrame:
        """Add columns describing each document's overlap with the benchmark.

        Adds ``n_words``, ``hit_words`` (zero-based positions of the words in any matched window), their count
        ``n_hit``, the sorted ``item_ids`` of matched items, and ``contaminated`` (at least one word and at least
        ``min_percent`` percent of all words match). A null text has no words. Duplicate rows get identical results.
        """
        counted = docs.withColumn(
            "n_words",
            F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long"),
        )
        joined = join_on_row_key(counted, self._hits(docs))
        return (
            joined.withColumns(
                {
                    name: F.coalesce(name, F.array())
                    for name in ("hit_words", "item_ids")
                }
            )
            .withColumn("n_hit", F.size("hit_words").cast("long"))
            .withColumn(
                "contaminated",
                _is_contaminated(F.col("n_hit"), F.col("n_words"), min_percent),
            )
        )

    def drop_documents(self, docs: DataFrame, min_percent: float = 5) -> DataFrame:
        """Drop the rows that :meth:`overlap` flags as contaminated and return the rest unchanged."""
        hit_count_col = unused_column_name(docs)
        joined = join_on_row_key(
            docs,
            self._hits(docs).select(
                "row_key", F.size("hit_words").cast("long").alias(hit_count_col)
            ),
        )
        contaminated = _is_contaminated(
            F.col(hit_count_col),
            F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long"),
            min_percent,
        )
        return joined.where(F.col(hit_count_col).isNull() | ~contaminated).drop(
            hit_count_col
        )

    def drop_spans(self, docs: DataFrame) -> DataFrame:
        """Remove matched words and their trailing separators from ``text``, keeping all rows. Null stays null."""
        hits_col = unused_column_name(docs)
        joined = join_on_row_key(
            docs, self._hits(docs).select("row_key", F.col("hit_words").alias(hits_col))
        )
        tokens_col = unused_column_name(joined)
        tokens = F.regexp_extract_all(
            "text", F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
        )
        unmatched_positions = F.array_except(
            F.sequence(F.lit(0), F.size(tokens_col) - 1), hits_col
        )
        unmatched_text = F.array_join(
            F.transform(unmatched_positions, lambda pos: F.col(tokens_col)[pos]), ""
        )
        cleaned_text = F.concat(
            F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0), unmatched_text
        )
        return (
            joined.withColumn(tokens_col, F.when(F.col(hits_col).isNotNull(), tokens))
            .withColumn(
                "text",
                F.when(F.col(hits_col).isNull(), F.col("text")).otherwise(cleaned_text),
            )
            .drop(hits_col, tokens_col)
        )

    def _hits(self, docs: DataFrame) -> DataFrame:
        """Return ``hit_words`` and ``item_ids`` for each ``row_key`` with at least one match."""
        lengths = self._windows.frame.select(
            _bucket(F.col("expected")[0]), F.size("expected").alias("length")
        )
        # posexplode_outer stops Spark from adding a filter for empty arrays, which would tokenize each text twice.
        windows = (
            select_keyed_texts(docs)
            .select("row_key", _words(F.col("text")).alias("words"))
            .select("*", F.posexplode_outer("words").alias("start", "word"))
            .select("*", _bucket(F.col("word")))
            .join(F.broadcast(lengths.distinct()), "bucket")
            .selectExpr("row_key", "start", "slice(words, start + 1, length) as seen")
            .withColumn("hash", F.xxhash64("seen"))
        )
        # A plain equality check would become part of the join key and be copied for every window.
        words_match = F.expr("array_contains(array(expected), seen)")
        hits = lookup(windows, self._windows, "hash", "inner").where(words_match)
        return hits.groupBy("row_key").agg(
            _collect_array_union(
                F.expr("sequence(start, start + size(expected) - 1)")
            ).alias("hit_words"),
            _collect_array_union(F.col("item_ids")).alias("item_ids"),
        )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD_PATTERN), 0)


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(_FIRST_WORD_BUCKETS)).alias("bucket")


def _collect_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _is_contaminated(
    hit_count: Column, word_count: Column, min_percent: float
) -> Column:
    return (hit_count > 0) & (100 * hit_count >= min_percent * word_count)
