"""Incremental, reversible deduplication of lines shared by many documents.

A line's key is its 128-bit digest after trimming ASCII whitespace and lower-casing A-Z.
The index records which documents contain each key, with exact counts. Sharded cuckoo filters store the keys whose
count has reached the threshold. A key is added to its filter when an insert raises the count to the threshold, and
removed when a delete takes it back below. Cleaning probes the filters first, so only the few candidate lines are
joined against the exact counts. Texts are never modified in place: deleting documents from the index
restores the lines that were dropped because of them.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.llm.arrays import places, run_starts
from shelfwright.llm.cuckoo import CuckooFilter
from shelfwright.llm.documents import (
    join_on_row_key,
    select_keyed_texts,
    text_or_empty,
    unused_column_name,
)
from shelfwright.llm.tokens import as_bytes, chunk_slices
from shelfwright.llm.workspace import Stored
from shelfwright.operators.lookup import lookup, materialize_with_stats
from shelfwright.session import BROADCAST_BYTES, ROWS_PER_TASK, get_setting
from shelfwright.sources.store import Store, create_empty_df

_TABLE_SCHEMAS = {
    "references": "key binary, doc_id long",
    "counts": "key binary, documents long, keeper long",
    "filters": "shard long, slots binary",
}
_LINE_SCHEMA = "row_key string, doc_id long, line int, key binary"
_CHUNK_BYTES = 8 << 20

_LineBatch = pa.Table | pa.RecordBatch


@dataclass(frozen=True)
class LineDedupRule:
    """A line is a duplicate if it has at least ``min_chars`` code points and is in at least ``min_documents`` documents."""

    min_chars: int = 40
    min_documents: int = 5
    keys_per_shard: int = 250_000


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index. Updates return a new snapshot and leave this one usable.

    Documents are identified by ``doc_id``: rows sharing an id form one document with the union of their lines, so
    inserts are idempotent. Rows with a null id are not indexed, but are still cleaned.

    Attributes:
        references: One row per ``key`` and ``doc_id`` that contains it.
        counts: The number of ``documents`` per ``key``, and their maximum id as ``keeper``.
        filters: The serialized cuckoo filter (``slots``) of the duplicate keys in each ``shard``.
    """

    rule: LineDedupRule
    shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, rule: LineDedupRule = LineDedupRule()
    ) -> "LineIndex":
        """Create an empty index."""
        tables = {
            name: create_empty_df(spark, StructType.fromDDL(schema))
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(rule, spark.sparkContext.defaultParallelism, **tables)

    @classmethod
    def load(cls, store: Store) -> "LineIndex":
        """Load the most recently saved index from a store."""
        version = store.current()
        tables = {name: store.read(name, version) for name in _TABLE_SCHEMAS}
        return cls(
            LineDedupRule(**version.notes["rule"]), version.notes["shards"], **tables
        )

    def save(self, store: Store) -> None:
        """Commit all three tables together as the store's next version."""
        tables = store.write_all({name: getattr(self, name) for name in _TABLE_SCHEMAS})
        store.commit(
            store.latest().successor(tables, rule=asdict(self.rule), shards=self.shards)
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Index the lines of these documents without rescanning previously inserted texts."""
        incoming_refs_df = (
            _extract_candidate_lines(docs, self.rule.min_chars)
            .where("doc_id is not null")
            .select("key", "doc_id")
            .distinct()
        )
        new_refs_df = Stored(
            incoming_refs_df.join(self.references, ["key", "doc_id"], "left_anti")
        ).rows
        added_counts_df = new_refs_df.groupBy("key").agg(
            F.expr("count(*) as gained"), F.expr("max(doc_id) as newest")
        )
        changed_counts_df = added_counts_df.join(self.counts, "key", "left").selectExpr(
            "key",
            "coalesce(documents, 0) as before",
            "coalesce(documents, 0) + gained as documents",
            "greatest(keeper, newest) as keeper",
        )
        return self._with_changes(
            self.references.unionByName(new_refs_df), changed_counts_df
        )

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove documents by ``doc_id``, as if they had never been inserted. Unknown ids are ignored."""
        doc_ids = materialize_with_stats(
            docs.select(F.col("doc_id").cast("long")).distinct()
        )
        remaining_refs_df = Stored(
            lookup(self.references, doc_ids, "doc_id", "left_anti")
        ).rows
        removed_counts = materialize_with_stats(
            lookup(self.references, doc_ids, "doc_id", "left_semi")
            .groupBy("key")
            .count()
        )
        affected_refs_df = lookup(remaining_refs_df, removed_counts, "key", "left_semi")
        remaining_counts_df = affected_refs_df.groupBy("key").agg(
            F.expr("count(*) as still"), F.expr("max(doc_id) as keeper")
        )
        changed_counts_df = removed_counts.frame.join(
            remaining_counts_df, "key", "left"
        ).selectExpr(
            "key",
            "coalesce(still, 0) + count as before",
            "coalesce(still, 0) as documents",
            "keeper",
        )
        return self._with_changes(remaining_refs_df, changed_counts_df)

    def clean(self, docs: DataFrame, with_counts: bool = True) -> DataFrame:
        """Drop duplicate lines from ``text``, except in each key's ``keeper`` document.

        ``with_counts`` adds ``n_lines``, counted before dropping, and ``n_dropped``. Lines are split on ``\\n``. A null
        or empty text counts as one empty line and is left unchanged. A text that loses all its lines becomes empty.
        """
        candidates_df = Stored(self._suspect_lines(docs)).rows
        duplicate_keys = materialize_with_stats(
            self._repeated(self.counts).select("key", "keeper")
        )
        duplicates_df = lookup(candidates_df, duplicate_keys, "key", "inner").where(
            "not doc_id <=> keeper"
        )
        dropped_col = unused_column_name(docs)
        flagged_df = join_on_row_key(
            docs,
            duplicates_df.groupBy("row_key").agg(
                F.collect_set("line").alias(dropped_col)
            ),
        )
        lines_col = unused_column_name(flagged_df)
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
        )
        cleaned_text = F.array_join(
            F.transform(retained_indices, lambda index: F.col(lines_col)[index]), "\n"
        )
        output_columns = {
            "text": F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
                cleaned_text
            )
        }
        if with_counts:
            output_columns["n_lines"] = F.size(lines_col).cast("long")
            output_columns["n_dropped"] = F.coalesce(
                F.array_size(dropped_col), F.lit(0)
            ).cast("long")
        return (
            flagged_df.withColumn(lines_col, F.split(text_or_empty(), "\n"))
            .withColumns(output_columns)
            .drop(dropped_col, lines_col)
        )

    def _repeated(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.where(F.col("documents") >= self.rule.min_documents)

    def _with_changes(
        self, references_df: DataFrame, changed_counts_df: DataFrame
    ) -> "LineIndex":
        """Return the next snapshot, given the old (``before``) and new count of every changed key."""
        changed_counts_df = Stored(changed_counts_df).rows
        unchanged_counts_df = Stored(
            self.counts.join(changed_counts_df, "key", "left_anti")
        ).rows
        counts_df = unchanged_counts_df.unionByName(
            changed_counts_df.where("documents > 0").drop("before")
        )
        new_index = replace(self, references=references_df, counts=counts_df)

        duplicate_keys_df = self._repeated(counts_df)
        required_shards = -(-duplicate_keys_df.count() // self.rule.keys_per_shard)
        if required_shards > self.shards:
            return replace(
                new_index,
                shards=2 * required_shards,
                filters=Stored(
                    _build_filters(
                        _with_shard_and_hash(duplicate_keys_df, 2 * required_shards)
                    )
                ).rows,
            )

        is_duplicate, was_duplicate = (
            F.col(name) >= self.rule.min_documents for name in ("documents", "before")
        )
        crossings_df = _with_shard_and_hash(
            changed_counts_df.where(is_duplicate != was_duplicate).select(
                "key", is_duplicate.alias("enters")
            ),
            self.shards,
        )
        by_shard = self.filters.groupBy("shard").cogroup(crossings_df.groupBy("shard"))
        filters_df = Stored(
            by_shard.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        ).rows
        # Filters do not store their keys and cannot be resized, so rebuild overflowed ones from the exact counts.
        overflowed_df = _with_shard_and_hash(duplicate_keys_df, self.shards).join(
            filters_df.where("slots is null"), "shard", "left_semi"
        )
        return replace(
            new_index,
            filters=filters_df.where("slots is not null").unionByName(
                Stored(_build_filters(overflowed_df)).rows
            ),
        )

    def _suspect_lines(self, docs: DataFrame) -> DataFrame:
        """Return candidate duplicate lines, broadcasting the filters if their total size is within the threshold."""
        spark, num_shards = docs.sparkSession, self.shards
        if (self.filters.agg(F.sum(F.length("slots"))).first()[0] or 0) <= get_setting(
            spark, BROADCAST_BYTES
        ):
            broadcast_filters = spark.sparkContext.broadcast(
                dict(self.filters.collect())
            )
            return _extract_candidate_lines(
                docs,
                self.rule.min_chars,
                lambda lines: _probe_filters(
                    broadcast_filters.value, num_shards, lines
                ),
            )

        # Otherwise shuffle lines by shard. Salt large shards (the lane column) and replicate the filter per salt value.
        sharded_df = Stored(
            _with_shard_and_hash(
                _extract_candidate_lines(docs, self.rule.min_chars), num_shards
            ).drop("hash")
        ).rows
        tasks_needed = F.ceil(F.count("*") / get_setting(spark, ROWS_PER_TASK))
        salt_counts = materialize_with_stats(
            sharded_df.groupBy("shard").agg(tasks_needed.alias("lanes"))
        )
        salted_df = lookup(sharded_df, salt_counts, "shard").withColumn(
            "lane", F.expr("pmod(xxhash64(row_key, line), lanes)")
        )
        replicas_df = lookup(self.filters, salt_counts, "shard", "inner")
        replicas_df = replicas_df.selectExpr(
            "*", "explode(sequence(0, lanes - 1)) as lane"
        )
        cogrouped = (
            Stored(replicas_df)
            .rows.groupBy("shard", "lane")
            .cogroup(salted_df.groupBy("shard", "lane"))
        )
        return cogrouped.applyInArrow(
            lambda filters, lines: _probe_filters(
                _filters_by_shard(filters), num_shards, lines
            ),
            _LINE_SCHEMA,
        )


def _extract_candidate_lines(
    docs: DataFrame,
    min_chars: int,
    line_filter: Callable[[_LineBatch], _LineBatch] = lambda lines: lines,
) -> DataFrame:
    """Return the ``key`` and 0-based ``line`` number of each line that meets ``min_chars`` and passes ``line_filter``."""

    def split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES)
        ):
            line_lists = pc.split_pattern(pc.ascii_lower(rows["text"]), "\n")
            lines = pc.ascii_trim_whitespace(line_lists.flatten())
            is_long_enough = pc.greater_equal(pc.utf8_length(lines), min_chars)
            line_numbers = pa.array(
                places(pc.list_value_length(line_lists).to_numpy()), pa.int32()
            ).filter(is_long_enough)
            keys = pa.array(
                map(xxhash.xxh3_128_digest, as_bytes(lines.filter(is_long_enough))),
                pa.binary(),
            )
            parent_rows = rows.select(["row_key", "doc_id"]).take(
                pc.list_parent_indices(line_lists).filter(is_long_enough)
            )
            yield line_filter(
                parent_rows.append_column("line", line_numbers).append_column(
                    "key", keys
                )
            )

    return select_keyed_texts(docs).mapInArrow(split_lines, _LINE_SCHEMA)


def _with_shard_and_hash(keys_df: DataFrame, num_shards: int) -> DataFrame:
    """Add ``shard`` and the filter ``hash``, derived from 60 bits of the key's first and second half respectively."""
    first_half, second_half = (
        F.expr(f"bigint(conv(substr(hex(key), {start}, 15), 16, 10))")
        for start in (1, 17)
    )
    return keys_df.withColumns({"shard": first_half % num_shards, "hash": second_half})


def _build_filters(sharded_df: DataFrame) -> DataFrame:
    def build_shard_filter(shard: tuple, keys: pa.Table) -> pa.Table:
        return _filter_row(
            shard, CuckooFilter.holding(np.sort(keys["hash"].to_numpy()))
        )

    return (
        sharded_df.select("shard", "hash")
        .groupBy("shard")
        .applyInArrow(build_shard_filter, _TABLE_SCHEMAS["filters"])
    )


def _update_filter(shard: tuple, stored: pa.Table, crossings: pa.Table) -> pa.Table:
    added, removed = (
        np.sort(crossings.filter(pc.field("enters") == is_added)["hash"].to_numpy())
        for is_added in (True, False)
    )
    if not len(stored):
        return _filter_row(shard, CuckooFilter.holding(added))
    return _filter_row(
        shard, CuckooFilter(stored["slots"][0].as_py()).changed(added, removed)
    )


def _filter_row(shard: tuple, cuckoo_filter: CuckooFilter | None) -> pa.Table:
    return pa.table(
        {
            "shard": [shard[0].as_py()],
            "slots": pa.array(
                [cuckoo_filter and cuckoo_filter.to_bytes()], pa.binary()
            ),
        }
    )


def _filters_by_shard(filters: pa.Table) -> dict[int, bytes]:
    return dict(zip(filters["shard"].to_pylist(), filters["slots"].to_pylist()))


def _probe_filters(
    filters: dict[int, bytes], num_shards: int, lines: _LineBatch
) -> _LineBatch:
    key_halves = (np.frombuffer(b"".join(as_bytes(lines["key"])), ">u8") >> 4).astype(
        np.int64
    )
    shard_ids = key_halves[0::2] % num_shards
    hashes = key_halves[1::2]
    order = np.argsort(shard_ids)
    is_candidate = np.zeros(len(lines), bool)
    for indices in np.split(order, np.flatnonzero(run_starts(shard_ids[order])))[1:]:
        if slots := filters.get(shard_ids[indices[0]]):
            is_candidate[indices] = CuckooFilter(slots).contains(hashes[indices])
    return lines.select(["row_key", "doc_id", "line", "key"]).filter(
        pa.array(is_candidate)
    )
