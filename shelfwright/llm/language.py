"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a sample of labelled text, stored as a suffix automaton that accepts exactly its substrings.
A document is greedily parsed into the longest phrases that occur in the sample. Encoding a phrase costs the log of
the sample length, so phrase count times that cost estimates the cross entropy. The lowest-cost language is predicted.
Texts are compared as lower-case UTF-8 bytes, which works for any script.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, zip_longest
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import run_ids_from_lengths, places, softmax, sum_by_group
from shelfwright.llm.documents import unused_column_name, with_struct_fields
from shelfwright.llm.tokens import as_bytes, map_texts, utf8_bytes
from shelfwright.llm.workspace import Stored
from shelfwright.operators.lookup import lookup, materialize_with_stats

UNDETERMINED = "und"

# Texts are split into segments of this many bytes for vectorized parsing. Phrases never cross a segment boundary.
SEGMENT_BYTES = 1024

_LETTER_PATTERN = r"\p{L}"
_PASSAGE_BYTES = 256
# A suffix automaton has at most three edges per input byte, and each edge is three 32-bit integers.
_AUTOMATON_BYTES_PER_BYTE = 36
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """One record per language, sorted by name, with its ``lang``, sample ``length`` and automaton ``edges``."""

    automata: list[dict[str, Any]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = 500,
        sample_bytes: int = 1 << 16,
        model_bytes: int = 128 << 20,
    ) -> "LanguageModel":
        """Build one automaton per ``lang`` from ``sample_bytes`` of text out of at most ``max_documents`` documents.

        Documents are sampled by text hash. Rows with a null language or no letters are ignored, and passages are
        deduplicated. There is no limit on the number of languages: ``model_bytes``, the broadcast size limit, is
        split equally among them, and each sample is truncated so that its automaton fits that share.
        """
        labelled_df = docs.select(
            F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
        )
        valid_df = labelled_df.where(
            F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
        )
        # Keep the minimum hash per bucket. This avoids a sort, and a heavily duplicated text fills only one bucket.
        hashed_df = valid_df.withColumn("draw", F.xxhash64("text"))
        buckets = hashed_df.groupBy("lang", F.pmod("draw", F.lit(max_documents)))
        sampled_hashes = materialize_with_stats(
            buckets.agg(F.min("draw").alias("draw")).select("lang", "draw")
        )
        num_languages = max(1, sampled_hashes.frame.select("lang").distinct().count())
        max_length = max(
            1,
            min(
                sample_bytes, model_bytes // (num_languages * _AUTOMATON_BYTES_PER_BYTE)
            ),
        )
        sample_df = lookup(
            hashed_df, sampled_hashes, ["lang", "draw"], "left_semi"
        ).distinct()
        schema = "lang string, length long, edges binary"
        automata_df = Stored(
            sample_df.groupBy("lang").applyInArrow(
                lambda group: _build_language_automaton(group, max_length), schema
            )
        ).rows
        return cls([row.asDict() for row in sorted(automata_df.collect())])

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add each document's predicted language as ``lang_pred`` and its probability as ``score``.

        Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages.
        Ties are broken by language name, ascending.
        """
        return with_struct_fields(docs, self._verdict(docs), "lang_pred", "score")

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, languages: Sequence[str] = ()
    ) -> DataFrame:
        """Keep rows whose language is identified with at least ``min_score``, restricted to ``languages`` if given."""
        prediction_col = unused_column_name(docs)
        language = F.col(prediction_col)["lang_pred"]
        score = F.col(prediction_col)["score"]
        is_accepted = (
            language.isin(*languages) if languages else language != UNDETERMINED
        )
        return (
            docs.withColumn(prediction_col, self._verdict(docs))
            .where(is_accepted & (score >= min_score))
            .drop(prediction_col)
        )

    def _verdict(self, docs: DataFrame) -> Column:
        broadcast_automata = docs.sparkSession.sparkContext.broadcast(self.automata)
        result_type = "struct<lang_pred: string, score: double>"
        return map_texts(
            F.col("text"),
            lambda texts: _identify_languages(broadcast_automata.value, texts),
            result_type,
            _CHUNK_BYTES,
        )


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the sample's minimal suffix automaton as (state, byte, next state) rows. The initial state is 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return np.array(
        [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ],
        np.int32,
    )


class CrossParser:
    """Vectorized parser for a batch of texts. Each array operation advances every segment by one byte."""

    def __init__(self, texts: pa.Array):
        data, lengths = utf8_bytes(texts)
        segment_counts = -(-lengths // SEGMENT_BYTES)
        text_ids = run_ids_from_lengths(segment_counts)
        offsets = places(segment_counts) * SEGMENT_BYTES
        sizes = np.minimum(lengths[text_ids] - offsets, SEGMENT_BYTES)
        longest_first = np.argsort(-sizes)
        starts = ((np.cumsum(lengths) - lengths)[text_ids] + offsets)[longest_first]
        active_counts = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )
        self._steps = [
            data[starts[:count] + step] for step, count in enumerate(active_counts)
        ]
        self._text = text_ids[longest_first]
        self._texts = len(texts)

    def count(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text counts of longest-match phrases and of bytes that never occur in the sample."""
        byte_to_column, table = _build_transition_table(edges)
        width = table.shape[1]
        state, phrase_counts, unknown_counts = np.zeros((3, len(self._text)), np.int32)
        for step_bytes in self._steps:
            num_active = len(step_bytes)
            state = table.take(state[:num_active] + byte_to_column.take(step_bytes))
            phrase_counts[:num_active] += state < width * width
            unknown_counts[:num_active] += state == 0
        return sum_by_group(
            self._text, phrase_counts - unknown_counts, self._texts
        ), sum_by_group(self._text, unknown_counts, self._texts)


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column mapping and a dense transition table in which a missing edge starts a new phrase.

    Column 0 is for bytes absent from the sample. The first rows, one per column, represent a phrase that has just
    started with that byte; the automaton's states follow. Entries are flat offsets (row index times width).
    """
    state, byte, target = edges.T
    from_start = state == 0
    width = int(from_start.sum()) + 1
    byte_to_column = np.zeros(256, np.int32)
    byte_to_column[byte[from_start]] = np.arange(1, width)
    table = np.empty((width + target.max() + 1, width), np.int32)
    table[:] = np.arange(width) * width
    table[width + state, byte_to_column[byte]] = (width + target) * width
    table[1:width] = table[width + target[from_start]]
    return byte_to_column, table


def _build_language_automaton(documents: pa.Table, sample_bytes: int) -> pa.Table:
    """Build one language's automaton from shuffled passages, sampled round-robin across its documents."""
    shuffled = [
        sorted(
            (
                text[start : start + _PASSAGE_BYTES]
                for start in range(0, len(text), _PASSAGE_BYTES)
            ),
            key=zlib.crc32,
        )
        for text in as_bytes(
            pc.utf8_lower(documents.sort_by("draw")["text"].combine_chunks())
        )
    ]
    passages = dict.fromkeys(chain.from_iterable(zip_longest(*shuffled, fillvalue=b"")))
    sample = b"".join(passages)[:sample_bytes]
    edges = build_suffix_automaton(sample).tobytes()
    return pa.table(
        {"lang": documents["lang"][:1], "length": [len(sample)], "edges": [edges]}
    )


def _identify_languages(automata: list[dict[str, Any]], texts: pa.Array) -> pa.Array:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if automata:
        parser = CrossParser(pc.utf8_lower(texts))
        phrase_costs = np.log([automaton["length"] + 1 for automaton in automata])
        costs = np.empty((len(texts), len(automata)))
        for index, automaton in enumerate(automata):
            phrase_counts, unknown_counts = parser.count(
                np.frombuffer(automaton["edges"], np.int32).reshape(-1, 3)
            )
            # Unknown bytes cost the same in every language, so an unseen script does not bias the prediction.
            costs[:, index] = phrase_counts * phrase_costs[index] + unknown_counts * (
                phrase_costs.max() + np.log(256)
            )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        predictions[has_letter] = [
            automata[best]["lang"] for best in costs[has_letter].argmin(axis=1)
        ]
        scores[has_letter] = softmax(-costs[has_letter]).max(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )
