"""Tests for language identification by cross-parsing."""

import random

import pyarrow as pa

from shelfwright.llm import queries
from shelfwright.llm.documents import read_table
from shelfwright.llm.language import (
    SEGMENT_BYTES,
    CrossParser,
    LanguageModel,
    build_suffix_automaton,
)
from tests.llm.corpus import make_edge_case_rows, generate_text, table
from tests.support import to_sorted_tuples


def parse_by_substring_search(text, sample):
    num_phrases = num_unknown = 0
    for start in range(0, len(text), SEGMENT_BYTES):
        remaining = text[start : start + SEGMENT_BYTES]
        while remaining:
            match_len = 0
            while match_len < len(remaining) and remaining[: match_len + 1] in sample:
                match_len += 1
            num_phrases = num_phrases + bool(match_len)
            num_unknown = num_unknown + (not match_len)
            remaining = remaining[match_len or 1 :]
    return num_phrases, num_unknown


def test_suffix_automaton_finds_longest_matches():
    rng = random.Random(0)
    for sample in ["a", "aaaa", "abcbcabc", "".join(rng.choices("abé ", k=500))]:
        texts = [
            "",
            sample,
            sample * 3,
            *("".join(rng.choices("aabbcé ", k=size)) for size in (1, 50, 3_000)),
        ]

        phrase_counts, unknown_counts = CrossParser(pa.array(texts)).count(
            build_suffix_automaton(sample.encode())
        )

        expected = [
            parse_by_substring_search(text.encode(), sample.encode()) for text in texts
        ]
        assert list(zip(phrase_counts, unknown_counts)) == expected


def test_identifies_language_of_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )

    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )


def test_handles_edge_cases_ties_and_unidentified_documents(spark):
    train_rows = [
        (doc_id, generate_text(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 5)
    ]
    model = LanguageModel.fit(
        table(
            spark,
            [
                *train_rows,
                (20, "zzz", "cc"),
                (21, "123", "digits"),
                *make_edge_case_rows(),
            ],
        )
    )
    rows = [
        (1, generate_text(50, 200) + " " + generate_text(51, 900, "bb").upper()),
        (2, "12 + 34 = 46"),
        (3, "言語"),
        *make_edge_case_rows(),
    ]
    docs_df = table(spark, rows)

    predictions = {
        doc_id: rest
        for doc_id, *rest in to_sorted_tuples(
            model.identify(docs_df), "doc_id", "lang_pred", "round(score, 2)"
        )
    }
    identified_df = model.keep_identified(docs_df.where("doc_id > 0"))

    assert [predictions[doc_id] for doc_id in (1, 3, 9006)] == [
        ["bb", 1.0],
        ["aa", 0.33],
        ["aa", 1.0],
    ]
    assert all(predictions[doc_id] == ["und", 0.0] for doc_id in (2, 9001, 9002, 9003))
    assert identified_df.columns == docs_df.columns and to_sorted_tuples(
        identified_df, "doc_id"
    ) == [(1,), (9004,), (9004,), (9004,), (9006,)]


def test_model_respects_size_limit_with_hundreds_of_languages(spark):
    def make_text(seed, lang_id):
        # Each synthetic language has its own three-character alphabet.
        return "".join(
            chr(0x4E00 + 3 * lang_id + offset)
            for offset in random.Random(seed).choices(range(3), k=400)
        )

    train_rows, eval_rows = (
        [(lang_id, make_text(seed, lang_id), f"l{lang_id}") for lang_id in range(200)]
        for seed in (0, 1)
    )

    model = LanguageModel.fit(table(spark, train_rows), model_bytes=1 << 21)

    assert sum(len(automaton["edges"]) for automaton in model.automata) <= 1 << 21
    assert to_sorted_tuples(
        model.identify(table(spark, eval_rows)), "doc_id", "lang_pred"
    ) == [row[::2] for row in eval_rows]


def test_empty_tables(spark):
    model = LanguageModel.fit(table(spark, []))

    assert model.identify(table(spark, [])).count() == 0
    assert to_sorted_tuples(
        model.identify(table(spark, [(1, "words")])), "lang_pred", "score"
    ) == [("und", 0.0)]
