"""Main-text extraction with a recurrent block labeller (Leonhardt, Anand and Khosla, 2020).

A page is a sequence of leaf blocks. Each block's feature vector encodes the tags and names on its DOM path, its hashed
words, and a few layout features. A bidirectional LSTM reads the whole sequence and classifies each block as
article or boilerplate, so every prediction uses the context of the entire page.
"""

import math
import random
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm import lstm
from shelfwright.llm.arrays import run_ids_from_lengths, places
from shelfwright.llm.exchange import pack_arrays, unpack_arrays
from shelfwright.llm.html_blocks import Element, Page, read_page
from shelfwright.llm.page_labels import (
    ARTICLE_NAMES,
    BOILERPLATE_NAMES,
    SyntheticPage,
    generate_filler_paragraphs,
    infer_labels_from_markup,
    tokenize_element_names,
)
from shelfwright.llm.tokens import hash_strings, map_texts, split_words

# Standard HTML block-level elements that each get a dedicated feature.
_TAGS = (
    "article aside blockquote dd dialog div dl figcaption figure footer form h1 h2 h3 h4 header label li main menu "
    "nav ol p pre section table td th ul"
).split()
_FEATURE_INDEX = {
    name: index
    for index, name in enumerate([*_TAGS, "named as furniture", "named as article"])
}
_NAME_BUCKETS = 32
_WORD_BUCKETS = 32
_NUM_PATH_FEATURES = len(_FEATURE_INDEX) + _NAME_BUCKETS
_NUM_LAYOUT_FEATURES = 14
_WRAPPER_FEATURE_MASK = sum(
    1 << index
    for name, index in _FEATURE_INDEX.items()
    if name not in ("form", "named as furniture")
)

_EMBEDDED, _HIDDEN = 48, 24
_LAYOUTS = 3_000
_STEPS = 600
_PAGES_PER_STEP = 24
_RATE = 0.01
# Per-page size limits that bound the cost of training. They do not apply to extraction.
_SAMPLE_PAGE_BYTES = 256 << 10
_SAMPLE_PAGE_BLOCKS = 150
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class BlockLabeller:
    """A trained model that classifies blocks as article or boilerplate."""

    weights: lstm.Weights

    @classmethod
    def fit(cls, pages: DataFrame, max_pages: int = 400) -> "BlockLabeller":
        """Train in a single task on at most ``max_pages`` rows with an ``html`` of up to 256 KiB, sampled by hash.

        No annotation is needed; see :mod:`shelfwright.llm.page_labels`. If no pages are usable, the model is trained
        on synthetic pages of filler text.
        """

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights = _train(
                sorted(
                    {
                        html
                        for batch in batches
                        for html in batch["sample"].flatten().to_pylist()
                    }
                )
            )
            yield pa.record_batch(
                {
                    "name": list(weights),
                    "values": [pack_arrays(values) for values in weights.values()],
                }
            )

        html = pages.select(
            F.make_valid_utf8(F.col("html").cast("string")).alias("html")
        )
        candidates = html.where(
            F.octet_length("html") <= _SAMPLE_PAGE_BYTES
        ).withColumn("draw", F.xxhash64("html"))
        sample = (
            candidates.orderBy("draw")
            .limit(max_pages)
            .agg(F.collect_list("html").alias("sample"))
        )
        weight_rows = sample.mapInArrow(train, "name string, values binary").collect()
        return cls({name: unpack_arrays(values)[0] for name, values in weight_rows})

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add the main ``text`` extracted from each full ``html`` page, and its length in code points as ``n_chars``.

        Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
        newlines; ``<br>`` ends a block. A page that is null, empty or has no main content yields an empty string.
        Rows are processed independently, and blocks with a probability of at least 0.5 are kept.
        """
        weights = self.weights
        text = map_texts(
            F.col("html"),
            lambda batch: _extract_main_texts(weights, batch),
            "string",
            _CHUNK_BYTES,
        )
        return pages.withColumn("text", text).withColumn(
            "n_chars", F.length("text").cast("long")
        )


def extract_block_features(pages: Sequence[Page]) -> np.ndarray:
    """Build a matrix with one row per block, containing its DOM path, element, hashed word and layout features."""
    masks = np.array(
        [mask_pair for page in pages for mask_pair in _path_features(page)], np.uint64
    ).reshape(-1, 2)
    bits = np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")
    words = split_words(
        pa.array([block.text for page in pages for block in page.blocks], pa.string())
    )
    buckets = (hash_strings(words.distinct) % np.uint64(_WORD_BUCKETS)).astype(
        np.int64
    )[words.indexes]
    counts = np.bincount(
        run_ids_from_lengths(words.lengths) * _WORD_BUCKETS + buckets,
        minlength=len(masks) * _WORD_BUCKETS,
    )
    frequencies = counts.reshape(-1, _WORD_BUCKETS) / (words.lengths[:, None] + 4)
    layout = np.array(
        [row for page in pages for row in _layout_features(page)]
    ).reshape(-1, _NUM_LAYOUT_FEATURES)
    return np.hstack(
        [
            bits[:, :_NUM_PATH_FEATURES],
            bits[:, 64 : 64 + len(_FEATURE_INDEX)],
            frequencies,
            layout,
        ],
        dtype=np.float32,
    )


def _path_features(page: Page) -> Iterator[tuple[int, int]]:
    """Return two tag and name bitmasks per block: one for all enclosing elements and one for the innermost."""
    element_masks: dict[Element, int] = {}
    path_masks: dict[Element | None, int] = {None: 0}
    for element in page.elements:
        bits = 1 << _FEATURE_INDEX[element.tag] if element.tag in _FEATURE_INDEX else 0
        for name in (
            tokenize_element_names(element)
            if element.tag not in ("html", "body")
            else ()
        ):
            bits |= (name in BOILERPLATE_NAMES) << _FEATURE_INDEX["named as furniture"]
            bits |= (name in ARTICLE_NAMES) << _FEATURE_INDEX["named as article"]
            bits |= 1 << len(_FEATURE_INDEX) + zlib.crc32(name.encode()) % _NAME_BUCKETS
        if page.is_frame(element):
            bits &= _WRAPPER_FEATURE_MASK
        element_masks[element], path_masks[element] = (
            bits,
            path_masks[element.parent] | bits,
        )
    return (
        (path_masks[block.element], element_masks[block.element])
        for block in page.blocks
    )


def _layout_features(page: Page) -> Iterator[tuple[float, ...]]:
    """Yield features for each block's length, links, surrounding text and DOM distance from the previous block."""
    depth: dict[Element | None, int] = {None: 0}
    for element in page.elements:
        depth[element] = depth[element.parent] + 1

    previous = page.elements[0]
    seen_h1 = False
    total_chars = page.elements[0].chars
    for block in page.blocks:
        element, text = block.element, block.text
        ancestor, node = previous, element
        while ancestor is not node:
            ancestor, node = (
                (ancestor.parent, node)
                if depth[ancestor] > depth[node]
                else (ancestor, node.parent)
            )
        parent = element.parent or element
        seen_h1 = seen_h1 or element.tag == "h1"
        yield (
            math.log(len(text)) / 3 - 1,
            min(len(text), 500) / 500,
            block.linked,
            text[-1] in ".!?。",
            "©" in text,
            seen_h1,
            min(depth[previous] - depth[ancestor], 4) / 2,
            min(depth[element] - depth[ancestor], 4) / 2,
            previous.parent is parent,
            *(
                container.chars / total_chars
                for container in (ancestor, element, parent, parent.parent or parent)
            ),
            parent.linked_chars / parent.chars,
        )
        previous = element


def _train(sample: Sequence[str]) -> lstm.Weights:
    rng = random.Random(0)
    np_rng = np.random.default_rng(0)
    labelled_pages = [
        (page, labels)
        for page in map(read_page, sample)
        if (labels := infer_labels_from_markup(page))
    ]
    articles = [
        [block.text for block in compress(page.blocks, labels)]
        for page, labels in labelled_pages
    ]
    articles += [generate_filler_paragraphs(rng, rng.randint(1, 12)) for _ in range(40)]
    phrases = list(chain.from_iterable(articles))
    examples = [
        (page, labels)
        for page, labels in labelled_pages
        if len(labels) <= _SAMPLE_PAGE_BLOCKS
    ]
    for article in rng.choices(articles, k=_LAYOUTS):
        paragraphs = rng.sample(article, min(len(article), rng.randint(1, 14)))
        examples.append(SyntheticPage(rng, paragraphs, phrases).labelled())

    lengths = np.array([len(labels) for _, labels in examples])
    features = np.concatenate(
        [
            extract_block_features([page for page, _ in chunk])
            for chunk in batched(examples, 200)
        ]
    )
    targets = np.array(
        [label for _, labels in examples for label in labels], np.float32
    )
    starts = np.cumsum(lengths) - lengths

    def sample_batches() -> Iterator[tuple[np.ndarray, ...]]:
        while True:
            page_indices = np_rng.choice(len(examples), _PAGES_PER_STEP)
            rows = np.repeat(starts[page_indices], lengths[page_indices]) + places(
                lengths[page_indices]
            )
            yield features[rows], lengths[page_indices], targets[rows]

    return lstm.train(
        lstm.init_weights(features.shape[1], _EMBEDDED, _HIDDEN, np_rng),
        sample_batches(),
        _STEPS,
        _RATE,
    )


def _extract_main_texts(weights: lstm.Weights, batch: pa.Array) -> pa.Array:
    pages = [read_page(html) for html in batch.to_pylist()]
    lengths = np.array([len(page.blocks) for page in pages])
    masks = np.split(
        lstm.ForwardPass(weights, extract_block_features(pages), lengths).probabilities
        >= 0.5,
        np.cumsum(lengths),
    )
    return pa.array(
        [
            "\n".join(block.text for block in compress(page.blocks, mask))
            for page, mask in zip(pages, masks)
        ]
    )
