"""Extract the main text of web pages with a recurrent block labeller.

See Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020). Each
leaf block is encoded as a feature vector of its tag path and hashed words. A bidirectional LSTM processes the
whole page, so each block is classified in context: the same paragraph is a comment when it follows a
reader's name, and article text when it follows the title.
"""

from collections.abc import Sequence
from itertools import chain, compress
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from meteo_spark.llm.adam import Adam, Weights
from meteo_spark.llm.batches import Chunk, make_text_udf
from meteo_spark.llm.bilstm import SequencePass, initial_weights
from meteo_spark.llm.html_blocks import PATH_BITS, TAG_BITS, Block, parse_blocks
from meteo_spark.llm.page_layouts import LabelledPage, generate_page, label_by_markup
from meteo_spark.llm.rows import uniform
from meteo_spark.llm.tables import read_table
from meteo_spark.llm.words import ALPHANUMERIC, Words, parent_indices, concat_ranges

_WORD_BUCKETS = 64
_BLOCKS_PER_SLICE = 8192

# Fallback for synthetic pages when the sample contains no text.
_PLACEHOLDER_TEXT = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore."


def _structural_features(block: Block) -> tuple[float, ...]:
    """Compute features for the block's DOM position relative to the previous block and its ancestors' text lengths."""
    element = block.element
    parent = element.box or element
    grandparent = parent.box or parent
    element_chars, parent_chars, grandparent_chars = (
        node.end - node.start for node in (element, parent, grandparent)
    )
    relative_depth = element.depth - block.fork_depth
    return (
        *(relative_depth == depth for depth in range(4)),
        min(element.depth, 12) / 4,
        min(block.fork_depth, 12) / 4,
        element_chars / parent_chars,
        parent_chars / grandparent_chars,
        parent.n_titles > 0,
        grandparent.n_titles > 0,
        block.link_share,
        block.link_share > 0,
        block.text.endswith((".", "!", "?")),
        1,
        len(block.text),
        parent_chars,
    )


def featurize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Build one feature row per block: path, tag, nearest cue, structural features and hashed word frequencies."""
    paths = np.array(
        [(block.path, TAG_BITS[block.element.tag] | block.cue) for block in blocks],
        "<u8",
    )
    bits = np.unpackbits(
        paths.view(np.uint8).reshape(-1, 8), axis=1, count=PATH_BITS, bitorder="little"
    )
    structural = np.array([_structural_features(block) for block in blocks], np.float32)
    structural[:, -2:] = np.log1p(structural[:, -2:]).clip(max=9) / 3
    words = Words(
        [block.text.encode(errors="replace") for block in blocks], ALPHANUMERIC
    )
    flat_indices = parent_indices(words.counts) * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).astype(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(len(blocks), -1)
    return np.hstack(
        [
            bits.reshape(len(blocks), -1),
            structural,
            bucket_counts / (words.counts[:, None] + 2),
        ],
        dtype=np.float32,
    )


def train_labeller(
    pages: Sequence[LabelledPage],
    hidden_size: int = 24,
    steps: int = 900,
    seed: int = 0,
) -> Weights:
    """Train the network on mini-batches of 16 labelled pages with linear learning rate decay."""
    lengths = np.array([len(blocks) for blocks, _ in pages])
    features = featurize_blocks([block for blocks, _ in pages for block in blocks])
    labels = np.concatenate([page_labels for _, page_labels in pages])
    weights = initial_weights(features.shape[1], hidden_size, seed)
    rng = np.random.default_rng(seed)
    optimiser = Adam(weights)
    for step in range(steps):
        page_indices = rng.integers(len(pages), size=16)
        row_indices = concat_ranges(
            (np.cumsum(lengths) - lengths)[page_indices], lengths[page_indices]
        )
        batch = features[row_indices]
        gradients = SequencePass(weights, [batch], lengths[page_indices]).gradients(
            batch, labels[row_indices]
        )
        optimiser.step(gradients, 0.02 * (1 - step / steps))
    return weights


def fit_labeller(
    pages: DataFrame,
    n_sampled: int = 300,
    max_page_bytes: int = 200_000,
    n_synthetic: int = 3000,
    seed: int = 0,
) -> Weights:
    """Train on up to ``n_sampled`` pages of at most ``max_page_bytes``, plus synthetic pages built from their text.

    Sampled pages with more than 200 blocks only supply text for synthetic pages. These limits don't apply to extraction.
    """
    sample_key = uniform(seed, "page_id", "url")
    candidates = pages.filter(sample_key * pages.count() < 4 * n_sampled).filter(
        octet_length("html") <= max_page_bytes
    )
    sample = [
        parse_blocks(html)
        for html, in candidates.orderBy(sample_key, "html")
        .select("html")
        .head(n_sampled)
    ]
    paragraphs = [
        block.text for block in chain.from_iterable(sample) if not block.link_share
    ]
    rng = Random(seed)
    synthetic_pages = [
        generate_page(paragraphs or [_PLACEHOLDER_TEXT], rng)
        for _ in range(n_synthetic)
    ]
    labelled_pages = filter(
        None, (label_by_markup(blocks) for blocks in sample if len(blocks) <= 200)
    )
    return train_labeller([*labelled_pages, *synthetic_pages], seed=seed)


def extract(labeller: Weights, pages: Sequence[str]) -> list[str]:
    """Return the main text of each page: the blocks classified as content, in order, one per line."""
    sequences = [parse_blocks(html) for html in pages]
    blocks, lengths = list(chain.from_iterable(sequences)), np.array(
        [len(blocks) for blocks in sequences]
    )
    if not blocks:
        return [""] * len(pages)
    starts = range(0, len(blocks), _BLOCKS_PER_SLICE)
    feature_batches = (
        featurize_blocks(blocks[start : start + _BLOCKS_PER_SLICE]) for start in starts
    )
    content_masks = np.split(
        SequencePass(labeller, feature_batches, lengths).logits > 0, np.cumsum(lengths)
    )
    return [
        "\n".join(block.text for block in compress(*page))
        for page in zip(sequences, content_masks)
    ]


def with_main_text(pages: DataFrame, labeller: Weights) -> DataFrame:
    """Add the main ``text`` extracted from the full ``html``, and its length in code points as ``n_chars``.

    Null or empty HTML, or a page without main text, yields an empty string. Malformed markup is parsed best-effort.
    """

    def extract_chunk(chunk: Chunk) -> dict:
        texts = extract(labeller, [html.decode(errors="replace") for html in chunk])
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    extracted = make_text_udf(extract_chunk, "text string, n_chars bigint")("html")
    return pages.withColumns({name: extracted[name] for name in ("text", "n_chars")})


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every page, removing menus, adverts, notices, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return with_main_text(pages, fit_labeller(pages)).select(
        "page_id", "url", "text", "n_chars"
    )
