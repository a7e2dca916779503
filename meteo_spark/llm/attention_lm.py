"""Train a causal self-attention model on a full corpus and score documents with it.

Training runs for one epoch using federated averaging (McMahan et al., "Communication-Efficient Learning of
Deep Networks from Decentralized Data", 2017). Documents are split into phases. In each phase, every task
trains a local replica on its partition, and Spark averages the weight deltas. Each phase is twice as large
as the previous one, so replicas are synchronised often while the weights are still changing quickly. The
weights depend slightly on input partitioning, but not on task retries or executor placement.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from meteo_spark.llm.adam import Adam, Weights
from meteo_spark.llm.attention import AttentionNetwork
from meteo_spark.llm.batches import (
    MEGABYTE,
    Chunk,
    to_chunk,
    to_list_array,
    collect_totals,
    make_text_udf,
    sum_by_key,
)
from meteo_spark.llm.rows import is_held_out, uniform
from meteo_spark.llm.subwords import ID_TYPE, ContextWindows, SubwordTokenizer
from meteo_spark.llm.tables import read_table
from meteo_spark.llm.unigram_lm import add_rare_words, score_frequent_words
from meteo_spark.llm.vocabulary import read_pieces
from meteo_spark.storage import materialize, scratch_scope

_CHUNK_BYTES = 4 * MEGABYTE
_SCORES_SCHEMA = "n_subwords bigint, score double"


@dataclass(frozen=True)
class AttentionConfig:
    """Model and training hyperparameters.

    ``width`` is the hidden size and ``window`` is the context length in tokens. During scoring, ``overlap``
    tokens are context from the previous window. The defaults are small enough to train on every token.
    """

    width: int = 16
    window: int = 16
    overlap: int = 4
    batch_windows: int = 768
    learning_rate: float = 0.04
    phases: int = 4
    seed: int = 0


def _encode_token_ids(tokenizer: SubwordTokenizer) -> Column:
    """Encode the ``text`` column as subword ids packed into bytes."""

    def encode_chunk(texts: Chunk) -> dict:
        ids, counts = tokenizer.encode(texts)
        return {
            "ids": [
                token_ids.tobytes()
                for token_ids in np.split(ids, np.cumsum(counts)[:-1])
            ]
        }

    return make_text_udf(encode_chunk, "ids binary", _CHUNK_BYTES)("text")["ids"].alias(
        "ids"
    )


def _unpack_token_ids(packed: Chunk) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(packed), ID_TYPE),
        np.array([len(ids) for ids in packed]) // ID_TYPE.itemsize,
    )


def _count_token_ids(packed: Chunk, _group: None) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(_unpack_token_ids(packed)[0])
    return np.flatnonzero(counts), counts[counts > 0]


def _reshape_to_rows(weights: Weights, width: int) -> list[np.ndarray]:
    return [array.reshape(-1, width) for array in weights.values()]


@dataclass
class AttentionModel:
    """A subword language model. ``ranks`` maps token ids to the frequency ranks used by the network."""

    subwords: SubwordTokenizer
    ranks: np.ndarray
    network: AttentionNetwork
    settings: AttentionConfig

    def _windows(
        self, ids: np.ndarray, counts: np.ndarray, overlap: int
    ) -> ContextWindows:
        return ContextWindows(
            self.ranks[ids],
            counts,
            self.ranks[self.subwords.end],
            self.settings.window,
            overlap,
        )

    def score(self, texts: Chunk) -> dict:
        """Return each text's subword count and log10 probability, including the end-of-text token."""
        return self.score_ids(*self.subwords.encode(texts))

    def score_ids(self, ids: np.ndarray, counts: np.ndarray) -> dict:
        """Like :meth:`score`, for already encoded texts. ``counts`` holds the number of token ids per text."""
        windows = self._windows(ids, counts, self.settings.overlap)
        order = windows.openings_first()
        batches = windows.batches(self.settings.batch_windows, order)
        window_log_probs = np.concatenate(
            [self.network.log_probabilities(*batch).sum(axis=1) for batch in batches]
        )
        return {
            "n_subwords": counts,
            "score": np.bincount(windows.texts[order], window_log_probs) / np.log(10),
        }

    def train_copy(
        self, batches: Iterator[pa.RecordBatch], learning_rate: float
    ) -> Iterator[pa.RecordBatch]:
        """Train a replica on batches of packed ids and yield the delta (``change``) of each updated weight ``row``."""
        settings, n_tokens = self.settings, 0
        weights = {name: array.copy() for name, array in self.network.weights.items()}
        replica = AttentionNetwork(self.network.tree, weights)
        optimiser = Adam(weights)
        rng = np.random.default_rng(settings.seed)
        for ids, counts in (
            _unpack_token_ids(to_chunk(batch["text"])) for batch in batches
        ):
            windows = self._windows(ids, counts, 0)
            n_tokens = n_tokens + len(ids)
            for batch in windows.batches(
                settings.batch_windows, rng.permutation(len(windows.texts))
            ):
                optimiser.step(replica.gradients(*batch), learning_rate)
        after, before = (
            np.vstack(_reshape_to_rows(w, settings.width))
            for w in (weights, self.network.weights)
        )
        updated_rows = np.flatnonzero((after != before).any(axis=1))
        deltas = to_list_array(
            (after - before)[updated_rows].ravel(),
            np.full(len(updated_rows), settings.width),
        )
        yield pa.record_batch(
            {
                "row": updated_rows,
                "n_tokens": np.full(len(updated_rows), n_tokens),
                "change": deltas,
            }
        )


def _train_phase(
    model: AttentionModel, train_df: DataFrame, learning_rate: float
) -> None:
    """Train for one phase, updating each weight row by the token-weighted mean of its per-task deltas."""
    width = model.settings.width
    schema = "row bigint, n_tokens bigint, change array<float>"
    deltas_df = train_df.select("text").mapInArrow(
        lambda batches: model.train_copy(batches, learning_rate), schema
    )
    weighted_means = (
        F.sum(col("change")[index] * col("n_tokens")) / F.sum("n_tokens")
        for index in range(width)
    )
    mean_deltas = (
        deltas_df.groupBy("row").agg(*weighted_means).toArrow().to_pandas().to_numpy()
    )
    weight_matrices = _reshape_to_rows(model.network.weights, width)
    row_counts = [len(matrix) for matrix in weight_matrices]
    update = np.zeros((sum(row_counts), width), np.float32)
    update[mean_deltas[:, 0].astype(np.int64)] = mean_deltas[:, 1:]
    for matrix, delta in zip(weight_matrices, np.split(update, np.cumsum(row_counts))):
        matrix += delta


def _fit_on_ids(
    encoded_df: DataFrame, tokenizer: SubwordTokenizer, settings: AttentionConfig
) -> AttentionModel:
    phase = floor(
        log2(1 + uniform(settings.seed, "doc_id", "ids") * (2**settings.phases - 1))
    )
    with scratch_scope():
        train_df = materialize(
            encoded_df.select(phase.alias("phase"), col("ids").alias("text"))
        )
        counts = (
            collect_totals(sum_by_key(train_df, _count_token_ids), tokenizer.end + 1)
            + 0.01
        )
        ids_by_frequency = np.argsort(-counts, kind="stable")
        network = AttentionNetwork.untrained(
            counts[ids_by_frequency], settings.width, settings.seed
        )
        model = AttentionModel(
            tokenizer, np.argsort(ids_by_frequency).astype(ID_TYPE), network, settings
        )
        for index in range(settings.phases):
            learning_rate = settings.learning_rate * (1 - index / settings.phases)
            _train_phase(model, train_df.where(col("phase") == index), learning_rate)
    return model


def fit_attention_model(
    docs: DataFrame,
    vocabulary: str | None = None,
    settings: AttentionConfig = AttentionConfig(),
) -> AttentionModel:
    """Train on every subword in the corpus. An empty corpus gives a near-uniform distribution over subwords.

    Model size depends only on the vocabulary and width, and is about 8 MB by default.
    """
    tokenizer = SubwordTokenizer(read_pieces(vocabulary))
    return _fit_on_ids(
        docs.select("doc_id", _encode_token_ids(tokenizer)), tokenizer, settings
    )


def with_attention_score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``n_subwords`` and ``score``, the log10 probability of the full text and its end-of-text token.

    An empty text consists of just the end-of-text token. Each row is scored independently.
    """
    scores = make_text_udf(model.score, _SCORES_SCHEMA, _CHUNK_BYTES)("text")
    return docs.withColumns({name: scores[name] for name in ("n_subwords", "score")})


def run_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 6/7 of the documents, then score all documents with the attention model and a word unigram baseline.

    Each text is encoded once: the baseline materialises its rows, whose token ids are reused for training and scoring.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out(7).alias("held_out"), "text"
    )
    tokenizer = SubwordTokenizer(read_pieces())
    encoded_df, word_counts = score_frequent_words(
        docs.select("*", _encode_token_ids(tokenizer)), docs.where("NOT held_out")
    )
    model = _fit_on_ids(
        encoded_df.select("row.*").where("NOT held_out"), tokenizer, AttentionConfig()
    )

    scores = make_text_udf(
        lambda packed: model.score_ids(*_unpack_token_ids(packed)),
        _SCORES_SCHEMA,
        _CHUNK_BYTES,
    )("row.ids")
    scored_df = encoded_df.withColumn(
        "row", col("row").withField("attention", scores).dropFields("ids")
    )
    baseline_columns = "n_tokens", "n_known", "train_tokens", "base_score"
    return add_rare_words(scored_df, word_counts).select(
        "doc_id",
        "held_out",
        *baseline_columns,
        "attention.score",
        "attention.n_subwords"
    )
