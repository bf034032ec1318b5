"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length. In each window, filters of several widths slide over
embedded bytes, the strongest response of every filter is kept (max pooling), and a softmax layer turns
the responses into language probabilities. The log-probabilities of all windows, weighted by their
length, decide for the whole text. There is no word list and no alphabet rule: everything is learned
from labelled documents.

Training runs in numpy on the driver. It sees a sample that is bounded by ``SAMPLE_DOCS`` documents per
language and ``SAMPLE_WINDOWS`` windows per document, chosen by hash. Prediction runs in Arrow batches on
the executors, over every byte of every text, in blocks of ``BLOCK_WINDOWS`` windows, so memory is bounded
for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.tables import read_table, staged

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 8
SAMPLE_DOCS = 3000
SAMPLE_WINDOWS = 4
BLOCK_WINDOWS = 512
STEPS = 700
BATCH = 64
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Weights of the network; ``filters`` holds all widths, narrow ones padded with zeros."""

    languages: list[str]
    embedding: np.ndarray  # 256 x EMBEDDING
    filters: np.ndarray  # (widest * EMBEDDING) x all filters
    bias: np.ndarray
    dense: np.ndarray  # all filters x languages
    dense_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter per window, and where it was found."""
        widest = max(WIDTHS)
        embedded = self.embedding[windows].reshape(len(windows), -1)
        places = windows.shape[1] - widest + 1
        patches = np.lib.stride_tricks.as_strided(
            embedded,
            (len(windows), places, widest * EMBEDDING),
            (embedded.strides[0], EMBEDDING * embedded.itemsize, embedded.itemsize),
        )
        scores = (patches.reshape(-1, widest * EMBEDDING) @ self.filters).reshape(len(windows), places, -1)
        where = scores.argmax(axis=1) if len(windows) <= BATCH else np.empty(0)
        return np.maximum(scores.max(axis=1) + self.bias, 0), where

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Log-probability of each language per window."""
        return log_softmax(self.responses(windows)[0] @ self.dense + self.dense_bias)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Logarithm of the softmax over the last axis."""
    scores = scores - scores.max(axis=-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=-1, keepdims=True))


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam on windows of bytes (rows) and language numbers."""
    random = np.random.default_rng(seed)
    widest, total = max(WIDTHS), FILTERS * len(WIDTHS)
    used = np.zeros((widest * EMBEDDING, total), np.float32)
    for i, width in enumerate(WIDTHS):
        used[: width * EMBEDDING, i * FILTERS : (i + 1) * FILTERS] = 1
    normal = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    net = ByteNetwork(
        languages,
        normal(256, EMBEDDING),
        normal(widest * EMBEDDING, total) * used,
        np.zeros(total, np.float32),
        normal(total, len(languages)),
        np.zeros(len(languages), np.float32),
    )
    weights = [net.embedding, net.filters, net.bias, net.dense, net.dense_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        rows = random.integers(0, len(windows), BATCH)
        bytes_ = windows[rows].copy()
        # Some windows are cut short, since short texts have to be recognised as well.
        short = random.integers(12, 4 * WINDOW_BYTES, BATCH)
        bytes_[np.arange(WINDOW_BYTES) >= short[:, None]] = 0
        pooled, where = net.responses(bytes_)
        error = np.exp(log_softmax(pooled @ net.dense + net.dense_bias))
        error[np.arange(BATCH), labels[rows]] -= 1
        error /= BATCH
        back = (error @ net.dense.T) * (pooled > 0)
        # Only the place of the strongest response passes an error back.
        seen = bytes_[np.arange(BATCH)[:, None, None], where[:, :, None] + np.arange(widest)]
        patches = net.embedding[seen].reshape(BATCH, total, -1)
        to_embedding = np.zeros_like(net.embedding)
        np.add.at(
            to_embedding,
            seen.reshape(-1),
            (back[:, :, None] * net.filters.T[None]).reshape(-1, EMBEDDING),
        )
        gradients = [
            to_embedding,
            np.einsum("bf,bfk->kf", back, patches) * used,
            back.sum(axis=0),
            pooled.T @ error,
            error.sum(axis=0),
        ]
        for w, g, m, v in zip(weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def windows_of(text: bytes) -> bytes:
    """The lower-cased text, filled with zeros to whole windows (at least one)."""
    short = -len(text) % WINDOW_BYTES if text else WINDOW_BYTES
    return text.lower() + bytes(short)


def predict(net: ByteNetwork, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Language number and probability of every text, from all its windows."""
    filled = [windows_of(text) for text in texts]
    counts = np.array([len(text) // WINDOW_BYTES for text in filled])
    windows = np.frombuffer(b"".join(filled), np.uint8).reshape(-1, WINDOW_BYTES)
    scores = np.concatenate(
        [net.log_probabilities(windows[i : i + BLOCK_WINDOWS]) for i in range(0, len(windows), BLOCK_WINDOWS)]
    ).astype(np.float64)
    length = np.maximum(1, np.count_nonzero(windows, axis=1))
    starts = np.cumsum(counts) - counts
    mean = np.add.reduceat(scores * length[:, None], starts) / np.add.reduceat(length, starts)[:, None]
    probability = np.exp(log_softmax(mean))
    return probability.argmax(axis=1), probability.max(axis=1)


def labelled_windows(docs: DataFrame, text: str, lang: str, key: str) -> DataFrame:
    """A bounded sample of training windows: ``lang`` and ``window``, about equally many per language."""
    sizes = staged(docs.groupBy(lang).agg(F.count(F.lit(1)).alias("_docs")), "language-sizes")
    chance = F.pmod(F.xxhash64(F.lit("language sample"), key), F.lit(1_000_000)) / 1_000_000
    chosen = docs.join(sizes, lang).filter(chance * F.col("_docs") < SAMPLE_DOCS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, windows = [], []
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                filled = windows_of(body.as_py())
                count = len(filled) // WINDOW_BYTES
                for i in np.unique(np.linspace(0, count - 1, SAMPLE_WINDOWS).astype(int)).tolist():
                    langs.append(name)
                    windows.append(filled[i * WINDOW_BYTES : (i + 1) * WINDOW_BYTES])
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(windows, pa.binary())], ["lang", "window"]
            )

    return chosen.select(lang, F.col(text).cast("binary")).mapInArrow(cut, "lang string, window binary")


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> ByteNetwork | None:
    """Train on the documents that have a language and a letter; None if there are none."""
    usable = docs.filter(F.col(lang).isNotNull() & has_letter(text))
    sample = labelled_windows(usable, text, lang, key).toArrow()
    languages = sorted(set(sample.column("lang").to_pylist()))
    if not languages:
        return None
    number = {name: i for i, name in enumerate(languages)}
    labels = np.array([number[name] for name in sample.column("lang").to_pylist()])
    body = b"".join(sample.column("window").to_pylist())
    # The collected order depends on which task ended first; sorting makes training repeatable.
    windows = np.frombuffer(body, np.uint8).reshape(-1, WINDOW_BYTES)
    order = np.lexsort((*windows.T[::16], labels))
    return train(windows[order], labels[order], languages)


def has_letter(text: str) -> Column:
    """Whether a text is there and holds a letter of any script."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, net: ByteNetwork | None, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``lang_pred`` and ``score`` (a probability) of the whole text.

    Null texts and texts without a letter are ``und`` with score zero; so is every text if there was
    nothing to learn from. Columns of ``docs`` that already have these names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    rows = docs.select(F.when(has_letter(text), F.col(text).cast("binary")).alias("_text"), *kept)
    schema = rows.select(*kept).schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                names, scores = [UNKNOWN] * len(part), [0.0] * len(part)
                texts = {i: t.as_py() for i, t in enumerate(part.column(0)) if t.is_valid}
                if texts and net:
                    for i, best, score in zip(texts, *predict(net, list(texts.values()))):
                        names[i], scores[i] = net.languages[best], float(score)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    [*kept, "lang_pred", "score"],
                )

    return rows.mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, root, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    net = fit(docs.filter(~F.col("held_out")).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", "held_out", "text"), net)
