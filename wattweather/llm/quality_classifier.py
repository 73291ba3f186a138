"""A text quality score from a byte-level convolutional network in NumPy.

Learned filters slide over the bytes of the whole text.  Their activations are
averaged over overlapping chunks, the strongest chunk of each filter is taken,
and a logistic layer turns these maxima into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattweather.llm.text import present

WIDTH = 4
FILTERS = 8
# Chunks are two steps long and start every step.
STEP = 128
# Bytes convolved at once, a multiple of STEP: bounds the memory that a very long text needs.
PART = STEP * 4096


class ByteNetwork:
    """Filters ``(WIDTH, 256, FILTERS)`` with biases, and the output layer's weights and bias."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.params = {"filters": rng.normal(0, 0.2, (WIDTH, 256, FILTERS)), "bias": np.zeros(FILTERS),
                       "weights": rng.normal(0, 0.5, FILTERS), "offset": np.zeros(1)}

    def activations(self, data: np.ndarray) -> np.ndarray:
        """Rectified filter responses at each byte but the last ``WIDTH - 1``."""
        n = len(data) - WIDTH + 1
        total = self.params["filters"][0][data[:n]] + self.params["bias"]
        for i in range(1, WIDTH):
            total += self.params["filters"][i][data[i:i + n]]
        return np.maximum(total, 0, out=total)

    def strongest(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest chunk mean, and the step at which that chunk starts."""
        data = np.frombuffer(text + bytes(WIDTH - 1), np.uint8)
        n = len(text)
        if not n:
            return np.zeros(FILTERS), np.zeros(FILTERS, int)
        sums = np.concatenate([np.add.reduceat(self.activations(data[i:i + PART + WIDTH - 1]),
                                               np.arange(0, min(PART, n - i), STEP)) for i in range(0, n, PART)])
        sizes = np.minimum(n - np.arange(0, n, STEP), STEP)
        if len(sums) > 1:
            sums, sizes = sums[:-1] + sums[1:], sizes[:-1] + sizes[1:]
        means = sums / sizes[:, None]
        best = means.argmax(axis=0)
        return means[best, np.arange(FILTERS)], best

    def score(self, text: bytes) -> float:
        maxima, _ = self.strongest(text)
        return float(1 / (1 + np.exp(-(maxima @ self.params["weights"] + self.params["offset"][0]))))

    def gradients(self, text: bytes, label: float) -> dict[str, np.ndarray]:
        """Gradients of the log loss; only each filter's strongest chunk receives one."""
        maxima, best = self.strongest(text)
        error = 1 / (1 + np.exp(-(maxima @ self.params["weights"] + self.params["offset"][0]))) - label
        out = {"filters": np.zeros_like(self.params["filters"]), "bias": np.zeros(FILTERS),
               "weights": error * maxima, "offset": np.array([error])}
        for f in range(FILTERS if text else 0):
            start = best[f] * STEP
            data = np.frombuffer(text[start:start + 2 * STEP + WIDTH - 1].ljust(WIDTH, b"\0"), np.uint8)
            n = max(len(text[start:start + 2 * STEP]) - WIDTH + 1, 1)
            response = sum(self.params["filters"][i, data[i:i + n], f] for i in range(WIDTH)) + self.params["bias"][f]
            on = (response > 0) * error * self.params["weights"][f] / n
            out["bias"][f] = on.sum()
            for i in range(WIDTH):
                out["filters"][i, :, f] = np.bincount(data[i:i + n], on, 256)
        return out


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                epochs: int = 8, batch: int = 32, rate: float = 0.02, seed: int = 5) -> ByteNetwork:
    """Fit the network to labelled texts on the driver, with Adam.

    ``labelled`` must be a bounded sample: all its rows are collected.  Rows
    without a label are left out, and null texts count as empty.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        present(F.col(text_col)).cast("binary").alias("text"), F.col(label_col).cast("double").alias("label")).toPandas()
    network, rng, steps = ByteNetwork(seed), np.random.default_rng(seed), 0
    texts, labels = [bytes(t) for t in rows["text"]], rows["label"].to_numpy()
    mean = {k: np.zeros_like(v) for k, v in network.params.items()}
    square = {k: np.zeros_like(v) for k, v in network.params.items()}
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), batch):
            steps += 1
            found = [network.gradients(texts[j], labels[j]) for j in order[i:i + batch]]
            for k, value in network.params.items():
                gradient = sum(g[k] for g in found) / len(found)
                mean[k] += 0.1 * (gradient - mean[k])
                square[k] += 0.01 * (gradient**2 - square[k])
                value -= rate * (1 - epoch / epochs) * (mean[k] / (1 - 0.9**steps)) / (
                    np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-8)
    network.params = {k: v.astype(np.float32) for k, v in network.params.items()}
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``id`` and ``score`` (0 to 1), one row per input row.

    A null text scores like an empty one.  Ids may be null or repeated; other
    columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], names=["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), present(F.col(text_col)).cast("binary").alias("text"))
    return texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double")
