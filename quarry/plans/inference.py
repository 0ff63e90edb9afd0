"""Batched model scoring inside Spark tasks.

``batch_classifier`` turns a model factory into a column function.  The
factory runs once per task (not per row or batch); rows reach it as Arrow
batches and are scored ``batch_size`` at a time, carried over from one Arrow
batch to the next, so only a task's last NumPy block may be smaller.
The model is any callable mapping an (n, features) array to (n, classes)
scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

Scorer = Callable[[np.ndarray], np.ndarray]


def batch_classifier(model_factory: Callable[[], Scorer], batch_size: int = 64,
                     preprocess: Callable[[np.ndarray], np.ndarray] | None = None):
    """A pandas UDF from an array column to ``struct<class: bigint>``, the top-scoring class."""

    @pandas_udf(StructType([StructField("class", LongType())]))
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = model_factory()

        def score(rows: list) -> pd.DataFrame:
            x = np.stack([np.asarray(v, dtype=np.float64) for v in rows])
            if preprocess is not None:
                x = preprocess(x)
            return pd.DataFrame({"class": np.argmax(model(x), axis=1).astype(np.int64)})

        held: list = []
        for batch in batches:
            held.extend(batch)
            full = len(held) - len(held) % batch_size
            for start in range(0, full, batch_size):
                yield score(held[start:start + batch_size])
            del held[:full]
        if held:
            yield score(held)

    return predict


MAX_BROADCAST_BYTES = 256 << 20


def linear_scorer_factory(spark: SparkSession, weights: np.ndarray, intercepts: np.ndarray,
                          max_bytes: int = MAX_BROADCAST_BYTES) -> Callable[[], Scorer]:
    """Factory of a linear scorer ``x @ W.T + b`` whose weights travel once per executor as a broadcast.

    The broadcast holds classes x features values, bounded by the model, not
    by the data; a model above ``max_bytes`` is refused rather than shipped.
    """
    w = np.asarray(weights, dtype=np.float64)
    b = np.asarray(intercepts, dtype=np.float64)
    if w.nbytes + b.nbytes > max_bytes:
        raise ValueError(f"model of {w.nbytes + b.nbytes} bytes exceeds the broadcast bound of {max_bytes}")
    shared = spark.sparkContext.broadcast((w, b))

    def factory() -> Scorer:
        w, b = shared.value
        return lambda x: x @ w.T + b

    return factory


def layer_parts(layers: list[int], flat: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each layer's matrix (inputs x outputs) and intercepts, as views of a network's flat weights."""
    parts, at = [], 0
    for inputs, outputs in zip(layers, layers[1:]):
        matrix = flat[at:at + inputs * outputs].reshape(inputs, outputs)
        parts.append((matrix, flat[at + inputs * outputs:at + (inputs + 1) * outputs]))
        at += (inputs + 1) * outputs
    return parts


def network_scorer_factory(spark: SparkSession, layers: list[int], weights: np.ndarray, scale: float = 1.0,
                           max_bytes: int = MAX_BROADCAST_BYTES) -> Callable[[], Scorer]:
    """Factory of a scorer for Spark ML's multilayer perceptron, which reads inputs times ``scale``.

    ``weights`` is the model's flat vector: per layer a matrix, column by column, and
    then its intercepts (see ``layer_parts``).  Hidden layers are sigmoids.
    """
    flat = np.asarray(weights, dtype=np.float64)
    if flat.nbytes > max_bytes:
        raise ValueError(f"model of {flat.nbytes} bytes exceeds the broadcast bound of {max_bytes}")
    shared = spark.sparkContext.broadcast(layer_parts(layers, flat))

    def factory() -> Scorer:
        *hidden, last = shared.value

        def score(x: np.ndarray) -> np.ndarray:
            x = x * scale
            for matrix, intercepts in hidden:
                x = 1 / (1 + np.exp(-(x @ matrix + intercepts)))
            return x @ last[0] + last[1]

        return score

    return factory
