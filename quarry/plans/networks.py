"""Classifiers of images and their moved copies, trained on the whole data by L-BFGS.

Each image is stored once, in blocks of single-precision values.  A copy moved
by whole pixels gives a first layer the same sums as the unmoved image gives the
layer's weights moved the other way, so all copies of a block are one matrix
product and none is stored.  Every step is one Spark job: tasks add up the loss
and gradient of their blocks, and the driver gets one gradient from each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from quarry.functions.images import HEIGHT, PIXELS, WIDTH
from quarry.llm.blocks import map_arrow
from quarry.plans.inference import layer_parts

BLOCK_IMAGES = 256
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def image_blocks(rows: DataFrame, scale: float) -> DataFrame:
    """``image`` (times ``scale``) and ``label`` of all rows as blocks of bytes, spread over all cores."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_IMAGES):
                block = batch.slice(start, BLOCK_IMAGES)
                pixels = block.column("image").flatten().fill_null(0).to_numpy(zero_copy_only=False) * scale
                labels = block.column("label").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict({"pixels": [pixels.astype(np.float32).tobytes()], "labels": [labels.astype(np.int32).tobytes()]})

    blocks = map_arrow(rows.selectExpr("cast(image as array<double>) image", "label"), run, "pixels binary, labels binary")
    return blocks.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def _arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for pixels, labels in zip(batch.column("pixels"), batch.column("labels")):
            yield np.frombuffer(pixels.as_buffer(), np.float32).reshape(-1, PIXELS), np.frombuffer(labels.as_buffer(), np.int32)


def moved_from(down: int, right: int) -> np.ndarray:
    """For each pixel of a moved image, the pixel it came from, or ``PIXELS`` where it is blank."""
    row, column = np.indices((HEIGHT, WIDTH)) - np.array([down, right]).reshape(2, 1, 1)
    inside = (row >= 0) & (row < HEIGHT) & (column >= 0) & (column < WIDTH)
    return np.where(inside, row * WIDTH + column, PIXELS).ravel()


def _sums(batches: Iterable[pa.RecordBatch], layers: list[int], weights: np.ndarray, sources: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Copies, summed loss and summed gradient of a task's blocks."""
    (first, intercepts), *later = layer_parts(layers, weights.astype(np.float32))
    moved = np.zeros((PIXELS + 1, len(sources), layers[1]), np.float32)
    for k, source in enumerate(sources):
        moved[source, k] = first
    moved = moved[:PIXELS].reshape(PIXELS, -1)
    moved_gradient = np.zeros((PIXELS + 1, len(sources), layers[1]))
    gradient = np.zeros(len(weights))
    (first_sum, intercept_sum), *later_sums = layer_parts(layers, gradient)
    copies, loss = 0, 0.0
    for pixels, labels in _arrays(batches):
        values, hidden = (pixels @ moved).reshape(-1, layers[1]) + intercepts, []
        for matrix, added in later:
            with np.errstate(over="ignore"):
                hidden.append(1 / (1 + np.exp(-values)))
            values = hidden[-1] @ matrix + added
        each = np.arange(len(values)), np.repeat(labels, len(sources))
        values -= values.max(axis=1, keepdims=True)
        error = np.exp(values)
        total = error.sum(axis=1, keepdims=True)
        copies += len(values)
        loss += float(np.log(total).sum(dtype=np.float64) - values[each].sum(dtype=np.float64))
        error /= total
        error[each] -= 1
        for (matrix, _), (matrix_sum, added_sum), inputs in zip(later[::-1], later_sums[::-1], hidden[::-1]):
            matrix_sum += inputs.T @ error
            added_sum += error.sum(axis=0)
            error = error @ matrix.T
            error *= inputs * (1 - inputs)
        moved_gradient[:PIXELS] += (pixels.T @ error.reshape(len(pixels), -1)).reshape(PIXELS, len(sources), -1)
        intercept_sum += error.sum(axis=0)
    for k, source in enumerate(sources):
        first_sum += moved_gradient[source, k]
    yield pa.RecordBatch.from_pydict({"copies": [copies], "loss": [loss], "gradient": [gradient.tobytes()]})


def mean_loss(blocks: DataFrame, layers: list[int], moves: Iterable[tuple[int, int]]) -> Objective:
    """The mean cross-entropy, and its gradient, of a network over every image of ``blocks`` moved in each way."""
    sources = [moved_from(*by) for by in moves]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        run = partial(_sums, layers=layers, weights=weights, sources=sources)
        parts = map_arrow(blocks, run, "copies long, loss double, gradient binary").collect()
        copies = max(1, sum(p.copies for p in parts))
        gradient = sum((np.frombuffer(p.gradient) for p in parts), np.zeros(len(weights)))
        return sum(p.loss for p in parts) / copies, gradient / copies

    return objective


def pixel_spread(blocks: DataFrame, moves: Iterable[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Each pixel's mean and standard deviation over every image of ``blocks`` moved in each way."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        images, sums = 0, np.zeros((2, PIXELS + 1))
        for pixels, _ in _arrays(batches):
            images += len(pixels)
            sums[:, :PIXELS] += pixels.sum(axis=0, dtype=np.float64), np.square(pixels, dtype=np.float64).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"images": [images], "sums": [sums.tobytes()]})

    parts = map_arrow(blocks, run, "images long, sums binary").collect()
    sums = sum((np.frombuffer(p.sums).reshape(2, -1) for p in parts), np.zeros((2, PIXELS + 1)))
    moved = [sums[:, moved_from(*by)] for by in moves]
    mean, square = sum(moved) / max(1, len(moved) * sum(p.images for p in parts))
    return mean, np.sqrt(np.maximum(square - mean ** 2, 0))


def standardised(objective: Objective, mean: np.ndarray, spread: np.ndarray, outputs: int,
                 penalty: float) -> tuple[Objective, Callable[[np.ndarray], np.ndarray]]:
    """A linear model's objective in weights of standardised inputs, with an L2 penalty on them.

    Also returns the function that turns such weights into those of the inputs as they are.
    """
    unit = np.divide(1, spread, out=np.zeros_like(spread), where=spread > 0)[:, None]

    def plain(weights: np.ndarray) -> np.ndarray:
        matrix = weights[:-outputs].reshape(-1, outputs) * unit
        return np.append(matrix, weights[-outputs:] - mean @ matrix)

    def scaled(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(plain(weights))
        own, added = weights[:-outputs], gradient[-outputs:]
        matrix = (gradient[:-outputs].reshape(-1, outputs) - np.outer(mean, added)) * unit
        return loss + penalty * float(own @ own) / 2, np.append(matrix.ravel() + penalty * own, added)

    return scaled, plain


def minimise(objective: Objective, start: np.ndarray, max_iter: int = 100, tolerance: float = 1e-6,
             memory: int = 10) -> tuple[np.ndarray, list[float]]:
    """L-BFGS from ``start``: the weights found, and the loss before the first and after every iteration.

    The loss is never negative.  Ends early when no more than ``tolerance`` of the first
    loss is left, or was gained in ten iterations together, or when no step lowers it.
    """
    weights, (loss, gradient) = start, objective(start)
    losses, pairs = [loss], []
    while len(losses) <= max_iter and gradient.any():
        direction, used = -gradient, []
        for moved, changed in reversed(pairs):
            used.append(moved @ direction / (moved @ changed))
            direction = direction - used[-1] * changed
        if pairs:
            moved, changed = pairs[-1]
            direction = direction * (moved @ changed / (changed @ changed))
        for (moved, changed), share in zip(pairs, reversed(used)):
            direction = direction + (share - changed @ direction / (moved @ changed)) * moved
        slope, low, high = gradient @ direction, 0.0, np.inf
        step = 1.0 if pairs else 1 / np.linalg.norm(gradient)
        for _ in range(12):
            new_loss, new_gradient = objective(weights + step * direction)
            if not new_loss <= loss + 1e-4 * step * slope:
                high = step
            elif new_gradient @ direction < 0.9 * slope:
                low = step
            else:
                break
            step = 2 * low if high == np.inf else (low + high) / 2
        if not new_loss < loss:
            break
        moved, changed = step * direction, new_gradient - gradient
        if moved @ changed > 0:
            pairs = [*pairs, (moved, changed)][-memory:]
        weights, loss, gradient = weights + moved, new_loss, new_gradient
        losses.append(loss)
        if loss <= tolerance * losses[0] or len(losses) > 10 and losses[-11] - loss <= tolerance * losses[0]:
            break
    return weights, losses


def network_model(spark: SparkSession, layers: list[int], weights: np.ndarray | None = None,
                  seed: int | None = None) -> MultilayerPerceptronClassificationModel:
    """Spark ML's untrained network, or the one with the given weights: a fit that takes no step."""
    blank = spark.createDataFrame([(0.0, Vectors.dense(np.zeros(layers[0])))], ["label", "features"])
    start = {} if weights is None else {"initialWeights": Vectors.dense(weights)}
    return MultilayerPerceptronClassifier(layers=layers, maxIter=0, seed=seed, **start).fit(blank)
