"""Score texts for toxicity with a small recurrent network.

Words enter as a learned vector of the word and learned vectors of its character
sequences, so that unseen forms of a known stem are recognised.  A gated
recurrent network reads each window of words in both directions, attention
weighs its states, and a text is as toxic as its worst window.  Training and
scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from replisync.llm.flat import ALPHANUMERIC, Texts, hashed, slices
from replisync.llm.frames import packed, unpacked

#: Words in a window, and between the starts of two: every passage of up to 17 words lies whole in one.
WINDOW, STRIDE = 32, 16
SLOTS, WIDTH, HIDDEN = 1 << 15, 8, 8
#: Lengths, in bytes, of the character sequences of a word.
GRAMS = (4, 5)
#: Labelled texts that the network is trained on at most, half of each label as far as there are enough.
TRAINING_ROWS = 3000

#: What learned vectors lose in each training step, so that rare words count little.
DECAY = 0.003

_BYTES = np.arange(256, dtype=np.uint8)


@dataclass
class Reading:
    """Texts as the network sees them: distinct words, and windows of word numbers (-1: past the end) with their row."""

    word: np.ndarray
    grams: np.ndarray
    gram_word: np.ndarray
    windows: np.ndarray
    row: np.ndarray


def read(column: pa.Array) -> Reading:
    """All overlapping windows of all rows, from the first word to the last."""
    texts = Texts.of(column)
    words = texts.words(ALPHANUMERIC)
    _, at, number = np.unique(words.hash, return_index=True, return_inverse=True)
    starts, size = words.starts[at], words.ends[at] - words.starts[at]
    sums, grams, owners = texts.sums(_BYTES), [], []
    for length in GRAMS:
        count = np.maximum(size - length + 1, 0)
        owner = np.repeat(np.arange(len(at)), count)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        begin = starts[owner] + place
        found = hashed(sums, begin, begin + length)
        grams += [found, found[place == 0] + np.uint64(1)]  # the beginning of a word counts once more, as such
        owners += [owner, owner[place == 0]]
    counts = words.counts()
    windows = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    row = np.repeat(np.arange(len(counts)), windows)
    step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    first = np.minimum(step * STRIDE, np.maximum(counts[row] - WINDOW, 0))
    place = first[:, None] + np.arange(WINDOW)
    index = np.minimum((np.cumsum(counts) - counts)[row][:, None] + place, max(0, len(number) - 1))
    # the training texts stay in memory like this, so numbers take 32 bits
    return Reading((words.hash[at] % np.uint64(SLOTS)).astype(np.int32), (np.concatenate(grams) % np.uint64(SLOTS)).astype(np.int32),
                   np.concatenate(owners).astype(np.int32), np.where(place < counts[row][:, None], number[index] if len(number) else -1, -1).astype(np.int32), row)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _summed(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """Sums of rows by group."""
    out = np.zeros((groups, values.shape[1]), np.float32)
    if len(group):
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
        out[group[order][cuts]] = np.add.reduceat(values[order], cuts)
    return out


def _by_gate(columns: np.ndarray, gates: int) -> np.ndarray:
    """Columns of all gates side by side as one matrix per gate, each in one piece of memory."""
    return np.ascontiguousarray(columns.reshape(len(columns), gates, HIDDEN).transpose(1, 0, 2))


def _initial() -> dict[str, np.ndarray]:
    random = np.random.default_rng(9)
    shapes = {"words": (SLOTS, WIDTH), "grams": (SLOTS, WIDTH), "input": (2 * WIDTH, 6 * HIDDEN), "bias": (6 * HIDDEN,),
              "forward": (HIDDEN, 3 * HIDDEN), "backward": (HIDDEN, 3 * HIDDEN), "attention": (2 * HIDDEN,), "output": (2 * HIDDEN,), "offset": (1,)}
    scale = {"words": 0.1, "grams": 0.1, "bias": 0.0, "offset": 0.0}
    return {k: (random.standard_normal(v) * scale.get(k, 0.3)).astype(np.float32) for k, v in shapes.items()}


@dataclass
class Network:
    """``slope`` and ``level`` turn the worst window's output into a probability; ``base`` is that of a text without words."""

    weights: dict[str, np.ndarray] = field(default_factory=_initial)
    slope: float = 1.0
    level: float = 0.0
    base: float = 0.0

    def _projected(self, reading: Reading) -> tuple[np.ndarray, np.ndarray]:
        """Each distinct word's input, and what it adds to the three gates of both directions."""
        w = self.weights
        grams = _summed(w["grams"][reading.grams], reading.gram_word, len(reading.word))
        inputs = np.hstack([w["words"][reading.word], grams])
        # one more row, which -1 picks: past the end of a text the first gate keeps the state as it is
        past = np.repeat(np.float32([1e4, 0, 0, 1e4, 0, 0]), HIDDEN)
        projected = np.vstack([inputs @ w["input"] + w["bias"], past])
        return inputs, _by_gate(projected, 6)

    def outputs(self, reading: Reading, windows: np.ndarray, trace: dict | None = None, known: tuple | None = None) -> np.ndarray:
        """One number per window; ``trace`` keeps what ``gradients`` needs, ``known`` is the reading's ``_projected``."""
        w, size = self.weights, len(windows)
        inputs, projected = known or self._projected(reading)
        states, steps, places = np.zeros((2, WINDOW, size, HIDDEN), np.float32), {}, np.ascontiguousarray(windows.T)
        for side, name in enumerate(("forward", "backward")):
            state, part, recurrent = np.zeros((size, HIDDEN), np.float32), projected[3 * side:3 * side + 3], _by_gate(w[name], 3)
            for t in range(WINDOW) if side == 0 else range(WINDOW - 1, -1, -1):
                x, u = part.take(places[t], axis=1), state @ recurrent
                keep, reset = _sigmoid(x[:2] + u[:2])
                new = np.tanh(x[2] + reset * u[2])
                if trace is not None:
                    steps[name, t] = state, keep, reset, new, u[2]
                state = states[side, t] = new + keep * (state - new)
        score = states[0] @ w["attention"][:HIDDEN] + states[1] @ w["attention"][HIDDEN:] + np.where(places >= 0, 0, np.float32(-1e9))
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.hstack([np.einsum("tn,tnh->nh", share, side) for side in states])
        if trace is not None:
            trace.update(inputs=inputs, states=np.concatenate(states, axis=2), steps=steps, share=share, pooled=pooled)
        return pooled @ w["output"] + w["offset"]

    def gradients(self, reading: Reading, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss over the windows."""
        w, trace = self.weights, {}
        error = ((_sigmoid(self.outputs(reading, windows, trace)) - labels) / len(labels)).astype(np.float32)
        states, share = trace["states"], trace["share"]
        out = {"output": error @ trace["pooled"], "offset": error.sum(keepdims=True)}
        pooled = error[:, None] * w["output"]
        by_share = np.einsum("nh,tnh->tn", pooled, states)
        by_score = share * (by_share - (share * by_share).sum(axis=0))
        out["attention"] = np.einsum("tn,tnh->h", by_score, states)
        by_state = share[:, :, None] * pooled + by_score[:, :, None] * w["attention"]
        projected = np.zeros((len(reading.word), 6 * HIDDEN), np.float32)
        for side, name in enumerate(("forward", "backward")):
            later, recurrent, inputs = np.zeros((len(windows), HIDDEN), np.float32), np.zeros_like(w[name]), []
            order = range(WINDOW - 1, -1, -1) if side == 0 else range(WINDOW)
            for t in order:
                state, keep, reset, new, candidate = trace["steps"][name, t]
                total = by_state[t, :, side * HIDDEN:(side + 1) * HIDDEN] + later
                by_new = total * (1 - keep) * (1 - new * new)
                by_keep = total * (state - new) * keep * (1 - keep)
                by_reset = by_new * candidate * reset * (1 - reset)
                by_u = np.hstack([by_keep, by_reset, by_new * reset])
                recurrent += state.T @ by_u
                later = total * keep + by_u @ w[name].T
                inputs.append(np.hstack([by_keep, by_reset, by_new]))
            out[name] = recurrent
            index = np.concatenate([windows[:, t] for t in order])
            used = index >= 0
            projected[:, side * 3 * HIDDEN:(side + 1) * 3 * HIDDEN] = _summed(np.concatenate(inputs)[used], index[used], len(reading.word))
        out["bias"], out["input"] = projected.sum(axis=0), trace["inputs"].T @ projected
        by_input = projected @ w["input"].T
        out["words"] = _summed(by_input[:, :WIDTH], reading.word, SLOTS)
        out["grams"] = _summed(by_input[reading.gram_word, WIDTH:], reading.grams, SLOTS)
        return out

    def worst(self, reading: Reading, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Each row's largest output and the window it comes from (-1: a row without words)."""
        known = self._projected(reading)
        outputs = np.concatenate([self.outputs(reading, reading.windows[at:at + 2048], known=known) for at in range(0, len(reading.row), 2048)] or [np.zeros(0)])
        order = np.lexsort((outputs, reading.row))
        last = order[np.flatnonzero(np.diff(reading.row[order], append=-1))]
        top, value = np.full(rows, -1), np.zeros(rows)
        top[reading.row[last]], value[reading.row[last]] = last, outputs[last]
        return value, top

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of the label for each text."""
        value, top = self.worst(read(column), len(column))
        return np.where(top < 0, self.base, _sigmoid(self.slope * value + self.level))


def train(texts: pa.Array, labels: np.ndarray, share: float, passes: int | None = None) -> Network:
    """Fit a network on labelled texts; ``share`` is how many of all texts have label 1.

    First windows drawn from each text stand for it, then its worst one does.
    A sixth of the texts is kept back to set the threshold.
    """
    passes = passes or int(np.clip(10 * TRAINING_ROWS / max(1, len(texts)), 10, 30))
    network, random = Network(base=share), np.random.default_rng(5)
    size = min(128, max(8, len(texts) // 24))
    batches = [(read(texts.slice(at, size)), labels[at:at + size]) for at in range(0, len(texts), size)]
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    kept_back, step = max(1, len(batches) // 6), 0
    fitted = batches[kept_back:] or batches
    for turn in range(passes):
        for reading, label in (fitted[i] for i in random.permutation(len(fitted))):
            if turn < passes / 10:
                some = random.permutation(len(reading.row))[:8 * size]
            else:
                _, top = network.worst(reading, len(label))
                some = np.unique(np.concatenate([top[top >= 0], random.integers(0, max(1, len(reading.row)), min(size, len(reading.row)))]))
                some = some[(label[reading.row[some]] == 0) | np.isin(some, top)]
            if not len(some):
                continue
            step += 1
            for k, g in network.gradients(reading, reading.windows[some], label[reading.row[some]]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                rate = 0.02 * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                network.weights[k] -= rate * mean[k] / (np.sqrt(square[k]) + 1e-7)
                if k in ("words", "grams"):
                    network.weights[k] *= 1 - DECAY
    held = batches[:kept_back]
    value = np.concatenate([network.worst(reading, len(label))[0] for reading, label in held])
    truth = np.concatenate([label for _, label in held])
    weight = np.where(truth == 1, share / max(truth.mean(), 1e-9), (1 - share) / max(1 - truth.mean(), 1e-9))
    for _ in range(500):  # logistic regression on one number
        error = weight * (_sigmoid(network.slope * value + network.level) - truth)
        network.slope = max(0.05, network.slope - 0.1 * float((error * value).mean() + 0.01 * (network.slope - 1)))
        network.level -= 0.3 * float(error.mean())
    return network


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Train on the ``text`` of at most ``rows`` documents with a ``label`` of 0 or 1, drawn by a hash of ``doc_id``.

    With one label only, every text gets that label.
    """
    known = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return Network(base=float(1 in counts), slope=0.0, level=8.0 if 1 in counts else -8.0)
    wanted = {k: min(counts[k], max(rows // 2, rows - counts[1 - k])) for k in (0, 1)}
    drawn = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for k, n in wanted.items()]
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").toArrow().combine_chunks())
    labels_drawn = sample.column("label").to_numpy()
    if len(set(labels_drawn)) < 2:
        return Network(base=0.0, slope=0.0, level=-8.0)
    return train(sample.column("text").chunk(0), labels_drawn, counts[1] / sum(counts.values()))


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """Return the input columns plus ``score``, the probability that ``text`` is toxic, from all its windows.

    NULL texts and texts without words get the share of toxic texts in training.
    The score depends on the text alone, so repeated rows score alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)  # 2 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "row.text"):
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(model.value.score(batch.column("row").field("text")))], ["row", "score"])

    rows = packed(docs)
    return unpacked(rows.mapInArrow(run, StructType([rows.schema["row"], StructField("score", DoubleType())])), score=F.col("score"))
