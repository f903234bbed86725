"""Score whole documents with a small gated recurrent language model.

Words are counted over all training texts.  The most frequent ones are the
model's words, in classes of equal size; all others share one class in which a
word's share follows its count, so every text has a probability.  A gated
recurrent unit reads a document from start to end in windows; its state goes on
from window to window, and the gradient stops at their borders.  The output is
factored: first the class, then the word within it.

Texts are dealt into shards of about equal numbers of words by a hash, whatever
partitions they come in.  Each shard trains from the same start, and the weights
are averaged, a few at a time.  Weights and the count table sent to the tasks have fixed sizes; the
counts of words beyond that table are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import bytetext
from tillroll.llm.worker import sent
from tillroll.session import stored

HIDDEN = 16
CLASSES = 64
CLASS_WORDS = 64

#: Counts of so many of the most frequent words go to every task (12 bytes each).
COUNT_TABLE = 1 << 20

#: A window has at least so many steps, and more where few texts are left, up to about so many words.
WINDOW = 16
WINDOW_WORDS = 1 << 13
SIDE_BY_SIDE = 4_000_000
BATCH_TEXTS = 2048

#: Words that one shard learns from, and shards whose weights are averaged at a time.
SHARD_WORDS = 4_000_000
AVERAGED_AT_ONCE = 32

#: Key of the end of a text among the words' hashes.
END = np.uint64(1)


def _words(batch: pa.RecordBatch, name: str = "_text"):
    """(first row, end row, word hashes with an end after each text, bounds by text)."""
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    for row, end, data, offsets in bytetext.text_slices(bytetext.binary_column(batch, name)):
        data = bytetext.lower_ascii()[data]
        starts, ends, first = bytetext.word_spans(~space[data], offsets)
        words = bytetext.SpanHashes(data).of(starts, ends) if len(data) else np.zeros(0, np.uint64)
        yield row, end, np.insert(words, first[1:], END), first + np.arange(len(first))


def _many_words(batch: pa.RecordBatch):
    """As :func:`_words`, for as many texts at once as hold about ``SIDE_BY_SIDE`` words.

    Texts read side by side share the cost of a step, so a few long ones among
    many take little longer than alone.
    """
    held, size = [], 0
    for part in _words(batch):
        held.append(part)
        size += len(part[2])
        if size >= SIDE_BY_SIDE or part[1] == batch.num_rows:
            starts = np.cumsum([0, *(len(p[2]) for p in held)])
            bounds = np.concatenate([[0], *(p[3][1:] + start for p, start in zip(held, starts))])
            yield held[0][0], part[1], np.concatenate([p[2] for p in held]), bounds
            held, size = [], 0


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts of the column ``_text``, words as hashes."""
    def run(batches):
        for batch in batches:
            for _, _, words, _ in _words(batch):
                found, counts = np.unique(words, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], names=["word", "n"])

    return texts.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Counts:
    """The most frequent words by hash, their counts and their ranks by count."""

    words: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(cls, counted: DataFrame, size: int = COUNT_TABLE) -> Counts:
        total = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
        top = counted.orderBy(F.desc("n"), "word").limit(size).toArrow()
        words, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
        order = np.lexsort((words, -counts))
        words, counts = words[order], counts[order]
        by = np.argsort(words)
        return cls(words[by], counts[by], by.astype(np.int32), total["n"], total["v"])

    def most_frequent(self, size: int) -> Counts:
        own = self.ranks < size
        return Counts(self.words[own], self.counts[own], self.ranks[own], self.tokens, self.distinct)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Place of each word in the table, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)


class Model:
    """Weights, and the passes over texts read side by side."""

    def __init__(self, counts: Counts, hidden: int = HIDDEN) -> None:
        self.size = CLASSES * CLASS_WORDS
        by_rank = np.zeros(self.size)
        own = counts.ranks < self.size
        by_rank[counts.ranks[own]] = counts.counts[own]
        smoothed = (by_rank + 1).reshape(CLASSES, CLASS_WORDS)
        self.rest = max(1.0, counts.tokens + counts.distinct + 1 - float(by_rank.sum() + (by_rank > 0).sum()))
        rng = np.random.default_rng(0)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        classes = np.append(smoothed.sum(axis=1), self.rest)
        self.weights = {
            "input": normal(self.size + 1, 3 * hidden, scale=0.3), "state": normal(hidden, 3 * hidden, scale=0.5 / hidden ** 0.5),
            "class": normal(hidden, CLASSES + 1, scale=0.01), "class_bias": np.log(classes / classes.sum()).astype(np.float32),
            "word": normal(CLASSES, hidden, CLASS_WORDS, scale=0.01), "word_bias": np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)}
        self.hidden = hidden

    def step(self, state: np.ndarray, words: np.ndarray):
        """The next state, and what the gradient needs."""
        h, x, s = self.hidden, self.weights["input"][words], state @ self.weights["state"]
        gates = np.tanh((x[:, :2 * h] + s[:, :2 * h]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
        keep, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(x[:, 2 * h:] + reset * s[:, 2 * h:])
        return new + keep * (state - new), (state, words, keep, reset, new, s[:, 2 * h:])

    def output(self, states: np.ndarray, words: np.ndarray, learn: dict | None = None):
        """Natural log probability of each next word (of its class, for words outside the model).

        With ``learn``, adds the gradients of its mean to it and returns that of the states.
        """
        w, group, back = self.weights, words // CLASS_WORDS, None

        def choose(states, weights, bias, target):
            """Log probability of the targets, and their gradient by score."""
            # States lie within -1 and 1, so scores stay small enough for exp.
            scores = states @ weights
            scores += bias
            at = np.arange(len(target)), target
            picked = scores[at]
            np.exp(scores, out=scores)
            total = scores @ np.ones(scores.shape[1], np.float32)
            if learn is not None:
                scores /= total[:, None]
                scores[at] -= 1
            return picked - np.log(total), scores

        logs, errors = choose(states, w["class"], w["class_bias"], group)
        if learn is not None:
            learn["class"] += states.T @ errors
            learn["class_bias"] += errors.sum(axis=0)
            back = errors @ w["class"].T
        order = np.argsort(group.astype(np.uint8), kind="stable")
        bounds = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(bounds)):
            at = order[bounds[c]:bounds[c + 1]]
            inner = states[at]
            found, errors = choose(inner, w["word"][c], w["word_bias"][c], words[at] % CLASS_WORDS)
            logs[at] += found
            if learn is not None:
                learn["word"][c] += inner.T @ errors
                learn["word_bias"][c] += errors.sum(axis=0)
                back[at] += errors @ w["word"][c].T
        return logs, back

    def read(self, words: np.ndarray, bounds: np.ndarray, optimiser: Adam | None = None) -> np.ndarray:
        """Log probability of every word; with an optimiser, also learn from every window."""
        logs = np.zeros(len(words), np.float32)
        lengths = np.diff(bounds)
        by_length = np.argsort(-lengths, kind="stable")
        for start in range(0, len(by_length), BATCH_TEXTS):
            texts = by_length[start:start + BATCH_TEXTS]
            begin, length = bounds[texts], lengths[texts]
            state = np.zeros((len(texts), self.hidden), np.float32)
            last = np.full(len(texts), self.size)
            at = 0
            while at < length[0]:
                states, places, tape = [], [], []
                left = int(np.searchsorted(-length, -at, side="left"))
                end = min(at + max(WINDOW, WINDOW_WORDS // left), int(length[0]))
                for t in range(at, end):
                    active = int(np.searchsorted(-length, -t, side="left"))
                    state, saved = self.step(state[:active], last[:active])
                    place = begin[:active] + t
                    last = words[place]
                    states.append(state)
                    places.append(place)
                    if optimiser is not None:
                        tape.append(saved)
                at = end
                flat, place = np.concatenate(states), np.concatenate(places)
                if optimiser is not None:
                    grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
                    logs[place], back = self.output(flat, words[place], grads)
                    self._backward(tape, np.split(back, np.cumsum([len(s) for s in states])[:-1]), grads)
                    optimiser.update(self.weights, grads, len(flat))
                else:
                    for i in range(0, len(flat), 1 << 14):
                        logs[place[i:i + (1 << 14)]] = self.output(flat[i:i + (1 << 14)], words[place[i:i + (1 << 14)]])[0]
        return logs

    def _backward(self, tape, backs, grads) -> None:
        h, carried, seen, inputs = self.hidden, None, [], []
        for (state, words, keep, reset, new, inner), back in zip(reversed(tape), reversed(backs)):
            if carried is not None:
                back[:len(carried)] += carried
            d_new = back * (1 - keep) * (1 - new * new)
            d_keep = back * (state - new) * keep * (1 - keep)
            d_reset = d_new * inner * reset * (1 - reset)
            from_state = np.concatenate((d_keep, d_reset, d_new * reset), axis=1)
            grads["state"] += state.T @ from_state
            seen.append(words)
            inputs.append(np.concatenate((d_keep, d_reset, d_new), axis=1))
            carried = back * keep + from_state @ self.weights["state"].T
        words, inputs = np.concatenate(seen), np.concatenate(inputs)
        order = np.argsort(words, kind="stable")
        found, first = np.unique(words[order], return_index=True)
        grads["input"][found] += np.add.reduceat(inputs[order], first, axis=0)


class Adam:
    def __init__(self, rate: float = 0.01) -> None:
        self.rate, self.steps, self.mean, self.square = rate, 0, {}, {}

    def update(self, weights: dict[str, np.ndarray], grads: dict[str, np.ndarray], n: int) -> None:
        self.steps += 1
        rate = self.rate * (1 - 0.99 ** self.steps) ** 0.5 / (1 - 0.9 ** self.steps)
        for name, grad in grads.items():
            grad /= n
            mean, square = self.mean.setdefault(name, np.zeros_like(grad)), self.square.setdefault(name, np.zeros_like(grad))
            mean += np.float32(0.1) * (grad - mean)
            square += np.float32(0.01) * (grad * grad - square)
            weights[name] -= np.float32(rate) * mean / (np.sqrt(square) + np.float32(1e-6))


def _model_words(counts: Counts, found: np.ndarray, size: int) -> np.ndarray:
    ranks = np.where(found >= 0, counts.ranks[found] if len(counts.ranks) else size, size)
    return np.minimum(ranks, size).astype(np.int64)


def train(texts: DataFrame, counts: Counts) -> Model:
    """A model trained on every row of the column ``_text``; the mean over shards of their weights.

    ``_row`` tells rows with equal texts apart, so that copies spread over all shards.
    """
    shards = max(1, round(counts.tokens / SHARD_WORDS))
    counts = counts.most_frequent(CLASSES * CLASS_WORDS)

    def run(batches):
        model, optimiser, seen = Model(counts), Adam(), 0
        for batch in batches:
            for _, _, words, bounds in _many_words(batch):
                model.read(_model_words(counts, counts.find(words), model.size), bounds, optimiser)
                seen += len(words)
        if seen:
            names = list(model.weights)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([seen] * len(names), pa.int64()), pa.array([w.tobytes() for w in model.weights.values()], pa.binary())], names=["name", "seen", "weights"])

    def average(table: pa.Table) -> pa.Table:
        total, weight = 0.0, 0
        for seen, weights in zip(table["seen"].to_pylist(), table["weights"]):
            total, weight = total + seen * np.frombuffer(weights.as_buffer(), np.float32).astype(np.float64), weight + seen
        return pa.table({"name": table["name"][:1], "part": pa.array([table["part"][0].as_py()], pa.int32()), "seen": pa.array([weight], pa.int64()),
                         "weights": pa.array([(total / weight).astype(np.float32).tobytes()], pa.binary())})

    schema = "name string, part int, seen bigint, weights binary"
    dealt = texts.select("_text", F.xxhash64("_row", "_text").alias("_place")).repartition(shards, "_place").sortWithinPartitions("_place")
    trained = dealt.select("_text").mapInArrow(run, "name string, seen bigint, weights binary").select("name", F.spark_partition_id().alias("part"), "seen", "weights")
    while True:
        trained = trained.withColumn("part", F.floor(F.col("part") / AVERAGED_AT_ONCE).cast("int")).groupBy("name", "part").applyInArrow(average, schema)
        shards = -(-shards // AVERAGED_AT_ONCE)
        if shards == 1:
            break
    model = Model(counts)
    for row in trained.collect():
        model.weights[row["name"]] = np.frombuffer(row["weights"], np.float32).reshape(model.weights[row["name"]].shape)
    return model


def score_documents(docs: DataFrame, learn_from: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one
    end; a null text has only the end.  ``base_score`` sums the log10 of each
    token's smoothed share (count + 1) / (tokens + distinct + 1) in
    ``learn_from``; ``score`` is the model's log10 probability of the text.
    Without texts to learn from, every word is unknown.
    """
    training = learn_from.select(F.col(id_col).alias("_row"), F.col(text_col).alias("_text"))
    counted = stored(count_words(training), "word-counts")
    counts = Counts.of(counted)
    model = train(training, counts)
    shared = sent(docs.sparkSession, (counts, model.weights))
    rest = float(np.log10(model.rest))

    def run(batches):
        counts, weights = shared()
        model = Model(counts)
        model.weights = weights
        plain = np.append(np.log10(counts.counts + 1.0), 0.0)
        for batch in batches:
            for row, end, words, bounds in _many_words(batch):
                found = counts.find(words)
                own = _model_words(counts, found, model.size)
                logs = model.read(own, bounds) / np.log(10)
                add = lambda values: np.add.reduceat(values, bounds[:-1])
                outside = own == model.size
                missing = found < 0
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(add(missing.astype(np.int64)))).astype(np.int32)), pa.array(words[missing].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(row, end - row) for i in (0, 1)] + [
                        pa.array(np.diff(bounds)), pa.array(add((~missing).astype(np.int64))), pa.array(add(plain[found])),
                        pa.array(add(logs.astype(np.float64) + np.where(outside, plain[found] - rest, 0.0))), lists],
                    names=["_row", "_id", "n_tokens", "n_known", "counted", "score", "missing"])

    kind = dict(docs.dtypes)[id_col]
    scored = (docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
              .mapInArrow(run, f"_row bigint, _id {kind}, n_tokens bigint, n_known bigint, counted double, score double, missing array<bigint>")
              .select("*", F.explode_outer("missing").alias("word")).drop("missing")
              .join(counted, "word", "left").groupBy("_row").agg(
                  *(F.first(c).alias(c) for c in ("_id", "n_tokens", "n_known", "counted", "score")),
                  F.count("n").alias("found"), F.coalesce(F.sum(F.log10(F.col("n") + 1)), F.lit(0.0)).alias("joined")))
    share = float(np.log10(counts.tokens + counts.distinct + 1))
    return scored.select(
        F.col("_id").alias(id_col), "n_tokens", (F.col("n_known") + F.col("found")).alias("n_known"), F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + F.col("joined") - F.col("n_tokens") * share).alias("base_score"), (F.col("score") + F.col("joined")).alias("score"))
