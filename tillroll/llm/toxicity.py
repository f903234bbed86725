"""Rate documents by their nearest labelled examples.

Examples and documents are compared by exact cosine over all words that stand
in an example.  Weights are TF-IDF with frequencies counted over all documents;
words whose frequencies differ clearly between toxic and harmless examples
weigh more.  An inverted index with block maxima finds the nearest examples and
skips blocks that can hold none.

The nearest examples vote, weighted by similarity, together with the share of
toxic examples.  How much telling words weigh, and what chance a vote stands
for, is learned on a part of the examples that an index of the others rates.
Neighbours are returned as evidence.  The labelled examples are a bounded
sample, all of it in the index; every document is rated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import bytetext
from tillroll.llm.worker import sent

#: At most so many labelled rows, in the order of a hash of their id, are learned from.
LABELLED_ROWS = 20_000
#: Words weigh more from this G statistic on: so clearly they tell the labels apart.
MIN_EVIDENCE = 30.0
#: How much telling words weigh beside the others: one of these is chosen.
EMPHASES = (1.0, 0.5, 0.0)
#: At most so many examples, every fourth of the sample, judge the votes of the others.
JUDGING_EXAMPLES = 1500
#: Posting lists of words in at least this share of the examples are cut into blocks.
FREQUENT = 0.05
#: Examples in a block, texts looked up at once, and blocks that each looks into first.
BLOCK = 256
TEXTS_AT_ONCE = 64
PROMISING = 1
NEIGHBOURS = 12
#: Similarities are sums of rounded numbers.
ROUNDING = 4e-6


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, bool)
    table[48:58] = table[97:123] = table[128:] = True
    return table


def _counted_words(batch: pa.RecordBatch, only: np.ndarray | None = None):
    """(first row, end row, text number, word, times) with each word of a text once; ``only``: sorted words to keep, given by place."""
    is_word = _word_bytes()
    for row, end, data, offsets in bytetext.text_slices(bytetext.binary_column(batch, "_text")):
        data = bytetext.lower_ascii()[data]
        starts, ends, first = bytetext.word_spans(is_word[data], offsets)
        words = bytetext.SpanHashes(data).of(starts, ends) if len(data) else np.zeros(0, np.uint64)
        text = np.repeat(np.arange(end - row), np.diff(first))
        if only is not None:
            at = np.searchsorted(only, words)
            known = only[np.minimum(at, len(only) - 1)] == words if len(only) else np.zeros(len(words), bool)
            text, words = text[known], at[known].astype(np.uint64)
        order = np.lexsort((words, text))
        text, words = text[order], words[order]
        begins = np.ones(len(words), bool)
        begins[1:] = (text[1:] != text[:-1]) | (words[1:] != words[:-1])
        at = np.flatnonzero(begins)
        yield row, end, text[at], words[at], np.diff(np.append(at, len(words)))


def evidence(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> np.ndarray:
    """G statistic of a word found in ``a`` of ``n_a`` and ``b`` of ``n_b`` texts."""
    share = (a + b) / (n_a + n_b)
    total = np.zeros(len(a))
    for seen, n in ((a, n_a), (b, n_b)):
        for part, expected in ((seen, n * share), (n - seen, n * (1 - share))):
            total += 2 * part * np.log(np.maximum(part, 1e-12) / np.maximum(expected, 1e-12))
    return total


def _unit(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Values scaled so that those of each text have length 1."""
    return values / np.maximum(np.sqrt(np.bincount(text, values * values)), 1e-12)[text]


@dataclass
class Index:
    """Labelled examples as unit vectors, in an inverted index with block maxima.

    The examples with word w and their values stand at [first[w], first[w + 1]).
    Posting lists of frequent words are cut into blocks of examples, and the
    largest value of each block is known; the short lists of other words are
    read whole.
    """

    words: np.ndarray
    weights: np.ndarray
    first: np.ndarray
    examples: np.ndarray
    values: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    background: float
    #: Start and slope of the log odds by those of a vote.
    odds: tuple[float, float] = (0.0, 1.0)

    def __post_init__(self) -> None:
        self.blocks = max(1, -(-len(self.ids) // BLOCK))
        frequent = np.flatnonzero(np.diff(self.first) >= max(1, FREQUENT * len(self.ids)))
        self.column = np.full(len(self.words), -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))
        self.lists = np.zeros((self.blocks, len(frequent), BLOCK), np.float32)
        for i, w in enumerate(frequent):
            own = slice(self.first[w], self.first[w + 1])
            self.lists[self.examples[own] // BLOCK, i, self.examples[own] % BLOCK] = self.values[own]
        self.peaks = self.lists.max(axis=2).T.copy()
        #: Blocks of frequent words that were read for all texts so far, and all there were.
        self.visited = self.possible = 0

    def vector(self, words: np.ndarray, times: np.ndarray, text: np.ndarray | None = None) -> np.ndarray:
        """Weights of the words of one text, or of several with ``text`` as their numbers."""
        return _unit((1 + np.log(times)) * self.weights[words], np.zeros(len(words), np.int64) if text is None else text)

    def nearest(self, words: np.ndarray, values: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k most similar examples (of equal ones that with the smallest id), most similar first."""
        return next(self.nearest_of_each(np.array([0, len(words)]), words, values, k))

    def nearest_of_each(self, bounds: np.ndarray, words: np.ndarray, values: np.ndarray, k: int = NEIGHBOURS):
        """``nearest`` for each text i with the words at [bounds[i], bounds[i + 1]).

        With the similarity by other words, the maxima bound what a block can
        hold.  The most promising blocks give k similarities to beat; only blocks
        that may beat the least of them are read too.
        """
        for start in range(0, len(bounds) - 1, TEXTS_AT_ONCE):
            own = bounds[start:start + TEXTS_AT_ONCE + 1]
            texts, begin = len(own) - 1, own[0]
            word, value = words[begin:own[-1]], values[begin:own[-1]].astype(np.float32)
            column = self.column[word]
            frequent = column >= 0
            weights = np.zeros((texts, len(self.peaks)), np.float32)
            weights[np.repeat(np.arange(texts), np.diff(own))[frequent], column[frequent]] = value[frequent]
            scores = np.zeros((texts, self.blocks * BLOCK), np.float32)
            for i, (a, b) in enumerate(zip(own[:-1] - begin, own[1:] - begin)):
                rare = ~frequent[a:b]
                begins = self.first[word[a:b][rare]]
                sizes = self.first[word[a:b][rare] + 1] - begins
                postings = np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
                postings += np.arange(len(postings))
                shares = self.values.take(postings)
                shares *= np.repeat(value[a:b][rare], sizes)
                scores[i] = np.bincount(self.examples.take(postings), shares, scores.shape[1])
            scores = scores.reshape(texts, self.blocks, BLOCK)
            most = weights @ self.peaks + scores.max(axis=2)

            read = np.zeros(most.shape, bool)
            promising = min(PROMISING, self.blocks)
            np.put_along_axis(read, np.argpartition(-most, promising - 1, axis=1)[:, :promising], True, axis=1)
            self._add_frequent(weights, read, scores)
            known = scores[read].reshape(texts, -1)
            least = np.partition(known, -k, axis=1)[:, -k] - ROUNDING if known.shape[1] >= k else np.zeros(texts)
            further = ~read & (most > 0) & (most >= least[:, None])
            self._add_frequent(weights, further, scores)
            read |= further
            self.visited += int(read.sum())
            self.possible += read.size
            for i in range(texts):
                block = np.flatnonzero(read[i])
                own_scores = scores[i][block].ravel()
                near = np.flatnonzero(own_scores >= max(least[i], 1e-12))
                if len(near) > k:
                    close = own_scores[near]
                    near = near[close >= np.partition(close, -k)[-k] - ROUNDING]
                at = block[near // BLOCK] * BLOCK + near % BLOCK
                similarity = np.round(own_scores[near].astype(float), 6)
                order = np.lexsort((self.ids[at], -similarity))[:k]
                yield at[order], similarity[order]

    def _add_frequent(self, weights: np.ndarray, chosen: np.ndarray, scores: np.ndarray) -> None:
        """Add the frequent words' part to the similarities in the chosen (text, block) pairs."""
        for block in np.flatnonzero(chosen.any(axis=0)):
            texts = np.flatnonzero(chosen[:, block])
            scores[texts, block] += weights[texts] @ self.lists[block]

    def vote(self, near: np.ndarray, similarity: np.ndarray) -> float:
        weight = similarity ** 2
        return float((weight @ self.labels[near] + 0.5 * self.background) / (weight.sum() + 0.5))

    def score(self, near: np.ndarray, similarity: np.ndarray) -> float:
        """Chance that a text with these neighbours is toxic."""
        start, slope = self.odds
        return float(1 / (1 + np.exp(-start - slope * _log_odds(self.vote(near, similarity))))) if self.background else 0.0


def _log_odds(share):
    share = np.clip(share, 1e-3, 1 - 1e-3)
    return np.log(share / (1 - share))


def fit_odds(votes: np.ndarray, toxic: np.ndarray) -> tuple[tuple[float, float], float]:
    """Start and slope that turn votes into chances, and the mean surprise left; few examples leave votes as they are."""
    x, line = np.column_stack((np.ones(len(votes)), _log_odds(votes))), np.array([0.0, 1.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ line))
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 5 * np.eye(2), x.T @ (toxic - chance) - 5 * (line - [0, 1]))
        line = line + step
    chance = np.clip(1 / (1 + np.exp(-x @ line)), 1e-9, 1 - 1e-9)
    return (float(line[0]), max(float(line[1]), 0.0)), float(-np.log(np.where(toxic, chance, 1 - chance)).mean())


@dataclass
class _Examples:
    """The sampled examples: word ``found[j]`` stands ``times[j]`` times in example ``text[j]``."""

    words: np.ndarray
    rarity: np.ndarray
    text: np.ndarray
    found: np.ndarray
    times: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray

    def part(self, own: np.ndarray) -> _Examples:
        rows = own[self.text]
        return _Examples(self.words, self.rarity, (np.cumsum(own) - 1)[self.text[rows]].astype(np.int32), self.found[rows], self.times[rows], self.toxic[own], self.ids[own])

    def index(self, emphasis: float, odds: tuple[float, float] = (0.0, 1.0)) -> Index:
        weights, n_toxic, n = self.rarity.copy(), int(self.toxic.sum()), len(self.ids)
        if 0 < n_toxic < n and emphasis:
            in_toxic, in_all = np.bincount(self.found[self.toxic[self.text]], minlength=len(weights)), np.bincount(self.found, minlength=len(weights))
            clear = evidence(in_toxic, in_all - in_toxic, n_toxic, n - n_toxic)
            weights *= 1 + emphasis * np.sqrt(np.where((clear >= MIN_EVIDENCE) & (in_all >= 5), clear, 0))
        values = _unit((1 + np.log(self.times)) * weights[self.found], self.text).astype(np.float32)
        by_word = np.lexsort((self.text, self.found))
        return Index(self.words, weights, np.append(0, np.cumsum(np.bincount(self.found, minlength=len(weights)))), self.text[by_word], values[by_word],
                     self.toxic.astype(float), self.ids, (n_toxic + 0.1) / (n + 1) if n_toxic else 0.0, odds)

    def judged(self) -> tuple[float, tuple[float, float]]:
        """The emphasis whose votes on every fourth example tell its label best, and the odds they stand for."""
        judging = np.flatnonzero(np.argsort(np.argsort(self.ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) % 4 == 0)[:JUDGING_EXAMPLES]
        own = np.zeros(len(self.ids), bool)
        own[judging] = True
        asked, others = self.part(own), self.part(~own)
        if not asked.toxic.any() or not others.toxic.any():
            return EMPHASES[0], (0.0, 1.0)
        by_text = np.argsort(asked.text, kind="stable")
        text, found, times = asked.text[by_text], asked.found[by_text], asked.times[by_text]
        bounds, best = np.searchsorted(text, np.arange(len(asked.ids) + 1)), []
        for emphasis in EMPHASES:
            index = others.index(emphasis)
            votes = np.array([index.vote(*near) for near in index.nearest_of_each(bounds, found, index.vector(found, times, text))])
            odds, surprise = fit_odds(votes, asked.toxic)
            best.append((surprise, len(best), emphasis, odds))
        return min(best)[2:]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Index:
    """An index of labelled examples; null ids and labels are left out, without examples every score is 0."""
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    sample = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(LABELLED_ROWS).dropDuplicates(["_id"]))
    examples = texts.join(F.broadcast(sample), "_id").select("_id", "_label", "_text")

    def vectors(batches):
        for batch in batches:
            for row, end, text, found, times in _counted_words(batch):
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(row, end - row) for i in (0, 1)] + [
                    bytetext.lists_of(np.bincount(text, minlength=end - row), {"word": pa.array(found.view(np.int64)), "times": pa.array(times.astype(np.int32))})], names=["_id", "_label", "words"])

    rows = examples.mapInArrow(vectors, "_id bigint, _label int, words array<struct<word:bigint,times:int>>").toArrow()
    ids, toxic = rows["_id"].to_numpy(), rows["_label"].to_numpy() == 1
    listed = rows["words"].combine_chunks()
    text = np.repeat(np.arange(len(ids), dtype=np.int32), listed.value_lengths().to_numpy())
    found, times = (listed.flatten().field(c).to_numpy() for c in ("word", "times"))
    del rows, listed
    words, found = np.unique(found.view(np.uint64), return_inverse=True)
    found = found.astype(np.int32)
    # Examples with the same common words stand together, so that a block holds texts of one kind.
    common = np.argsort(-np.bincount(found, minlength=len(words)), kind="stable")[:64]
    holds = np.zeros((len(common), len(ids)), bool)
    place = np.full(len(words), -1)
    place[common] = np.arange(len(common))
    holds[place[found][place[found] >= 0], text[place[found] >= 0]] = True
    order = np.lexsort((ids, *holds[::-1]))
    place = np.empty(len(ids), np.int32)
    place[order] = np.arange(len(ids))
    text, ids, toxic = place[text], ids[order], toxic[order]

    def frequencies(batches):
        total, seen = 0, np.zeros(len(words), np.int64)
        for batch in batches:
            total += batch.num_rows
            for _, _, _, found, _ in _counted_words(batch, words):
                seen += np.bincount(found.astype(np.int64), minlength=len(words))
        place = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(place, -1)), pa.array(np.append(seen[place], total))], names=["place", "n"])

    counted = texts.select("_text").mapInArrow(frequencies, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(words) + 1)
    frequency[counted["place"].to_numpy() + 1] = counted["n"].to_numpy()
    examples = _Examples(words, np.log((1 + frequency[0]) / (1 + frequency[1:])) + 1, text, found, times, toxic, ids)
    return examples.index(*examples.judged())


def rate(docs: DataFrame, index: Index, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``score`` from 0 to 1, and ``evidence``.

    ``evidence`` lists the nearest examples with their similarity and label.
    Texts without a word of any example, also null and empty ones, have none
    and get the share of toxic examples.
    """
    shared = sent(docs.sparkSession, index)

    def run(batches):
        index = shared()
        for batch in batches:
            for row, end, text, words, times in _counted_words(batch, index.words):
                scores, counts, near, similar = np.full(end - row, index.background), np.zeros(end - row, np.int64), [], []
                words = words.astype(np.int64)
                bounds = np.searchsorted(text, np.arange(end - row + 1))
                for i, (at, similarity) in enumerate(index.nearest_of_each(bounds, words, index.vector(words, times, text))):
                    scores[i], counts[i] = index.score(at, similarity), len(at)
                    near.append(at)
                    similar.append(similarity)
                near, similar = np.concatenate([np.zeros(0, np.int64), *near]), np.concatenate([np.zeros(0), *similar])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(scores), bytetext.lists_of(counts, {
                    "id": pa.array(index.ids[near]), "similarity": pa.array(similar), "toxic": pa.array(index.labels[near] > 0)})], names=["_id", "score", "evidence"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        run, f"_id {kind}, score double, evidence array<struct<id:bigint,similarity:double,toxic:boolean>>").withColumnRenamed("_id", id_col)
