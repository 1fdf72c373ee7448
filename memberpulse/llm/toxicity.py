"""Toxic documents by a convolutional text classifier trained in numpy.

Words are hashed to embeddings; filters of one, two and three words slide over the whole
text and each keeps its strongest response. All labelled rows are learnt from: parts of them
train copies of the network, which are averaged. Scores depend on the text alone; thresholds for acting on them are set per language.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from memberpulse.llm.stored import stored

#: Labelled rows that one copy of the network learns from, about.
PART_ROWS = 6000
#: Times that the copies are averaged, and pieces that a copy is averaged in.
ROUNDS = 2
PIECES = 64
BUCKETS = 1 << 15
WIDTHS = (1, 2, 3)
FILTERS = 8
EMBEDDING = 16
EPOCHS = 12
_WORD = re.compile(r"\w+")
_REMEMBERED = 1_000_000


class WordBuckets(dict):
    """Embedding row of each word; row 0 is padding."""

    def __missing__(self, word: str) -> int:
        if len(self) > _REMEMBERED:
            self.clear()
        self[word] = found = 1 + zlib.crc32(word.encode()) % (BUCKETS - 1)
        return found

    def of(self, text: str | None) -> np.ndarray:
        words = _WORD.findall((text or "").lower())
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


@F.arrow_udf(ArrayType(IntegerType()))
def word_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    table = WordBuckets()
    for batch in batches:
        yield pa.array([table.of(text.as_py()) for text in batch], pa.list_(pa.int32()))


def _padded(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each followed by padding as long as a window, and where each begins."""
    gap = np.zeros(max(WIDTHS), np.int32)
    starts = np.cumsum([0, *(len(t) + len(gap) for t in texts[:-1])])
    return np.concatenate([part for t in texts for part in (t, gap)]), starts


def _ends(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the padding after each text begins."""
    return np.append(starts[1:], len(words)) - max(WIDTHS)


@dataclass
class TextCNN:
    embedding: np.ndarray
    filters: list[np.ndarray]  # by width: (width, EMBEDDING, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    @staticmethod
    def of(parameters: np.ndarray, precision: type = np.float64) -> TextCNN:
        """The network with these :meth:`parameters`."""
        width = FILTERS * len(WIDTHS)
        shapes = [(BUCKETS, EMBEDDING), *((w, EMBEDDING, FILTERS) for w in WIDTHS), (width,), (width,)]
        ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
        parts = [p.reshape(shape) for p, shape in zip(np.split(np.array(parameters, precision), ends), shapes, strict=False)]
        return TextCNN(parts[0], parts[1:-2], parts[-2], parts[-1], float(parameters[-1])).prepare()

    def parameters(self) -> np.ndarray:
        """All trained numbers in one array, the offset last."""
        return np.concatenate([p.ravel() for p in (self.embedding, *self.filters, self.bias, self.weights)] + [[self.offset]])

    def prepare(self) -> TextCNN:
        """Multiplies embeddings and filters once, so that scoring only adds up table rows."""
        self.tables = [[self.embedding @ part for part in own] for own in self.filters]
        return self

    def pooled(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Strongest response of every filter in every text, over the windows that begin inside it."""
        bounds = np.stack([starts, _ends(words, starts)], axis=1).ravel()
        found = []
        for width, tables in zip(WIDTHS, self.tables, strict=True):
            n = len(words) - width + 1
            response = tables[0][words[:n]]
            for shift in range(1, width):
                response += tables[shift][words[shift : shift + n]]
            found.append(np.maximum.reduceat(response, bounds, axis=0)[::2])
        return np.concatenate(found, axis=1)

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return np.tanh(self.pooled(*_padded(texts)) + self.bias) @ self.weights + self.offset


def _initial(counts: np.ndarray, totals: np.ndarray, random: np.random.Generator) -> TextCNN:
    """Small random numbers, but for one dimension that holds each word's smoothed log-odds.

    ``counts`` are one more than the texts of each class that hold a word, ``totals`` all texts of each.
    """
    totals = totals + 2
    odds = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    embedding = random.normal(0, 0.05, (BUCKETS, EMBEDDING))
    # Rare words say little about a text: shrink them towards no opinion.
    embedding[:, 0] = np.clip(odds, -2, 3) * np.clip((counts.sum(axis=0) - 4) / 10, 0, 1)
    embedding[0] = 0
    filters = [random.normal(0, 0.1, (w, EMBEDDING, FILTERS)) for w in WIDTHS]
    for own in filters:
        own[:, 0, : FILTERS // 2] += 0.7
    width = FILTERS * len(WIDTHS)
    return TextCNN(embedding, filters, np.full(width, -0.5), random.normal(0.2, 0.05, width))


def train(
    texts: list[np.ndarray],
    labels: np.ndarray,
    epochs: int = EPOCHS,
    seed: int = 7,
    model: TextCNN | None = None,
    share: float | None = None,
) -> TextCNN:
    """Fits the network by Adam on the cross-entropy, both classes weighing alike.

    Goes on from ``model`` if given; ``share`` is that of toxic texts, by default among these.
    """
    random = np.random.default_rng(seed)
    if model is None:
        counts = np.ones((2, BUCKETS))
        for text, label in zip(texts, labels, strict=True):
            counts[int(label), np.unique(text)] += 1
        model = _initial(counts, np.bincount(labels.astype(int), minlength=2), random)
    share = labels.mean() if share is None else share
    # Single precision halves the memory that every step goes through.
    model = TextCNN.of(model.parameters(), np.float32)
    offset = np.array([model.offset], np.float32)
    parameters = [model.embedding, *model.filters, model.bias, model.weights, offset]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    weight = np.where(labels == 1, 0.5 / max(share, 1e-6), 0.5 / max(1 - share, 1e-6)).astype(np.float32)
    labels = labels.astype(np.float32)
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for begin in range(0, len(order), 128):
            chosen = order[begin : begin + 128]
            words, starts = _padded([texts[i] for i in chosen])
            ends = _ends(words, starts)
            gradients = [np.zeros_like(p) for p in parameters]
            model.prepare()
            places, strongest = [], []
            for width, tables in zip(WIDTHS, model.tables, strict=True):
                n = len(words) - width + 1
                response = sum(tables[s][words[s : s + n]] for s in range(width))
                at = np.stack([a + response[a : max(b, a + 1)].argmax(axis=0) for a, b in zip(starts, ends, strict=True)])
                places.append(at)
                strongest.append(np.take_along_axis(response, at, axis=0))
            active = np.tanh(np.concatenate(strongest, axis=1) + model.bias)
            score = 1 / (1 + np.exp(-(active @ model.weights + offset[0])))
            error = (score - labels[chosen]) * weight[chosen] / len(chosen)
            gradients[-1][0] = error.sum()
            gradients[-2][:] = active.T @ error + 1e-3 * model.weights
            back = error[:, None] * model.weights * (1 - active**2)
            gradients[-3][:] = back.sum(axis=0)
            for k, width in enumerate(WIDTHS):
                own = back[:, k * FILTERS : (k + 1) * FILTERS]
                for shift in range(width):
                    seen = words[places[k] + shift]  # (text, filter)
                    gradients[1 + k][shift] = np.einsum("tfe,tf->ef", model.embedding[seen], own)
                    np.add.at(gradients[0], seen, own[:, :, None] * model.filters[k][shift].T[None])
            gradients[0][0] = 0
            step += 1
            for p, g, (mean, square) in zip(parameters, gradients, moments, strict=True):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    model.offset = float(offset[0])
    return TextCNN.of(model.parameters())


def _best_cut(logits: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> float:
    """The logit from which calling a text toxic gives the best F1, from the rows and toxic rows at each logit."""
    order = np.argsort(-logits)
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(rows[order]) + toxic.sum())
    best = int(f1.argmax())
    after = logits[order[min(best + 1, len(order) - 1)]]
    return float((logits[order[best]] + after) / 2)


def _started(rows: DataFrame) -> TextCNN:
    """The network before training, with the word counts of all ``rows``."""
    counts = np.ones((2, BUCKETS))
    words = rows.select("toxic", F.explode(F.array_distinct("words")).alias("word")).groupBy("toxic", "word").count()
    for toxic, word, count in words.collect():  # as many rows as the embedding has, at most twice
        counts[int(toxic), word] += count
    totals = np.zeros(2)
    for toxic, count in rows.groupBy("toxic").count().collect():
        totals[int(toxic)] = count
    return _initial(counts, totals, np.random.default_rng(7))


def _trained(rows: DataFrame, model: TextCNN, share: float, parts: int, epochs: int) -> TextCNN:
    """``model`` after every row was learnt from: each part trains a copy, and the copies are averaged."""
    shipped = rows.sparkSession.sparkContext.broadcast(model.parameters())

    def learn(part: pa.Table) -> pa.Table:
        part = part.sort_by("doc_id")
        texts = [words.values.to_numpy() for words in part["words"]]
        labels = part["toxic"].to_numpy().astype(float)
        found = train(texts, labels, epochs, model=TextCNN.of(shipped.value), share=share).parameters()
        pieces = np.array_split(found.astype(np.float32), PIECES)
        return pa.table({"piece": pa.array(range(PIECES), pa.int32()), "parameters": pa.array(pieces, pa.list_(pa.float32()))})

    def average(copies: pa.Table) -> pa.Table:
        mean = np.mean([c.values.to_numpy() for c in copies["parameters"]], axis=0, dtype=np.float64)
        return pa.table({"piece": copies["piece"][:1], "parameters": pa.array([mean.astype(np.float32)], pa.list_(pa.float32()))})

    schema = "piece int, parameters array<float>"
    # Training takes long for few bytes, so the number of tasks is set, not left to the size of the rows.
    spread = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))).repartition(4 * parts, "part")
    copies = spread.groupBy("part").applyInArrow(learn, schema)
    pieces = copies.groupBy("piece").applyInArrow(average, schema).collect()
    return TextCNN.of(np.concatenate([p.parameters for p in sorted(pieces, key=lambda p: p.piece)]))


def _calibrated(rows: DataFrame, model: TextCNN) -> TextCNN:
    """``model`` with the cuts that suit ``rows`` best, over all languages and for each."""
    logit = _word_function(rows, model, lambda logits: np.round(logits, 3))
    found = rows.groupBy("lang", logit("words").alias("logit")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    languages, *numbers = zip(*found.collect(), strict=True)
    logits, toxic, n = (np.array(column, float) for column in numbers)
    cut = _best_cut(logits, toxic, n)
    model.offset -= cut
    for language in set(languages):
        own = np.array([known == language for known in languages])
        if toxic[own].sum() >= 10:
            own_cut = _best_cut(logits[own], toxic[own], n[own]) - cut
            model.thresholds[language] = float(1 / (1 + np.exp(-own_cut)))
    return model


def _word_function(rows: DataFrame, model: TextCNN, last):
    """A column function: ``last`` of the logits of texts given as embedding rows."""
    shipped = rows.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [words.values.to_numpy() for words in batch]
            logits = [shipped.value.logits(texts[start : start + 64]) for start in range(0, len(texts), 64)]
            yield pa.array(last(np.concatenate([np.zeros(0), *logits])), pa.float64())

    return found


def fit(labelled: DataFrame, part_rows: int = PART_ROWS) -> TextCNN | None:
    """Learns from all of ``labelled`` (doc_id, text, lang, toxic), about ``part_rows`` rows a task.

    A fifth of the rows calibrates: a score of 0.5 is the best cut over all languages,
    ``thresholds`` holds that of each language with enough toxic examples. The others train.
    Rows without label do not count. None if there are no examples of both classes.
    """
    rows = labelled.where("toxic IN (0, 1)").select(
        "doc_id",
        F.coalesce(word_buckets("text"), F.array().cast("array<int>")).alias("words"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.col("toxic").cast("int").alias("toxic"),
        (F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(5)) == 0).alias("held"),
    )
    rows = stored(rows, "labelled")
    numbers = np.zeros((2, 2))
    for held, toxic, count in rows.groupBy("held", "toxic").count().collect():
        numbers[int(held), toxic] = count
    if not numbers.sum(axis=0).all():
        return None
    calibrates = numbers[:, 1].min() >= 5
    learnt = rows.where("NOT held") if calibrates else rows
    clean, toxic = numbers[0] if calibrates else numbers.sum(axis=0)
    parts = max(1, round((clean + toxic) / part_rows))
    model = _started(learnt)
    for _ in range(ROUNDS):
        model = _trained(learnt, model, toxic / (clean + toxic), parts, EPOCHS // ROUNDS)
    return _calibrated(rows.where("held"), model) if calibrates else model


def scorer(documents: DataFrame, model: TextCNN | None):
    """A column function: toxicity of a text from 0 to 1, over its whole length.

    NULL and empty texts are scored like any other, as texts without words. Without a
    model every score is 0.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, own = WordBuckets(), shipped.value
        for batch in batches:
            logits = []
            for start in range(0, len(batch), 64):
                texts = [table.of(text.as_py()) for text in batch[start : start + 64]]
                logits.append(own.logits(texts) if own else np.full(len(texts), -np.inf))
            yield pa.array(1 / (1 + np.exp(-np.concatenate([np.zeros(0), *logits]))), pa.float64())

    return score


def threshold(model: TextCNN | None, language: Column) -> Column:
    """The score from which texts of a language count as toxic, 0.5 where none was calibrated."""
    found = F.lit(0.5)
    for name, value in (model.thresholds if model else {}).items():
        found = F.when(language == name, F.lit(value)).otherwise(found)
    return found
