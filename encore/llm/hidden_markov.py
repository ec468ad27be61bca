"""A hidden Markov language model: training and exact scores of whole texts.

Latent states emit word classes, and a class emits its words as often as the corpus has them.
A class is a hash of a word's first and last bytes, so rare words still tell a state the
language and style of a text.  The number of parameters is fixed by ``CLASSES`` and
``STATES``; word counts grow with the corpus and stay distributed.

Baum-Welch starts from word frequencies with a fixed random tilt for each state.  Its first
steps read one of ``SHARES`` equal shares of the training texts each, so the states settle
before all texts have been read; then it runs ``PASSES`` times over every text.  In each step the
partitions add up their expected counts, Spark sums them, and the next model comes from the
totals.  Texts fall into shares by their id and content, so the model does not depend on how
they are partitioned, but for rounding.  For training, texts are cut into segments of ``SEGMENT``
tokens.  Scores use the scaled forward recursion over whole texts.

Words among the ``HEAD_WORDS`` most frequent are looked up where the text is read; the
others are joined with the word counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import space_words, text_bytes
from encore.session import new_run_dir, ship_with_udfs
from encore.sources.tables import read_table

STATES = 8
CLASSES = 4096  # the last one holds only the end of a text
END = CLASSES - 1
SEGMENT = 128
SHARES = 16
FADE = 0.5  # what the counts of one share weigh when the next one is added
PASSES = 2
HEAD_WORDS = 200_000
BLOCK_TOKENS = 1 << 19
FOLDS = 5

END_WORD = b""  # no word is empty


@dataclass
class Model:
    """Start, transition and emission probabilities; ``emit`` has one row per class."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def of(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Model:
        """The most likely model for expected counts, smoothed so that nothing is impossible."""
        start, move = start + 0.1, move + 0.1
        # An unseen class gets half a token's share of the corpus in every state.
        emit = emit + 1e-3 + 0.5 * emit.sum(axis=0) / max(1.0, emit.sum())
        return cls((start / start.sum()).astype(np.float32),
                   (move / move.sum(axis=1, keepdims=True)).astype(np.float32),
                   (emit / emit.sum(axis=0)).astype(np.float32))


def word_classes(words: list[bytes]) -> np.ndarray:
    """The class of each word, then that of the end."""
    classes = np.fromiter((crc32(word[:3] + word[-3:]) for word in words), np.uint32, len(words))
    return np.append(classes % END, END).astype(np.uint16)


def in_lanes(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts by falling length, side by side: their tokens step by step.

    Returns the order of the texts, all tokens, and where each step's tokens start and end.
    """
    sizes = np.array([len(text) for text in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")
    ends = np.cumsum(active)
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    tokens = np.empty(len(step), np.uint16)
    lanes = np.repeat(np.arange(len(sizes)), sizes)
    tokens[(ends - active)[step] + lanes] = np.concatenate([texts[at] for at in order])
    return order, tokens, ends - active, ends


def log_likelihood(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each class sequence, by the scaled forward recursion."""
    if not texts:
        return np.empty(0)
    order, tokens, starts, ends = in_lanes(texts)
    total, state = np.zeros(len(texts)), None
    for start, end in zip(starts.tolist(), ends.tolist()):
        emitted = model.emit[tokens[start:end]]
        state = emitted * (model.start if state is None else state[:end - start] @ model.move)
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:end - start] += np.log10(scale)
    result = np.empty(len(texts))
    result[order] = total
    return result


def expected_counts(model: Model, segments: list[np.ndarray]
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, transitions and emissions of class sequences (Baum-Welch, E-step)."""
    order, tokens, starts, ends = in_lanes(segments)
    emitted = model.emit[tokens]
    forward, scales = np.empty_like(emitted), np.empty(len(tokens), np.float32)
    state = None
    for start, end in zip(starts.tolist(), ends.tolist()):
        state = emitted[start:end] * (model.start if state is None
                                      else state[:end - start] @ model.move)
        scales[start:end] = state.sum(axis=1)
        state /= scales[start:end, None]
        forward[start:end] = state
    backward = np.ones_like(emitted)
    move = np.zeros_like(model.move, np.float64)
    for step in range(len(starts) - 1, 0, -1):
        start, end, before = starts[step], ends[step], starts[step - 1]
        later = emitted[start:end] * backward[start:end] / scales[start:end, None]
        backward[before:before + end - start] = later @ model.move.T
        move += forward[before:before + end - start].T @ later
    states = forward * backward
    emit = np.stack([np.bincount(tokens, states[:, state], CLASSES)
                     for state in range(states.shape[1])], axis=1)
    return states[:ends[0]].sum(axis=0, dtype=np.float64), move * model.move, emit


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Segments of the class sequences of all batches, some hundred thousand tokens at a time."""
    block, size = [], 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            classes = np.frombuffer(text, np.uint16)
            block += [classes[at:at + SEGMENT] for at in range(0, len(classes), SEGMENT)]
            size += len(classes)
            if size >= BLOCK_TOKENS:
                yield block
                block, size = [], 0
    if block:
        yield block


def _count_partition(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Expected counts of one partition, as numbered cells with a value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches):
            counts = np.concatenate([part.ravel() for part in expected_counts(model, block)])
            total = counts if total is None else total + counts
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                             ["cell", "value"])
    return run


def _first_model(used: np.ndarray, states: int) -> Model:
    """Emissions near the frequencies ``used`` of the classes, tilted at random with a fixed seed."""
    tilt = np.random.default_rng(7).uniform(0.5, 1.5, (CLASSES, states))
    return Model.of(np.ones(states), np.ones((states, states)) + 20 * states * np.eye(states),
                    (used[:, None] + 0.1) * tilt)


def _summed_counts(classes: DataFrame, model: Model) -> np.ndarray:
    """Expected counts of all class sequences: starts, transitions and emissions in one row."""
    states = len(model.start)
    counts = np.zeros(states + states * states + CLASSES * states)
    for cell, value in (classes.select("classes")
                        .mapInArrow(_count_partition(model), "cell long, value double")
                        .groupBy("cell").agg(F.sum("value")).collect()):
        counts[cell] = value
    return counts


def _model_of(counts: np.ndarray, states: int) -> Model:
    start, move, emit = np.split(counts, [states, states + states * states])
    return Model.of(start, move.reshape(states, states), emit.reshape(CLASSES, states))


def train(classes: DataFrame, used: np.ndarray, states: int = STATES, passes: int = PASSES) -> Model:
    """Fit the model to all class sequences.

    ``classes`` has a column of that name with binary, 16-bit numbers, and the ``share`` of each
    text; ``used`` says how often each class occurs in them.
    """
    model, counts = _first_model(used, states), 0.0
    for share in range(SHARES):
        found = _summed_counts(classes.where(F.col("share") == share), model)
        if found.any():
            counts = FADE * counts + found
            model = _model_of(counts, states)
    for _ in range(passes):
        model = _model_of(_summed_counts(classes, model), states)
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in text_bytes(batch.column(0)):
            counts.update(space_words(text))
            counts[END_WORD] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
            ["word", "count"])


def _class_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(
            [word_classes(space_words(text)).tobytes() for text in text_bytes(batch.column(0))],
            pa.binary()), batch.column(1)], ["classes", "share"])


def _class_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of each class, and the sum of count + 0.5 over its words."""
    total, used = np.zeros(CLASSES), np.zeros(CLASSES)
    for batch in batches:
        words = batch.column(0).to_pylist()
        classes = word_classes(words)[:-1].astype(np.int64)
        classes[[at for at, word in enumerate(words) if word == END_WORD]] = END
        counts = batch.column(1).to_numpy()
        total += np.bincount(classes, counts + 0.5, CLASSES)
        used += np.bincount(classes, counts, CLASSES)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(used), pa.array(total)],
                                     ["class", "used", "weight"])


SCORED = ("row long, id long, held_out boolean, n_tokens long, n_known long, words double, "
          "sequence double, rare array<binary>")


def _score_texts(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sequence scores, the sum of log10(count + 0.5) over frequent words, and all rare words.

    ``shared`` broadcasts the model, the log10 weight of each class and the frequent words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *arrays, log_weight, head = shared.value
        model = Model(*arrays)
        for batch in batches:
            texts, known, sums, rare = [], [], [], []
            for text in text_bytes(batch.column(3)):
                words = space_words(text)
                texts.append(word_classes(words))
                words.append(END_WORD)
                found = [head.get(word) for word in words]
                rare.append([word for word, value in zip(words, found) if value is None])
                known.append(len(words) - len(rare[-1]))
                sums.append(sum(filter(None, found)))
            sequence = log_likelihood(model, texts) - [log_weight[text].sum() for text in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([len(text) for text in texts], pa.int64()),
                 pa.array(known, pa.int64()), pa.array(sums, pa.float64()),
                 pa.array(sequence, pa.float64()), pa.array(rare, pa.list_(pa.binary()))],
                ["row", "id", "held_out", "n_tokens", "n_known", "words", "sequence", "rare"])
    return run


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a text is kept from training; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % FOLDS == 1


def frequent_words(counts: DataFrame, most: int = HEAD_WORDS) -> DataFrame:
    """The words of ``counts`` above the lowest frequency that leaves no more than ``most``."""
    level = F.floor(F.log2("count") * 8)  # a few hundred levels whatever the corpus
    cut, left = None, most
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(),
                      key=lambda row: -row.level):
        left -= row.words
        if left < 0:
            break
        cut = row.level
    return counts.where(level >= cut) if cut is not None else counts.limit(0)


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``, scored by a model of the texts that are not held out.

    Returns ``<id>, held_out, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are
    lower-cased words and one end; ``n_known`` counts those seen in training.  ``base_score`` is
    the log10 probability under word frequencies with 0.5 added to each count, and ``score``
    that under the hidden Markov model.  Null and empty texts are an end alone.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language-model")
    training = docs.where(~held_out(id_col))
    training.select(text_col).mapInArrow(_count_words, "word binary, count long").groupBy("word").agg(
        F.sum("count").alias("count")).write.parquet(f"{folder}/counts")
    share = F.pmod(F.xxhash64(id_col, text_col), F.lit(SHARES)).cast("int")
    training.select(text_col, share.alias("share")).mapInArrow(
        _class_texts, "classes binary, share int").write.parquet(f"{folder}/classes")
    counts = spark.read.parquet(f"{folder}/counts")

    train_tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    used = np.zeros(CLASSES)
    weight = np.full(CLASSES, 0.5)  # for one unseen word of the class
    for row in counts.mapInArrow(_class_weights, "class long, used double, weight double").groupBy(
            "class").agg(F.sum("used"), F.sum("weight")).collect():
        used[row[0]] = row[1]
        weight[row[0]] += row[2]
    model = train(spark.read.parquet(f"{folder}/classes"), used)
    weight[END] = max(0.5, weight[END] - 0.5)  # the end has no unseen words beside it
    head = {bytes(word): float(np.log10(count + 0.5)) for word, count in
            frequent_words(counts).collect()}
    # Plain arrays can be read where this package is not installed.
    shared = spark.sparkContext.broadcast((model.start, model.move, model.emit, np.log10(weight), head))
    docs.select(F.monotonically_increasing_id().alias("row"),
                F.col(id_col).cast("long").alias("id"), held_out(id_col).alias("held_out"),
                text_col).mapInArrow(_score_texts(shared), SCORED).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")

    count = F.coalesce("count", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(count + 0.5)).alias("rare_words"),
                                F.count("count").alias("rare_known")))
    words = F.col("words") + F.coalesce("rare_words", F.lit(0.0))
    total = float(np.log10(train_tokens + 0.5 * (distinct + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * total).alias("base_score"),
        (words + F.col("sequence")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under the language model of the corpus."""
    return score_texts(read_table(spark, data_dir, "documents"))


ship_with_udfs(__name__)
