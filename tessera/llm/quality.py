"""Score documents by quality with two classifiers that teach each other.

One classifier sees only a document's text (its words and the make-up of its characters), the
other only its metadata (source, language, length). Both start from labelled documents. In
each round, each labels the unlabelled documents it is surest about, and the other learns from
them. At the end both are calibrated and combined on labelled documents that neither has seen.

Training uses bounded samples in a single task, and only the finished model comes to the driver;
scoring runs over all documents where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import NOT_ALPHANUMERIC, hash_words, mix, separator_table

MAX_LABELLED = 10_000    # labelled documents used, chosen by hash
MAX_UNLABELLED = 10_000  # unlabelled documents that the classifiers may label for each other
ROUNDS = 3
EXCHANGED = 1_000        # documents that one classifier labels for the other in a round, at most
SURE = 0.95
WORD_SLOTS = 1 << 18
_BINS = 16
_LOUD = 4                # times that a ratio counts as much as a word
_ROWS = 1000
_BLOCK = 1 << 19         # features added up at once
METADATA = ("source", "lang", "n_chars")
_SEPARATES = separator_table(NOT_ALPHANUMERIC)


def _byte_table(member) -> np.ndarray:
    return np.array([member(b) for b in range(256)], bool)


_CLASSES = [_byte_table(lambda b: 65 <= b < 91), _byte_table(lambda b: 48 <= b < 58),
            _byte_table(lambda b: 32 < b < 127 and not chr(b).isalnum() and chr(b) not in ".,"),
            _byte_table(lambda b: b in (9, 10, 13))]


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the numbers of the features it has: one for each different word, and one
    for the range into which each of its ratios falls."""
    for k in range(0, len(texts), _ROWS):
        column = texts.slice(k, _ROWS).cast(pa.large_string()).fill_null("")
        hashes, bounds = hash_words(column, _SEPARATES)
        slots = (hashes & np.uint64(WORD_SLOTS - 1)).astype(np.int32)
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        size = np.diff(offsets)
        data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]] if size.any() else np.zeros(0, np.uint8)
        ratios = []
        for table in _CLASSES:
            found = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])[offsets - offsets[0]]
            ratios.append(np.diff(found) / np.maximum(size, 1))
        words = [np.unique(slots[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        count = np.diff(bounds)
        ratios.append(np.array([len(w) for w in words]) / np.maximum(count, 1))
        ratios.append(np.minimum(np.log2(count + 1) / 20, 1))
        bins = np.stack([WORD_SLOTS + i * _BINS + np.minimum(np.sqrt(r) * _BINS, _BINS - 1).astype(np.int32)
                         for i, r in enumerate(ratios)], 1)
        for own, ratio in zip(words, bins):
            yield np.concatenate([own, np.tile(ratio, _LOUD)])


TEXT_SIZE = WORD_SLOTS + 6 * _BINS
METADATA_SIZE = 1 << 12


def metadata_features(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Feature numbers from metadata alone, a row of them for each document."""
    columns = []
    for i, name in enumerate(METADATA):
        values = batch.column(name).to_pylist()
        if name == "n_chars":
            values = [None if v is None else int(v).bit_length() for v in values]
        texts = pa.array([f"{name}x{'null' if v is None else v}".encode().hex() for v in values])
        columns.append((mix(hash_words(texts, _SEPARATES)[0] + np.uint64(i)) & np.uint64(METADATA_SIZE - 1)).astype(np.int64))
    return np.stack(columns, 1)


def _blocks(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows that have about ``_BLOCK`` features each."""
    edges = np.searchsorted(bounds, np.arange(_BLOCK, bounds[-1], _BLOCK))
    edges = np.unique(np.concatenate([[0], edges, [len(bounds) - 1]]))
    return zip(edges[:-1], edges[1:])


@dataclass
class Logistic:
    """Logistic regression on sets of features."""

    weights: np.ndarray
    bias: float = 0.0

    def logit(self, flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total, before = np.zeros(len(bounds) - 1), 0.0
        for a, b in _blocks(bounds):
            own = bounds[a:b + 1] - bounds[a]
            # one running sum over all parts, so that their size changes no result
            summed = np.concatenate([[before], self.weights[flat[bounds[a]:bounds[b]]]])
            np.cumsum(summed, out=summed)
            before = summed[-1]
            total[a:b] = summed[own[1:]] - summed[own[:-1]]
        return total + self.bias


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return (np.concatenate(rows) if rows else np.zeros(0, np.int64),
            np.concatenate([[0], np.cumsum([len(r) for r in rows], dtype=np.int64)]))


def fit(rows: list[np.ndarray], labels: np.ndarray, size: int, steps: int = 200, ridge: float = 2e-3) -> Logistic:
    """Fit by gradient steps scaled to each feature's history."""
    flat, bounds = _flat(rows)
    sizes = np.diff(bounds)
    model, seen, seen_bias = Logistic(np.zeros(size)), np.full(size, 1e-8), 1e-8
    for _ in range(steps):
        error = (_sigmoid(model.logit(flat, bounds)) - labels) / max(len(rows), 1)
        slope = np.zeros(size)
        for a, b in _blocks(bounds):
            np.add.at(slope, flat[bounds[a]:bounds[b]].astype(np.intp), np.repeat(error[a:b], sizes[a:b]))
        slope += ridge * model.weights
        seen += slope ** 2
        seen_bias += error.sum() ** 2
        model.weights -= 0.3 * slope / np.sqrt(seen)
        model.bias -= 0.3 * error.sum() / np.sqrt(seen_bias)
    return model


@dataclass
class QualityModel:
    text: Logistic
    metadata: Logistic
    combined: np.ndarray   # bias, weight of the text's logit, weight of the metadata's

    def score(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits of both views and the combined probability of good quality."""
        text = self.text.logit(*_flat(list(text_features(batch.column("text")))))
        metadata = self.metadata.logit(*_flat(list(metadata_features(batch))))
        return text, metadata, _sigmoid(self.combined @ np.stack([np.ones(len(text)), text, metadata]))


def _calibrate(text: np.ndarray, metadata: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights that turn both views' logits into one calibrated logit, held near those of the
    text alone where few labels speak against it."""
    x = np.stack([np.ones(len(text)), text, metadata], 1)
    start = np.array([0.0, 1.0, 0.0])
    w, seen = start.copy(), np.full(3, 1e-8)
    for _ in range(400):
        slope = x.T @ (_sigmoid(x @ w) - labels) + 0.1 * (w - start)
        seen += slope ** 2
        w -= 0.1 * slope / np.sqrt(seen)
    return w


def co_train(text: list[np.ndarray], metadata: list[np.ndarray], labels: np.ndarray, rounds: int = ROUNDS) -> QualityModel:
    """``labels`` are 1 for good, 0 for bad and -1 for documents without a label."""
    known = np.flatnonzero(labels >= 0)
    held_out, pool = known[::5], np.flatnonzero(labels < 0)
    views = [(text, TEXT_SIZE), (metadata, METADATA_SIZE)]
    taught = [{int(i): int(labels[i]) for i in np.setdiff1d(known, held_out)} for _ in views]
    learn = lambda v: fit([views[v][0][i] for i in taught[v]], np.array(list(taught[v].values()), float), views[v][1])
    models = [learn(0), learn(1)]
    for _ in range(rounds):
        lessons = []
        for v, other in ((0, 1), (1, 0)):
            new = np.array([i for i in pool if i not in taught[other]], np.int64)
            p = _sigmoid(models[v].logit(*_flat([views[v][0][i] for i in new])))
            surest = np.argsort(-np.abs(p - 0.5), kind="stable")[:EXCHANGED]
            lessons.append({int(new[i]): int(p[i] > 0.5) for i in surest if max(p[i], 1 - p[i]) >= SURE})
        if not any(lessons):
            break
        taught[1] |= lessons[0]
        taught[0] |= lessons[1]
        models = [learn(0), learn(1)]
    logits = [m.logit(*_flat([rows[i] for i in held_out])) for m, (rows, _) in zip(models, views)]
    return QualityModel(models[0], models[1], _calibrate(*logits, labels[held_out]))


def _learn(samples: pa.Table) -> QualityModel:
    """The model for samples (doc_id, good, text, metadata), the last two as feature numbers."""
    samples = samples.sort_by("doc_id")
    good = samples["good"].to_numpy()
    if not (good >= 0).any():
        return QualityModel(Logistic(np.zeros(TEXT_SIZE)), Logistic(np.zeros(METADATA_SIZE)), np.array([5.0, 0.0, 0.0]))
    rows = lambda name: [np.asarray(x.values) for x in samples[name].combine_chunks()]
    return co_train(rows("text"), rows("metadata"), good)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, max_unlabelled: int = MAX_UNLABELLED) -> QualityModel:
    """Train on ``docs`` with the rows of ``labels`` (doc_id, good). Labels that are null or have no
    document are ignored. Without any usable label every document counts as good."""
    spread = [F.xxhash64("doc_id"), "doc_id"]
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    usable = labels.where("good is not null").groupBy("doc_id").agg(F.min(F.col("good").cast("int")).alias("good"))
    labelled = ids.join(usable, "doc_id").orderBy(*spread).limit(max_labelled)
    others = ids.join(usable, "doc_id", "left_anti").orderBy(*spread).limit(max_unlabelled).withColumn("good", F.lit(-1))
    # bounded by the two limits
    chosen = F.broadcast(labelled.unionByName(others))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "good": batch.column("good"),
                "text": pa.array([f.astype(np.int32) for f in text_features(batch.column("text"))], pa.list_(pa.int32())),
                "metadata": pa.array([f.astype(np.int32) for f in metadata_features(batch)], pa.list_(pa.int32()))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sample_type = f"doc_id {id_type}, good int, text array<int>, metadata array<int>"
    samples = (docs.select("doc_id", "text", *METADATA).join(chosen, "doc_id")
               .mapInArrow(describe, sample_type).dropDuplicates(["doc_id"]))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(filter(len, batches))
        if found:
            model = _learn(pa.Table.from_batches(found))
            # later tasks need the memory of the samples
            del found
            pa.default_memory_pool().release_unused()
            yield pa.RecordBatch.from_pydict({
                "text": [model.text.weights], "text_bias": [float(model.text.bias)],
                "metadata": [model.metadata.weights], "metadata_bias": [float(model.metadata.bias)],
                "combined": [model.combined]})

    # the samples are bounded, so one task can hold them
    learned = samples.repartition(1).mapInArrow(
        learn, "text array<double>, text_bias double, metadata array<double>, metadata_bias double, combined array<double>").toArrow()
    if not len(learned):
        return _learn(pa.table({"doc_id": pa.array([], pa.int64()), "good": pa.array([], pa.int32())}))
    weights = lambda name: learned[name][0].values.to_numpy()
    return QualityModel(Logistic(weights("text"), learned["text_bias"][0].as_py()),
                        Logistic(weights("metadata"), learned["metadata_bias"][0].as_py()), weights("combined"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text_score, metadata_score, score, accepted) for every document: the views' logits,
    the combined probability that it is good, and whether that is at least one half. Null
    texts and metadata are scored as such."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            text, metadata, p = model.value.score(batch)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text_score": text,
                                              "metadata_score": metadata, "score": p, "accepted": p >= 0.5})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *METADATA).mapInArrow(
        score, f"doc_id {id_type}, text_score double, metadata_score double, score double, accepted boolean")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The accepted documents, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.filter(pa.array(model.value.score(batch)[2] >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def acceptable(labels: DataFrame) -> DataFrame:
    """(doc_id, good) from labels for quality and toxicity: good text is not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
