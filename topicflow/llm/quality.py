"""Document quality by attention over passages (multiple-instance learning).

Only whole documents are labelled, though often one passage decides. Every passage is encoded by a
small network, a gated attention weighs the passages of a document, and the weighted mean of their
encodings gives the score. The weights of all three are learned from the document labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.tables import TextSlice, documents, is_held_out, read_documents, text_slices
from topicflow.sources.topics import read_table

PASSAGE_BYTES = 512
# The model learns from this many labelled documents at most, drawn by hash of the id.
SAMPLE_DOCUMENTS = 20_000
UNITS = 16
STEPS, BATCH, RATE = 800, 256, 0.01
ACCEPTED_SCORE = 0.3

# Bytes by what they say about a passage: every ASCII sign is a class of its own; letters by case,
# digits, blanks, line ends, other control bytes and bytes of non-ASCII characters are one each.
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS = np.full(256, 6, np.int64)
for _number, _members in enumerate(
    [range(97, 123), range(65, 91), range(48, 58), [32], [10, 13], range(128, 256)]
):
    _CLASS[list(_members)] = _number
_CLASS[_SIGNS] = 7 + np.arange(len(_SIGNS))
CLASSES = 7 + len(_SIGNS)
_BINS = 512


def passages(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the first passage of each document (n + 1).

    Features: the share of each byte class, the variety of 4-byte strings (low where words repeat),
    and the passage's length. An empty text is one passage without bytes.
    """
    sizes = np.diff(part.starts)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(counts)])
    doc = np.repeat(np.arange(len(sizes)), sizes)
    own = first[doc] + (np.arange(len(part.data)) - part.starts[doc]) // PASSAGE_BYTES
    total = int(first[-1])
    length = np.maximum(1, np.bincount(own, minlength=total))[:, None]
    shares = np.bincount(own * CLASSES + _CLASS[part.data], minlength=total * CLASSES).reshape(total, CLASSES) / length
    data = np.concatenate([part.data, np.zeros(3, np.uint8)]).astype(np.uint32)
    strings = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    bins = (strings * np.uint32(2654435761)) >> np.uint32(23)
    seen = np.zeros(total * _BINS, bool)
    seen[own * _BINS + bins] = True
    # How many of the bins a passage of this length fills if no string repeats.
    expected = _BINS * (1 - np.exp(-length / _BINS))
    variety = seen.reshape(total, _BINS).sum(axis=1, keepdims=True) / expected
    return np.concatenate([shares, variety, length / PASSAGE_BYTES], axis=1).astype(np.float32), first


class PassageModel:
    """Scores documents given as passages; ``weights`` holds the encoder, the gates and the output."""

    def __init__(self, features: np.ndarray, seed: int = 3):
        random = np.random.default_rng(seed)
        self.mean, self.scale = features.mean(axis=0), np.maximum(features.std(axis=0), 1e-3)
        draw = lambda *shape: random.normal(0, shape[0] ** -0.5, shape)
        self.weights = {
            "encode": draw(features.shape[1], UNITS), "encode bias": np.zeros(UNITS),
            "attend": draw(UNITS, UNITS), "gate": draw(UNITS, UNITS), "weigh": draw(UNITS, 1),
            "score": draw(UNITS, 1), "score bias": np.zeros(1),
        }

    def _forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, doc = self.weights, np.repeat(np.arange(len(first) - 1), np.diff(first))
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        code = np.tanh(x @ w["encode"] + w["encode bias"])
        attend, gate = np.tanh(code @ w["attend"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        weigh = (attend * gate) @ w["weigh"]
        weigh = np.exp(weigh - np.maximum.reduceat(weigh, first[:-1])[doc])
        attention = weigh / np.add.reduceat(weigh, first[:-1])[doc]
        whole = np.add.reduceat(attention * code, first[:-1])
        score = 1 / (1 + np.exp(-(whole @ w["score"] + w["score bias"])))
        return {"doc": doc, "x": x, "code": code, "attend": attend, "gate": gate, "attention": attention, "whole": whole, "score": score}

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document."""
        return self._forward(features, first)["score"][:, 0]

    def gradients(self, features: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        w, f = self.weights, self._forward(features, first)
        error = (f["score"] - label[:, None]) / len(label)
        to_whole = (error @ w["score"].T)[f["doc"]]
        along = (to_whole * f["code"]).sum(axis=1, keepdims=True)
        mean = np.add.reduceat(f["attention"] * along, first[:-1])[f["doc"]]
        to_weigh = f["attention"] * (along - mean)
        to_product = to_weigh @ w["weigh"].T
        to_attend = to_product * f["gate"] * (1 - f["attend"] ** 2)
        to_gate = to_product * f["attend"] * f["gate"] * (1 - f["gate"])
        to_code = f["attention"] * to_whole + to_attend @ w["attend"].T + to_gate @ w["gate"].T
        to_code *= 1 - f["code"] ** 2
        return {
            "encode": f["x"].T @ to_code, "encode bias": to_code.sum(axis=0),
            "attend": f["code"].T @ to_attend, "gate": f["code"].T @ to_gate,
            "weigh": (f["attend"] * f["gate"]).T @ to_weigh,
            "score": f["whole"].T @ error, "score bias": error.sum(axis=0),
        }

    def learn(self, features: np.ndarray, first: np.ndarray, label: np.ndarray, steps: int = STEPS, seed: int = 4) -> None:
        """Adam over random documents."""
        random, sizes = np.random.default_rng(seed), np.diff(first)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            drawn = random.integers(0, len(label), BATCH)
            starts = np.concatenate([[0], np.cumsum(sizes[drawn])])
            rows = np.arange(starts[-1]) + np.repeat(first[drawn] - starts[:-1], sizes[drawn])
            rate = RATE * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for name, g in self.gradients(features[rows], starts, label[drawn]).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.001 * (g * g - square[name])
                self.weights[name] -= rate * mean[name] / (np.sqrt(square[name]) + 1e-8)


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> PassageModel | None:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` 0 or 1) of at most ``sample`` documents;
    none if no document has a label."""
    labels = labels.where("doc_id is not null and quality in (0, 1)").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("quality").to_numpy()
            seen = 0
            for part in text_slices([batch]):
                features, first = passages(part)
                lists = pa.ListArray.from_arrays(pa.array(first * features.shape[1], pa.int32()), pa.array(features.ravel()))
                own = labels[seen : seen + len(part.ids)]
                seen += len(part.ids)
                yield pa.RecordBatch.from_arrays([pa.array(part.ids), pa.array(own), lists], ["doc_id", "quality", "features"])

    # The sample is bounded, so it may be broadcast to the documents.
    chosen = documents(docs).join(F.broadcast(drawn), "doc_id")
    rows = chosen.mapInArrow(encode, "doc_id long, quality int, features array<float>").toArrow().combine_chunks()
    if not rows.num_rows:
        return None
    # Tasks return in any order; learning draws by position.
    rows = rows.take(np.argsort(rows["doc_id"].to_numpy(), kind="stable")).combine_chunks()
    column = rows["features"].combine_chunks()
    features = column.flatten().to_numpy().reshape(-1, CLASSES + 2)
    first = (column.offsets.to_numpy() - column.offsets[0].as_py()) // features.shape[1]
    model = PassageModel(features)
    model.learn(features, first, rows["quality"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: PassageModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every document, repeated rows each.

    Null and empty texts are scored as one empty passage. Without a model every score is 1, so that
    nothing is rejected for want of labels.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            scores = model.score(*passages(part)) if model else np.ones(len(part.ids))
            yield pa.RecordBatch.from_pydict({"doc_id": part.ids, "score": scores.astype(float)})

    return documents(docs).mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out from learning."""
    docs, labels = read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels")
    scored = score_quality(docs, learn_quality(docs, labels.where(~is_held_out())))
    accepted = (F.col("score") >= ACCEPTED_SCORE).cast("int")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", accepted.alias("predicted"))
