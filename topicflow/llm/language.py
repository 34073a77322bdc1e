"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads text in windows of bytes, forwards and backwards, and labels every position with
a probability for each language. A document's probabilities are the mean over all of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.tables import (
    TextSlice,
    batch_slices,
    documents,
    flat_bytes,
    is_held_out,
    read_documents,
    text_slices,
)

# The network learns from this many labelled documents at most, drawn by hash of the id, and from
# windows of these many bytes. It is applied to whole texts.
SAMPLE_DOCUMENTS = 4_000
WINDOW = 64
UNITS = 8
STEPS, BATCH, RATE = 500, 192, 0.02
BLOCK_WINDOWS = 2048
UNDETERMINED = "und"
_LETTER = r"\p{L}"


def windows(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in windows: bytes by position and window (0 after an end), and for each window its
    document and its number of bytes."""
    sizes = np.diff(part.starts)
    counts = -(-sizes // WINDOW)
    doc = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = part.starts[doc] + number * WINDOW
    length = np.minimum(WINDOW, part.starts[doc + 1] - begin)
    padded = np.concatenate([part.data, np.zeros(WINDOW, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[begin]
    return np.where(np.arange(WINDOW) < length[:, None], rows, 0).T, doc, length


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    """Two gated recurrent layers, one for each direction, and a softmax over languages.

    For byte ``b`` and state ``h``: update and reset gates ``z, r = sigmoid(E[b] + h U)``, candidate
    ``c = tanh(D[b] + (r h) V)``, next state ``h + z (c - h)``.
    """

    def __init__(self, languages: list[str], seed: int = 5):
        random = np.random.default_rng(seed)
        self.languages = languages
        draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {}
        for way in ("ahead", "back"):
            self.weights |= {
                f"{way} gates": draw(256, 2 * UNITS),
                f"{way} candidate": draw(256, UNITS),
                f"{way} state gates": draw(UNITS, 2 * UNITS),
                f"{way} state candidate": draw(UNITS, UNITS),
            }
        self.weights |= {"out": draw(2 * UNITS, len(languages)), "bias": np.zeros(len(languages), np.float32)}

    def _read(self, data: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States after each byte, by position and window. ``trace`` gets what learning needs."""
        w = self.weights
        embed_gates, embed_candidate = w[f"{way} gates"], w[f"{way} candidate"]
        state_gates, state_candidate = w[f"{way} state gates"], w[f"{way} state candidate"]
        state = np.zeros((data.shape[1], UNITS), np.float32)
        states = np.empty((*data.shape, UNITS), np.float32)
        for t in range(len(data)) if way == "ahead" else range(len(data) - 1, -1, -1):
            gates = _sigmoid(embed_gates[data[t]] + state @ state_gates)
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            candidate = np.tanh(embed_candidate[data[t]] + (reset * state) @ state_candidate)
            if trace is not None:
                trace.append((t, state, gates, candidate))
            state = state + update * (candidate - state)
            states[t] = state
        return states

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probability of each language at each position of each window."""
        states = np.concatenate([self._read(data, "ahead"), self._read(data, "back")], axis=2)
        return _softmax(states @ self.weights["out"] + self.weights["bias"])

    def gradients(self, data: np.ndarray, language: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over positions, by backpropagation through time."""
        w, traces = self.weights, {"ahead": [], "back": []}
        states = np.concatenate([self._read(data, way, trace) for way, trace in traces.items()], axis=2)
        error = _softmax(states @ w["out"] + w["bias"])
        error[:, np.arange(data.shape[1]), language] -= 1
        error *= (data != 0)[:, :, None] / max(1, np.count_nonzero(data))
        found = {"out": np.einsum("tns,tnl->sl", states, error), "bias": error.sum((0, 1))}
        above = error @ w["out"].T
        for way, part in (("ahead", above[:, :, :UNITS]), ("back", above[:, :, UNITS:])):
            grad = {name: np.zeros_like(w[f"{way} {name}"]) for name in ("gates", "candidate", "state gates", "state candidate")}
            carried = np.zeros((data.shape[1], UNITS), np.float32)
            for t, state, gates, candidate in reversed(traces[way]):
                carried = carried + part[t]
                update, reset = gates[:, :UNITS], gates[:, UNITS:]
                to_candidate = carried * update * (1 - candidate**2)
                to_reset_state = to_candidate @ w[f"{way} state candidate"].T
                to_gates = np.concatenate([carried * (candidate - state), to_reset_state * state], axis=1) * gates * (1 - gates)
                np.add.at(grad["gates"], data[t], to_gates)
                np.add.at(grad["candidate"], data[t], to_candidate)
                grad["state gates"] += state.T @ to_gates
                grad["state candidate"] += (reset * state).T @ to_candidate
                carried = carried * (1 - update) + to_reset_state * reset + to_gates @ w[f"{way} state gates"].T
            found |= {f"{way} {name}": value for name, value in grad.items()}
        return found

    def learn(self, data: np.ndarray, language: np.ndarray, steps: int = STEPS, seed: int = 6) -> None:
        """Adam over random windows, every language drawn equally often."""
        random = np.random.default_rng(seed)
        own = [np.flatnonzero(language == i) for i in range(len(self.languages))]
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            drawn = np.concatenate([random.choice(rows, BATCH // len(own) + 1) for rows in own])
            rate = RATE * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for name, g in self.gradients(data[:, drawn], language[drawn]).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.001 * (g * g - square[name])
                self.weights[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)

    def documents(self, part: TextSlice) -> np.ndarray:
        """Mean probabilities over all bytes of each document; even where it has none."""
        data, doc, length = windows(part)
        total = np.zeros((len(part.ids), len(self.languages)))
        for start in range(0, len(doc), BLOCK_WINDOWS):
            block = slice(start, start + BLOCK_WINDOWS)
            labels = self.label(data[:, block])
            labels *= (np.arange(WINDOW)[:, None] < length[block])[:, :, None]
            np.add.at(total, doc[block], labels.sum(axis=0))
        sizes = np.diff(part.starts)[:, None]
        return np.where(sizes > 0, total / np.maximum(sizes, 1), 1 / len(self.languages))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def learn_languages(docs: DataFrame, usable: Column, sample: int = SAMPLE_DOCUMENTS) -> ByteTagger | None:
    """Fit a tagger to ``text`` and ``lang`` of at most ``sample`` documents among the ``usable``;
    none if no document has both a language and a letter."""
    labelled = documents(docs.where(usable), "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    drawn = labelled.orderBy(F.xxhash64("doc_id"), "text", "lang").limit(sample).toArrow().combine_chunks()
    if not drawn.num_rows:
        return None
    languages, label = np.unique(drawn["lang"].to_numpy(), return_inverse=True)
    parts = list(text_slices(drawn.to_batches()))
    found, seen = [], 0
    for part in parts:
        data, doc, length = windows(part)
        whole = length > WINDOW // 4
        kept = whole | ~np.isin(doc, doc[whole])  # short last windows only where there is no other
        found.append((data[:, kept], label[seen + doc[kept]]))
        seen += len(part.ids)
    tagger = ByteTagger(languages.tolist())
    tagger.learn(np.concatenate([d for d, _ in found], axis=1), np.concatenate([y for _, y in found]))
    return tagger


def identify_languages(docs: DataFrame, tagger: ByteTagger | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its ``score`` (0 to 1) for every document, repeated rows each.

    A text that is null or has no letter, or any text without a tagger, is ``und`` with score 0.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            part = TextSlice(batch.column("doc_id").to_numpy(), *flat_bytes(batch.column("text")))
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            names, score = np.full(len(part.ids), UNDETERMINED, object), np.zeros(len(part.ids))
            if tagger:
                scores = tagger.documents(part)
                names[lettered] = np.array(tagger.languages, object)[scores.argmax(axis=1)][lettered]
                score[lettered] = np.clip(scores.max(axis=1), 0, 1)[lettered]
            yield pa.RecordBatch.from_pydict({"doc_id": part.ids, "lang_pred": pa.array(names, pa.string()), "score": score})

    rows = documents(docs).withColumn("lettered", F.col("text").rlike(_LETTER))
    return rows.mapInArrow(identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from learning."""
    docs = read_documents(spark, tables_dir)
    found = identify_languages(docs, learn_languages(docs, ~is_held_out()))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
