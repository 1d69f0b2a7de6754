"""Language identification by a bidirectional gated recurrent network over bytes.

The network is trained in NumPy on a bounded sample of labelled documents. It reads a text in
segments, the runs between blanks, gives every byte a probability for each language, and a
document gets the mean over all its bytes. Equal segments get equal labels, so each worker
labels a segment once and looks it up when it occurs again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.llm.tables import broadcast_if_small
from shopcast.llm.words import NOT_BLANK, Words, hash_words, text_buffer, text_slices
from shopcast.runtime import stored_copy

UNDETERMINED = "und"

#: Documents that the network learns from, for each language.
DOCUMENTS_PER_LANGUAGE = 300

#: Longer runs between blanks are read in several segments.
SEGMENT_BYTES = 24

#: Segments whose labels a worker remembers.
REMEMBERED_SEGMENTS = 400_000


def labelled_sample(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> list[tuple[str, str]]:
    """About per_language texts of each language in `docs` (doc_id, text, lang), with their language.

    Documents are drawn by a hash of their id. Rows without text or language are left out.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = stored_copy(known.groupBy("lang").agg(F.count("*").alias("n_known")), "language_sizes")
    drawn = known.join(broadcast_if_small(sizes), "lang").where(F.expr(f"pmod(xxhash64(doc_id), 1000003) * n_known < 1000003L * {per_language}"))
    return sorted((r.lang, r.text) for r in drawn.select("lang", "text").collect())


def train(sample: list[tuple[str, str]], hidden: int = 8, steps: int = 500, batch: int = 320) -> LanguageNetwork:
    """Fit a network to texts with known languages. The same sample gives the same network."""
    languages = sorted({lang for lang, _ in sample})
    segments, labels = [], []
    for lang, text in sample:
        data, offsets = text_buffer(pa.array([text]))
        words = _segments(data, offsets)
        chosen = np.unique(words.hashes, return_index=True)[1]
        segments.append(_padded(data, words.starts[chosen], words.ends[chosen]))
        labels.append(np.full(len(chosen), languages.index(lang)))
    network = LanguageNetwork(languages, hidden)
    if not segments or not sum(map(len, labels)):
        return network
    codes, lengths = (np.concatenate(x) for x in zip(*segments))
    label = np.concatenate(labels)
    rng = np.random.default_rng(0)
    by_label = [np.flatnonzero(label == k) for k in range(len(languages)) if np.any(label == k)]
    for step in range(steps):
        rows = np.concatenate([rng.choice(x, batch // len(by_label) + 1) for x in by_label])
        network.learn(codes[rows], lengths[rows], label[rows], rate=0.02 * (1 - step / steps) + 0.0005)
    return network


def with_language(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """`docs` with the columns lang_pred and score for each text.

    `score` is the mean probability of the predicted language over the bytes of the text.
    NULL texts and texts without a letter are 'und' with score 0, as are all if the network was
    trained on nothing. Other columns are kept; columns named like the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(network)
    schema = T.StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double")
    has_letter = "_has_letter"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        names = np.array([*network.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for part in text_slices(batch):
                pooled = network.label_texts(part.column("text"))
                readable = part.column(has_letter).to_numpy(zero_copy_only=False).astype(bool) & (pooled.sum(axis=1) > 0)
                pooled = np.where(readable[:, None], pooled, 0.0)
                best = np.where(readable, pooled.argmax(axis=1) if pooled.shape[1] else -1, -1)
                score = pooled.max(axis=1, initial=0.0)
                columns = [part.column(i) for i in range(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))],
                    names=schema.names,
                )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(has_letter, letters).mapInArrow(predict, schema)


def _segments(data: np.ndarray, text_offsets: np.ndarray) -> Words:
    """The runs between blanks, with long ones cut, as words with hashes."""
    inside = hash_words(data, text_offsets, NOT_BLANK)
    long = np.flatnonzero(inside.ends - inside.starts > SEGMENT_BYTES)
    if not len(long):
        return inside
    cuts = [np.arange(inside.starts[i], inside.ends[i], SEGMENT_BYTES)[1:] for i in long]
    offsets = np.union1d(text_offsets, np.concatenate(cuts))
    cut = hash_words(data, offsets, NOT_BLANK)
    return cut._replace(offsets=np.searchsorted(cut.starts, text_offsets))


def _padded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments as rows of SEGMENT_BYTES byte values, filled up with zeros, and their lengths."""
    place = starts[:, None] + np.arange(SEGMENT_BYTES)
    codes = data[np.minimum(place, len(data) - 1)]
    return np.where(place < ends[:, None], codes, 0).astype(np.uint8), ends - starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class LanguageNetwork:
    """Gated recurrent units that read segments forwards and backwards, and a softmax per byte.

    The first axis of all recurrent weights is the direction.
    """

    def __init__(self, languages: list[str], hidden: int):
        rng = np.random.default_rng(1)
        def normal(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.languages, self.hidden = languages, hidden
        self.weights = {
            "byte": normal(2, 256, 3 * hidden),
            "state": normal(2, hidden, 3 * hidden),
            "bias": np.zeros((2, 1, 3 * hidden), dtype=np.float32),
            "out": normal(2, hidden, len(languages)),
            "out_bias": np.zeros(len(languages), dtype=np.float32),
        }
        self._moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        self._steps = 0
        self._known = (np.empty(0, dtype=np.uint64), np.empty((0, len(languages)), dtype=np.float32))

    def _run(self, codes: np.ndarray, lengths: np.ndarray, trace: list | None = None):
        """Probabilities (byte, segment, language) and the states of both directions."""
        w, h = self.weights, self.hidden
        steps = int(lengths.max())
        back = np.maximum(lengths[:, None] - 1 - np.arange(steps), 0)
        both = np.stack([codes[:, :steps], np.take_along_axis(codes, back, axis=1)])
        state = np.zeros((2, len(codes), h), dtype=np.float32)
        states = np.empty((steps, 2, len(codes), h), dtype=w["state"].dtype)
        for t in range(steps):
            given = np.stack([w["byte"][0][both[0, :, t]], w["byte"][1][both[1, :, t]]])
            own = state @ w["state"] + w["bias"]
            gates = _sigmoid(given[..., : 2 * h] + own[..., : 2 * h])
            reset, keep = gates[..., :h], gates[..., h:]
            new = np.tanh(given[..., 2 * h :] + reset * own[..., 2 * h :])
            if trace is not None:
                trace.append((state, reset, keep, new, own[..., 2 * h :]))
            state = new + keep * (state - new)
            states[t] = state
        turned = np.take_along_axis(states[:, 1], back.T[:, :, None], axis=0)
        scores = states[:, 0] @ w["out"][0] + turned @ w["out"][1] + w["out_bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), states, turned, both, back

    def gradients(self, codes: np.ndarray, lengths: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross-entropy of all bytes, by backpropagation through time."""
        w = self.weights
        trace: list = []
        error, states, turned, both, back = self._run(codes, lengths, trace)
        steps = len(error)
        error[:, np.arange(len(label)), label] -= 1
        error *= (np.arange(steps)[:, None] < lengths)[..., None] / lengths.sum()
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"][0] = np.einsum("tbh,tbk->hk", states[:, 0], error)
        grads["out"][1] = np.einsum("tbh,tbk->hk", turned, error)
        grads["out_bias"] = error.sum(axis=(0, 1))
        from_out = np.stack([error @ w["out"][0].T, np.zeros_like(states[:, 0])], axis=1)
        # Position p of a segment took the backward state of step length - 1 - p, and the reverse.
        valid = (np.arange(steps)[:, None] < lengths)[..., None]
        from_out[:, 1] = np.take_along_axis(error @ w["out"][1].T, back.T[:, :, None], axis=0) * valid
        down = np.zeros_like(states[0])
        for t in reversed(range(steps)):
            state, reset, keep, new, own_new = trace[t]
            down = down + from_out[t]
            d_new = down * (1 - keep) * (1 - new * new)
            d_keep = down * (state - new) * keep * (1 - keep)
            d_reset = d_new * own_new * reset * (1 - reset)
            given = np.concatenate([d_reset, d_keep, d_new], axis=2)
            own = np.concatenate([d_reset, d_keep, d_new * reset], axis=2)
            grads["state"] += state.transpose(0, 2, 1) @ own
            grads["bias"] += own.sum(axis=1, keepdims=True)
            for direction in (0, 1):
                order = np.argsort(both[direction, :, t], kind="stable")
                values, first = np.unique(both[direction, order, t], return_index=True)
                grads["byte"][direction][values] += np.add.reduceat(given[direction][order], first, axis=0)
            down = down * keep + own @ w["state"].transpose(0, 2, 1)
        return grads

    def learn(self, codes: np.ndarray, lengths: np.ndarray, label: np.ndarray, rate: float) -> None:
        """One step down the gradients, each weight at its own pace."""
        self._steps += 1
        for k, g in self.gradients(codes, lengths, label).items():
            mean, square = self._moments[k]
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            scale = np.sqrt(square / (1 - 0.999**self._steps)) + 1e-8
            self.weights[k] -= (rate * mean / (1 - 0.9**self._steps) / scale).astype(np.float32)

    def label_segments(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each segment, the sum over its bytes of the languages' probabilities."""
        sums = np.empty((len(codes), len(self.languages)), dtype=np.float32)
        order = np.argsort(lengths, kind="stable")
        for part in np.array_split(order, max(1, len(order) // 2048)):
            if len(part):
                probability = self._run(codes[part], lengths[part])[0]
                inside = np.arange(len(probability))[:, None] < lengths[part]
                sums[part] = np.einsum("tbk,tb->bk", probability, inside.astype(np.float32))
        return sums

    def label_texts(self, texts: pa.Array) -> np.ndarray:
        """The mean probability of each language over the bytes of each text; 0 without any."""
        data, offsets = text_buffer(texts)
        words = _segments(data, offsets)
        pooled = np.zeros((len(texts), len(self.languages)))
        if not len(words.hashes) or not self.languages:
            return pooled
        hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        known, sums = self._known
        unseen = np.setdiff1d(np.arange(len(hashes)), np.flatnonzero(np.isin(hashes, known, assume_unique=True)))
        if len(unseen):
            at = first[unseen]
            new = self.label_segments(*_padded(data, words.starts[at], words.ends[at]))
            if len(known) + len(new) > REMEMBERED_SEGMENTS:
                old = np.isin(known, hashes, assume_unique=True)
                known, sums = known[old], sums[old]
            known, sums = np.concatenate([known, hashes[unseen]]), np.concatenate([sums, new])
            order = np.argsort(known)
            self._known = known, sums = known[order], sums[order]
        each = sums[np.searchsorted(known, hashes)][which].astype(np.float64)
        totals = np.concatenate([np.zeros((1, each.shape[1])), np.cumsum(each, axis=0)])
        n_bytes = np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.offsets]
        filled = np.diff(n_bytes) > 0
        pooled[filled] = (np.diff(totals[words.offsets], axis=0) / np.maximum(np.diff(n_bytes), 1)[:, None])[filled]
        return pooled
