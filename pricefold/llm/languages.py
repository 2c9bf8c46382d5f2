"""Tell the language of texts with a small recurrent network over bytes.

Two gated recurrent units read each word, one from each end, and label every
byte with the probability of each language. A document's probabilities are the
means over all its bytes. As the network starts afresh with each word, a word
that occurs many times is read once.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefold.llm.tables import read_table
from pricefold.llm.words import text_slices, word_places

UNDETERMINED = "und"
UNITS = 12
#: Longer words are read in pieces of this many bytes.
PIECE_BYTES = 48
#: Texts of each language to learn from at most.
LEARNED_TEXTS = 300
STEPS, BATCH_WORDS, RATE = 1200, 256, 0.01
#: Text whose distinct words are read together.
BATCH_BYTES = 1 << 24
WORDS_AT_ONCE = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """The bidirectional network and its training. Bytes are given as (place, word) arrays of words of one length."""

    def __init__(self, languages: list[str], seed: int = 5):
        self.languages = languages
        random = np.random.default_rng(seed)
        make = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        # For each direction: input weights by byte, and recurrent weights, of the update, reset and candidate gates.
        self.weights = [make(256, 3 * UNITS), make(UNITS, 3 * UNITS), make(256, 3 * UNITS), make(UNITS, 3 * UNITS)]
        self.weights += [make(2 * UNITS, len(languages)), np.zeros(len(languages), np.float32)]

    def _read(self, codes: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, kept: list | None) -> np.ndarray:
        """The state after each byte; ``kept`` gets what training needs."""
        state = np.zeros((codes.shape[1], UNITS), np.float32)
        states = np.empty((*codes.shape, UNITS), np.float32)
        for t, code in enumerate(codes):
            given, past = inputs[code], state @ recurrent
            gates = _sigmoid(given[:, : 2 * UNITS] + past[:, : 2 * UNITS])
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(given[:, 2 * UNITS :] + reset * past[:, 2 * UNITS :])
            if kept is not None:
                kept.append((state, update, reset, new, past[:, 2 * UNITS :]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def _label(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        scores = forward @ self.weights[4][:UNITS] + backward @ self.weights[4][UNITS:] + self.weights[5]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte: (place, word, language)."""
        w = self.weights
        return self._label(self._read(codes, w[0], w[1], None), self._read(codes[::-1], w[2], w[3], None)[::-1])

    def _unread(self, codes: np.ndarray, recurrent: np.ndarray, kept: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Back through time: gradients of the input and recurrent weights from those of the states."""
        inputs_slope, recurrent_slope = np.zeros((256, 3 * UNITS), np.float32), np.zeros_like(recurrent)
        carried = np.zeros_like(wanted[0])
        for t in range(len(codes) - 1, -1, -1):
            state, update, reset, new, past_new = kept[t]
            carried = carried + wanted[t]
            to_new = carried * (1 - update) * (1 - new * new)
            to_update = carried * (state - new) * update * (1 - update)
            to_reset = to_new * past_new * reset * (1 - reset)
            np.add.at(inputs_slope, codes[t], np.concatenate([to_update, to_reset, to_new], axis=1))
            to_past = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
            recurrent_slope += state.T @ to_past
            carried = carried * update + to_past @ recurrent.T
        return inputs_slope, recurrent_slope

    def slopes(self, codes: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy over all bytes; ``truth`` numbers each word's language."""
        w, ahead, behind = self.weights, [], []
        forward = self._read(codes, w[0], w[1], ahead)
        backward = self._read(codes[::-1], w[2], w[3], behind)[::-1]
        off = self._label(forward, backward)
        off[:, np.arange(len(truth)), truth] -= 1
        off /= codes.size
        out = np.concatenate([np.einsum("tbu,tbl->ul", s, off) for s in (forward, backward)])
        back = off @ w[4].T
        return [
            *self._unread(codes, w[1], ahead, back[..., :UNITS]),
            *self._unread(codes[::-1], w[3], behind, back[::-1, :, UNITS:]),
            out,
            off.sum(axis=(0, 1)),
        ]

    def learn(self, words: list[list[bytes]], seed: int = 6) -> None:
        """Train on the words of each language, as often as they occur, all languages alike."""
        random = np.random.default_rng(seed)
        by_length: dict[int, dict[int, list[bytes]]] = {}
        for language, own in enumerate(words):
            for word in own:
                by_length.setdefault(len(word), {}).setdefault(language, []).append(word)
        lengths = sorted(by_length)
        share = np.array([sum(len(own) / len(words[i]) for i, own in by_length[n].items()) for n in lengths])
        mean, square = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, STEPS + 1):
            group = by_length[lengths[random.choice(len(lengths), p=share / share.sum())]]
            chance = np.array([len(own) / len(words[i]) for i, own in group.items()])
            picked = random.choice(len(group), BATCH_WORDS, p=chance / chance.sum())
            languages = list(group)
            truth = np.array(languages)[picked]
            batch = b"".join(group[i][random.integers(len(group[i]))] for i in truth)
            codes = np.frombuffer(batch, np.uint8).reshape(BATCH_WORDS, -1).T
            rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
            for w, slope, m, s in zip(self.weights, self.slopes(codes, truth), mean, square, strict=True):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope * slope - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)

    def word_sums(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The sum of each word's byte probabilities, by language."""
        sums = np.zeros((len(starts), len(self.languages)), np.float32)
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for i in range(0, len(same), WORDS_AT_ONCE):
                part = same[i : i + WORDS_AT_ONCE]
                for at in range(0, length, PIECE_BYTES):
                    places = np.arange(at, min(at + PIECE_BYTES, length))
                    sums[part] += self.label(_LOWER[data[starts[part] + places[:, None]]]).sum(axis=0)
        return sums


_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _words_of(text: str) -> list[bytes]:
    """The text's words; long ones in pieces, as they are read when languages are told."""
    words = []
    for data, offsets in text_slices(pa.array([text])):
        starts, lengths, _, _ = word_places(data, offsets)
        low = _LOWER[data].tobytes()
        for a, n in zip(starts.tolist(), lengths.tolist(), strict=True):
            words += [low[at : min(at + PIECE_BYTES, a + n)] for at in range(a, a + n, PIECE_BYTES)]
    return words


def learn_languages(docs: DataFrame, learned_texts: int = LEARNED_TEXTS) -> ByteNetwork:
    """Learn from ``docs(doc_id, text, lang)``, up to ``learned_texts`` texts of each language, chosen by a hash of their ids."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    chosen = known.select("doc_id", "lang", F.row_number().over(order).alias("place")).where(F.col("place") <= learned_texts)
    # ``learned_texts`` ids for each language.
    rows = known.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id").collect()
    words: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.doc_id, r.text)):
        words.setdefault(row.lang, []).extend(_words_of(row.text))
    words = {lang: own for lang, own in words.items() if own}
    network = ByteNetwork(list(words))
    if len(words) > 1:
        network.learn(list(words.values()))
    return network


def tell_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language over the text's bytes.

    A text without letters, or null, is ``und`` with a score of 0, as is every
    text if nothing was learned. Columns of ``docs`` with the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"))

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch in batches:
            texts = batch.column(kept.index("text"))
            means = np.concatenate([np.zeros((0, len(names) - 1)), *_text_means(texts, shared.value)])
            best = means.argmax(axis=1) if len(names) > 1 else np.zeros(len(batch), int)
            score = means.max(axis=1, initial=0)
            best = np.where(score > 0, best, len(names) - 1)
            for i in np.flatnonzero(score > 0):
                # Digits and signs beyond ASCII have been read as words.
                if score[i] > 0 and not _has_letter(texts, int(i)):
                    best[i], score[i] = len(names) - 1, 0
            new = [pa.array(names[best], batch.schema.field("lang_pred").type), pa.array(np.clip(score, 0, 1), pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *new], names=batch.schema.names)

    return rows.mapInArrow(tell, rows.schema)


def _has_letter(texts: pa.Array, i: int) -> bool:
    return any(map(str.isalpha, texts[i].as_py()))


def _text_means(texts: pa.Array, network: ByteNetwork) -> Iterator[np.ndarray]:
    """Mean probabilities of each text, for as many texts at a time as BATCH_BYTES allows; zeros without words."""
    waiting, size = [], 0
    for data, offsets in text_slices(texts):
        waiting.append((data, *word_places(data, offsets)))
        size += len(data)
        if size >= BATCH_BYTES:
            yield _means(waiting, network)
            waiting, size = [], 0
    if waiting:
        yield _means(waiting, network)


def _means(slices: list[tuple], network: ByteNetwork) -> np.ndarray:
    shift = np.cumsum([0, *(len(s[0]) for s in slices)])
    data = np.concatenate([s[0] for s in slices])
    starts = np.concatenate([s[1] + at for s, at in zip(slices, shift, strict=False)])
    lengths, hashes = (np.concatenate([s[k] for s in slices]) for k in (2, 3))
    counts = np.concatenate([np.diff(s[4]) for s in slices])
    means = np.zeros((len(counts), len(network.languages)))
    if not len(starts) or not network.languages:
        return means
    word, distinct = pd.factorize(hashes)
    first = np.zeros(len(distinct), np.int64)
    first[word[::-1]] = np.arange(len(word))[::-1]
    sums = network.word_sums(data, starts[first], lengths[first])
    filled = np.flatnonzero(counts)
    begins = (np.cumsum(counts) - counts)[filled]
    total = np.add.reduceat(lengths, begins)
    for i in range(sums.shape[1]):
        means[filled, i] = np.add.reduceat(sums[:, i].astype(np.float64)[word], begins) / total
    return means


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, told from its text; a fifth of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = learn_languages(docs.where(~held_out))
    return tell_languages(docs.select("doc_id", "text"), network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
