"""The toxicity network's inputs, its windows, and its training from labels of whole documents.

A word's vector joins its own embedding, the mean embedding of its character trigrams, and the evidence that the
training labels give against it and its stem. A document is as toxic as its worst window, and so it teaches
through that one.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lesionlake.llm import blocks, gru
from lesionlake.llm.word_evidence import N_FOLDS, Evidence, deduplicate_by_context
from lesionlake.llm.words import Words, lower_case_words

_TRIGRAM_BITS = 13
_WINDOWS_PER_PASS = 1024


@dataclass(frozen=True)
class NetworkSettings:
    window: int = 32
    stride: int = 24
    stem_length: int = 5
    n_embedding: int = 4
    n_hidden: int = 8
    n_rounds: int = 2
    steps_per_round: int = 120
    batch_size: int = 64
    learning_rate: float = 0.03
    embedding_rate: float = 0.02
    seed: int = 0


class _SlidingWindows:
    """Overlapping windows that cover every text. A text's last window is filled with a blank word."""

    def __init__(self, words: Words, settings: NetworkSettings):
        self.spellings = pa.concat_arrays([words.distinct, pa.array([""])])
        self.codes = np.append(words.codes, len(words.distinct))
        self.places = np.arange(settings.window)[:, None]
        counts = (
            1
            - np.minimum(settings.window - np.diff(words.offsets), 0) // settings.stride
        )
        self.offsets = blocks.lengths_to_offsets(counts)
        self.texts = np.repeat(np.arange(len(counts)), counts)
        self.starts = words.offsets[
            self.texts
        ] + settings.stride * blocks.positions_within_runs(counts)
        self.limits = words.offsets[self.texts + 1]

    def words(self, chosen: slice | np.ndarray) -> np.ndarray:
        positions = self.starts[chosen] + self.places
        return self.codes[np.where(positions < self.limits[chosen], positions, -1)]

    def rate(self, judge: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        firsts = range(0, len(self.starts), _WINDOWS_PER_PASS)
        return np.concatenate(
            [
                judge(self.words(slice(first, first + _WINDOWS_PER_PASS)))
                for first in firsts
            ]
        )

    def worst(self, ratings: np.ndarray) -> np.ndarray:
        """Each text's window with the highest rating."""
        return np.lexsort((ratings, self.texts))[self.offsets[1:] - 1]


def _hash_trigrams(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed byte trigram around each byte of each word and its closing space, and the words' offsets."""
    data, offsets = blocks.unpack(
        pc.binary_join_element_wise(spellings, "", " "), np.uint8
    )
    padded = np.pad(data, 1, constant_values=ord(" ")).astype(np.uint32)
    packed = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:] * (data != ord(" "))
    return packed * np.uint32(0x9E3779B1) >> (32 - _TRIGRAM_BITS), offsets


@dataclass
class ToxicityModel:
    """``evidence`` is that for whole words, whose columns are also the rows of ``word_table``, and for stems."""

    settings: NetworkSettings
    evidence: list[Evidence]
    word_table: np.ndarray
    trigram_table: np.ndarray
    weights: gru.Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each of one or more texts, the probability of its most toxic window."""
        windows = _SlidingWindows(lower_case_words(texts), self.settings)
        return gru.sigmoid(
            np.maximum.reduceat(self.logits(windows), windows.offsets[:-1]).astype(
                float
            )
        )

    def entries(self, spellings: pa.Array) -> np.ndarray:
        return np.stack([each.columns(spellings) for each in self.evidence])

    def evidence_for(
        self, entries: np.ndarray, folds: np.ndarray | int = N_FOLDS
    ) -> np.ndarray:
        return np.stack(
            [each.table[folds, own] for each, own in zip(self.evidence, entries)],
            axis=1,
        )

    def vectors(
        self,
        spellings: pa.Array,
        entries: np.ndarray,
        folds: np.ndarray | int = N_FOLDS,
    ) -> np.ndarray:
        trigrams, offsets = _hash_trigrams(spellings)
        spelled = [
            np.add.reduceat(column[trigrams], offsets[:-1])
            for column in self.trigram_table.T
        ]
        parts = [
            self.word_table[entries[0]],
            (spelled / np.diff(offsets)).T,
            self.evidence_for(entries, folds),
        ]
        return np.concatenate(parts, axis=1, dtype=np.float32)

    def logits(self, windows: _SlidingWindows) -> np.ndarray:
        vectors = self.vectors(windows.spellings, self.entries(windows.spellings))
        return windows.rate(gru.ForwardPass(self.weights, vectors).logits)


class _Trainer:
    """Adam for the network, and plain gradient steps for the embeddings, so that rare words move little."""

    def __init__(
        self, parts: list[Words], toxic: np.ndarray, settings: NetworkSettings
    ):
        self.random = np.random.default_rng(settings.seed)
        uses = deduplicate_by_context(parts)
        evidence = [
            Evidence.gather(uses, toxic, length)
            for length in (None, settings.stem_length)
        ]
        self.model = ToxicityModel(
            settings,
            evidence,
            np.zeros((len(evidence[0].forms) + 1, settings.n_embedding), np.float32),
            np.zeros((1 << _TRIGRAM_BITS, settings.n_embedding), np.float32),
            gru.init_weights(
                2 * settings.n_embedding + len(evidence), settings.n_hidden, self.random
            ),
        )
        self.moments = {
            name: np.zeros((2, *values.shape))
            for name, values in self.model.weights.items()
        }
        self.n_steps = 0

    def learn(self, spelled_windows: pa.Array, toxic: np.ndarray) -> None:
        """One round on a window per document, in which those with the rarer label come up more often."""
        settings = self.model.settings
        coded = spelled_windows.dictionary_encode()
        entries = self.model.entries(coded.dictionary)
        text_folds = np.arange(len(toxic))[:, None] % N_FOLDS
        with_fold = (
            coded.indices.to_numpy().reshape(len(toxic), -1) * N_FOLDS + text_folds
        )
        chances = np.bincount(toxic)[toxic] ** -0.5
        shape = (settings.steps_per_round, settings.batch_size)
        for batch in self.random.choice(len(toxic), shape, p=chances / chances.sum()):
            present, words = np.unique(with_fold[batch].T, return_inverse=True)
            codes, folds = np.divmod(present, N_FOLDS)
            self._step(
                coded.dictionary.take(codes),
                entries[:, codes],
                folds,
                words,
                toxic[batch],
            )

    def _step(
        self,
        spellings: pa.Array,
        entries: np.ndarray,
        folds: np.ndarray,
        words: np.ndarray,
        toxic: np.ndarray,
    ) -> None:
        model, settings = self.model, self.model.settings
        run = gru.ForwardPass(
            model.weights, model.vectors(spellings, entries, folds), traced=True
        )
        errors = (gru.sigmoid(run.logits(words)) - toxic) / len(toxic)
        gradients, by_vector = run.gradients(errors.astype(np.float32))
        pace = min(
            1, 2 - 2 * self.n_steps / (settings.n_rounds * settings.steps_per_round)
        )
        self.n_steps += 1
        for name, gradient in gradients.items():
            mean, square = self.moments[name]
            mean += max(0.1, 1 / self.n_steps) * (gradient - mean)
            square += max(0.01, 1 / self.n_steps) * (gradient**2 - square)
            model.weights[name] -= (
                pace * settings.learning_rate * mean / (np.sqrt(square) + 1e-6)
            )

        by_word, by_spelling = np.split(
            pace * settings.embedding_rate * by_vector[:, : -len(entries)], 2, axis=1
        )
        trigrams, offsets = _hash_trigrams(spellings)
        lengths = np.diff(offsets)
        by_trigram = np.repeat(by_spelling / lengths[:, None], lengths, axis=0)
        np.subtract.at(model.word_table, entries[0], by_word)
        model.trigram_table -= gru.segment_sum(
            trigrams, by_trigram, len(model.trigram_table)
        )


def train(
    texts: pa.Array, toxic: np.ndarray, settings: NetworkSettings
) -> ToxicityModel:
    """Fit the network. The first round picks each text's window by word evidence, later ones by the network."""
    # The empty text is always an example, and a harmless one.
    texts, toxic = pa.concat_arrays(
        [texts.cast(pa.string()), pa.array([""])]
    ), np.append(toxic, 0).astype(int)
    parts = [
        lower_case_words(block["text"])
        for block in blocks.split_into_blocks([pa.record_batch({"text": texts})])
    ]
    trainer = _Trainer(parts, toxic, settings)
    model = trainer.model
    for round_number in range(settings.n_rounds):
        chosen = []
        for windows in (_SlidingWindows(words, settings) for words in parts):
            if round_number:
                ratings = model.logits(windows)
            else:
                against = model.evidence_for(model.entries(windows.spellings)).sum(
                    axis=1
                )
                ratings = against[windows.words(slice(None))].max(axis=0)
            chosen.append(
                windows.spellings.take(windows.words(windows.worst(ratings)).T.ravel())
            )
        trainer.learn(pa.concat_arrays(chosen), toxic)
    return model
