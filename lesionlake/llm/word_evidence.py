"""Out-of-fold toxicity scores for words and prefixes, fitted on labelled texts as neural network features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lesionlake.llm.blocks import lengths_to_offsets
from lesionlake.llm.words import Words, hash_strings, window_hashes

N_FOLDS = 12
_WILSON_Z_SCORE = 3.0


def deduplicate_by_context(batches: list[Words]) -> Words:
    """Concatenate batches and deduplicate words by their trigram context, so duplicate texts don't inflate counts."""
    vocabulary = pa.concat_arrays(
        [words.distinct for words in batches]
    ).dictionary_encode()
    code_maps = np.split(
        vocabulary.indices.to_numpy(),
        np.cumsum([len(words.distinct) for words in batches]),
    )
    codes = np.concatenate(
        [code_map[words.codes] for code_map, words in zip(code_maps, batches)]
    )
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(words.offsets) for words in batches])
    )
    contexts = window_hashes(np.pad(hash_strings(vocabulary.dictionary)[codes], 1), 3)
    order = np.argsort(contexts)
    contexts.sort()
    unique_indices = np.sort(
        order[np.append(True, contexts[1:] != contexts[:-1])[: len(order)]]
    )
    return Words(
        vocabulary.dictionary,
        codes[unique_indices],
        np.searchsorted(unique_indices, offsets),
    )


def _excess_toxicity_score(
    n_toxic: np.ndarray, n_total: np.ndarray, prior: float
) -> np.ndarray:
    """Return how far the Wilson lower bound of the toxic rate exceeds the prior, scaled to [0, 4]."""
    margin = _WILSON_Z_SCORE * np.sqrt(
        n_toxic * (n_total - n_toxic) / np.maximum(n_total, 1) + _WILSON_Z_SCORE**2 / 4
    )
    lower_bound = (n_toxic + _WILSON_Z_SCORE**2 / 2 - margin) / (
        n_total + _WILSON_Z_SCORE**2
    )
    return (4 * np.maximum(lower_bound - prior, 0) / (1 - prior)).astype(np.float32)


@dataclass(frozen=True)
class Evidence:
    """Toxicity scores for word prefixes of ``length`` characters, or for whole words if ``length`` is None.

    Row ``k`` of the table excludes fold ``k``, so texts in that fold train on out-of-fold scores and avoid target
    leakage. The last row uses all folds and is for inference. Out-of-vocabulary forms share the last column.
    """

    length: int | None
    forms: pa.Array
    table: np.ndarray

    @classmethod
    def gather(cls, words: Words, labels: np.ndarray, length: int | None) -> "Evidence":
        encoded = pc.utf8_slice_codeunits(words.distinct, 0, length).dictionary_encode()
        codes = encoded.indices.to_numpy()[words.codes]
        text_ids = words.text_numbers().astype(np.int32)
        prior = (np.diff(words.offsets) @ labels + 1) / (len(codes) + 2)
        is_repeated = np.bincount(codes, minlength=len(encoded.dictionary)) > 1
        text_ids = text_ids[is_repeated[codes]]
        codes = np.cumsum(is_repeated, dtype=np.int32)[codes[is_repeated[codes]]] - 1
        is_toxic = labels[text_ids] == 1
        n_columns = is_repeated.sum() + 1
        nontoxic_counts = np.zeros((N_FOLDS + 1, n_columns), np.int32)
        np.add.at(nontoxic_counts, (text_ids[~is_toxic] % N_FOLDS, codes[~is_toxic]), 1)

        fold_scores = []
        text_ids = text_ids[is_toxic]
        codes = codes[is_toxic]
        for fold, n_nontoxic in enumerate(
            nontoxic_counts.sum(axis=0) - nontoxic_counts
        ):
            mask = text_ids % N_FOLDS != fold
            # Attribute toxicity to a text's top-scoring words: the second pass skips those below half its max score.
            for _ in range(2):
                n_toxic = np.bincount(codes[mask], minlength=n_columns)
                scores = _excess_toxicity_score(n_toxic, n_toxic + n_nontoxic, prior)
                max_scores = np.zeros(len(labels), np.float32)
                np.maximum.at(max_scores, text_ids, scores[codes])
                mask &= 2 * scores[codes] >= max_scores[text_ids]
            fold_scores.append(scores)
        return cls(
            length, encoded.dictionary.filter(is_repeated), np.stack(fold_scores)
        )

    def columns(self, words: pa.Array) -> np.ndarray:
        forms = pc.utf8_slice_codeunits(words, 0, self.length)
        return pc.index_in(forms, self.forms).fill_null(len(self.forms)).to_numpy()
