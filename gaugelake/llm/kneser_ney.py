"""Interpolated trigram models with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Tokens are single bytes and each n-gram is packed into an integer, so the full, unpruned model of any
corpus has at most 256^3 trigrams. The model is stored in backoff form, as two sorted arrays of n-gram
hashes with a log value per hash, and is queried by binary search.
"""

from dataclasses import dataclass, fields

import numpy as np

from gaugelake.llm.arrays import change_mask, unique_with_inverse, find, mix64

ORDER = 3
VOCAB_SIZE = 256
# This token pads the start of a text and marks its end.
BOUNDARY = 0

# Discounts for counts 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
_FALLBACK_DISCOUNTS = np.array([0.5, 1.0, 1.5])


@dataclass(frozen=True)
class Model:
    """Log2 probabilities of observed n-grams and log2 backoff weights of observed contexts."""

    ngram_hashes: np.ndarray
    log_probabilities: np.ndarray
    context_hashes: np.ndarray
    log_backoffs: np.ndarray

    def log2_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log2 probability of each trigram's last token given the first two."""
        unique_ngrams, inverse = unique_with_inverse(ngrams)
        log_probs = np.zeros(len(unique_ngrams))
        unmatched = np.arange(len(unique_ngrams))
        for order in range(ORDER, 0, -1):
            suffixes = unique_ngrams[unmatched] % VOCAB_SIZE**order
            ngram_idx = find(self.ngram_hashes, _hash_ngrams(suffixes, order))
            log_probs[unmatched[ngram_idx >= 0]] += self.log_probabilities[
                ngram_idx[ngram_idx >= 0]
            ]
            unmatched = unmatched[ngram_idx < 0]
            context_idx = find(
                self.context_hashes,
                _hash_ngrams(suffixes[ngram_idx < 0] // VOCAB_SIZE, order - 1),
            )
            log_probs[unmatched[context_idx >= 0]] += self.log_backoffs[
                context_idx[context_idx >= 0]
            ]
        log_probs[unmatched] -= np.log2(VOCAB_SIZE)
        return log_probs[inverse]

    def to_row(self) -> dict[str, bytes]:
        """Serialize the arrays to bytes, keyed by field name, for storage in a table."""
        return {
            field.name: getattr(self, field.name).tobytes() for field in fields(self)
        }

    @classmethod
    def from_row(cls, row: dict) -> "Model":
        """Deserialize a model from the output of `to_row`."""
        names = (field.name for field in fields(cls))
        return cls(
            *(
                np.frombuffer(row[name], "<u8" if name.endswith("hashes") else "<f4")
                for name in names
            )
        )


# Empty model that assigns the same probability to every token.
UNIFORM_MODEL = Model(*[np.zeros(0)] * 4)


def trigrams(tokens: np.ndarray) -> np.ndarray:
    """Return the trigram ending at each token. Each text in `tokens` must end with `BOUNDARY`."""
    padded = np.pad(tokens, (ORDER - 1, 0), constant_values=BOUNDARY).astype(np.int32)
    first = padded[:-2]
    middle = padded[1:-1]
    last = padded[2:]
    return (
        np.where(middle == BOUNDARY, BOUNDARY, first) * VOCAB_SIZE + middle
    ) * VOCAB_SIZE + last


def estimate_model(ngrams: np.ndarray, counts: np.ndarray) -> Model:
    """Estimate a model from sorted, distinct trigrams and their counts."""
    # Lower orders use continuation counts: the number of distinct tokens that precede each n-gram.
    levels = [(ngrams, counts)]
    for order in range(ORDER - 1, 0, -1):
        levels.insert(
            0, np.unique(levels[0][0] % VOCAB_SIZE**order, return_counts=True)
        )

    ngram_levels, context_levels = [], []
    lower_ngrams = np.zeros(1, np.int64)
    lower_probs = np.full(1, 1 / VOCAB_SIZE)
    for order, (ngrams, counts) in enumerate(levels, 1):
        is_context_start = change_mask(ngrams // VOCAB_SIZE)
        context_ids = np.cumsum(is_context_start) - 1
        ngram_discounts = estimate_discounts(counts)[np.minimum(counts, 3) - 1]
        totals = np.bincount(context_ids, counts)
        backoffs = np.bincount(context_ids, ngram_discounts) / totals
        suffix_probs = lower_probs[
            np.searchsorted(lower_ngrams, ngrams % VOCAB_SIZE ** (order - 1))
        ]
        probs = (counts - ngram_discounts) / totals[context_ids] + backoffs[
            context_ids
        ] * suffix_probs
        ngram_levels.append((_hash_ngrams(ngrams, order), probs))
        context_levels.append(
            (_hash_ngrams(ngrams[is_context_start] // VOCAB_SIZE, order - 1), backoffs)
        )
        lower_ngrams, lower_probs = ngrams, probs
    return Model(*_build_log_table(ngram_levels), *_build_log_table(context_levels))


def interpolate(
    counts: np.ndarray,
    context_ids: np.ndarray,
    discounts: np.ndarray,
    lower_probs: np.ndarray | float,
) -> np.ndarray:
    """Return the interpolated probabilities of distinct n-grams, whether observed or not.

    The input must include every observed n-gram of each context it covers. `context_ids` identifies
    each n-gram's context, and `lower_probs` holds the probabilities of the next lower order.
    """
    ngram_discounts = np.append(0, discounts)[np.minimum(counts, 3)]
    totals, discount_mass = (
        np.bincount(context_ids, weights)[context_ids]
        for weights in (counts, ngram_discounts)
    )
    return np.where(
        totals > 0,
        (counts - ngram_discounts + discount_mass * lower_probs)
        / np.maximum(totals, 1),
        lower_probs,
    )


def estimate_discounts(counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts 1, 2 and 3+ from the frequencies of counts 1 to 4."""
    return discounts_by_frequency(small_counts(counts))


def small_counts(counts: np.ndarray) -> np.ndarray:
    """Return the counts of counts: how many n-grams occur exactly 1, 2, 3 and 4 times."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def discounts_by_frequency(often: np.ndarray) -> np.ndarray:
    """Like `estimate_discounts`, but from the `small_counts` of all n-grams of one order."""
    if not often.all():
        return _FALLBACK_DISCOUNTS
    k = np.arange(1, 4)
    discounts = (
        k - (k + 1) * often[0] / (often[0] + 2 * often[1]) * often[1:] / often[:-1]
    )
    return discounts if (discounts > 0).all() else _FALLBACK_DISCOUNTS


def _hash_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return mix64(ngrams.astype(np.int64) * (ORDER + 1) + order)


def _build_log_table(
    levels: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    hashes, values = map(np.concatenate, zip(*levels))
    sort_idx = np.argsort(hashes)
    return hashes[sort_idx].astype("<u8"), np.log2(values[sort_idx]).astype("<f4")
