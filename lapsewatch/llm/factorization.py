"""A factorization machine over sets of hashed terms (Rendle, "Factorization machines", 2010).

The logit of a set is the sum of a bias, a linear weight per term, and the dot product of the latent
factors of each pair of terms. Longer texts have more chance co-occurrences, so the interaction sum
is divided by the number of in-vocabulary terms.
"""

from dataclasses import dataclass

import numpy as np

from lapsewatch.llm.arrays import Ragged

_FACTOR_INIT_SCALE = 0.1
_ADAM_BETAS = (0.9, 0.99)
# In standard deviations: above what any of a million uninformative terms would reach by chance.
_EVIDENCE_THRESHOLD = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_terms`` caps the vocabulary, and hence the model size."""

    factors: int = 8
    max_terms: int = 1 << 15
    steps: int = 500
    batch_rows: int = 128
    learning_rate: float = 0.3
    weight_penalty: float = 0.01
    factor_penalty: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model: the sorted vocabulary ``terms``, with a weight and factor vector per term."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        term_sets: Ragged,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> "FactorizationMachine":
        """Minimise the regularised log loss on sets of distinct terms with binary labels.

        Unless both classes are present, returns a constant model that predicts the smoothed
        positive rate, which is below 0.5 for an empty training set.
        """
        n_positive = int(labels.sum())
        prior = float(np.log((n_positive + 1) / (len(labels) - n_positive + 2)))
        if n_positive in (0, len(labels)):
            return cls(
                term_sets.values[:0], prior, np.zeros(0), np.zeros((0, config.factors))
            )
        terms, evidence = _build_vocabulary(term_sets, labels, config.max_terms)
        return cls(
            terms,
            *_fit_with_adam(
                _to_term_indices(terms, term_sets), labels, prior, evidence, config
            )
        )

    def probabilities(self, term_sets: Ragged) -> np.ndarray:
        """Predict each set's positive-class probability, ignoring out-of-vocabulary terms."""
        logits, _ = _forward(
            _to_term_indices(self.terms, term_sets),
            self.bias,
            self.weights,
            self.factors,
        )
        return _sigmoid(logits)


def _build_vocabulary(
    term_sets: Ragged, labels: np.ndarray, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms and their label association (square root of the G statistic).

    Half of the vocabulary is selected by frequency, since a term may matter only in interactions.
    """
    terms, counts = np.unique(term_sets.values, return_counts=True)
    terms, counts = terms[counts > 1], counts[counts > 1]
    pos_rows = _to_term_indices(terms, term_sets.take(np.flatnonzero(labels)))
    pos_counts = np.bincount(pos_rows.values, minlength=len(terms))
    pos_rate = len(pos_rows.values) / max(counts.sum(), 1)
    g_statistic = sum(
        2 * observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        for observed, expected in (
            (pos_counts, counts * pos_rate),
            (counts - pos_counts, counts * (1 - pos_rate)),
        )
    )
    ranks = [
        np.argsort(np.argsort(-scores, kind="stable"))
        for scores in (g_statistic, counts)
    ]
    selected = np.sort(np.argsort(np.minimum(*ranks), kind="stable")[:max_terms])
    return terms[selected], np.sqrt(np.abs(g_statistic[selected]))


def _to_term_indices(terms: np.ndarray, term_sets: Ragged) -> Ragged:
    """Map each set to vocabulary indices, dropping out-of-vocabulary terms."""
    indices = np.searchsorted(terms, term_sets.values).astype(np.int32)
    is_known = indices < len(terms)
    is_known[is_known] = terms[indices[is_known]] == term_sets.values[is_known]
    return Ragged(indices, term_sets.lengths).where(is_known)


def _forward(
    rows: Ragged, bias: float, weights: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit and factor sum, computing pairwise interactions in linear time."""
    term_factors = factors.take(rows.values, axis=0)
    factor_sums = rows.sums(term_factors)
    interactions = (
        np.vecdot(factor_sums, factor_sums)
        - rows.sums(np.einsum("ij,ij->i", term_factors, term_factors))
    ) / 2
    return (
        bias
        + rows.sums(weights[rows.values])
        + interactions / np.maximum(rows.lengths, 1),
        factor_sums,
    )


def _fit_with_adam(
    rows: Ragged,
    labels: np.ndarray,
    prior: float,
    evidence: np.ndarray,
    config: TrainingConfig,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Train with mini-batch Adam, regularising a term's weight more when its evidence is weak.

    This stops the thousands of uninformative words in a long text from dominating the prediction.
    """
    rng = np.random.default_rng(config.seed)
    n_terms = len(evidence)
    weight_scale = np.minimum(evidence / _EVIDENCE_THRESHOLD, 1) ** 4
    bias = _AdamState(np.array(prior))
    raw_weights = _AdamState(np.zeros(n_terms))
    factors = _AdamState(rng.normal(0, _FACTOR_INIT_SCALE, (n_terms, config.factors)))
    for step in range(config.steps):
        batch_indices = rng.choice(
            len(rows), min(config.batch_rows, len(rows)), replace=False
        )
        batch = rows.take(batch_indices)
        logits, factor_sums = _forward(
            batch, bias.value, raw_weights.value * weight_scale, factors.value
        )
        errors = (_sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
        pair_errors = errors / np.maximum(batch.lengths, 1)
        row_grads = [errors, pair_errors, *(pair_errors * factor_sums.T)]
        linear_grad, self_coef, *factor_grads = (
            np.bincount(batch.values, np.repeat(grad, batch.lengths), n_terms)
            for grad in row_grads
        )
        learning_rate = config.learning_rate * (1 - step / config.steps)
        shrinkage = config.factor_penalty - self_coef[:, None]
        bias.move(errors.sum(), learning_rate)
        raw_weights.move(
            linear_grad * weight_scale
            + config.weight_penalty / len(rows) * raw_weights.value,
            learning_rate,
        )
        factors.move(
            np.stack(factor_grads, axis=1) + shrinkage * factors.value, learning_rate
        )
    return float(bias.value), raw_weights.value * weight_scale, factors.value


class _AdamState:
    """A parameter array with running estimates of its gradient's first and second moments."""

    def __init__(self, value: np.ndarray):
        self.value = value.astype(np.float32)
        self._mean, self._square = np.zeros_like(self.value), np.zeros_like(self.value)

    def move(self, gradient: np.ndarray, learning_rate: float) -> None:
        gradient = gradient.astype(np.float32)
        self._mean += (1 - _ADAM_BETAS[0]) * (gradient - self._mean)
        self._square += (1 - _ADAM_BETAS[1]) * (gradient**2 - self._square)
        self.value -= learning_rate * self._mean / (np.sqrt(self._square) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2
