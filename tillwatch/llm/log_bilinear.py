"""A log-bilinear model over integer symbol ids, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context embeddings are multiplied by position-specific matrices and summed into a predicted vector. An
output's logit is the dot product of its embedding with that vector, plus its bias and its log unigram
probability. Training discriminates true outputs from samples of the unigram distribution, so it needs no softmax.
"""

from dataclasses import dataclass

import numpy as np

_GROUP_SIZE = 64
_BATCH_SIZE = 64 * _GROUP_SIZE
_SCORING_BATCH_SIZE = 256
_MAX_SAFE_EXPONENT = 60


@dataclass
class LogBilinear:
    """Model `weights` keyed by name, and `noise`, the unigram distribution over outputs."""

    weights: dict[str, np.ndarray]
    noise: np.ndarray

    @classmethod
    def untrained(
        cls, n_symbols: int, noise: np.ndarray, context: int, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialise a model that predicts the unigram distribution."""
        rng = np.random.default_rng(seed)
        weights = {
            "symbols": rng.normal(0, 0.1, (n_symbols, dimensions)),
            "positions": np.tile(np.eye(dimensions), (context, 1)),
            "outputs": np.zeros((len(noise), dimensions)),
            "biases": np.zeros(len(noise)),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}, noise
        )

    def log_probabilities(
        self, contexts: np.ndarray, outputs: np.ndarray
    ) -> np.ndarray:
        """Return each output's natural log probability given its row of `contexts`, normalised over all outputs."""
        offsets = self.weights["biases"] + np.log(self.noise).astype(np.float32)
        augmented_weights = np.column_stack([self.weights["outputs"], offsets])
        ones = np.ones_like(offsets)
        result = np.empty(len(outputs))
        for start in range(0, len(outputs), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            predicted = self._embed(contexts[batch]) @ self.weights["positions"]
            logits = (
                augmented_weights
                @ np.column_stack([predicted, np.ones(len(predicted), np.float32)]).T
            )
            # Training leaves the logits nearly normalised, so the slower, stable log-sum-exp is rarely needed.
            with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
                log_sum_exp = np.log(ones @ np.exp(logits))
            if not np.abs(log_sum_exp).max() < _MAX_SAFE_EXPONENT:
                log_sum_exp = np.logaddexp.reduce(logits, axis=0)
            result[batch] = (
                logits[outputs[batch], np.arange(len(predicted))] - log_sum_exp
            )
        return result

    def gradients(
        self, contexts: np.ndarray, outputs: np.ndarray, noise_ids: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the NCE log-likelihood gradients. Each equal-sized group of examples shares a row of `noise_ids`."""
        weights, (n_groups, n_samples) = self.weights, noise_ids.shape
        embedded = self._embed(contexts)
        offsets = weights["biases"] - np.float32(np.log(n_samples))
        predicted = embedded @ weights["positions"]
        grouped = predicted.reshape(n_groups, -1, predicted.shape[1])
        positives = weights["outputs"].take(outputs, axis=0)
        negatives = weights["outputs"][noise_ids]
        grad_pos = _sigmoid(
            -np.einsum("ij,ij->i", predicted, positives) - offsets[outputs]
        )[:, None]
        grad_neg = -_sigmoid(
            grouped @ negatives.transpose(0, 2, 1) + offsets[noise_ids][:, None]
        )
        grad_predicted = grad_pos * positives + (grad_neg @ negatives).reshape(
            predicted.shape
        )

        all_ids = np.append(outputs, noise_ids)
        n_outputs = len(self.noise)
        return {
            "symbols": _scatter_add_rows(
                contexts,
                grad_predicted @ weights["positions"].T,
                len(weights["symbols"]),
            ),
            "positions": embedded.T @ grad_predicted,
            "outputs": _scatter_add_rows(
                all_ids,
                np.append(grad_pos * predicted, grad_neg.transpose(0, 2, 1) @ grouped),
                n_outputs,
            ),
            "biases": _scatter_add_rows(
                all_ids, np.append(grad_pos, grad_neg.sum(axis=1)), n_outputs
            ).ravel(),
        }

    def _embed(self, contexts: np.ndarray) -> np.ndarray:
        return self.weights["symbols"].take(contexts, axis=0).reshape(len(contexts), -1)


class Trainer:
    """Trains a copy of a model with AdaGrad."""

    def __init__(
        self,
        start: LogBilinear,
        noise_samples: int,
        learning_rate: float,
        seed: list[int],
    ):
        self.model = LogBilinear(
            {name: values.copy() for name, values in start.weights.items()}, start.noise
        )
        self.examples = 0
        self._noise_samples = noise_samples
        self._learning_rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._squares = {
            name: np.ones_like(values) for name, values in start.weights.items()
        }

    def learn(self, contexts: np.ndarray, outputs: np.ndarray) -> None:
        """Train for one epoch on the given examples, in random order."""
        order = self._random.permutation(len(outputs))
        n_grouped = len(order) - len(order) % _GROUP_SIZE
        for batch in filter(
            len,
            np.split(order, [*range(_BATCH_SIZE, n_grouped, _BATCH_SIZE), n_grouped]),
        ):
            shape = max(1, len(batch) // _GROUP_SIZE), self._noise_samples
            noise_ids = self._random.choice(
                len(self.model.noise), shape, p=self.model.noise
            )
            for name, gradient in self.model.gradients(
                contexts.take(batch, axis=0), outputs[batch], noise_ids
            ).items():
                self._squares[name] += np.square(gradient)
                self.model.weights[name] += (
                    self._learning_rate * gradient / np.sqrt(self._squares[name])
                )
        self.examples += len(outputs)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(indices: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Accumulate the i-th input row into row `indices[i]` of a zero matrix with `n_rows` rows."""
    width = rows.size // indices.size
    flat_indices = indices.reshape(-1, 1) * width + np.arange(width)
    return (
        np.bincount(flat_indices.ravel(), rows.ravel(), n_rows * width)
        .astype(np.float32)
        .reshape(n_rows, width)
    )
