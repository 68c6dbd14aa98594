"""A log-bilinear model of a unit given the two before it (Mnih and Hinton, 2007), as used inside tasks.

Each context unit's embedding passes through the matrix of its position. The sum predicts the embedding of the
next unit, and that unit's score is the dot product with it plus a bias. Training is by noise-contrastive
estimation (Mnih and Teh, 2012), which needs no sum over the vocabulary; scoring normalises exactly.
"""

from dataclasses import dataclass, fields

import numpy as np

_LEARNING_RATE = 0.1
_MATRIX_LEARNING_RATE = 0.02
_NORMALISER_BATCH_SIZE = 1024
_SCORING_BATCH_SIZE = 8192


@dataclass(frozen=True)
class LogBilinear:
    """Embeddings of the context units, one matrix per position, and embeddings and biases of the predicted units."""

    context: np.ndarray
    positions: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(
        cls, n_contexts: int, unigram: np.ndarray, dimension: int
    ) -> "LogBilinear":
        """Close to the unigram model, and the same in every task."""
        random = np.random.default_rng(0)
        context, target = (
            random.normal(0, 0.03, (rows, dimension))
            for rows in (n_contexts, len(unigram))
        )
        parts = context, np.stack([np.eye(dimension)] * 2), target, np.log(unigram)
        return cls(*(part.astype(np.float32) for part in parts))

    def parts(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.parts()])

    def with_values(self, flat: np.ndarray) -> "LogBilinear":
        """A model of the same shape that holds a copy of `flat`."""
        pieces = np.split(
            flat.astype(np.float32),
            np.cumsum([part.size for part in self.parts()])[:-1],
        )
        return LogBilinear(
            *(piece.reshape(part.shape) for piece, part in zip(pieces, self.parts()))
        )

    def log_normalisers(self) -> np.ndarray:
        """The log of the sum of exp(score) over all units, for every pair of context units.

        The exponential of a score is a product of one factor per position, so all sums are one matrix product,
        taken here in blocks of the vocabulary.
        """
        far, near = (self.context @ self.positions).astype(np.float64)
        sums = np.zeros((len(far), len(near)))
        for start in range(0, len(self.target), _NORMALISER_BATCH_SIZE):
            block = slice(start, start + _NORMALISER_BATCH_SIZE)
            sums += np.exp(far @ self.target[block].T + self.bias[block]) @ np.exp(
                self.target[block] @ near.T
            )
        return np.log(sums).astype(np.float32)

    def log_probabilities(
        self, histories: np.ndarray, units: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """The natural log of each unit's probability after the two context units in its column of `histories`."""
        (far, near), found = self.context @ self.positions, np.empty(
            len(units), np.float32
        )
        for start in range(0, len(units), _SCORING_BATCH_SIZE):
            block = slice(start, start + _SCORING_BATCH_SIZE)
            (first, second), own = histories[:, block], units[block]
            predicted = far.take(first, axis=0) + near.take(second, axis=0)
            scores = (
                np.einsum("nd,nd->n", predicted, self.target.take(own, axis=0))
                + self.bias[own]
            )
            found[block] = scores - log_normalisers[first, second]
        return found


class NoiseContrastiveTrainer:
    """Teaches its own copy of a model to tell each real unit from units drawn by frequency, with Adagrad."""

    def __init__(
        self,
        model: LogBilinear,
        unigram: np.ndarray,
        noise_units: int,
        seed: tuple[int, ...],
    ):
        self.model = model.with_values(model.flat())
        self._squares = model.with_values(np.ones_like(model.flat()))
        self._random = np.random.default_rng(seed)
        self._noise_units = noise_units
        self._cumulative = np.cumsum(unigram)[:-1]
        self._log_noise = np.log(noise_units * unigram).astype(np.float32)

    def train(
        self,
        histories: np.ndarray,
        units: np.ndarray,
        group_size: int = 128,
        groups: int = 32,
    ) -> None:
        """One pass in random order. The examples of a group share their noise, which makes it a matrix product."""
        order = self._random.permutation(len(units))
        order = np.resize(order, (-(-len(order) // group_size), group_size))
        for start in range(0, len(order), groups):
            batch = order[start : start + groups]
            self._step(histories[:, batch], units[batch])

    def _step(self, histories: np.ndarray, units: np.ndarray) -> None:
        model = self.model
        squares = self._squares
        dimension = self.model.target.shape[1]
        noise = np.searchsorted(
            self._cumulative, self._random.random((len(units), self._noise_units))
        )
        seen = model.context.take(histories.reshape(2, -1), axis=0)
        predicted = (
            (seen @ model.positions).sum(axis=0).reshape(*units.shape, dimension)
        )
        real = model.target.take(units, axis=0)
        drawn = model.target.take(noise, axis=0)

        prior = model.bias - self._log_noise
        pull = _sigmoid(-np.einsum("gnd,gnd->gn", predicted, real) - prior[units])[
            ..., None
        ]
        push = _sigmoid(predicted @ drawn.mT + prior[noise][:, None])
        towards = (pull * real - push @ drawn).reshape(-1, dimension)

        touched = np.concatenate([units, noise], axis=1)
        _sparse_adagrad_update(
            model.target,
            squares.target,
            touched,
            np.concatenate([pull * predicted, -push.mT @ predicted], 1),
        )
        _sparse_adagrad_update(
            model.context, squares.context, histories, towards @ model.positions.mT
        )
        _adagrad_update(
            model.positions, squares.positions, seen.mT @ towards, _MATRIX_LEARNING_RATE
        )
        errors = np.concatenate([pull[..., 0], -push.sum(axis=1)], axis=1)
        _adagrad_update(
            model.bias,
            squares.bias,
            np.bincount(touched.ravel(), errors.ravel(), len(prior)),
            _LEARNING_RATE,
        )


def _adagrad_update(
    values: np.ndarray, squares: np.ndarray, gradient: np.ndarray, rate: float
) -> None:
    squares += gradient**2
    values += rate * gradient / np.sqrt(squares)


def _sparse_adagrad_update(
    table: np.ndarray, squares: np.ndarray, rows: np.ndarray, gradients: np.ndarray
) -> None:
    """Add up the gradients of each row that occurs, and update those rows alone."""
    occurs = np.bincount(rows.ravel()) > 0
    width = table.shape[1]
    cells = ((np.cumsum(occurs) - 1) * width)[rows.ravel()][:, None] + np.arange(width)
    summed = (
        np.bincount(cells.ravel(), gradients.ravel())
        .astype(np.float32)
        .reshape(-1, width)
    )
    distinct = np.flatnonzero(occurs)
    values = table.take(distinct, axis=0)
    own_squares = squares.take(distinct, axis=0)
    _adagrad_update(values, own_squares, summed, _LEARNING_RATE)
    table[distinct], squares[distinct] = values, own_squares


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-x, 30)))
