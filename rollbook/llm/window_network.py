"""A small neural network that predicts a masked token from the tokens on both sides of it."""

from collections.abc import Iterator

import numpy as np

from rollbook.llm.descent import Adam

RADIUS = 2
BRANCHES = 16

_CONTEXT_OFFSETS = [offset for offset in range(2 * RADIUS + 1) if offset != RADIUS]
_EMBEDDING, _HIDDEN = 16, 32
# A block is one mini-batch. It is multiplied in tiles so that BLAS does not need to copy it first.
_BLOCK, _TILE = 2048, 128
_DENSE_RATE, _EMBEDDING_RATE = 0.005, 0.2


class WindowNetwork:
    """A network with context embeddings, one hidden layer and a softmax per digit of the token id.

    The vocabulary size is a power of ``BRANCHES`` and also serves as the id of the padding around
    texts. Tokens are predicted digit by digit, which is far cheaper than a full softmax. The
    network only reweights the digit priors derived from the token ``counts``, so an untrained
    network is the unigram model. All weights are stored in one flat array for easy averaging.
    """

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None):
        self.padding = len(counts)
        self._digits, self._priors = _compute_digit_priors(counts)
        num_outputs = self._priors.shape[1]
        shapes = [
            (self.padding + 1, _EMBEDDING),
            (_HIDDEN, len(_CONTEXT_OFFSETS) * _EMBEDDING),
        ]
        shapes += [(1, _HIDDEN), (num_outputs, _HIDDEN)]
        layer_ends = np.cumsum([rows * columns for rows, columns in shapes])
        if weights is None:
            weights = np.random.default_rng(0).normal(0, 0.2, layer_ends[-1])
            weights[layer_ends[1] :] = 0
        self.weights = weights.astype(np.float32)
        layers = map(np.reshape, np.split(self.weights, layer_ends[:-1]), shapes)
        self._embeddings, self._to_hidden, self._bias, self._to_digits = layers
        self._cells = np.arange(layer_ends[0]).reshape(self._embeddings.shape)
        self._descent = Adam(self.weights[layer_ends[0] :], _DENSE_RATE)

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token given its context, or 0 for padding."""
        log_probs = [np.zeros(0, np.float32)]
        for block in self._blocks(tokens):
            *_, scores, target_idx = self._forward(block)
            digit_log_probs = np.log(scores.take(target_idx) / _row_sums(scores))
            log_probs.append(
                _row_sums(digit_log_probs.reshape(-1, self._digits.shape[1]))
            )
        return np.concatenate(log_probs)[: len(tokens)] * (tokens != self.padding)

    def learn(self, tokens: np.ndarray) -> None:
        """Run one gradient descent step per block of tokens."""
        for block in self._blocks(tokens):
            self._step(block)

    def _blocks(self, tokens: np.ndarray) -> Iterator[np.ndarray]:
        """Yield blocks of target tokens with their context, padded to a whole number of tiles."""
        pad_width = RADIUS, RADIUS + -len(tokens) % _TILE
        padded = np.pad(tokens.astype(np.intp), pad_width, constant_values=self.padding)
        for start in range(0, len(tokens), _BLOCK):
            yield padded[start : start + _BLOCK + 2 * RADIUS]

    def _forward(self, block: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass on one block.

        Returns the tiled inputs and hidden activations, the unnormalized probabilities per token
        and digit, and the flat indices of the target digits.
        """
        targets = block[RADIUS:-RADIUS].reshape(-1, _TILE)
        context = np.column_stack(
            [block[offset:][: targets.size] for offset in _CONTEXT_OFFSETS]
        )
        inputs = self._embeddings.take(context, axis=0).reshape(*targets.shape, -1)
        hidden = inputs @ self._to_hidden.T.copy()
        hidden += self._bias
        hidden.clip(0, np.inf, out=hidden)
        scores = hidden @ self._to_digits.T.copy()
        np.exp(scores.clip(-20, 20, out=scores), out=scores)
        scores *= self._priors.take(targets, axis=0, mode="clip")
        digits = self._digits.take(targets, axis=0, mode="clip")
        target_idx = np.arange(0, scores.size, BRANCHES) + digits.ravel()
        return inputs, hidden, scores.reshape(-1, BRANCHES), target_idx

    def _step(self, block: np.ndarray) -> None:
        inputs, hidden, grad_logits, target_idx = self._forward(block)
        targets = block[RADIUS:-RADIUS]
        loss_mask = (
            (targets != self.padding).astype(np.float32).repeat(self._digits.shape[1])
        )
        grad_logits *= (loss_mask / _row_sums(grad_logits))[:, None]
        grad_logits.ravel()[target_idx] -= loss_mask
        grad_logits = grad_logits.reshape(len(hidden), _TILE, -1)
        grad_hidden = grad_logits @ self._to_digits
        grad_hidden *= hidden > 0
        grad_embeddings = np.zeros((len(block), _EMBEDDING), np.float32)
        for offset, offset_weights in zip(
            _CONTEXT_OFFSETS,
            np.hsplit(self._to_hidden, len(_CONTEXT_OFFSETS)),
            strict=True,
        ):
            grad_embeddings[offset:][: len(targets)] += (
                grad_hidden @ offset_weights
            ).reshape(len(targets), -1)
        # Scale by 1 / sqrt(count) so tokens that are frequent in the block avoid oversized updates.
        grad_embeddings *= (
            -_EMBEDDING_RATE / np.sqrt(np.bincount(block)[block], dtype="f")
        )[:, None]
        np.add.at(
            self.weights,
            self._cells.take(block, axis=0).ravel(),
            grad_embeddings.ravel(),
        )
        grad_layers = (
            grad_hidden.mT @ inputs,
            _row_sums(grad_hidden.mT),
            grad_logits.mT @ hidden,
        )
        self._descent.step(
            np.concatenate([grad.sum(axis=0) for grad in grad_layers], axis=None)
        )


def _row_sums(rows: np.ndarray) -> np.ndarray:
    """Sum along the last axis. For short rows, a matrix product is much faster than ``sum``."""
    return rows @ np.ones(rows.shape[-1], rows.dtype)


def _compute_digit_priors(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's digits and the prior probability of every output, based on ``counts``.

    An output represents one value of one digit; its prior is conditioned on the lower digits.
    """
    tokens = np.arange(len(counts))
    digits = []
    priors = []
    num_nodes = 1
    while num_nodes < len(counts):
        branch_counts = counts.reshape(-1, BRANCHES, num_nodes).sum(axis=0)
        digits.append(tokens // num_nodes % BRANCHES)
        priors.append((branch_counts / branch_counts.sum(axis=0)).T[tokens % num_nodes])
        num_nodes *= BRANCHES
    return np.column_stack(digits), np.ascontiguousarray(np.hstack(priors), np.float32)
