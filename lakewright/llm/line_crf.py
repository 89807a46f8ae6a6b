"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, ICML 2001)."""

from dataclasses import dataclass

import numpy as np

CONTENT, BOILERPLATE = 0, 1


@dataclass(frozen=True, eq=False)
class LineCrf:
    """A CRF that labels each line as content or boilerplate.

    The score of a label sequence is the sum of ``features @ weights`` over boilerplate lines and
    ``transitions[label, next_label]`` over adjacent lines.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Viterbi-decode each line sequence delimited by ``bounds``, breaking ties in favour of content."""
        scores = (features * self.weights).sum(axis=1).tolist()
        (stay_content, to_boilerplate), (to_content, stay_boilerplate) = (
            self.transitions.tolist()
        )
        labels = [CONTENT] * len(scores)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if start == end:
                continue
            content_score = 0.0
            boilerplate_score = scores[start]
            backpointers = []
            for score in scores[start + 1 : end]:
                content_paths = (
                    content_score + stay_content,
                    boilerplate_score + to_content,
                )
                boilerplate_paths = (
                    content_score + to_boilerplate,
                    boilerplate_score + stay_boilerplate,
                )
                backpointers.append(
                    (
                        content_paths[1] > content_paths[0],
                        boilerplate_paths[1] > boilerplate_paths[0],
                    )
                )
                content_score = max(content_paths)
                boilerplate_score = max(boilerplate_paths) + score
            labels[end - 1] = boilerplate_score > content_score
            for i in range(end - 1, start, -1):
                labels[i - 1] = backpointers[i - start - 1][labels[i]]
        return np.array(labels, np.int8)

    def gradient(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood gradient for equal-length sequences: weights first, then transitions.

        The gradient is the expected counts, computed by the forward-backward algorithm, minus the observed counts.
        """
        emissions = np.stack([np.zeros(labels.shape), features @ self.weights], axis=-1)
        potentials = self.transitions + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(potentials.shape[1]):
            forward[:, t + 1] = np.logaddexp.reduce(
                forward[:, t, :, None] + potentials[:, t], axis=1
            )
            backward[:, -t - 2] = np.logaddexp.reduce(
                potentials[:, -t - 1] + backward[:, -t - 1, None, :], axis=2
            )
        forward -= np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        residuals = np.exp(forward + backward)[..., BOILERPLATE] - labels
        expected = np.exp(
            forward[:, :-1, :, None] + potentials + backward[:, 1:, None, :]
        ).sum(axis=(0, 1))
        observed = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        return np.concatenate(
            [np.einsum("cl,clf->f", residuals, features), expected.ravel() - observed]
        )

    def fitted(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        l2_reg: float = 0.5,
        n_steps: int = 120,
    ) -> "LineCrf":
        """Return a new model fitted by MAP estimation, with a Gaussian prior of precision ``l2_reg`` around this one.

        ``features`` has shape (sequences, lines, features). Optimization uses Adam with linear learning rate decay.
        """
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        model = self
        params = prior
        mean = 0.0
        variance = 0.0
        for step in range(1, n_steps + 1):
            grad = model.gradient(features, labels) + l2_reg * (params - prior)
            mean = 0.8 * mean + 0.2 * grad
            variance = 0.95 * variance + 0.05 * grad**2
            direction = (
                mean / (1 - 0.8**step) / (np.sqrt(variance / (1 - 0.95**step)) + 1e-9)
            )
            params = params - 0.4 * (1 - step / n_steps) * direction
            model = LineCrf(params[:-4], params[-4:].reshape(2, 2))
        return model
