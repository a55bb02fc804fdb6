"""A skip-chain conditional random field: neighbours in a sequence share potentials, and so do distant similar tokens."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Graph(NamedTuple):
    """Tokens of one or more sequences. ``chain`` and ``skip`` are pairs of token positions, earlier one first."""

    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class SkipChainCrf:
    """Weights by feature and label, of label pairs along the chain, and of two linked tokens having one label."""

    def __init__(self, n_features: int, n_labels: int):
        self.state = np.zeros((n_features, n_labels))
        self.step = np.zeros((n_labels, n_labels))
        self.agree = 1.0

    def fit(self, graph: Graph, labels: np.ndarray, rounds: int = 400, rate: float = 0.5, penalty: float = 1e-3, passes: int = 2) -> None:
        """Maximises the pseudo-likelihood: each token's label given its features and the labels linked to it.

        A label of -1 is unknown. The first pass learns from the known ones alone; each further pass also
        from the others, with the label that the field found likeliest for each after the pass before.
        """
        unknown = labels < 0
        truth = np.eye(len(self.step))[labels] * ~unknown[:, None]
        self._climb(graph, truth, ~unknown, rounds, rate, penalty)
        for _ in range(passes - 1 if unknown.any() else 0):
            truth[unknown] = np.eye(len(self.step))[self.marginals(graph, labels)[unknown].argmax(axis=1)]
            self._climb(graph, truth, np.ones(len(labels), bool), rounds, rate, penalty)

    def _climb(self, graph: Graph, truth: np.ndarray, counted: np.ndarray, rounds: int, rate: float, penalty: float) -> None:
        n = max(int(counted.sum()), 1)
        before, after, linked = (np.zeros(truth.shape) for _ in range(3))
        (a, b), (c, d) = graph.chain.T, graph.skip.T
        np.add.at(before, b, truth[a])
        np.add.at(after, a, truth[b])
        np.add.at(linked, c, truth[d])
        np.add.at(linked, d, truth[c])
        for _ in range(rounds):
            scores = graph.features @ self.state + before @ self.step + after @ self.step.T + self.agree * linked
            error = (truth - np.exp(scores - log_sum(scores, 1)[:, None])) * counted[:, None]
            self.state += rate * (graph.features.T @ error / n - penalty * self.state)
            self.step += rate * ((before.T @ error + error.T @ after) / n - penalty * self.step)
            self.agree += rate * ((linked * error).sum() / n - penalty * (self.agree - 1))

    def marginals(self, graph: Graph, known: np.ndarray, rounds: int = 10, damping: float = 0.5) -> np.ndarray:
        """Label probabilities by loopy belief propagation. ``known`` has a token's label, or -1 to infer it."""
        scores = graph.features @ self.state
        given = known >= 0
        scores[given] = np.where(np.eye(len(self.step), dtype=bool)[known[given]], 0.0, -50.0)
        n_chain, n_skip = len(graph.chain), len(graph.skip)
        edges = np.concatenate([graph.chain, graph.skip]).reshape(-1, 2)
        source, target = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
        same = self.agree * np.eye(len(self.step))
        links = np.concatenate([np.repeat(m[None], n, axis=0) for m, n in ((self.step, n_chain), (same, n_skip), (self.step.T, n_chain), (same, n_skip))])
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), len(self.step)))
        beliefs = scores
        for _ in range(rounds if len(edges) else 0):
            sent = log_sum((beliefs[source] - messages[back])[:, :, None] + links, 1)
            messages = damping * messages + (1 - damping) * (sent - log_sum(sent, 1)[:, None])
            beliefs = scores.copy()
            np.add.at(beliefs, target, messages)
        return np.exp(beliefs - log_sum(beliefs, 1)[:, None])
