"""A small bidirectional gated recurrent network with attention, in numpy."""

from __future__ import annotations

import string
from collections.abc import Iterable
from itertools import chain

import numpy as np

#: Words of a window, and from one window's start to the next; any phrase up to half a window is seen whole.
WINDOW = 32
STEP = 16
#: Numbers that describe a word and, beside it, its characters; hashed character triples; state of each direction.
WIDTH = 12
TRIPLES = 2**13
STATE = 6
#: Training documents that a word must occur in to be known as such; rarer ones are known by their characters.
KNOWN = 4

#: Windows that run through the network at once when scoring.
BATCH = 1024

PUNCTUATION = string.punctuation + "¡¿«»“”„…"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def sum_rows(n: int, at: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A table of ``n`` rows, each the sum of those ``values`` whose place ``at`` it is."""
    order = np.argsort(at, kind="stable")
    at = at[order]
    firsts = np.flatnonzero(np.diff(at, prepend=-1))
    table = np.zeros((n, values.shape[1]), values.dtype)
    table[at[firsts]] = np.add.reduceat(values[order], firsts)
    return table


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words' character triples, ends marked by a space, and where each word's begin."""
    chars = np.frombuffer((" " + " ".join(words) + "  ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    mixed = chars[:-2] * np.uint64(0x9E3779B1) + chars[1:-1] * np.uint64(0x85EBCA77) + chars[2:] * np.uint64(0xC2B2AE3D)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])[:-1]
    return ((mixed ^ (mixed >> np.uint64(15))) % np.uint64(TRIPLES)).astype(np.int64), starts


def windows(n: int) -> np.ndarray:
    """Starts of the overlapping windows that cover n words."""
    return np.arange(0, max(1, n - WINDOW + STEP), STEP)


class Network:
    """Scores windows of words. ``params`` holds the weights and ``vocabulary`` the known words' rows."""

    def __init__(self, vocabulary: dict[str, int], seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, shape[0] ** -0.5 if len(shape) > 1 else 0.3, shape).astype(np.float32)
        self.vocabulary = vocabulary
        self.params = {
            "words": rng.normal(0, 0.1, (len(vocabulary) + 1, WIDTH)).astype(np.float32),
            "triples": rng.normal(0, 0.1, (TRIPLES, WIDTH)).astype(np.float32),
            "inputs": normal(2 * WIDTH, 6 * STATE),
            "input_bias": np.zeros(6 * STATE, np.float32),
            "forward": normal(STATE, 3 * STATE),
            "backward": normal(STATE, 3 * STATE),
            "attention": normal(2 * STATE),
            "output": normal(2 * STATE),
            "bias": np.zeros(1, np.float32),
        }

    def rows(self, words: list[str]) -> np.ndarray:
        """Each word's row among the known words; the last row is for the others."""
        return np.array([self.vocabulary.get(w, len(self.vocabulary)) for w in words], np.int64)

    def features(self, words: list[str]) -> np.ndarray:
        """What describes each word: its own numbers, and the mean of those of its character triples."""
        found, starts = triples(words)
        ends = np.append(starts[1:], len(found))
        chars = np.add.reduceat(self.params["triples"][found], starts) / (ends - starts)[:, None]
        return np.concatenate([self.params["words"][self.rows(words)], chars.astype(np.float32)], axis=1)

    def gates(self, features: np.ndarray) -> np.ndarray:
        return features @ self.params["inputs"] + self.params["input_bias"]

    def run(self, gates: np.ndarray, real: np.ndarray, kept: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States of both directions at every word, for gate inputs (time, window, 6 * STATE) and which words are real."""
        out = np.zeros((len(gates), gates.shape[1], 2 * STATE), np.float32)
        for d, name in enumerate(("forward", "backward")):
            state = np.zeros((gates.shape[1], STATE), np.float32)
            for t in range(len(gates)) if d == 0 else reversed(range(len(gates))):
                x = gates[t, :, 3 * STATE * d : 3 * STATE * (d + 1)]
                u = state @ self.params[name]
                both = sigmoid(x[:, : 2 * STATE] + u[:, : 2 * STATE])
                keep, reset = both[:, :STATE], both[:, STATE:]
                new = np.tanh(x[:, 2 * STATE :] + reset * u[:, 2 * STATE :])
                before, state = state, np.where(real[t][:, None], keep * state + (1 - keep) * new, state)
                out[t, :, STATE * d : STATE * (d + 1)] = state
                if kept is not None:
                    kept.append((d, t, before, keep, reset, new, u[:, 2 * STATE :]))
        weights = np.where(real, out @ self.params["attention"], -30)
        weights = np.exp(weights - weights.max(axis=0))
        return out, weights / weights.sum(axis=0)

    def logits(self, gates: np.ndarray, real: np.ndarray) -> np.ndarray:
        out, weights = self.run(gates, real)
        return (np.einsum("tb,tbs->bs", weights, out)) @ self.params["output"] + self.params["bias"]

    def gradients(self, words: np.ndarray, real: np.ndarray, labels: np.ndarray, table: tuple) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, for windows of rows of ``table`` (known-word rows, triples, their starts)."""
        p, n = self.params, len(labels)
        used, place = np.unique(words, return_inverse=True)
        known, found, starts, ends = table
        sizes = (ends - starts)[used]
        owner = np.repeat(np.arange(len(used)), sizes)
        own = found[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts[used], sizes)]
        chars = np.add.reduceat(p["triples"][own], np.cumsum(sizes) - sizes) / sizes[:, None]
        features = np.concatenate([p["words"][known[used]], chars], axis=1, dtype=p["words"].dtype)
        place = place.reshape(words.shape)
        kept: list = []
        out, weights = self.run(self.gates(features)[place], real, kept)
        pooled = np.einsum("tb,tbs->bs", weights, out)
        error = (sigmoid(pooled @ p["output"] + p["bias"]) - labels) / n
        grad = {k: np.zeros_like(v) for k, v in p.items()}
        grad["output"], grad["bias"] = pooled.T @ error, error.sum(keepdims=True)
        d_pooled = error[:, None] * p["output"]
        d_weights = weights * (np.einsum("tbs,bs->tb", out, d_pooled) - np.einsum("bs,bs->b", pooled, d_pooled))
        grad["attention"] = np.einsum("tb,tbs->s", d_weights, out)
        d_out = weights[:, :, None] * d_pooled + d_weights[:, :, None] * p["attention"]
        d_gates = np.zeros((*words.shape, 6 * STATE), np.float32)
        later = np.zeros((n, STATE), np.float32)
        direction = 1
        for d, t, before, keep, reset, new, u in reversed(kept):
            if d != direction:
                direction, later = d, np.zeros((n, STATE), np.float32)
            name = ("forward", "backward")[d]
            total = later + d_out[t, :, STATE * d : STATE * (d + 1)]
            moved = np.where(real[t][:, None], total, 0)
            d_new = moved * (1 - keep) * (1 - new * new)
            d_keep = moved * (before - new) * keep * (1 - keep)
            d_reset = d_new * u * reset * (1 - reset)
            d_gates[t, :, 3 * STATE * d : 3 * STATE * (d + 1)] = np.concatenate([d_keep, d_reset, d_new], axis=1)
            d_u = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            grad[name] += before.T @ d_u
            later = np.where(real[t][:, None], total * keep, total) + d_u @ p[name].T
        d_rows = sum_rows(len(used), place.ravel(), d_gates.reshape(-1, 6 * STATE))
        grad["inputs"], grad["input_bias"] = features.T @ d_rows, d_rows.sum(axis=0)
        d_features = d_rows @ p["inputs"].T
        grad["words"] = sum_rows(len(p["words"]), known[used], d_features[:, :WIDTH])
        grad["triples"] = sum_rows(TRIPLES, own, (d_features[:, WIDTH:] / sizes[:, None])[owner])
        return grad


def plain(text: str) -> list[str]:
    """A text's words in lower case, without punctuation at their ends."""
    return [w.strip(PUNCTUATION) or "." for w in text.lower().split()]


def train(texts: list[str], labels: Iterable[int], rounds: int = 2, steps: int = 130, batch: int = 256, seed: int = 0) -> Network:
    """Fit a network to documents of which only some unknown window may give the label.

    Each round trains on the windows that look most like label 1 in every document: by word
    frequencies at first, then by the network of the round before. For documents
    of label 0 these are the hardest windows.
    """
    rng = np.random.default_rng(seed)
    labels = np.array(list(labels), np.float32)
    index: dict[str, int] = {}
    documents = [np.array([index.setdefault(w, len(index)) for w in plain(t)], np.int32) for t in texts]
    distinct = list(index)
    found = np.zeros((2, len(distinct)))
    for ids, y in zip(documents, labels):
        found[int(y), np.unique(ids)] += 1
    often = found.sum(axis=0) >= KNOWN
    network = Network({distinct[i]: row for row, i in enumerate(np.flatnonzero(often))}, seed)
    hashes, starts = triples(distinct)
    table = (network.rows(distinct), hashes, starts, np.append(starts[1:], len(hashes)))
    share = (found + 0.5) / (np.array([[np.sum(labels == y)] for y in (0, 1)]) + 1)
    odds = np.where(often, np.log(share[1] / share[0]), 0)

    rows, owner = [], []
    for i, ids in enumerate(documents):
        if len(ids):
            each = np.append(ids, np.full(WINDOW, -1, np.int32))[windows(len(ids))[:, None] + np.arange(WINDOW)]
            rows.append(each)
            owner += [i] * len(each)
    every, owner = np.concatenate(rows).T, np.array(owner)
    real = every >= 0
    every = np.maximum(every, 0)
    scores = np.where(real, np.maximum(odds[every], 0), 0).sum(axis=0)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.params.items()}
    step = 0
    for _ in range(rounds):
        order = np.lexsort((-scores, owner))
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        chosen = order[rank < np.where(labels[owner[order]] == 1, 1, 3)]
        for _ in range(steps):
            part = rng.choice(chosen, min(batch, len(chosen)), replace=False)
            grad = network.gradients(every[:, part], real[:, part], labels[owner[part]], table)
            step += 1
            for k, g in grad.items():  # Adam
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                network.params[k] -= (0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        gates = network.gates(network.features(distinct))
        scores = np.concatenate([network.logits(gates[every[:, i : i + BATCH]], real[:, i : i + BATCH]) for i in range(0, len(owner), BATCH)])
    return network


class Scorer:
    """Scores texts with a trained network; what a word adds to the gates is worked out once and remembered."""

    def __init__(self, network: Network, remembered: int = 300_000):
        self.network = network
        self.remembered = remembered
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.gates = np.zeros((0, 6 * STATE), np.float32)

    def learn(self, words: list[str]) -> None:
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        new = self.network.gates(self.network.features([w.strip(PUNCTUATION) or "." for w in words]))
        self.gates = np.concatenate([self.gates, new])

    def scores(self, texts: list[str]) -> np.ndarray:
        """The highest probability of label 1 over all windows of each text; 0 for a text without words."""
        split = [t.lower().split() for t in texts]
        if len(self.index) > self.remembered:
            self.forget()
        if new := list({w for words in split for w in words} - self.index.keys()):
            self.learn(new)
        place = self.index.__getitem__
        ids = np.fromiter(map(place, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        sizes = np.array([len(words) for words in split])
        firsts = np.cumsum(sizes) - sizes
        starts = [windows(n) if n else np.empty(0, np.int64) for n in sizes]
        owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
        result = np.zeros(len(texts))
        start = np.concatenate([np.empty(0, np.int64), *starts])
        for i in range(0, len(owner), BATCH):
            at, own = start[i : i + BATCH], owner[i : i + BATCH]
            place_in = at + np.arange(WINDOW)[:, None]
            real = place_in < sizes[own]
            words = ids[np.minimum(place_in, sizes[own] - 1) + firsts[own]]
            np.maximum.at(result, own, sigmoid(self.network.logits(self.gates.take(words, axis=0), real)))
        return result
