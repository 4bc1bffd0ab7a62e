"""A small gated recurrent language model in numpy.

The vocabulary has ``CLASSES * CLASS_WORDS`` entries.  The next word's
probability is that of its class times that of the word within its class, so
one step evaluates two short softmaxes instead of a long one.  Before training
the model gives every entry its share of all words.
"""

from __future__ import annotations

import heapq

import numpy as np

CLASSES = 64
CLASS_WORDS = 128
HIDDEN = 16
WINDOW = 32
RATE = 0.01
# Texts are read side by side: in training in as many streams as leave each
# ``STREAM_WORDS`` words, up to ``STREAMS``; in scoring in up to ``LANES`` lanes.
STREAMS = 512
STREAM_WORDS = 2048
LANES = 512
# Words whose probabilities are worked out together in scoring.
STEP_WORDS = 16_384


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _softmax(x: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the chosen column of each row, and all probabilities."""
    x -= x.max(axis=1, keepdims=True)
    at = x[np.arange(len(x)), chosen]
    np.exp(x, out=x)
    total = x.sum(axis=1, keepdims=True)
    x /= total
    return at - np.log(total[:, 0]), x


class GatedModel:
    """Parameters: input rows per word, recurrent matrix, and the output
    matrices of the classes and of the words within each class."""

    def __init__(self, counts: np.ndarray, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        size = CLASSES * CLASS_WORDS

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        self.p = {"input": draw(size + 1, 3 * HIDDEN), "recurrent": draw(HIDDEN, 3 * HIDDEN),
                  "classes": draw(HIDDEN + 1, CLASSES), "words": draw(CLASSES, HIDDEN + 1, CLASS_WORDS)}
        self.start = size  # stands before a text's first word
        # Entries without a word keep a negligible share.
        shares = np.maximum(counts, 0.01).reshape(CLASSES, CLASS_WORDS)
        self.p["classes"][-1] = np.log(shares.sum(axis=1) / shares.sum())
        self.p["words"][:, -1] = np.log(shares / shares.sum(axis=1, keepdims=True))

    def step(self, state: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state after the word with input row ``x``, and what the
        backward pass needs."""
        g = state @ self.p["recurrent"]
        gates = _sigmoid(x[:, :2 * HIDDEN] + g[:, :2 * HIDDEN])
        reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(x[:, 2 * HIDDEN:] + reset * g[:, 2 * HIDDEN:])
        return fresh + keep * (state - fresh), (state, reset, keep, fresh, g[:, 2 * HIDDEN:])

    def read(self, state: np.ndarray, previous: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """States before each word of a window, and the steps' records.  A text's
        first word finds an empty state."""
        inputs, going = self.p["input"][previous], (previous != self.start).astype(np.float32)[:, :, None]
        states, tape = np.empty((*previous.shape, HIDDEN), dtype=np.float32), []
        for t in range(len(previous)):
            state, kept = self.step(state * going[t], inputs[t])
            states[t] = state
            tape.append((*kept, going[t]))
        return states, tape

    def log_probabilities(self, states: np.ndarray, words: np.ndarray,
                          gradients: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each word after its state.  With
        ``gradients``, also adds the loss's gradients to it and returns those of
        the states."""
        which, within = np.divmod(words, CLASS_WORDS)
        order = np.argsort(which, kind="stable")
        which, within = which[order], within[order]
        states = np.column_stack([states[order], np.ones(len(states), dtype=np.float32)])
        logs, error = _softmax(states @ self.p["classes"], which)
        back = None
        if gradients is not None:
            error[np.arange(len(words)), which] -= 1
            gradients["classes"] += states.T @ error
            back = error @ self.p["classes"].T
        bounds = np.searchsorted(which, np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(bounds)):
            rows = slice(bounds[c], bounds[c + 1])
            found, error = _softmax(states[rows] @ self.p["words"][c], within[rows])
            logs[rows] += found
            if gradients is not None:
                error[np.arange(len(error)), within[rows]] -= 1
                gradients["words"][c] += states[rows].T @ error
                back[rows] += error @ self.p["words"][c].T
        found = np.empty_like(logs)
        found[order] = logs
        if back is None:
            return found, None
        unsorted = np.empty((len(words), HIDDEN), dtype=np.float32)
        unsorted[order] = back[:, :-1]
        return found, unsorted

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each whole text, given as word numbers.  A lane
        reads one text after the other, and all lanes are about equally long."""
        total = np.zeros(len(texts))
        longest = max(map(len, texts), default=0)
        if not longest:
            return total
        lanes = [(0, i, []) for i in range(min(LANES, -(-sum(map(len, texts)) // longest)))]
        for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
            length, lane, held = lanes[0]
            heapq.heapreplace(lanes, (length + len(texts[i]), lane, [*held, i]))
        lanes.sort(reverse=True)
        lengths = np.array([length for length, _, _ in lanes])
        words = np.zeros((lengths[0], len(lanes)), dtype=np.int32)
        previous = np.full((lengths[0], len(lanes)), self.start, dtype=np.int32)
        for k, (length, _, held) in enumerate(lanes):
            words[:length, k], previous[:length, k] = join_texts([texts[i] for i in held], self.start)
        logs = np.zeros(words.shape, dtype=np.float32)
        state = np.zeros((len(lanes), HIDDEN), dtype=np.float32)
        window = max(WINDOW, STEP_WORDS // len(lanes))
        for at in range(0, len(words), window):
            part = slice(at, at + window), slice(0, int((lengths > at).sum()))
            states, _ = self.read(state[part[1]], previous[part])
            state = states[-1]
            found, _ = self.log_probabilities(states.reshape(-1, HIDDEN), words[part].ravel())
            logs[part] = found.reshape(states.shape[:2])
        for k, (_, _, held) in enumerate(lanes):
            at = 0
            for i in held:
                total[i] = logs[at:at + len(texts[i]), k].sum(dtype=np.float64)
                at += len(texts[i])
        return total / np.log(10)


def join_texts(texts: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, and the word before each; ``start`` before a first word."""
    texts = [t for t in texts if len(t)]
    if not texts:
        return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)
    words = np.concatenate(texts).astype(np.int32)
    previous = np.roll(words, 1)
    previous[np.cumsum([0, *map(len, texts[:-1])])] = start
    return words, previous


class Trainer:
    """Trains a model by backpropagation truncated to ``WINDOW`` steps; ``seen``
    counts the words learned from."""

    def __init__(self, model: GatedModel) -> None:
        self.model, self.seen, self.updates = model, 0, 0
        self.mean = {k: np.zeros_like(v) for k, v in model.p.items()}
        self.square = {k: np.zeros_like(v) for k, v in model.p.items()}

    def fit(self, texts: list[np.ndarray]) -> None:
        """Learn from every word of the texts once.  They are joined and cut into
        equal streams, whose states carry over from window to window."""
        model = self.model
        words, previous = join_texts(texts, model.start)
        if not len(words):
            return
        streams = min(STREAMS, -(-len(words) // STREAM_WORDS))
        length = -(-len(words) // streams)
        # Fills the last stream; -1 is no word and teaches nothing.
        fill = np.full(length * streams - len(words), -1, dtype=np.int32)
        targets = np.concatenate([words, fill]).reshape(streams, length).T
        previous = np.concatenate([previous, np.full_like(fill, model.start)]).reshape(streams, length).T
        state = np.zeros((streams, HIDDEN), dtype=np.float32)
        for at in range(0, length, WINDOW):
            states, tape = model.read(state, previous[at:at + WINDOW])
            state = states[-1]
            wanted = targets[at:at + WINDOW].ravel()
            real = np.flatnonzero(wanted >= 0)
            gradients = {k: np.zeros_like(v) for k, v in model.p.items() if k != "input"}
            back = np.zeros((len(wanted), HIDDEN), dtype=np.float32)
            back[real] = model.log_probabilities(states.reshape(-1, HIDDEN)[real], wanted[real], gradients)[1]
            inputs = self._backward(tape, back.reshape(states.shape), gradients)
            self._update(previous[at:at + WINDOW].ravel(), inputs, gradients, len(real))
            self.seen += len(real)

    def _backward(self, tape: list[tuple], from_output: np.ndarray, gradients: dict) -> np.ndarray:
        """Backpropagation through one window; returns the input rows' gradients."""
        carried = np.zeros_like(from_output[0])
        inputs = np.empty((*from_output.shape[:2], 3 * HIDDEN), dtype=np.float32)
        for t in range(len(tape) - 1, -1, -1):
            state, reset, keep, fresh, g, going = tape[t]
            d = carried + from_output[t]
            d_fresh = d * (1 - keep) * (1 - fresh ** 2)
            d_keep = d * (state - fresh) * keep * (1 - keep)
            d_reset = d_fresh * g * reset * (1 - reset)
            row = inputs[t]
            row[:, :HIDDEN], row[:, HIDDEN:2 * HIDDEN], row[:, 2 * HIDDEN:] = d_reset, d_keep, d_fresh
            d_g = row.copy()
            d_g[:, 2 * HIDDEN:] *= reset
            gradients["recurrent"] += state.T @ d_g
            carried = (d * keep + d_g @ self.model.p["recurrent"].T) * going
        return inputs.reshape(-1, 3 * HIDDEN)

    def _update(self, previous: np.ndarray, inputs: np.ndarray, gradients: dict, n: int) -> None:
        """One step of Adam; of the input rows only those that were read."""
        order = np.argsort(previous, kind="stable")
        read, first = np.unique(previous[order], return_index=True)
        gradients["input"] = np.add.reduceat(inputs[order], first, axis=0)
        self.updates += 1
        for k, g in gradients.items():
            rows = read if k == "input" else slice(None)
            g /= max(n, 1)
            mean = self.mean[k][rows] = self.mean[k][rows] * 0.9 + g * 0.1
            square = self.square[k][rows] = self.square[k][rows] * 0.99 + g * g * 0.01
            self.model.p[k][rows] -= (RATE / (1 - 0.9 ** self.updates) * mean
                                      / (np.sqrt(square / (1 - 0.99 ** self.updates)) + 1e-6))
