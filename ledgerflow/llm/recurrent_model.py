"""A gated recurrent network that predicts the next word of a text.

The output is factored by class.  The most frequent words are dealt into
classes of `CLASS_WORDS` and have a softmax of their own within their class.
The end of a text is a class, and all other words fall into classes by their
last letter, within which a word's chance comes from its count.  Texts are
scored in windows; the hidden state goes on from one window to the next, so
each prediction rests on all words before it.
"""

from __future__ import annotations

import numpy as np

STATE = 32
HEAD_CLASSES = 32
CLASS_WORDS = 64
HEAD_WORDS = HEAD_CLASSES * CLASS_WORDS
END = HEAD_WORDS  # symbol of the end of a text, which also stands before its first word

# Classes of the other words by last byte: a letter, a sign or a range of bytes.
SHAPE = np.zeros(256, dtype=np.int64)
for _i, _c in enumerate("abcdefghijklmnopqrstuvwxyz.,:;!?#$%&*|)-\"'"):
    SHAPE[ord(_c)] = 2 + _i
SHAPE[48:58] = 1
SHAPE[128:] = SHAPE.max() + 1 + (np.arange(128) % 64) // 8
SHAPES = int(SHAPE.max()) + 1
CLASSES = HEAD_CLASSES + 1 + SHAPES
SYMBOLS = HEAD_WORDS + 1 + SHAPES

WINDOW = 24    # words between updates, through which gradients flow
STREAMS = 256  # texts read side by side in training
RATE = 18e-3
SCORED_ROWS = 32768  # predictions worked out together


def class_of(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols < HEAD_WORDS, symbols // CLASS_WORDS, symbols - HEAD_WORDS + HEAD_CLASSES)


class Model:
    """Weights: `words` (input of each symbol to the three gates), `state`
    (hidden state to the gates), `classes`/`class_bias`, `within`/`within_bias`."""

    SHAPES = {"words": (SYMBOLS, 3 * STATE), "state": (STATE, 3 * STATE), "classes": (STATE, CLASSES),
              "class_bias": (CLASSES,), "within": (HEAD_CLASSES, STATE, CLASS_WORDS), "within_bias": (HEAD_CLASSES, CLASS_WORDS)}

    def __init__(self, weights: np.ndarray):
        self.flat = weights.astype(np.float32)
        at = 0
        for name, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            setattr(self, name, self.flat[at:at + size].reshape(shape))
            at += size
        self.rest = self.flat[self.words.size:]  # all weights but `words`, which come first

    @classmethod
    def untrained(cls, counts: np.ndarray) -> "Model":
        """Predicts each symbol by its count, whatever came before."""
        rng = np.random.default_rng(0)
        model = cls(rng.normal(0, 0.1, sum(int(np.prod(s)) for s in cls.SHAPES.values())))
        model.state[:] = rng.normal(0, STATE ** -0.5, model.state.shape)
        model.within[:] = model.classes[:] = 0
        counts = counts + 0.01
        within = counts[:HEAD_WORDS].reshape(HEAD_CLASSES, CLASS_WORDS)
        totals = np.concatenate([within.sum(axis=1), counts[HEAD_WORDS:]])
        model.class_bias[:] = np.log(totals / totals.sum())
        model.within_bias[:] = np.log(within / within.sum(axis=1, keepdims=True))
        return model

    def step(self, inputs: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """Next state of each text, and what the backward pass needs."""
        own = self.words[inputs]
        past = h @ self.state
        gates = own[:, :2 * STATE]
        gates += past[:, :2 * STATE]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset = gates[:, :STATE], gates[:, STATE:]
        inner = past[:, 2 * STATE:]
        new = reset * inner
        new += own[:, 2 * STATE:]
        np.tanh(new, out=new)
        after = h - new
        after *= keep
        after += new
        return after, keep, reset, new, inner

    def log_chances(self, h: np.ndarray, targets: np.ndarray, slopes: dict | None = None) -> np.ndarray:
        """Natural log chance of each target after each state.

        With `slopes`, adds the gradients of their negative mean to it, and
        under "h" those by state.
        """
        # Rows in order of class, so that each class has a slice of them.
        of = class_of(targets)
        order = np.argsort(of.astype(np.int16), kind="stable")
        h, of, targets = h[order], of[order], targets[order]
        cuts = np.searchsorted(of, np.arange(HEAD_CLASSES + 1))
        logs, g = log_softmax(h, self.classes, self.class_bias, of, slopes is not None)
        if slopes is not None:
            g /= len(h)
            slopes["classes"] += h.T @ g
            slopes["class_bias"] += g.sum(axis=0)
            by_state = g @ self.classes.T
        for c, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                more, g = log_softmax(h[a:b], self.within[c], self.within_bias[c], targets[a:b] - c * CLASS_WORDS, slopes is not None)
                logs[a:b] += more
                if slopes is not None:
                    g /= len(h)
                    slopes["within"][c] += h[a:b].T @ g
                    slopes["within_bias"][c] += g.sum(axis=0)
                    by_state[a:b] += g @ self.within[c].T
        out = np.empty_like(logs)
        out[order] = logs
        if slopes is not None:
            slopes["h"] = np.empty_like(by_state)
            slopes["h"][order] = by_state
        return out

    def score(self, symbols: np.ndarray, first: np.ndarray, window: int = WINDOW) -> np.ndarray:
        """Log chance of each text, given all texts' symbols and where each begins.

        Every text ends with `END`.  Texts are read side by side, longest
        first; those that have ended leave the batch.
        """
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        lengths, starts = lengths[order], first[:-1][order]
        sums = np.zeros(len(order))
        h = np.zeros((len(order), STATE), dtype=np.float32)
        inputs = np.full(len(order), END)
        t, longest = 0, int(lengths.max(initial=0))
        while t < longest:
            states, targets, texts = [], [], []
            for t in range(t, min(t + window, longest)):
                alive = int(np.searchsorted(-lengths, -t, side="left"))
                h = self.step(inputs[:alive], h[:alive])[0]
                inputs = symbols[starts[:alive] + t]
                states.append(h)
                targets.append(inputs)
                texts.append(alive)
                if alive * len(states) > SCORED_ROWS:
                    break
            t += 1
            found = self.log_chances(np.concatenate(states), np.concatenate(targets))
            at = 0
            for alive in texts:
                sums[:alive] += found[at:at + alive]
                at += alive
        out = np.empty(len(order))
        out[order] = sums
        return out

    def train(self, symbols: np.ndarray) -> None:
        """One pass over texts joined end to end, by truncated backpropagation."""
        streams = min(STREAMS, max(1, len(symbols) // WINDOW))
        steps = len(symbols) // streams
        read = symbols[:steps * streams].reshape(streams, steps).T
        before = np.vstack([np.full((1, streams), END), read[:-1]])
        h = np.zeros((streams, STATE), dtype=np.float32)
        first, second, slopes = (Model(np.zeros_like(self.flat)) for _ in range(3))
        updates = -(-steps // WINDOW)
        for n, at in enumerate(range(0, steps, WINDOW)):
            inputs, targets = before[at:at + WINDOW], read[at:at + WINDOW]
            slopes.rest[:] = 0
            kept, states = [], []
            for x in inputs:
                h = h * (x != END)[:, None]  # a new text starts without memory
                after, *parts = self.step(x, h)
                kept.append((h, *parts))
                states.append(after)
                h = after
            into = {name: getattr(slopes, name) for name in self.SHAPES}
            self.log_chances(np.concatenate(states), targets.ravel(), into)
            by_state = into["h"].reshape(len(inputs), streams, STATE)
            past, keep, reset, new, inner = map(np.stack, zip(*kept))
            # Slopes of the three gates' inputs, as factors of those of the state after.
            to_new = (1 - keep) * (1 - new * new)
            to_keep = (past - new) * keep * (1 - keep)
            to_reset = to_new * inner * reset * (1 - reset)
            to_past = to_new * reset
            begun = (inputs != END).astype(np.float32)[:, :, None]
            back = np.zeros_like(h)
            after = np.empty_like(by_state)
            gates = np.empty((len(inputs), streams, 3 * STATE), dtype=np.float32)
            for t in range(len(inputs) - 1, -1, -1):
                back = np.add(back, by_state[t], out=after[t])
                g = gates[t]
                np.multiply(back, to_keep[t], out=g[:, :STATE])
                np.multiply(back, to_reset[t], out=g[:, STATE:2 * STATE])
                np.multiply(back, to_past[t], out=g[:, 2 * STATE:])
                back = (back * keep[t] + g @ self.state.T) * begun[t]
            gates = gates.reshape(-1, 3 * STATE)
            slopes.state[:] = past.reshape(-1, STATE).T @ gates
            gates[:, 2 * STATE:] = (after * to_new).reshape(-1, STATE)
            # Only the inputs' own rows of `words` have slopes, and only they change.
            x = inputs.ravel()
            order = np.argsort(x, kind="stable")
            begins = np.flatnonzero(np.diff(x[order], prepend=-1))
            rows = x[order][begins]
            by_row = np.add.reduceat(gates[order], begins)
            scale = min(1.0, 1.0 / (np.sqrt(np.vdot(slopes.rest, slopes.rest) + np.vdot(by_row, by_row)) + 1e-9))
            rate, n = RATE * (1 - 0.8 * n / updates), n + 1
            self.rest -= rate * direction(slopes.rest * scale, first.rest, second.rest, n)
            own_first, own_second = first.words[rows], second.words[rows]
            self.words[rows] -= rate * direction(by_row * scale, own_first, own_second, n)
            first.words[rows], second.words[rows] = own_first, own_second


def log_softmax(h: np.ndarray, weights: np.ndarray, bias: np.ndarray, at: np.ndarray,
                slopes: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log chance of choice `at` after each state, and if asked for the
    slopes of its negative by the choices' inputs."""
    logits = h @ weights
    logits += bias
    # States lie between -1 and 1, which bounds the inputs; `exp` is safe within 80.
    if not np.abs(weights).sum(axis=0).max() + np.abs(bias).max() < 80:
        logits -= logits.max(axis=1, keepdims=True)
    every = np.arange(len(h))
    chosen = logits[every, at]
    exp = np.exp(logits, out=logits)
    total = exp @ np.ones(exp.shape[1], dtype=exp.dtype)
    if not slopes:
        return chosen - np.log(total), None
    exp /= total[:, None]
    exp[every, at] -= 1
    return chosen - np.log(total), exp


def direction(g: np.ndarray, first: np.ndarray, second: np.ndarray, n: int) -> np.ndarray:
    """Where to go against slopes `g` in update `n`, by running means of them
    and of their squares, which are updated in place."""
    first += 0.1 * (g - first)
    second += 0.01 * (g * g - second)
    return first / (1 - 0.9 ** n) / (np.sqrt(second / (1 - 0.99 ** n)) + 1e-6)
