"""A gated recurrent language model over word classes, in NumPy.

The output is factored: first the class of the next word, then the word within
its class. Frequent words have classes with a learnt distribution; all other
words have classes whose distribution comes from corpus counts, so the caller
adds it.
"""

from __future__ import annotations

import numpy as np

#: Frequent words are ids 0 to CLASSES * MEMBERS - 1, the classes of all others follow.
CLASSES = 16
MEMBERS = 32
RARE = 32
WIDTH = 32
HEAD = CLASSES * MEMBERS
TOKENS = HEAD + RARE
#: Steps that gradients flow back, and that scoring handles at once; the state goes on from one window to the next.
WINDOW = 32
LANES = 64


def initial(seed: int = 0) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    shape = {"inputs": (TOKENS, 3 * WIDTH), "state": (WIDTH, 3 * WIDTH), "classes": (WIDTH, CLASSES + RARE), "class_bias": (CLASSES + RARE,),
             "members": (CLASSES, WIDTH, MEMBERS), "member_bias": (CLASSES, MEMBERS)}
    return {name: (draw.standard_normal(s) * (0 if "bias" in name else 0.1)).astype(np.float32) for name, s in shape.items()}


def _halved(weights: np.ndarray) -> np.ndarray:
    """The parts of both gates halved: sigmoid(x) = tanh(x / 2) / 2 + 1 / 2."""
    return weights * np.repeat(np.array([0.5, 1], np.float32), [2 * WIDTH, WIDTH])


def _advance(x: np.ndarray, weights: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple]:
    """One step: update gate, reset gate and candidate from the inputs of the word before and the state, both halved."""
    a = h @ weights
    gates = x[:, :2 * WIDTH] + a[:, :2 * WIDTH]
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    z, r, candidate = gates[:, :WIDTH], gates[:, WIDTH:], a[:, 2 * WIDTH:]
    n = r * candidate
    n += x[:, 2 * WIDTH:]
    np.tanh(n, out=n)
    return n + z * (h - n), (h, z, r, n, candidate)


def _scores(weights: np.ndarray, bias: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Scores of all choices (rows) after each state (columns), the highest being 0."""
    x = weights.T @ states.T
    x += bias[:, None]
    x -= x.max(0)
    return x


def _log_chance(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    return scores[chosen, np.arange(len(chosen))] - np.log(np.exp(scores).sum(0))


def _errors(scores: np.ndarray, chosen: np.ndarray, size: int) -> np.ndarray:
    """Gradient of the summed loss over ``size`` with respect to the scores."""
    error = np.exp(scores, out=scores)
    error /= error.sum(0)
    error[chosen, np.arange(len(chosen))] -= 1
    error /= size
    return error


def _class_of(words: np.ndarray) -> np.ndarray:
    return np.where(words < HEAD, words // MEMBERS, words - HEAD + CLASSES)


def log_chances(model: dict, states: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Natural log of the chance of each word after its state; for rare words, of their class."""
    kind = _class_of(words)
    out = _log_chance(_scores(model["classes"], model["class_bias"], states), kind).astype(np.float64)
    order = np.argsort(kind, kind="stable")
    edges = np.searchsorted(kind[order], np.arange(CLASSES + 1))
    for c in range(CLASSES):
        rows = order[edges[c]:edges[c + 1]]
        if len(rows):
            out[rows] += _log_chance(_scores(model["members"][c], model["member_bias"][c], states[rows]), words[rows] % MEMBERS)
    return out


def score(model: dict, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log chance of every document ``words[first[i]:first[i + 1]]``, its state carried to the end.

    All documents advance side by side, the longest first, so those still
    running are always the leading rows.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    lengths, start = lengths[order], first[:-1][order]
    total, h = np.zeros(len(order)), np.zeros((len(order), WIDTH), np.float32)
    # A document begins as if an end of text, the last rare class, came before it.
    before = np.full(len(order), TOKENS - 1)
    running = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), "right")
    inputs, weights = _halved(model["inputs"]), _halved(model["state"])
    states, targets, rows, held = [], [], [], 0
    for step, count in enumerate(running.tolist()):
        h, _ = _advance(inputs[before[:count]], weights, h[:count])
        before = words[start[:count] + step]
        states.append(h)
        targets.append(before)
        rows.append(count)
        held += count
        if held > 40_000 or step == len(running) - 1:
            chance = log_chances(model, np.concatenate(states), np.concatenate(targets))
            total += np.bincount(np.concatenate([np.arange(n) for n in rows]), chance, len(total))
            states, targets, rows, held = [], [], [], 0
    out = np.empty(len(order))
    out[order] = total
    return out


def _gradients(model: dict, before: np.ndarray, words: np.ndarray, h: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients of the mean loss over one window (steps, lanes), and the state behind it."""
    steps, states = [], []
    weights = _halved(model["state"])
    for x in _halved(model["inputs"])[before]:
        h, kept = _advance(x, weights, h)
        steps.append(kept)
        states.append(h)
    s, y = np.concatenate(states), words.ravel()
    kind, grad = _class_of(y), {k: np.zeros_like(v) for k, v in model.items()}
    error = _errors(_scores(model["classes"], model["class_bias"], s), kind, y.size)
    grad["classes"], grad["class_bias"] = (error @ s).T, error.sum(1)
    back = error.T @ model["classes"].T
    for c in np.unique(kind[kind < CLASSES]):
        at = np.flatnonzero(kind == c)
        inside = _errors(_scores(model["members"][c], model["member_bias"][c], s[at]), y[at] % MEMBERS, y.size)
        grad["members"][c], grad["member_bias"][c] = (inside @ s[at]).T, inside.sum(1)
        back[at] += inside.T @ model["members"][c].T
    # What the gradient of each state is multiplied with, for all steps at once.
    old, z, r, n, candidate = (np.stack(part) for part in zip(*steps))
    by_new = (1 - z) * (1 - n * n)
    factors = np.stack([(old - n) * z * (1 - z), by_new * candidate * r * (1 - r), by_new * r], 2)
    to_state, now, later = np.empty_like(factors), back.reshape(old.shape), 0.0
    for t in range(len(words) - 1, -1, -1):
        now[t] += later
        np.multiply(now[t, :, None], factors[t], out=to_state[t])
        later = now[t] * z[t] + to_state[t].reshape(-1, 3 * WIDTH) @ model["state"].T
    # The whole window adds to the shared weights at once.
    grad["state"] = old.reshape(-1, WIDTH).T @ to_state.reshape(-1, 3 * WIDTH)
    to_inputs = to_state
    to_inputs[:, :, 2] = now * by_new
    order = np.argsort(before, axis=None, kind="stable")
    seen, first = np.unique(before.ravel()[order], return_index=True)
    grad["inputs"][seen] = np.add.reduceat(to_inputs.reshape(-1, 3 * WIDTH)[order], first)
    return grad, h


def pack(steps: float, *parts: dict[str, np.ndarray]) -> np.ndarray:
    """Steps taken, weights and both moments of their gradients as one vector, so that states can be averaged."""
    return np.concatenate([np.array([steps], np.float32), *(part[k].ravel() for part in parts for k in initial())])


def unpack(state: np.ndarray) -> tuple[float, list[dict[str, np.ndarray]]]:
    parts, at = [], 1
    for _ in range(3):
        parts.append({})
        for k, v in initial().items():
            parts[-1][k] = state[at:at + v.size].reshape(v.shape).copy()
            at += v.size
    return float(state[0]), parts


def untrained(seed: int = 0) -> np.ndarray:
    """The state before any training."""
    model = initial(seed)
    nothing = {k: np.zeros_like(v) for k, v in model.items()}
    return pack(0, model, nothing, nothing)


def fit(documents: list[np.ndarray], state: np.ndarray, rate: float = 0.005, seed: int = 0) -> np.ndarray:
    """Train on from ``state`` with backpropagation cut after ``WINDOW`` steps; every lane reads documents one after another."""
    turn, (model, first, second) = unpack(state)
    stream = np.concatenate([documents[i] for i in np.random.default_rng(seed).permutation(len(documents))])
    length = -(-len(stream) // LANES)
    lanes = np.resize(stream, (LANES, length)).T
    h, before = np.zeros((LANES, WIDTH), np.float32), np.full((1, LANES), TOKENS - 1)
    for at in range(0, length, WINDOW):
        words = lanes[at:at + WINDOW]
        grad, h = _gradients(model, np.concatenate([before, words[:-1]]), words, h)
        before, turn = words[-1:], turn + 1
        for k, g in grad.items():
            g = np.clip(g, -0.1, 0.1)
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            model[k] -= rate * (first[k] / (1 - 0.9**turn)) / (np.sqrt(second[k] / (1 - 0.99**turn)) + 1e-8)
    return pack(turn, model, first, second)
