"""A gated recurrent language model in numpy with a class-factored output.

The output first picks a class and then a word of that class, so a step needs
two short softmaxes and not one over all words.  Frequent words have their own
slots, dealt to classes by frequency; two more classes stand for all other
words.  Training truncates back-propagation to windows, and the state is carried
from window to window until a document ends.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

import numpy as np

PER_CLASS = 32
CLASSES = 32
FREQUENT = PER_CLASS * CLASSES      # slots of single words; slot 0 ends a document
SLOTS = FREQUENT + 2                # and one slot each for the two classes of other words
END = 0
HIDDEN = 24
# Windows that one call of ``train`` reads, and the fewest lanes that it deals a stream to.
STEPS = 80
LANES = 64


def new_weights(seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    return {"input": draw(SLOTS, 3 * HIDDEN), "state": draw(HIDDEN, 3 * HIDDEN),
            "classes": draw(HIDDEN, CLASSES + 2), "class_bias": np.zeros(CLASSES + 2, np.float32),
            "words": draw(CLASSES, HIDDEN, PER_CLASS), "word_bias": np.zeros((CLASSES, PER_CLASS), np.float32)}


def word_class(slots: np.ndarray) -> np.ndarray:
    return np.where(slots < FREQUENT, slots // PER_CLASS, slots - FREQUENT + CLASSES)


def step(w: dict[str, np.ndarray], state: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The state after ``slots``, zero where a document ended, and what the gradient needs."""
    h = HIDDEN
    given, kept = np.take(w["input"], slots, 0), state @ w["state"]
    gates = given[:, :2 * h] + kept[:, :2 * h]
    gates *= 0.5        # the logistic function, by way of tanh
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    hold, reset = gates[:, :h], gates[:, h:]
    fresh = reset * kept[:, 2 * h:]
    fresh += given[:, 2 * h:]
    np.tanh(fresh, out=fresh)
    new = state - fresh
    new *= hold
    new += fresh
    new[slots == END] = 0
    return new, (state, hold, reset, fresh, kept[:, 2 * h:])


def _softmax(logits: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each column's ``target`` row; leaves the exponentials in ``logits``."""
    logits -= logits.max(0)
    at = logits[target, np.arange(len(target))]
    np.exp(logits, out=logits)
    total = logits.sum(0)
    return at - np.log(total), total


def outputs(w: dict[str, np.ndarray], states: np.ndarray, slots: np.ndarray,
            grads: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each slot given the state before it; fills ``grads`` of the negated sum."""
    classes = word_class(slots).astype(np.int16)
    logits = w["classes"].T @ states.T
    logits += w["class_bias"][:, None]
    scores, total = _softmax(logits, classes)
    back = None
    if grads is not None:
        logits /= total
        logits[classes, np.arange(len(slots))] -= 1
        grads["classes"] += (logits @ states).T
        grads["class_bias"] += logits.sum(1)
        back = (w["classes"] @ logits).T
    order = np.argsort(classes, kind="stable")
    bounds = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    for c in range(CLASSES):
        mine = order[bounds[c]:bounds[c + 1]]
        if len(mine):
            own, target = np.take(states, mine, 0), slots[mine] % PER_CLASS
            logits = w["words"][c].T @ own.T
            logits += w["word_bias"][c][:, None]
            score, total = _softmax(logits, target)
            scores[mine] += score
            if grads is not None:
                logits /= total
                logits[target, np.arange(len(mine))] -= 1
                grads["words"][c] += (logits @ own).T
                grads["word_bias"][c] += logits.sum(1)
                back[mine] += (w["words"][c] @ logits).T
    return scores, back


def gradients(w: dict[str, np.ndarray], state: np.ndarray, window: np.ndarray) -> tuple[dict, np.ndarray, float]:
    """Gradients over one window ``(steps, lanes)`` of slots, the state after it, and its mean loss."""
    grads, states, kept = {k: np.zeros_like(v) for k, v in w.items()}, [], []
    for slots in window:
        states.append(state)
        state, cache = step(w, state, slots)
        kept.append(cache)
    scores, back = outputs(w, np.concatenate(states), window.ravel(), grads)
    back = back.reshape(len(window), -1, HIDDEN)
    ahead, inputs = np.zeros_like(state), np.zeros((*window.shape, 3 * HIDDEN), np.float32)
    for t in range(len(window) - 1, -1, -1):
        before, hold, reset, fresh, recalled = kept[t]
        ahead = ahead * (window[t] != END)[:, None]
        d_fresh = ahead * (1 - hold) * (1 - fresh * fresh)
        d_hold = ahead * (before - fresh) * hold * (1 - hold)
        d_reset = d_fresh * recalled * reset * (1 - reset)
        inputs[t] = np.concatenate([d_hold, d_reset, d_fresh], 1)
        d_kept = np.concatenate([d_hold, d_reset, d_fresh * reset], 1)
        grads["state"] += before.T @ d_kept
        ahead = ahead * hold + d_kept @ w["state"].T + back[t]
    flat = window.ravel()
    order = np.argsort(flat, kind="stable")
    used, first = np.unique(flat[order], return_index=True)
    grads["input"][used] = np.add.reduceat(inputs.reshape(-1, 3 * HIDDEN)[order], first)
    return {k: g / window.size for k, g in grads.items()}, state, float(-scores.mean())


def new_state() -> np.ndarray:
    """Training state in one vector: weights, Adam's means and squares, and the number of steps."""
    flat = np.concatenate([v.ravel() for v in new_weights().values()])
    return np.concatenate([flat, np.zeros(2 * len(flat) + 1, np.float32)])


def weights_of(state: np.ndarray) -> dict[str, np.ndarray]:
    """The weights in a training state, as views of it."""
    weights, at = {}, 0
    for name, like in new_weights().items():
        weights[name] = state[at:at + like.size].reshape(like.shape)
        at += like.size
    return weights


def train(state: np.ndarray, stream: np.ndarray, begin: float = 0.0, end: float = 1.0, steps: int = STEPS,
          window: int = 24, rate: float = 0.01) -> np.ndarray:
    """The training state after Adam has read all of ``stream``, the slots of documents one after another.

    ``begin`` and ``end`` tell which share of the whole training this is; the rate
    falls to zero over the whole.  The stream is dealt to as many lanes as it takes to
    read it in ``steps`` windows; one too short for ``LANES`` lanes is read again.
    """
    state = state.astype(np.float32)
    if not len(stream):
        return state
    lanes = max(LANES, -(-len(stream) // (steps * window)))
    length = -(-len(stream) // (lanes * window)) * window
    table = np.resize(stream, (lanes, length)).T
    w, (flat, mean, square) = weights_of(state), np.split(state[:-1], 3)
    hidden, at, done = np.zeros((lanes, HIDDEN), np.float32), 0, float(state[-1])
    for i in range(steps):
        if at == length:
            hidden, at = np.zeros_like(hidden), 0
        grads, hidden, _ = gradients(w, hidden, table[at:at + window])
        at += window
        n = done + i + 1
        pace = rate * (1 - begin - (end - begin) * i / steps) * np.sqrt(1 - 0.999 ** n) / (1 - 0.9 ** n)
        g = np.concatenate([grads[k].ravel() for k in w])
        mean += 0.1 * (g - mean)
        square += 0.001 * (g * g - square)
        flat -= np.float32(pace) * mean / (np.sqrt(square) + 1e-8)
    state[-1] = done + steps
    return state


def log_likelihoods(w: dict[str, np.ndarray], docs: list[np.ndarray], lanes: int = 512, window: int = 32) -> np.ndarray:
    """Natural log-probability of each whole document, given as slots with the end last.

    Documents are dealt to lanes that run in step; a lane starts its next
    document where the one before ends.
    """
    lanes = max(1, min(lanes, len(docs)))
    load = [(0, i) for i in range(lanes)]
    heapify(load)
    dealt: list[list[int]] = [[] for _ in range(lanes)]
    for i in sorted(range(len(docs)), key=lambda i: -len(docs[i])):
        held, lane = load[0]
        dealt[lane].append(i)
        heapreplace(load, (held + len(docs[i]), lane))
    dealt.sort(key=lambda mine: -sum(len(docs[i]) for i in mine))
    lengths = np.array([sum(len(docs[i]) for i in mine) for mine in dealt])
    order = [i for mine in dealt for i in mine]
    stream = np.concatenate([docs[i] for i in order])
    owners = np.repeat(order, [len(docs[i]) for i in order])
    first = np.cumsum(lengths) - lengths
    totals, state = np.zeros(len(docs)), np.zeros((lanes, HIDDEN), np.float32)
    for start in range(0, int(lengths[0]), window):
        states, places = [], []
        for at in range(start, min(start + window, int(lengths[0]))):
            running = int(np.searchsorted(-lengths, -at))       # lanes are sorted, longest first
            states.append(state[:running])
            places.append(first[:running] + at)
            state, _ = step(w, state[:running], stream[places[-1]])
        places = np.concatenate(places)
        scores, _ = outputs(w, np.concatenate(states), stream[places])
        totals += np.bincount(owners[places], scores, len(docs))
    return totals
