"""A gated recurrent layer and the Adam optimiser, in numpy."""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def gru_params(rng: np.random.Generator, n_hidden: int, name: str = "") -> Params:
    scale = 1 / np.sqrt(n_hidden)
    return {f"{name}U": rng.uniform(-scale, scale, (n_hidden, 3 * n_hidden)).astype(np.float32)}


def step(x: np.ndarray, h: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, ...]:
    """One time step. x: what the inputs add to the update gate, reset gate and candidate."""
    n = h.shape[1]
    hu = h @ u
    gates = sigmoid(x[:, : 2 * n] + hu[:, : 2 * n])
    z, r = gates[:, :n], gates[:, n:]
    candidate = np.tanh(x[:, 2 * n :] + r * hu[:, 2 * n :])
    return candidate + z * (h - candidate), z, r, candidate, hu[:, 2 * n :]


def forward(x: np.ndarray, u: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each of the steps x (time, batch, 3 * hidden) from state h, and what backward needs."""
    states, cache = [], []
    for xt in x:
        new, *parts = step(xt, h, u)
        cache.append((h, *parts))
        states.append(new)
        h = new
    return np.stack(states), cache


def backward(grad: np.ndarray, cache: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs x and of u, from those of the states."""
    du, dx, dh = np.zeros_like(u), [], np.zeros_like(grad[0])
    for g, (h, z, r, candidate, hn) in zip(grad[::-1], cache[::-1], strict=True):
        dh = dh + g
        dn = dh * (1 - z) * (1 - candidate**2)
        dz = dh * (h - candidate) * z * (1 - z)
        dr = dn * hn * r * (1 - r)
        dhu = np.concatenate([dz, dr, dn * r], axis=1)
        dx.append(np.concatenate([dz, dr, dn], axis=1))
        du += h.T @ dhu
        dh = dh * z + dhu @ u.T
    return np.stack(dx[::-1]), du


class Adam:
    """Updates parameters in place; gradients are clipped to a common length of 1."""

    def __init__(self, params: Params, rate: float) -> None:
        self.params, self.rate, self.t = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def update(self, grads: Params) -> None:
        self.t += 1
        scale = min(1.0, 1 / (1e-9 + np.sqrt(sum(float((g * g).sum()) for g in grads.values()))))
        for k, g in grads.items():
            g = g * scale
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            self.params[k] -= self.rate * (self.mean[k] / (1 - 0.9**self.t)) / (np.sqrt(self.square[k] / (1 - 0.99**self.t)) + 1e-7)
