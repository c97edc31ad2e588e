"""A batched recurrent-network forward pass in NumPy.

Weights follow the common PyTorch layout: ``lstm.weight_ih_l{k}[_reverse]``,
``lstm.weight_hh_l{k}...``, two bias vectors per direction, gate blocks in the
order i, f, g, o; then optional ``norm.*`` (LayerNorm, eps 1e-5), optional
``fc.{i}.*`` layers with ReLU, and ``out.*``.  The forward direction's final
state is the one after the last step, the reverse direction's the one after
step 0.  This is the per-batch kernel that Spark runs on executors; it holds
no data beyond the batch it is given.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LAYER_NORM_EPS = 1e-5
SYSTEM_LABELS = ("haemodynamic", "respiratory", "neurological", "infectious", "general", "metabolic", "haemostasis", "hepatic")
GLOBAL_LABEL = "global"


@dataclass
class ModelPack:
    label: str
    features: list[str]
    center: np.ndarray
    scale: np.ndarray
    temperature: float | None
    hidden_size: int
    num_layers: int
    bidirectional: bool
    layer_norm: bool
    fc_units: list[int]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @property
    def has_weights(self) -> bool:
        return bool(self.weights)

    @property
    def effective_temperature(self) -> float:
        t = self.temperature
        if t is None or not np.isfinite(t) or t <= 0:
            return 1.0
        return float(t)

    def n_values(self) -> int:
        return int(sum(w.size for w in self.weights.values()))


def pack_from_row(row) -> ModelPack:
    weights = {}
    for w in row["weights"] or []:
        shape = tuple(int(s) for s in (w["shape"] or []))
        weights[w["name"]] = np.asarray(w["values"], dtype=np.float64).reshape(shape)
    return ModelPack(
        label=row["label"],
        features=list(row["features"] or []),
        center=np.asarray(row["center"] or [], dtype=np.float64),
        scale=np.asarray(row["scale"] or [], dtype=np.float64),
        temperature=row["temperature"],
        hidden_size=int(row["hidden_size"]),
        num_layers=int(row["num_layers"]),
        bidirectional=bool(row["bidirectional"]),
        layer_norm=bool(row["layer_norm"]),
        fc_units=[int(u) for u in (row["fc_units"] or [])],
        weights=weights,
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def lstm_direction(x: np.ndarray, w_ih: np.ndarray, w_hh: np.ndarray, b_ih: np.ndarray, b_hh: np.ndarray, reverse: bool) -> np.ndarray:
    """Run one direction of one layer over x (N, T, F); returns h at every step (N, T, H).

    Sequences lie along the last axis inside, and tanh(a) is taken as
    2 sigmoid(2 a) - 1, so that each step has two exponentials over whole arrays.
    """
    n, steps, _ = x.shape
    hidden = w_hh.shape[1]
    factor = np.ones((4 * hidden, 1))
    factor[2 * hidden:3 * hidden] = 2.0
    pre = (w_ih * factor) @ x.transpose(1, 2, 0) + (b_ih + b_hh)[:, None] * factor
    recurrent = w_hh * factor
    h = np.zeros((hidden, n))
    c = np.zeros((hidden, n))
    out = np.empty((steps, hidden, n))
    with np.errstate(over="ignore"):
        for t in range(steps - 1, -1, -1) if reverse else range(steps):
            g = 1.0 / (1.0 + np.exp(-(pre[t] + recurrent @ h)))
            c = g[hidden:2 * hidden] * c + g[:hidden] * (2.0 * g[2 * hidden:3 * hidden] - 1.0)
            h = out[t]
            np.multiply(g[3 * hidden:], 2.0 / (1.0 + np.exp(-2.0 * c)) - 1.0, out=h)
    return out.transpose(2, 0, 1)


def penultimate(pack: ModelPack, x: np.ndarray) -> np.ndarray:
    """The vector fed to the output layer (after norm and dense layers) for scaled sequences x (N, T, F)."""
    w = pack.weights
    inp = x
    fwd = rev = None
    for layer in range(pack.num_layers):
        fwd = lstm_direction(inp, w[f"lstm.weight_ih_l{layer}"], w[f"lstm.weight_hh_l{layer}"],
                             w[f"lstm.bias_ih_l{layer}"], w[f"lstm.bias_hh_l{layer}"], reverse=False)
        if pack.bidirectional:
            sfx = "_reverse"
            rev = lstm_direction(inp, w[f"lstm.weight_ih_l{layer}{sfx}"], w[f"lstm.weight_hh_l{layer}{sfx}"],
                                 w[f"lstm.bias_ih_l{layer}{sfx}"], w[f"lstm.bias_hh_l{layer}{sfx}"], reverse=True)
            inp = np.concatenate([fwd, rev], axis=2)
        else:
            inp = fwd
    v = fwd[:, -1, :]
    if pack.bidirectional:
        v = np.concatenate([v, rev[:, 0, :]], axis=1)
    if pack.layer_norm:
        mu = v.mean(axis=1, keepdims=True)
        var = v.var(axis=1, keepdims=True)
        v = (v - mu) / np.sqrt(var + LAYER_NORM_EPS) * w["norm.weight"] + w["norm.bias"]
    for i in range(len(pack.fc_units)):
        v = np.maximum(0.0, v @ w[f"fc.{i}.weight"].T + w[f"fc.{i}.bias"])
    return v


def forward(pack: ModelPack, x: np.ndarray) -> np.ndarray:
    """Logits for a batch of scaled sequences x (N, T, F); output 1 when the layer has several."""
    w = pack.weights
    z = penultimate(pack, x) @ w["out.weight"].T + w["out.bias"]
    return z[:, 1] if z.shape[1] > 1 else z[:, 0]


def scale(pack: ModelPack, x: np.ndarray) -> np.ndarray:
    """(x - center) / scale per feature; a zero scale gives a non-finite value, kept as is."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return (x - pack.center) / pack.scale


def logits_with_errors(pack: ModelPack, x_scaled: np.ndarray) -> tuple[np.ndarray, list[str | None]]:
    """Logits for finite sequences; NaN and an error for sequences with a non-finite value."""
    n = x_scaled.shape[0]
    ok = np.isfinite(x_scaled.reshape(n, -1)).all(axis=1)
    z = np.full(n, np.nan)
    if ok.any():
        z[ok] = forward(pack, x_scaled[ok])
    errors = [None if good else "non-finite input" for good in ok]
    return z, errors
