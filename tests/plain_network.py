"""NumPy reference implementation of the forecaster for a single window, used to verify results in tests."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np


def scale_window(window: np.ndarray) -> np.ndarray:
    """Min-max scale each column of a (row, feature) window."""
    col_min = window.min(axis=0)
    col_max = window.max(axis=0)
    return np.divide(
        window - col_min,
        col_max - col_min,
        out=np.zeros_like(window),
        where=col_max - col_min >= 1e-8,
    )


def reference_forward_pass(
    weights: Mapping[str, np.ndarray], window: np.ndarray
) -> float:
    """Compute the network's output for a (row, feature) window."""

    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    def run_lstm(layer, inputs):
        hidden = cell = np.zeros(len(weights[f"{layer}_recurrent"]))
        for x in inputs:
            gate_inputs = (
                x @ weights[f"{layer}_kernel"]
                + hidden @ weights[f"{layer}_recurrent"]
                + weights[f"{layer}_bias"]
            )
            i, f, g, o = np.split(gate_inputs, 4)
            cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
            hidden = sigmoid(o) * np.tanh(cell)
            yield hidden

    def batch_norm(layer, values):
        gamma, beta, mean, variance = (
            weights[f"{layer}_{param}"]
            for param in ("gamma", "beta", "mean", "variance")
        )
        return gamma * (values - mean) / np.sqrt(variance + 0.001) + beta

    norm1_output = batch_norm(
        "norm1",
        np.hstack(
            [
                list(run_lstm("lstm1_fwd", window)),
                list(run_lstm("lstm1_bwd", window[::-1]))[::-1],
            ]
        ),
    )
    norm2_output = batch_norm(
        "norm2",
        np.hstack(
            [
                list(run_lstm("lstm2_fwd", norm1_output))[-1],
                list(run_lstm("lstm2_bwd", norm1_output[::-1]))[-1],
            ]
        ),
    )
    relu_output = np.maximum(
        norm2_output @ weights["dense1_kernel"] + weights["dense1_bias"], 0
    )
    return (relu_output @ weights["dense2_kernel"] + weights["dense2_bias"]).item()
