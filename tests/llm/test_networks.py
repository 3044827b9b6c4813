"""Test gradients against finite differences and CRF decoding against exhaustive search."""

from itertools import product

import numpy as np
import pytest

from frostlane.llm import crf
from frostlane.llm.recurrent import Gru, Lstm, BidirectionalRnn, TrainingConfig

TINY_TRAINING_CONFIG = TrainingConfig(hidden=3, embedding=2)


def slope(loss, parameter: np.ndarray, direction: np.ndarray) -> float:
    parameter += 1e-6 * direction
    loss_plus = loss()
    parameter -= 2e-6 * direction
    loss_minus = loss()
    parameter += 1e-6 * direction
    return (loss_plus - loss_minus) / 2e-6


def path_score(scores: np.ndarray, path: tuple, transitions: np.ndarray) -> float:
    return scores[range(len(path)), path].sum() + transitions[path[:-1], path[1:]].sum()


@pytest.mark.parametrize("cell", [Lstm, Gru])
def test_backpropagation_through_time_matches_finite_differences(cell):
    rng = np.random.default_rng(7)
    network = BidirectionalRnn(cell, 4, TINY_TRAINING_CONFIG)
    tape = []
    network.parameters = [param.astype(float) for param in network.parameters]
    symbols = rng.integers(5, size=(9, 3))
    weights = rng.normal(size=(9, 4, 3))
    network.forward(symbols, tape)
    for parameter, gradient in zip(
        network.parameters, network.backward(symbols, tape, weights)
    ):
        direction = rng.normal(size=parameter.shape)
        if parameter.ndim == 4:
            cell.restrict(direction, TINY_TRAINING_CONFIG.embedding)
        expected = slope(
            lambda: (network.forward(symbols) * weights).sum(), parameter, direction
        )
        assert (gradient * direction).sum() == pytest.approx(expected, rel=1e-5)


def test_scan_scores_each_position_once_and_respects_document_boundaries():
    network = BidirectionalRnn(Gru, 2, TINY_TRAINING_CONFIG)
    offsets = np.array([0, 0, 7, 30, 31])
    symbols = np.random.default_rng(8).integers(256, size=31).astype(np.uint8)

    def scan(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        [windows] = network.scan(symbols, offsets, core=5, margin=2)
        assert windows.positions.T[windows.inside.T].tolist() == list(
            range(len(symbols))
        )
        return windows.scores.transpose(2, 0, 1)[windows.inside.T]

    single_doc_scores = scan(symbols[7:30], np.array([0, 23]))
    assert scan(symbols, offsets)[7:30] == pytest.approx(single_doc_scores, abs=1e-5)


def test_crf_gradients_match_brute_force_likelihood():
    rng = np.random.default_rng(9)
    scores = rng.normal(size=(4, 3, 1))
    transitions = rng.normal(size=(3, 3))
    tags = (0, 2, 2, 1)

    def loss() -> float:
        totals = [
            path_score(scores[..., 0], path, transitions)
            for path in product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(totals) - path_score(
            scores[..., 0], tags, transitions
        )

    gradients = crf.gradients(scores, np.array(tags)[:, None], transitions)
    for parameter, gradient in zip((scores, transitions), gradients):
        direction = rng.normal(size=parameter.shape)
        assert (gradient * direction).sum() == pytest.approx(
            slope(loss, parameter, direction)
        )


def test_viterbi_finds_best_path_per_segment():
    rng = np.random.default_rng(10)
    starts = np.array([0, 2, 7, 8])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    expected = []
    for segment in np.split(scores, starts[1:]):
        padded = np.pad(segment, [(1, 1), (0, 0)])
        paths = product(range(3), repeat=len(segment))
        expected += max(
            paths, key=lambda path: path_score(padded, (0, *path, 0), transitions)
        )
    assert crf.viterbi_decode(scores, starts, transitions).tolist() == expected


@pytest.mark.parametrize("seed", range(10))
def test_pruning_keeps_all_positions_tagged_by_viterbi(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 2, (600, 3)) + [5, 0, 0]
    transitions = rng.normal(size=(3, 3))
    taggable = crf.find_taggable_positions(
        crf.max_tag_gain(scores[..., None], transitions)[:, 0], transitions
    )
    tagged = crf.viterbi_decode(scores, np.array([0]), transitions) != crf.OUTSIDE
    assert tagged.any() and taggable[tagged].all()
