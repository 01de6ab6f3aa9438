from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import make_texts
from wikiloom.llm import crf, personal_data, secrets, tagger, tagger_features
from wikiloom.llm.personal_examples import personal_examples
from wikiloom.llm.secret_examples import secret_examples
from wikiloom.llm.tagger import Decoder
from wikiloom.llm.tagger_features import FeatureTokenizer

CHAIN_LENGTHS = (4, 1, 5, 2)


def enumerate_scored_paths(scores, transitions):
    """Score every label sequence of a chain, padded with the outside label at both ends."""
    return {
        path: sum(scores[n, label] for n, label in enumerate(path))
        + sum(transitions[pair] for pair in pairwise((0, *path, 0)))
        for path in product(range(len(transitions)), repeat=len(scores))
    }


@pytest.mark.parametrize("seed", range(5))
def test_inference_matches_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    scores = 2 * rng.normal(size=(sum(CHAIN_LENGTHS), 3))
    transitions = rng.normal(size=(3, 3))
    chains = crf.Chains(
        np.concatenate([np.arange(length) == 0 for length in CHAIN_LENGTHS])
    )
    adjusted_scores = crf.add_boundary_transitions(scores, chains, transitions)
    labels = crf.viterbi(adjusted_scores, chains, transitions)
    marginals = crf.Messages.along(chains, adjusted_scores, transitions).marginals()
    for first, last in zip(chains.first, chains.last, strict=True):
        paths = enumerate_scored_paths(scores[first : last + 1], transitions)
        assert tuple(labels[first : last + 1]) == max(paths, key=paths.get)
        weights = np.exp(list(paths.values()))
        expected = np.tensordot(weights / weights.sum(), np.eye(3)[list(paths)], 1)
        assert marginals[first : last + 1] == pytest.approx(expected)
    assert (
        crf.best_span_gain(*crf.label_gains(scores, transitions))[labels > 0] >= 0
    ).all()


def test_token_pruning_does_not_change_spans(monkeypatch):
    texts = make_texts([text for text, _ in secret_examples(300, seed=2)])
    pruned = Decoder(secrets.default_tagger()).spans(texts)
    monkeypatch.setattr(
        crf, "best_span_gain", lambda start_gains, _: np.zeros(len(start_gains))
    )
    assert Decoder(secrets.default_tagger()).spans(texts) == pruned


@pytest.mark.parametrize("repeats", [1, 500])
def test_skip_edges_propagate_evidence_but_repetition_alone_adds_none(repeats):
    def decode_labels(lead_score):
        scores = np.array([[0, -2.0]] * repeats + [[0, lead_score], [0, -2]])
        singleton_chains = crf.Chains(np.ones(len(scores), bool))
        transitions = np.zeros((2, 2))
        mentions = np.array([7] * (repeats + 1) + [8])
        propagated = crf.propagate(
            scores,
            singleton_chains,
            transitions,
            mentions,
            np.array([[0, -5.0], [-5, 3]]),
        )
        return crf.viterbi(propagated.scores, singleton_chains, transitions).tolist()

    assert decode_labels(lead_score=4) == [1] * (repeats + 1) + [0]
    assert not any(decode_labels(lead_score=-6))


def test_token_offsets_are_code_points_relative_to_each_text():
    texts = ["é🚧 ab12=“x”  ", None, " ", "y", "漢字\nend"]
    tokens = FeatureTokenizer(secrets.SCHEME).read(make_texts(texts))
    offsets = zip(tokens.owners, tokens.ends, tokens.lengths, strict=True)
    actual = [
        texts[text_index][end - length : end] for text_index, end, length in offsets
    ]
    assert actual == ["é", "🚧", "ab12", "=", "“", "x", "”", "y", "漢", "字", "end"]


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize(
    "starts, mentions, error",
    [
        pytest.param([0, 2, 4], [0, 7, 7, 8, 8, 0], 2e-3, id="a tree of three chains"),
        pytest.param([0], [7, 0, 8, 0, 7, 8], 0.05, id="one chain with two loops"),
    ],
)
def test_belief_propagation_approximates_exact_marginals(seed, starts, mentions, error):
    rng = np.random.default_rng(seed)
    scores, (transitions, skip_weights) = rng.normal(size=(6, 3)), rng.normal(
        0, 0.6, (2, 3, 3)
    )
    chains = crf.Chains(np.isin(np.arange(6), starts))
    propagated_scores, edges, _ = crf.propagate(
        scores, chains, transitions, np.array(mentions), skip_weights
    )
    paths = np.array(list(product(range(3), repeat=6)))
    weights = np.exp(
        scores[np.arange(6), paths].sum(axis=1)
        + transitions[paths[:, chains.following - 1], paths[:, chains.following]].sum(
            axis=1
        )
        + skip_weights[paths[:, edges.leads], paths[:, edges.others]].sum(axis=1)
    )
    exact = np.tensordot(weights / weights.sum(), np.eye(3)[paths], 1)
    beliefs = crf.Messages.along(chains, propagated_scores, transitions).marginals()
    assert len(edges.leads) == 2 and beliefs == pytest.approx(exact, abs=error)


def test_linking_only_uncertain_mentions_does_not_change_spans(monkeypatch):
    texts = make_texts([text for text, _ in personal_examples(200, seed=2)])
    pruned = Decoder(personal_data.default_tagger()).spans(texts)
    monkeypatch.setattr(tagger, "_DOUBT", np.inf)
    assert Decoder(personal_data.default_tagger()).spans(texts) == pruned


@pytest.mark.parametrize(
    "trained, examples",
    [
        (secrets.default_tagger, secret_examples),
        (personal_data.default_tagger, personal_examples),
    ],
)
def test_windowing_long_text_does_not_change_spans(monkeypatch, trained, examples):
    parts = [
        *(text for text, _ in examples(150, seed=3)),
        "é" * 900,
        "12, " * 99,
        "漢" * 99,
    ]
    text = make_texts(["\n".join(parts) + " " * 700])
    tokenizer = FeatureTokenizer(trained().scheme)
    expected = Decoder(trained()).spans(text), tokenizer.read(text)
    monkeypatch.setattr(tagger_features, "WINDOW_BYTES", 301)
    monkeypatch.setattr(tagger, "_CHAIN_TOKENS_AT_ONCE", 50)
    monkeypatch.setattr(crf, "_NODES_AT_ONCE", 7)
    assert Decoder(trained()).spans(text) == expected[0] and len(expected[0][0]) > 50
    assert all(map(np.array_equal, tokenizer.read(text), expected[1]))
