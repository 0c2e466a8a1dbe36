"""Tests for the quality model's gradients, input coverage and held-out accuracy."""

import numpy as np
import pytest

from chatloom.llm import convnet
from chatloom.llm.convnet import ForwardPass, Network, predict, init_network
from chatloom.llm.jobs import quality_scores
from chatloom.llm.quality_model import score_quality, train_quality_model
from tests.llm.corpus import documents, random_text
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture
def network() -> Network:
    rng = np.random.default_rng(0)
    return Network(
        *(rng.standard_normal(weights.shape) * 0.2 for weights in init_network())
    )


@pytest.fixture
def samples(monkeypatch) -> list[dict[bytes, float]]:
    """Stub ``convnet.fit`` to record the labelled texts from each call without training."""
    recorded_samples = []

    def fit_stub(texts, labels, *_):
        recorded_samples.append(dict(zip(texts, labels)))
        return init_network()

    monkeypatch.setattr(convnet, "fit", fit_stub)
    return recorded_samples


@pytest.mark.parametrize("chunks_at_once", [2, 512])
def test_gradients_match_finite_differences(network, monkeypatch, chunks_at_once):
    monkeypatch.setattr(convnet, "_CHUNKS_AT_ONCE", chunks_at_once)
    texts = [b"", b"ab" * 300, random_text(0, 99).encode()]
    labels = np.array([0, 0.5, 1])

    def compute_loss(weights: Network) -> float:
        scores = predict(weights, texts)
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log1p(-scores))

    for name, gradient in (
        ForwardPass(network, texts).gradients(labels)._asdict().items()
    ):
        step = np.random.default_rng(1).standard_normal(gradient.shape) * 1e-7
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_every_position_in_long_text_affects_score(network):
    original = b"a" * 200_000
    variants = [
        original[:offset] + b"#" + original[offset + 1 :]
        for offset in (0, 127, 128, 70_000, 199_999)
    ]
    base_score, *variant_scores = predict(network, [original, *variants])
    assert all(abs(score - base_score) > 1e-6 for score in variant_scores)


def test_long_text_is_not_truncated_and_does_not_dominate_training(monkeypatch):
    lengths, texts = [], [b"good words", b"#" * 100_000]

    def forward_pass_spy(network: Network, batch: list[bytes]) -> ForwardPass:
        lengths.extend(map(len, batch))
        return ForwardPass(network, batch)

    monkeypatch.setattr(convnet, "ForwardPass", forward_pass_spy)
    network = convnet.fit(texts, np.array([1, 0]), epochs=1, turn_bytes=1000)
    assert set(lengths) == {10, 100_000} and np.mean(lengths) < 2000
    good_score, bad_score = predict(network, texts)
    assert bad_score < 0.5 < good_score


def test_held_out_accuracy(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out = (
        quality_scores(spark, large_dir).filter("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(
        collect_sorted_rows(held_out.groupBy("quality").avg("predicted"))
    )
    assert positive_rates[0] < 0.08 and positive_rates[1] > 0.99


def test_held_out_labels_are_excluded_from_training(spark, tmp_path, samples):
    # The CRC-32 of "5" has remainder 2, so it is held out. The CRC-32 of "1" does not.
    documents(spark, [(1, "learned"), (5, "held")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([(1, 1), (5, 0)], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_rows(quality_scores(spark, str(tmp_path))) == [
        (1, False, 0.5, 0),
        (5, True, 0.5, 0),
    ]
    assert samples == [{b"learned": 1.0}]


def test_training_sample_handles_duplicates_nulls_and_size_limits(spark, samples):
    rows = [(1, "aaa"), (1, "zzz"), (2, None), (3, "ccc"), (None, "d"), (4, "eee")]
    docs = documents(spark, rows)
    labels = spark.createDataFrame(
        [(1, 1), (1, 0), (2, 0), (3, None), (None, 1), (4, 1)], LABELS_SCHEMA
    )
    for limits in ({}, {"sample_rows": 2}, {"sample_bytes": 5}):
        train_quality_model(docs, labels, **limits)
    assert samples[0] == {b"aaa": 0.5, b"": 0.0, b"eee": 1.0}
    assert len(samples[1]) == 2 and sum(map(len, samples[2])) == 3


def test_score_depends_only_on_text(spark, network):
    docs = documents(
        spark, [(1, None), (2, ""), (3, "same", "en"), (3, "same"), (None, "same")]
    )
    empty_score, text_score = (
        pytest.approx(score) for score in predict(network, [b"", b"same"])
    )
    expected = [
        (None, text_score),
        (1, empty_score),
        (2, empty_score),
        (3, text_score),
        (3, text_score),
    ]
    assert (
        collect_sorted_rows(score_quality(docs, network), "doc_id", "score") == expected
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    network = train_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_quality(docs, network).collect() == [] and predict(
        network, [b"any"]
    ) == [0.5]
