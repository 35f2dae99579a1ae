"""Tests for raking (iterative proportional fitting) to target token shares and for the resulting sample."""

from __future__ import annotations

import numpy as np
import pytest

from curbcast.llm import jobs
from curbcast.llm.mixing import calibrate, mix, profile_documents, tempered_target
from tests.llm.texts import make_edge_case_corpus
from tests.support import rows


def token_shares(pdf, margin, weight):
    tokens = (pdf["n_tokens"] * weight).groupby(pdf[margin].fillna("unknown")).sum()
    return (tokens / tokens.sum()).to_dict()


@pytest.fixture(scope="module")
def profile(table_of):
    """Return a document profile skewed toward one source, with language correlated with source."""
    rng, n_docs = np.random.default_rng(0), 60_000
    source = rng.choice(["web", "books", "code"], n_docs, p=[0.7, 0.2, 0.1])
    lang = np.where(
        rng.random(n_docs) < np.where(source == "web", 0.8, 0.4), "en", "fr"
    )
    topic = rng.choice(["law", "art"], n_docs).tolist()
    tokens = rng.integers(0, 200, n_docs)
    return table_of(
        doc_id=np.arange(n_docs),
        source=source.tolist(),
        lang=lang.tolist(),
        topic=topic,
        n_tokens=tokens,
    )


def test_sample_meets_all_marginal_targets_and_is_deterministic(profile):
    targets = {
        "source": {"web": 0.4, "books": 0.35, "code": 0.25},
        "lang": {"en": 0.45, "fr": 0.55},
        "topic": {"law": 0.6, "art": 0.4},
    }
    mixed = mix(profile, targets, 0.3).toArrow().to_pandas()
    assert mixed["probability"].max() == 1
    assert np.average(mixed["probability"], weights=mixed["n_tokens"]) == pytest.approx(
        0.3, abs=1e-6
    )
    for margin, expected in targets.items():
        assert token_shares(mixed, margin, mixed["probability"]) == pytest.approx(
            expected, abs=1e-6
        )
        assert token_shares(mixed, margin, mixed["sampled"]) == pytest.approx(
            expected, abs=0.015
        )
    same_seed_df, other_seed_df = (
        mix(profile.repartition(5), targets, 0.3, seed).where("sampled")
        for seed in (0, 1)
    )
    assert (
        rows(other_seed_df, "doc_id")
        != rows(same_seed_df, "doc_id")
        == [(doc_id,) for doc_id in mixed["doc_id"][mixed["sampled"]]]
    )


def test_fully_samples_rare_category_and_excludes_unlisted_category(table_of):
    profile = table_of(
        doc_id=[1, 2, 3], source=["web", "books", "spam"], n_tokens=[900, 50, 50]
    )
    mixed = mix(profile, {"source": {"web": 1, "books": 1, "absent": 1}}, 0.5)
    assert rows(mixed, "doc_id", "probability") == [
        (1, pytest.approx(0.5)),
        (2, pytest.approx(1)),
        (3, 0),
    ]


def test_warns_on_infeasible_marginal_targets(table_of):
    profile = table_of(
        doc_id=[1, 2], source=["web", "books"], lang=["en", "fr"], n_tokens=[100, 100]
    )
    with pytest.warns(UserWarning, match="cannot all be met"):
        calibration = calibrate(
            profile, {"source": {"web": 3, "books": 1}, "lang": tempered_target(0)}, 0.2
        )
    assert calibration.gap == pytest.approx(0.25)


def test_nulls_and_conflicting_columns_pass_through(table_of):
    conflicting_cols = dict.fromkeys(
        ("cell", "row", "draw", "odd.name", "sampled"), ["x"] * 3
    )
    profile = table_of(
        doc_id=[1, 1, None],
        source=["web", "web", None],
        n_tokens=[5, 5, None],
        **conflicting_cols,
    )
    mixed = mix(profile, {"source": {"web": 1, "unknown": 1}}, 1)
    assert rows(mixed) == [
        (None, None, None, *"xxxx", 1, True),
        *[(1, "web", 5, *"xxxx", 1, True)] * 2,
    ]


def test_profile_counts_words_and_assigns_topic_by_keyword(docs_of):
    texts = {
        **make_edge_case_corpus(),
        100: "Harbours, HARBOURS and lanterns",
        101: "harbours",
        102: "a few short words",
    }
    profile = profile_documents(docs_of(texts, (101, "harbours"), (None, "no id")))
    actual = {row.doc_id: (row.n_tokens, row.topic) for row in profile.collect()}
    assert profile.count() == len(texts) + 1 and actual[2**62][0] == 180_000
    assert actual[100] == (4, actual[101][1]) and actual[101][1] is not None
    assert [actual[doc_id] for doc_id in (-3, -2, -1, 102)] == [
        (0, None),
        (0, None),
        (0, None),
        (4, None),
    ]


def test_source_mix_rebalances_to_tempered_shares(spark, large_sample_dir):
    mixed = jobs.source_mix(spark, large_sample_dir).toArrow().to_pandas()
    assert len(mixed) == 10_000
    for margin in jobs.MIX_TARGETS:
        sqrt_shares = {
            name: share**0.5 for name, share in token_shares(mixed, margin, 1).items()
        }
        expected = {
            name: sqrt_share / sum(sqrt_shares.values())
            for name, sqrt_share in sqrt_shares.items()
        }
        assert token_shares(mixed, margin, mixed["probability"]) == pytest.approx(
            expected, abs=0.005
        )


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: ""}], ids=["no documents", "no tokens"]
)
def test_samples_nothing_when_corpus_has_no_tokens(docs_of, texts):
    mixed = mix(profile_documents(docs_of(texts)), jobs.MIX_TARGETS, 0.5)
    assert rows(mixed, "doc_id", "sampled") == [(doc_id, False) for doc_id in texts]
