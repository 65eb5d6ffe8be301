"""Tests that operators return the same rows when executor state is lost during execution."""

from __future__ import annotations

import pytest

from forgepulse.llm import queries
from tests.support import collect_multiset
from tests.test_recovery import losing_executor_state


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.simhash_classes,
        queries.repeated_passages,
        queries.language_model_scores,
        queries.warc_round_trip,
    ],
)
def test_operator_recovers_from_executor_state_loss(spark, awkward_corpus, query):
    expected = collect_multiset(query(spark, awkward_corpus))
    with losing_executor_state(spark) as lost_state:
        assert collect_multiset(query(spark, awkward_corpus)) == expected
    assert lost_state
