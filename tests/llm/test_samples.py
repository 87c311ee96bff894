"""Test the size-limited sampling used to build classifier training sets."""

from __future__ import annotations

from liftframe.llm.documents import sample_by_hash
from tests.building import make_df


def test_large_duplicate_group_does_not_dominate_sample(spark):
    texts = [(f"text {i}",) for i in range(2_000)]
    first_sampled_row = tuple(
        sample_by_hash(make_df(spark, "text string", texts), 50, "text").first()
    )
    skewed_df = make_df(spark, "text string", texts + [first_sampled_row] * 1_000)
    sample = sample_by_hash(skewed_df, 50, "text").collect()
    assert 40 <= len(set(sample)) == len(sample) <= 50
    assert sample == sample_by_hash(skewed_df.repartition(7), 50, "text").collect()
