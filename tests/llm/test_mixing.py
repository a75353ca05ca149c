from collections import Counter

import pytest

from gravamen.llm import mixing, queries
from gravamen.operators import joins
from gravamen.operators.frames import create_local_df
from tests.llm.corpus import stored, with_columns_named
from tests.support import get_physical_plan, records, collect_sorted

SCHEMA = "doc_id long, source string, text string"


def allocate_capped_budget(sizes, weights, budget, max_rate):
    """Allocate the budget by weight, cap sources at ``max_rate`` and redistribute the remainder."""
    targets = {}
    remaining = budget * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        budget_per_weight = remaining / sum(weights[source] for source in uncapped)
        over_cap = [
            s for s in uncapped if budget_per_weight * weights[s] > max_rate * sizes[s]
        ]
        if not over_cap:
            return targets | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        for source in over_cap:
            targets[source] = max_rate * sizes[source]
            remaining -= targets[source]
    return targets


def test_source_mix_meets_per_source_targets(spark, corpus_dir):
    result = queries.source_mix(spark, corpus_dir)
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = records(result)
    documents = stored(corpus_dir, "documents")
    word_counts = {
        doc["doc_id"]: len((doc["text"] or "").encode().split()) for doc in documents
    }
    assert {row["doc_id"]: row["size"] for row in rows} == word_counts

    sizes = Counter()
    for document in documents:
        sizes[document["source"]] += word_counts[document["doc_id"]]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = allocate_capped_budget(
        sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted_sources)}, 1.5, 2
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        base_copies, fraction = divmod(target / sizes[source], 1)
        assert {row["copies"] for row in source_rows} <= {
            base_copies,
            min(base_copies + 1, 2),
        }
        stddev = (
            fraction * (1 - fraction) * sum(row["size"] ** 2 for row in source_rows)
        ) ** 0.5
        assert (
            abs(sum(row["taken"] for row in source_rows) - target) <= 4 * stddev + 1e-6
        )


def test_sampling_follows_rates_regardless_of_partitioning_or_join_strategy(
    spark, monkeypatch
):
    docs = spark.range(6_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, NULL, 'hot') AS source", "'one two' AS text"
    )
    rates = mixing.compute_sampling_rates(
        docs, mixing.named_weights({"hot": 1, None: 2}), budget=0.75
    )
    assert collect_sorted(rates, "source", "rate") == [(None, 1.5), ("hot", 0.375)]
    mixed = collect_sorted(mixing.mix_sources(docs, rates))
    counts = Counter(source for _, source, _ in mixed)
    assert counts == {
        None: pytest.approx(3_000, rel=0.03),
        "hot": pytest.approx(1_500, rel=0.07),
    }
    assert collect_sorted(mixing.mix_sources(docs, rates, seed=1)) != mixed
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert collect_sorted(mixing.mix_sources(docs.repartition(5), rates)) == mixed


def test_cyclic_weights_are_assigned_in_code_point_order(spark):
    sources = ["", "Z", "a", "null", "￿", "😀", None]
    docs = create_local_df(
        spark, [(i, source, "word") for i, source in enumerate(sources)], SCHEMA
    )
    rates = mixing.compute_sampling_rates(docs, mixing.cyclic_weights([3, 1, 2]))
    assert dict(collect_sorted(rates, "source", "weight")) == dict(
        zip(sources, [3, 1, 2, 3, 1, 2, 3])
    )


def test_preserves_edge_case_rows_and_colliding_columns(spark):
    rows = [
        (None, "a", "w " * 200_000),
        (1, "a", None),
        (1, "a", None),
        (2, "wordless", " "),
    ]
    extra_columns = ("copies", "target", "row", "col", "_plan", "_source")
    docs = with_columns_named(
        create_local_df(spark, rows + [(3, "unweighted", "w")], SCHEMA), *extra_columns
    )
    rates = mixing.compute_sampling_rates(
        docs, mixing.named_weights({"a": 1, "wordless": 1}), budget=9
    )
    assert collect_sorted(rates, "source", "target") == [
        ("a", 400_000),
        ("unweighted", 0),
        ("wordless", 0),
    ]
    assert Counter(collect_sorted(mixing.mix_sources(docs, rates))) == {
        rows[0] + extra_columns: 2,
        rows[1] + extra_columns: 4,
    }
    assert set(mixing.assign_copy_counts(docs, rates).columns) == {
        *docs.columns,
        "source_size",
    }


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        mixing.cyclic_weights([1, -1])
