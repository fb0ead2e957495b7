"""Plans of the corpus operators that hold for large tables, on small input."""

import pytest

from songlytics.llm import embedding_duplicates, simhash


@pytest.fixture
def plans(monkeypatch):
    """The plans of all tables that an operator writes on its way."""
    seen = []
    for module in (embedding_duplicates, simhash):
        def write(df, purpose, real=module.materialize):
            seen.append(df._jdf.queryExecution().executedPlan().toString())
            return real(df, purpose)
        monkeypatch.setattr(module, "materialize", write)
    return seen


def test_linked_embeddings_are_not_broadcast(spark, plans):
    # Made-up vectors: two that point nearly the same way, one that doesn't.
    rows = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, [0.0, 1.0], 0)],
                                 "vec_id long, embedding array<float>, label int")
    linked = embedding_duplicates.link_embeddings(rows)
    plans.append(linked._jdf.queryExecution().executedPlan().toString())
    assert sorted(map(tuple, linked.collect())) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)]
    assert "SortMergeJoin" in "".join(plans) and "Broadcast" not in "".join(plans)


def test_keys_of_fingerprints_are_made_by_as_many_tasks_as_they_need(spark, plans, monkeypatch):
    monkeypatch.setattr(simhash, "PRINTS_PER_TASK", 3, raising=False)
    # Made-up fingerprints: a chain of two steps, and one far from all.
    points = spark.createDataFrame([(0,), (15,), (255,), (-1,)], "fingerprint long")
    groups = simhash.group_fingerprints(points)
    assert sorted(map(tuple, groups.collect())) == [(0, 0), (15, 0), (255, 0)]
    assert any("hashpartitioning(fingerprint" in p and ", 2), REPARTITION_BY_NUM" in p for p in plans)


def test_fingerprints_of_one_group_are_not_compared_again(spark, plans):
    # Made-up fingerprints: near copies of 2**40, linked in chains too, and a smaller one that shares their keys.
    copies = [2**40 + sum(1 << b for b in bits) for bits in ((), (1,), (1, 2, 3, 4, 5), (1, 2, 3), (50, 51, 52, 53))]
    points = spark.createDataFrame([(p,) for p in (*copies, 2**40 ^ 0b111111 << 36)], "fingerprint long")
    groups = {r["fingerprint"]: r["group"] for r in simhash.group_fingerprints(points).collect()}
    assert groups == dict.fromkeys(copies, 2**40)
    compared = [line for p in plans for line in p.splitlines() if "Join [key" in line and "bit_count" in line]
    assert compared and all("NOT (own" in line for line in compared)


def test_copies_are_dropped_without_a_broadcast(spark, plans):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "v w x y z")], "doc_id long, text string")
    kept = simhash.keep_one_of_each(docs)
    plans.append(kept._jdf.queryExecution().executedPlan().toString())
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
    assert "SortMergeJoin" in plans[-1] and "Broadcast" not in "".join(plans)
