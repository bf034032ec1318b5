import pytest

from courierlake.llm import source_mixing as m


def shared(sizes, total_share=1.5, most=2.0):
    """Share by weight again and again until no source exceeds its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), total_share * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total, rest = sum(weight[s] for s in open_), 0.0
        for s in sorted(open_, key=names.index):
            target[s] += left * weight[s] / total
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                rest += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.remove(s)
        left = rest
    return target


@pytest.mark.parametrize(
    "sizes", [{"a": 10, "b": 100, None: 50}, {"a": 7}, {"b": 1000, "a": 3, "ä": 40, "c": 40, "Z": 9}, {"a": 0, "b": 5}]
)
def test_targets_match_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in m.source_targets(table).collect()}
    assert got == pytest.approx(shared(sizes))


def test_every_source_meets_its_target(documents):
    rows = [(i, "w " * (i % 37), None, ["hot", "b", "c", None][max(0, i % 12 - 8)]) for i in range(900)]
    rows += [(1000, None, None, "b"), (1001, "w " * 5000, None, "c")]
    docs = documents(rows)
    got = m.mix_sources(docs).collect()
    assert len(got) == len(rows)
    assert got and sorted(map(str, got)) == sorted(map(str, m.mix_sources(docs.repartition(5)).collect()))
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == int(own[0].target)
        assert sum(r.size for r in own) == own[0].source_size
    assert all(r.taken <= 2 * r.size for r in got)


def test_mixed_documents_are_whole_rows(documents):
    docs = documents([(1, "a b c", "en", "x"), (2, "d e", "en", "x"), (3, None, None, None), (4, "f " * 30, None, "y")])
    mixed = m.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {r.text for r in mixed.collect()} <= {"a b c", "d e", "f " * 30}
    assert m.mixed_documents(documents([])).count() == 0
