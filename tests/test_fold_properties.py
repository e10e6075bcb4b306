"""Properties of fold-and-attach, checked against plain Python on generated tables with nulls and repeats."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakefold.operators.sets import attach_sets, fold_by_kind, fold_sets

keys = st.one_of(st.none(), st.integers(0, 4))
values = st.one_of(st.none(), st.sampled_from(["", "a", "A", "b", " b"]))
main_rows = st.lists(st.tuples(keys, st.sampled_from(["x", "y"])), max_size=8)
lookup_rows = st.lists(st.tuples(keys, values, values), max_size=12)


def expected(main, lookup):
    folded = {}
    for k, p, q in lookup:
        if k is None or p is None or q is None:
            continue
        ps, qs = folded.setdefault(k, (set(), set()))
        ps.add(p)
        qs.add(q)
    out = []
    for k, tag in main:
        ps, qs = folded.get(k, (set(), set())) if k is not None else (set(), set())
        out.append((k, tag, sorted(ps), sorted(qs)))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(main=main_rows, lookup=lookup_rows, parts=st.integers(1, 4))
def test_fold_attach_matches_python(spark, main, lookup, parts):
    m = spark.createDataFrame(main, "k long, tag string").repartition(parts)
    lk = spark.createDataFrame(lookup, "k long, p string, q string").repartition(parts)
    got = attach_sets(m, fold_sets(lk, ["k"]), ["k"])
    rows = sorted(((r.k, r.tag, list(r.p), list(r.q)) for r in got.collect()), key=repr)
    assert rows == expected(main, lookup)
    assert got.count() == len(main)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lookup=st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["c1", "c2", "c3"]), values), max_size=12))
def test_one_pass_fold_equals_separate_lookups(spark, lookup):
    facts = spark.createDataFrame(lookup, "k long, kind string, value string")
    fused = {r.k: (list(r.s1), list(r.s2)) for r in
             fold_by_kind(facts, ["k"], {"c1": "s1", "c2": "s2"}).collect()}
    separate = {}
    for kind, col in (("c1", 0), ("c2", 1)):
        one = fold_sets(facts.where(f"kind = '{kind}'").select("k", "value"), ["k"])
        for r in one.collect():
            separate.setdefault(r.k, ([], []))[col].extend(r.value)
    for k in separate:
        assert fused[k] == separate[k]
    assert all(k in separate or v == ([], []) for k, v in fused.items())
