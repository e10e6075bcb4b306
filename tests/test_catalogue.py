from lakefold.sources.manifest import read_manifest
from tests.oracle import assert_same_rows


def test_manifest_rejects_lines_that_are_not_objects(spark, scratch):
    # made-up manifest lines for the test, including broken ones
    lines = ['{"genome_uuid": "u1", "species": "a", "database_name": "d1", "extra": 5}',
             '{"species": "b", "database_name": "d2"}',
             '{"genome_uuid": "u3", "species": ',
             '[1, 2]',
             '{"species": "a"} xyz',
             '{"species": "a"}] xyz',
             '{"species": "a"}, {"species": "b"}',
             '',
             '{"genome_uuid": "u4", "species": "c", "database_name": "d3"}']
    path = f"{scratch}/manifest.jsonl"
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    rows = [tuple(r) for r in read_manifest(spark, path, f"{scratch}/rejected").collect()]
    assert sorted(rows, key=str) == sorted([("u1", "a", "d1"), ("u4", "c", "d3"), (None, "b", "d2")], key=str)
    rejected = sorted(r.value for r in spark.read.text(f"{scratch}/rejected").collect())
    assert rejected == sorted(x for x in lines if x and "xyz" in x or x in (
        '{"genome_uuid": "u3", "species": ', '[1, 2]', '{"species": "a"}, {"species": "b"}'))
