"""The equi-join plans of the picture joins against brute force, on random small inputs."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from toolmerge import schemas
from toolmerge.operators import joins

WORDS = st.text(alphabet="ab_ .", min_size=0, max_size=5)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    types=st.lists(st.one_of(st.none(), WORDS), min_size=1, max_size=5),
    labels=st.lists(WORDS, min_size=0, max_size=4, unique=True),
)
def test_type_pictures_equal_a_contains_join(spark, types, labels):
    images = spark.createDataFrame(
        [(f"file:///lib/{name}.png", 1, 1, 3, 16, b"x") for name in labels], schemas.PICTURES
    )
    entries = spark.createDataFrame(list(enumerate(types)), "position int, tool_type string")
    got = Counter((r.position, r.image_label) for r in joins.attach_type_pictures(entries, images).collect())
    expected = Counter()
    for pos, t in enumerate(types):
        found = [f"{n}.png".replace("_", " ") for n in labels if t is not None and t in f"{n}.png".replace("_", " ")]
        for label in found or [None]:
            expected[(pos, label)] += 1
    assert got == expected


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    files=st.lists(st.lists(st.sampled_from(["a.jpg", "b.jpg", "ab.jpg", "c d.jpg"]), max_size=3), min_size=1, max_size=4),
    pictures=st.lists(st.sampled_from(["a.jpg", "b.jpg", "ab.jpg", "c d.jpg", "x.jpg"]), unique=True, max_size=4),
)
def test_file_pictures_equal_an_exact_name_join(spark, files, pictures):
    facts = spark.createDataFrame(
        [(f"/f{i}", names) for i, names in enumerate(files)], "path string, picture_names array<string>"
    )
    pics = spark.createDataFrame([(f"hdfs://nn/p/{n}", 1, 1, 3, 16, b"x") for n in pictures], schemas.PICTURES)
    got = Counter((r.path, r.image_name) for r in joins.attach_pictures(facts, pics).collect())
    expected = Counter()
    for i, names in enumerate(files):
        found = [n for n in dict.fromkeys(names) if n in pictures]
        for n in found or [None]:
            expected[(f"/f{i}", n)] += 1
    assert got == expected
