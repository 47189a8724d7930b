"""Document fingerprints and the search for near ones. All texts are made up."""

import random
from math import cos, pi

import pytest
from pyspark.sql import functions as F

from clinical_lake.llm import fingerprints as prints

TEXTS = [None, "", " \n", "a", "A", "one two", "one  TWO", "x" * 5000, "日本語の文章です。" * 30, "日本語の文章です。" * 30 + "終", "é " * 9, "word " * 20_000]


def _differing(a, b):
    return (int(a, 16) ^ int(b, 16)).bit_count()


def test_fingerprint_column(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").withColumn("print", prints.fingerprint_of(F.col("text")))
    found = {r.id: r["print"] for r in rows.collect()}
    assert found == {i: prints.fingerprint(t or "").tobytes().hex() for i, t in enumerate(TEXTS)}
    assert found[0] == found[1] == found[2] == "0" * 64 and found[3] == found[4] and found[5] == found[6]
    assert _differing(found[8], found[9]) < 40 < _differing(found[7], found[8])  # also where no space parts the words


def test_likeness_follows_the_shared_part(spark):
    draw = random.Random(4)
    words = [f"w{draw.randrange(5000)}" for _ in range(1500)]
    others = [f"w{draw.randrange(5000)}" for _ in range(1500)]
    mixed = [" ".join(words[: 1500 - n] + others[:n]) for n in (0, 150, 750, 1500)]
    rows = spark.createDataFrame([(i, mixed[0], t) for i, t in enumerate(mixed)], "id int, a string, b string")
    a, b = prints.fingerprint_of(F.col("a")), prints.fingerprint_of(F.col("b"))
    rows = rows.select("id", a.alias("a"), b.alias("b")).withColumn("near", prints.likeness(F.col("a"), F.col("b")))
    found = [r for r in rows.orderBy("id").collect()]
    assert [r.near for r in found] == [pytest.approx(max(0, cos(pi * _differing(r.a, r.b) / 256)), abs=1e-9) for r in found]
    assert found[0].near == 1 and found[1].near > 0.8 > found[2].near > 0.3 > found[3].near


@pytest.mark.parametrize(("radius", "agreeing"), [(0, 1), (7, 1), (5, 2)])
def test_search_finds_every_print_within_the_radius(spark, radius, agreeing):
    draw = random.Random(radius)
    seeds = [draw.getrandbits(256) for _ in range(20)]
    values = [s ^ sum(1 << b for b in draw.sample(range(256), draw.randint(0, 9))) for s in seeds for _ in range(15)] + seeds + [seeds[0]] * 50
    rows = spark.createDataFrame([(i, f"{v:064x}", "other") for i, v in enumerate(values)], "id int, fingerprint string, query string").drop("query")
    found = prints.within_radius(rows.where("id % 10 = 0"), rows, radius, agreeing)
    want = {(f"{a:064x}", f"{b:064x}") for a in values[::10] for b in values if (a ^ b).bit_count() <= radius}
    assert sorted(map(tuple, found.collect())) == sorted(want)
    near = {r.id: r.near_copies for r in prints.near_copies(rows, radius, F.col("id") % 10 == 0).collect()}
    assert near == {i: None if i % 10 else sum((v ^ w).bit_count() <= radius for w in values) - 1 for i, v in enumerate(values)}
    assert prints.near_copies(rows.limit(0), radius, F.col("id") % 10 == 0).count() == 0
