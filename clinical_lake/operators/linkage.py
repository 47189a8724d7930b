"""Record linkage: which records describe the same person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinical_lake.functions.dates import date8, valid_date8
from clinical_lake.operators.components import connected_components
from clinical_lake.session import ensure_checkpoint_dir

FIELDS = ["name_1", "name_2", "dob", "phone", "gender"]
NAMES = FIELDS[:2]
# Fields that records of one person agree on, and those that none of them may contradict.
AGREEMENTS = [
    ([*NAMES, "dob"], []),
    ([*NAMES, "phone"], ["dob"]),
    (["dob", "phone"], [*NAMES, "gender"]),
    (NAMES, ["dob", "phone", "gender"]),
]


def _letters(name: Column) -> Column:
    """The letters of a name in alphabetical order, so that swapped ones don't matter."""
    return F.array_join(F.array_sort(F.split(F.regexp_replace(F.upper(name), r"[^\p{L}]", ""), "")), "")


def comparable(records: DataFrame, as_of: str, oldest: int = 125) -> Column:
    """What is compared of each record, as texts in the order of ``FIELDS``;
    empty where the record does not tell.

    Both names count as letters in either order. Birth dates must be real, not
    after ``as_of`` and at most ``oldest`` years before it; phone numbers keep
    their last ten digits and need seven; only F and M tell a gender.
    """
    names = F.array_sort(F.array(_letters(F.col("first_name")), _letters(F.col("last_name"))))
    born = valid_date8(F.coalesce(date8(F.col("dob")), date8(F.substring("dob", 1, 8))))
    last = F.lit(as_of).cast("date")
    digits = F.regexp_replace("phone", "[^0-9]", "")
    gender = F.upper(F.trim("gender"))
    told = [
        names[0],
        names[1],
        F.when(born.between(F.add_months(last, -12 * oldest), last), born.cast("string")),
        F.when(F.length(digits) >= 7, F.right(digits, F.lit(10))),
        F.when(gender.isin("F", "M"), gender),
    ]
    return F.array(*[F.coalesce(value, F.lit("")) for value in told])


def _with_counts(profiles: DataFrame) -> DataFrame:
    """``profiles`` with ``<field>_count``: how many records hold the field's
    value, a name in either place."""
    for fields in (NAMES, ["dob"], ["phone"]):
        values = profiles.select("records", F.explode(F.array(*fields)).alias("value")).where("value <> ''")
        counts = values.groupBy("value").agg(F.sum("records").alias("count")).checkpoint()
        for field in fields:
            profiles = profiles.join(counts.toDF(field, f"{field}_count"), field, "left")
    return profiles


def link_people(records: DataFrame, as_of: str, chance: float = 0.05) -> DataFrame:
    """``records`` with ``person``, a number that the records taken for one
    person share.

    Needs the text columns ``first_name``, ``last_name``, ``dob``, ``gender``
    and ``phone``; others, such as local patient numbers, are kept and never
    compared. Records are linked if they agree on one of the ``AGREEMENTS``, if
    no record that agrees contradicts them, and if their values are rare enough:
    from how often each occurs elsewhere, fewer than ``chance`` other records
    should agree with them by accident. So a rare name can link on its own, and
    a common one only with a birth date or phone number.

    Records that tell too little, though equal, stay persons of their own.

    Equal records are compared once, and a group that agrees is linked to one of
    its members, never pair by pair, so large groups cost no more than their rows.
    """
    ensure_checkpoint_dir(records.sparkSession)
    kept = [F.col(f"`{name}`") for name in records.columns]
    records = records.withColumn("_told", comparable(records, as_of))
    profiles = records.groupBy("_told").agg(F.count("*").alias("records")).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    total = profiles.agg(F.sum("records")).first()[0] or 1
    known = profiles.select("id", "records", *[F.col("_told")[at].alias(field) for at, field in enumerate(FIELDS)])
    keys = []
    for number, (agreed, _) in enumerate(AGREEMENTS):
        told = reduce(Column.__and__, [F.col(field) != "" for field in agreed])
        counts = F.array(*[F.col(f"{field}_count") for field in agreed])
        keys.append(F.when(told, F.struct(F.array(F.lit(str(number)), *agreed).alias("key"), F.lit(number).alias("rule"), counts.alias("counts"))))
    posted = _with_counts(known).select("id", "records", *FIELDS, F.inline(F.array_compact(F.array(*keys)))).checkpoint()

    told = {field: F.when(F.col(field) != "", F.col(field)) for field in FIELDS}
    single = [(F.min(value).eqNullSafe(F.max(value))).alias(f"{field}_single") for field, value in told.items()]
    groups = posted.groupBy("key", "rule").agg(
        F.min("id").alias("first"), F.sum("records").alias("records"), F.first("counts").alias("counts"), *single
    )
    elsewhere = F.aggregate("counts", F.lit(float(total)), lambda product, count: product * (count - F.col("records")) / total)
    agree = F.lit(False)
    for number, (_, open_fields) in enumerate(AGREEMENTS):
        agree = agree | reduce(Column.__and__, [F.col(f"{field}_single") for field in open_fields], F.col("rule") == number)
    linked = groups.where((F.col("records") > 1) & agree & (elsewhere < chance)).select("key", "first").checkpoint()
    links = posted.join(linked, "key").select(F.col("id").alias("a"), F.col("first").alias("b")).checkpoint()
    roots = connected_components(links).toDF("id", "root")
    people = links.select(F.col("a").alias("id")).distinct().join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("person"))
    people = profiles.join(people, "id").select("_told", "person").checkpoint()
    alone = -1 - F.monotonically_increasing_id()
    return records.withColumn("_alone", alone).join(people, "_told", "left").select(*kept, F.coalesce("person", "_alone").alias("person"))
