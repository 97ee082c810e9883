"""Finding companies that were entered more than once, by probabilistic record linkage.

Records that share a blocking key are compared field by field. Each pair becomes a
pattern of agreements, and only the counts of the patterns, a few thousand at most,
are used to fit how often each field agrees among equal companies (expectation
maximisation). Pairs dealt at random tell how often it agrees among different ones.
No labelled pairs are needed. Pairs that are
more likely equal than not are linked, and records linked to each other are one company.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import reliable_checkpoint

#: Fields that agree or don't, besides the name and the creation date.
FIELDS = ("industry", "employee_count", "billing_country", "billing_state", "account_type", "annual_revenue_usd", "owner_id")
_COMPARED = ("created_at", *FIELDS, "name")
#: Dates this close count as agreeing: a company is often entered again soon.
CREATED_WITHIN_DAYS = 60
_ENDS = 5
#: Records that may share a broad key and still be compared for that alone.
RARE = 20


def plain_name(name: Column) -> Column:
    """Letters and digits of a name in one case, so that spelling habits don't matter."""
    return F.regexp_replace(F.lower(F.upper(name)), r"[^\p{L}\p{N}]+", "")


def blocking_keys(name: Column) -> tuple[Column, Column]:
    """Keys under which two records are compared: broad ones, and narrow ones for values that many share.

    A broad key is an end of the name with the size or the place of the company, which
    survives a typing error elsewhere in the name, or the other fields together,
    which survive a new name. Broad keys with a missing part are left out.

    A narrow key adds all but one of size, place, industry and date, so one of them may
    differ; a missing value is like any other there if at least two are known. Dates
    count by overlapping periods, of which close dates share at least one.
    """
    first, last = F.left(name, F.lit(_ENDS)), F.right(name, F.lit(_ENDS))
    size, industry = F.col("employee_count"), F.col("industry")
    place = F.when(F.coalesce("billing_country", "billing_state").isNotNull(), F.concat_ws("/", "billing_country", "billing_state"))
    day = F.unix_date("created_at")
    periods = [F.floor((day + shift) / (2 * CREATED_WITHIN_DAYS)) for shift in (0, CREATED_WITHIN_DAYS)]

    def hashed(sets: list[list[Column]], least: int | None = None) -> Column:
        keys = []
        for i, parts in enumerate(sets):
            known = sum((p.isNotNull().cast("int") for p in parts), F.lit(0))
            # Hashing skips nulls, so each part is hashed with its position.
            key = F.xxhash64(F.lit(i), *(F.struct(F.lit(j), p) for j, p in enumerate(parts)))
            keys.append(F.when(known >= (least or len(parts)), key))
        return F.array_distinct(F.array_compact(F.array(*keys)))

    broad = [[last, size], [last, place], [first, size], [first, place], [size, industry, place]]
    narrow = [[end, size, place, industry] for end in (first, last)]
    for period in periods:
        narrow += [[end, *two, period] for end in (first, last) for two in ((size, place), (size, industry), (place, industry))]
        narrow.append([size, place, industry, period])
    return hashed(broad), hashed(narrow, least=3)


def _companies(records: DataFrame) -> DataFrame:
    """Each record's id and, as ``company``, all that is compared."""
    return records.withColumn("name", plain_name(F.col("account_name"))).select(
        "record_id", F.struct(*_COMPARED).alias("company"))


def compared_pairs(records: DataFrame) -> DataFrame:
    """Pairs (a, b) of records that share a key, with the agreement of each field and the number of pairs like it.

    Agreement is 0 or 1, for names also 2 (the same but for case and punctuation), and
    -1 where a value is missing. A pair with several keys in common is compared under the
    smallest one only.

    A broad key that more than ``RARE`` records share says little about them: those are
    compared where they share a narrow key. Records without any difference are compared
    as one, which stands for all pairs between them; each is paired with the first of them.
    """
    broad, narrow = blocking_keys(F.col("name"))
    named = _companies(records)
    sides = reliable_checkpoint(named.groupBy("company").agg(F.min("record_id").alias("record_id"), F.count("*").alias("n"))
                                .select("record_id", "n", "company.*").withColumns({"broad": broad, "narrow": narrow}))
    keys = (sides.select("record_id", F.explode("broad").alias("key"), F.lit(True).alias("is_broad"))
            .union(sides.select("record_id", F.explode("narrow"), F.lit(False))))
    shared = keys.groupBy("key").agg(F.count("*").alias("records"), F.first("is_broad").alias("is_broad")).where(
        (F.col("records") > 1) & (~F.col("is_broad") | (F.col("records") <= RARE))).select("key")
    used = keys.join(shared, "key").groupBy("record_id").agg(F.collect_set("key").alias("keys"))
    keyed = reliable_checkpoint(sides.drop("broad", "narrow").join(used, "record_id"))
    a = keyed.select(F.struct(*keyed.columns).alias("a"), F.explode("keys").alias("key"))
    b = keyed.select(F.struct(*keyed.columns).alias("b"), F.explode("keys").alias("key"))
    pairs = a.join(b, "key").where("a.record_id < b.record_id").where(
        F.array_min(F.array_intersect("a.keys", "b.keys")) == F.col("key")).select("a", "b", (F.col("a.n") * F.col("b.n")).alias("n"))
    several = sides.where((F.col("n") > 1) & (F.size("broad") > 0)).select(
        F.col("record_id").alias("first"), "n", F.struct(*_COMPARED).alias("company"))
    return _agreements(pairs.select("a.record_id", "b.record_id", "a", "b", "n")).unionByName(_agreements(
        named.join(several, "company").where("record_id <> first").select(
            "first", "record_id", F.col("company").alias("a"), F.col("company").alias("b"), F.col("n") / 2)))


def _agreements(pairs: DataFrame) -> DataFrame:
    """Ids, agreement of each field and number of ``pairs`` (two ids, the fields of both records, the number)."""
    pairs = pairs.toDF("first_id", "second_id", "a", "b", "pairs")
    edits = 1 + F.floor(F.length("a.name") / 12).cast("int")
    same_name = F.when(F.col("a.name") == F.col("b.name"), 2).when(
        F.levenshtein("a.name", "b.name") <= edits, 1).otherwise(0)

    def agrees(field: str, test: Column) -> Column:
        missing = F.col(f"a.{field}").isNull() | F.col(f"b.{field}").isNull()
        return F.when(missing, -1).otherwise(test.cast("int")).alias(field)

    levels = {c: agrees(c, F.col(f"a.{c}") == F.col(f"b.{c}")) for c in FIELDS}
    # A state lies in one country, so where states are known, the country says nothing more.
    levels["billing_country"] = F.when(levels["billing_state"] >= 0, -1).otherwise(levels["billing_country"]).alias("billing_country")
    return pairs.select(
        F.col("first_id").alias("a"), F.col("second_id").alias("b"), agrees("name", same_name),
        agrees("created_at", F.abs(F.datediff("a.created_at", "b.created_at")) <= CREATED_WITHIN_DAYS),
        *levels.values(), F.col("pairs").cast("double").alias("pairs"))


def coincidences(records: DataFrame) -> DataFrame:
    """Agreements of different companies: some four pairs per record, dealt together by a hash of all they hold."""
    companies = _companies(records).select("company").distinct()
    groups = F.lit(records.count() // 8 + 1)
    dealt = companies.select("company", F.xxhash64("company").alias("h")).withColumn("dealt", F.pmod("h", groups))
    pairs = dealt.toDF("a", "h", "dealt").join(dealt.toDF("b", "other", "dealt"), "dealt").where("h < other")
    return _agreements(pairs.select("h", "other", "a", "b", F.lit(1)))


def _rates(levels: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The logarithm of how often the agreements ``wanted`` occur among ``levels``; missing values say nothing."""
    total = np.zeros(len(wanted))
    for field in range(wanted.shape[1]):
        seen = counts[levels[:, field] >= 0].sum()
        for level in np.unique(wanted[wanted[:, field] >= 0, field]):
            total[wanted[:, field] == level] += np.log((counts[levels[:, field] == level].sum() + 0.1) / (seen + 0.3))
    return total


def match_chances(levels: np.ndarray, counts: np.ndarray, other_levels: np.ndarray | None = None,
                  other_counts: np.ndarray | None = None, all_pairs: float = 0, passes: int = 200) -> np.ndarray:
    """The chance that a pair of each pattern is one company.

    ``levels`` has a row per pattern and a column per field, -1 where a value is
    missing. How often fields agree by coincidence is known from ``other_levels``; how
    often they agree among equal companies is fitted to the patterns. The more pairs
    there are in all, the more must agree to rule out a coincidence. Without ``other_levels``
    the patterns are all pairs there are, and coincidences are fitted to them too. The first
    guess takes pairs for equal that agree in all but one of the fields they have.
    """
    known = levels >= 0
    chance = np.where((levels > 0).sum(1) >= np.maximum(known.sum(1) - 1, 2), 0.9, 0.01)
    if other_levels is not None:
        coincidence = np.log(max(all_pairs, 1)) + _rates(other_levels, other_counts, levels)
    for _ in range(passes):
        equal = counts * chance
        if other_levels is None:
            coincidence = np.log(max((counts - equal).sum(), 1e-9)) + _rates(levels, counts - equal, levels)
        odds = np.log(max(equal.sum(), 1e-9)) + _rates(levels, equal, levels) - coincidence
        new = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        if np.abs(new - chance).max() < 1e-6:
            return new
        chance = new
    return chance


def smallest_linked(links: DataFrame) -> DataFrame:
    """The smallest id reachable over ``links`` (a, b), for every id in them: rows (id, entity_id).

    Every pass hands the smallest id seen so far to all neighbours and then looks up
    what that id has seen itself, so the reach at least doubles along a chain.
    """
    both = reliable_checkpoint(links.select(F.col("a").alias("id"), F.col("b").alias("other"))
                               .union(links.select("b", "a")).distinct())
    seen = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("entity_id"))
    while True:
        seen = reliable_checkpoint(seen)
        near = (both.join(seen.withColumnRenamed("id", "other"), "other").groupBy("id")
                .agg(F.min("entity_id").alias("near")))
        further = seen.select(F.col("id").alias("near"), F.col("entity_id").alias("beyond"))
        new = (seen.join(near, "id").withColumn("near", F.least("near", "entity_id")).join(further, "near")
               .select("id", F.col("beyond").alias("entity_id"), (F.col("beyond") < F.col("entity_id")).alias("moved")))
        new = reliable_checkpoint(new)
        if not new.where("moved").take(1):
            return seen
        seen = new.select("id", "entity_id")


def duplicate_accounts(records: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """Records (record_id and the fields of an account) with the lowest record_id of their company as ``entity_id``.

    Ids and row order play no part in the matching. A record without a duplicate is its own company.
    """
    pairs = reliable_checkpoint(compared_pairs(records))
    fields = pairs.columns[2:-1]
    patterns, others = (p.groupBy(*fields).agg(F.sum("pairs").alias("pairs")).toPandas() for p in (pairs, coincidences(records)))
    known = [values for p in (patterns, others) for values in (p[fields].to_numpy(), p["pairs"].to_numpy(float))]
    patterns["chance"] = match_chances(*known, records.count() ** 2 / 2) if len(patterns) else 0.0
    matching = patterns.loc[patterns["chance"] >= least_chance, fields]
    spark = records.sparkSession
    likely = spark.createDataFrame(matching.values.tolist(), ", ".join(f"{c} int" for c in fields))
    linked = smallest_linked(pairs.join(F.broadcast(likely), fields, "left_semi"))  # at most every pattern there is
    return records.select("record_id").join(linked.withColumnRenamed("id", "record_id"), "record_id", "left").select(
        "record_id", F.coalesce("entity_id", "record_id").alias("entity_id"))
