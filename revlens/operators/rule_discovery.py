"""Discovering the quality rules that tables keep: columns without nulls, keys and foreign keys.

Keys are sets of columns in which no two rows agree. Instead of testing every set,
the search learns from pairs of rows: a key must hold a column in which the pair
differs. The smallest sets that do so for all pairs seen are the candidates, and
each is tested on the whole table. A candidate that fails shows a new pair, and the
search goes on with it. When none fails, the candidates are exactly the minimal keys.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import reliable_checkpoint

RULES = ("rule string, table_name string, column_names string, parent_table string, parent_column string, "
         "coverage double")


def minimal_covers(differing: Iterable[frozenset[int]]) -> set[frozenset[int]]:
    """The minimal sets that have an element in common with every one of ``differing``.

    With an empty set among them there is none.
    """
    smallest = []
    for one in sorted(set(differing), key=len):
        if not any(known <= one for known in smallest):
            smallest.append(one)
    covers = {frozenset()}
    for one in smallest:
        kept = {c for c in covers if c & one}
        grown = {c | {column} for c in covers - kept for column in one}
        covers = kept | {g for g in grown if not any(k < g for k in kept) and not any(o < g for o in grown)}
    return covers


def _differences(rows: np.ndarray) -> set[frozenset[int]]:
    """The columns in which pairs of ``rows`` differ, the smallest such sets only."""
    bits = 1 << np.arange(rows.shape[1], dtype=np.int64)
    seen: set[int] = set()
    for i in range(len(rows) - 1):
        seen.update(np.unique((rows[i + 1:] != rows[i]) @ bits).tolist())
    found: list[int] = []
    for mask in sorted(seen, key=int.bit_count):
        if not any(known & mask == known for known in found):
            found.append(mask)
    return {frozenset(i for i in range(rows.shape[1]) if mask >> i & 1) for mask in found}


def minimal_keys(table: DataFrame, columns: list[str], sample_rows: int = 1000) -> list[tuple[str, ...]]:
    """All minimal keys of ``table`` among ``columns`` (without nulls), each in the order of ``columns``.

    The first pairs come from ``sample_rows`` rows; that only saves passes, since every
    candidate is tested on all rows. Values are compared by 64-bit hashes and sets of
    values by two of them. One pair per failed candidate reaches the driver.
    """
    if not columns:
        return []
    hashed = reliable_checkpoint(table.select(F.array(*[F.xxhash64(c) for c in columns]).alias("h")))
    sample = [r["h"] for r in hashed.orderBy(F.xxhash64("h")).limit(sample_rows).collect()]
    if not sample:
        return []
    differing, holding = _differences(np.array(sample, np.int64)), set()
    while True:
        keys = minimal_covers(differing)
        untested = sorted(tuple(sorted(k)) for k in keys - holding if k)
        if frozenset() in keys:  # a single row: any column is a key
            return [(c,) for c in columns] if len(sample) == 1 else []
        if not untested:
            return sorted(tuple(columns[i] for i in sorted(k)) for k in keys)
        sets = F.array(*[F.array(*[F.lit(i) for i in key]) for key in untested])
        values = F.transform(sets, lambda key: F.transform(key, lambda i: F.get("h", i)))
        tested = hashed.select("h", F.posexplode(F.transform(values, lambda v: F.struct(
            F.xxhash64(v).alias("a"), F.xxhash64(F.lit(1), v).alias("b")))).alias("key", "v"))
        agreeing = (tested.groupBy("key", "v").agg(F.count("*").alias("n"), F.min("h").alias("one"), F.max("h").alias("other"))
                    .where("n > 1").groupBy("key").agg(F.min(F.struct("one", "other")).alias("pair")).collect())
        failed = {r["key"] for r in agreeing}
        holding |= {frozenset(key) for i, key in enumerate(untested) if i not in failed}
        differing |= {frozenset(i for i, (x, y) in enumerate(zip(r["pair"]["one"], r["pair"]["other"])) if x != y)
                      for r in agreeing}


def foreign_keys(tables: dict[str, DataFrame], parents: list[tuple[str, str]], least: float = 0.8) -> list[tuple]:
    """Columns whose distinct values occur, to a share of ``least`` or more, in a key column of another table.

    Returns (table, column, parent table, parent column, share). Only columns of one type are compared.
    """
    types = {(name, f.name): f.dataType.simpleString() for name, df in tables.items() for f in df.schema.fields}
    wanted = {types[p] for p in parents}
    columns = [c for c in types if types[c] in wanted]
    if not columns:
        return []
    number = {c: i for i, c in enumerate(columns)}
    values = None
    for name, df in tables.items():
        own = [F.struct(F.lit(number[name, c]).alias("column"), F.lit(types[name, c]).alias("type"), F.col(c).cast("string").alias("value"))
               for c in df.columns if (name, c) in number]
        if own:
            rows = df.select(F.explode(F.array(*own)).alias("v")).select("v.*").where("value is not null").distinct()
            values = rows if values is None else values.unionByName(rows)
    # Which columns hold a value: one short list per value, so columns are compared without joining them in pairs.
    holders = values.groupBy("type", "value").agg(F.collect_set("column").alias("columns"))
    keys = F.array(*[F.lit(number[p]) for p in parents])
    shared = (holders.select(F.explode("columns").alias("child"), F.concat(F.array(F.lit(-1)), F.array_intersect("columns", keys)).alias("p"))
              .select("child", F.explode("p").alias("parent")).groupBy("child", "parent").count().collect())
    counts = {(r["child"], r["parent"]): r["count"] for r in shared}
    return [(*columns[child], *columns[parent], n / counts[child, -1]) for (child, parent), n in counts.items()
            if parent >= 0 and columns[child][0] != columns[parent][0] and n >= least * counts[child, -1]]


def propose_quality_rules(tables: dict[str, DataFrame], least_coverage: float = 0.8) -> DataFrame:
    """Rules that ``tables`` keep: 'not_null' columns, 'unique' minimal keys and 'relationships' to other tables' keys.

    A relationship holds for ``least_coverage`` or more of a column's distinct values;
    the share is its ``coverage``. Tables without rows and columns without values give no rules.
    """
    spark = next(iter(tables.values())).sparkSession
    tables = {name: reliable_checkpoint(df) for name, df in tables.items()}
    rules, parents = [], []
    for name, df in tables.items():
        filled = df.agg(F.count("*").alias("_rows"), *[F.count(c).alias(c) for c in df.columns]).first()
        complete = [c for c in df.columns if filled["_rows"] and filled[c] == filled["_rows"]]
        keys = minimal_keys(df, complete)
        parents += [(name, key[0]) for key in keys if len(key) == 1]
        rules += [("not_null", name, c, None, None, 1.0) for c in complete]
        rules += [("unique", name, ", ".join(key), None, None, 1.0) for key in keys]
    rules += [("relationships", *found) for found in foreign_keys(tables, parents, least_coverage)]
    return spark.createDataFrame(rules, RULES)
