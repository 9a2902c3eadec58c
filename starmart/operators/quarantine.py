"""Quarantine: set aside source rows that break constraints, with their reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.contracts import SOURCES, Contract
from starmart.operators.cascade import reference_levels
from starmart.operators.quality import row_rule_columns

REJECT_COLUMNS = ["table_name", "row_key", "reasons"]


def flagged_schema(contract: Contract) -> T.StructType:
    """The contract's columns plus ``reasons`` and ``outcome`` ('clean' or 'rejected')."""
    return T.StructType(list(contract.schema.fields) + [
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("outcome", T.StringType())])


def _repeated_keys(df: DataFrame, contract: Contract) -> DataFrame:
    """Primary keys of several rows; copies of one row, where the table may hold them, count as one."""
    rows = df.where(F.col(contract.key).isNotNull()).groupBy(contract.key)
    if not contract.copies:
        return rows.count().where("count > 1")
    # A hash skips nulls, so it also takes in where they are.
    content = F.xxhash64(*contract.column_names, *[F.col(c).isNull() for c in contract.column_names])
    return rows.agg(F.min(content).alias("low"), F.max(content).alias("high")).where("low <> high")


def _repeats_marked(df: DataFrame, contract: Contract, source: DataFrame) -> DataFrame:
    """``df`` with ``_repeat``: true for all but the first of several rows sharing a primary key.

    The oldest row counts as the first. Keys hardly ever repeat, so they are counted alone,
    and rows are ordered by key only if some do. ``source`` has the rows of ``df``, perhaps with copies.
    """
    key = contract.key
    if _repeated_keys(source, contract).isEmpty():
        return df.withColumn("_repeat", F.lit(False))
    age = [c for c in ("created_at", "updated_at") if c in df.columns]
    order = Window.partitionBy(key).orderBy(*age, *[c for c in contract.column_names if c not in (key, *age)])
    return df.withColumn("_repeat", F.col(key).isNotNull() & (F.row_number().over(order) > 1))


def flag_rows(df: DataFrame, contract: Contract, parents: dict, among: DataFrame | None = None,
              source: DataFrame | None = None) -> DataFrame:
    """Every row of ``df`` with the sorted list of rules it breaks and its outcome.

    Unique values are compared with those of ``among``, by default of ``df`` itself. ``source`` may
    give the same rows with copies, which is cheaper to count keys in.

    ``parents`` maps a parent table name to its status table (key, rejected),
    one row per parent row. One left join per foreign key against that compact
    table tells both whether the parent exists (``references:COL``) and whether
    it was rejected (``parent_rejected:COL``), so the table is scanned once and
    never anti-joined rule by rule. A unique key is checked by joining the
    lowest primary key of each value held more than once.
    """
    key = contract.key
    joined = _repeats_marked(df, contract, df if source is None else source)
    rules = [*row_rule_columns(contract), F.when(F.col("_repeat"), F.lit(f"unique:{key}"))]
    for i, ref in enumerate(contract.references):
        if ref.parent not in parents:
            continue
        pk, rej = f"_p{i}_key", f"_p{i}_rejected"
        status = parents[ref.parent].select(F.col("key").alias(pk), F.col("rejected").alias(rej))
        joined = joined.join(status, joined[ref.column] == status[pk], "left")
        rules.append(F.when(F.col(ref.column).isNotNull() & F.col(pk).isNull(),
                            F.lit(f"references:{ref.column}")))
        rules.append(F.when(F.col(rej), F.lit(f"parent_rejected:{ref.column}")))
    for i, cols in enumerate(contract.uniques):
        cols = list(cols)
        first = f"_u{i}_first"
        nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        firsts = ((df if among is None else among).where(nonnull).groupBy(*cols)
                  .agg(F.min(key).alias(first), F.count(F.lit(1)).alias("_n"))
                  .where("_n > 1").drop("_n"))
        renamed = firsts.select(*[F.col(c).alias(f"_u{i}_{c}") for c in cols], first)
        cond = reduce(lambda a, b: a & b, [joined[c] == renamed[f"_u{i}_{c}"] for c in cols])
        joined = joined.join(renamed, cond, "left")
        rules.append(F.when(F.col(key) > F.col(first), F.lit("unique:" + ",".join(cols))))
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*rules))))
    return joined.select(
        *contract.column_names,
        reasons.alias("reasons"),
        F.when(F.size(reasons) > 0, F.lit("rejected")).otherwise(F.lit("clean")).alias("outcome"))


def parent_status(flagged: DataFrame, contract: Contract) -> DataFrame:
    """(key, rejected), one row per key: rejected when no row of that key is clean."""
    return (flagged.groupBy(F.col(contract.key).alias("key"))
            .agg(F.min(F.col("outcome") == "rejected").alias("rejected")))


def quarantine(tables: dict, contracts: dict = SOURCES, materialize=None, run_level=None) -> tuple:
    """(clean, rejects): each table without its rejected rows, and the rejects with reasons.

    A row is rejected when it leaves a required value empty, holds a value
    that is too wide or outside its domain, has a line total too large for the
    money type, points at a missing parent, repeats a unique value of a row
    with a lower key, or points at a rejected parent (``parent_rejected:COL``).
    Tables are visited parents first, so rejection follows the references down
    in one pass. Re-sent copies of a row count as one row.

    ``materialize(name, flagged)`` should write each table's flagged rows
    (partitioned by outcome) and return a scan of them, so each table is
    computed once and its children read its status from the files.
    ``run_level({name: callable})`` may run the materializations of one level
    of the foreign-key graph side by side; by default they run one by one.
    """
    present = {n: c for n, c in contracts.items() if n in tables}
    parents, clean, rejects = {}, {}, []
    for level in reference_levels(present):
        flagged = {}
        for name in level:
            contract = present[name]
            source = tables[name].select(*contract.column_names)
            df = source.distinct() if contract.copies else source
            flagged[name] = flag_rows(df, contract, parents, source=source)
        if materialize is not None:
            jobs = {name: (lambda n=name: materialize(n, flagged[n])) for name in level}
            flagged = run_level(jobs) if run_level else {n: fn() for n, fn in jobs.items()}
        for name in level:
            contract, done = present[name], flagged[name]
            parents[name] = parent_status(done, contract)
            clean[name] = done.where(F.col("outcome") == "clean").select(*contract.column_names)
            rejects.append(done.where(F.col("outcome") == "rejected")
                           .select(F.lit(name).alias("table_name"),
                                   F.col(contract.key).alias("row_key"), "reasons"))
    return clean, reduce(lambda a, b: a.unionByName(b), rejects)


def judge_again(first: dict, later: dict, materialize, contracts: dict = SOURCES) -> tuple:
    """(clean, verdicts) after a later load: quarantined rows judged again among all rows.

    ``first`` holds the flagged rows of an earlier quarantine and ``later`` the rows that have
    come since, under new keys. Parents go first. Besides rejected and new rows, only clean
    rows are judged whose standing may have changed: those whose parent is no longer clean,
    and those that share a unique value with a new row of a lower key. The others stay as they
    are. ``verdicts`` (table_name, row_key, first_reasons, remaining_reasons) has a row for
    each row that was rejected at first; ``clean`` holds all tables as they now are.
    """
    present = {n: c for n, c in contracts.items() if n in first}
    parents, fallen, clean, verdicts = {}, {}, {}, []
    for name in (n for level in reference_levels(present) for n in level):
        contract, columns = present[name], present[name].column_names
        key = contract.key
        old, new = first[name], later[name].select(*columns)
        new = new.distinct() if contract.copies else new
        stood = old.where("outcome = 'clean'")
        doubtful = [stood.join(fallen[r.parent], F.col(r.column) == F.col("fallen_key"), "left_semi").select(key)
                    for r in contract.references if r.parent in fallen]
        for cols in contract.uniques:
            lowest = new.groupBy(*cols).agg(F.min(key).alias("_lowest"))
            doubtful.append(stood.join(lowest, list(cols)).where(F.col(key) > F.col("_lowest")).select(key))
        settled = stood
        again = old.where("outcome = 'rejected'").select(*columns).unionByName(new)
        if doubtful:
            keys = reduce(DataFrame.unionByName, doubtful).distinct()
            settled = stood.join(keys, key, "left_anti")
            again = again.unionByName(stood.join(keys, key, "left_semi").select(*columns))
        judged = materialize(name, flag_rows(again, contract, parents, among=old.select(*columns).unionByName(new)))

        parents[name] = parent_status(settled.select(key, "outcome").unionByName(judged.select(key, "outcome")), contract)
        rejected = judged.where("outcome = 'rejected'")
        fallen[name] = rejected.join(stood.select(key), key, "left_semi").select(F.col(key).alias("fallen_key"))
        clean[name] = settled.select(*columns).unionByName(judged.where("outcome = 'clean'").select(*columns))
        now = judged.select(F.col(key).alias("row_key"), F.col("reasons").alias("remaining_reasons"))
        verdicts.append(old.where("outcome = 'rejected'")
                        .select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"), F.col("reasons").alias("first_reasons"))
                        .join(now, "row_key").select("table_name", "row_key", "first_reasons", "remaining_reasons"))
    return clean, reduce(DataFrame.unionByName, verdicts)


def read_clean(spark, path: str, contract: Contract) -> DataFrame:
    """The clean rows of a table written by quarantine (its outcome=clean partition)."""
    return (spark.read.schema(flagged_schema(contract)).parquet(path)
            .where(F.col("outcome") == "clean").select(*contract.column_names))
