"""Cascading deletes along the shop's foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.contracts import SOURCES


def _children_of(contracts: dict) -> list:
    """Tables in an order where every parent comes before its children."""
    done, order = set(), []
    pending = list(contracts)
    while pending:
        progressed = False
        for name in list(pending):
            parents = {r.parent for r in contracts[name].references if r.parent != name}
            if parents <= done | (parents - set(contracts)):
                order.append(name)
                done.add(name)
                pending.remove(name)
                progressed = True
        if not progressed:
            raise ValueError(f"reference cycle among {pending}")
    return order


def reference_levels(contracts: dict) -> list:
    """Tables grouped by depth in the foreign-key graph: parents' levels come first.

    Tables of one level do not reference each other, so their work can run
    side by side.
    """
    level = {}
    for name in _children_of(contracts):
        parents = [r.parent for r in contracts[name].references if r.parent in contracts]
        level[name] = 1 + max((level[p] for p in parents), default=-1)
    return [[n for n in level if level[n] == i] for i in range(max(level.values(), default=-1) + 1)]


def deleted_keys(tables: dict, table: str, keys: DataFrame, contracts: dict = SOURCES,
                 materialize=None) -> dict:
    """Primary keys removed from each table when ``keys`` of ``table`` are deleted.

    The foreign-key graph has no cycles, so visiting tables parents-first reaches
    the fixpoint in one pass: a row goes when any foreign key holds a deleted
    parent key. Each table's deleted set is found with semi joins and may be
    passed through ``materialize`` (for example a write and read-back) before
    its children use it, so the children never recompute it.
    """
    gone = {}
    for name in _children_of(contracts):
        contract = contracts[name]
        df = tables[name]
        parts = []
        if name == table:
            parts.append(df.join(keys.select(F.col(keys.columns[0]).alias(contract.key)),
                                 contract.key, "left_semi"))
        for ref in contract.references:
            if ref.parent in gone:
                parent = gone[ref.parent].select(F.col("row_key").alias("_gone_key"))
                parts.append(df.where(F.col(ref.column).isNotNull())
                             .join(parent, F.col(ref.column) == F.col("_gone_key"), "left_semi"))
        if not parts:
            continue
        hit = reduce(lambda a, b: a.unionByName(b), [p.select(F.col(contract.key).alias("row_key"))
                                                      for p in parts]).distinct()
        gone[name] = materialize(name, hit) if materialize else hit
    return gone


def cascade_delete(tables: dict, table: str, keys: DataFrame, contracts: dict = SOURCES,
                   materialize=None) -> tuple:
    """(deleted, survivors): deleted rows as (table_name, row_key) and each table without them."""
    gone = deleted_keys(tables, table, keys, contracts, materialize)
    deleted = reduce(lambda a, b: a.unionByName(b),
                     [g.select(F.lit(n).alias("table_name"), F.col("row_key").cast("long").alias("row_key"))
                      for n, g in gone.items()])
    survivors = {}
    for name, df in tables.items():
        if name in gone:
            key = contracts[name].key
            survivors[name] = df.join(gone[name].select(F.col("row_key").alias(key)), key, "left_anti")
        else:
            survivors[name] = df
    return deleted, survivors
