"""Bring the published warehouse up to date from new source rows alone.

An update stages the rows created since the last load and judges them together with the
quarantined ones, so that late parents release their children. From the rows that became
or ceased to be clean it derives the changes to each warehouse table. Only these changes
are written, and one row in ``published`` puts all of them in force at once; until then
readers see the warehouse as it was. A stopped update is simply run again.

Keys that readers may hold stay as they are: new days, leads and devices are numbered
onwards from the highest key ever stored, and the key of a removed row is not used again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.contracts import EXTRACTED, SOURCES, WAREHOUSE
from starmart.operators import warehouse as wh
from starmart.operators.merge import apply_changes
from starmart.operators.quarantine import flagged_schema, judge_again
from starmart.plans import refresh
from starmart.plans.concurrency import run_all
from starmart.plans.star import SOURCE_KEY, STAR_TABLES
from starmart.session import work_folder
from starmart.sources.sinks import read_or_empty


def created_before(time: str) -> Column:
    return F.col("created_at") < F.lit(time).cast("timestamp_ntz")


def created_since(time: str) -> Column:
    """Rows created at or after ``time``, or at an unknown time."""
    return (F.col("created_at") >= F.lit(time).cast("timestamp_ntz")) | F.col("created_at").isNull()


# --- Source rows judged so far -----------------------------------------------------------

def judged_rows(spark: SparkSession, runs: list, name: str) -> DataFrame:
    """Every source row loaded by ``runs`` with the rules it breaks by the newest judgement."""
    contract = SOURCES[name]
    rows = spark.read.schema(flagged_schema(contract)).parquet(runs[0].path("validate", name))
    if len(runs) == 1:
        return rows
    schema = T.StructType([*rows.schema.fields, refresh.CHANGE_FIELDS[0]])
    again = spark.read.schema(schema).parquet(*[r.path("validate", name) for r in runs[1:]])
    return apply_changes(rows, again.withColumn("_removed", F.lit(False)), contract.key)


def _judge(spark: SparkSession, run: refresh.Run, earlier: list) -> tuple:
    """(clean, entered, left): all clean tables, and the rows that became clean or ceased to be.

    Rows that an earlier run loaded, recognised by their keys, are not new.
    """
    contracts = {name: SOURCES[name] for name in EXTRACTED}
    known = {name: judged_rows(spark, earlier, name) for name in EXTRACTED}
    new = {}
    for name, rows in refresh.read_extract(spark, run).items():
        key = contracts[name].key
        # The few staged keys go to the many known rows, not the other way round.
        seen = known[name].join(rows.select(key), key, "left_semi").select(key)
        new[name] = rows.join(seen, key, "left_anti")
    entered, left = {}, {}

    def write(name, flagged):
        key, path = contracts[name].key, run.path("validate", name)
        flagged.withColumn("_version", F.lit(len(earlier)).cast("long")).write.parquet(path)
        judged = spark.read.schema(flagged_schema(contracts[name])).parquet(path)
        stood = known[name].where("outcome = 'clean'").join(judged.select(key), key, "left_semi").select(key)
        entered[name] = judged.where("outcome = 'clean'").join(stood, key, "left_anti")
        left[name] = judged.where("outcome = 'rejected'").join(stood, key, "left_semi")
        return judged

    clean, _ = judge_again(known, new, write, contracts)
    return clean, entered, left


# --- Changes to the warehouse tables -----------------------------------------------------

def _highest_key(spark: SparkSession, runs: list, name: str) -> int:
    """The highest key that the table has ever held, 0 if none."""
    key = WAREHOUSE[name].key
    paths = [runs[0].path("warehouse", name), *[r.path("changes", name) for r in runs[1:]]]
    return spark.read.schema(f"{key} long").parquet(*paths).agg(F.max(key)).first()[0] or 0


def _day_changes(spark: SparkSession, runs: list, orders: DataFrame, entered: DataFrame, left: DataFrame) -> tuple:
    """(new days, keys of days on which no clean order remains)."""
    stored, day = refresh.stored_table(spark, runs, "dim_date"), F.to_date("order_date")
    came = entered.join(F.broadcast(stored.select("date")), day == F.col("date"), "left_anti")
    emptied = left.select(day.alias("date")).distinct()
    kept = orders.select(day.alias("date")).join(emptied, "date", "left_semi").distinct()
    gone = stored.join(emptied, "date", "left_semi").join(kept, "date", "left_anti")
    highest = _highest_key(spark, runs, "dim_date")
    return wh.dim_date(came).withColumn("date_id", F.col("date_id") + highest), gone


def _numbered_changes(spark: SparkSession, runs: list, name: str, rows: DataFrame, left: DataFrame, source_key: str) -> tuple:
    """(``rows`` numbered onwards, stored rows whose source row is in ``left``)."""
    key = WAREHOUSE[name].key
    gone = refresh.stored_table(spark, runs, name).join(left.select(F.col(source_key).alias(SOURCE_KEY)), SOURCE_KEY, "left_semi")
    return rows.withColumn(key, F.col(key) + _highest_key(spark, runs, name)), gone


def _fact_changes(clean: dict, entered: dict, left: dict, dates: DataFrame, grain: str) -> tuple:
    """(current rows of every order touched by a changed order or item, the ids of these orders)."""
    touched = reduce(DataFrame.unionByName, [
        rows[name].where("order_id is not null").select("order_id")
        for rows in (entered, left) for name in ("purchase_orders", "order_items")]).distinct()
    items, orders = (clean[name].join(touched, "order_id", "left_semi") for name in ("order_items", "purchase_orders"))
    build = wh.fact_order_lines if grain == "line" else wh.fact_orders
    return build(items, orders, dates).withColumn(refresh.MONTH, refresh.order_month("order_timestamp")), touched


def _write_changes(spark: SparkSession, run: refresh.Run, version: int, name: str, changes: tuple) -> None:
    """Write a table's changes: its new rows, and a marker for each key whose former rows go."""
    rows, gone = changes
    # A fact at line grain holds several rows an order; they are replaced together.
    markers = gone.select(WAREHOUSE[name].key).withColumn("_removed", F.lit(True))
    path = run.path("changes", name)
    (rows.withColumn("_removed", F.lit(False)).unionByName(markers, allowMissingColumns=True)
     .withColumn("_version", F.lit(version).cast("long")).write.parquet(path))
    refresh._write_counts(spark, {name: spark.read.parquet(path).count()}, run.path("done", name))


# --- Jobs ----------------------------------------------------------------------------------

def update_warehouse(spark: SparkSession, source: str, target: str, since: str) -> DataFrame:
    """Load the source rows created since ``since`` into the published warehouse.

    The tables then equal those of a full refresh over all rows loaded so far, but for
    generated keys. Returns (table_name, row_count), the change rows written for each table;
    loading the same rows again changes nothing. With nothing published yet, all source rows
    are loaded by a full refresh. Rows changed under a key that is already loaded are not
    taken over, and orders linked to devices, or leads and devices read from files, need a
    full refresh.
    """
    current = refresh.current_run(spark, target)
    if current is None:
        return refresh.run_etl(spark, source, target)
    earlier = refresh.lineage(spark, refresh.Run(target.rstrip("/"), current))
    options = {r.name: r.value for r in read_or_empty(spark, earlier[0].path("options"), refresh.OPTIONS).collect()}
    if "files" in options or options.get("device_link", "none") != "none":
        raise ValueError(f"a warehouse refreshed with {options} cannot be updated; run a full refresh")

    run = refresh.new_run(target)
    refresh.record(spark, run, "started")
    with refresh._stage(spark, run, "extract"):
        spark.createDataFrame([(i, r.run_id) for i, r in enumerate(earlier)], refresh.BASED_ON) \
            .coalesce(1).write.parquet(run.path("based_on"))
        refresh.stage_extract(spark, source, run, created_since(since))
    with refresh._stage(spark, run, "transform"):
        clean, entered, left = _judge(spark, run, earlier)
    with refresh._stage(spark, run, "load"):
        _write_all(spark, run, earlier, clean, entered, left, options.get("grain", "first_item"))
        refresh.publish(spark, run)
    refresh.record(spark, run, "finished", status="ok")
    return refresh._published_counts(spark, run)


def _write_all(spark: SparkSession, run: refresh.Run, earlier: list, clean: dict, entered: dict, left: dict, grain: str) -> None:
    version = len(earlier)
    orders, campaigns, hits = "purchase_orders", "campaigns", "web_hits"
    # Orders are dated by the days as they will be, so days come first.
    _write_changes(spark, run, version, "dim_date", _day_changes(spark, earlier, clean[orders], entered[orders], left[orders]))
    dates = refresh.stored_table(spark, [*earlier, run], "dim_date")
    source_key = lambda name: F.col(SOURCES[name].key).alias(SOURCE_KEY)
    changes = {
        "dim_company": lambda: (wh.dim_company(entered["companies"]), left["companies"]),
        "dim_customer": lambda: (wh.dim_customer(entered["end_customers"]), left["end_customers"]),
        "dim_product": lambda: (wh.dim_product(entered["products"]), left["products"]),
        "dim_lead": lambda: _numbered_changes(spark, earlier, "dim_lead", wh.dim_lead(
            wh.campaign_keys(entered[campaigns]), source_key(campaigns)), left[campaigns], SOURCES[campaigns].key),
        "dim_device": lambda: _numbered_changes(spark, earlier, "dim_device", wh.dim_device(
            wh.device_keys(entered[hits]), source_key(hits)), left[hits], SOURCES[hits].key),
        "fact_orders": lambda: _fact_changes(clean, entered, left, dates, grain),
    }
    run_all({name: (lambda n=name: _write_changes(spark, run, version, n, changes[n]())) for name in STAR_TABLES if name in changes})


def run_incremental_refresh(spark: SparkSession, location: str, cutoff: str = "2024-06-01 00:00:00",
                            target: str | None = None) -> DataFrame:
    """Publish the rows created before ``cutoff``, update the warehouse with the others; return its order fact."""
    target = target or work_folder(spark, "warehouse")
    refresh.run_etl(spark, location, target, rows=created_before(cutoff))
    update_warehouse(spark, location, target, cutoff)
    if refresh.current_run(spark, target) is None:
        return spark.createDataFrame([], WAREHOUSE["fact_orders"].schema)
    return refresh.read_warehouse(spark, target)["fact_orders"]
