"""Find broken event rows before a study starts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import write_table
from ..sources.tables import DOMAINS, Cdm, Domain
from .joins import spread
from .lookups import broadcast_bounded

CHECKS = ("repeated", "unknown_person", "unknown_concept", "no_start", "before_birth", "end_before_start")


def _checks_of(d: Domain) -> list[str]:
    return [c for c in CHECKS if c != "end_before_start" or d.end_col]


def failing_events(cdm: Cdm, d: Domain) -> DataFrame:
    """``table_name, check_name, event_id``: each event of a domain with every check it fails. An event stored several times fails a
    check if any copy does."""
    people = cdm.table("person").groupBy("person_id").agg(F.max("year_of_birth").alias("born"), F.lit(True).alias("known_person"))
    concepts = broadcast_bounded(cdm.table("concept").select(F.col("concept_id").alias(d.concept_col), F.lit(True).alias("known_concept")).distinct())
    start = F.col(d.start_col)
    failed = {
        "unknown_person": F.col("known_person").isNull(), "unknown_concept": F.col("known_concept").isNull(), "no_start": start.isNull(),
        "before_birth": F.year(start) < F.col("born"), "end_before_start": F.col(d.end_col) < start if d.end_col else F.lit(False)}
    columns = [c for c in (d.id_col, "person_id", d.concept_col, d.start_col, d.end_col) if c]
    checked = (cdm.table(d.table).select(*columns).join(people, "person_id", "left").join(concepts, d.concept_col, "left")
               .select(F.col(d.id_col).alias("event_id"), *[F.coalesce(c, F.lit(False)).alias(name) for name, c in failed.items()]))
    events = (spread(checked, "event_id", cdm.table(d.table).count()).groupBy("event_id")
              .agg((F.count(F.lit(1)) > 1).alias("repeated"), *[F.max(name).alias(name) for name in failed]))
    names = F.array_compact(F.array(*[F.when(F.col(c), c) for c in _checks_of(d)]))
    return events.select(F.lit(d.table).alias("table_name"), F.explode(names).alias("check_name"), "event_id")


def quality_report(cdm: Cdm, path: str) -> DataFrame:
    """Check all event tables, write the failing events as a table at ``path``, and count them: ``table_name, check_name, n_events,
    n_failed``, a row per table and check, zeros included. Events are distinct ids."""
    domains = list(DOMAINS.values())
    version = write_table(reduce(DataFrame.unionByName, [failing_events(cdm, d) for d in domains]), path, ["table_name"])
    failing = cdm.spark.read.schema("check_name string, event_id bigint, table_name string").parquet(version)
    sizes = reduce(DataFrame.unionByName, [
        spread(cdm.table(d.table).select(d.id_col), d.id_col, cdm.table(d.table).count())
        .agg(F.count_distinct(d.id_col).alias("n_events")).select(F.lit(d.table).alias("table_name"), "n_events") for d in domains])
    listed = cdm.spark.createDataFrame([(d.table, c) for d in domains for c in _checks_of(d)], "table_name string, check_name string")
    counts = failing.groupBy("table_name", "check_name").agg(F.count(F.lit(1)).alias("n_failed"))
    return (listed.join(sizes, "table_name").join(counts, ["table_name", "check_name"], "left")
            .select("table_name", "check_name", "n_events", F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed")))
