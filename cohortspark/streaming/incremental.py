"""Incremental maintenance of per-person and per-day summaries from arriving event files.

Event tables are read as file streams. Each stream drops repeated deliveries by event id
(stateful de-duplication, no watermark, so a late row is never dropped), joins static
vocabulary or provenance tables, and keeps a running aggregate in the state store. Each
micro-batch's changed keys are merged into a versioned result table by key
(:func:`~cohortspark.sources.store.upsert_table`), so a replayed batch after a failure
rewrites the same rows and the table never holds a partial batch. Restarting from the
same checkpoint folder resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.answers import is_ehr_source
from ..operators.lookups import broadcast_bounded
from ..sources.store import is_folder, read_table, upsert_table
from ..sources.tables import SCHEMAS, Cdm

SPAN_SCHEMA = "person_id bigint, first_date date, last_date date, n bigint"
DAILY_SCHEMA = "group_id bigint, condition_start_date date, n bigint"


def event_stream(spark: SparkSession, folder: str, table: str, file_pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``table`` rows arriving in ``folder`` (files matching ``file_pattern``)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A file stream of the rows of ``<root>/<table>.parquet``, be it a folder of part files
    or a single file."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    if is_folder(spark, path):
        return event_stream(spark, path, table)
    # A stream reads folders; the pattern keeps it to the one file.
    return event_stream(spark, root, table, f"{table}.parquet")


def _run(agg: DataFrame, keys: Sequence[str], out_path: str, checkpoint: str,
         schema: str) -> DataFrame:
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_table(batch, out_path, keys, schema)

    query = (agg.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(merge)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_table(agg.sparkSession, out_path, schema)


def measurement_spans_stream(cdm: Cdm, stream: DataFrame, out_path: str,
                             checkpoint: str) -> DataFrame:
    """Running first and last EHR measurement date and distinct row count per person.

    ``stream`` is a stream of ``measurement`` rows; provenance (``measurement_ext``) is
    static. Returns the stored result table after all available input.
    """
    ehr = cdm.table("measurement_ext").where(is_ehr_source(F.col("src_id"))).select("measurement_id")
    rows = (stream.select("measurement_id", "person_id", "measurement_date")
            .join(ehr, "measurement_id", "inner")
            .dropDuplicates(["measurement_id"]))
    agg = rows.groupBy("person_id").agg(
        F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"),
        F.count(F.lit(1)).alias("n"))
    return _run(agg, ["person_id"], out_path, checkpoint, SPAN_SCHEMA)


def daily_group_counts_stream(cdm: Cdm, stream: DataFrame, groups: Sequence[int], out_path: str,
                              checkpoint: str) -> DataFrame:
    """Running count of distinct new diagnoses per condition group and start date.

    A diagnosis counts under every group in ``groups`` that is an ancestor of its
    concept (``concept_ancestor`` is static); concepts outside every group are absent.
    """
    anc = (cdm.table("concept_ancestor")
           .where(F.col("ancestor_concept_id").isin(list(groups)))
           .select(F.col("ancestor_concept_id").alias("group_id"),
                   F.col("descendant_concept_id").alias("condition_concept_id"))
           .distinct())
    rows = (stream.select("condition_occurrence_id", "condition_concept_id", "condition_start_date")
            .dropDuplicates(["condition_occurrence_id"]))
    agg = (rows.join(broadcast_bounded(anc), "condition_concept_id", "inner")
           .groupBy("group_id", "condition_start_date")
           .agg(F.count(F.lit(1)).alias("n")))
    return _run(agg, ["group_id", "condition_start_date"], out_path, checkpoint, DAILY_SCHEMA)
