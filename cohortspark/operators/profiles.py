"""Lab value profiles: counts, ranges, moments and quantiles per measurement concept.

All are grouped aggregations with partial (map-side) aggregation. Exact quantiles count
rows per distinct value first and spread each concept's sorted values over range
partitions, so neither raw rows nor one concept's values are ever held by one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import Cdm
from .lookups import broadcast_bounded
from .scans import range_chunks


def _lab_rows(cdm: Cdm, name_pattern: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(rows, labs, units)``: measurement rows of the labs whose name matches
    ``name_pattern`` ignoring case, with a unit and their ``source``; the lab names; and
    the unit names. ``source`` is ``PPI`` for provenance exactly ``PPI/PM``, else ``EHR``
    (also when the provenance is missing)."""
    concept = cdm.table("concept")
    labs = broadcast_bounded(concept.where(F.col("concept_name").rlike(f"(?i){name_pattern}"))
                             .select(F.col("concept_id").alias("measurement_concept_id"),
                                     "concept_name"))
    units = broadcast_bounded(concept.select(
        F.col("concept_id").alias("unit_concept_id"), F.col("concept_name").alias("unit_name")))
    ext = cdm.table("measurement_ext").where(F.col("src_id") == "PPI/PM").select(
        "measurement_id", F.lit(True).alias("__ppi"))
    m = (cdm.table("measurement")
         .join(labs.select("measurement_concept_id"), "measurement_concept_id", "left_semi")
         .where(F.col("unit_concept_id").isNotNull())
         .select("measurement_id", "measurement_concept_id", "unit_concept_id",
                 "value_as_number", "value_as_concept_id", "operator_concept_id"))
    rows = (m.join(ext, "measurement_id", "left")
            .withColumn("source", F.when(F.col("__ppi"), "PPI").otherwise("EHR")).drop("__ppi"))
    return rows, labs, units


def measurement_profile(cdm: Cdm, name_pattern: str) -> DataFrame:
    """Per lab, unit and source: row counts, missing values, min, max, mean and sample
    standard deviation of ``value_as_number``.

    Labs are concepts whose name matches ``name_pattern`` ignoring case. Rows without a
    unit are left out; ``source`` is ``PPI`` for provenance exactly ``PPI/PM``, else
    ``EHR`` (also when the provenance is missing).
    """
    m, labs, units = _lab_rows(cdm, name_pattern)
    x = F.col("value_as_number")
    missing = x.isNull() & (F.col("value_as_concept_id").isNull() | (F.col("value_as_concept_id") == 0))
    agg = (m.groupBy("measurement_concept_id", "unit_concept_id", "source")
           .agg(F.count(F.lit(1)).alias("n"),
                F.count_if(missing).alias("n_missing"),
                F.count(x).alias("n_number"),
                F.min(x).alias("min_value"), F.max(x).alias("max_value"),
                F.avg(x).alias("mean_value"), F.stddev_samp(x).alias("sd_value")))
    return (agg.join(labs, "measurement_concept_id", "left")
            .join(units, "unit_concept_id", "left")
            .select("measurement_concept_id", "concept_name", "unit_concept_id", "unit_name",
                    "source", "n", "n_missing", "n_number", "min_value", "max_value",
                    "mean_value", "sd_value"))


def measurement_value_kinds(cdm: Cdm, name_pattern: str) -> DataFrame:
    """Per lab, unit and source (rows chosen as in :func:`measurement_profile`): how the
    results are recorded. ``n_number`` rows carry a number, ``n_concept`` a coded value
    (a value concept other than 0), ``n_operator`` a comparison operator (such as ``<``),
    ``n_missing`` neither a number nor a coded value."""
    m, _, _ = _lab_rows(cdm, name_pattern)
    x = F.col("value_as_number")
    coded = F.col("value_as_concept_id").isNotNull() & (F.col("value_as_concept_id") != 0)
    return (m.groupBy("measurement_concept_id", "unit_concept_id", "source")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(x).alias("n_number"),
                 F.count_if(coded).alias("n_concept"),
                 F.count("operator_concept_id").alias("n_operator"),
                 F.count_if(x.isNull() & ~coded).alias("n_missing")))


def approx_quantiles(df: DataFrame, key: str | Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """``key, q, n`` for one key column or several: q holds the exact minimum, approximate quartiles (rank error about
    ``1 / accuracy``) and the exact maximum of each group's non-null values."""
    x, keys = F.col(value), [key] if isinstance(key, str) else list(key)
    return (df.where(x.isNotNull()).groupBy(*keys)
            .agg(F.min(x).alias("__min"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("__mid"),
                 F.max(x).alias("__max"), F.count(x).alias("n"))
            .select(*keys, F.concat(F.array("__min"), F.col("__mid"), F.array("__max")).alias("q"), "n"))


# Size of a quantile sketch: its rank error stays well below one in a hundred.
SKETCH_SIZE = 800


def quantile_sketches(df: DataFrame, keys: Sequence[str], value: str, size: int = SKETCH_SIZE) -> DataFrame:
    """A small summary of each group's values, from which any quantile can be read and to which later values can be added:
    ``keys, n, min_value, max_value, sketch``. Null and NaN values are left out."""
    x = F.col(value)
    return (df.where(x.isNotNull() & ~F.isnan(x)).groupBy(*keys)
            .agg(F.count(x).alias("n"), F.min(x).alias("min_value"), F.max(x).alias("max_value"),
                 F.kll_sketch_agg_double(x, size).alias("sketch")))


def merge_sketches(sketches: DataFrame, keys: Sequence[str], size: int = SKETCH_SIZE) -> DataFrame:
    """One summary per group from those of several deliveries (stacked results of :func:`quantile_sketches`)."""
    return sketches.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("sketch", size).alias("sketch"))


def sketched_quantiles(sketches: DataFrame, keys: Sequence[str], shares: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """``keys, n, q``: the exact minimum, the values at ``shares``, and the exact maximum of each group."""
    middle = F.kll_sketch_get_quantile_double("sketch", F.lit(list(shares)).cast("array<double>"))
    return sketches.select(*keys, "n", F.concat(F.array("min_value"), middle, F.array("max_value")).alias("q"))


def labelled_values(cdm: Cdm) -> DataFrame:
    """``measurement_concept_id, unit_concept_id, source, value_as_number`` of all measurement rows with a unit; ``source`` is as in
    :func:`measurement_profile`."""
    program = cdm.table("measurement_ext").where(F.col("src_id") == "PPI/PM").select("measurement_id", F.lit(True).alias("ppi"))
    rows = cdm.table("measurement").where(F.col("unit_concept_id").isNotNull() & F.col("value_as_number").isNotNull())
    return rows.join(program, "measurement_id", "left").select(
        "measurement_concept_id", "unit_concept_id", F.when(F.col("ppi"), "PPI").otherwise("EHR").alias("source"), "value_as_number")


def exact_quantiles(df: DataFrame, key: str, value: str,
                    probabilities: Sequence[tuple[str, float]]) -> DataFrame:
    """Discrete percentiles: for each ``(name, p)`` the smallest value ``v`` of the group
    such that at least a fraction ``p`` of the group's values are ``<= v``.

    Rows are first counted per distinct ``(key, value)``. Those counts are range
    partitioned on ``(key, value)``, so one group's values may span many partitions
    and no group is ever held by one task. Each partition computes running counts of its
    own slice; a small per-partition summary (groups x partitions rows) supplies the
    count of the group's values in earlier partitions. The partition assignment is
    stored once, so both uses see the same split even if a task is retried.
    """
    x = F.col(value)
    counts = df.where(x.isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("__c"))
    ranged = range_chunks(counts, [key], [value], "__part")
    within = Window.partitionBy("__part", key).orderBy(value).rowsBetween(
        Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    slices = (ranged.groupBy(key, "__part").agg(F.sum("__c").alias("__slice"))
              .withColumn("__offset", F.coalesce(F.sum("__slice").over(before), F.lit(0)))
              .withColumn("__n", F.sum("__slice").over(whole))
              .drop("__slice"))
    cum = (ranged.withColumn("__run", F.sum("__c").over(within))
           .join(broadcast_bounded(slices), [key, "__part"])
           .withColumn("__cum", F.col("__offset") + F.col("__run")))
    aggs = []
    for name, p in probabilities:
        frac = Fraction(str(p))
        reached = F.col("__cum") * frac.denominator >= F.col("__n") * frac.numerator
        aggs.append(F.min(F.when(reached, x)).alias(name))
    return cum.groupBy(key).agg(*aggs)
