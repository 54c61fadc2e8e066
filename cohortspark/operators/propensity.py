"""Propensity scores: how likely each person is to start one drug rather than another, given what was known before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize
from ..sources.tables import Cdm
from .population import first_diagnoses

OLDEST = 100


def new_starters(cdm: Cdm, treated: Sequence[int], compared: Sequence[int]) -> DataFrame:
    """``person_id, index_date, treated``: people by which of two lists of drugs they start first. Those who start both on one day are
    left out."""
    drug, date = F.col("drug_concept_id"), F.col("drug_exposure_start_date")
    first = (cdm.table("drug_exposure").where(drug.isin([*treated, *compared]) & date.isNotNull()).groupBy("person_id")
             .agg(F.min(F.when(drug.isin(list(treated)), date)).alias("a"), F.min(F.when(drug.isin(list(compared)), date)).alias("b")))
    return first.where(~F.col("a").eqNullSafe(F.col("b"))).select(
        "person_id", F.least("a", "b").alias("index_date"), F.coalesce(F.col("a") < F.col("b"), F.col("b").isNull()).cast("int").alias("treated"))


def propensity_scores(cdm: Cdm, treated: Sequence[int], compared: Sequence[int], groups: Sequence[int], gender: int) -> DataFrame:
    """``person_id, index_date, treated, score`` for everyone in ``person`` who starts either drug.

    The score comes from a logistic regression on age (in tens of years, from 0 to 100), being of ``gender``, and a first diagnosis in each of
    ``groups`` before the index date, with half the sum of squared coefficients as penalty. People with equal covariates are learned from as one
    row with a weight, so the table to fit stays small whatever the number of people. Without people of both kinds the score is null.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array

    people = cdm.table("person").select("person_id", "gender_concept_id", "year_of_birth").dropDuplicates(["person_id"])
    starters = new_starters(cdm, treated, compared).join(people, "person_id")
    onsets = first_diagnoses(cdm, groups).groupBy("person_id").agg(*[
        F.min(F.when(F.col("group_id") == g, F.col("onset"))).alias(f"onset_{g}") for g in groups])
    age = F.greatest(F.least(F.year("index_date") - F.col("year_of_birth"), F.lit(OLDEST)), F.lit(0)) / 10
    earlier = [F.coalesce(F.col(f"onset_{g}") < F.col("index_date"), F.lit(False)) for g in groups]
    covariates = F.array(age, *[c.cast("double") for c in (F.col("gender_concept_id").eqNullSafe(gender), *earlier)])
    rows = materialize(starters.join(onsets, "person_id", "left").select("person_id", "index_date", "treated", covariates.alias("x")))
    patterns = materialize(rows.groupBy("x", "treated").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    sizes = patterns.agg(F.sum("weight").alias("n"), F.sum(F.col("treated") * F.col("weight")).alias("treated")).first()
    if not sizes.n or sizes.treated in (0, sizes.n):
        return rows.select("person_id", "index_date", "treated", F.lit(None).cast("double").alias("score"))
    # The library divides the loss by the number of people, so the penalty is divided alike.
    model = LogisticRegression(featuresCol="features", labelCol="treated", weightCol="weight", regParam=1 / sizes.n, standardization=False,
                               maxIter=500, tol=1e-12).fit(patterns.withColumn("features", array_to_vector("x")))
    scored = model.transform(rows.withColumn("features", array_to_vector("x")))
    return scored.select("person_id", "index_date", "treated", vector_to_array("probability")[1].alias("score"))
