"""Cohort analytics over clinical data in the common data model, on Apache Spark."""

from .operators.cohorts import cohort_from_sql, generate_cohort
from .operators.concept_sets import concept_set
from .operators.joins import join, join_all
from .operators.periods import observation_period
from .operators.surveys import survey
from .sources.tables import DOMAINS, Cdm

__all__ = ["Cdm", "DOMAINS", "concept_set", "survey", "observation_period", "generate_cohort",
           "cohort_from_sql", "join", "join_all"]
