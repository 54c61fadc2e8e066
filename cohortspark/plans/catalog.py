"""Every study query of the library by name, with its SQL statement where one states
the result: ``QUERIES[name] = (query, sql)``. A query takes ``(spark, root)``, where
``root`` is the folder holding the dataset's Parquet tables."""

from __future__ import annotations

from . import concept_set_queries as cs
from . import period_queries as pq
from . import survey_queries as sq
from . import cohort_queries as kq
from . import io_queries as io
from . import join_queries as jq
from . import population_queries as pop
from . import profile_queries as pf
from . import study_queries as st
from . import verb_queries as vq

QUERIES = {
    "concept_events": (cs.concept_events_query, cs.CONCEPT_EVENTS_SQL),
    "concept_set_all": (cs.concept_set_all_query, cs.CONCEPT_SET_ALL_SQL),
    "concept_set_count": (cs.concept_set_count_query, cs.CONCEPT_SET_COUNT_SQL),
    "concept_set_indicator": (cs.concept_set_indicator_query, cs.CONCEPT_SET_INDICATOR_SQL),
    "concept_set_windows": (cs.concept_set_windows_query, cs.CONCEPT_SET_WINDOWS_SQL),
    "concept_set_prune_values": (cs.concept_set_prune_values_query, cs.CONCEPT_SET_PRUNE_VALUES_SQL),
    "concept_set_job": (cs.concept_set_job_query, cs.CONCEPT_SET_JOB_SQL),
    "concept_set_descendants": (cs.concept_set_descendants_query, cs.CONCEPT_SET_DESCENDANTS_SQL),
    "ehr_events": (pq.ehr_events_query, pq.EHR_EVENTS_SQL),
    "ehr_domain_spans": (pq.ehr_domain_spans_query, pq.EHR_DOMAIN_SPANS_SQL),
    "observation_period": (pq.observation_period_query, pq.OBSERVATION_PERIOD_SQL),
    "observation_period_job": (pq.observation_period_job_query, pq.OBSERVATION_PERIOD_JOB_SQL),
    "index_date": (pq.index_date_query, pq.INDEX_DATE_SQL),
    "lookback_eligibility": (pq.lookback_eligibility_query, pq.LOOKBACK_ELIGIBILITY_SQL),
    "clamp_periods": (pq.clamp_periods_query, pq.CLAMP_PERIODS_SQL),
    "materialize": (pq.materialize_query, pq.MATERIALIZE_SQL),
    "union_distinct": (pq.union_distinct_query, pq.UNION_DISTINCT_SQL),
    "survey_clean_answers": (sq.survey_clean_answers_query, sq.SURVEY_CLEAN_ANSWERS_SQL),
    "survey_recode_answers": (sq.survey_recode_answers_query, sq.SURVEY_RECODE_ANSWERS_SQL),
    "survey_numeric_answers": (sq.survey_numeric_answers_query, sq.SURVEY_NUMERIC_ANSWERS_SQL),
    "survey_multi_select": (sq.survey_multi_select_query, sq.SURVEY_MULTI_SELECT_SQL),
    "survey_wide": (sq.survey_wide_query, sq.SURVEY_WIDE_SQL),
    "survey_latest": (sq.survey_latest_query, sq.SURVEY_LATEST_SQL),
    "survey_by_code": (sq.survey_by_code_query, sq.SURVEY_BY_CODE_SQL),
    "survey_named_columns": (sq.survey_named_columns_query, sq.SURVEY_NAMED_COLUMNS_SQL),
    "survey_health_history": (sq.survey_health_history_query, sq.SURVEY_HEALTH_HISTORY_SQL),
    "survey_mixed": (sq.survey_mixed_query, sq.SURVEY_MIXED_SQL),
    "survey_job": (sq.survey_job_query, sq.SURVEY_JOB_SQL),
    "survey_custom_names": (sq.survey_custom_names_query, sq.SURVEY_CUSTOM_NAMES_SQL),
    "count_by": (sq.count_by_query, sq.COUNT_BY_SQL),
    "cohort_expand_concepts": (kq.cohort_expand_concepts_query, kq.COHORT_EXPAND_CONCEPTS_SQL),
    "cohort_entry_events": (kq.cohort_entry_events_query, kq.COHORT_ENTRY_EVENTS_SQL),
    "cohort_inclusion": (kq.cohort_inclusion_query, kq.COHORT_INCLUSION_SQL),
    "cohort_exit": (kq.cohort_exit_query, kq.COHORT_EXIT_SQL),
    "cohort_eras": (kq.cohort_eras_query, kq.COHORT_ERAS_SQL),
    "cohort_generate": (kq.cohort_generate_query, kq.COHORT_GENERATE_SQL),
    "cohort_all_entries": (kq.cohort_all_entries_query, kq.COHORT_ALL_ENTRIES_SQL),
    "cohort_characteristics": (kq.cohort_characteristics_query, kq.COHORT_CHARACTERISTICS_SQL),
    "cohort_from_sql": (kq.cohort_from_sql_query, kq.COHORT_FROM_SQL_SQL),
    "join_inner": (jq.join_inner_query, jq.JOIN_INNER_SQL),
    "join_left": (jq.join_left_query, jq.JOIN_LEFT_SQL),
    "join_right": (jq.join_right_query, jq.JOIN_RIGHT_SQL),
    "join_full": (jq.join_full_query, jq.JOIN_FULL_SQL),
    "join_semi": (jq.join_semi_query, jq.JOIN_SEMI_SQL),
    "join_anti": (jq.join_anti_query, jq.JOIN_ANTI_SQL),
    "join_suffix": (jq.join_suffix_query, jq.JOIN_SUFFIX_SQL),
    "join_natural_many": (jq.join_natural_many_query, jq.JOIN_NATURAL_MANY_SQL),
    "join_concept_labels": (jq.join_concept_labels_query, jq.JOIN_CONCEPT_LABELS_SQL),
    "join_range": (jq.join_range_query, jq.JOIN_RANGE_SQL),
    "select_columns": (vq.select_columns_query, vq.SELECT_COLUMNS_SQL),
    "derive_columns": (vq.derive_columns_query, vq.DERIVE_COLUMNS_SQL),
    "filter_rows": (vq.filter_rows_query, vq.FILTER_ROWS_SQL),
    "summarize_by": (vq.summarize_by_query, vq.SUMMARIZE_BY_SQL),
    "distinct_counts": (vq.distinct_counts_query, vq.DISTINCT_COUNTS_SQL),
    "ordered_string_agg": (vq.ordered_string_agg_query, vq.ORDERED_STRING_AGG_SQL),
    "pivot_wide": (vq.pivot_wide_query, vq.PIVOT_WIDE_SQL),
    "pivot_long": (vq.pivot_long_query, vq.PIVOT_LONG_SQL),
    "nest_rows": (vq.nest_rows_query, vq.NEST_ROWS_SQL),
    "fill_values": (vq.fill_values_query, vq.FILL_VALUES_SQL),
    "latest_row": (vq.latest_row_query, vq.LATEST_ROW_SQL),
    "top_with_ties": (vq.top_with_ties_query, vq.TOP_WITH_TIES_SQL),
    "sort_rows": (vq.sort_rows_query, vq.SORT_ROWS_SQL),
    "limit_rows": (vq.limit_rows_query, vq.LIMIT_ROWS_SQL),
    "union_all": (vq.union_all_query, vq.UNION_ALL_SQL),
    "conditionals": (vq.conditionals_query, vq.CONDITIONALS_SQL),
    "string_match": (vq.string_match_query, vq.STRING_MATCH_SQL),
    "string_transform": (vq.string_transform_query, vq.STRING_TRANSFORM_SQL),
    "date_diff": (vq.date_diff_query, vq.DATE_DIFF_SQL),
    "date_add": (vq.date_add_query, vq.DATE_ADD_SQL),
    "casts": (vq.casts_query, vq.CASTS_SQL),
    "table_scan": (io.table_scan_query, io.TABLE_SCAN_SQL),
    "sql_query": (io.sql_query_query, io.SQL_QUERY_SQL),
    "lookup_table": (io.lookup_table_query, io.LOOKUP_TABLE_SQL),
    "export_table": (io.export_table_query, io.EXPORT_TABLE_SQL),
    "restrict_to_cohort": (io.restrict_to_cohort_query, io.RESTRICT_TO_COHORT_SQL),
    "event_load_validate": (io.event_load_validate_query, io.EVENT_LOAD_VALIDATE_SQL),
    "measurement_profile": (pf.measurement_profile_query, pf.MEASUREMENT_PROFILE_SQL),
    "measurement_value_kinds": (pf.measurement_value_kinds_query, pf.MEASUREMENT_VALUE_KINDS_SQL),
    "measurement_quantiles": (pf.measurement_quantiles_query, None),
    "measurement_quantiles_exact": (pf.measurement_quantiles_exact_query, pf.MEASUREMENT_QUANTILES_EXACT_SQL),
    "persons_per_concept_approx": (pf.persons_per_concept_approx_query, None),
    "answer_dictionary": (pf.answer_dictionary_query, pf.ANSWER_DICTIONARY_SQL),
    "question_codebook": (pf.question_codebook_query, pf.QUESTION_CODEBOOK_SQL),
    "health_codebook": (pf.health_codebook_query, None),
    "codebook_search": (pf.codebook_search_query, pf.CODEBOOK_SEARCH_SQL),
    "study_feature_table": (st.study_feature_table_query, st.STUDY_FEATURE_TABLE_SQL),
    "observation_period_stream": (st.observation_period_stream_query, st.OBSERVATION_PERIOD_STREAM_SQL),
    "concept_counts_stream": (st.concept_counts_stream_query, st.CONCEPT_COUNTS_STREAM_SQL),
    "join_one_sided": (jq.join_one_sided_query, jq.JOIN_ONE_SIDED_SQL),
    "named_dataset_join": (jq.named_dataset_join_query, jq.NAMED_DATASET_JOIN_SQL),
    "measurement_quantiles_by_unit": (pf.measurement_quantiles_by_unit_query, None),
    "dataset_quality_report": (pf.dataset_quality_report_query, pf.DATASET_QUALITY_REPORT_SQL),
    "fill_values_up": (vq.fill_values_up_query, vq.FILL_VALUES_UP_SQL),
    "pivot_long_pairs": (vq.pivot_long_pairs_query, vq.PIVOT_LONG_PAIRS_SQL),
    "concept_set_all_domains": (cs.concept_set_all_domains_query, cs.CONCEPT_SET_ALL_DOMAINS_SQL),
    "survey_answer_changes": (sq.survey_answer_changes_query, sq.SURVEY_ANSWER_CHANGES_SQL),
    "cohort_attrition": (pop.cohort_attrition_query, pop.COHORT_ATTRITION_SQL),
    "incidence_by_year": (pop.incidence_by_year_query, pop.INCIDENCE_BY_YEAR_SQL),
    "matched_controls": (pop.matched_controls_query, pop.MATCHED_CONTROLS_SQL),
    "covariate_balance": (pop.covariate_balance_query, pop.COVARIATE_BALANCE_SQL),
    "diagnosis_agreement": (pop.diagnosis_agreement_query, pop.DIAGNOSIS_AGREEMENT_SQL),
    "time_to_complication": (pop.time_to_complication_query, pop.TIME_TO_COMPLICATION_SQL),
    "treatment_pathways": (pop.treatment_pathways_query, pop.TREATMENT_PATHWAYS_SQL),
    "propensity_scores": (pop.propensity_scores_query, None),
}
