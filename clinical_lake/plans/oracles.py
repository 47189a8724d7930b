"""Reference SQL of the jobs, by job name, for checking them against DuckDB."""

from __future__ import annotations

from clinical_lake.plans import audit_sql, claims_sql, hl7_sql, labels_sql

ORACLE_SQL: dict[str, str] = {
    "hl7_standardize": hl7_sql.HL7_STANDARDIZE_SQL,
    "hl7_select_fields": hl7_sql.HL7_SELECT_FIELDS_SQL,
    "derive_age": hl7_sql.DERIVE_AGE_SQL,
    "reformat_dob": hl7_sql.REFORMAT_DOB_SQL,
    "simplify_patient_id": hl7_sql.SIMPLIFY_PATIENT_ID_SQL,
    "first_component": hl7_sql.FIRST_COMPONENT_SQL,
    "admissions_by_diagnosis_payer": hl7_sql.ADMISSIONS_BY_DIAGNOSIS_PAYER_SQL,
    "validate_suite": hl7_sql.VALIDATE_SUITE_SQL,
    "hl7_validate_silver": hl7_sql.HL7_VALIDATE_SILVER_SQL,
    "hl7_bronze_to_silver": hl7_sql.HL7_BRONZE_TO_SILVER_SQL,
    "dedup_messages": hl7_sql.DEDUP_MESSAGES_SQL,
    "diagnosis_trends": hl7_sql.DIAGNOSIS_TRENDS_SQL,
    "top_diagnoses_by_facility": hl7_sql.TOP_DIAGNOSES_BY_FACILITY_SQL,
    "feed_lateness_by_facility": hl7_sql.FEED_LATENESS_BY_FACILITY_SQL,
    "hl7_segment_census": hl7_sql.HL7_SEGMENT_CENSUS_SQL,
    "hl7_message_tree": hl7_sql.HL7_MESSAGE_TREE_SQL,
    "patient_demographics": hl7_sql.PATIENT_DEMOGRAPHICS_SQL,
    "segment_coverage_by_facility": hl7_sql.SEGMENT_COVERAGE_BY_FACILITY_SQL,
    "hl7_bronze_verify": hl7_sql.HL7_BRONZE_VERIFY_SQL,
    "limit_preview": hl7_sql.LIMIT_PREVIEW_SQL,
    "hl7_malformed_dead_letter": hl7_sql.HL7_MALFORMED_DEAD_LETTER_SQL,
    "hl7_unify": hl7_sql.HL7_UNIFY_SQL,
    "hl7_profile_bronze": hl7_sql.HL7_PROFILE_BRONZE_SQL,
    "claims_unify": claims_sql.CLAIMS_UNIFY_SQL,
    "file_manifest": claims_sql.FILE_MANIFEST_SQL,
    "claims_line_quarantine": claims_sql.CLAIMS_LINE_QUARANTINE_SQL,
    "claims_line_dedup": claims_sql.CLAIMS_LINE_DEDUP_SQL,
    "claims_summary": claims_sql.CLAIMS_SUMMARY_SQL,
    "claims_silver_drop_sparse": claims_sql.CLAIMS_SILVER_DROP_SPARSE_SQL,
    "json_to_columns": hl7_sql.JSON_TO_COLUMNS_SQL,
    "hl7_purge_bronze": hl7_sql.HL7_PURGE_BRONZE_SQL,
    "unified_key_audit": audit_sql.UNIFIED_KEY_AUDIT_SQL,
}
