"""Compare every job that can be expressed in SQL with its reference query in DuckDB."""

import pytest

from firmlake.errors import MissingDataError
from firmlake.history import companies as company_history
from firmlake.history import partners as partner_history
from firmlake.history import periods
from firmlake.history import sql as history_sql
from firmlake.history import targets as target_history
from firmlake.market import partners, segments, targets
from firmlake.market import sql as market_sql
from firmlake.matching import partner_names
from firmlake.matching import sql as matching_sql
from firmlake.network import associates, groups, ownership
from firmlake.network import sql as network_sql
from firmlake.plans import (
    bronze,
    gold,
    gold_history,
    medallion,
    merges,
    silver,
    snapshots,
)
from firmlake.plans import sql as plans_sql
from firmlake.quality import (
    bronze_audit,
    deduplication,
    gold_audit,
    profiling,
    validation,
)
from firmlake.quality import sql as quality_sql
from tests.support.compare import assert_matches_sql, get_physical_plan

STATEMENTS = {
    medallion.medallion_rebuild_from_bronze: plans_sql.GOLD_FROM_BRONZE,
    bronze.ingest_once: plans_sql.PENDING_ARCHIVES,
    silver.latest_snapshot: plans_sql.BATCH_CATALOGUE,
    silver.company_scan: plans_sql.ALL_COMPANY_RECORDS,
    silver.partner_scan: plans_sql.ALL_PARTNER_RECORDS,
    silver.company_scan_by_header: plans_sql.COMPANIES_BY_HEADER,
    silver.partner_scan_by_header: plans_sql.PARTNERS_BY_HEADER,
    silver.company_scan_decimal_capital: plans_sql.COMPANIES_WITH_EXACT_CAPITAL,
    silver.silver_company_load: plans_sql.SILVER_COMPANIES,
    silver.silver_partner_load: plans_sql.SILVER_PARTNERS,
    merges.company_upsert: plans_sql.UPSERTED_COMPANIES,
    merges.partner_merge_by_company: plans_sql.MERGED_PARTNER_LISTS,
    snapshots.snapshot_scan: plans_sql.LATEST_COMPANY_VERSION,
    snapshots.snapshot_overwrite: plans_sql.LAST_COMMITTED_COMPANY_VERSION,
    snapshots.snapshot_scan_as_of: plans_sql.PARTNER_VERSION_AS_OF,
    gold.gold_company_profile: plans_sql.GOLD_PROFILE,
    gold.partner_count: plans_sql.PARTNER_COUNTS,
    gold.foreign_partner_flag: plans_sql.FOREIGN_PARTNER_FLAGS,
    gold.company_enrich: plans_sql.ENRICHED_SUMMARIES,
    gold.target_company_flag: plans_sql.TARGET_FLAGS,
    gold.serving_publish: plans_sql.PUBLISHED_COUNTS,
    gold_history.gold_backfill: plans_sql.GOLD_BY_RUN,
    gold_history.gold_incremental_update: plans_sql.LAST_GOLD_CHANGES,
    bronze_audit.permissive_decode: quality_sql.MALFORMED_LINES,
    bronze_audit.bronze_header_audit: quality_sql.HEADER_KINDS,
    bronze_audit.bronze_repeated_files: quality_sql.DUPLICATE_FILES,
    bronze_audit.layer_reconciliation: quality_sql.LAYER_DIFFERENCES,
    bronze_audit.ledger_audit: quality_sql.LEDGER_FINDINGS,
    validation.company_validation: quality_sql.QUARANTINED_COMPANIES,
    validation.partner_validation: quality_sql.QUARANTINED_PARTNERS,
    deduplication.company_deduplicate: quality_sql.DEDUPLICATED_COMPANIES,
    deduplication.partner_deduplicate: quality_sql.DEDUPLICATED_PARTNERS,
    profiling.silver_column_profile: quality_sql.COLUMN_PROFILES,
    profiling.code_distribution_drift: quality_sql.CODE_DRIFT,
    gold_audit.foreign_marker_audit: quality_sql.FOREIGN_MARKERS,
    gold_audit.responsible_role_gaps: quality_sql.ROLE_GAPS,
    gold_audit.gold_profile_repaired: quality_sql.REPAIRED_GOLD,
    targets.target_company_export: market_sql.LEAD_LIST,
    targets.target_rule_sensitivity: market_sql.RULE_SENSITIVITY,
    targets.top_targets_by_capital: market_sql.BEST_CAPITALISED_TARGETS,
    segments.company_enrich_all: market_sql.WIDE_COMPANIES,
    segments.segment_cube: market_sql.SEGMENT_TOTALS,
    segments.capital_distribution: market_sql.CAPITAL_QUANTILES,
    partners.partner_portfolio: market_sql.PORTFOLIOS,
    partners.partner_role_mix: market_sql.ROLE_MIX,
    company_history.company_change_feed: history_sql.CHANGE_FEED,
    company_history.size_code_transitions: history_sql.SIZE_TRANSITIONS,
    company_history.company_cohort_survival: history_sql.COHORT_SURVIVAL,
    periods.company_history_intervals: history_sql.COMPANY_PERIODS,
    partner_history.partner_tenure: history_sql.TENURES,
    partner_history.partner_turnover: history_sql.TURNOVER,
    target_history.target_status_changes: history_sql.TARGET_MOVEMENTS,
    associates.shared_partner_company_pairs: network_sql.RELATED_COMPANIES,
    associates.recurring_partner_pairs: network_sql.BUSINESS_ASSOCIATES,
    groups.economic_groups: network_sql.ECONOMIC_GROUPS,
    ownership.ultimate_owners: network_sql.BENEFICIAL_OWNERS,
    ownership.indirect_foreign_partner: network_sql.FOREIGN_INFLUENCE,
    ownership.ownership_cycles: network_sql.OWNERSHIP_CYCLES,
    ownership.holding_rollup: network_sql.HOLDING_TOTALS,
    ownership.ownership_rank: network_sql.OWNER_RANKS,
    partner_names.partner_name_variants: matching_sql.NAME_VARIANTS,
}

REQUIRES_BRONZE_BATCH = {
    medallion.medallion_rebuild_from_bronze,
    silver.silver_company_load,
    silver.silver_partner_load,
    merges.company_upsert,
    merges.partner_merge_by_company,
}

pytestmark = pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)


def test_matches_sql_on_sample_data(spark, sample_register, job):
    result_df = job(spark, sample_register)
    assert_matches_sql(result_df, sample_register, STATEMENTS[job])
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_physical_plan(result_df)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_sql_on_edge_cases_with_skewed_keys(spark, awkward_register, job):
    assert_matches_sql(job(spark, awkward_register), awkward_register, STATEMENTS[job])


def test_matches_sql_or_raises_missing_data_on_empty_tables(spark, empty_register, job):
    if job in REQUIRES_BRONZE_BATCH:
        with pytest.raises(MissingDataError):
            job(spark, empty_register)
    else:
        assert_matches_sql(job(spark, empty_register), empty_register, STATEMENTS[job])
