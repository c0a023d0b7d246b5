"""Schema definitions for the landing tables."""

COMPANY_FACTS_SCHEMA = """
    cik string, metric_tag string, metric_value double, unit_name string, form_type string,
    fy bigint, fp string, period_start date, period_end date, filing_date date
"""

DAILY_PRICES_SCHEMA = """
    ticker string, trade_date date, open_price double, high_price double, low_price double,
    close_price double, vendor_adj_close double, volume bigint, dividend double, split_ratio double
"""

PRICE_DOWNLOADS_SCHEMA = """
    ticker string, trade_date string, open_price string, high_price string, low_price string,
    close_price string, vendor_adj_close string, volume string, dividend string, split_ratio string
"""

FACT_DOCUMENTS_SCHEMA = "cik string, fetched_at timestamp_ntz, body string"

SECTOR_FETCHES_SCHEMA = (
    "ticker string, sector string, industry string, fetched_at timestamp_ntz"
)

MEMBERSHIP_HISTORY_SCHEMA = """
    ticker string, cik string, company string, valid_from date, valid_to date,
    membership_quality string, identifier_quality string, source_url string
"""

IDENTIFIER_REGISTRY_SCHEMA = """
    ticker string, cik string, company string, valid_from date, valid_to date,
    source_url string, identifier_quality string
"""

MEMBER_LISTS_SCHEMA = "list_month date, published_at timestamp_ntz, symbol string, company string, source_url string"

ISSUER_DIRECTORY_SCHEMA = "entry_no bigint, cik_str bigint, ticker string, title string"

UNIVERSE_CAPTURES_SCHEMA = (
    "ticker string, company string, cik string, captured_at timestamp_ntz"
)

REFRESH_MARKS_SCHEMA = "ticker string, last_updated date"

DELISTING_EVENTS_SCHEMA = "notice_no bigint, ticker string, delisted_on date, reason string, final_proceeds double"

SIGNAL_SNAPSHOT_SCHEMA = """
    rebalance_date date, ticker string, cik string, sector string,
    membership_quality string, identifier_quality string,
    value_score double, growth_score double, momentum_score double, quality_score double,
    available_pillar_count int, composite_score double,
    is_score_eligible boolean, is_research_signal_eligible boolean, shares_source_tag string,
    fcf_age_days bigint, sbc_age_days bigint, growth_age_days bigint,
    shares_age_days bigint, quarter_age_days bigint, signal_price double,
    fcf_status string, sbc_status string, growth_status string, quality_status string
"""

LANDING_SCHEMAS = {
    "company_facts": COMPANY_FACTS_SCHEMA,
    "daily_prices": DAILY_PRICES_SCHEMA,
    "price_downloads": PRICE_DOWNLOADS_SCHEMA,
    "fact_documents": FACT_DOCUMENTS_SCHEMA,
    "sector_fetches": SECTOR_FETCHES_SCHEMA,
    "membership_history": MEMBERSHIP_HISTORY_SCHEMA,
    "identifier_registry": IDENTIFIER_REGISTRY_SCHEMA,
    "member_lists": MEMBER_LISTS_SCHEMA,
    "issuer_directory": ISSUER_DIRECTORY_SCHEMA,
    "universe_captures": UNIVERSE_CAPTURES_SCHEMA,
    "refresh_marks": REFRESH_MARKS_SCHEMA,
    "signal_snapshot": SIGNAL_SNAPSHOT_SCHEMA,
    "balance_facts": COMPANY_FACTS_SCHEMA,
    "delisting_events": DELISTING_EVENTS_SCHEMA,
    "fund_prices": DAILY_PRICES_SCHEMA,
}
