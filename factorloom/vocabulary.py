"""Column names, labels and accounting concepts shared across packages."""

PANEL_KEY = ["rebalance_date", "ticker"]
ISSUER_DATE_KEY = ["cik", "rebalance_date"]
GRID_COLUMNS = [*PANEL_KEY, "cik", "sector", "membership_quality", "identifier_quality"]

PILLARS = ["value_score", "growth_score", "momentum_score", "quality_score"]
SCORES = [*PILLARS, "composite_score"]
SCORE_BOUND = 3.0

AVAILABLE = "available"
ALL_SECTORS = "__ALL__"
MISSING_SECTOR = "__MISSING_SECTOR__"

# Provenance of a membership window: actual effective dates, a monthly list, or a live capture.
EFFECTIVE = "effective"
MONTHLY_OBSERVATION = "monthly_observation"
LIVE_OBSERVATION = "live_observation"
HISTORY_LABELS = [EFFECTIVE, MONTHLY_OBSERVATION]

# Original annual and quarterly reports. Amendments are intentionally excluded.
REPORT_FORMS = ["10-K", "10-Q", "20-F", "40-F"]

# Inclusive day ranges for classifying a period as annual (including 52- and 53-week years) or quarterly,
# and for matching a quarter to the same quarter of the prior year.
YEAR_DAYS = (330, 400)
QUARTER_DAYS = (65, 115)
QUARTER_YEAR_GAP_DAYS = (335, 395)


class Tag:
    """Accounting concepts extracted from filings. Unprefixed names belong to the us-gaap taxonomy."""

    ASSETS = "Assets"
    LIABILITIES = "Liabilities"
    REVENUES = "Revenues"
    CUSTOMER_REVENUE = "RevenueFromContractWithCustomerExcludingAssessedTax"
    CUSTOMER_REVENUE_WITH_TAX = "RevenueFromContractWithCustomerIncludingAssessedTax"
    NET_SALES = "SalesRevenueNet"
    NET_INCOME = "NetIncomeLoss"
    EARNINGS_PER_SHARE = "EarningsPerShareBasic"
    SHARE_COMPENSATION = "ShareBasedCompensation"
    ALLOCATED_SHARE_COMPENSATION = "AllocatedShareBasedCompensationExpense"
    OPERATING_CASH_FLOW = "NetCashProvidedByUsedInOperatingActivities"
    CONTINUING_OPERATING_CASH_FLOW = (
        "NetCashProvidedByUsedInOperatingActivitiesContinuingOperations"
    )
    CAPITAL_SPENDING = "PaymentsToAcquirePropertyPlantAndEquipment"
    PRODUCTIVE_ASSET_SPENDING = "PaymentsToAcquireProductiveAssets"
    SHARES_OUTSTANDING = "CommonStockSharesOutstanding"
    COVER_PAGE_SHARES = "dei:EntityCommonStockSharesOutstanding"


SUPPORTED_TAGS = [tag for name, tag in vars(Tag).items() if name.isupper()]


class BalanceTag:
    """Accounting concepts used in the cash and debt balances table."""

    CASH = "CashAndCashEquivalentsAtCarryingValue"
    LONG_TERM_DEBT = "LongTermDebtNoncurrent"
    CURRENT_DEBT = "DebtCurrent"
