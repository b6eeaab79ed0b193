"""Code lists shared by the jobs.

These values must match the statistical sources exactly, so they are spelled
out in full and in their natural order.
"""

from __future__ import annotations

import keyword

# The 64 industry codes of the inter-country input-output tables, in axis order.
INDUSTRIES: tuple[str, ...] = (
    "A01", "A02", "A03", "B", "C10-12", "C13-15", "C16", "C17", "C18", "C19",
    "C20", "C21", "C22", "C23", "C24", "C25", "C26", "C27", "C28", "C29",
    "C30", "C31_32", "C33", "D35", "E36", "E37-39", "F", "G45", "G46", "G47",
    "H49", "H50", "H51", "H52", "H53", "I", "J58", "J59_60", "J61", "J62_63",
    "K64", "K65", "K66", "L", "M69_70", "M71", "M72", "M73", "M74_75", "N77",
    "N78", "N79", "N80-82", "O84", "P85", "Q86", "Q87_88", "R90-92", "R93", "S94",
    "S95", "S96", "T", "U",
)

# The 19 activity sections used by national-accounts industry panels.
SECTIONS: tuple[str, ...] = (
    "A", "B", "C", "D", "E", "F", "G", "H", "I", "J",
    "K", "L", "M", "N", "O", "P", "Q", "R", "S",
)

# The 62 sector codes of the policy model's results. It has no household (T) and
# extraterritorial (U) activities.
MODEL_SECTORS: tuple[str, ...] = (
    "A01", "A02", "A03", "B", "C10T12", "C13T15", "C16", "C17", "C18", "C19",
    "C20", "C21", "C22", "C23", "C24", "C25", "C26", "C27", "C28", "C29",
    "C30", "C31_32", "C33", "D35", "E36", "E37T39", "F", "G45", "G46", "G47",
    "H49", "H50", "H51", "H52", "H53", "I", "J58", "J59_60", "J61", "J62_63",
    "K64", "K65", "K66", "L", "M69_70", "M71", "M72", "M73", "M74_75", "N77",
    "N78", "N79", "N80T82", "O84", "P85", "Q86", "Q87_88", "R90T92", "R93", "S94",
    "S95", "S96",
)

# Final-demand use codes of the IO tables and the variable each feeds.
FINAL_USES: dict[str, str] = {
    "P3_S13": "gov_consumption",
    "P3_S14": "hh_consumption",
    "P3_S15": "hh_consumption",
    "P51G": "fixed_cf",
    "P5M": "inv_chang",
}

# Value-added row codes (origin DOM) and the variable each feeds.
VALUE_ADDED: dict[str, str] = {
    "B2A3G": "operating_surplus",
    "D1": "compensation_employees",
    "D29X39": "taxes_production",
    "D21X31": "taxes_products",
}

# Product taxes on final uses, by final-use code.
FINAL_TAXES: dict[str, str] = {
    "P3_S13": "taxes_products_gov",
    "P3_S14": "taxes_products_hh",
    "P3_S15": "taxes_products_hh",
    "P51G": "taxes_products_fixed_cf",
    "P5M": "taxes_products_inv_chang",
}

DOMESTIC = "DOM"
REST_OF_WORLD = "ROW"

# Calibration windows.
CALIBRATION_YEARS = (2010, 2022)
BALANCE_SHEET_QUARTERS = ("2010-Q1", "2024-Q4")
ESTIMATION_QUARTERS = ("2005-Q1", "2024-Q4")

# Column names that collide with SQL reserved words; landed tables prefix "_".
RESERVED_COLUMNS: tuple[str, ...] = (
    "TRANSACTION", "TABLE", "USER", "INDEX", "SELECT", "WHERE", "GROUP", "ORDER",
)

# Python keywords; a table name equal to one gets a "_" suffix.
PYTHON_KEYWORDS: tuple[str, ...] = tuple(keyword.kwlist)

# Columns that identify one statistical cell of an observation table.
CELL_COLUMNS: tuple[str, ...] = (
    "dataset", "FREQ", "REF_AREA", "SECTOR", "COUNTERPART_SECTOR",
    "ACCOUNTING_ENTRY", "TRANSACTION", "INSTR_ASSET", "ACTIVITY", "EXPENDITURE",
    "UNIT_MEASURE", "PRICE_BASE", "ADJUSTMENT", "MATURITY", "CURRENCY_DENOM",
    "DEBT_BREAKDOWN", "TIME_PERIOD",
)
SERIES_COLUMNS: tuple[str, ...] = CELL_COLUMNS[:-1]

# Ensemble field used to detect failed Monte Carlo runs.
GDP_PROBE = "nominal_gdp_quarterly"
