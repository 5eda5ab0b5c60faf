"""The 108-field positional layout of the monthly loan-performance files.

Raw files carry no header, so field order defines the columns.  The list below
gives every field's column name and Spark type in file order: text fields are
strings (leading zeros matter, e.g. zero-balance code ``'06'``), money fields
``decimal(18,2)``, the two note rates ``decimal(9,4)`` and counts, terms,
ages, ratios and scores ``int``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column name and type of each of the 108 raw fields, in file order.
PANEL_LAYOUT: list[tuple[str, str]] = [
    ("pool_id", "string"),
    ("loan_id", "string"),
    ("act_period", "string"),
    ("channel", "string"),
    ("seller", "string"),
    ("servicer", "string"),
    ("master_servicer", "string"),
    ("orig_rate", "decimal(9,4)"),
    ("curr_rate", "decimal(9,4)"),
    ("orig_upb", "decimal(18,2)"),
    ("issuance_upb", "decimal(18,2)"),
    ("current_upb", "decimal(18,2)"),
    ("orig_term", "int"),
    ("orig_date", "string"),
    ("first_pay", "string"),
    ("loan_age", "int"),
    ("rem_months", "int"),
    ("adj_rem_months", "int"),
    ("matr_dt", "string"),
    ("oltv", "int"),
    ("ocltv", "int"),
    ("num_bo", "int"),
    ("dti", "int"),
    ("cscore_b", "int"),
    ("cscore_c", "int"),
    ("first_flag", "string"),
    ("purpose", "string"),
    ("prop", "string"),
    ("no_units", "int"),
    ("occ_stat", "string"),
    ("state", "string"),
    ("msa", "string"),
    ("zip", "string"),
    ("mi_pct", "string"),
    ("product", "string"),
    ("ppmt_flg", "string"),
    ("io", "string"),
    ("first_pay_io", "string"),
    ("mnths_to_amtz_io", "string"),
    ("dlq_status", "string"),
    ("pmt_history", "string"),
    ("mod_flag", "string"),
    ("mi_cancel_flag", "string"),
    ("zero_bal_code", "string"),
    ("zb_dte", "string"),
    ("last_upb", "decimal(18,2)"),
    ("rprch_dte", "string"),
    ("curr_schd_prncpl", "decimal(18,2)"),
    ("tot_schd_prncpl", "decimal(18,2)"),
    ("unschd_prncpl_curr", "string"),
    ("last_paid_installment_date", "string"),
    ("foreclosure_date", "string"),
    ("disposition_date", "string"),
    ("foreclosure_costs", "decimal(18,2)"),
    ("property_preservation_and_repair_costs", "decimal(18,2)"),
    ("asset_recovery_costs", "decimal(18,2)"),
    ("miscellaneous_holding_expenses_and_credits", "decimal(18,2)"),
    ("associated_taxes_for_holding_property", "decimal(18,2)"),
    ("net_sales_proceeds", "decimal(18,2)"),
    ("credit_enhancement_proceeds", "decimal(18,2)"),
    ("repurchases_make_whole_proceeds", "decimal(18,2)"),
    ("other_foreclosure_proceeds", "decimal(18,2)"),
    ("non_interest_bearing_upb", "decimal(18,2)"),
    ("principal_forgiveness_amount", "decimal(18,2)"),
    ("original_list_start_date", "string"),
    ("original_list_price", "decimal(18,2)"),
    ("current_list_start_date", "string"),
    ("current_list_price", "decimal(18,2)"),
    ("issue_scoreb", "string"),
    ("issue_scorec", "string"),
    ("curr_scoreb", "string"),
    ("curr_scorec", "string"),
    ("mi_type", "string"),
    ("serv_ind", "string"),
    ("current_period_modification_loss_amount", "decimal(18,2)"),
    ("cumulative_modification_loss_amount", "decimal(18,2)"),
    ("current_period_credit_event_net_gain_or_loss", "decimal(18,2)"),
    ("cumulative_credit_event_net_gain_or_loss", "decimal(18,2)"),
    ("homeready_program_indicator", "string"),
    ("foreclosure_principal_write_off_amount", "decimal(18,2)"),
    ("relocation_mortgage_indicator", "string"),
    ("zero_balance_code_change_date", "string"),
    ("loan_holdback_indicator", "string"),
    ("loan_holdback_effective_date", "string"),
    ("delinquent_accrued_interest", "decimal(18,2)"),
    ("property_inspection_waiver_indicator", "string"),
    ("high_balance_loan_indicator", "string"),
    ("arm_5_yr_indicator", "string"),
    ("arm_product_type", "string"),
    ("months_until_first_payment_reset", "string"),
    ("months_between_subsequent_payment_reset", "string"),
    ("interest_rate_change_date", "string"),
    ("payment_change_date", "string"),
    ("arm_index", "string"),
    ("arm_cap_structure", "string"),
    ("initial_interest_rate_cap", "string"),
    ("periodic_interest_rate_cap", "string"),
    ("lifetime_interest_rate_cap", "string"),
    ("margin", "string"),
    ("balloon_indicator", "string"),
    ("plan_number", "string"),
    ("forbearance_indicator", "string"),
    ("high_loan_to_value_hltv_refinance_option_indicator", "string"),
    ("deal_name", "string"),
    ("re_procs_flag", "string"),
    ("adr_type", "string"),
    ("adr_count", "string"),
    ("adr_upb", "string"),
]

PANEL_COLUMNS: list[str] = [name for name, _ in PANEL_LAYOUT]

# The core record columns that ingest checks and loaded-panel reads return, in order.
CORE_COLUMNS: list[str] = [
    "loan_id", "act_period", "seller", "orig_date", "orig_rate", "orig_upb",
    "current_upb", "loan_age", "dti", "dlq_status", "zero_bal_code",
    "rprch_dte", "last_upb",
]


def spark_type(type_name: str) -> T.DataType:
    """Spark type for a layout type name."""
    if type_name == "string":
        return T.StringType()
    if type_name == "int":
        return T.IntegerType()
    if type_name.startswith("decimal("):
        precision, scale = (int(x) for x in type_name[8:-1].split(","))
        return T.DecimalType(precision, scale)
    raise ValueError(f"unknown layout type {type_name!r}")


def panel_schema() -> T.StructType:
    """Typed schema of the panel table, all fields nullable."""
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in PANEL_LAYOUT])


def numeric_fields() -> list[tuple[int, str, str]]:
    """(1-based position, name, type) of every int or decimal field."""
    return [(i + 1, n, t) for i, (n, t) in enumerate(PANEL_LAYOUT) if t != "string"]
