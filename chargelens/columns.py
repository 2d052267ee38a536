"""Column name constants shared across the library."""

NPI = "rndrg_npi"
LAST_NAME = "rndrg_prvdr_last_org_name"
FIRST_NAME = "rndrg_prvdr_first_name"
CREDENTIAL = "rndrg_prvdr_crdntl"
SPECIALTY = "rndrg_prvdr_type"
CODE = "hcpcs_cd"
DESCRIPTION = "hcpcs_desc"
ZIP = "rndrg_prvdr_zip5"
STATE = "rndrg_prvdr_state_abrvtn"
PLACE = "place_of_srvc"
BENEFICIARIES = "tot_benes"
SERVICES = "tot_srvcs"
SUBMITTED = "avg_srvc_smtd_chrg"
ALLOWED = "avg_medcr_alwd_amt"
PAYMENT = "avg_medcr_pymt_amt"

FACT_ID = "fact_id"
BENCHMARK_ID = "benchmark_id"
PEER_SUBMITTED = "peer_avg_submitted_charge"
PEER_ALLOWED = "peer_avg_allowed_amt"
PEER_PAYMENT = "peer_avg_payment_amt"
PEER_SERVICES = "peer_avg_services"
BASELINE = "peer_avg_markup_ratio"
PEER_COUNT = "peer_row_count"
COMPUTED_AT = "computed_at"

MARKUP = "markup"
FLAGGED = "flagged"

# Columns of the three scoring views.
SHOWN_MARKUP = "provider_markup_ratio"
SHOWN_BASELINE = "peer_group_markup_baseline"
GROUP_SIZE = "peer_group_row_count"
MARKUP_POINTS = "elasticity_risk_points"
UPCODING_POINTS = "upcoding_risk_points"
VARIANCE_POINTS = "benchmark_variance_risk_points"
TOP_VISITS = "volume_level_5"
ALL_VISITS = "total_em_volume"

# Raw feed columns that are not stored in the warehouse.
STREET = "rndrng_prvdr_st1"
PUBLISHED_AT = "published_at"
RECEIVED_AT = "received_at"

PROVIDER_ATTRIBUTES = (LAST_NAME, FIRST_NAME, CREDENTIAL, SPECIALTY)
MEASURES = (BENEFICIARIES, SERVICES, SUBMITTED, ALLOWED, PAYMENT)
REQUIRED = (NPI, CODE, ZIP, STATE)
LINE_IDENTITY = (NPI, CODE, ZIP, PLACE)
PEER_KEY = (SPECIALTY, CODE)

# Placeholder shown in reports for an unknown state or place of service.
UNKNOWN = "UNKNOWN"
