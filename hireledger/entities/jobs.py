"""Jobs: requisitions to fill for a client."""

from hireledger.entities.spec import (
    COUNT,
    CREATED_FIELDS,
    DATE_TEXT,
    FLAG,
    ID,
    MODIFIED_FIELDS,
    MONEY,
    NUMBER,
    UTC_DATE,
    Entity,
    Field,
)

# CRM job fields in extract order, with their formats and warehouse column names.
JOBS = Entity(
    "jobs",
    (
        Field("id", ID, to="job_id"),
        Field("account_manager__c"),
        Field("action_plan__c"),
        Field("active_long_list_count__c", COUNT, to="count_net_long_list"),
        Field("affiliate_vendors__c"),
        Field("primary_job__c"),
        Field("budgeted_start_date__c", DATE_TEXT),
        Field("certification__c"),
        Field("challenges_external__c", to="external_challenges"),
        Field("challenges_internal__c", to="internal_challenges"),
        Field("city__c"),
        Field("industry__c"),
        Field("client_req_number__c"),
        Field("closed_date__c", DATE_TEXT),
        Field("closed_reason__c"),
        Field("coach__c"),
        Field("account__c", to="company"),
        Field("account_name__c", to="company_name"),
        Field("compensation_comments__c"),
        Field("contact__c"),
        Field("createdbyid", to="created_by_id"),
        Field("current_long_list__c", COUNT, to="count_alltime_long_list"),
        Field("customer_agreement__c"),
        Field("days_open__c", COUNT),
        Field("isdeleted", FLAG, to="is_deleted"),
        Field("department_name__c"),
        Field("department_number__c"),
        Field("education__c"),
        Field("estimated_end_date__c", DATE_TEXT),
        Field("estimated_start_date__c", DATE_TEXT),
        Field("fee_amount__c", MONEY),
        Field("fee_tier__c"),
        Field("flsa__c"),
        Field("fte__c", NUMBER),
        Field("hiring_manager__c"),
        Field("intake_completed__c", FLAG),
        Field("intake_completed_date__c", UTC_DATE),
        Field("intake_completed_timeline__c"),
        Field("internal_role__c", FLAG),
        Field("invoice_paid__c", FLAG),
        Field("invoice_paid_date__c", UTC_DATE),
        Field("job_family__c"),
        Field("name"),
        Field("job_number__c"),
        Field("job_owner__c"),
        Field("job_stage_text__c"),
        Field("lastactivitydate", DATE_TEXT, to="last_activity_date"),
        Field("lastmodifiedbyid", to="last_modified_by_id"),
        Field("level__c"),
        Field("maximum_pay_rate__c", MONEY),
        Field("minimum_pay_rate__c", MONEY),
        Field("open_date__c", DATE_TEXT, strict=True),
        Field("ownerid", to="owner_id"),
        Field("paygrade__c"),
        Field("pipeline_job__c", FLAG),
        Field("po_number__c"),
        Field("point_value__c", NUMBER),
        Field("post_externally__c", FLAG),
        Field("primary_job_req__c"),
        Field("primary_secondary__c"),
        Field("project__c"),
        Field("record_type_name__c"),
        Field("regional_area__c"),
        Field("salary_low__c", MONEY),
        Field("salary_high__c", MONEY, to="salary_mid"),
        Field("shift_information__c"),
        Field("state_area__c"),
        Field("status__c"),
        Field("targeted_billing_date__c", DATE_TEXT, strict=True),
        Field("total_offers2__c", COUNT, to="count_total_offers"),
        Field("total_submittals__c", COUNT, to="count_total_submittals"),
        Field("variable_project_fte__c", NUMBER),
        *CREATED_FIELDS,
        *MODIFIED_FIELDS,
    ),
)

# Job columns shown in listings. Tables still store, and loads still compare, the full column set.
JOB_COLUMN_SPEC = """
    job_id action_plan count_net_long_list budgeted_start_date external_challenges closed_date closed_reason
    coach company company_name compensation_comments count_alltime_long_list days_open is_deleted fee_amount
    fee_tier fte intake_completed intake_completed_date intake_completed_timeline invoice_paid
    invoice_paid_date name job_owner job_stage_text last_activity_date last_modified_by_id open_date
    owner_id record_type_name salary_low salary_mid status targeted_billing_date count_total_offers
    count_total_submittals created_date_dt created_date_ts last_modified_date_dt last_modified_date_ts
""".split()
