"""Placements: hires made on a job, with their fees and credit splits."""

from hireledger.entities.spec import (
    COUNT,
    CREATED_FIELDS,
    DATE_TEXT,
    FLAG,
    ID,
    MODIFIED_FIELDS,
    MONEY,
    NUMBER,
    Entity,
    Field,
)

# CRM placement fields in extract order, with their formats and warehouse column names.
PLACEMENTS = Entity(
    "placements",
    (
        Field("id", ID, to="placement_id"),
        Field("account_id__c"),
        Field("fee_percentage__c", NUMBER, to="actual_fee_percentage"),
        Field(
            "retained_invoice_amount__c", MONEY, to="actual_invoice_amount_rpo_retained"
        ),
        Field("adjusted_bill_rate__c", MONEY),
        Field("adjusted_fee_amount__c", MONEY, to="adjusted_fee_amount_dh_conv"),
        Field("discount_amount__c", MONEY, to="adjustment_amount"),
        Field("discount_reason__c", to="adjustment_reason"),
        Field("affiliate_vendor__c"),
        Field("approved_for_billing__c", FLAG),
        Field("billing_termlu__c", to="billing_term"),
        Field("candidate_credit__c"),
        Field("candidate_full_name_u__c", to="candidate_full_name"),
        Field("candidate_gp_amount__c", MONEY),
        Field("retained_candidate_gp_amount__c", MONEY),
        Field("candidate_percentage__c", NUMBER),
        Field("candidate_points__c", NUMBER),
        Field("account__c", to="company"),
        Field("contact__c"),
        Field("createdbyid", to="created_by_id"),
        Field("falloff__c", FLAG),
        Field("fall_off_reason__c", to="falloff_reason"),
        Field("fee_amount__c", MONEY),
        Field("fee_tier__c"),
        Field("flsa__c"),
        Field("gp_item_description__c"),
        Field("gross_fee_percentage__c", NUMBER),
        Field("gross_invoice_amount__c", MONEY),
        Field("item_number__c"),
        Field("job__c"),
        Field("lastmodifiedbyid", to="last_modified_by_id"),
        Field("number_of_commission_records__c", COUNT),
        Field("offer_accept_to_placement__c", COUNT, to="offer_accept_to_billing_date"),
        Field("ot_bill_rate_multiplier_percentage__c", NUMBER),
        Field("ot_pay_rate__c", MONEY),
        Field("pay_rate__c", MONEY),
        Field("person_placed__c"),
        Field("personplacedid__c", to="person_placed_id"),
        Field("personplacedsubmitdate__c", DATE_TEXT, to="person_placed_submit_date"),
        Field("name", to="placement"),
        Field("recordtypeid", to="record_type"),
        Field("job_credit__c", to="recruiter_credit"),
        Field("job_gp_amount__c", MONEY, to="recruiter_gp_amount"),
        Field("retained_job_gp_amount__c", MONEY, to="retained_recruiter_gp_amount"),
        Field("job_percentage__c", NUMBER, to="recruiter_percentage"),
        Field("recruiter_points__c", NUMBER),
        Field("retained_fee_amount__c", MONEY, to="rpo_placement_fee_amount"),
        Field("salary__c", MONEY),
        Field("offer_salary__c", MONEY, to="salary_offered"),
        Field("bill_rate__c", MONEY),
        Field("booking_date__c", DATE_TEXT, to="billing_date"),
        Field("billing_notes__c"),
        Field("commissionable_date__c", DATE_TEXT),
        Field("end_date__c", DATE_TEXT, to="assignment_end_date"),
        Field("assignment_ended__c", FLAG),
        Field("calculate_contractor_commissions__c", FLAG),
        Field("estimated_end_date__c", DATE_TEXT),
        Field("markup__c", NUMBER),
        Field("ot_bill_rate__c", MONEY),
        Field("po_number__c"),
        Field("point_value__c", NUMBER),
        Field("timesheet_approver__c"),
        Field("timesheet_type__c"),
        Field("isdeleted", FLAG, to="is_deleted"),
        *CREATED_FIELDS,
        *MODIFIED_FIELDS,
    ),
)

# Placement columns shown in listings. Tables still store, and loads still compare, the full column set.
PLACEMENT_COLUMN_SPEC = """
    placement_id actual_fee_percentage adjusted_bill_rate adjusted_fee_amount_dh_conv adjustment_amount
    adjustment_reason approved_for_billing billing_term candidate_credit candidate_full_name
    candidate_gp_amount retained_candidate_gp_amount candidate_percentage candidate_points company falloff
    falloff_reason fee_amount fee_tier job last_modified_by_id number_of_commission_records person_placed
    recruiter_credit recruiter_gp_amount retained_recruiter_gp_amount recruiter_percentage recruiter_points
    salary bill_rate billing_date billing_notes commissionable_date assignment_end_date assignment_ended
    is_deleted created_date_dt created_date_ts last_modified_date_dt last_modified_date_ts
""".split()
