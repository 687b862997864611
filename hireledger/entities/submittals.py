"""Submittals: candidates submitted for jobs. They arrive as records nested in paginated responses."""

from hireledger.entities.spec import DATE_TEXT, ID, NUMBER, Entity, Field

# CRM submittal fields in extract order, with their formats and warehouse column names.
SUBMITTALS = Entity(
    "submittals",
    (
        Field("id", ID),
        Field("name"),
        Field("createdbyid", to="created_by"),
        Field("job__c", to="job_id"),
        Field("account__c", to="company_name"),
        Field("rejection_notes__c"),
        Field("rejection_notification__c", to="rejection_reason"),
        Field("status__c", to="ats_stage_status"),
        Field("submittal_contact_owner__c", to="candidate_owner"),
        Field("submittal__c", to="candidate"),
        Field("submitted_by__c"),
        Field("number_of_days_in_stage__c", NUMBER),
        Field("stage__c"),
        Field("stage_start_date__c", DATE_TEXT),
        Field("stage_end_date__c", DATE_TEXT),
        Field("createddate__c", DATE_TEXT, to="created_date"),
    ),
    dated=False,
)
