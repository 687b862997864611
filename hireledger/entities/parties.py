"""Party entities: users (staff accounts), contacts (candidates and client staff) and companies (client accounts)."""

from hireledger.entities.spec import (
    COUNT,
    CREATED_FIELDS,
    DATE_TEXT,
    FLAG,
    ID,
    MODIFIED_FIELDS,
    MONEY,
    NUMBER,
    TIME_TEXT,
    UTC_DATE,
    Entity,
    Field,
)

# CRM user fields in extract order, with their formats and warehouse column names.
USERS = Entity(
    "users",
    (
        Field("id", ID, to="user_id"),
        Field("isactive", FLAG, to="active"),
        Field("alias"),
        Field("email"),
        Field("lastlogindate", UTC_DATE, to="last_login_date"),
        Field("lastpasswordchangedate", UTC_DATE, to="last_password_change_date"),
        Field("lastvieweddate", DATE_TEXT, to="last_viewed_date", strict=True),
        Field("mobilephone", to="mobile_phone_number"),
        Field("monthly_goal__c", NUMBER, to="monthly_point_goal"),
        Field("name"),
        Field("payroll_name__c"),
        Field("phone"),
        Field("smallphotourl", to="photo"),
        Field("profileid", to="profile"),
        Field("title"),
        Field("fullphotourl", to="full_photo"),
        Field("usertype", to="user_type"),
        Field("username"),
        Field("commission_eligible__c", FLAG),
        Field("managerid", to="manager_id"),
        Field("userroleid", to="role"),
        Field("coach__c", to="coach_name"),
        *CREATED_FIELDS,
        *MODIFIED_FIELDS,
    ),
    compared=False,
)

# CRM contact fields in extract order, with their formats and warehouse column names.
CONTACTS = Entity(
    "contacts",
    (
        Field("id", ID, to="contact_id"),
        Field("active__c", FLAG),
        Field("call_list_count__c", COUNT),
        Field("candidate_source__c"),
        Field("candidate_status__c"),
        Field("community_contact_type__c"),
        Field("ownerid", to="contact_owner"),
        Field("recordtypeid", to="contact_record_type_id"),
        Field("contact_source__c"),
        Field("createdbyid", to="created_by"),
        Field("current_income__c", MONEY),
        Field("default_phone__c"),
        Field("desired_income__c", MONEY),
        Field("donotcall", FLAG, to="do_not_call"),
        Field("email"),
        Field("emailbouncedreason", to="email_bounced_reason"),
        Field("hasoptedoutofemail", FLAG, to="email_opt_out"),
        Field("full_name_c__c", to="full_name"),
        Field("function__c"),
        Field("home_address_2__c", to="home_address"),
        Field("homephone", to="home_phone"),
        Field("industry_experience__c"),
        Field("internal_external__c"),
        Field("last_email__c"),
        Field("lastmodifiedbyid", to="last_modified_by"),
        Field("last_placement_date__c", DATE_TEXT),
        Field("mobilephone", to="mobile_phone"),
        Field("name"),
        Field("owner_name__c"),
        Field("phone"),
        Field("primary_background__c"),
        Field("recent_resume_version__c"),
        Field("regional_area__c"),
        Field("source__c"),
        Field("state_area__c"),
        Field("subjects_job_titles__c", to="subjects_job_title"),
        Field("title"),
        Field("accountid", to="company_id"),
        Field("isdeleted", FLAG, to="is_deleted"),
        *CREATED_FIELDS,
        *MODIFIED_FIELDS,
    ),
)

# CRM account fields in extract order, with their formats and warehouse column names.
COMPANIES = Entity(
    "companies",
    (
        Field("id", ID, to="company_id"),
        Field("accountid__c", to="account_id"),
        Field("account_manager__c"),
        Field("name"),
        Field("do_not_generate_hrpo_initial__c", FLAG),
        Field("industry"),
        Field("lastvieweddate", TIME_TEXT, to="last_viewed_date", strict=True),
        Field("website"),
        *MODIFIED_FIELDS,
        *CREATED_FIELDS,
    ),
)
