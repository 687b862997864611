WITH RECURSIVE pointing AS (
    SELECT job_id, primary_job FROM jobs_source WHERE primary_job IN (SELECT id FROM crm_jobs)
), links(a, b) AS (
    SELECT job_id, primary_job FROM pointing UNION SELECT primary_job, job_id FROM pointing
), reach(job_id, member) AS (
    SELECT job_id, job_id FROM jobs_source UNION SELECT job_id, b FROM reach JOIN links ON a = member
)
SELECT job_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY job_id
