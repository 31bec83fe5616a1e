-- The studies on the distinct decoded pages, flattened.
WITH listed AS (
    SELECT pull_id, area, page_no, generate_subscripts(studies, 1)::INT AS pos,
        unnest(studies).protocolSection AS p
    FROM (SELECT DISTINCT ON (pull_id, area, page_no) * FROM study_pages)
)
SELECT * EXCLUDE (p),
    list_position(['oncology', 'cardiology', 'neurology', 'immunology'], area) AS area_rank,
    p.designModule.phases AS phases,
    p.identificationModule.nctId AS nct_id,
    p.identificationModule.briefTitle AS brief_title,
    area AS therapeutic_area_search_term,
    CASE WHEN len(p.conditionsModule.conditions) > 0
        THEN coalesce(array_to_string(p.conditionsModule.conditions, '; '), '') ELSE 'UNSPECIFIED'
    END AS conditions,
    p.statusModule.overallStatus AS overall_status,
    CASE WHEN len(phases) > 0 THEN phases[1] ELSE 'NA' END AS phase,
    p.statusModule.startDateStruct.date AS start_date,
    p.statusModule.completionDateStruct.date AS completion_date,
    p.statusModule.whyStopped AS why_stopped,
    p.designModule.enrollmentInfo.count AS enrollment_count,
    p.designModule.studyType AS study_type,
    p.sponsorCollaboratorsModule.leadSponsor.name AS lead_sponsor,
    p.sponsorCollaboratorsModule.leadSponsor.class AS lead_sponsor_class
FROM listed
