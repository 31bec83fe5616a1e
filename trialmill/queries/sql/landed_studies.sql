-- The studies on the landed pages, flattened.
-- uses: landed_pages
WITH listed AS (
    SELECT response_id, pull_id, area, page_no, accepted,
        generate_subscripts(page -> '$.studies[*]', 1)::INT AS pos,
        unnest(page -> '$.studies[*]') -> '$.protocolSection' AS p
    FROM landed_pages
)
SELECT * EXCLUDE (p),
    list_position(['oncology', 'cardiology', 'neurology', 'immunology'], area) AS area_rank,
    coalesce(json_array_length(p, '$.designModule.phases'), 0)::INT AS n_phases,
    coalesce(json_array_length(p, '$.conditionsModule.conditions'), 0)::INT AS n_conditions,
    p ->> '$.identificationModule.nctId' AS nct_id,
    p ->> '$.identificationModule.briefTitle' AS brief_title,
    area AS therapeutic_area_search_term,
    CASE WHEN n_conditions = 0 THEN 'UNSPECIFIED'
        ELSE coalesce(array_to_string(p ->> '$.conditionsModule.conditions[*]', '; '), '')
    END AS conditions,
    p ->> '$.statusModule.overallStatus' AS overall_status,
    CASE WHEN n_phases = 0 THEN 'NA' ELSE p ->> '$.designModule.phases[0]' END AS phase,
    p ->> '$.statusModule.startDateStruct.date' AS start_date,
    p ->> '$.statusModule.completionDateStruct.date' AS completion_date,
    p ->> '$.statusModule.whyStopped' AS why_stopped,
    p ->> '$.designModule.enrollmentInfo.count' AS enrollment_count,
    p ->> '$.designModule.studyType' AS study_type,
    p ->> '$.sponsorCollaboratorsModule.leadSponsor.name' AS lead_sponsor,
    p ->> '$.sponsorCollaboratorsModule.leadSponsor.class' AS lead_sponsor_class
FROM listed
