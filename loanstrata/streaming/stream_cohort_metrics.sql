SELECT * FROM {{ loan_cohort_metrics }}
