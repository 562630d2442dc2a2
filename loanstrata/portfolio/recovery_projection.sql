WITH RECURSIVE booked AS {{ booked_entries }},
     entries AS (
    SELECT *, min(month) FILTER (WHERE entry_type = 'WRITE_OFF') OVER (PARTITION BY loan_id) AS cohort FROM booked
), cohorts AS (
    SELECT cohort, (SELECT max(month) FROM booked) - cohort AS age, sum(amount) AS written_off
    FROM entries WHERE entry_type = 'WRITE_OFF' GROUP BY cohort
), observed AS (
    SELECT c.*, (
        SELECT coalesce(sum(amount), 0) FROM entries e
        WHERE e.cohort = c.cohort AND entry_type = 'RECOVERY' AND e.month <= c.cohort + c.months_since
    ) AS recovered
    FROM (SELECT *, unnest(range(age + 1)) AS months_since FROM cohorts) c
), factors AS (
    SELECT later.months_since,
           CASE WHEN sum(earlier.recovered) > 0 THEN sum(later.recovered) / sum(earlier.recovered) ELSE 1 END AS factor
    FROM observed later
    JOIN observed earlier ON earlier.cohort = later.cohort AND earlier.months_since = later.months_since - 1
    GROUP BY later.months_since
), ladder AS (
    FROM observed
    UNION ALL
    SELECT cohort, age, written_off, f.months_since, recovered * factor
    FROM ladder l JOIN factors f ON f.months_since = l.months_since + 1
    WHERE l.months_since >= age
)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS write_off_month, months_since,
       months_since > age AS projected, written_off, recovered,
       CASE WHEN written_off > 0 THEN recovered / written_off END AS recovery_rate
FROM ladder
