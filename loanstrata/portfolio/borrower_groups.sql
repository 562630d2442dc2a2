WITH RECURSIVE borrowers AS (
    SELECT DISTINCT customer_id, loan_id FROM credit_events WHERE customer_id IS NOT NULL
), reachable AS (
    SELECT customer_id, customer_id AS other FROM borrowers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r
    JOIN borrowers a ON a.customer_id = r.other
    JOIN borrowers b ON b.loan_id = a.loan_id
), members AS (
    SELECT customer_id, min(other) AS group_id FROM reachable GROUP BY customer_id
), sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_customers, count(DISTINCT loan_id) AS group_loans
    FROM members
    JOIN borrowers USING (customer_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
