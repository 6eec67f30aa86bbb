WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id, email FROM typed_customers WHERE customer_id IS NOT NULL
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM held
    UNION
    SELECT reached.customer_id, b.customer_id
    FROM reached JOIN held a ON a.customer_id = reached.other JOIN held b ON b.email = a.email
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
