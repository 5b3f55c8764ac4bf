-- Purchase ids that match one member only without outer spaces and upper case.
WITH typed AS (SELECT customer_id, COUNT(*) AS purchases FROM purchases GROUP BY customer_id),
pairs AS (
    SELECT t.customer_id, m.customer_id AS member_id, t.purchases,
           COUNT(*) OVER (PARTITION BY t.customer_id) AS candidates
    FROM typed t JOIN members m
      ON translate(trim(t.customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       = translate(trim(m.customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    WHERE t.customer_id NOT IN (SELECT customer_id FROM members)
)
SELECT customer_id, member_id, purchases FROM pairs WHERE candidates = 1
