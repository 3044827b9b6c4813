WITH RECURSIVE contacts AS (
    SELECT customer_id, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS email
    FROM customers
), links(a, b) AS (
    SELECT x.customer_id, y.customer_id FROM contacts x JOIN contacts y USING (email)
    UNION ALL
    SELECT x.customer_id, y.customer_id FROM contacts x JOIN contacts y USING (phone)
), reached(customer_id, start) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT b, start FROM reached JOIN links ON a = customer_id WHERE start < b
)
SELECT customer_id, min(start) AS group_id, count(*) OVER (PARTITION BY min(start)) AS group_size
FROM reached GROUP BY customer_id
