-- Customers arriving without segment, consent and creation time, with defaults filled in.
SELECT customer_id, first_name, last_name, email, phone, country, city,
       'retail' AS customer_segment, false AS marketing_consent,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at
FROM customers
