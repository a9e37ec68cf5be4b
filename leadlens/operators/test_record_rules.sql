-- Raw leads with the answer of each test-record rule; null means that the field it asks about is missing.
SELECT *,
       starts_with(lower(coalesce(customer_phone, '')), 'eval-') OR starts_with(lower(coalesce(customer_phone, '')), 'audit')
           OR starts_with(lower(coalesce(customer_phone, '')), 'test-') OR starts_with(lower(coalesce(customer_phone, '')), 'post') AS by_phone,
       contains(lower(customer_name), 'test') OR starts_with(lower(customer_name), 'web visitor') AS by_name,
       ends_with(lower(coalesce(customer_email, '')), '@test.com') AS by_email,
       regexp_full_match(contact_key, '[+]?[0-9]{1,3}') AS by_contact_key,
       coalesce(customer_name, customer_phone, customer_email) IS NULL AS by_no_contact
FROM lead_report
