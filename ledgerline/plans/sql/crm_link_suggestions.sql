WITH a AS (SELECT *, trim(regexp_replace(lower(name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS f FROM crm_accounts
           WHERE erp_customer_number IS NULL OR erp_customer_number NOT IN (SELECT customer_number FROM erp_customers WHERE customer_number IS NOT NULL)),
c AS (SELECT *, trim(regexp_replace(lower(name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS f FROM erp_customers),
short AS (SELECT * FROM (VALUES ('incorporated', 'inc'), ('corporation', 'corp'), ('limited', 'ltd')) AS t(long_form, short_form)),
af AS (SELECT a.* EXCLUDE f, coalesce(left(f, length(f) - length(long_form)) || short_form, f) AS form
       FROM a LEFT JOIN short ON split_part(f, ' ', -1) = long_form),
cf AS (SELECT c.* EXCLUDE f, coalesce(left(f, length(f) - length(long_form)) || short_form, f) AS form
       FROM c LEFT JOIN short ON split_part(f, ' ', -1) = long_form)
SELECT af.id AS account_id, af.name AS account_name, af.erp_customer_number, cf.customer_number, cf.name AS customer_name,
       count(cf.customer_number) OVER (PARTITION BY af.id) AS candidates,
       CASE WHEN cf.customer_number IS NOT NULL
            THEN cf.customer_number IN (SELECT erp_customer_number FROM crm_accounts WHERE erp_customer_number IS NOT NULL) END AS is_taken
FROM af LEFT JOIN cf ON af.form = cf.form AND af.form <> ''
