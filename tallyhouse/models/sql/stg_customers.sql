SELECT *, md5(array_to_string(list_transform([
    strlen(customer_id) || ':' || customer_id, strlen(email) || ':' || email,
    strlen(first_name) || ':' || first_name, strlen(last_name) || ':' || last_name,
    strlen(state_code) || ':' || state_code, strlen(country_code) || ':' || country_code,
    strlen(loyalty_tier) || ':' || loyalty_tier, is_active::VARCHAR, created_at::VARCHAR
], lambda v: coalesce(v, '<null>')), '||')) AS _record_hash
FROM typed_customers
