-- Profiles with exactly the staging columns.
SELECT user_id, registration_date, name, street, state, country, loaded_at FROM customer_profiles
