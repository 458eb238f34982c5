-- Customers whose status is exactly 'active', with declared column types.
SELECT id, customer_name, member_level, update_time FROM customer_info WHERE status = 'active'
