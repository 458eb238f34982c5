-- Customer rows with column names in lowerCamelCase.
SELECT id, customer_name AS customerName, gender, phone, email, city, member_level AS memberLevel,
       register_time AS registerTime, status, remark, update_time AS updateTime
FROM customer_info
