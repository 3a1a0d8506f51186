SELECT * FROM tickets WHERE (final_price < 0 OR purchase_date > boarding_date) IS NOT TRUE
