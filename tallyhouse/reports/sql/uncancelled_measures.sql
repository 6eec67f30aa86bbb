SELECT * REPLACE (
    if(is_cancelled, 0, quantity) AS quantity, if(is_cancelled, 0, gross_amount) AS gross_amount,
    if(is_cancelled, 0, discount_amount) AS discount_amount, if(is_cancelled, 0, net_amount) AS net_amount,
    if(is_cancelled, 0, cost_amount) AS cost_amount, if(is_cancelled, 0, margin_amount) AS margin_amount
), if(is_cancelled, net_amount, 0) AS cancelled_amount
FROM fct_order_lines
