SELECT count(*) AS pizzas FROM customer_orders
