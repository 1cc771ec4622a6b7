SELECT topping_id, topping_name FROM pizza_toppings WHERE lower(trim(topping_name, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 'cheese'
