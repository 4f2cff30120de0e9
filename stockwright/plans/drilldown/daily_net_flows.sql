SELECT location, material, balance_date,
       (in_transit + forecasted)::DECIMAL(18,3) AS supply_qty,
       (requirement_a + requirement_b)::DECIMAL(18,3) AS requirement_qty,
       (supply_qty - requirement_qty)::DECIMAL(18,3) AS net_qty
FROM daily_balance
