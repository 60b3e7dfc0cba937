SELECT shop_id, file_id, period, count(*) AS skus, count(*) FILTER (active) AS active_skus,
    sum(units)::DOUBLE AS units, sum(gross)::DOUBLE AS gross, sum(profit)::DOUBLE AS profit,
    sum(if(active, units, 0))::DOUBLE AS active_units,
    sum(if(active, gross, 0))::DOUBLE AS active_gross,
    sum(if(active, profit, 0))::DOUBLE AS active_profit,
    count(*) FILTER (NOT active AND profit < 0) AS idle_loss_makers
FROM facts
GROUP BY shop_id, file_id, period
