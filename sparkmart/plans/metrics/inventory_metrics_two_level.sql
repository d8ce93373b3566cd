WITH pairs AS (
    SELECT *, {'sold': sales_qty, 'held': inventory_on_hand_qty, 'flag': out_of_stock_flg} AS situation
    FROM {{all_pairs}}
)
SELECT * EXCLUDE (situation, units, out_pairs), count(*) AS low_stock_instance, count(*) AS no_stock_instance,
       sum(situation.held)::DOUBLE / nullif(sum(situation.sold), 0)::DOUBLE AS on_hand_stock_weekly_supply
FROM {{pair_figures}}
GROUP BY ALL
