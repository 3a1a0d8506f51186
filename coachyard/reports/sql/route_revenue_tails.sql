WITH earned AS (
    SELECT route_id, sum(final_price)::DECIMAL(20, 2) AS total_revenue,
           rank() OVER (ORDER BY sum(final_price) NULLS FIRST) - 1 AS below,
           greatest(count(*) OVER () - 1, 1) AS rivals
    FROM tickets JOIN trips USING (trip_id) JOIN routes USING (route_id)
    WHERE year(purchase_date) = 2017
    GROUP BY route_id
)
SELECT route_id, total_revenue,
       if(10 * below <= rivals, 'Bottom 10%', 'Top 10%') AS revenue_category
FROM earned
WHERE 10 * below <= rivals OR 10 * below >= 9 * rivals
