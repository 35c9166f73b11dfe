-- What each day's delivery adds to the purchases stored before it.
SELECT arrived, count(*) AS n_added, count(DISTINCT [pdate]) FILTER (is_first) AS n_new_dates,
       count(*) FILTER (NOT is_first) AS n_to_old_dates,
       (sum(count(*)) OVER (ORDER BY arrived))::BIGINT AS n_stored,
       (sum(sum(amount)) OVER (ORDER BY arrived))::DECIMAL(17, 2) AS total_stored
FROM (SELECT *, arrived = min(arrived) OVER (PARTITION BY pdate) AS is_first FROM purchases)
GROUP BY arrived
