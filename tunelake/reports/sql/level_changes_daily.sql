SELECT *, sum(net) OVER (PARTITION BY stateName ORDER BY date_id)::BIGINT AS running_net
FROM (
    SELECT date_id, stateName, count(*) FILTER (level = 'paid') AS upgrades,
           count(*) FILTER (level = 'free') AS downgrades,
           count(*) - upgrades - downgrades AS other_changes, upgrades - downgrades AS net
    FROM dated_changes
    WHERE ts IS NOT NULL
    GROUP BY date_id, stateName
)
