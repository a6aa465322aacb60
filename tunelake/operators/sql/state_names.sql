-- One name per state code, whatever spaces surround the code.
SELECT trim(stateCode, ' ') AS state, min(stateName) AS stateName
FROM state_codes
GROUP BY ALL
